"""Jobs for paginated admin listings and their CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, monotonically_increasing_id

from tillhouse.functions.measures import MONEY_TYPE
from tillhouse.operators import catalogue, customers, orders
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.listing import ListingSpec, filter_rows
from tillhouse.operators.sequences import number_rows
from tillhouse.plans.orders.jobs import (
    CUSTOMER_EXPORT_LABELS,
    ORDER_EXPORT_LABELS,
    PRODUCT_EXPORT_LABELS,
    select_with_labels,
    latest_orders,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.formats import CSV
from tillhouse.sources.storage import materialise
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse

PRODUCT_COLUMNS = (
    "product_id",
    "name",
    "category",
    "price",
    "created_at",
    "updated_at",
)
CUSTOMER_COLUMNS = (
    "customer_id",
    "email",
    "first_name",
    "last_name",
    "role",
    "region",
    "signup_date",
    "updated_at",
)
ORDER_LISTING = ListingSpec(
    sortable=("order_date", "total_amount", "order_status"),
    default_sort="order_date:desc",
    key=("order_id",),
)

# Filters and sort order for each grid in the default export.
REGULAR_EXPORTS = {
    "products": ({"min_price": 5, "max_price": 120}, "price:desc"),
    "customers": ({"role": "customer"}, "signup_date:desc"),
    "orders": (
        {
            "payment_status": "Paid",
            "transaction_status": "Completed",
            "start": "2025-02-01",
            "end": "2025-06-01",
        },
        "total_amount:desc",
    ),
}
# Maps each export's CSV headers to the columns of the common result schema.
_EXPORT_COLUMN_MAPPINGS = {
    "products": {
        "ID": "record_id",
        "Name": "label",
        "Price": "amount",
        "Created At": "record_time",
    },
    "customers": {"ID": "record_id", "Email": "label", "Signup Date": "record_time"},
    "orders": {
        "Order ID": "record_id",
        "Customer": "label",
        "Total": "amount",
        "Order Date": "record_time",
    },
}


def list_products(
    spark: SparkSession,
    source_dir: str,
    *,
    filters: Mapping[str, Any] | None = None,
    search: str | None = None,
    sort: str | None = None,
    page: int = 1,
    size: int | None = None,
) -> DataFrame:
    """Return one page of products, newest first by default. Unlike the storefront, ``search`` also matches the ID."""
    matches = catalogue.find_products(
        read_table(spark, source_dir, "product_catalog"), search=search, match_id=True
    )
    filtered = filter_rows(matches.select(*PRODUCT_COLUMNS), filters, PRODUCT_COLUMNS)
    return catalogue.ADMIN_LISTING.page(filtered, sort, page, size)


def list_customers(
    spark: SparkSession,
    source_dir: str,
    *,
    filters: Mapping[str, Any] | None = None,
    sort: str | None = None,
    page: int = 1,
    size: int | None = None,
) -> DataFrame:
    """Return one page of customers, newest first by default. Any output column can be filtered."""
    customers_df = read_table(spark, source_dir, "customers_source").select(
        *CUSTOMER_COLUMNS
    )
    return customers.CUSTOMER_LISTING.page(
        filter_rows(customers_df, filters, CUSTOMER_COLUMNS), sort, page, size
    )


def list_orders(
    spark: SparkSession,
    source_dir: str,
    *,
    filters: Mapping[str, Any] | None = None,
    sort: str | None = None,
    page: int = 1,
    size: int | None = None,
) -> DataFrame:
    """Return one page of orders in their latest state, newest first by default. Any output column can be filtered."""
    orders_df = latest_orders(spark, source_dir).drop("feed_row")
    return ORDER_LISTING.page(
        filter_rows(orders_df, filters, orders_df.columns), sort, page, size
    )


def _grid(
    spark: SparkSession,
    source_dir: str,
    grid: str,
    filters: Mapping[str, Any],
    search: str | None,
    sort: str | None,
) -> DataFrame:
    """Return all matching rows of a grid, sorted and with columns renamed to the export headers."""
    if grid == "products":
        products = read_table(spark, source_dir, "product_catalog")
        matches = catalogue.find_products(
            products, **filters, search=search, match_id=True
        )
        return select_with_labels(
            matches.orderBy(*catalogue.ADMIN_LISTING.order(sort)), PRODUCT_EXPORT_LABELS
        )
    if grid == "customers":
        matches = customers.find_customers(
            read_table(spark, source_dir, "customers_source"), **filters, search=search
        )
        return select_with_labels(
            matches.orderBy(*customers.CUSTOMER_LISTING.order(sort)),
            CUSTOMER_EXPORT_LABELS,
        )
    tables = read_tables(
        spark, source_dir, "order_feed", "customers_source", "product_catalog"
    )
    date_filters = {
        name: datetime.fromisoformat(str(filters[name]))
        for name in ("start", "end")
        if filters.get(name)
    }
    matches = orders.find_orders(
        *tables, role="admin", **{**filters, **date_filters}, search=search
    )
    sorted_orders = materialise(matches).orderBy(*orders.ORDER_LISTING.order(sort))
    return select_with_labels(
        sorted_orders.withColumnRenamed("email", "customer_email"), ORDER_EXPORT_LABELS
    )


def export_admin_grids(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    grid: str | None = None,
    filters: Mapping[str, Any] | None = None,
    search: str | None = None,
    sort: str | None = None,
) -> DataFrame:
    """Export a grid's matching rows to the sorted CSV table ``<grid>_grid`` and return the records read back.

    If ``grid`` is omitted, all three are exported using ``REGULAR_EXPORTS``. ``sort`` is ``column`` or
    ``column:desc``; an unknown value falls back to the grid's date, newest first. Supported filters:

    products: category, min_price, max_price; ``search`` matches the name and the ID.
    customers: role, customer_id, email; ``search`` matches the names and the email.
    orders: customer_id, payment_status, transaction_status, payment_method, start, end; ``search``
    matches the ID and the product names.
    """
    if grid not in REGULAR_EXPORTS and (grid or filters or search or sort):
        raise ValueError(f"the grid must be one of {', '.join(REGULAR_EXPORTS)}")
    exports = {grid: (filters or {}, sort)} if grid else REGULAR_EXPORTS
    with Warehouse(spark, output_dir).release() as release:

        def export_grid(
            name: str, filters: Mapping[str, Any], sort: str | None
        ) -> DataFrame:
            written = release.replace(
                f"{name}_grid",
                _grid(spark, source_dir, name, filters, search, sort),
                CSV,
            )
            position_columns = {
                "grid": lit(name),
                "file": input_file_name(),
                "row": monotonically_increasing_id(),
            }
            return select_with_labels(
                written, _EXPORT_COLUMN_MAPPINGS[name]
            ).withColumns(position_columns)

        exported_dfs = run_concurrently(
            spark,
            *[
                partial(export_grid, name, *options)
                for name, options in exports.items()
            ],
        )
    empty_amount_df = spark.range(0).select(lit(None).cast(MONEY_TYPE).alias("amount"))
    numbered = number_rows(
        materialise(union_by_name([*exported_dfs, empty_amount_df])),
        ["grid"],
        ["file", "row"],
        "position",
    )
    return numbered.select(
        "grid", "position", "record_id", "label", "amount", "record_time"
    )
