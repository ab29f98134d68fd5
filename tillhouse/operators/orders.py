"""Derive orders, items, products and payments from the flat order feed.

The feed has one row per order line for each version of an order. The warehouse tables (``split_*``)
keep the *first* row per key, so that appending to the feed never changes their existing rows. The
shop-facing order views keep the *latest* row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    nullifzero,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.json_text import to_json_with_nulls
from tillhouse.functions.measures import TAX_RATE, round_money, null_to_zero
from tillhouse.functions.text import contains_ignore_case_and_accents
from tillhouse.functions.times import to_utc
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.listing import (
    ListingSpec,
    parse_search_id,
    where_between,
    where_equal,
)
from tillhouse.operators.ranking import first_per_key, top_per_key
from tillhouse.sources.storage import materialise

ORDER_LINE_COLUMNS = (
    "feed_row",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "total_amount",
    "order_level_payment_status",
)

_HEADER_COLUMNS = (
    "customer_id",
    "order_date",
    "total_amount",
    "order_level_payment_status",
)
_PAYMENT_COLUMNS = ("payment_id", "payment_method", "transaction_payment_status")
_STATUS_COLUMN_ALIASES = {
    "order_level_payment_status": "payment_status",
    "transaction_payment_status": "transaction_status",
}

ORDER_LISTING = ListingSpec(
    sortable=("order_date", "total_amount", "payment_status", "transaction_status"),
    default_sort="order_date:desc",
    key=("order_id", "payment_id"),
    default_size=10,
    max_size=100,
)


def newest_first() -> list[Column]:
    """Return sort expressions that put the latest version first. A null ``updated_at`` sorts as oldest."""
    return [desc_nulls_last("updated_at"), desc("feed_row")]


def latest_value(column: Column | str) -> Column:
    """Return an aggregate expression for the value from the latest row, as ordered by ``newest_first``."""
    return max_by(column, struct("updated_at", "feed_row"))


def units() -> Column:
    """Return the line quantity, defaulting to 1 when null."""
    return coalesce("quantity", lit(1))


def _get_latest_per_key(feed: DataFrame, *keys: str) -> DataFrame:
    for key in keys:
        feed = feed.filter(col(key).isNotNull())
    return first_per_key(feed, keys, newest_first())


def latest_orders(feed: DataFrame) -> DataFrame:
    """Return the full latest feed row for each order. A late-arriving older version never replaces a newer one."""
    return _get_latest_per_key(feed, "order_id")


def get_latest_items(feed: DataFrame) -> DataFrame:
    """Return the latest feed row for each order and product."""
    return _get_latest_per_key(feed, "order_id", "product_id")


def split_order_lines(feed: DataFrame) -> DataFrame:
    """Return every feed row as an order line, selecting the ``ORDER_LINE_COLUMNS`` present in the feed."""
    lines = feed.select(*[name for name in ORDER_LINE_COLUMNS if name in feed.columns])
    return lines.withColumnRenamed("order_level_payment_status", "order_status")


def split_products(feed: DataFrame) -> DataFrame:
    """Return the first row for each product. A null id is kept so that a downstream check can report it.

    There are few products, so a semi join on their first row numbers avoids sorting the feed's string columns.
    """
    first_rows = (
        feed.groupBy("product_id")
        .agg(F.min("feed_row").alias("feed_row"))
        .select("feed_row")
    )
    return feed.join(first_rows, "feed_row", "left_semi").select(
        "product_id", "product_name", "category", "price"
    )


def split_payments(feed: DataFrame) -> DataFrame:
    """Return the first row for each payment. A null id is kept so that a downstream check can report it."""
    columns = ("order_id", "payment_method", "transaction_payment_status")
    payments = feed.groupBy("payment_id").agg(
        *[min_by(name, "feed_row").alias(name) for name in columns]
    )
    return payments.withColumnRenamed("transaction_payment_status", "payment_status")


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the feed into the order lines, products and payments used to build the sales marts."""
    return split_order_lines(feed), split_products(feed), split_payments(feed)


def _aggregate_per_order(
    lines: DataFrame, header_columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate each order's lines, taking ``header_columns`` from the latest line."""
    grouped = lines.groupBy("order_id").agg(
        latest_value(struct(*header_columns)).alias("header"), *aggregations
    )
    return grouped.select("*", "header.*").drop("header")


def _current(feed: DataFrame, child_key: str) -> DataFrame:
    """Return the latest row for each order and ``child_key`` (the product or payment id).

    A null ``child_key`` forms its own group, so the result always includes each order's latest row.
    """
    rows_with_order_id = feed.filter(col("order_id").isNotNull())
    return first_per_key(rows_with_order_id, ["order_id", child_key], newest_first())


def order_documents(
    feed: DataFrame, customers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the output of ``flatten_orders`` with each order's ``items`` added as an array."""
    item = struct(
        col("product_id").alias("productId"),
        col("product_name").alias("productName"),
        "category",
        "price",
        units().alias("quantity"),
        col("image_url").alias("imageUrl"),
    )
    enriched_items = get_latest_items(feed).join(
        catalogue.select("product_id", "image_url"), "product_id", "left"
    )
    items_per_order = enriched_items.groupBy("order_id").agg(
        sort_array(collect_list(item)).alias("items")
    )
    documents = join_dimension(
        flatten_orders(feed, customers), items_per_order, "order_id"
    )
    return documents.withColumn("items", coalesce("items", array()))


def with_items_as_text(documents: DataFrame) -> DataFrame:
    """Replace the ``items`` array with a count, a comma-separated list and JSON, for consumers of flat tables."""
    entries = transform(
        "items", lambda item: concat_ws(":", item["productId"], item["quantity"])
    )
    return documents.select(
        "*",
        array_size("items").alias("item_count"),
        array_join(entries, ",").alias("item_list"),
        to_json_with_nulls(col("items")).alias("items_json"),
    ).drop("items")


def flatten_orders(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order and payment, for known customers only.

    Payments are joined to orders, rather than the reverse, so that a skewed order with many payments
    can be split across tasks.
    """
    is_payment = col("payment_id").isNotNull()
    orders = _aggregate_per_order(
        feed, _HEADER_COLUMNS, bool_or(is_payment).alias("has_payments")
    )
    payment_columns = [
        when(is_payment, col(name)).alias(name) for name in _PAYMENT_COLUMNS
    ]
    order_payments = join_dimension(
        _current(feed, "payment_id").select("order_id", *payment_columns),
        orders,
        "order_id",
        "inner",
    )
    order_payments = order_payments.filter(is_payment | ~col("has_payments"))
    return order_payments.join(
        customers.select("customer_id", "email"), "customer_id"
    ).select(
        "order_id",
        "payment_id",
        "customer_id",
        "email",
        "order_date",
        "total_amount",
        col("order_level_payment_status").alias("payment_status"),
        "payment_method",
        col("transaction_payment_status").alias("transaction_status"),
    )


def invoice_totals(feed: DataFrame, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """Compute each order's subtotal, tax and total. ``total_amount`` is used as the total unless it is null or 0."""
    is_item = col("product_id").isNotNull()
    line_amount = null_to_zero("price") * coalesce(nullifzero("quantity"), lit(1))
    orders = _aggregate_per_order(
        _current(feed, "product_id"),
        ["total_amount"],
        count_if(is_item).cast("int").alias("item_count"),
        round_money(null_to_zero(F.sum(when(is_item, line_amount)))).alias("subtotal"),
    )
    tax = round_money(col("subtotal") * tax_rate)
    total = round_money(coalesce(nullifzero("total_amount"), col("subtotal") + tax))
    return orders.select(
        "order_id", "item_count", "subtotal", tax.alias("tax"), total.alias("total")
    )


def find_orders(
    feed: DataFrame,
    customers: DataFrame,
    catalogue: DataFrame,
    *,
    role: str,
    user_id: int | None = None,
    customer_id: int | None = None,
    payment_status: str | None = None,
    payment_method: str | None = None,
    transaction_status: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    search: str | None = None,
) -> DataFrame:
    """Return the ``flatten_orders`` rows that the caller is authorised to see and that match all given filters.

    Only an ``admin`` can see other customers' orders. ``search`` is matched against the catalogue
    names of an order's products and, if numeric, against the order id.

    Filters are first pushed down to the scan to find candidate orders for which *any* version matches.
    Only those orders are flattened, then filtered again because the *latest* version must match.
    """

    def apply_header_filters(df: DataFrame) -> DataFrame:
        if role == "admin":
            df = where_equal(df, customer_id=customer_id)
        else:
            df = df.filter(col("customer_id") == lit(user_id))
        df = where_equal(df, payment_status=payment_status)
        return where_between(
            df, "order_date", start and to_utc(start), end and to_utc(end)
        )

    def apply_payment_filters(df: DataFrame) -> DataFrame:
        return where_equal(
            df, payment_method=payment_method, transaction_status=transaction_status
        )

    versions = feed.withColumnsRenamed(_STATUS_COLUMN_ALIASES)
    # An order's header and payment may come from different rows, so only one set of filters is pushed down.
    candidates = apply_header_filters(versions)
    if candidates is versions:
        candidates = apply_payment_filters(versions)
    if search:
        matching_products = catalogue.filter(
            contains_ignore_case_and_accents("name", search)
        )
        matching_ids = feed.join(matching_products, "product_id", "left_semi").select(
            "order_id"
        )
        matching_ids = matching_ids.union(
            feed.filter(col("order_id") == parse_search_id(search)).select("order_id")
        )
        candidates = join_dimension(
            candidates, matching_ids.distinct(), "order_id", "left_semi"
        )
    if candidates is not versions:
        lines = feed.select(
            "order_id", "updated_at", "feed_row", *_HEADER_COLUMNS, *_PAYMENT_COLUMNS
        )
        feed = materialise(
            join_dimension(
                lines, candidates.select("order_id").distinct(), "order_id", "left_semi"
            )
        )
    return apply_payment_filters(apply_header_filters(flatten_orders(feed, customers)))


def paginate_orders(
    orders: DataFrame, sort: str | None = None, page: Any = 1, size: Any = None
) -> DataFrame:
    """Return one page of ``find_orders`` results. Totals count distinct orders, although each payment has its own row."""
    page_df = ORDER_LISTING.page(
        orders, sort, page, size, counted=orders.select("order_id").distinct()
    )
    return page_df.withColumnRenamed("total_rows", "total_orders")


def recent_orders_per_product(
    feed: DataFrame, catalogue: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most recent orders for each catalogue product, matching on any version of the order."""
    order_products = (
        feed.filter(col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    status = col("order_level_payment_status").alias("payment_status")
    orders = latest_orders(feed).select(
        "order_id", "order_date", "total_amount", status
    )
    recent_orders = top_per_key(
        join_dimension(order_products, orders, "order_id", "inner"),
        ["product_id"],
        [desc_nulls_last("order_date"), desc("order_id")],
        top_n,
    )
    return recent_orders.join(catalogue, "product_id", "left_semi").select(
        "product_id", "position", *orders.columns
    )
