"""Order jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.measures import TAX_RATE
from tillhouse.operators import order_changes, orders
from tillhouse.operators.screening import split_rejected_rows
from tillhouse.sources.formats import CSV
from tillhouse.sources.storage import materialise
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse

# Column name to header label mappings for the admin exports.
ORDER_EXPORT_LABELS = {
    "order_id": "Order ID",
    "customer_email": "Customer",
    "total_amount": "Total",
    "payment_status": "Payment Status",
    "transaction_status": "Transaction Status",
    "order_date": "Order Date",
}
PRODUCT_EXPORT_LABELS = {
    "product_id": "ID",
    "name": "Name",
    "category": "Category",
    "price": "Price",
    "created_at": "Created At",
    "updated_at": "Updated At",
}
CUSTOMER_EXPORT_LABELS = {
    "customer_id": "ID",
    "email": "Email",
    "first_name": "First Name",
    "last_name": "Last Name",
    "role": "Role",
    "signup_date": "Signup Date",
    "updated_at": "Updated At",
}


def latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each order."""
    return orders.latest_orders(read_table(spark, source_dir, "order_feed")).select(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        col("order_level_payment_status").alias("order_status"),
        "channel",
        "currency",
        "updated_at",
        "feed_row",
    )


def order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order denormalised with its customer, payment and items."""
    tables = read_tables(
        spark, source_dir, "order_feed", "customers_source", "product_catalog"
    )
    return orders.with_items_as_text(orders.order_documents(*tables))


def invoice_totals(
    spark: SparkSession, source_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute the invoice subtotal, tax and total for each order."""
    return orders.invoice_totals(read_table(spark, source_dir, "order_feed"), tax_rate)


def search_orders(
    spark: SparkSession,
    source_dir: str,
    *,
    role: str = "admin",
    user_id: int | None = None,
    customer_id: int | None = None,
    payment_status: str | None = "Paid",
    payment_method: str | None = "Credit Card",
    transaction_status: str | None = None,
    start: datetime | None = datetime(2025, 2, 1),
    end: datetime | None = datetime(2025, 6, 1),
    search: str | None = "creme",
    sort: str | None = None,
    page: int = 1,
    size: int = 100,
) -> DataFrame:
    """Return one page of order search results, with the total number of matching orders."""
    matches = orders.find_orders(
        *read_tables(
            spark, source_dir, "order_feed", "customers_source", "product_catalog"
        ),
        role=role,
        user_id=user_id,
        customer_id=customer_id,
        payment_status=payment_status,
        payment_method=payment_method,
        transaction_status=transaction_status,
        start=start,
        end=end,
        search=search,
    )
    paged = orders.paginate_orders(
        materialise(matches.drop("email", "payment_method")), sort, page, size
    )
    return paged.drop("payment_status", "transaction_status")


def select_with_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select the export columns and rename them to their header labels."""
    return df.select(*labels).toDF(*labels.values())


def export_orders_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export orders, products and customers as CSV for administrators; return the orders read back from the export."""
    feed, customers, catalogue = read_tables(
        spark, source_dir, "order_feed", "customers_source", "product_catalog"
    )
    flat_orders = orders.flatten_orders(feed, customers).withColumnRenamed(
        "email", "customer_email"
    )
    exports = {
        "orders_export": select_with_labels(flat_orders, ORDER_EXPORT_LABELS),
        "products_export": select_with_labels(catalogue, PRODUCT_EXPORT_LABELS),
        "customers_export": select_with_labels(customers, CUSTOMER_EXPORT_LABELS),
    }
    with Warehouse(spark, output_dir).release() as release:
        return release.replace_all(exports, file_format=CSV)["orders_export"].toDF(
            *ORDER_EXPORT_LABELS
        )


def ingest_order_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish submitted orders as order, item and payment tables; return items joined to their order and payment.

    The tables are committed atomically, so a document is never partially written.
    """
    validated = materialise(
        order_changes.validate_new_orders(read_table(spark, source_dir, "store_events"))
    )
    accepted, rejected = split_rejected_rows(validated, col("reasons"))
    tables = order_changes.split_documents(accepted)
    published = Warehouse(spark, output_dir).replace_all(
        {
            "shop_orders": tables.orders,
            "shop_order_items": tables.items,
            "shop_payments": tables.payments,
            "shop_order_rejects": rejected,
        }
    )
    items = published["shop_order_items"].join(published["shop_orders"], "order_id")
    return items.join(published["shop_payments"], "order_id", "left").select(
        "order_id",
        "product_id",
        *tables.orders.columns[1:],
        *tables.items.columns[2:],
        *tables.payments.columns[1:],
    )


def apply_order_updates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply submitted order updates; publish the resulting order and payment tables and the rejected updates."""
    feed, events = read_tables(spark, source_dir, "order_feed", "store_events")
    updated, rejected = order_changes.apply_updates(
        order_changes.get_current_orders(feed), events
    )
    payment_cols = ["payment_id", "payment_method", "transaction_status"]
    Warehouse(spark, output_dir).replace_all(
        {
            "current_orders": updated.drop(*payment_cols),
            "current_payments": updated.select("order_id", *payment_cols).dropna(
                "all", subset=payment_cols
            ),
            "order_update_rejects": rejected,
        }
    )
    return updated.drop("customer_id", "payment_id")
