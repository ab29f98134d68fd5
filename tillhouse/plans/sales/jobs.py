"""Sales jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.measures import TAX_RATE
from tillhouse.operators import landing, orders, sales, visits
from tillhouse.operators.deliveries import PENALTY_PER_DAY
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import publish_table


def split_order_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order line table: every row of the order feed, without its product and payment details."""
    order_lines = orders.split_order_lines(read_table(spark, source_dir, "order_feed"))
    return publish_table(order_lines, "split_order_lines", output_dir)


def split_products(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the product table, keeping the first record of each product in the order feed."""
    return publish_table(
        orders.split_products(read_table(spark, source_dir, "order_feed")),
        "split_products",
        output_dir,
    )


def split_payments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the payment table, keeping the first record of each payment in the order feed."""
    return publish_table(
        orders.split_payments(read_table(spark, source_dir, "order_feed")),
        "split_payments",
        output_dir,
    )


def fact_order_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order line fact table, enriched with product, payment and customer attributes."""
    order_feed, customers = read_tables(
        spark, source_dir, "order_feed", "customers_source"
    )
    return publish_table(
        sales.fact_order_items(*orders.split_feed(order_feed), customers),
        "fact_order_items",
        output_dir,
    )


def order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts and revenue per product category."""
    return sales.compute_order_metrics(
        *orders.split_feed(read_table(spark, source_dir, "order_feed"))
    )


def _compute_category_kpis(
    spark: SparkSession, source_dir: str, penalty_per_day: Decimal
) -> DataFrame:
    order_feed = read_table(spark, source_dir, "order_feed")
    deliveries = read_table(spark, source_dir, "delivery_feed", optional=True)
    return sales.category_kpis(
        sales.compute_category_totals(*orders.split_feed(order_feed), deliveries),
        deliveries,
        penalty_per_day,
    )


def category_kpis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    penalty_per_day: Decimal = PENALTY_PER_DAY,
) -> DataFrame:
    """Publish orders, revenue, order value and delivery performance per category, unless the result is empty."""
    return publish_table(
        _compute_category_kpis(spark, source_dir, penalty_per_day),
        "category_kpis",
        output_dir,
        skip_empty=True,
    )


def top_unlinked_categories(
    spark: SparkSession, source_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the categories whose order lines most often lack a distributor."""
    return sales.get_top_unlinked_categories(
        _compute_category_kpis(spark, source_dir, PENALTY_PER_DAY), count
    )


def daily_revenue_rollup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue by day, channel and region with subtotals, counting each order once."""
    order_feed, customers = read_tables(
        spark, source_dir, "order_feed", "customers_source"
    )
    return publish_table(
        sales.build_revenue_rollup(orders.latest_orders(order_feed), customers),
        "daily_revenue_rollup",
        output_dir,
    )


def convert_order_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each order total to euros using the hourly exchange rates uploaded by the treasury."""
    order_feed, landed_files = read_tables(
        spark, source_dir, "order_feed", "landed_files"
    )
    return sales.convert_to_euros(
        orders.latest_orders(order_feed), landing.parse_exchange_rates(landed_files)
    )


def headline_kpis(
    spark: SparkSession, source_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Return daily net revenue, fulfilment, returns and conversion KPIs."""
    order_feed, deliveries, events = read_tables(
        spark, source_dir, "order_feed", "delivery_feed", "store_events"
    )
    return sales.headline_kpis(
        orders.latest_orders(order_feed),
        deliveries,
        visits.compute_daily_conversion(events),
        tax_rate,
    )


def approx_category_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct order and customer counts per category and month, with totals."""
    return sales.estimate_category_reach(read_table(spark, source_dir, "order_feed"))
