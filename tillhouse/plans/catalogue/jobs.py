"""Catalogue jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators import catalogue, orders
from tillhouse.operators.increments import filter_unprocessed
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.reviews import validate_reviews
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse, publish_table


def product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units sold, ratings and sustainability data for each product."""
    products, feed, events = read_tables(
        spark, source_dir, "product_catalog", "order_feed", "store_events"
    )
    return catalogue.product_stats(products, orders.get_latest_items(feed), events)


def product_details(
    spark: SparkSession, source_dir: str, *, recent_orders: int = 5
) -> DataFrame:
    """Build product detail documents: sales, ratings, certifications and their source, alerts and recent orders."""
    products, feed, events = read_tables(
        spark, source_dir, "product_catalog", "order_feed", "store_events"
    )
    recent = orders.recent_orders_per_product(feed, products, recent_orders)
    return catalogue.product_details(
        products, orders.get_latest_items(feed), events, recent
    )


def search_products(
    spark: SparkSession,
    source_dir: str,
    *,
    category: str | None = None,
    min_price: Decimal | None = Decimal(5),
    max_price: Decimal | None = Decimal(120),
    search: str | None = "creme",
    sort: str | None = "popular",
    page: int = 1,
    size: int = 25,
) -> DataFrame:
    """Return one page of storefront search results, with the total number of matching products.

    Supported ``sort`` values are ``name``, ``price_asc``, ``price_desc``, ``newest`` and ``popular``.
    """
    products, feed, events = read_tables(
        spark, source_dir, "product_catalog", "order_feed", "store_events"
    )
    matches = catalogue.find_products(
        products,
        category=category,
        min_price=min_price,
        max_price=max_price,
        search=search,
    )
    items = orders.get_latest_items(feed.join(matches, "product_id", "left_semi"))
    enriched = catalogue.with_sales_and_ratings(matches, items, events)
    paged = catalogue.STOREFRONT_LISTING.page(
        enriched, catalogue.STOREFRONT_SORTS.get(sort), page, size, counted=matches
    )
    output_cols = [
        "product_id",
        "name",
        "category",
        "price",
        "total_sold",
        "average_rating",
    ]
    return paged.select("position", *output_cols, "total_rows", "total_pages")


def sustainability_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return an alert for each missing piece of a product's sustainability data."""
    return catalogue.sustainability_alerts(
        read_table(spark, source_dir, "product_catalog")
    )


def recent_orders_per_product(
    spark: SparkSession, source_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the most recent orders containing each product."""
    return orders.recent_orders_per_product(
        *read_tables(spark, source_dir, "order_feed", "product_catalog"), count
    )


def latest_product_reviews(
    spark: SparkSession, source_dir: str, *, count: int = 10, skip: int = 0
) -> DataFrame:
    """Return the latest reviews for each product, with the reviewer's name."""
    tables = read_tables(
        spark, source_dir, "store_events", "product_catalog", "customers_source"
    )
    return catalogue.get_latest_reviews(*tables, count, skip)


def store_product_reviews(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid new reviews to the review table and invalid ones to the reject table; return all outcomes to date.

    Events already in either table are skipped, so reprocessing a batch is idempotent.
    """
    events, products, customers = read_tables(
        spark, source_dir, "store_events", "product_catalog", "customers_source"
    )
    warehouse = Warehouse(spark, output_dir)
    table_names = ("product_reviews", "review_rejects")
    processed = union_by_name(
        warehouse.read_or_empty(name, events.schema).select("event_id")
        for name in table_names
    )
    pending = filter_unprocessed(
        processed, events.filter(col("event_type") == "review_create"), "event_id"
    )
    with warehouse.release() as release:
        release.divide(
            validate_reviews(pending, products, customers), *table_names, append=True
        )
    accepted, rejected = map(warehouse.read, table_names)
    reject_outcomes = rejected.select(
        "event_id", "product_id", "customer_id", col("reasons").alias("outcome")
    )
    return union_by_name(
        [
            reject_outcomes,
            accepted.drop("errors").withColumn("outcome", lit("inserted")),
        ]
    )


def category_bundles(
    spark: SparkSession, source_dir: str, *, size: int = 4
) -> DataFrame:
    """Build one bundle per category from its first ``size`` products."""
    return catalogue.build_category_bundles(
        read_table(spark, source_dir, "product_catalog"), size
    )


def merge_product_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge product inserts and updates into the catalogue; publish the result and the rejected changes."""
    merged, rejected = catalogue.merge_changes(
        *read_tables(spark, source_dir, "product_catalog", "store_events")
    )
    published = Warehouse(spark, output_dir).replace_all(
        {"merged_catalog": merged, "product_change_rejects": rejected}
    )
    return published["merged_catalog"].select(
        "product_id", *catalogue.WRITABLE_FIELDS, "updated_at", "action"
    )


def product_history_scd2(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each product's name, category and price."""
    history = catalogue.product_history(read_table(spark, source_dir, "order_feed"))
    return publish_table(history, "product_history", output_dir)
