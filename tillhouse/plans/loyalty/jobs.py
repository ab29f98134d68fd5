"""Loyalty jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.operators import landing, loyalty, orders, reminders
from tillhouse.plans.ingest.jobs import LOYALTY_FEEDS
from tillhouse.sources.formats import JSON
from tillhouse.sources.storage import materialise
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse, publish_table

PARTNER_LOOKBACK_DAYS = 183


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback_days: int = loyalty.LOOKBACK_DAYS,
) -> DataFrame:
    """Aggregate purchases per customer over the lookback window and assign a loyalty segment and discount tier."""
    purchases = loyalty.to_purchase_feed(
        orders.get_latest_items(read_table(spark, source_dir, "order_feed"))
    )
    return loyalty.segment_customers(
        loyalty.summarise_purchases(purchases, as_of, lookback_days)
    )


def top_add_ons(spark: SparkSession, source_dir: str, *, count: int = 3) -> DataFrame:
    """Return each customer's top ``count`` add-ons and primary add-on."""
    return loyalty.top_add_ons(read_table(spark, source_dir, "loyalty_affinity"), count)


def _load_recommendations(
    spark: SparkSession, source_dir: str, as_of: datetime, lookback_days: int
) -> DataFrame:
    affinity, preferences = read_tables(
        spark, source_dir, "loyalty_affinity", "reminder_preferences"
    )
    segments = materialise(
        customer_segments(spark, source_dir, as_of=as_of, lookback_days=lookback_days)
    )
    add_ons = loyalty.top_add_ons(affinity.join(segments, "customer_id", "left_semi"))
    schedules = reminders.describe_schedules(
        reminders.get_current_settings(preferences)
    )
    return loyalty.build_recommendations(segments, schedules, add_ons, as_of)


def loyalty_recommendations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback_days: int = loyalty.LOOKBACK_DAYS,
    limit: int = 500,
) -> DataFrame:
    """Publish the daily customer ranking as a table and a JSON export.

    If there are no purchases in the lookback window, the existing table and export are left unchanged.
    """
    ranked = loyalty.get_top_overall(
        _load_recommendations(spark, source_dir, as_of, lookback_days), limit
    )
    return _publish_with_export(ranked, "loyalty_recommendations", output_dir)


def partner_loyalty_recommendations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lookback_days: int = PARTNER_LOOKBACK_DAYS,
    limit: int = 500,
) -> DataFrame:
    """Publish the loyalty ranking for partner shops directly from their three uploaded feeds.

    Partner files can lag by months, so the lookback window defaults to six months before ``as_of``.
    """
    validated = landing.validate_files_with_fallback(
        read_table(spark, source_dir, "landed_files"), LOYALTY_FEEDS
    )
    files = materialise(validated.filter(col("outcome") == "loaded"), "feed")
    purchases, preferences, affinity = (
        landing.staged_records(files.filter(col("feed") == feed), feed)
        for feed in LOYALTY_FEEDS
    )
    arrival_order = struct("upload_id", "record_number")
    preference_updates = preferences.withColumns(
        {"preference_id": arrival_order, "product_id": lit(None)}
    )
    recommendations = loyalty.build_recommendations(
        loyalty.segment_customers(
            loyalty.summarise_purchases(purchases, as_of, lookback_days)
        ),
        reminders.describe_schedules(
            reminders.get_current_settings(preference_updates)
        ),
        loyalty.top_add_ons(affinity.withColumn("feed_row", arrival_order)),
        as_of,
    )
    return _publish_with_export(
        loyalty.get_top_overall(recommendations, limit),
        "partner_loyalty_recommendations",
        output_dir,
    )


def _publish_with_export(
    ranked: DataFrame, name: str, output_dir: str | None
) -> DataFrame:
    with Warehouse(ranked.sparkSession, output_dir).release() as release:
        published = release.replace(name, ranked, skip_empty=True)
        release.replace(f"{name}_export", published, JSON, skip_empty=True)
    return published.drop("recommended_add_ons")


def recommendations_by_segment(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    segment: str | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return the top-ranked loyalty recommendations per segment."""
    recommendations = _load_recommendations(
        spark, source_dir, as_of, loyalty.LOOKBACK_DAYS
    )
    return loyalty.get_top_per_segment(recommendations, segment, limit).select(
        "segment",
        "position",
        "customer_id",
        "discount_tier",
        "reminder_channel",
        "reminder_schedule",
        "affinity_score",
        "total_spent_30d",
        "add_on_ids",
    )


def score_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each order line for follow-up and assign a tier, channel and next best action."""
    tables = read_tables(
        spark, source_dir, "order_feed", "product_catalog", "reminder_preferences"
    )
    return loyalty.score_purchases(*tables)


def baseline_recommendations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a default recommendation for each order, customer and product."""
    baseline = loyalty.baseline_recommendations(
        read_table(spark, source_dir, "order_feed")
    )
    return publish_table(baseline, "baseline_recommendations", output_dir)
