"""Trust jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.operators import support, trust
from tillhouse.session import run_concurrently
from tillhouse.sources.formats import CSV
from tillhouse.sources.storage import materialise
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import publish_table

_SCORE_COLUMNS = (
    "overall_trust_score",
    "trust_score_rolling_30d",
    "trust_health_status",
    "breach_flag",
)


def join_support_with_badges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each support interaction with its resolution status and the badges its agent held at the time."""
    return support.join_contacts_with_badges(
        *read_tables(spark, source_dir, "support_interactions", "csr_badges")
    )


def csat_index(
    spark: SparkSession, source_dir: str, *, neutral_weight: float = 50.0
) -> DataFrame:
    """Return the customer satisfaction (CSAT) index, from 0 to 100, per day and support channel."""
    return support.compute_satisfaction_index(
        read_table(spark, source_dir, "support_interactions"), neutral_weight
    )


def daily_delivery_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order count, delivery count and on-time rate per day."""
    return trust.compute_daily_delivery_signals(
        *read_tables(spark, source_dir, "order_feed", "delivery_feed")
    )


def daily_support_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return badge coverage, resolution time and resolution success per day."""
    return support.compute_daily_support_signals(
        *read_tables(spark, source_dir, "support_interactions", "csr_badges")
    )


def _build_signal_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    delivery_signals, support_signals = run_concurrently(
        spark,
        lambda: daily_delivery_signals(spark, source_dir),
        lambda: daily_support_signals(spark, source_dir),
    )
    return trust.build_signal_rollups(delivery_signals, support_signals)


def trust_signal_rollups(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily delivery and support signals with rolling averages and threshold flags."""
    return publish_table(
        _build_signal_rollups(spark, source_dir), "trust_signal_rollups", output_dir
    )


def daily_trust_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    weights: Sequence[float] = trust.DEFAULT_WEIGHTS,
    limit_minutes: float = trust.MAX_RESOLUTION_MINUTES,
) -> DataFrame:
    """Publish daily trust scores with their input signals, unless the result is empty, and return the scores."""
    scores = trust.daily_scores(
        _build_signal_rollups(spark, source_dir), as_of, weights, limit_minutes
    )
    published = publish_table(scores, "daily_trust_scores", output_dir, skip_empty=True)
    return published.select(
        "metric_date",
        "orders_count",
        "deliveries_count",
        *_SCORE_COLUMNS,
        "last_refreshed_at",
    )


def trust_badges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer-facing trust badge for each day."""
    support_signals = materialise(daily_support_signals(spark, source_dir))
    rollups = trust.build_signal_rollups(
        daily_delivery_signals(spark, source_dir), support_signals
    )
    return trust.assign_trust_badges(
        trust.daily_scores(rollups, DEFAULT_AS_OF), support_signals
    )


def export_trust_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = trust.REPORT_DAYS,
) -> DataFrame:
    """Export the latest ``days`` days of trust scores to CSV and return the main columns, read back from the export."""
    report = trust.get_latest_report(
        trust.daily_scores(_build_signal_rollups(spark, source_dir), as_of), days
    )
    return publish_table(report, "trust_report", output_dir, file_format=CSV).select(
        "metric_date",
        "on_time_delivery_rate",
        "csr_badge_coverage",
        "avg_resolution_minutes",
        *_SCORE_COLUMNS,
    )


def customer_trust_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily delivery and support scores per customer, with a rolling composite score and goodwill actions."""
    tables = read_tables(
        spark, source_dir, "delivery_feed", "support_interactions", "csr_badges"
    )
    return trust.compute_customer_scores(*tables)


def customer_delivery_trust(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the line-weighted delivery score and the support score per customer and delivery day."""
    tables = read_tables(
        spark, source_dir, "delivery_feed", "order_feed", "support_interactions"
    )
    return publish_table(
        trust.customer_delivery_trust(*tables), "customer_delivery_trust", output_dir
    )


def list_trust_scores(
    spark: SparkSession,
    source_dir: str,
    *,
    customer_id: int | None = None,
    badge: str | None = None,
    breached: bool | None = None,
    start: date | None = date(2025, 2, 1),
    end: date | None = date(2025, 5, 31),
    min_score: float | None = 0.31,
    max_score: float | None = 0.93,
    sort: str | None = None,
    page: int = 2,
    size: int = 25,
) -> DataFrame:
    """Return one page of the filtered customer trust scores, with the total row count across all pages."""
    filtered_scores = trust.find_customer_scores(
        customer_trust_scores(spark, source_dir),
        customer_id=customer_id,
        badge=badge,
        breached=breached,
        start=start,
        end=end,
        min_score=min_score,
        max_score=max_score,
    )
    listing_df = filtered_scores.drop(
        "delivery_score", "support_score", "breach_reason", "goodwill_actions"
    )
    return trust.TRUST_LISTING.page(materialise(listing_df), sort, page, size).drop(
        "row_position"
    )
