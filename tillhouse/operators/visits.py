"""Sessionisation of customer events by inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    timestamp_add,
    to_date,
    unix_seconds,
)

from tillhouse.functions.measures import is_not_true, safe_divide

SESSION_GAP_MINUTES = 30
SPAN_COLUMNS = (
    "customer_id",
    "session_start",
    "session_end",
    "event_count",
    "order_count",
)


def build_activity_spans(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate each customer's events into fixed time buckets of ``gap_minutes``.

    Events in the same bucket always belong to the same session. This limits skew: with the default
    gap, downstream windows process at most 48 rows per customer per day.
    """
    time_bucket = floor(unix_seconds("created_at") / (gap_minutes * 60))
    return (
        events.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", time_bucket)
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            count("*").alias("event_count"),
            count_if(col("event_type") == "order_create").alias("order_count"),
        )
        .select(*SPAN_COLUMNS)
    )


def _customer_time_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("session_start", "session_end")


def _is_session_start(gap_minutes: int) -> Column:
    last_seen = F.max("session_end").over(
        _customer_time_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return is_not_true(
        col("session_start") <= timestamp_add("MINUTE", lit(gap_minutes), last_seen)
    )


def sessionise(spans: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_minutes`` apart into sessions. The output can be merged again."""
    return (
        spans.withColumn("opens", _is_session_start(gap_minutes))
        .withColumn("session", count_if("opens").over(_customer_time_window()))
        .groupBy("customer_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("order_count").alias("order_count"),
        )
        .select(*SPAN_COLUMNS)
    )


def with_conversion(spans: DataFrame) -> DataFrame:
    return spans.select(*SPAN_COLUMNS, (col("order_count") > 0).alias("converted"))


def compute_daily_conversion(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute orders placed divided by sessions started per ``day``. ``gap_minutes`` must divide a day evenly."""
    if 24 * 60 % gap_minutes:
        raise ValueError("slots would cross midnight: the gap must divide a day evenly")
    return (
        build_activity_spans(events, gap_minutes)
        .withColumn("opens", _is_session_start(gap_minutes))
        .groupBy(to_date("session_start").alias("day"))
        .agg(
            safe_divide(F.sum("order_count"), count_if("opens")).alias(
                "conversion_rate"
            )
        )
    )
