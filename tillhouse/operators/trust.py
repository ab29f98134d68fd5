"""Daily trust scores at shop and customer level.

Rolling means are row-based, not calendar-based: days without activity have no row. The daily
windows run in a single partition, which is safe because there is at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    floor,
    greatest,
    least,
    lit,
    nullifzero,
    rint,
    row_number,
    sequence,
    to_date,
    try_divide,
    when,
)

from tillhouse.functions.measures import (
    clamp_rate,
    is_true,
    null_to_zero,
    safe_divide,
    fraction_where,
)
from tillhouse.functions.text import first_matching_label
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.deliveries import (
    ON_TIME_TARGET,
    is_delivered_on_time,
    is_reported_on_time,
)
from tillhouse.operators.joins import explode_sequence
from tillhouse.operators.listing import (
    ListingSpec,
    parse_positive_int,
    where_between,
    where_equal,
)
from tillhouse.operators.support import compute_mean_resolution_minutes
from tillhouse.sources.storage import materialise

# Weights of on-time delivery, badge coverage and resolution time in the daily score.
DEFAULT_WEIGHTS = (0.5, 0.3, 0.2)

# SLA thresholds. A day that misses any of the first three is flagged as a breach.
MIN_ON_TIME_RATE = 0.95
MIN_BADGE_COVERAGE = 0.75
MAX_RESOLUTION_MINUTES = 30
MIN_RESOLUTION_SUCCESS = 0.9

NEUTRAL_SUPPORT_SCORE = 0.5
MIN_CUSTOMER_BLEND = 0.4
REPORT_DAYS = 30

TRUST_LISTING = ListingSpec(
    sortable=("score_date", "composite_trust_score", "customer_id"),
    default_sort="score_date:desc",
    key=("customer_id", "row_position"),
)


def compute_daily_delivery_signals(
    order_lines: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute the order count, delivery count and on-time rate per day.

    Parcels are attributed to their delivery date. Undelivered parcels and orders without parcels
    fall back to the order date. Parcels with no matching order are excluded.
    """
    orders = (
        order_lines.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(to_date(F.min("order_date")).alias("order_day"))
    )
    delivery_counts = deliveries.groupBy(
        "order_id", to_date("actual_delivery_ts").alias("arrival_day")
    ).agg(
        count("*").alias("parcels"), count_if(is_delivered_on_time()).alias("punctual")
    )
    return (
        orders.join(delivery_counts, "order_id", "left")
        .withColumn("metric_date", coalesce("arrival_day", "order_day"))
        .filter(col("metric_date").isNotNull())
        .groupBy("metric_date")
        .agg(
            count_distinct("order_id").alias("orders_count"),
            null_to_zero(F.sum("parcels")).alias("deliveries_count"),
            safe_divide(F.sum("punctual"), F.sum("parcels")).alias(
                "on_time_delivery_rate"
            ),
        )
    )


def _rolling_mean(measure: Column | str, window_size: int) -> Column:
    return avg(null_to_zero(measure)).over(
        Window.orderBy("metric_date").rowsBetween(1 - window_size, 0)
    )


def build_signal_rollups(
    delivery_signals: DataFrame, support_signals: DataFrame
) -> DataFrame:
    """Join the daily delivery and support signals, adding rolling means and threshold flags.

    A missing measure is reported and averaged as 0, but its flag stays null and its
    ``*_data_available`` column is false.
    """

    def fill_zero(name: str) -> Column:
        return null_to_zero(name).alias(name)

    on_time_rate = col("on_time_delivery_rate")
    coverage = col("csr_badge_coverage")
    resolution_minutes = col("avg_resolution_minutes")
    return delivery_signals.join(support_signals, "metric_date", "full").select(
        "metric_date",
        fill_zero("orders_count"),
        fill_zero("deliveries_count"),
        fill_zero("on_time_delivery_rate"),
        _rolling_mean(on_time_rate, 7).alias("on_time_rate_rolling_7d"),
        _rolling_mean(on_time_rate, 30).alias("on_time_rate_rolling_30d"),
        (on_time_rate < MIN_ON_TIME_RATE).alias("on_time_below_threshold"),
        fill_zero("csr_badge_coverage"),
        _rolling_mean(coverage, 30).alias("csr_badge_coverage_rolling_30d"),
        (coverage < MIN_BADGE_COVERAGE).alias("csr_badge_below_threshold"),
        fill_zero("avg_resolution_minutes"),
        _rolling_mean(resolution_minutes, 30).alias(
            "avg_resolution_minutes_rolling_30d"
        ),
        (resolution_minutes > MAX_RESOLUTION_MINUTES).alias(
            "resolution_above_threshold"
        ),
        fill_zero("resolution_success_rate"),
        _rolling_mean("resolution_success_rate", 30).alias(
            "resolution_success_rate_rolling_30d"
        ),
        on_time_rate.isNotNull().alias("delivery_data_available"),
        coverage.isNotNull().alias("csr_data_available"),
        resolution_minutes.isNotNull().alias("support_data_available"),
    )


def daily_scores(
    rollups: DataFrame,
    as_of: datetime,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    max_resolution_minutes: float = MAX_RESOLUTION_MINUTES,
) -> DataFrame:
    """Add the trust score (0 to 100), its rolling mean, a health status and a breach flag to the rollups.

    The weights are normalised to sum to 1; the defaults apply if their sum is not positive. Scores
    stay in whole hundredths until the end, so floating-point error cannot affect rounding ties in the rolling mean.
    """
    if max_resolution_minutes <= 0:
        raise ValueError("the resolution limit must be positive")
    if sum(weights) <= 0:
        weights = DEFAULT_WEIGHTS
    delivery_weight, badge_weight, resolution_weight = (
        weight / sum(weights) for weight in weights
    )
    raw_score = 100 * (
        clamp_rate(null_to_zero("on_time_delivery_rate")) * delivery_weight
        + clamp_rate(null_to_zero("csr_badge_coverage")) * badge_weight
        + clamp_rate(
            1 - null_to_zero("avg_resolution_minutes") / max_resolution_minutes
        )
        * resolution_weight
    )
    score_hundredths = rint(raw_score * 100)
    score = score_hundredths / 100
    is_breach = (
        col("on_time_below_threshold")
        | col("csr_badge_below_threshold")
        | col("resolution_above_threshold")
    )
    availability_columns = [
        name for name in rollups.columns if name.endswith("_data_available")
    ]
    return rollups.select(
        *rollups.drop(*availability_columns).columns,
        score.alias("overall_trust_score"),
        (rint(_rolling_mean(score_hundredths, 30)) / 100).alias(
            "trust_score_rolling_30d"
        ),
        first_matching_label(
            {"healthy": score >= 90, "monitor": score >= 75}, "critical"
        ).alias("trust_health_status"),
        is_true(is_breach).alias("breach_flag"),
        *availability_columns,
        timestamp_literal(as_of).alias("last_refreshed_at"),
    )


def assign_trust_badges(scores: DataFrame, support_signals: DataFrame) -> DataFrame:
    """Assign each day's customer-facing badge. Platinum uses the 30-day rolling score, the others the daily score."""
    score = col("overall_trust_score")
    badge = first_matching_label(
        {
            "Watchlist": (score < 80) | col("breach_flag"),
            "Platinum": col("trust_score_rolling_30d") >= 95,
            "Gold": score >= 90,
        },
        "Silver",
    )
    is_low_success_rate = col("resolution_success_rate") < MIN_RESOLUTION_SUCCESS
    success_flags = support_signals.select(
        "metric_date", is_low_success_rate.alias("success_below_threshold")
    )
    daily_badges = scores.select(
        "metric_date",
        score,
        "trust_score_rolling_30d",
        "breach_flag",
        badge.alias("trust_badge"),
    )
    return daily_badges.join(success_flags, "metric_date", "left")


def get_latest_report(scores: DataFrame, days: Any = REPORT_DAYS) -> DataFrame:
    """Return the latest ``days`` scores, newest first. An invalid or non-positive value falls back to the default."""
    return scores.orderBy(desc("metric_date")).limit(
        parse_positive_int(days, REPORT_DAYS)
    )


def _breach_columns(
    is_breach: Column, reason: str, breach_action: str, default_action: str
) -> list[Column]:
    return [
        is_breach.alias("breach_flag"),
        when(is_breach, reason).otherwise("").alias("breach_reason"),
        when(is_breach, breach_action)
        .otherwise(default_action)
        .alias("goodwill_actions"),
    ]


def _support_score(max_mean_minutes: Column) -> Column:
    """Scale mean resolution time from 1 (instant) to 0 (the maximum), or return the neutral score if undefined."""
    return coalesce(
        1 - try_divide("mean_minutes", max_mean_minutes), lit(NEUTRAL_SUPPORT_SCORE)
    )


def compute_customer_scores(
    deliveries: DataFrame, contacts: DataFrame, badges: DataFrame, window_size: int = 14
) -> DataFrame:
    """Compute a rolling composite score per customer, delivery date and badge awarded from their feedback.

    The badge fan-out can produce very many rows per customer. The window therefore runs over the
    daily aggregates, and each row's position and composite score are derived from the row count per day.
    """
    mean_minutes = compute_mean_resolution_minutes(contacts)
    max_mean_minutes = mean_minutes.agg(
        coalesce(nullifzero(F.max("mean_minutes")), lit(1.0))
    ).scalar()
    date_window = Window.partitionBy("customer_id").orderBy("score_date")
    blended_score = (col("delivery_score") + col("support_score")) / 2
    customer_days = (
        deliveries.filter(
            col("customer_id").isNotNull() & col("actual_delivery_ts").isNotNull()
        )
        .groupBy("customer_id", to_date("actual_delivery_ts").alias("score_date"))
        .agg(fraction_where(is_delivered_on_time()).alias("delivery_score"))
        .join(mean_minutes, "customer_id", "left")
        .withColumn("support_score", _support_score(max_mean_minutes))
        .withColumns(
            {
                "days_before": row_number().over(date_window) - 1,
                "recent_blends": collect_list(blended_score).over(
                    date_window.rowsBetween(1 - window_size, 0)
                ),
            }
        )
    )
    with_offsets = customer_days.join(
        _compute_badge_offsets(badges), "customer_id", "left"
    ).fillna({"copies": 1, "before": 0, "per_day": 1})
    position = col("days_before") * col("per_day") + col("before") + col("copy")
    exploded = explode_sequence(
        with_offsets, ["customer_id", "score_date", "csr_badge"], col("copies"), "copy"
    )
    numbered = exploded.withColumn("row_position", position)

    def get_blended_score(row_position: Column) -> Column:
        days_back = col("days_before") - floor((row_position - 1) / col("per_day"))
        return element_at("recent_blends", (-1 - days_back).cast("int"))

    window_positions = sequence(
        greatest(col("row_position") - (window_size - 1), lit(1)), "row_position"
    )
    rolling_sum = aggregate(
        window_positions, lit(0.0), lambda acc, pos: acc + get_blended_score(pos)
    )
    return numbered.select(
        "customer_id",
        col("row_position").cast("int"),
        "score_date",
        "delivery_score",
        "support_score",
        "csr_badge",
        (rolling_sum / least("row_position", lit(window_size))).alias(
            "composite_trust_score"
        ),
        *_breach_columns(
            blended_score < MIN_CUSTOMER_BLEND,
            "Low composite trust score",
            "Offer goodwill voucher",
            "Maintain standard follow-up",
        ),
    )


def _compute_badge_offsets(badges: DataFrame) -> DataFrame:
    """Compute each customer and badge type's count (``copies``), offset (``before``) and customer total (``per_day``)."""
    customer_window = Window.partitionBy("customer_id")
    running_total = F.sum("copies").over(
        customer_window.orderBy(asc_nulls_last("csr_badge"))
    )
    return (
        badges.groupBy("customer_id", col("badge_type").alias("csr_badge"))
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "before": running_total - col("copies"),
                "per_day": F.sum("copies").over(customer_window),
            }
        )
    )


def customer_delivery_trust(
    deliveries: DataFrame, order_lines: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compute the on-time rate per customer and delivery date, weighting each parcel by its order's line count.

    The support score is relative to the highest mean resolution time among customers with a delivery.
    """
    delivery_counts = (
        deliveries.filter(col("actual_delivery_ts").isNotNull())
        .groupBy("order_id", to_date("actual_delivery_ts").alias("score_date"))
        .agg(
            count("*").alias("parcels"),
            count_if(is_reported_on_time()).alias("punctual"),
        )
    )
    weight = col("lines")
    customer_days = materialise(
        order_lines.groupBy("order_id", "customer_id")
        .agg(count("*").alias("lines"))
        .join(delivery_counts, "order_id")
        .groupBy("customer_id", "score_date")
        .agg(
            safe_divide(
                F.sum(weight * col("punctual")), F.sum(weight * col("parcels"))
            ).alias("delivery_score")
        )
        .join(compute_mean_resolution_minutes(contacts), "customer_id", "left")
    )
    return customer_days.select(
        "customer_id",
        "score_date",
        "delivery_score",
        _support_score(customer_days.agg(F.max("mean_minutes")).scalar()).alias(
            "support_score"
        ),
        *_breach_columns(
            col("delivery_score") < ON_TIME_TARGET,
            "Delivery SLA breached",
            "Offer expedited shipping credit",
            "Maintain regular cadence",
        ),
    )


def find_customer_scores(
    scores: DataFrame,
    *,
    customer_id: int | None = None,
    badge: str | None = None,
    breached: bool | None = None,
    start: date | None = None,
    end: date | None = None,
    min_score: float | None = None,
    max_score: float | None = None,
) -> DataFrame:
    """Filter the output of ``compute_customer_scores``. Ranges are inclusive, and a score bound of 0 is ignored."""
    scores = where_equal(
        scores, customer_id=customer_id, csr_badge=badge, breach_flag=breached
    )
    scores = where_between(scores, "score_date", start, end)
    return where_between(
        scores, "composite_trust_score", min_score or None, max_score or None
    )
