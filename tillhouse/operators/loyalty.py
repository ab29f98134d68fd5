"""Loyalty segments, add-on suggestions and follow-up recommendations."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    md5,
    mode,
    sort_array,
    struct,
    when,
)

from tillhouse.domain import DEFAULT_CHANNEL, DEFAULT_FREQUENCY
from tillhouse.functions.json_text import to_json_with_nulls
from tillhouse.functions.measures import round_money, nan_to_null, null_to_zero
from tillhouse.functions.patches import first_non_null
from tillhouse.functions.text import first_matching_label
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.orders import units
from tillhouse.operators.ranking import first_per_key, top_per_key, top_rows

LOOKBACK_DAYS = 45
DEFAULT_SEGMENT = "generalist"

# Minimum recent spend for each segment.
SEGMENTS = {"high_value": 500, "growth": 200, "emerging": 100}
# (minimum recent spend, minimum order count) for each discount tier; meeting either one qualifies.
DISCOUNT_TIERS = {"tier_1": (500, 6), "tier_2": (250, 4), "tier_3": (100, 2)}
# (maximum score, action) for each follow-up tier.
FOLLOW_UPS = {
    "bronze": (1.0, "show_loyalty_badge"),
    "silver": (1.5, "send_reminder"),
    "gold": (3.0, "offer_discount"),
}


def to_purchase_feed(items: DataFrame) -> DataFrame:
    """Convert order items to the partner purchase feed schema, so that either source can be summarised."""
    return items.select(
        "customer_id",
        "order_id",
        col("order_date").alias("purchase_date"),
        (null_to_zero("price") * units()).alias("purchase_amount"),
        "product_id",
        col("category").alias("product_category"),
    )


def summarise_purchases(
    purchases: DataFrame, as_of: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate each customer's spend, order count and top category since the start of the lookback window.

    The two ``_30d`` columns keep their names for dashboard compatibility, regardless of ``lookback_days``.
    """
    is_recent = col("purchase_date") >= timestamp_literal(
        as_of - timedelta(days=lookback_days)
    )
    return (
        purchases.filter(col("customer_id").isNotNull() & is_recent)
        .groupBy("customer_id")
        .agg(
            round_money(null_to_zero(F.sum("purchase_amount"))).alias(
                "total_spent_30d"
            ),
            count_distinct("order_id").alias("purchase_frequency_30d"),
            F.max("purchase_date").alias("last_purchase"),
            mode("product_category", deterministic=True).alias("top_category"),
        )
    )


def segment_customers(summary: DataFrame) -> DataFrame:
    """Add the loyalty segment and discount tier to the output of ``summarise_purchases``."""
    spend = col("total_spent_30d")
    order_count = col("purchase_frequency_30d")
    segments = {name: spend >= min_spend for name, min_spend in SEGMENTS.items()}
    tiers = {
        name: (spend >= min_spend) | (order_count >= min_orders)
        for name, (min_spend, min_orders) in DISCOUNT_TIERS.items()
    }
    return summary.withColumns(
        {
            "segment": first_matching_label(segments, "nurture"),
            "discount_tier": first_matching_label(tiers, "welcome"),
        }
    )


def top_add_ons(affinities: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each customer's top add-ons and primary add-on.

    Each attribute of the primary add-on is the highest-ranked non-null value, so nulls in the top
    row are filled from lower-ranked rows.
    """
    score = col("affinity_score")
    sort_key = struct(
        score.isNull().alias("unscored"), (-score).alias("shortfall"), "feed_row"
    )
    ranked = (
        affinities.filter(col("customer_id").isNotNull())
        .withColumn("affinity_score", nan_to_null(score))
        .withColumn("rank", sort_key)
    )
    primary_add_ons = ranked.groupBy("customer_id").agg(
        first_non_null("product_id", "rank").alias("primary_add_on_product_id"),
        first_non_null("add_on_name", "rank").alias("primary_add_on_name"),
        F.max(score).alias("affinity_score"),
        first_non_null("primary_category", "rank").alias("affinity_category"),
    )
    add_on = struct("product_id", "add_on_name", "affinity_score", "primary_category")
    add_on_lists = (
        top_per_key(
            ranked, ["customer_id"], [score.desc_nulls_last(), "feed_row"], top_n
        )
        .groupBy("customer_id")
        .agg(
            sort_array(collect_list(struct("position", add_on.alias("add_on"))))[
                "add_on"
            ].alias("best")
        )
        .select(
            "customer_id",
            array_join(col("best.product_id").cast("array<string>"), ",").alias(
                "add_on_ids"
            ),
            to_json_with_nulls(col("best")).alias("recommended_add_ons"),
        )
    )
    return primary_add_ons.join(add_on_lists, "customer_id")


def build_recommendations(
    segments: DataFrame, schedules: DataFrame, add_ons: DataFrame, as_of: datetime
) -> DataFrame:
    """Join segmented customers to their reminder schedules and add-ons, using defaults where missing."""
    defaults = {
        "reminder_channel": DEFAULT_CHANNEL,
        "reminder_schedule": "adaptive reminders",
        "add_on_ids": "",
        "recommended_add_ons": "[]",
    }
    return (
        segments.join(schedules, "customer_id", "left")
        .join(add_ons, "customer_id", "left")
        .fillna(defaults)
        .select(
            "customer_id",
            "segment",
            "discount_tier",
            "total_spent_30d",
            "purchase_frequency_30d",
            "top_category",
            "reminder_channel",
            "reminder_schedule",
            *add_ons.drop("customer_id").columns,
            timestamp_literal(as_of).alias("updated_at"),
        )
    )


def _recommendation_order() -> list[Column]:
    return [
        desc_nulls_last("affinity_score"),
        desc("total_spent_30d"),
        asc("customer_id"),
    ]


def get_top_overall(recommendations: DataFrame, limit: int = 500) -> DataFrame:
    """Return the first ``limit`` customers, sorted by segment name, then by descending affinity and spend."""
    return top_rows(recommendations, ["segment", *_recommendation_order()], limit)


def get_top_per_segment(
    recommendations: DataFrame, segment: str | None = None, limit: int = 200
) -> DataFrame:
    """Return the top customers by affinity and spend in each segment, or only in ``segment`` if given."""
    if segment:
        recommendations = recommendations.filter(col("segment") == segment)
    return top_per_key(recommendations, ["segment"], _recommendation_order(), limit)


def _recommendation_id() -> Column:
    key_parts = [
        coalesce(col(name).cast("string"), lit(""))
        for name in ("customer_id", "product_id", "order_id")
    ]
    return md5(concat_ws("-", *key_parts)).alias("recommendation_id")


def score_purchases(
    feed: DataFrame, catalogue: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Score each order line for follow-up. Scores outside all tier ranges get a null tier and action."""
    join_keys = ["customer_id", "product_id"]
    latest_preferences = first_per_key(preferences, join_keys, [desc("preference_id")])
    lines = join_dimension(
        feed,
        latest_preferences.select(
            *join_keys, "reminder_frequency", "preferred_channel"
        ),
        join_keys,
    )
    lines = lines.join(
        catalogue.select("product_id", "segment", "affinity_score"),
        "product_id",
        "left",
    )
    scored = lines.withColumn(
        "recommendation_score",
        coalesce(nan_to_null("affinity_score"), lit(0.5)) * 0.7
        + col("quantity") * 0.2
        + when(col("order_date").isNotNull(), 0.1).otherwise(0.0),
    )
    score = col("recommendation_score")
    tiers = {
        tier: score.between(0, max_score) for tier, (max_score, _) in FOLLOW_UPS.items()
    }
    actions = {action: tiers[tier] for tier, (_, action) in FOLLOW_UPS.items()}
    return scored.select(
        "feed_row",
        _recommendation_id(),
        "customer_id",
        "order_id",
        "product_id",
        coalesce("segment", lit(DEFAULT_SEGMENT)).alias("loyalty_segment"),
        score,
        when(score > 1.5, "prioritised")
        .otherwise("pending")
        .alias("recommendation_status"),
        coalesce("reminder_frequency", lit(DEFAULT_FREQUENCY)).alias(
            "reminder_frequency"
        ),
        coalesce("preferred_channel", lit(DEFAULT_CHANNEL)).alias("preferred_channel"),
        first_matching_label(tiers).alias("discount_tier"),
        first_matching_label(actions).alias("next_best_action"),
    )


def baseline_recommendations(feed: DataFrame) -> DataFrame:
    """Build one default recommendation per order, customer and product, for use until scores are available."""
    defaults = {
        "loyalty_segment": DEFAULT_SEGMENT,
        "recommendation_status": "pending",
        "recommendation_score": 0.75,
        "reminder_frequency": DEFAULT_FREQUENCY,
        "preferred_channel": DEFAULT_CHANNEL,
        "discount_tier": "silver",
        "next_best_action": "send_reminder",
    }
    return (
        feed.groupBy("customer_id", "order_id", "product_id")
        .agg(
            F.sum(units()).alias("quantity"),
            F.max("order_date").alias("recommendation_created_at"),
        )
        .select(
            _recommendation_id(),
            "*",
            *[lit(value).alias(name) for name, value in defaults.items()],
        )
    )
