"""Support contact metrics: agent badge coverage, resolution outcomes and customer satisfaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    lower,
    to_date,
)

from tillhouse.functions.measures import is_true, safe_divide
from tillhouse.functions.text import trimmed
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.operators.sequences import SkewAwareWindow

OPEN_BADGE_EXPIRY = datetime(2999, 12, 31)


def _is_resolved() -> Column:
    return is_true(lower("resolution_status") == "resolved")


def _get_badge_validity_periods(badges: DataFrame) -> DataFrame:
    """Return badges with a non-empty validity period, from ``awarded_at`` (inclusive) to ``expires_at`` (exclusive)."""
    return (
        badges.withColumn(
            "expires_at", coalesce("expires_at", timestamp_literal(OPEN_BADGE_EXPIRY))
        )
        .filter(col("csr_id").isNotNull() & (col("awarded_at") < col("expires_at")))
        .select("csr_id", "badge_type", "awarded_at", "expires_at")
    )


def join_contacts_with_badges(contacts: DataFrame, badges: DataFrame) -> DataFrame:
    """Left join each contact to the badges that were active for its agent at the time of the contact.

    Badges are first expanded to the days on which their agent worked. Adding the day to the join key
    limits the range join to that day's badges and spreads a high-volume agent's contacts across tasks.
    """
    dated_contacts = contacts.withColumn("day", to_date("interaction_ts"))
    daily_badges = (
        join_dimension(
            _get_badge_validity_periods(badges),
            dated_contacts.select("csr_id", "day").distinct(),
            "csr_id",
            "inner",
        )
        .filter(col("day").between(to_date("awarded_at"), to_date("expires_at")))
        .withColumnsRenamed({"csr_id": "holder_id", "day": "held_on"})
    )
    same_agent_and_day = (col("csr_id") == col("holder_id")) & (
        col("day") == col("held_on")
    )
    is_badge_active = (col("interaction_ts") >= col("awarded_at")) & (
        col("interaction_ts") < col("expires_at")
    )
    return dated_contacts.join(
        daily_badges, same_agent_and_day & is_badge_active, "left"
    ).select(
        "interaction_id",
        "order_id",
        "csr_id",
        "interaction_ts",
        "resolution_minutes",
        "badge_type",
        col("holder_id").isNotNull().cast("int").alias("badge_active_flag"),
        _is_resolved().cast("int").alias("resolved_flag"),
    )


def compute_daily_support_signals(contacts: DataFrame, badges: DataFrame) -> DataFrame:
    """Compute daily badge coverage, mean resolution time and resolution success rate.

    Equivalent to averaging over ``join_contacts_with_badges``, but avoids the join. Awards count +1
    and expiries -1 on each agent's timeline, so the running total at a contact is the number of
    active badges. That count, with a minimum of 1, is the contact's weight.
    """
    validity_periods = _get_badge_validity_periods(badges)
    timeline = union_by_name(
        [
            contacts.filter(col("interaction_ts").isNotNull()).select(
                "csr_id",
                col("interaction_ts").alias("moment"),
                "resolution_minutes",
                _is_resolved().alias("is_resolved"),
            ),
            validity_periods.select(
                "csr_id", col("awarded_at").alias("moment"), lit(1).alias("change")
            ),
            validity_periods.select(
                "csr_id", col("expires_at").alias("moment"), lit(-1).alias("change")
            ),
        ]
    )
    totals_by_timestamp = timeline.groupBy("csr_id", "moment").agg(
        F.sum("change").alias("change"),
        F.count("is_resolved").alias("contacts"),
        count_if("is_resolved").alias("resolved"),
        F.count("resolution_minutes").alias("timed"),
        F.sum("resolution_minutes").alias("minutes"),
    )

    def weighted_sum(name: str) -> Column:
        return F.sum(greatest("badges", lit(1)) * col(name))

    return (
        SkewAwareWindow(timeline, ["csr_id"], ["moment"])
        .scan(totals_by_timestamp, totals={"badges": col("change")})
        .filter(col("contacts") > 0)
        .groupBy(to_date("moment").alias("metric_date"))
        .agg(
            safe_divide(
                F.sum(col("badges") * col("contacts")), weighted_sum("contacts")
            ).alias("csr_badge_coverage"),
            safe_divide(weighted_sum("minutes"), weighted_sum("timed")).alias(
                "avg_resolution_minutes"
            ),
            safe_divide(weighted_sum("resolved"), weighted_sum("contacts")).alias(
                "resolution_success_rate"
            ),
        )
    )


def compute_mean_resolution_minutes(contacts: DataFrame) -> DataFrame:
    """Compute ``mean_minutes`` per customer, excluding contacts without a resolution time."""
    return (
        contacts.filter(
            col("customer_id").isNotNull() & col("resolution_minutes").isNotNull()
        )
        .groupBy("customer_id")
        .agg(avg("resolution_minutes").alias("mean_minutes"))
    )


def compute_satisfaction_index(
    contacts: DataFrame, neutral_weight: float = 50.0
) -> DataFrame:
    """Compute CSAT per day and channel as the mean of positive (100), neutral (``neutral_weight``) and negative (0)."""
    if not 0 < neutral_weight < 100:
        raise ValueError("the neutral weight must lie strictly between 0 and 100")
    weights = {"positive": 100.0, "neutral": neutral_weight, "negative": 0.0}
    counts = {name: count_if(col("sentiment") == name) for name in weights}
    weighted_total = sum(counts[name] * weight for name, weight in weights.items())
    return (
        contacts.withColumn("sentiment", lower(trimmed("sentiment")))
        .filter(col("interaction_ts").isNotNull() & col("sentiment").isin(*weights))
        .groupBy(to_date("interaction_ts").alias("metric_date"), "channel")
        .agg(
            *[count.alias(f"{name}_count") for name, count in counts.items()],
            safe_divide(weighted_total, F.count("*")).alias("csat_index"),
        )
    )
