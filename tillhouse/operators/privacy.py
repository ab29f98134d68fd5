"""PII tokenisation and differentially private counts for sharing customer data with analysts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    log1p,
    lower,
    rint,
    signum,
    struct,
    to_date,
    to_json,
    when,
)

from tillhouse.functions.hashing import hmac_sha256, hash_to_unit_interval
from tillhouse.functions.measures import null_to_zero
from tillhouse.functions.text import empty_to_null, allowed_or_default, trimmed
from tillhouse.operators.customers import CONTACT_FIELDS

# Event types that are reported individually. All others are grouped under OTHER_EVENTS.
REPORTED_EVENT_TYPES = (
    "page_view",
    "product_view",
    "search",
    "cart_add",
    "cart_set",
    "cart_remove",
    "cart_clear",
    "cart_to_wishlist",
    "wishlist_to_cart",
    "wishlist_remove",
    "coupon_check",
    "checkout_started",
    "order_create",
    "order_update",
    "review_create",
)
OTHER_EVENTS = "other"
UNKNOWN_REGION = "unknown"
PRIVACY_UNIT = "customer_day"


@dataclass(frozen=True)
class ReportingDomain:
    """The days, regions and event types covered by a differentially private release.

    These must be fixed in advance, because deriving them from the data would leak information.
    """

    first_day: date
    days: int
    regions: Sequence[str]
    event_types: Sequence[str] = REPORTED_EVENT_TYPES


def tokenise_pii(customers: DataFrame, secret: str) -> DataFrame:
    """Drop customer names and replace each contact field with an HMAC token.

    Values are trimmed and lowercased before hashing, so analysts can still find shared addresses.
    The field name is included in the hash, so tokens do not match across fields.
    """

    def tokenise_field(name: str) -> Column:
        normalised = empty_to_null(lower(trimmed(name)))
        return hmac_sha256(concat(lit(f"{name}:"), normalised), secret).alias(
            f"{name}_token"
        )

    return customers.select(
        "customer_id", *map(tokenise_field, CONTACT_FIELDS), "region", "signup_date"
    )


def compute_bounded_behaviour_counts(
    events: DataFrame,
    customers: DataFrame,
    domain: ReportingDomain,
    max_daily_weight: float,
) -> DataFrame:
    """Count events by day, type and region, capping each customer's daily contribution at ``max_daily_weight``.

    No event in the period is dropped: a customer's events on a day over the cap are scaled down
    proportionally, and unlisted regions map to unknown. Each anonymous event is its own privacy unit.
    """
    event_type = allowed_or_default(
        lower(trimmed("event_type")), domain.event_types, OTHER_EVENTS
    )
    event_time = col("created_at")
    customer_counts = (
        events.filter(
            (event_time >= domain.first_day)
            & (event_time < domain.first_day + timedelta(domain.days))
        )
        .groupBy(
            "customer_id",
            to_date(event_time).alias("event_day"),
            event_type.alias("event_type"),
        )
        .agg(count("*").alias("events"))
    )
    daily_total = F.sum("events").over(Window.partitionBy("customer_id", "event_day"))
    events_per_unit = when(col("customer_id").isNull(), 1).otherwise(daily_total)
    return (
        customer_counts.withColumn(
            "weight",
            col("events") * least(max_daily_weight / events_per_unit, lit(1.0)),
        )
        .join(customers.select("customer_id", "region"), "customer_id", "left")
        .groupBy(
            "event_day",
            "event_type",
            allowed_or_default("region", domain.regions, UNKNOWN_REGION).alias(
                "region"
            ),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def private_behaviour_counts(
    events: DataFrame,
    customers: DataFrame,
    domain: ReportingDomain,
    secret: str,
    epsilon: float = 1.0,
    max_daily_weight: float = 5.0,
) -> DataFrame:
    """Apply the Laplace mechanism to the output of ``compute_bounded_behaviour_counts``.

    The release is ``epsilon``-differentially private for its ``privacy_unit``: one customer's events
    on one day. The bound across all of a customer's events is ``epsilon_per_customer``. Every cell in
    the domain is published, including empty ones, so the presence of a row reveals nothing. Noise is
    derived from an HMAC of the cell key, so task retries produce the same values. The secret must
    never be reused.

    ``noisy_count`` can be negative, which keeps sums over cells unbiased. ``shown_count`` is clamped at 0.
    """
    if min(epsilon, max_daily_weight, domain.days) <= 0:
        raise ValueError(
            "epsilon, the daily weight and the number of days must be positive"
        )
    cell_keys = ["event_day", "event_type", "region"]
    grid = (
        events.sparkSession.range(domain.days)
        .select(
            date_add(lit(domain.first_day), col("id").cast("int")).alias("event_day")
        )
        .withColumn(
            "event_type", explode(lit(sorted({*domain.event_types, OTHER_EVENTS})))
        )
        .withColumn("region", explode(lit(sorted({*domain.regions, UNKNOWN_REGION}))))
    )
    noise_scale = max_daily_weight / epsilon
    centred_uniform = (
        hash_to_unit_interval(hmac_sha256(to_json(struct(*cell_keys)), secret)) - 0.5
    )
    noise = -noise_scale * signum("centred") * log1p(-2 * F.abs("centred"))
    noisy_count = rint(null_to_zero("weight") + noise).cast("bigint")
    return (
        grid.join(
            compute_bounded_behaviour_counts(
                events, customers, domain, max_daily_weight
            ),
            cell_keys,
            "left",
        )
        .withColumn("centred", centred_uniform)
        .select(
            *cell_keys,
            noisy_count.alias("noisy_count"),
            greatest(noisy_count, lit(0)).alias("shown_count"),
            lit(PRIVACY_UNIT).alias("privacy_unit"),
            lit(float(epsilon)).alias("epsilon"),
            lit(float(epsilon * domain.days)).alias("epsilon_per_customer"),
            lit(float(noise_scale)).alias("noise_scale"),
        )
    )
