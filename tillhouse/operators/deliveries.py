"""Delivery SLA metrics per parcel, distributor and stockist. Repeated delivery reports are not deduplicated."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    percentile_approx,
    to_date,
    unix_micros,
    when,
)

from tillhouse.functions.measures import is_true, round_money, fraction_where
from tillhouse.functions.text import empty_to_null
from tillhouse.functions.times import to_utc
from tillhouse.operators.joins import tiled_left_join, join_dimension
from tillhouse.operators.listing import ListingSpec
from tillhouse.operators.ranking import first_per_key

PENALTY_PER_DAY = Decimal(25)
ON_TIME_TARGET = 0.9

LOGISTICS_FILTERS = ("distributor_id", "stockist_id", "region", "sla_breach_flag")
LOGISTICS_LISTING = ListingSpec(
    sortable=(
        "snapshot_date",
        "sla_breach_flag",
        "inventory_days_on_hand",
        "on_time_percentage",
    ),
    default_sort="snapshot_date:desc",
    key=("snapshot_date", "distributor_id", "stockist_id"),
)


def is_delivered_on_time() -> Column:
    """Return whether the parcel arrived by the promised time, or false if either timestamp is null."""
    return is_true(col("actual_delivery_ts") <= col("promised_delivery_ts"))


def is_reported_on_time() -> Column:
    """Return whether the carrier's status is on time. The ``_`` wildcard also matches ``ON TIME`` and ``on-time``."""
    return is_true(col("delivery_status").ilike("%on_time%"))


def add_delivery_features(deliveries: DataFrame) -> DataFrame:
    """Add ``sla_met``, ``delay_days`` and ``missing_distributor_flag`` to each parcel.

    An undelivered parcel misses its SLA with a delay of zero. A delivered parcel without a due
    date misses it with a null delay.
    """
    days_late = datediff("actual_delivery_date", "sla_due_date")
    has_no_delay = col("actual_delivery_date").isNull() | (days_late < 0)
    return deliveries.withColumns(
        {
            "sla_met": is_true(days_late <= 0),
            "delay_days": when(has_no_delay, 0).otherwise(days_late),
            "missing_distributor_flag": empty_to_null("distributor_id")
            .isNull()
            .cast("int"),
        }
    )


def get_parcels_with_due_date(deliveries: DataFrame) -> DataFrame:
    """Return the parcels that have an SLA due date, with delivery features added."""
    return add_delivery_features(deliveries.filter(col("sla_due_date").isNotNull()))


def compute_service_metrics(
    deliveries: DataFrame, penalty_per_day: Decimal = PENALTY_PER_DAY
) -> DataFrame:
    """Aggregate SLA adherence, delay and penalty per distributor, zone and day.

    Parcels are grouped by delivery date, or by due date if they are still undelivered.
    """
    return (
        get_parcels_with_due_date(deliveries)
        .groupBy(
            coalesce(empty_to_null("distributor_id"), lit("UNASSIGNED")).alias(
                "distributor_id"
            ),
            "delivery_zone",
            coalesce("actual_delivery_date", "sla_due_date").alias("delivery_day"),
        )
        .agg(
            count("*").alias("total_deliveries"),
            count_if("sla_met").alias("sla_met_deliveries"),
            fraction_where(col("sla_met")).alias("sla_adherence_rate"),
            F.sum("delay_days").alias("total_delay_days"),
            avg("delay_days").alias("avg_delay_days"),
            avg("missing_distributor_flag").alias("unlinked_order_pct"),
            round_money(F.sum("delay_days") * penalty_per_day).alias(
                "delay_penalty_amount"
            ),
        )
    )


def _get_delivered_parcels(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(col("actual_delivery_ts").isNotNull()).withColumns(
        {
            "snapshot_date": to_date("actual_delivery_ts"),
            "distributor_id": empty_to_null("distributor_id"),
        }
    )


def _enrich_routes(routes: DataFrame, distributors: DataFrame) -> DataFrame:
    """Add each route's distributor name, region and penalty, and flag on-time rates below the target."""
    distributor_lookup = distributors.select(
        "distributor_id", "distributor_name", col("zone").alias("region")
    )
    is_breach = is_true(col("on_time_percentage") < ON_TIME_TARGET)
    return join_dimension(routes, distributor_lookup, "distributor_id").select(
        "snapshot_date",
        "distributor_id",
        "stockist_id",
        "distributor_name",
        "stockist_name",
        "region",
        "on_time_percentage",
        ((1 - col("on_time_percentage")) * 100).alias("penalty_amount"),
        is_breach.alias("sla_breach_flag"),
        when(is_breach, "On-time delivery below SLA")
        .otherwise("")
        .alias("breach_reason"),
        "inventory_days_on_hand",
    )


def logistics_sla(
    deliveries: DataFrame, inventory: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Compute the on-time rate per day, distributor and stockist, with the maximum days on hand across all dates.

    ``distributors`` must have one row per distributor.
    """
    routes = (
        _get_delivered_parcels(deliveries)
        .groupBy("snapshot_date", "distributor_id", "stockist_id")
        .agg(fraction_where(is_reported_on_time()).alias("on_time_percentage"))
    )
    stockists = inventory.groupBy("stockist_id", "distributor_id").agg(
        F.max("stockist_name").alias("stockist_name"),
        F.max("inventory_days_on_hand").alias("inventory_days_on_hand"),
    )
    return _enrich_routes(
        join_dimension(routes, stockists, ["stockist_id", "distributor_id"]),
        distributors,
    )


def logistics_snapshot(
    deliveries: DataFrame, inventory: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Compute a stricter, daily variant of ``logistics_sla``.

    Parcels without a distributor or stockist are excluded. A status must contain the exact text ``on_time``
    to count as on time, and null statuses are ignored. Days on hand come only from that day's inventory count.
    """
    route_keys = ["snapshot_date", "distributor_id", "stockist_id"]
    routes = (
        _get_delivered_parcels(deliveries)
        .filter(col("distributor_id").isNotNull() & col("stockist_id").isNotNull())
        .groupBy(*route_keys)
        .agg(
            avg(col("delivery_status").contains("on_time").cast("int")).alias(
                "on_time_percentage"
            )
        )
    )
    daily_inventory = inventory.withColumnRenamed("inventory_date", "snapshot_date")
    latest_inventory = first_per_key(daily_inventory, route_keys, [desc("feed_row")])
    days_on_hand = latest_inventory.select(
        *route_keys, "stockist_name", "inventory_days_on_hand"
    )
    return _enrich_routes(routes.join(days_on_hand, route_keys, "left"), distributors)


def find_orders_at_risk(
    order_lines: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    deliveries: DataFrame,
    as_of: datetime,
    lookback_days: int = 3,
) -> DataFrame:
    """Join each order fact row to its order's recent late deliveries, sorted by longest delay first."""
    start_date = to_utc(as_of).date() - timedelta(days=lookback_days)
    late_deliveries = (
        add_delivery_features(deliveries)
        .filter((col("actual_delivery_date") >= start_date) & (col("delay_days") > 0))
        .select(
            "order_id",
            empty_to_null("distributor_id").alias("distributor_id"),
            "delivery_zone",
            "actual_delivery_date",
            "sla_due_date",
            "delay_days",
        )
    )
    affected_lines = order_lines.select("feed_row", "order_id", "product_id").join(
        late_deliveries, "order_id"
    )
    affected_lines = tiled_left_join(
        affected_lines, payments.select("order_id", "payment_id"), "order_id"
    )
    affected_lines = join_dimension(
        affected_lines, products.select("product_id", "category"), "product_id"
    )
    report = affected_lines.select(
        "order_id", "category", *late_deliveries.drop("order_id").columns
    )
    return report.orderBy(desc("delay_days"), "order_id", "category")


def compute_delivery_hours(deliveries: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the exact mean and approximate p50, p90 and p99 hours from shipping to delivery per carrier and zone.

    The relative rank error of each percentile is at most ``1 / accuracy``.
    """
    hours = (
        unix_micros("actual_delivery_ts") - unix_micros("shipped_at")
    ) / 3_600_000_000
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    return (
        deliveries.filter(col("actual_delivery_ts") >= col("shipped_at"))
        .groupBy("delivery_partner", "delivery_zone")
        .agg(
            count("*").alias("deliveries"),
            avg(hours).alias("avg_hours"),
            percentile_approx(hours, list(quantiles.values()), accuracy).alias(
                "percentiles"
            ),
        )
        .withColumns(
            {name: col("percentiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("percentiles")
    )
