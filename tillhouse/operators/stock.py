"""Inventory snapshots, stock anomalies and days of cover."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    greatest,
    lit,
    sort_array,
    timestamp_seconds,
    when,
)

from tillhouse.functions.measures import is_true, round_money, null_to_zero, safe_divide
from tillhouse.functions.parsing import parse_decimal
from tillhouse.functions.text import empty_to_null, labels, trimmed
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.orders import units
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.sequences import number_rows

MISMATCH_UNITS = 10
STALE_MINUTES = 180
AREAS_PER_DIGEST = 100_000


def get_latest_stock_counts(inventory: DataFrame) -> DataFrame:
    """Return the latest snapshot per stockist and SKU. A null date is treated as the latest."""
    newest_first = [
        desc_nulls_first("inventory_date"),
        desc_nulls_last("snapshot_id"),
        desc("feed_row"),
    ]
    return first_per_key(inventory, ["stockist_id", "sku_id"], newest_first)


def build_inventory_dimension(inventory: DataFrame) -> DataFrame:
    """Return all snapshots, flagging the latest per stockist and SKU.

    The flags are joined back on the unique ``feed_row``, so a stockist with a long history causes no skew.
    """
    latest_flags = get_latest_stock_counts(inventory).select(
        "feed_row", lit(True).alias("is_latest_snapshot")
    )
    return inventory.join(latest_flags, "feed_row", "left").select(
        "feed_row",
        "snapshot_id",
        "stockist_id",
        empty_to_null("distributor_id").alias("distributor_id"),
        "inventory_date",
        "sku_id",
        "sku_name",
        "on_hand_qty",
        "on_order_qty",
        is_true("is_latest_snapshot").alias("is_latest_snapshot"),
    )


def area_totals(inventory: DataFrame) -> DataFrame:
    """Aggregate ERP quantity, warehouse quantity and latest snapshot time per storage area. Supports streaming."""

    def sum_quantity(name: str) -> Column:
        return F.sum(null_to_zero(parse_decimal(trimmed(name)))).alias(name)

    return (
        inventory.filter(col("area_id").isNotNull())
        .groupBy("area_id")
        .agg(
            sum_quantity("erp_quantity"),
            sum_quantity("warehouse_quantity"),
            F.max("snapshot_ts").alias("last_snapshot"),
        )
    )


def stock_alerts(
    areas: DataFrame,
    as_of: datetime,
    mismatch_units: int = MISMATCH_UNITS,
    stale_minutes: int = STALE_MINUTES,
) -> DataFrame:
    """Return alerts for ``area_totals`` rows with negative stock, a stale snapshot or an ERP/warehouse mismatch."""
    erp_qty = col("erp_quantity")
    warehouse_qty = col("warehouse_quantity")
    last_snapshot = coalesce("last_snapshot", timestamp_seconds(lit(0)))
    is_negative = warehouse_qty < 0
    is_stale = last_snapshot < timestamp_literal(
        as_of - timedelta(minutes=stale_minutes)
    )
    is_mismatch = F.abs(warehouse_qty - erp_qty) >= mismatch_units
    reasons = {
        "negative_stock": is_negative,
        "stale_snapshot": is_stale,
        "erp_vs_warehouse_mismatch": is_mismatch,
    }
    return areas.filter(is_negative | is_stale | is_mismatch).select(
        "area_id",
        round_money(erp_qty).alias("erp_quantity"),
        round_money(warehouse_qty).alias("warehouse_quantity"),
        when(erp_qty > 0, safe_divide(greatest(warehouse_qty, lit(0)), erp_qty))
        .otherwise(0.0)
        .alias("availability_rate"),
        round_money(warehouse_qty - erp_qty).alias("discrepancy"),
        is_negative.alias("is_negative_stock"),
        is_stale.alias("is_stale_snapshot"),
        is_mismatch.alias("is_significant_mismatch"),
        when(is_negative | is_stale, "critical").otherwise("warning").alias("severity"),
        labels(reasons, ", ").alias("alert_reason"),
        last_snapshot.alias("last_snapshot"),
        timestamp_literal(as_of).alias("generated_at"),
    )


def build_critical_digest(
    alerts: DataFrame, areas_per_part: int = AREAS_PER_DIGEST
) -> DataFrame:
    """Return the sorted, comma-separated IDs of critical areas, or no rows if there are none.

    A digest too long for one message is split into multiple rows, numbered by ``part``.
    """
    critical_areas = alerts.filter(col("severity") == "critical").select("area_id")
    return (
        number_rows(critical_areas, [], ["area_id"], "position")
        .groupBy(ceil(col("position") / areas_per_part).alias("part"))
        .agg(
            count("*").alias("area_count"),
            array_join(sort_array(collect_list("area_id")), ", ").alias("area_ids"),
        )
    )


def compute_stock_cover_risk(
    catalogue: DataFrame,
    inventory: DataFrame,
    items: DataFrame,
    as_of: datetime,
    demand_days: int = 28,
    minimum_cover_days: int = 7,
) -> DataFrame:
    """Compute each product's days of cover from recent demand and flag products below the minimum."""
    stock = (
        get_latest_stock_counts(inventory)
        .groupBy(col("sku_id").alias("product_id"))
        .agg(F.sum(greatest("on_hand_qty", lit(0))).alias("on_hand"))
    )
    sold_at = col("order_date")
    demand = (
        items.filter(
            (sold_at >= timestamp_literal(as_of - timedelta(days=demand_days)))
            & (sold_at < timestamp_literal(as_of))
        )
        .groupBy("product_id")
        .agg(F.sum(units()).alias("recent_units"))
    )
    days_of_cover = when(
        col("recent_units") > 0,
        safe_divide(null_to_zero("on_hand") * demand_days, "recent_units"),
    )
    return (
        catalogue.join(stock, "product_id", "left")
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            round_money(null_to_zero("on_hand")).alias("on_hand"),
            null_to_zero("recent_units").alias("recent_units"),
            days_of_cover.alias("days_of_cover"),
            is_true(days_of_cover < minimum_cover_days).alias("at_risk"),
        )
    )
