"""Stock jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.operators import orders, stock
from tillhouse.sources.storage import materialise
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse, publish_table


def dim_stockist_inventory(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all inventory counts, flagging the latest record for each stockist and product."""
    dimension = stock.build_inventory_dimension(
        read_table(spark, source_dir, "stockist_inventory")
    )
    return publish_table(dimension, "dim_stockist_inventory", output_dir)


def stock_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    mismatch_units: int = stock.MISMATCH_UNITS,
    stale_minutes: int = stock.STALE_MINUTES,
    schema: str | None = None,
    areas_per_digest: int = stock.AREAS_PER_DIGEST,
) -> DataFrame:
    """Publish stock alerts by storage area and a digest of the critical alerts.

    Both tables are overwritten even when the result is empty, so that resolved alerts are cleared. They
    are registered in the catalog schema ``schema``, which is created if it does not exist. A digest with
    more than ``areas_per_digest`` areas is split across multiple rows.
    """
    area_totals = stock.area_totals(read_table(spark, source_dir, "stockist_inventory"))
    with Warehouse(spark, output_dir, schema=schema).release() as release:
        alerts = release.replace(
            "stock_alerts",
            stock.stock_alerts(area_totals, as_of, mismatch_units, stale_minutes),
        )
        release.replace(
            "critical_stock_digest",
            stock.build_critical_digest(alerts, areas_per_digest),
        )
    return alerts


def critical_stock_digest(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    areas_per_digest: int = stock.AREAS_PER_DIGEST,
) -> DataFrame:
    """Batch the ids of storage areas with a critical alert into messages of at most ``areas_per_digest`` ids."""
    area_totals = stock.area_totals(read_table(spark, source_dir, "stockist_inventory"))
    return stock.build_critical_digest(
        materialise(stock.stock_alerts(area_totals, as_of)), areas_per_digest
    )


def inventory_cover_risk(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    demand_days: int = 28,
    minimum_cover_days: int = 7,
) -> DataFrame:
    """Return each product's days of stock cover at its recent sales rate, and flag stockout risk."""
    catalogue, inventory, order_feed = read_tables(
        spark, source_dir, "product_catalog", "stockist_inventory", "order_feed"
    )
    return stock.compute_stock_cover_risk(
        catalogue,
        inventory,
        orders.get_latest_items(order_feed),
        as_of,
        demand_days,
        minimum_cover_days,
    )
