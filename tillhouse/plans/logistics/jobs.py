"""Logistics jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.operators import deliveries, distributors, orders
from tillhouse.operators.listing import filter_rows
from tillhouse.sources.storage import materialise
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import publish_table

NORTH_AND_SOUTH_BREACHES = {"sla_breach_flag": True, "region": "%th"}


def delivery_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SLA flag, delay and missing-distributor flag for each delivery."""
    return deliveries.add_delivery_features(
        read_table(spark, source_dir, "delivery_feed")
    ).select(
        "delivery_id", "order_id", "sla_met", "delay_days", "missing_distributor_flag"
    )


def delivery_service_metrics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish SLA metrics, delays and penalties per distributor, zone and day."""
    metrics = deliveries.compute_service_metrics(
        read_table(spark, source_dir, "delivery_feed")
    )
    return publish_table(metrics, "delivery_service_metrics", output_dir)


def distributor_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the root, depth and path of each distributor reachable from a root."""
    return distributors.build_hierarchy(
        read_table(spark, source_dir, "distributor_master")
    )


def dim_distributor_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the versioned distributor dimension; return it with street and city as the only address columns."""
    history = distributors.build_distributor_history(
        read_table(spark, source_dir, "distributor_master")
    )
    published = publish_table(history, "dim_distributor_history", output_dir)
    return published.drop("address_line2", "state", "postal_code", "country")


def sla_by_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily SLA metrics and hierarchy position for each current distributor, newest first."""
    master, delivery_feed = read_tables(
        spark, source_dir, "distributor_master", "delivery_feed"
    )
    return distributors.compute_sla_by_hierarchy(
        distributors.build_distributor_history(master),
        deliveries.compute_service_metrics(delivery_feed),
    )


def distributor_subtree_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up deliveries and penalties over each distributor's subtree."""
    return distributors.compute_network_sla(
        *read_tables(spark, source_dir, "distributor_master", "delivery_feed")
    )


def _load_route_inputs(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    delivery_feed, inventory, master = read_tables(
        spark, source_dir, "delivery_feed", "stockist_inventory", "distributor_master"
    )
    return delivery_feed, inventory, distributors.get_latest_distributors(master)


def logistics_sla(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the on-time percentage, penalty and SLA breach flag per day, distributor and stockist."""
    return publish_table(
        deliveries.logistics_sla(*_load_route_inputs(spark, source_dir)),
        "logistics_sla",
        output_dir,
    )


def logistics_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the on-time percentage per day, distributor and stockist, with that day's inventory days on hand."""
    return deliveries.logistics_snapshot(*_load_route_inputs(spark, source_dir))


def list_logistics_breaches(
    spark: SparkSession,
    source_dir: str,
    *,
    filters: Mapping[str, Any] = NORTH_AND_SOUTH_BREACHES,
    sort: str | None = None,
    page: int = 1,
    size: int | None = 200,
) -> DataFrame:
    """Return one page of the filtered logistics mart, with the total number of matching rows."""
    mart = deliveries.logistics_sla(*_load_route_inputs(spark, source_dir))
    output_cols = [
        "snapshot_date",
        "distributor_id",
        "stockist_id",
        "region",
        "on_time_percentage",
        "inventory_days_on_hand",
    ]
    matches = filter_rows(mart, filters, deliveries.LOGISTICS_FILTERS).select(
        *output_cols, "sla_breach_flag"
    )
    return deliveries.LOGISTICS_LISTING.page(
        materialise(matches), sort, page, size
    ).drop("sla_breach_flag")


def orders_at_risk(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 3,
) -> DataFrame:
    """Return order lines delivered late in the last ``days`` days, longest delay first, for support follow-up."""
    order_feed, delivery_feed = read_tables(
        spark, source_dir, "order_feed", "delivery_feed"
    )
    return deliveries.find_orders_at_risk(
        *orders.split_feed(order_feed), delivery_feed, as_of, days
    )


def approx_delivery_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate typical and worst-case hours from shipment to delivery, per carrier and zone."""
    return deliveries.compute_delivery_hours(
        read_table(spark, source_dir, "delivery_feed")
    )
