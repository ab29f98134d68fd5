"""Machine learning jobs. Each trains on data before ``cutoff`` and makes predictions for the period after it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import learning, orders
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff: datetime = datetime(2025, 6, 17),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast unit demand per product for the next ``horizon_days``, with actuals where available."""
    feed, catalogue = read_tables(spark, source_dir, "order_feed", "product_catalog")
    return learning.forecast_demand(
        orders.get_latest_items(feed), catalogue, cutoff, horizon_days
    )


def late_delivery_risk(
    spark: SparkSession, source_dir: str, *, cutoff: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Predict the probability that each newly shipped delivery is late, with the actual outcome where available."""
    return learning.predict_late_delivery_risk(
        read_table(spark, source_dir, "delivery_feed"), cutoff
    )


def learn_add_on_affinity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2025, 6, 1),
    count: int = 3,
) -> DataFrame:
    """Publish each customer's highest-affinity add-ons, plus a copy in the affinity feed schema."""
    feed, catalogue = read_tables(spark, source_dir, "order_feed", "product_catalog")
    with Warehouse(spark, output_dir).release() as release:
        affinities = release.replace(
            "add_on_affinities",
            learning.learn_affinities(feed, catalogue, cutoff, count),
        )
        release.replace(
            "learnt_loyalty_affinity", learning.to_affinity_feed(affinities, catalogue)
        )
    return affinities
