"""Refresh jobs and the data quality rules for their output tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date
from pyspark.sql.types import StructType

from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.operators import (
    deliveries,
    distributors,
    loyalty,
    orders,
    quality,
    sales,
    star,
    stock,
    support,
    trust,
)
from tillhouse.operators.catalogue import product_history
from tillhouse.operators.customers import build_contact_history
from tillhouse.plans.logistics.jobs import logistics_snapshot
from tillhouse.plans.trust.jobs import customer_trust_scores
from tillhouse.session import run_concurrently
from tillhouse.sources.formats import JSON
from tillhouse.sources.tables import read_tables
from tillhouse.sources.warehouse import Release, Warehouse, count_table_rows

FEEDS = (
    "order_feed",
    "customers_source",
    "delivery_feed",
    "support_interactions",
    "csr_badges",
    "distributor_master",
    "stockist_inventory",
)

# These rules are reported on every refresh. Unlike the order quality gate, violations do not fail the run.
NOT_NULL_RULES = {
    "order_lines": ("order_id", "customer_id", "product_id"),
    "split_products": ("product_id",),
    "split_payments": ("payment_id",),
    "fact_order_items": ("order_id", "product_id", "category"),
    "category_kpis": ("category",),
    "delivery_service_metrics": ("delivery_day", "total_deliveries"),
    "dim_distributor_history": ("distributor_id", "version_number", "current_flag"),
    "dim_stockist_inventory": ("stockist_id", "sku_id"),
    "logistics_sla": ("snapshot_date", "distributor_id"),
    "trust_signal_rollups": ("metric_date", "on_time_delivery_rate"),
    "customer_delivery_trust": ("customer_id", "score_date"),
    "baseline_recommendations": ("recommendation_id", "customer_id"),
    "stock_alerts": ("area_id", "severity"),
}
UNIQUE_RULES = {
    "split_products": ("product_id",),
    "split_payments": ("payment_id",),
    "trust_signal_rollups": ("metric_date",),
    "baseline_recommendations": ("recommendation_id",),
}

# An empty mart more likely indicates a broken feed than no activity, so the previous version stays current.
# An empty alerts table is a valid result and must still be published.
PUBLISHED_WHEN_EMPTY = ("stock_alerts",)

TRANSPARENCY_TABLES = {
    "customer_trust_scores": customer_trust_scores,
    "logistics_snapshot": logistics_snapshot,
}

log = logging.getLogger(__name__)


class _RefreshPipeline:
    """The steps of a warehouse refresh. Downstream steps read the tables written by upstream steps."""

    def __init__(
        self, spark: SparkSession, source_dir: str, release: Release, as_of: datetime
    ):
        self.spark = spark
        self.release = release
        self.as_of = as_of
        self.raw = dict(zip(FEEDS, read_tables(spark, source_dir, *FEEDS)))
        self.built: dict[str, DataFrame] = {}

    def build(self, **builders: Callable[[], DataFrame]) -> None:
        """Build and write independent tables concurrently."""

        def write_table(name: str) -> None:
            self.built[name] = self.release.replace(
                name, builders[name](), skip_empty=name not in PUBLISHED_WHEN_EMPTY
            )

        run_concurrently(self.spark, *[partial(write_table, name) for name in builders])

    def build_from_orders(self) -> None:
        self.gate_orders()
        run_concurrently(self.spark, self.build_sales, self.build_trust)

    def gate_orders(self) -> None:
        validated = quality.validate_order_lines(
            self.raw["order_feed"], orders.latest_value("feed_row")
        )
        valid_lines, rejected_lines = self.release.divide(
            validated, "order_lines", "order_rejects"
        )
        quality.enforce_quality_gate(quality.build_order_quality_report(valid_lines))
        self.built.update(order_lines=valid_lines, order_rejects=rejected_lines)

    def build_sales(self) -> None:
        order_lines = self.built["order_lines"]
        delivery_feed = self.raw["delivery_feed"]
        self.build(
            split_products=lambda: orders.split_products(order_lines),
            split_payments=lambda: orders.split_payments(order_lines),
        )
        star_tables = (
            orders.split_order_lines(order_lines),
            self.built["split_products"],
            self.built["split_payments"],
        )
        self.build(
            fact_order_items=lambda: sales.fact_order_items(
                *star_tables, self.raw["customers_source"]
            ),
            category_kpis=lambda: sales.category_kpis(
                sales.compute_category_totals(*star_tables, delivery_feed),
                delivery_feed,
            ),
            baseline_recommendations=lambda: loyalty.baseline_recommendations(
                order_lines
            ),
        )

    def build_logistics(self) -> None:
        delivery_feed = self.raw["delivery_feed"]
        distributor_master = self.raw["distributor_master"]
        inventory = self.raw["stockist_inventory"]
        latest_distributors = distributors.get_latest_distributors(distributor_master)
        self.build(
            delivery_service_metrics=lambda: deliveries.compute_service_metrics(
                delivery_feed
            ),
            dim_distributor_history=lambda: distributors.build_distributor_history(
                distributor_master
            ),
            dim_stockist_inventory=lambda: stock.build_inventory_dimension(inventory),
            logistics_sla=lambda: deliveries.logistics_sla(
                delivery_feed, inventory, latest_distributors
            ),
            stock_alerts=lambda: stock.stock_alerts(
                stock.area_totals(inventory), self.as_of
            ),
        )
        self.release.replace(
            "critical_stock_digest",
            stock.build_critical_digest(self.built["stock_alerts"]),
        )

    def build_trust(self) -> None:
        order_lines = self.built["order_lines"]
        delivery_feed = self.raw["delivery_feed"]
        interactions = self.raw["support_interactions"]
        badges = self.raw["csr_badges"]
        self.build(
            trust_signal_rollups=lambda: trust.build_signal_rollups(
                trust.compute_daily_delivery_signals(order_lines, delivery_feed),
                support.compute_daily_support_signals(interactions, badges),
            ),
            customer_delivery_trust=lambda: trust.customer_delivery_trust(
                delivery_feed, order_lines, interactions
            ),
        )
        self.build(
            daily_trust_scores=lambda: trust.daily_scores(
                self.built["trust_signal_rollups"], self.as_of
            )
        )

    def report_rules(self) -> None:
        self.release.replace_all(
            {
                "not_null_report": quality.check_not_null(self.built, NOT_NULL_RULES),
                "uniqueness_report": quality.check_unique(self.built, UNIQUE_RULES),
            }
        )


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the fifteen warehouse tables from the raw feeds and return their row counts.

    Invalid and superseded order lines are quarantined, and the rest must pass the quality gate. All
    tables, including the digest of the new stock alerts, are committed in a single release, so any
    failure leaves the previous versions in place.
    """
    with Warehouse(spark, output_dir).release() as release:
        pipeline = _RefreshPipeline(spark, source_dir, release, as_of)
        run_concurrently(spark, pipeline.build_from_orders, pipeline.build_logistics)
        pipeline.report_rules()
    return count_table_rows(pipeline.built).orderBy("table_name")


def order_star_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Publish the order star schema: ``fact_order``, ``dim_customer`` and ``dim_product``.

    The fact table is partitioned by ``order_day``. Lines with no matching customer or product version
    are kept in it, and are logged and written to ``fact_order_unmatched`` before anything is published.
    Returns the fact table, read through its catalog name.
    """
    order_feed, customers, events, delivery_feed = read_tables(
        spark,
        source_dir,
        "order_feed",
        "customers_source",
        "store_events",
        "delivery_feed",
    )
    warehouse = Warehouse(spark, output_dir, schema=schema)
    with warehouse.release() as release:
        dimensions = run_concurrently(
            spark,
            lambda: release.replace(
                "dim_customer", build_contact_history(customers, events)
            ),
            lambda: release.replace("dim_product", product_history(order_feed)),
        )
        facts = star.build_order_facts(
            orders.get_latest_items(order_feed), *dimensions, delivery_feed
        )
        rebalanced_facts = facts.withColumn("order_day", to_date("order_date")).hint(
            "rebalance", "order_day"
        )
        stored_facts = release.replace(
            "fact_order", rebalanced_facts, partition_by=["order_day"]
        )
        if unmatched_count := release.replace(
            "fact_order_unmatched", star.find_unmatched_lines(stored_facts)
        ).count():
            log.warning(
                "%d order lines have no customer or product version", unmatched_count
            )
    return warehouse.read_by_name("fact_order").drop("order_day")


def trust_transparency_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = tuple(TRANSPARENCY_TABLES),
) -> DataFrame:
    """Publish customer trust scores and the logistics snapshot with JSON exports, and summarise the stored tables.

    Each table is committed in a separate release, so ``tables`` can select just one to rerun.
    """
    warehouse = Warehouse(spark, output_dir)
    results = {name: TRANSPARENCY_TABLES[name](spark, source_dir) for name in tables}

    def publish_with_export(name: str) -> None:
        with warehouse.release() as release:
            release.replace(
                f"{name}_export", release.replace(name, results[name]), file_format=JSON
            )

    run_concurrently(spark, *[partial(publish_with_export, name) for name in results])
    scores = warehouse.read_or_empty(
        "customer_trust_scores", StructType.fromDDL("score_date date")
    )
    snapshot = warehouse.read_or_empty(
        "logistics_snapshot", StructType.fromDDL("snapshot_date date")
    )
    summary = scores.agg(
        count("*").alias("trust_records"),
        F.max("score_date").alias("latest_trust_date"),
    )
    snapshot_row_count = snapshot.agg(count("*")).scalar()
    return summary.select(
        "trust_records",
        snapshot_row_count.alias("logistics_records"),
        "latest_trust_date",
    )
