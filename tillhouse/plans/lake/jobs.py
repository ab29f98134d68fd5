"""Data lake jobs. Each checkpoints its progress in the warehouse, so a rerun handles only unprocessed data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillhouse.functions.text import empty_to_null
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators import lake
from tillhouse.operators.increments import filter_increment, filter_unprocessed
from tillhouse.operators.screening import split_rejected_rows
from tillhouse.operators.upserts import upsert
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_text
from tillhouse.sources.sharding import SHARD_COLUMN, ShardedTable
from tillhouse.sources.storage import materialise
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse, count_table_rows

BRONZE_TABLE = "bronze_orders"
SILVER_TABLE = ShardedTable("silver_orders", "order_id")
GOLD_TABLE = "gold_daily_revenue"
CURRENT_LINES_TABLE = ShardedTable("current_order_lines", "order_id")


def _filter_pending_uploads(
    warehouse: Warehouse, checkpoint_table: str, df: DataFrame
) -> DataFrame:
    """Return rows whose ``upload_id`` is not yet in the layer's checkpoint table."""
    return filter_unprocessed(
        warehouse.read_or_empty(checkpoint_table, df.schema), df, "upload_id"
    )


def _ingest_bronze(
    spark: SparkSession, source_dir: str, warehouse: Warehouse
) -> DataFrame:
    uploads = read_table(spark, source_dir, "landed_files").filter(
        col("feed") == "orders"
    )
    pending = _filter_pending_uploads(warehouse, "bronze_uploads", uploads)
    records = lake.parse_bronze_records(pending)
    with warehouse.release() as release:
        run_concurrently(
            spark,
            lambda: release.append(
                BRONZE_TABLE, records, partition_by=["landing_date"]
            ),
            lambda: release.append(
                "bronze_damaged_files", lake.find_corrupt_files(pending)
            ),
            lambda: release.append("bronze_uploads", pending.select("upload_id")),
        )
    return warehouse.read(BRONZE_TABLE)


def bronze_capture(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the records of new order uploads to bronze; return selected fields from the full bronze table."""
    output_fields = ("order_id", "total_amount", "product_name", "discount_code")
    return _ingest_bronze(spark, source_dir, Warehouse(spark, output_dir)).select(
        "upload_id",
        "record_number",
        "path",
        "landing_date",
        *[empty_to_null(csv_text.field(name)).alias(name) for name in output_fields],
    )


def medallion_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new order uploads through bronze and silver, and return the rebuilt gold revenue table.

    Bronze is committed first, in its own release. Silver, its rejects and gold are committed atomically,
    so a failed run exposes no partial results and the next run replays from bronze. Gold is rolled up
    from per-shard silver aggregates, so a run reads only the shards affected by its orders.
    """
    warehouse = Warehouse(spark, output_dir)
    bronze = _ingest_bronze(spark, source_dir, warehouse)
    pending_uploads = _filter_pending_uploads(
        warehouse, "silver_uploads", warehouse.read("bronze_uploads")
    )
    validated = materialise(
        lake.validate_bronze_records(
            _filter_pending_uploads(warehouse, "silver_uploads", bronze)
        )
    )
    accepted, rejected = split_rejected_rows(validated, col("reasons"))
    with warehouse.release() as release:
        (affected_shards, silver), *_ = run_concurrently(
            spark,
            lambda: SILVER_TABLE.merge(
                release,
                accepted,
                accepted.schema,
                lambda existing: lake.merge_silver(existing, accepted),
            ),
            lambda: release.append("silver_rejects", rejected),
            lambda: release.append("silver_uploads", pending_uploads),
        )
        revenue_by_shard = lake.aggregate_revenue(silver, SHARD_COLUMN).hint(
            "rebalance", SHARD_COLUMN
        )
        release.replace_partitions(
            "silver_revenue",
            revenue_by_shard,
            SHARD_COLUMN,
            affected_shards.__contains__,
        )
        gold = release.replace(
            GOLD_TABLE, lake.gold_revenue(release.read("silver_revenue"))
        )
        release.replace(
            "layer_row_counts",
            _compute_layer_counts(warehouse, validated, rejected, gold),
        )
    return gold


def _compute_layer_counts(
    warehouse: Warehouse, validated: DataFrame, rejected: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compute row counts per layer from the previous report and this batch, without scanning bronze or silver."""
    batch_counts = count_table_rows(
        {
            BRONZE_TABLE: validated,
            "silver_rejects": rejected,
            SILVER_TABLE.name: gold.limit(0),
            GOLD_TABLE: gold,
        }
    )
    previous_counts = warehouse.read_or_empty("layer_row_counts", batch_counts.schema)
    append_only_counts = previous_counts.filter(
        col("table_name").isin(BRONZE_TABLE, "silver_rejects")
    )
    counts = batch_counts.union(append_only_counts).union(
        gold.select(lit(SILVER_TABLE.name), "orders")
    )
    return counts.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))


def upsert_increment(
    feed: DataFrame, warehouse: Warehouse, run_id: int, cutoff: datetime | None = None
) -> None:
    """Upsert lines updated after the stored watermark, and up to ``cutoff``, into the current order lines.

    The table and the watermark are committed atomically, so a failed run is safe to retry.
    """
    watermark = warehouse.mark(CURRENT_LINES_TABLE.name)
    lower_bound = None if watermark is None else timestamp_micros(lit(watermark))
    increment = filter_increment(
        feed,
        "updated_at",
        lower_bound,
        None if cutoff is None else timestamp_literal(cutoff),
    )
    (new_watermark,) = increment.agg(unix_micros(F.max("updated_at"))).first()
    if new_watermark is None and CURRENT_LINES_TABLE.name in warehouse.tables():
        return
    merge_keys = ["order_id", "product_id"]
    changes = increment.dropna(subset=merge_keys).select(
        *merge_keys,
        col("order_level_payment_status").alias("order_status"),
        "total_amount",
        "price",
        "quantity",
        "updated_at",
        lit(run_id).alias("first_run"),
        lit(run_id).alias("last_run"),
        "feed_row",
    )

    def apply_changes(existing: DataFrame) -> DataFrame:
        return upsert(
            existing,
            changes,
            merge_keys,
            ["updated_at", "feed_row"],
            insert_only=["first_run"],
        ).drop("action")

    with warehouse.release() as release:
        CURRENT_LINES_TABLE.merge(
            release, changes, changes.drop("feed_row").schema, apply_changes
        )
        release.mark(CURRENT_LINES_TABLE.name, new_watermark)


def incremental_order_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = (datetime(2025, 3, 1), datetime(2025, 5, 1)),
    first_run: int = 1,
) -> DataFrame:
    """Incrementally upsert the current order lines: one run per cutoff, then a final run for the remaining rows.

    Run IDs start at ``first_run``, and each line records the first and last run that processed it.
    """
    feed = read_table(spark, source_dir, "order_feed")
    warehouse = Warehouse(spark, output_dir)
    for run_id, cutoff in enumerate([*cutoffs, None], first_run):
        upsert_increment(feed, warehouse, run_id, cutoff)
    return CURRENT_LINES_TABLE.read(warehouse)
