"""Streaming jobs over the raw tables.

Each job processes new data incrementally and returns its updated output table. Rerunning with the
same ``output_dir`` resumes from the checkpoint. To consume a live source, use ``Sink.writer``.

When row order does not matter, a table stored as a directory is read directly as a file stream.
Carts and KPIs require rows in ascending ID order, and a single-file table can only grow by being
rewritten, so those inputs are split into batches by ID range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.sources.sharding import SHARD_COLUMN
from tillhouse.sources.storage import Location
from tillhouse.sources.tables import read_table, read_tables, stream_table, table_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import sinks
from tillhouse.streaming.batches import Sink, deliver_in_order, has_inbox


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch sizing, plus compaction and retention settings (see ``Warehouse``).

    ``batch_bytes`` limits the batch size of direct file streams. Inputs split by ID range produce at
    least ``batches`` batches of up to roughly ``batch_rows`` rows.
    """

    batch_bytes: int = 2**35
    batch_rows: int = 200_000_000
    batches: int = 3
    compact_every: int = 16
    keep_releases: int | None = None

    def warehouse(self, spark: SparkSession, root: str | None) -> Warehouse:
        return Warehouse(
            spark,
            root,
            compact_every=self.compact_every,
            keep_releases=self.keep_releases,
        )


def _run_ordered_stream(
    sink: Sink, source_df: DataFrame, warehouse: Warehouse, pace: StreamOptions
) -> DataFrame:
    """Stream ``source_df`` in order of its first column and return the sink's output table."""
    deliver_in_order(
        sink, source_df, source_df.columns[0], warehouse, pace.batches, pace.batch_rows
    )
    return warehouse.read(sink.name)


def _run_unordered_stream(
    sink: Sink,
    source_dir: str,
    table: str,
    columns: Sequence[str],
    warehouse: Warehouse,
    pace: StreamOptions,
) -> DataFrame:
    spark = warehouse.spark
    if (
        has_inbox(sink, warehouse)
        or not Location(spark, table_path(source_dir, table)).is_folder()
    ):
        return _run_ordered_stream(
            sink, read_table(spark, source_dir, table).select(*columns), warehouse, pace
        )
    sink.drain(
        stream_table(spark, source_dir, table, pace.batch_bytes).select(*columns),
        warehouse,
    )
    return warehouse.read(sink.name)


def stream_ingest_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append store events to the analytics table, rejecting those with a missing type or invalid payload."""
    columns = [
        "event_id",
        "created_at",
        "customer_id",
        "event_type",
        "source",
        "payload",
    ]
    warehouse = pace.warehouse(spark, output_dir)
    return _run_unordered_stream(
        sinks.build_event_log_sink(),
        source_dir,
        "store_events",
        columns,
        warehouse,
        pace,
    )


def stream_category_kpis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update category KPIs as order lines arrive, quarantining invalid and duplicate lines."""
    sink = sinks.category_kpis(
        read_table(spark, source_dir, "delivery_feed", optional=True)
    )
    return _run_ordered_stream(
        sink,
        read_table(spark, source_dir, "order_feed"),
        pace.warehouse(spark, output_dir),
        pace,
    )


def stream_cart_state(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update cart and wishlist state as actions arrive."""
    events_df, products_df = read_tables(
        spark, source_dir, "store_events", "product_catalog"
    )
    actions_df = events_df.select(
        "event_id", "created_at", "event_type", "customer_id", "product_id", "quantity"
    )
    return _run_ordered_stream(
        sinks.build_baskets_sink(products_df),
        actions_df,
        pace.warehouse(spark, output_dir),
        pace,
    ).drop(SHARD_COLUMN)


def stream_stock_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update stock alerts as inventory counts arrive."""
    columns = [
        "feed_row",
        "area_id",
        "erp_quantity",
        "warehouse_quantity",
        "snapshot_ts",
    ]
    sink = sinks.stock_alerts(lambda: as_of)
    return _run_unordered_stream(
        sink,
        source_dir,
        "stockist_inventory",
        columns,
        pace.warehouse(spark, output_dir),
        pace,
    )


def stream_visit_sessions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update each customer's sessions as events arrive. A late event can merge two sessions."""
    columns = ["event_id", "created_at", "event_type", "customer_id"]
    warehouse = pace.warehouse(spark, output_dir)
    return _run_unordered_stream(
        sinks.visit_sessions(), source_dir, "store_events", columns, warehouse, pace
    ).drop(sinks.END_WEEK_COLUMN)
