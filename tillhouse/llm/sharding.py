"""Split documents into contiguous shards of nearly equal size, using global prefix sums of their bytes.

Documents are range-partitioned by ``doc_id``. Per-range totals give each range its starting byte and
row offsets, and a running sum within the range gives each document's global position. Shard
boundaries are placed at equal byte intervals. Everything runs in the JVM, and the texts are shuffled
only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
)

from tillhouse.functions.measures import null_to_zero
from tillhouse.llm.documents import document_key
from tillhouse.operators.joins import unique_column_name
from tillhouse.operators.ranges import RangePartitioner
from tillhouse.sources.storage import materialise


def assign_shards(docs: DataFrame, num_shards: int, row_bytes: int = 8) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``num_shards - 1``) and ``slot`` (position in the shard, consecutive from 0).

    A document's size is the byte length of its text (0 if null) plus ``row_bytes``. Documents are ordered
    by ``doc_id``, nulls first, with ties broken by a hash of the text, and each is assigned to the shard
    containing its midpoint. A shard therefore deviates from the target size by less than the largest
    document, and can be empty only next to a document larger than the target. Duplicate rows get
    adjacent positions.
    """
    if num_shards < 1 or row_bytes < 1:
        raise ValueError("shards and row_bytes must be at least 1")
    sized_df = docs.withColumn(
        "size", null_to_zero(octet_length("text")).cast("long") + row_bytes
    )
    partition_col, offsets_col, first_slot_col, salt_col = (
        unique_column_name(docs, base_name)
        for base_name in ("part", "before", "first", "copy")
    )
    key = document_key()
    key_sizes_df, partitioner = _compute_key_ranges(sized_df, key)
    if len(set(partitioner.cuts)) < len(partitioner.cuts):
        # One row has enough duplicates to fill a range. Salt the key with a materialised unique ID to split them up.
        sized_df = materialise(
            sized_df.withColumn(salt_col, monotonically_increasing_id())
        )
        key = key.withField("copy", col(salt_col))
        key_sizes_df, partitioner = _compute_key_ranges(sized_df, key)
    offsets_df = materialise(
        _compute_range_offsets(
            partitioner.number(key_sizes_df, col("key"), partition_col),
            partition_col,
            offsets_col,
        )
    )

    def add_global_position(df: DataFrame, key: Column) -> DataFrame:
        """Add ``shard``, and the global 0-based row index as ``slot``."""
        running_window = (
            Window.partitionBy(partition_col)
            .orderBy(key)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        end_offset = col(offsets_col)["bytes"] + F.sum("size").over(running_window)
        doubled_midpoint = (2 * end_offset - col("size")).cast("decimal(20,0)")
        shard = call_function(
            "div", doubled_midpoint * num_shards, 2 * col(offsets_col)["all_bytes"]
        ).cast("int")
        row_index = col(offsets_col)["rows"] + row_number().over(running_window) - 1
        joined_df = partitioner.number(df, key, partition_col).join(
            broadcast(offsets_df), partition_col
        )
        return joined_df.withColumns({"shard": shard, "slot": row_index}).drop(
            partition_col, offsets_col
        )

    # Both broadcasts stay small regardless of table size: one row per range and one row per shard.
    shard_starts_df = (
        add_global_position(key_sizes_df, col("key"))
        .groupBy(col("shard").alias(partition_col))
        .agg(F.min("slot").alias(first_slot_col))
    )
    sharded_df = add_global_position(sized_df, key).join(
        broadcast(shard_starts_df), col("shard") == col(partition_col)
    )
    return sharded_df.withColumn("slot", col("slot") - col(first_slot_col)).drop(
        partition_col, first_slot_col, salt_col
    )


def _compute_key_ranges(
    sized_df: DataFrame, key: Column
) -> tuple[DataFrame, RangePartitioner]:
    """Return the ``key`` and ``size`` of every row, and a range partitioner over the keys."""
    key_sizes_df = materialise(sized_df.select(key.alias("key"), "size"))
    return key_sizes_df, RangePartitioner.over(key_sizes_df, col("key"))


def _compute_range_offsets(
    key_sizes_df: DataFrame, partition_col: str, name: str
) -> DataFrame:
    """Return a struct per range with the ``bytes`` and ``rows`` preceding it and the grand total ``all_bytes``."""
    totals_df = key_sizes_df.groupBy(partition_col).agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    ordered_window = Window.orderBy(partition_col)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = [
        null_to_zero(F.sum(total_col).over(preceding_window)).alias(total_col)
        for total_col in ("bytes", "rows")
    ]
    return totals_df.select(
        partition_col,
        struct(*prefix_sums, F.sum("bytes").over(full_window).alias("all_bytes")).alias(
            name
        ),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory. A shard's files, sorted by name, are in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
