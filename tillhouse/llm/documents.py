"""Document keys, and helpers for joining per-document results back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from tillhouse.operators.joins import join_dimension, unique_column_name


def document_key() -> Column:
    """Build a join key that tolerates null or duplicate ids. Rows that share a key have the same id and text."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def join_by_document_key(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must be unique on the document ``key``. Unmatched documents get nulls."""
    key_col = unique_column_name(docs, "key")
    return join_dimension(
        docs.withColumn(key_col, document_key()),
        results_df.withColumnRenamed("key", key_col),
        key_col,
    ).drop(key_col)


def is_held_out(num_folds: int = 5) -> Column:
    """Flag the holdout set that models must not train on: one in ``num_folds`` ids by hash, plus null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))
