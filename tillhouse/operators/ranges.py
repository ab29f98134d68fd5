"""Deterministic range partitioning with sampled boundaries.

Spark's built-in range partitioning resamples in every job, so two passes over a table can
partition its rows differently. Here a row's range depends only on the row and on boundaries that
are sampled once, so every pass and every retried task sees the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, to_json
from pyspark.sql.types import ArrayType, DataType

from tillhouse.functions.measures import is_true
from tillhouse.operators.joins import unique_column_name
from tillhouse.session import get_shuffle_partitions

SAMPLES_PER_TASK = 16
# Matches Spark's sample size for a sort. Above 62,500 tasks, each range exceeds a quarter of a shuffle partition.
MAX_SAMPLES = 1_000_000
_SAMPLES_PER_RANGE = SAMPLES_PER_TASK // 4


def collect_sorted_sample(df: DataFrame, sort_key: Column) -> DataFrame:
    """Return a sorted sample of ``sort_key``, with a few values per shuffle partition regardless of row count."""
    sample_size = min(
        SAMPLES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SAMPLES
    )
    sample = df.select(sort_key.alias("point")).sample(
        fraction=sample_size / max(df.count(), sample_size), seed=0
    )
    return sample.orderBy("point").limit(2 * sample_size)


class RangePartitioner:
    """Assigns rows to ranges of about a quarter of a shuffle partition, given a sorted sample of JSON structs."""

    def __init__(self, sample: Sequence[str], kind: DataType):
        self.cuts = sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        self._kind = ArrayType(kind)

    @classmethod
    def over(cls, df: DataFrame, sort_key: Column) -> RangePartitioner:
        """Build a partitioner that splits ``df`` in ascending order of the struct ``sort_key``."""
        sample = collect_sorted_sample(df, sort_key)
        return cls(
            [key_json for (key_json,) in sample.select(to_json("point")).collect()],
            sample.schema["point"].dataType,
        )

    def number(self, df: DataFrame, sort_key: Column, name: str) -> DataFrame:
        """Add the range id as column ``name``: the number of boundaries at or below ``sort_key``, or 0 for a null key.

        Uses a binary search in which each step determines one bit of the id. Each step is a
        separate projection so that Spark compiles it.
        """
        key_column = unique_column_name(df, f"{name}_point")
        df = df.withColumns({key_column: sort_key, name: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            midpoint = get(from_json(lit(f"[{','.join(midpoints)}]"), self._kind), name)
            df = df.withColumn(
                name, 2 * col(name) + is_true(col(key_column) >= midpoint).cast("int")
            )
        return df.drop(key_column)
