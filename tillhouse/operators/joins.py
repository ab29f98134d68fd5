"""Joins and fan-outs that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.storage import materialise

_MAX_SEQUENCE_CHUNK_SIZE = 10_000


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed facts to a dimension that was just grouped or ranked by the join keys.

    Spark broadcasts the dimension if it is small enough, and otherwise AQE splits the skewed partition
    across tasks. But that optimisation requires both sides to come directly from a shuffle, and a
    grouped table is already partitioned by its keys. Wrapping the keys in a no-op expression hides
    that partitioning from the planner, at the cost of one extra shuffle of the smaller side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return facts.join(
        dimension.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def tiled_left_join(
    left: DataFrame, right: DataFrame, key: str, tile_side: int = 1000
) -> DataFrame:
    """Left join with two-sided salting for keys that have very many rows in ``right``.

    AQE splits only the left side of a left join, and only by input size, regardless of output size.
    So for a key with more than ``tile_side`` rows in ``right``, both sides are salted by row hash into
    buckets of about that size, and each pair of buckets is joined as a separate tile.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return (
            df.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(ceil(count("*") / tile_side).alias(name))
        )

    skewed_keys = count_buckets(right, "_across").filter(col("_across") > 1)
    if not skewed_keys.count():
        return join_dimension(left, right, key)
    bucket_counts = materialise(skewed_keys.join(count_buckets(left, "_down"), key))

    def salt_and_replicate(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        salted = df.join(bucket_counts, key).withColumn(
            salt_column, pmod(xxhash64(*df.columns), col(salt_column)) + 1
        )
        replicated = explode_sequence(
            salted, [key, salt_column], col(other_salt_column), other_salt_column
        )
        return replicated.repartition(
            get_shuffle_partitions(left.sparkSession), key, "_down", "_across"
        )

    salted_join = salt_and_replicate(left, "_down", "_across").join(
        salt_and_replicate(right, "_across", "_down"), [key, "_down", "_across"]
    )
    unsalted_join = join_dimension(
        left.join(bucket_counts, key, "left_anti"),
        right.join(bucket_counts, key, "left_anti"),
        key,
    )
    return unsalted_join.unionByName(salted_join.drop("_down", "_across"))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named keys using null-safe equality. The result keeps the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()]
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_sequence(
    df: DataFrame, keys: Sequence[str], stop: Column, name: str
) -> DataFrame:
    """Repeat each row with the numbers from 1 to ``stop`` inclusive in column ``name``. ``stop`` must be at least 1.

    Long sequences are generated in chunks to bound array size, and rows are repartitioned by ``keys`` and chunk.
    """
    chunk_start = col("_first")
    chunks = df.withColumn(
        "_first", explode(sequence(lit(1), stop, lit(_MAX_SEQUENCE_CHUNK_SIZE)))
    )
    numbers = sequence(
        chunk_start, least(chunk_start + (_MAX_SEQUENCE_CHUNK_SIZE - 1), stop)
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        chunks.repartition(num_partitions, *keys, chunk_start)
        .withColumn(name, explode(numbers))
        .drop("_first")
    )
