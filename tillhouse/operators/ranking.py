"""Top-N queries, per key or across a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from tillhouse.operators.sequences import number_rows
from tillhouse.sources.storage import materialise

Order = Sequence[Column | str]

_NUM_SALTS = 256
_MAX_SINGLE_TASK_ROWS = 10_000


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based ``position``. Null is treated as a regular key.

    Spark pushes a ``row_number`` limit down to each map task before the shuffle, so a hot key sends
    only ``limit`` rows per task. Large limits are not pushed down, so they get a salted pass first.
    """

    def rank_and_limit(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
        return candidates.withColumn("position", position).filter(
            col("position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, *keys, pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
    return rank_and_limit(df, *keys)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the entire first row. ``order`` should end in a unique column to break ties."""
    return top_per_key(df, keys, order, 1).drop("position")


def top_rows(df: DataFrame, order: Order, limit: int, skip: int = 0) -> DataFrame:
    """Return ``limit`` rows after an offset of ``skip``, with ``position`` starting at ``skip + 1``.

    A Spark limit sends all ``skip + limit`` rows through a single task. For deep pagination, the
    rows are sorted and numbered in parallel instead.
    """
    ordered = df.orderBy(*order)
    if skip + limit > _MAX_SINGLE_TASK_ROWS:
        indexed = materialise(
            ordered.withColumn("_place", monotonically_increasing_id())
        )
        position = col("position")
        position_type = "int" if skip + limit < 2**31 else "bigint"
        page = number_rows(indexed, [], ["_place"], "position").filter(
            position.between(skip + 1, skip + limit)
        )
        return page.select(position.cast(position_type), *df.columns).orderBy(position)
    page = (ordered.offset(skip) if skip else ordered).limit(limit)
    return page.select(
        (row_number().over(Window.orderBy(*order)) + skip).alias("position"), "*"
    )
