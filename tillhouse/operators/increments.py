"""Incremental reads of an append-only log from a stored high-water mark."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, signum

_SAMPLES_PER_BATCH = 100
_STEPS_PER_DOUBLING = 256
_MAX_RANGES = 16


def filter_increment(
    log: DataFrame, column: str, after: Any = None, up_to: Any = None
) -> DataFrame:
    """Return the rows with ``after < column <= up_to``. Both bounds are pushed down to the scan."""
    df = log.filter(col(column).isNotNull())
    if after is not None:
        df = df.filter(col(column) > after)
    return df if up_to is None else df.filter(col(column) <= up_to)


def filter_unprocessed(ledger: DataFrame, log: DataFrame, id_column: str) -> DataFrame:
    """Return the log rows whose id is not in the ledger. Unlike a high-water mark, this also finds out-of-order rows.

    The lowest unprocessed id is computed from the id column alone, so that the full scan can skip all older rows.
    """
    if ledger.isEmpty():
        return log
    (min_id,) = log.join(ledger, id_column, "left_anti").agg(F.min(id_column)).first()
    return (
        log.filter(col(id_column) >= lit(min_id))
        .join(ledger, id_column, "left_anti")
        .select(*log.columns)
    )


def iter_batches_after(
    log: DataFrame,
    id_column: str,
    after: int | None,
    num_batches: int,
    most_rows: int | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Split the rows above the high-water mark into consecutive id ranges, as ``(upper_bound, batch)`` pairs.

    Produces up to ``num_batches`` batches of roughly equal size, or more if they would exceed ``most_rows``.
    Boundaries come from a sample of the serial ids, so gaps in the ids do not skew batch sizes.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    ids = filter_increment(log, id_column, after).select(id_column)
    row_count, max_id = ids.agg(count("*"), F.max(id_column)).first()
    if not row_count:
        return iter(())
    num_batches = max(num_batches, -(-row_count // (most_rows or row_count)))
    sampled_rows = (
        ids.sample(
            fraction=min(_SAMPLES_PER_BATCH * num_batches / row_count, 1.0), seed=0
        ).collect()
        if num_batches > 1
        else []
    )
    sampled_ids = sorted({max_id, *[value for (value,) in sampled_rows]})
    upper_bounds = sorted(
        {
            sampled_ids[(len(sampled_ids) * i - 1) // num_batches]
            for i in range(1, num_batches + 1)
        }
    )
    return (
        (end, filter_increment(log, id_column, start, end))
        for start, end in zip([after, *upper_bounds], upper_bounds)
    )


def build_id_range_filters(batch: DataFrame, *id_columns: str) -> dict[str, Column]:
    """Build a predicate per column that matches null and a few ranges covering all of the batch's ids.

    Ids are serial, so these predicates let a scan of a long history skip files unrelated to the batch.
    """
    ids = batch.unpivot([], list(id_columns), "name", "id").filter(
        col("id").isNotNull()
    )
    # Bucket ids on a logarithmic scale to bound the number of buckets.
    bucket_id = floor(
        signum("id") * log2(F.abs(col("id").cast("double")) + 1) * _STEPS_PER_DOUBLING
    )
    buckets = (
        ids.groupBy("name", bucket_id)
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .collect()
    )

    def build_range_filter(name: str) -> Column:
        intervals = sorted(
            (bucket.low, bucket.high) for bucket in buckets if bucket.name == name
        )
        gaps = [(before[1], after[0]) for before, after in pairwise(intervals)]
        widest_gaps = sorted(
            nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = (
            [intervals[0][0], *chain.from_iterable(widest_gaps), intervals[-1][1]]
            if intervals
            else []
        )
        predicates = [
            col(name).between(low, high) for low, high in zip(bounds[::2], bounds[1::2])
        ]
        return reduce(or_, predicates, col(name).isNull())

    return {name: build_range_filter(name) for name in id_columns}
