"""Skew-aware window functions: running totals and previous or next non-null values per key.

A standard window sorts all rows of a key in one task. Here a small sample identifies the hot keys
that would overload a task, and the sampled rows become boundaries that split those keys into ranges.
Windows are evaluated per range. Values carried across ranges (the running total and the nearest
non-null value on either side) come from a summary table with one row per range.

A row's range depends only on the row and the boundaries, so a retried task sees the same rows.
The result matches a standard window regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.functions.measures import null_to_zero
from tillhouse.functions.patches import first_non_null, last_non_null
from tillhouse.functions.text import as_column
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.ranges import (
    SAMPLES_PER_TASK,
    RangePartitioner,
    collect_sorted_sample,
)

# A key that fills about half a shuffle partition or more is split into ranges of about a quarter of a partition.
HOT_KEY_SAMPLE_THRESHOLD = SAMPLES_PER_TASK // 2

_RANGE_ID_COLUMN = "_stretch"


class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first) that splits hot keys.

    Without keys, the window spans the whole table. The constructor samples the key and order
    columns of ``df``; the instance can then scan any DataFrame that has those columns.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self._groups = [*keys, _RANGE_ID_COLUMN]
        self._order = [as_column(column) for column in order]
        sort_fields = [
            column.alias(f"by_{index}") for index, column in enumerate(self._order)
        ]
        key_hash = xxhash64(lit(0), *keys)
        self._place = struct(*sort_fields)
        self._point = struct(key_hash.alias("key"), *sort_fields)

        sample_df = collect_sorted_sample(df, self._point)
        sample = sample_df.select("point.key", to_json("point").alias("json")).collect()
        hot_keys = {
            key
            for key, count in Counter(row.key for row in sample).items()
            if count >= HOT_KEY_SAMPLE_THRESHOLD
        }
        self._is_hot = key_hash.isin(*hot_keys)
        self._ranges = RangePartitioner(
            [row.json for row in sample if row.key in hot_keys],
            sample_df.schema["point"].dataType,
        )

    def _with_stretch(self, df: DataFrame) -> DataFrame:
        """Add the range id column. Hot keys get ids that ascend in sort order; all other keys get 0."""
        return self._ranges.number(
            df, when(self._is_hot, self._point), _RANGE_ID_COLUMN
        )

    def scan(
        self,
        df: DataFrame,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add a window column for each entry in ``totals``, ``previous`` and ``following``.

        ``totals`` are running sums that include the current row and treat null as 0. ``previous`` and
        ``following`` are the nearest non-null values before and after the current row.
        """
        totals, previous, following = totals or {}, previous or {}, following or {}
        window_columns = _build_window_columns(
            self._groups, self._order, 0, totals, previous, following
        )
        windowed = self._with_stretch(df).withColumns(window_columns)
        if not self._ranges.cuts:
            return windowed.drop(_RANGE_ID_COLUMN)

        # There is one row per range, so the broadcast is bounded by the sample size, not the data volume.
        carryover = broadcast(self._carried(df, totals, previous, following))
        running_totals = {
            name: col(name) + null_to_zero(f"_carried_{name}") for name in totals
        }
        nearest_values = {
            name: coalesce(name, f"_carried_{name}") for name in [*previous, *following]
        }
        joined = null_safe_join(windowed, carryover, self._groups, "left")
        return (
            joined.withColumns(running_totals | nearest_values)
            .select(*windowed.columns)
            .drop(_RANGE_ID_COLUMN)
        )

    def _carried(
        self,
        df: DataFrame,
        totals: Mapping[str, Column],
        previous: Mapping[str, Column],
        following: Mapping[str, Column],
    ) -> DataFrame:
        """Compute the values carried into each range of a hot key from that key's other ranges."""
        range_summaries = (
            self._with_stretch(df.filter(self._is_hot))
            .groupBy(*self._groups)
            .agg(
                *[F.sum(value).alias(name) for name, value in totals.items()],
                *[
                    last_non_null(value, self._place).alias(name)
                    for name, value in previous.items()
                ],
                *[
                    first_non_null(value, self._place).alias(name)
                    for name, value in following.items()
                ],
            )
        )
        summary_columns = [
            {name: col(name) for name in exprs}
            for exprs in (totals, previous, following)
        ]
        carryover = _build_window_columns(
            self._groups[:-1], [col(_RANGE_ID_COLUMN)], -1, *summary_columns
        )
        return range_summaries.select(
            *self._groups,
            *[carryover[name].alias(f"_carried_{name}") for name in carryover],
        )


def _build_window_columns(
    partition_by: Sequence[str],
    order: Sequence[Column],
    sum_frame_end: int,
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
    following: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by)
    running_window = window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, sum_frame_end
    )
    preceding_window = window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # An unbounded following frame takes quadratic time, so use a preceding frame in reverse order instead.
    following_window = window.orderBy(*[column.desc() for column in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        **{
            name: null_to_zero(F.sum(value).over(running_window))
            for name, value in totals.items()
        },
        **{
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        },
        **{
            name: last(value, ignorenulls=True).over(following_window)
            for name, value in following.items()
        },
    }


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, or across the whole table if ``keys`` is empty."""
    return SkewAwareWindow(df, keys, order).scan(df, totals={name: lit(1)})
