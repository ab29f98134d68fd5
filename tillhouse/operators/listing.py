"""Filter, sort and paginate a table using request parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, ceil, col, count, desc_nulls_last, lit

from tillhouse.operators.ranking import top_rows


def parse_positive_int(value: Any, default: int) -> int:
    """Parse a request parameter as a positive integer, falling back to ``default``."""
    number = _try_parse_int(value)
    return number if number and number > 0 else default


def parse_search_id(search: str) -> Column:
    """Cast a search string to an id. Non-numeric input becomes null, which matches nothing."""
    return lit(search).try_cast("bigint")


def _try_parse_int(value: Any) -> int | None:
    try:
        return int(value)
    except (TypeError, ValueError, OverflowError):
        return None


def _is_provided(value: Any) -> bool:
    return (
        len(value) > 0
        if isinstance(value, (str, list, tuple, set))
        else value is not None
    )


def filter_rows(
    df: DataFrame, filters: Mapping[str, Any] | None, allowed: Sequence[str]
) -> DataFrame:
    """Return the rows that match all filters.

    A list is applied as IN, a string containing ``%`` as LIKE, and any other value as equality. Null
    and empty filters are ignored, as are filters on columns not in ``allowed``.
    """
    for name, value in (filters or {}).items():
        if name not in allowed or not _is_provided(value):
            continue
        if isinstance(value, (list, tuple, set)):
            df = df.filter(col(name).isin(*value))
        elif isinstance(value, str) and "%" in value:
            df = df.filter(col(name).like(value))
        else:
            df = df.filter(col(name) == value)
    return df


def where_equal(df: DataFrame, **filters: Any) -> DataFrame:
    """Filter rows by equality on the given columns. Null and empty filter values are ignored."""
    for name, value in filters.items():
        if _is_provided(value):
            df = df.filter(col(name) == value)
    return df


def where_between(
    df: DataFrame, name: str, lower_bound: Any, upper_bound: Any
) -> DataFrame:
    """Filter rows to an inclusive range. A null or empty bound is ignored."""
    if _is_provided(lower_bound):
        df = df.filter(col(name) >= lower_bound)
    if _is_provided(upper_bound):
        df = df.filter(col(name) <= upper_bound)
    return df


@dataclass(frozen=True)
class ListingSpec:
    """Sorting and pagination settings for a table.

    A sort is specified as ``column`` or ``column:desc``, and nulls always come last. ``key`` breaks
    ties, so that no row is repeated or skipped across pages.
    """

    sortable: Sequence[str]
    default_sort: str
    key: Sequence[str]
    default_size: int = 25
    max_size: int = 200

    def order(self, sort: str | None = None) -> list[Column]:
        """Return the sort expressions, including tie-breakers. An unknown column falls back to ``default_sort``."""
        name, _, direction = (sort or "").partition(":")
        if name not in self.sortable:
            name, _, direction = self.default_sort.partition(":")
        primary_sort = (
            desc_nulls_last(name)
            if direction.lower() == "desc"
            else asc_nulls_last(name)
        )
        return [
            primary_sort,
            *[asc_nulls_last(column) for column in self.key if column != name],
        ]

    def page(
        self,
        df: DataFrame,
        sort: str | None = None,
        page: Any = 1,
        size: Any = None,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Return one page, with ``position``, ``total_rows`` and ``total_pages`` on every row.

        Totals are computed from ``df`` by default. Pass ``counted`` to use a DataFrame that is
        cheaper to count or has a different grain.
        """
        size = min(max(_try_parse_int(size) or self.default_size, 1), self.max_size)
        page_df = top_rows(
            df, self.order(sort), size, skip=(parse_positive_int(page, 1) - 1) * size
        )
        total_rows = (df if counted is None else counted).agg(count("*")).scalar()
        total_pages = ceil(col("total_rows") / size)
        return page_df.withColumn("total_rows", total_rows).withColumn(
            "total_pages", total_pages
        )
