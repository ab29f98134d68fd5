"""Column expressions for partial updates, which distinguish an omitted field from one set to null.

A patch is a struct with a single ``value`` field. The struct itself is null if the field was omitted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import max_by, min_by, struct, when

from tillhouse.functions.text import as_column


def make_patch(value: Column | str, condition: Column | None = None) -> Column:
    """Build a patch that sets ``value``. If ``condition`` is given, the patch is null unless it is true."""
    patch = struct(as_column(value).alias("value"))
    return patch if condition is None else when(condition, patch)


def apply_patch(current_value: Column | str, patch: Column | str) -> Column:
    """Return the value set by ``patch``, or ``current_value`` if the patch itself is null."""
    patch = as_column(patch)
    return when(patch.isNull(), as_column(current_value)).otherwise(patch["value"])


def first_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate function: return the first non-null value, ordered by ``order_by``."""
    return min_by(value, when(as_column(value).isNotNull(), as_column(order_by)))


def last_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate function: return the last non-null value, ordered by ``order_by``."""
    return max_by(value, when(as_column(value).isNotNull(), as_column(order_by)))
