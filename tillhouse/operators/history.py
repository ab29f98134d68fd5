"""Type 2 slowly changing dimensions: one row per version, with its validity interval."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.patches import make_patch
from tillhouse.functions.times import valid_to
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.sequences import SkewAwareWindow
from tillhouse.sources.storage import materialise


def build_scd2_versions(
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 versions from each key's changes, applied in ``order_by`` order.

    A change has a ``valid_from`` time and a patch in each of the ``tracked_columns``. It starts a new
    version only if it alters a value, so replaying a change adds no version, while reverting to older
    values does.
    """
    window = SkewAwareWindow(changes, [key], order_by)
    with_previous = window.scan(
        changes, previous={f"_old_{name}": col(name) for name in tracked_columns}
    )
    new_values = {name: coalesce(name, f"_old_{name}") for name in tracked_columns}
    has_changed = reduce(
        or_,
        [~new_values[name].eqNullSafe(col(f"_old_{name}")) for name in tracked_columns],
    )
    version_starts = with_previous.filter(has_changed).select(
        *dict.fromkeys([key, *order_by, "valid_from"]),
        *[new_values[name]["value"].alias(name) for name in tracked_columns],
    )
    versions = window.scan(
        materialise(version_starts),
        totals={"version_number": lit(1)},
        following={"next": make_patch("valid_from")},
    )
    return versions.select(
        key,
        col("version_number").cast("int"),
        *tracked_columns,
        "valid_from",
        valid_to("next.value").alias("valid_to"),
        col("next").isNull().alias("current_flag"),
    )


def join_version_as_of(
    facts: DataFrame, history: DataFrame, key: str, time_column: str, name: str
) -> DataFrame:
    """As-of join: add column ``name`` with the key's highest version number valid from ``time_column`` or earlier.

    ``history`` comes from ``build_scd2_versions``. A null ``valid_from`` precedes all times, and a fact with a null
    time gets no version. Facts and versions are unioned and scanned in time order to avoid join fan-out on hot keys.
    """
    timeline_parts = [
        history.select(
            key,
            col("valid_from").alias(time_column),
            "version_number",
            lit(False).alias("is_fact"),
        ),
        facts.withColumn("is_fact", lit(True)),
    ]
    timeline = union_by_name(timeline_parts)
    version_number = col("version_number")
    # Only version 1 can be dated after its successors, so use it only when no later version applies.
    candidates = {
        "later_version": when(version_number > 1, version_number),
        "any_version": version_number,
    }
    scanned = SkewAwareWindow(
        timeline, [key], [time_column, "is_fact", "version_number"]
    ).scan(timeline, previous=candidates)
    matched_version = when(col(time_column).isNotNull(), coalesce(*candidates))
    return scanned.filter("is_fact").select(*facts.columns, matched_version.alias(name))
