"""Merge a batch of changes into a keyed table. Each function returns the table's next version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from tillhouse.functions.measures import null_to_zero
from tillhouse.functions.patches import last_non_null, apply_patch
from tillhouse.functions.text import first_matching_label


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and update existing ones, using each key's latest change according to ``order_by``.

    Columns in ``insert_only`` keep the value with which the row was first inserted. Keys must not
    be null. The result has the target's columns plus ``action``: ``inserted``, ``updated`` or ``kept``.
    """
    value_columns = [name for name in target.columns if name not in keys]
    update_columns = [name for name in value_columns if name not in insert_only]
    sort_key = struct(*order_by)
    changes_by_key = changes.groupBy(*keys).agg(
        max_by(struct(*update_columns), sort_key).alias("_last"),
        *[min_by(name, sort_key).alias(f"_first_{name}") for name in insert_only],
    )
    is_new = col("_stored").isNull()
    is_unchanged = col("_last").isNull()

    def merge_column(name: str) -> Column:
        if name in insert_only:
            return when(is_new, col(f"_first_{name}")).otherwise(col(name))
        return when(is_unchanged, col(name)).otherwise(col("_last")[name])

    action = first_matching_label({"inserted": is_new, "kept": is_unchanged}, "updated")
    return (
        target.withColumn("_stored", lit(True))
        .join(changes_by_key, list(keys), "full")
        .withColumns({name: merge_column(name) for name in value_columns})
        .select(*target.columns, action.alias("action"))
    )


def apply_patches(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    order_by: str,
    patches: Mapping[str, Column],
) -> DataFrame:
    """Set each field to the latest value supplied for it, and count each row's changes in ``patch_count``.

    ``patches`` maps each column to the expression that extracts its patch from a change. Changes to
    unknown keys are ignored. Map-side aggregation shuffles only the latest value per key and field.
    """
    patches_by_key = (
        changes.select(
            key, order_by, *[patch.alias(name) for name, patch in patches.items()]
        )
        .groupBy(key)
        .agg(
            count("*").alias("_count"),
            *[last_non_null(name, order_by).alias(f"_new_{name}") for name in patches],
        )
    )
    return (
        target.join(patches_by_key, key, "left")
        .withColumns({name: apply_patch(name, f"_new_{name}") for name in patches})
        .select(*target.columns, null_to_zero("_count").alias("patch_count"))
    )
