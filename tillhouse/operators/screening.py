"""Helpers for splitting rows into accepted and rejected sets, with rejection reasons."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.measures import is_not_true


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row is in exactly one; rejected rows have an extra ``reasons`` column."""

    accepted: DataFrame
    rejected: DataFrame


class MergeResult(NamedTuple):
    """The updated table and the rejected changes, with their ``reasons``."""

    table: DataFrame
    rejected: DataFrame


def split_rejected_rows(df: DataFrame, reasons: Column) -> ValidationResult:
    """Split ``df``, rejecting the rows for which ``reasons`` is neither null nor empty."""
    flagged = df.withColumn("reasons", reasons)
    is_rejected = col("reasons") != ""
    return ValidationResult(
        flagged.filter(is_not_true(is_rejected)).drop("reasons"),
        flagged.filter(is_rejected),
    )
