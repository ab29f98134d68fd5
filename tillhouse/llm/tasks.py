"""Helpers for running Python functions on executors over size-bounded Arrow batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillhouse.llm.arrays import run_start_mask, lengths_to_offsets
from tillhouse.sources.storage import write_shared_temp_file

SLICE_BYTES = 2**21

Batches = Iterator[pa.RecordBatch]


def _prepare_executors(spark: SparkSession) -> None:
    # Use smaller batches than Spark's default, since each is buffered several times in the JVM and in Python.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)
    _distribute_library(spark.sparkContext.applicationId)


@cache
def _distribute_library(application: str) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    spark = SparkSession.active()
    spark.sparkContext.addPyFile(
        write_shared_temp_file(spark, package_dir.name, ".zip", buffer.getvalue())
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(byte_offsets // slice_bytes))
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


def rebatch_by_text_size(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches so that each holds about ``slice_bytes`` of the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slice_by_bytes(batch["text"], slice_bytes)
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to the sanitized text and any ``extra_cols``. It must return one value per text."""
    _prepare_executors(SparkSession.active())

    def multi_column_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for row_slice in _slice_by_bytes(columns[0], slice_bytes):
                yield func(*[column[row_slice] for column in columns])

    def single_column_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return multi_column_udf(zip(batches))

    # Mark the UDF nondeterministic, or filter pushdown would make Spark evaluate it twice.
    return arrow_udf(
        multi_column_udf if extra_cols else single_column_udf, return_type
    ).asNondeterministic()(sanitize_text(text), *extra_cols)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)
