"""Read CSV files from storage, either with Spark's CSV reader or as whole-file uploads."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substr,
    try_validate_utf8,
)
from pyspark.sql.types import AtomicType, StructType

from tillhouse.functions.parsing import ISO_TIMESTAMP_PATTERN, parse_field
from tillhouse.session import configure_session
from tillhouse.sources.schemas import get_feed, require_columns
from tillhouse.sources.storage import Location

log = logging.getLogger(__name__)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_cols: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into ``schema`` by column name.

    Timestamps may use any ISO 8601 format. Missing columns and unparseable values become null. The
    added ``file_order`` column is a sort key for the original record order. Files are only splittable
    across tasks with ``multiline`` disabled, which is safe if no quoted field contains a line break.
    """
    raw_df = configure_session(spark).read.csv(
        path, header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
    require_columns(raw_df.columns, required_cols, path)
    typed_cols = [
        (
            parse_field(
                raw_df[field.name], field.dataType, ISO_TIMESTAMP_PATTERN
            ).alias(field.name)
            if field.name in raw_df.columns and isinstance(field.dataType, AtomicType)
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in schema
    ]
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return raw_df.select(*typed_cols, sort_key.alias("file_order"))


def read_feed(
    spark: SparkSession,
    path: str,
    feed_name: str,
    fallback: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a feed with its declared types, using ``fallback`` if ``path`` cannot be opened. Coded IDs stay strings."""
    feed = get_feed(feed_name)
    try:
        records_df = read_csv(
            spark, path, feed.schema_with_codes, feed.required, multiline
        )
    except AnalysisException:
        if fallback is None:
            raise
        log.warning("cannot open %s; reading %s instead", path, fallback)
        return read_feed(spark, fallback, feed_name, multiline=multiline)
    return feed.with_defaults(records_df.drop("file_order"))


def scan_uploads(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Return the relative ``path``, ``feed``, ``uploaded_at`` and ``content`` of each CSV file under a directory.

    The feed is the file name's prefix, as in ``shop-7/orders-2025-06-30.csv``. Content that is not
    valid UTF-8 becomes null. Files are only opened if the query uses ``content``.
    """
    files_df = configure_session(spark).read.load(
        upload_dir, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files_df.select(
        substr("path", lit(len(Location(spark, upload_dir).absolute()) + 2)).alias(
            "path"
        ),
        regexp_extract("path", r"/([A-Za-z_]*)[^/]*\z", 1).alias("feed"),
        col("modificationTime").alias("uploaded_at"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )
