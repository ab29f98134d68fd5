"""Ingest partner uploads: detect changes, select and validate files, and parse them into raw or typed records.

An *upload* is a row of ``landed_files``. Its content is null if the file could not be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampType,
)

from tillhouse.functions.measures import is_not_true, is_true, null_to_zero
from tillhouse.functions.parsing import parse_field
from tillhouse.functions.text import first_matching_label
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.sequences import SkewAwareWindow
from tillhouse.sources import csv_text
from tillhouse.sources.schemas import FEEDS, get_feed
from tillhouse.sources.storage import materialise

PRIMARY, SPARE = "bucket", "fallback"
PROVENANCE_COLUMNS = ("path", "upload_id", "record_number")

# Data types implied by the service feeds' column naming conventions. These also cover columns that no schema declares.
TYPES_BY_NAME_PATTERN = {
    r"\A(order_id|interaction_id|csr_id|stockist_id|sku_id|resolution_minutes)\z": LongType(),
    r"_qty\z": DecimalType(38, 12),
    r"_(ts|at|timestamp)\z": TimestampType(),
    r"_(date|from|to)\z": DateType(),
}


def classify_uploads(uploads: DataFrame, stored_hashes: DataFrame) -> DataFrame:
    """Classify each upload attempt as ``new``, ``changed``, ``unchanged`` or ``missing``.

    ``stored_hashes`` has the ``fingerprint`` of each path from earlier runs. Only hashes are
    shuffled, never contents. MD5 collisions can be crafted, so the fingerprint includes a second hash.
    """
    md5 = F.md5(col("content").cast("binary"))
    attempts = uploads.select(
        "upload_id",
        "path",
        md5.alias("content_md5"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        concat(md5, F.hex(xxhash64("content"))).alias("fingerprint"),
    )
    # A stored hash has a null upload id, so it sorts first within its path.
    timeline = union_by_name(
        [materialise(attempts), stored_hashes.select("path", "fingerprint")]
    )
    fingerprint = col("fingerprint")
    previous_fingerprint = col("stored")
    action_rules = {
        "missing": fingerprint.isNull(),
        "new": previous_fingerprint.isNull(),
        "unchanged": previous_fingerprint == fingerprint,
    }
    return (
        SkewAwareWindow(timeline, ["path"], ["upload_id"])
        .scan(timeline, previous={"stored": fingerprint})
        .filter(col("upload_id").isNotNull())
        .select(
            *attempts.columns,
            first_matching_label(action_rules, "changed").alias("action"),
        )
    )


def _select_upload_metadata(uploads: DataFrame) -> DataFrame:
    """Select only the columns needed to rank uploads, which keeps file contents out of the sort."""
    return uploads.select(
        "upload_id",
        "feed",
        "path",
        "origin",
        col("content").isNull().alias("is_unreadable"),
    )


def _filter_selected_uploads(uploads: DataFrame, selected: DataFrame) -> DataFrame:
    """Semi-join uploads to the selected ids. Contents are not shuffled as long as the ids can be broadcast."""
    return uploads.join(
        materialise(selected.select("upload_id")), "upload_id", "left_semi"
    )


def get_current_files(
    uploads: DataFrame, feeds: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest readable primary upload per feed and path. Content is null if none was readable."""
    primary_uploads = uploads.filter(col("origin") == PRIMARY)
    if feeds is not None:
        primary_uploads = primary_uploads.filter(col("feed").isin(*feeds))
    latest = first_per_key(
        _select_upload_metadata(primary_uploads),
        ["feed", "path"],
        ["is_unreadable", desc("upload_id")],
    )
    return _filter_selected_uploads(primary_uploads, latest)


def _is_unparsable() -> Column:
    return (
        is_not_true(csv_text.has_balanced_quotes(col("content")))
        | col("header").isNull()
    )


def _null_if_unreadable(name: str) -> Column:
    return when(col("content").isNotNull(), col(name)).alias(name)


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file with its load ``outcome``: ``missing``, ``unparsable``, ``rejected`` or ``loaded``."""
    required_by_feed = [
        when(col("feed") == name, lit(sorted(feed.required)))
        for name, feed in FEEDS.items()
        if feed.required
    ]
    missing_columns = array_except(coalesce(*required_by_feed), "header")
    outcome_rules = {
        "missing": col("content").isNull(),
        "unparsable": _is_unparsable(),
        "rejected": array_size(missing_columns) > 0,
    }
    outcome = col("outcome")
    return (
        files.withColumn("header", csv_text.header(col("content")))
        .withColumn("outcome", first_matching_label(outcome_rules, "loaded"))
        .select(
            "feed",
            "path",
            _null_if_unreadable("upload_id"),
            outcome,
            when(outcome == "rejected", array_join(missing_columns, ","))
            .otherwise("")
            .alias("missing_columns"),
            "content",
        )
    )


def validate_files_with_fallback(uploads: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return the file to use for each path and its ``outcome``: ``failed``, ``skipped`` or ``loaded``.

    The latest fallback copy is used when the latest primary upload is unreadable. It is not used when
    that upload is readable but malformed: in that case the partner must resend the file.
    """
    for name in feeds:
        get_feed(name)
    candidates = uploads.filter(col("feed").isin(*feeds)).withColumn(
        "content", when(col("origin").isin(PRIMARY, SPARE), col("content"))
    )
    latest_per_origin = first_per_key(
        _select_upload_metadata(candidates),
        ["feed", "path", "origin"],
        [desc("upload_id")],
    )
    selected = first_per_key(
        latest_per_origin, ["feed", "path"], ["is_unreadable", col("origin") != PRIMARY]
    )
    outcome_rules = {
        "failed": _is_unparsable(),
        "skipped": ~csv_text.has_records(col("content")),
    }
    return (
        _filter_selected_uploads(candidates, selected)
        .withColumn("header", csv_text.header(col("content")))
        .select(
            "feed",
            "path",
            _null_if_unreadable("upload_id"),
            _null_if_unreadable("origin"),
            first_matching_label(outcome_rules, "loaded").alias("outcome"),
            "content",
        )
    )


def load_report(files: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """Return the validated files without their content, adding each file's ``record_count`` across ``tables``."""
    upload_ids = union_by_name(
        df.select("upload_id") for df in [files.limit(0), *tables]
    )
    counts = upload_ids.groupBy("upload_id").agg(count("*").alias("record_count"))
    report = files.drop("content")
    return join_dimension(report, counts, "upload_id").select(
        *report.columns, null_to_zero("record_count").alias("record_count")
    )


def raw_records(files: DataFrame, feed: str | None, *keep: str) -> DataFrame:
    """Parse a feed's files into string records, with declared columns by name and all others in the ``extra`` map."""
    declared_columns = FEEDS[feed].schema.names if feed in FEEDS else []
    extra_columns = array_except("header", lit(declared_columns).cast("array<string>"))
    parsed = (
        csv_text.records(files, "upload_id", "path", *keep)
        .withColumn("others", extra_columns)
        .withColumn(
            "extra", map_from_arrays("others", transform("others", csv_text.field))
        )
    )
    return csv_text.select_by_header(
        parsed, declared_columns, *PROVENANCE_COLUMNS, "extra", *keep
    ).replace("", None, declared_columns)


def staged_records(files: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's files and cast the records to its schema. Files truncated inside a quoted field are skipped."""
    parsable_files = files.filter(csv_text.has_balanced_quotes(col("content")))
    parsed = csv_text.records(parsable_files, "upload_id", "path")
    feed_spec = get_feed(feed)
    return feed_spec.with_defaults(
        csv_text.cast_to_schema(
            parsed, feed_spec.schema, feed_spec.time_form, *PROVENANCE_COLUMNS
        )
    )


def profile_columns(files: DataFrame, report: DataFrame) -> DataFrame:
    """Count nulls and distinct typed values for every column in the loaded files' headers, given their load report."""
    name = col("column_name")
    raw_value = col("text")
    flag_value = is_true(parse_field(raw_value, BooleanType())).cast("string")
    typed_value = when(name == "is_current", flag_value).otherwise(
        parse_field(raw_value, StringType())
    )
    for pattern, data_type in TYPES_BY_NAME_PATTERN.items():
        typed_value = when(
            name.rlike(pattern), parse_field(raw_value, data_type).cast("string")
        ).otherwise(typed_value)

    # is_current defaults to false even in files that lack the column. Each distinct raw value is parsed only once.
    column_stats = (
        csv_text.records(files, "upload_id", "feed")
        .withColumn("column_name", explode(array_union("header", lit(["is_current"]))))
        .groupBy("feed", "column_name", csv_text.field(name).alias("text"))
        .agg(count("*").alias("records"))
        .groupBy("feed", "column_name", typed_value.alias("value"))
        .agg(F.sum("records").alias("records"))
        .groupBy("feed", "column_name")
        .agg(
            F.sum(when(col("value").isNotNull(), col("records"))).alias("filled"),
            count("value").alias("distinct_count"),
        )
    )
    header_columns = files.select(
        "feed", explode(csv_text.header(col("content"))).alias("column_name")
    ).distinct()
    feed_totals = report.groupBy("feed").agg(
        F.sum("record_count").alias("record_count")
    )
    return (
        header_columns.join(column_stats, ["feed", "column_name"], "left")
        .join(feed_totals, "feed")
        .select(
            "feed",
            "column_name",
            "record_count",
            (col("record_count") - null_to_zero("filled")).alias("null_count"),
            null_to_zero("distinct_count").alias("distinct_count"),
        )
    )


def parse_exchange_rates(uploads: DataFrame) -> DataFrame:
    """Return the treasury's euro rate per currency and hour. A later non-null rate overrides an earlier one.

    Rates are independent of each other, so the complete lines of a truncated file are still used.
    """
    files = uploads.filter(col("feed") == "fx_rates")
    records = staged_records(
        files.withColumn("content", csv_text.drop_unterminated_line(files.content)),
        "fx_rates",
    )
    latest_valid_first = [
        col("eur_rate").isNull(),
        desc("upload_id"),
        desc("record_number"),
    ]
    return first_per_key(records, ["currency", "rate_hour"], latest_valid_first).drop(
        *PROVENANCE_COLUMNS
    )
