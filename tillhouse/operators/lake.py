"""Medallion layers of the order lake: bronze (raw), silver (validated and deduplicated) and gold (aggregated)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, to_date
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.domain import CURRENCIES
from tillhouse.functions.measures import is_not_true, round_money
from tillhouse.functions.text import normalize_code, first_matching_label, labels
from tillhouse.operators.landing import PROVENANCE_COLUMNS
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.screening import split_rejected_rows
from tillhouse.sources import csv_text
from tillhouse.sources.schemas import get_feed

# This field is not in the order feed's schema. When partners send it, their totals cannot be trusted.
UNEXPECTED_FIELD = "discount_code"


def parse_bronze_records(uploads: DataFrame) -> DataFrame:
    """Parse files with balanced quotes into records, keeping all fields and each file's own header.

    Records are partitioned by landing date, so each date's directory gets a few large files.
    Spark splits any date that is too large for one task.
    """
    parsable_uploads = uploads.filter(csv_text.has_balanced_quotes(col("content")))
    dated_uploads = parsable_uploads.withColumn("landing_date", to_date("uploaded_at"))
    return csv_text.records(dated_uploads, "landing_date", "upload_id", "path")


def find_corrupt_files(uploads: DataFrame) -> DataFrame:
    """Return the unreadable or unparsable uploads, with their full content and rejection reason."""
    rejection_rules = {
        "unreadable": col("content").isNull(),
        "unparsable": ~csv_text.has_balanced_quotes(col("content")),
    }
    return split_rejected_rows(uploads, first_matching_label(rejection_rules)).rejected


def validate_bronze_records(bronze: DataFrame) -> DataFrame:
    """Cast bronze records to the order feed's schema and add any ``reasons`` for rejecting them from silver."""
    order_feed = get_feed("orders")
    schema = StructType(
        [*order_feed.schema, StructField(UNEXPECTED_FIELD, StringType())]
    )
    rejection_rules = {
        **{
            f"null_{name}": col(name).isNull()
            for name in ("order_id", "order_date", "total_amount")
        },
        "bad_currency": is_not_true(col("currency").isin(*CURRENCIES)),
        "unexpected_field": col(UNEXPECTED_FIELD).isNotNull(),
    }
    records = csv_text.cast_to_schema(
        bronze, schema, order_feed.time_form, *PROVENANCE_COLUMNS
    ).withColumn("currency", normalize_code("currency"))
    return records.withColumn("reasons", labels(rejection_rules))


def merge_silver(silver: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert into silver, keeping the latest record per order so that replays and stale uploads have no effect."""
    latest_first = [
        desc_nulls_last("updated_at"),
        desc("upload_id"),
        desc("record_number"),
    ]
    return first_per_key(silver.unionByName(accepted), ["order_id"], latest_first)


def aggregate_revenue(silver: DataFrame, partition_column: str) -> DataFrame:
    """Aggregate order count and revenue per day, channel and currency within each silver partition."""
    return silver.groupBy(
        to_date("order_date").alias("order_day"),
        "channel",
        "currency",
        partition_column,
    ).agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))


def gold_revenue(partial_aggregates: DataFrame) -> DataFrame:
    """Sum the results of ``aggregate_revenue`` across all partitions."""
    return partial_aggregates.groupBy("order_day", "channel", "currency").agg(
        F.sum("orders").alias("orders"), round_money(F.sum("revenue")).alias("revenue")
    )
