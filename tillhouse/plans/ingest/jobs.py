"""Ingestion jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    lit,
    md5,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
)

from tillhouse.functions.measures import round_money, null_to_zero
from tillhouse.functions.text import empty_to_null, allowed_or_default
from tillhouse.operators import landing
from tillhouse.operators.increments import filter_increment, filter_unprocessed
from tillhouse.operators.sequences import number_rows
from tillhouse.operators.upserts import upsert
from tillhouse.session import run_concurrently
from tillhouse.sources.files import read_csv, scan_uploads
from tillhouse.sources.formats import CSV
from tillhouse.sources.schemas import FEEDS, TABLE_SCHEMAS, get_feed, get_table_schema
from tillhouse.sources.storage import Location, materialise
from tillhouse.sources.tables import (
    conform_to_schema,
    empty_table,
    read_table,
    table_path,
)
from tillhouse.sources.warehouse import Warehouse, publish_table, count_table_rows

SERVICE_FEEDS = (
    "deliveries",
    "delivery_status",
    "support_interactions",
    "csr_badges",
    "distributor_master",
    "stockist_inventory",
)
LOYALTY_FEEDS = ("loyalty_purchases", "loyalty_preferences", "loyalty_affinity")
CSV_FEED = "order_feed_csv"
_UNDECLARED_FEED = "undeclared"

log = logging.getLogger(__name__)


def import_csv_tables(
    spark: SparkSession, source_dir: str, *, csv_dir: str, multiline: bool = True
) -> DataFrame:
    """Populate a new source directory from ``<csv_dir>/<table>.csv`` extracts; return each table's row count.

    Columns are matched by name; missing and nested columns are null. A missing extract produces an
    empty table. If an extract has no ``feed_row`` values, its records are numbered in file order.
    """

    def import_table(name: str) -> DataFrame:
        path = f"{csv_dir}/{name}.csv"
        schema = get_table_schema(name)
        if not Location(spark, path).exists():
            log.warning("there is no extract %s", path)
            df = empty_table(spark, schema)
        else:
            df = read_csv(spark, path, schema, multiline=multiline)
            if (
                "feed_row" in schema.names
                and df.filter(col("feed_row").isNotNull()).isEmpty()
            ):
                df = number_rows(materialise(df), [], ["file_order"], "feed_row")
        df.select(*schema.names).write.parquet(table_path(source_dir, name))
        return read_table(spark, source_dir, name)

    return count_table_rows(
        dict(
            zip(
                TABLE_SCHEMAS,
                run_concurrently(
                    spark, *[partial(import_table, name) for name in TABLE_SCHEMAS]
                ),
            )
        )
    )


def collect_uploads(
    spark: SparkSession,
    source_dir: str,
    *,
    drop_dir: str,
    origin: str = landing.PRIMARY,
) -> DataFrame:
    """Append new or modified files under ``drop_dir`` to ``landed_files``; return their upload IDs."""
    existing = read_table(spark, source_dir, "landed_files", optional=True)
    files = scan_uploads(spark, drop_dir).withColumn("origin", lit(origin))
    join_keys = ["path", "origin", "uploaded_at"]
    new_files = materialise(
        files.select(*join_keys).join(existing, join_keys, "left_anti")
    )
    (max_upload_id,) = existing.agg(null_to_zero(F.max("upload_id"))).first()
    numbered = number_rows(new_files, [], ["uploaded_at", "path"], "upload_id")
    numbered = numbered.withColumn("upload_id", col("upload_id") + max_upload_id)
    # Filter on modification time so that files older than the earliest new file are never opened.
    (min_uploaded_at,) = new_files.agg(unix_micros(F.min("uploaded_at"))).first()
    recent_files = files.filter(
        col("uploaded_at") >= timestamp_micros(lit(min_uploaded_at).cast("bigint"))
    )
    uploads = conform_to_schema(recent_files.join(numbered, join_keys), "landed_files")
    uploads.write.mode("append").parquet(table_path(source_dir, "landed_files"))
    return numbered


def land_changed_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new or changed uploads to the landing area; return the full landing log.

    The content hash for each path is persisted between runs, and uploads already in the log are skipped.
    """
    uploads = read_table(spark, source_dir, "landed_files").filter(
        col("origin") == landing.PRIMARY
    )
    warehouse = Warehouse(spark, output_dir)
    hash_schema = uploads.select(
        "path", "upload_id", lit("").alias("fingerprint")
    ).schema
    hashes = warehouse.read_or_empty("landing_hashes", hash_schema)
    pending = filter_unprocessed(
        warehouse.read_or_empty("landing_log", hash_schema), uploads, "upload_id"
    )
    with warehouse.release() as release:
        log_entries = release.append(
            "landing_log", landing.classify_uploads(pending, hashes)
        )
        landed = log_entries.filter(col("action").isin("new", "changed"))
        run_concurrently(
            spark,
            lambda: release.append(
                "landing_area", pending.join(landed, "upload_id", "left_semi")
            ),
            lambda: release.replace(
                "landing_hashes",
                upsert(hashes, landed, ["path"], ["upload_id"]).drop("action"),
            ),
        )
    return warehouse.read("landing_log").drop("fingerprint")


def _publish_feeds(
    warehouse: Warehouse,
    validated: DataFrame,
    layer: str,
    parse_records: Callable[[DataFrame, str], DataFrame],
    report: str,
) -> DataFrame:
    """Overwrite ``<layer>_<feed>`` for each feed with a loaded file, and the load report covering all files.

    Files are partitioned by declared feed in a single pass, so each table reads only its own partition.
    All undeclared feeds share one write, regardless of how many there are. A feed name that is not a
    safe identifier is replaced by its MD5 hash.
    """
    files = materialise(
        validated.withColumn(
            "kind", allowed_or_default("feed", FEEDS, _UNDECLARED_FEED)
        ),
        "kind",
    )
    safe_name = when(col("feed").rlike(r"\A[a-z0-9_]{1,64}\z"), col("feed")).otherwise(
        md5("feed")
    )
    loaded = files.filter(col("outcome") == "loaded").withColumn(
        "table", concat(lit(f"{layer}_"), safe_name)
    )
    tables_by_kind = dict(loaded.groupBy("kind").agg(collect_set("table")).collect())
    with warehouse.release() as release:

        def write_tables(kind: str) -> list[DataFrame]:
            feed_files = loaded.filter(col("kind") == kind)
            if kind != _UNDECLARED_FEED:
                return [
                    release.replace(f"{layer}_{kind}", parse_records(feed_files, kind))
                ]
            records = landing.raw_records(feed_files, None, "table")
            schemas = dict.fromkeys(tables_by_kind[kind], records.drop("table").schema)
            return release.distribute(records, col("table"), schemas)

        written = run_concurrently(
            warehouse.spark, *[partial(write_tables, kind) for kind in tables_by_kind]
        )
        release.replace(
            report,
            landing.load_report(files.drop("kind"), chain.from_iterable(written)),
        )
    return loaded


def load_raw_feeds(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each feed's raw table from its current files; return the load outcome of each file.

    If a feed has no loadable file, its existing table is left unchanged.
    """
    validated = landing.validate_files(
        landing.get_current_files(read_table(spark, source_dir, "landed_files"))
    )
    warehouse = Warehouse(spark, output_dir)
    _publish_feeds(
        warehouse, validated, "raw", landing.raw_records, report="load_report"
    )
    return warehouse.read("load_report")


def loyalty_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    feeds: Sequence[str] = LOYALTY_FEEDS,
) -> DataFrame:
    """Overwrite the raw loyalty tables, using fallback copies of unreadable files; return the load report."""
    validated = landing.validate_files_with_fallback(
        read_table(spark, source_dir, "landed_files"), feeds
    )
    warehouse = Warehouse(spark, output_dir)
    _publish_feeds(
        warehouse, validated, "raw", landing.raw_records, report="loyalty_load_report"
    )
    return warehouse.read("loyalty_load_report")


def _stage_feed(
    spark: SparkSession, source_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    files = landing.get_current_files(
        read_table(spark, source_dir, "landed_files"), [feed]
    )
    return publish_table(
        landing.staged_records(files, feed), f"stg_{feed}", output_dir
    ).drop("upload_id")


def stage_order_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current order files as a typed staging table; return its order lines."""
    return _stage_feed(spark, source_dir, output_dir, "orders").select(
        "path",
        "record_number",
        "order_id",
        "customer_id",
        "product_id",
        col("order_level_payment_status").alias("order_status"),
        "total_amount",
        "order_date",
    )


def stage_customer_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current customer files as a typed staging table, preserving phone numbers and addresses verbatim."""
    return _stage_feed(spark, source_dir, output_dir, "customers")


def stage_service_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    feeds: Sequence[str] = SERVICE_FEEDS,
) -> DataFrame:
    """Publish a typed staging table for each delivery, support and distributor feed; return a column profile."""
    for name in feeds:
        get_feed(name)
    validated = landing.validate_files(
        landing.get_current_files(read_table(spark, source_dir, "landed_files"), feeds)
    )
    warehouse = Warehouse(spark, output_dir)
    loaded = _publish_feeds(
        warehouse, validated, "stg", landing.staged_records, report="staging_report"
    )
    return landing.profile_columns(loaded, warehouse.read("staging_report"))


def append_order_feed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append order lines past the stored watermark to the CSV feed, partitioned by update month.

    All partitions are written in a single pass. Returns control totals per day and category, computed
    by reading back the full feed.
    """
    warehouse = Warehouse(spark, output_dir)
    new_lines = filter_increment(
        read_table(spark, source_dir, "order_feed"),
        "feed_row",
        after=warehouse.mark(CSV_FEED),
    )
    lines_with_month = new_lines.withColumn(
        "update_month", trunc("updated_at", "month")
    )
    with warehouse.release() as release:
        append_lines = partial(
            release.append, CSV_FEED, lines_with_month, CSV, ["update_month"]
        )
        _, (max_feed_row,) = run_concurrently(
            spark, append_lines, new_lines.agg(F.max("feed_row")).first
        )
        if max_feed_row is not None:
            release.mark(CSV_FEED, max_feed_row)
    return (
        warehouse.read(CSV_FEED)
        .groupBy(
            to_date("order_date").alias("order_day"),
            empty_to_null("category").alias("category"),
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("orders"),
            round_money(F.sum("total_amount")).alias("amount_sum"),
            F.max("feed_row").alias("last_feed_row"),
        )
    )
