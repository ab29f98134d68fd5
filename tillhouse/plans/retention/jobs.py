"""The data retention job.

Each governed table is stored in the warehouse as a live table, ``retained_<name>``, and an archive
table, ``archived_<name>``, both partitioned by month. A run rewrites only the partitions in which it
archives or erases rows, and commits them in the same release as its audit log.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date, year

from tillhouse.functions.measures import is_true, null_to_zero
from tillhouse.functions.times import DEFAULT_AS_OF, to_utc, timestamp_literal
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.plans.orders.jobs import latest_orders
from tillhouse.plans.trust.jobs import customer_trust_scores
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import materialise, short_lived_copies
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Release, Warehouse, count_table_rows

RETENTION_DAYS_BY_LAYER = {"bronze": 30, "silver": 90, "gold": 400}
AUDIT_LOG_TABLE = "retention_audit"
VERIFICATIONS_TABLE = "retention_verifications"
_MONTH_COLUMN = "data_month"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GovernedTable:
    """A table subject to retention, with its layer, date column and the source for its initial load."""

    name: str
    layer: str
    dated_by: str
    source: Callable[[SparkSession, str], DataFrame]

    @property
    def live(self) -> str:
        return f"retained_{self.name}"

    @property
    def archive(self) -> str:
        return f"archived_{self.name}"

    def day(self) -> Column:
        return to_date(self.dated_by).alias("data_day")


GOVERNED_TABLES = (
    GovernedTable(
        "landed_files",
        "bronze",
        "uploaded_at",
        partial(read_table, name="landed_files"),
    ),
    GovernedTable(
        "store_events", "bronze", "created_at", partial(read_table, name="store_events")
    ),
    GovernedTable("latest_orders", "silver", "order_date", latest_orders),
    GovernedTable("customer_trust_scores", "gold", "score_date", customer_trust_scores),
)


def enforce_data_retention(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    runs: Sequence[datetime] = (datetime(2025, 6, 1), DEFAULT_AS_OF),
    layer_days: Mapping[str, int] | None = None,
) -> DataFrame:
    """Archive expired rows and process erasure requests; return live, archived and erased counts by table and day.

    Tables missing from the warehouse in ``output_dir`` are initialised first. ``apply_retention`` then
    runs as of each timestamp in ``runs``, erasing the customers whose deletion was requested before it.
    """
    warehouse = Warehouse(spark, output_dir)
    if missing_tables := [
        table for table in GOVERNED_TABLES if table.live not in warehouse.tables()
    ]:
        with short_lived_copies(), warehouse.release() as release:
            run_concurrently(
                spark,
                *[
                    partial(_initialise_table, release, table, source_dir)
                    for table in missing_tables
                ],
            )
    events = read_table(spark, source_dir, "store_events")
    for as_of in runs:
        apply_retention(spark, warehouse.root, events, as_of, layer_days)

    def build_row_counts(table: GovernedTable) -> DataFrame:
        table_by_metric = {"live_rows": table.live, "archived_rows": table.archive}
        stored_counts = [
            warehouse.read(name).select(table.day(), lit(1).alias(metric))
            for metric, name in table_by_metric.items()
        ]
        erased_counts = (
            warehouse.read(AUDIT_LOG_TABLE)
            .filter(col("table_name") == table.name)
            .select("data_day", "erased_rows")
        )
        return union_by_name([*stored_counts, erased_counts]).withColumns(
            {"table_name": lit(table.name), "layer": lit(table.layer)}
        )

    aggregations = [
        null_to_zero(F.sum(metric)).alias(metric)
        for metric in ("live_rows", "archived_rows", "erased_rows")
    ]
    return (
        union_by_name(map(build_row_counts, GOVERNED_TABLES))
        .groupBy("table_name", "data_day", "layer")
        .agg(*aggregations)
    )


def apply_retention(
    spark: SparkSession,
    store_dir: str,
    events: DataFrame,
    as_of: datetime,
    layer_days: Mapping[str, int] | None = None,
) -> DataFrame:
    """Apply retention to an initialised warehouse; return the ``remaining_rows`` of erased customers per table.

    Rows of customers who requested deletion are removed from both the live and archive tables. Live
    rows older than their layer's retention period at ``as_of`` are then archived; rows with a null date
    never are. The run is idempotent, so it is safe to repeat or restart.

    Superseded directories are deleted immediately if this application wrote them. The library does not
    delete older ones: their rows count as remaining, and a warning is logged, until the storage owner
    removes the directories listed by ``Warehouse.superseded``.
    """
    warehouse = Warehouse(spark, store_dir, keep_releases=0)
    retention_days = RETENTION_DAYS_BY_LAYER | dict(layer_days or {})
    deletion_requests = events.filter(
        (col("event_type") == "customer_delete")
        & (col("created_at") < timestamp_literal(as_of))
    )
    with short_lived_copies():
        customers_to_erase = materialise(
            deletion_requests.select("customer_id").dropna().distinct()
        )
        with warehouse.release() as release:
            tasks = [
                partial(
                    _apply_table_retention,
                    release,
                    table,
                    customers_to_erase,
                    as_of,
                    retention_days[table.layer],
                )
                for table in GOVERNED_TABLES
            ]
            release.append(
                AUDIT_LOG_TABLE, union_by_name(run_concurrently(spark, *tasks))
            )
        return _verify_erasure(warehouse, customers_to_erase, as_of)


def _month_key(date_col: Column) -> Column:
    """Return the month as a yyyyMM integer such as 202506, or 0 for a null date."""
    return null_to_zero(100 * year(date_col) + F.month(date_col))


def _write_month_partitions(
    release: Release, name: str, table: GovernedTable, df: DataFrame, months: set[int]
) -> None:
    rebalanced = df.withColumn(_MONTH_COLUMN, _month_key(table.day())).hint(
        "rebalance", _MONTH_COLUMN
    )
    release.replace_partitions(name, rebalanced, _MONTH_COLUMN, months.__contains__)


def _initialise_table(release: Release, table: GovernedTable, source_dir: str) -> None:
    source_df = table.source(release.warehouse.spark, source_dir)
    _write_month_partitions(release, table.live, table, source_df, set())
    _write_month_partitions(release, table.archive, table, source_df.limit(0), set())


def _apply_table_retention(
    release: Release,
    table: GovernedTable,
    forgotten: DataFrame,
    as_of: datetime,
    days: int,
) -> DataFrame:
    """Rewrite the table's affected month partitions and return the audit rows."""
    warehouse = release.warehouse
    schema = warehouse.read(table.live).schema
    is_erased = col("is_erased")
    was_live = col("was_live")
    should_archive = (
        was_live
        & ~is_erased
        & is_true(table.day() < to_utc(as_of).date() - timedelta(days))
    )

    def read_with_retention_flags(read_fn: Callable[[str], DataFrame]) -> DataFrame:
        table_names = table.live, table.archive
        df = union_by_name(
            read_fn(name).withColumn("was_live", lit(name == table.live))
            for name in table_names
        )
        if "customer_id" not in schema.names:
            return df.withColumn("is_erased", lit(False))
        return join_dimension(
            df, forgotten.withColumn("is_erased", lit(True)), "customer_id"
        ).fillna(False, "is_erased")

    change_counts = materialise(
        read_with_retention_flags(warehouse.read)
        .filter(should_archive | is_erased)
        .groupBy(table.day())
        .agg(
            count_if(should_archive).alias("archived_rows"),
            count_if(is_erased).alias("erased_rows"),
        )
    )
    if affected_months := {
        month
        for (month,) in change_counts.select(_month_key(col("data_day")))
        .distinct()
        .collect()
    }:
        non_erased = read_with_retention_flags(
            lambda name: warehouse.read_partitions(
                name, schema, affected_months.__contains__
            )
        ).filter(~is_erased)
        _write_month_partitions(
            release,
            table.live,
            table,
            non_erased.filter(was_live & ~should_archive).select(*schema.names),
            affected_months,
        )
        _write_month_partitions(
            release,
            table.archive,
            table,
            non_erased.filter(~was_live | should_archive).select(*schema.names),
            affected_months,
        )
    return change_counts.select(
        timestamp_literal(as_of).alias("as_of"),
        lit(table.name).alias("table_name"),
        "*",
    )


def _verify_erasure(
    warehouse: Warehouse, forgotten: DataFrame, as_of: datetime
) -> DataFrame:
    """Scan all table files, including superseded ones, for rows of erased customers and log the result."""
    remaining_by_table = {}
    for table in GOVERNED_TABLES:
        if "customer_id" in warehouse.read(table.live).columns:
            reader = warehouse.spark.read.schema(forgotten.schema).option(
                "recursiveFileLookup", "true"
            )
            stored_rows = reader.parquet(
                f"{warehouse.root}/{table.live}", f"{warehouse.root}/{table.archive}"
            )
            remaining_by_table[table.name] = stored_rows.join(
                forgotten, "customer_id", "left_semi"
            )
    remaining_counts = (
        count_table_rows(remaining_by_table)
        .toDF("table_name", "remaining_rows")
        .withColumn("as_of", timestamp_literal(as_of))
    )
    other_runs = warehouse.read_or_empty(
        VERIFICATIONS_TABLE, remaining_counts.schema
    ).filter(col("as_of") != timestamp_literal(as_of))
    report = warehouse.replace(
        VERIFICATIONS_TABLE, other_runs.union(remaining_counts)
    ).filter(col("as_of") == timestamp_literal(as_of))
    if total_remaining := sum(row.remaining_rows for row in report.collect()):
        log.warning(
            "%d erased rows remain on storage until these folders are removed: %s",
            total_remaining,
            warehouse.superseded(),
        )
    else:
        log.info(
            "no file of %s holds a row of a customer forgotten by %s",
            warehouse.root,
            as_of,
        )
    return report
