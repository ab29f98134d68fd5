"""Data quality: rule-based checks, the order quality gate, quarantine, reconciliation and volume checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from tillhouse.domain import CURRENCIES
from tillhouse.functions.measures import is_not_true, null_to_zero
from tillhouse.functions.text import normalize_code, labels
from tillhouse.operators.joins import null_safe_join, union_by_name
from tillhouse.sources.storage import materialise

REQUIRED_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount")
ORDER_LINE_KEY = ("order_id", "product_id")
DUPLICATE_LINE = "duplicate_order_product"
MAX_NULL_AMOUNT_SHARE = Decimal("0.005")

Tables = Mapping[str, DataFrame]
ColumnRules = Mapping[str, Sequence[str]]


class QualityGateError(RuntimeError):
    """Raised when order lines fail the quality checks required for publishing."""


class ForeignKey(NamedTuple):
    """A constraint that every non-null ``column`` value in ``child`` exists in the same column of ``parent``."""

    child: str
    column: str
    parent: str


def _unpivot(
    exprs: Mapping[str, Column] | Mapping[int, Column], name: str, value_name: str
) -> Column:
    """Unpivot ``exprs`` into one row per entry, with the key in column ``name`` and the value in ``value_name``."""
    return inline(
        array(
            *[
                struct(lit(key).alias(name), exprs[key].alias(value_name))
                for key in exprs
            ]
        )
    )


def check_not_null(tables: Tables, rules: ColumnRules) -> DataFrame:
    """Count the nulls in each listed column, scanning each table once."""

    def count_nulls(table: str, columns: Sequence[str]) -> DataFrame:
        counts = tables[table].agg(
            count("*").alias("_rows"), *[count(name).alias(name) for name in columns]
        )
        nulls = {name: col("_rows") - col(name) for name in columns}
        return counts.select(
            lit(table).alias("table_name"),
            "_rows",
            _unpivot(nulls, "column_name", "null_count"),
        )

    return union_by_name(
        count_nulls(table, columns) for table, columns in rules.items()
    ).select(
        "table_name",
        "column_name",
        col("_rows").alias("row_count"),
        "null_count",
        (col("null_count") == 0).alias("passed"),
    )


def check_unique(tables: Tables, rules: ColumnRules) -> DataFrame:
    """Count the duplicated non-null values in each listed column and the surplus rows they produce.

    Each table is scanned once, and all rules share the same shuffle.
    """
    table_columns = [
        (table, column) for table, columns in rules.items() for column in columns
    ]

    def unpivot_table(table: str) -> DataFrame:
        values_by_rule = {
            table_columns.index((table, name)): col(name).cast("string")
            for name in rules[table]
        }
        return (
            tables[table]
            .select(_unpivot(values_by_rule, "rule", "value"))
            .filter(col("value").isNotNull())
        )

    # Add one null placeholder per rule so that empty tables appear in the report. It never counts as a duplicate.
    placeholders = (
        tables[table_columns[0][0]]
        .sparkSession.range(len(table_columns), numPartitions=1)
        .selectExpr("int(id) AS rule")
    )
    value_counts = (
        union_by_name([placeholders, *map(unpivot_table, rules)])
        .groupBy("rule", "value")
        .count()
    )
    duplicate_counts = value_counts.groupBy("rule").agg(
        count_if(col("count") > 1).alias("repeated_keys"),
        F.sum(col("count") - 1).alias("surplus_rows"),
    )
    table_name, column_name = (
        get(lit(list(names)), "rule") for names in zip(*table_columns)
    )
    return duplicate_counts.select(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        "repeated_keys",
        "surplus_rows",
        (col("repeated_keys") == 0).alias("passed"),
    )


def check_accepted_values(feed: DataFrame, allowed: ColumnRules) -> DataFrame:
    """Return each non-null value not allowed in its column, with its row count and first ``feed_row``."""
    invalid_values = {
        name: when(~col(name).isin(*values), col(name))
        for name, values in allowed.items()
    }
    return (
        feed.select("feed_row", _unpivot(invalid_values, "column_name", "bad_value"))
        .filter(col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"), F.min("feed_row").alias("first_feed_row"))
    )


def check_foreign_keys(tables: Tables, rules: Sequence[ForeignKey]) -> DataFrame:
    """Return each orphaned foreign key value with the number of rows that reference it."""

    def find_orphans(rule: ForeignKey) -> DataFrame:
        key = col(rule.column)
        key_counts = (
            tables[rule.child]
            .filter(key.isNotNull())
            .groupBy(key)
            .agg(count("*").alias("row_count"))
        )
        return key_counts.join(
            tables[rule.parent].select(key).distinct(), rule.column, "left_anti"
        ).select(
            lit(rule.child).alias("child_table"),
            lit(rule.column).alias("column_name"),
            key.alias("missing_id"),
            "row_count",
        )

    return union_by_name(map(find_orphans, rules))


def order_line_error_conditions() -> dict[str, Column]:
    """Return the row-level error conditions for an order line, keyed by check name."""
    null_checks = {
        f"null_{name}": col(name).isNull() for name in REQUIRED_ORDER_COLUMNS
    }
    return null_checks | {"negative_total_amount": col("total_amount") < 0}


def build_order_quality_report(lines: DataFrame) -> DataFrame:
    """Run the seven order quality checks and return the number of ``failures`` for each.

    A missing required column fails its null check. The duplicate check is skipped if
    a key column is missing.
    """
    missing = {*REQUIRED_ORDER_COLUMNS, *ORDER_LINE_KEY} - set(lines.columns)
    checks = order_line_error_conditions()
    totals = (
        lines.select("*", *[lit(None).cast("int").alias(name) for name in missing])
        .groupBy(*ORDER_LINE_KEY)
        .agg(
            count("*").alias("rows"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
        )
        .agg(
            count("*").alias("keys"),
            *[null_to_zero(F.sum(name)).alias(name) for name in ["rows", *checks]],
        )
    )
    failures = {"empty_table": (col("rows") == 0).cast("bigint")}
    failures |= {name: col(name) for name in checks}
    failures |= {
        f"null_{name}": greatest("rows", lit(1))
        for name in REQUIRED_ORDER_COLUMNS
        if name in missing
    }
    failures[DUPLICATE_LINE] = (
        lit(0) if missing & set(ORDER_LINE_KEY) else col("rows") - col("keys")
    )
    return totals.select(_unpivot(failures, "check_name", "failures")).withColumn(
        "passed", col("failures") == 0
    )


def enforce_quality_gate(report: DataFrame) -> None:
    """Raise ``QualityGateError`` if any check from ``build_order_quality_report`` failed."""
    failed = [
        f"{check.check_name} ({check.failures})"
        for check in report.collect()
        if not check.passed
    ]
    if failed:
        raise QualityGateError(f"the order lines fail the checks {', '.join(failed)}")


def validate_order_lines(feed: DataFrame, survivor_agg: Column) -> DataFrame:
    """Add rejection ``reasons`` to each feed row. Rows without any pass the quality gate.

    Among valid rows with the same order and product, the aggregate ``survivor_agg`` selects the ``feed_row``
    to keep. Only duplicate keys are joined back, so the wide rows are not shuffled when duplicates are few.
    """
    errors = labels(order_line_error_conditions())
    keys = (
        feed.filter(errors == "")
        .groupBy(*ORDER_LINE_KEY)
        .agg(survivor_agg.alias("kept_row"), count("*").alias("rows"))
    )
    joined = null_safe_join(
        feed, materialise(keys.filter("rows > 1").drop("rows")), ORDER_LINE_KEY, "left"
    )
    reasons = when(
        (errors == "") & (col("feed_row") != col("kept_row")), DUPLICATE_LINE
    ).otherwise(errors)
    return joined.select(*feed.columns, reasons.alias("reasons"))


def add_quarantine_reasons(
    feed: DataFrame, customers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Add ``reasons`` to lines with a null amount, an invalid currency, or an unknown product or customer.

    Orphaned ids are found first, using only the key columns. When there are few, Spark broadcasts
    them and the wide rows are not shuffled.
    """
    tables = {"feed": feed, "customers": customers, "catalogue": catalogue}
    rules = [
        ForeignKey("feed", "product_id", "catalogue"),
        ForeignKey("feed", "customer_id", "customers"),
    ]
    orphans = materialise(check_foreign_keys(tables, rules))
    flagged = feed
    for rule in rules:
        orphan_ids = orphans.filter(col("column_name") == rule.column).select(
            "missing_id", lit(True)
        )
        flagged = flagged.join(
            orphan_ids.toDF(rule.column, f"unknown_{rule.column}"), rule.column, "left"
        )
    error_conditions = {
        "null_amount": col("total_amount").isNull(),
        "bad_currency": is_not_true(normalize_code("currency").isin(*CURRENCIES)),
        "bad_sku": col("product_id").isNull() | col("unknown_product_id"),
        "unknown_customer": col("unknown_customer_id"),
    }
    return flagged.select(*feed.columns, labels(error_conditions).alias("reasons"))


def exceeds_null_amount_limit(
    feed: DataFrame, limit: Decimal = MAX_NULL_AMOUNT_SHARE
) -> bool:
    """Return whether the share of null amounts exceeds ``limit``, which indicates that the whole feed is broken."""
    row_count, non_null_count = feed.agg(count("*"), count("total_amount")).first()
    return row_count - non_null_count > limit * row_count


def reconcile(
    df_a: DataFrame, df_b: DataFrame, partition_name: str, partition_expr: Column
) -> DataFrame:
    """Compare two copies of a table by per-partition checksum, without shuffling their rows.

    A partition's checksum sums two 64-bit hashes of each row, so it is independent of row order
    but sensitive to duplicates.
    """
    # xxhash64 skips nulls, so follow each column with a null indicator.
    hash_inputs = [
        expr for name in df_a.columns for expr in (col(name), col(name).isNull())
    ]
    hashes = {
        f"hash_{seed}": xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)")
        for seed in (1, 2)
    }

    def add_hashes(df: DataFrame, side: str) -> DataFrame:
        return df.withColumns(
            {partition_name: partition_expr, "side": lit(side), **hashes}
        )

    def compute_checksum(side: str) -> Column:
        sums = [
            null_to_zero(F.sum(when(col("side") == side, col(name)))) for name in hashes
        ]
        return concat_ws(":", *sums).alias(f"hash_total_{side}")

    return (
        union_by_name([add_hashes(df_a, "a"), add_hashes(df_b.to(df_a.schema), "b")])
        .groupBy(partition_name)
        .agg(
            *[count_if(col("side") == side).alias(f"rows_{side}") for side in "ab"],
            *[compute_checksum(side) for side in "ab"],
        )
        .withColumn("matches", col("hash_total_a") == col("hash_total_b"))
    )


def reconcile_orders(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    """Compare two copies of the order feed by ``order_day``."""
    return reconcile(df_a, df_b, "order_day", to_date("order_date"))


def detect_volume_anomalies(
    tables: Tables,
    date_columns: Mapping[str, str],
    baseline_days: int = 7,
    tolerance: float = 0.5,
) -> DataFrame:
    """Count rows per table and calendar day, and flag counts that deviate from the trailing average.

    Date gaps are filled with zero counts, since a feed outage is the most important anomaly to detect.
    """
    days = union_by_name(
        tables[table].select(
            lit(table).alias("table_name"), to_date(column).alias("day")
        )
        for table, column in date_columns.items()
    )
    table_window = Window.partitionBy("table_name")
    gap_end = coalesce(
        date_sub(lead("day").over(table_window.orderBy("day")), 1), "day"
    )
    daily_counts = (
        days.filter(col("day").isNotNull())
        .groupBy("table_name", "day")
        .agg(count("*").alias("rows"))
        .withColumn("until", gap_end)
        .withColumn("feed_day", explode(sequence("day", "until")))
        .withColumn(
            "row_count", when(col("feed_day") == col("day"), col("rows")).otherwise(0)
        )
    )
    baseline_window = table_window.orderBy("feed_day").rowsBetween(-baseline_days, -1)
    baseline_total = when(
        count("*").over(baseline_window) == baseline_days,
        F.sum("row_count").over(baseline_window),
    )
    deviation = F.abs(col("row_count") * baseline_days - baseline_total)
    return daily_counts.select(
        "table_name",
        "feed_day",
        "row_count",
        (baseline_total / baseline_days).alias("baseline"),
        (deviation > baseline_total * Decimal(str(tolerance))).alias("is_anomaly"),
    )
