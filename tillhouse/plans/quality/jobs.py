"""Data quality jobs and the validation rules for the raw tables."""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from tillhouse.domain import ORDER_STATUSES, PAYMENT_METHODS, TRANSACTION_STATUSES
from tillhouse.operators import quality, validation
from tillhouse.operators.quality import ForeignKey
from tillhouse.sources.tables import read_table, read_tables, read_unchecked
from tillhouse.sources.warehouse import Warehouse

NOT_NULL_RULES = {
    "order_feed": ("order_id", "customer_id", "product_id", "category", "payment_id"),
    "customers_source": ("customer_id",),
    "delivery_feed": (
        "delivery_id",
        "order_id",
        "promised_delivery_ts",
        "actual_delivery_ts",
    ),
    "support_interactions": ("interaction_id", "customer_id", "csr_id"),
    "csr_badges": ("csr_id", "badge_type", "awarded_at"),
    "distributor_master": ("distributor_id", "effective_from"),
    "stockist_inventory": ("stockist_id", "sku_id", "inventory_date"),
}
UNIQUE_RULES = {
    "customers_source": ("customer_id", "email"),
    "product_catalog": ("product_id",),
    "delivery_feed": ("delivery_id", "order_id"),
    "support_interactions": ("interaction_id",),
}
ACCEPTED_VALUES = {
    "order_level_payment_status": ORDER_STATUSES,
    "transaction_payment_status": TRANSACTION_STATUSES,
    "payment_method": PAYMENT_METHODS,
}
FOREIGN_KEYS = (
    ForeignKey("order_feed", "customer_id", "customers_source"),
    ForeignKey("loyalty_affinity", "customer_id", "customers_source"),
    ForeignKey("reminder_preferences", "customer_id", "customers_source"),
    ForeignKey("order_feed", "product_id", "product_catalog"),
    ForeignKey("loyalty_affinity", "product_id", "product_catalog"),
    ForeignKey("delivery_feed", "order_id", "order_feed"),
    ForeignKey("support_interactions", "order_id", "order_feed"),
)
# The date column of each feed that is monitored for volume anomalies.
DATE_COLUMN_BY_TABLE = {
    "order_feed": "order_date",
    "delivery_feed": "status_timestamp",
    "support_interactions": "interaction_ts",
    "store_events": "created_at",
}


def _read_tables_by_name(
    spark: SparkSession, source_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, source_dir, *names)))


def order_quality_gate(
    spark: SparkSession, source_dir: str, *, stop_on_failure: bool = False
) -> DataFrame:
    """Check the raw order lines for empty input, missing columns, nulls, duplicates and negative totals.

    With ``stop_on_failure``, any failed check raises ``QualityGateError``.
    """
    report = quality.build_order_quality_report(
        read_unchecked(spark, source_dir, "order_feed")
    )
    if stop_on_failure:
        quality.enforce_quality_gate(report)
    return report


def not_null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the result of each not-null rule."""
    return quality.check_not_null(
        _read_tables_by_name(spark, source_dir, NOT_NULL_RULES), NOT_NULL_RULES
    )


def unique_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the result of each uniqueness rule. Emails are compared case-insensitively."""
    tables = _read_tables_by_name(spark, source_dir, UNIQUE_RULES)
    tables["customers_source"] = tables["customers_source"].withColumn(
        "email", lower("email")
    )
    return quality.check_unique(tables, UNIQUE_RULES)


def accepted_value_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report payment methods and statuses in the order feed that are not among the accepted values."""
    return quality.check_accepted_values(
        read_table(spark, source_dir, "order_feed"), ACCEPTED_VALUES
    )


def reference_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report foreign keys with no matching customer, product or order."""
    table_names = {
        name
        for foreign_key in FOREIGN_KEYS
        for name in (foreign_key.child, foreign_key.parent)
    }
    return quality.check_foreign_keys(
        _read_tables_by_name(spark, source_dir, table_names), FOREIGN_KEYS
    )


def validate_store_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every submitted customer, product and review with the names of its invalid fields."""
    return validation.validate_records(read_table(spark, source_dir, "store_events"))


def quarantine_order_rejects(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    max_null_share: Decimal = quality.MAX_NULL_AMOUNT_SHARE,
) -> DataFrame:
    """Quarantine invalid order lines with their rejection reasons.

    Valid lines are published unless the feed's share of null amounts exceeds ``max_null_share``.
    """
    order_feed, customers, catalogue = read_tables(
        spark, source_dir, "order_feed", "customers_source", "product_catalog"
    )
    validated = quality.add_quarantine_reasons(order_feed, customers, catalogue)
    publish_blocked = quality.exceeds_null_amount_limit(order_feed, max_null_share)
    with Warehouse(spark, output_dir).release() as release:
        _, quarantined = release.divide(
            validated, "accepted_order_lines", "quarantined_order_lines"
        )
        if publish_blocked:
            release.withdraw("accepted_order_lines")
    return quarantined.select(
        "feed_row", "order_id", "reasons", lit(publish_blocked).alias("publish_blocked")
    )


def reconcile_order_copies(
    spark: SparkSession, source_dir: str, *, replica_dir: str
) -> DataFrame:
    """Reconcile the order feed against its replica in ``replica_dir``, by day."""
    order_feeds = [
        read_table(spark, directory, "order_feed")
        for directory in (source_dir, replica_dir)
    ]
    return quality.reconcile_orders(*order_feeds)


def feed_volume_anomalies(
    spark: SparkSession,
    source_dir: str,
    *,
    baseline_days: int = 7,
    tolerance: float = 0.5,
) -> DataFrame:
    """Return daily row counts for the monitored feeds, with volume anomalies flagged."""
    return quality.detect_volume_anomalies(
        _read_tables_by_name(spark, source_dir, DATE_COLUMN_BY_TABLE),
        DATE_COLUMN_BY_TABLE,
        baseline_days,
        tolerance,
    )
