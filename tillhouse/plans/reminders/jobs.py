"""Reminder jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.times import DEFAULT_AS_OF, timestamp_literal
from tillhouse.operators import reminders
from tillhouse.operators.increments import iter_batches_after, filter_unprocessed
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import empty_table, read_table, read_tables
from tillhouse.sources.warehouse import Warehouse

CONFIGURATIONS_TABLE = "reminder_configurations"


def reminder_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a human-readable description of each customer's reminder schedule."""
    return reminders.describe_schedules(
        reminders.get_current_settings(
            read_table(spark, source_dir, "reminder_preferences")
        )
    )


def reminder_adherence(
    spark: SparkSession, source_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each customer's reminders as on track, overdue or pending."""
    customers, preferences = read_tables(
        spark, source_dir, "customers_source", "reminder_preferences"
    )
    return reminders.compute_adherence(
        customers, reminders.get_current_settings(preferences), as_of
    )


def _filter_new_saves(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> DataFrame:
    return filter_unprocessed(
        warehouse.read_or_empty(table_name, df.schema), df, "preference_id"
    )


def reminder_outbox(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Queue a confirmation for each saved setting that has none yet, and return the outbox. Nothing is sent."""
    preferences, customers = read_tables(
        spark, source_dir, "reminder_preferences", "customers_source"
    )
    messages = reminders.build_confirmation_messages(
        reminders.clean_saves(preferences, as_of), customers
    )
    warehouse = Warehouse(spark, output_dir)
    with warehouse.release() as release:
        release.append(
            "notification_outbox",
            _filter_new_saves(warehouse, "notification_outbox", messages),
        )
    return warehouse.read("notification_outbox").drop("payload")


def save_reminder_preferences(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    since: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Upsert settings saved at or after ``since`` into the earlier settings, and log an event for each save."""
    preferences = read_table(spark, source_dir, "reminder_preferences")
    in_batch = col("updated_at") >= timestamp_literal(since)
    updates = reminders.clean_saves(preferences.filter(in_batch), as_of)
    merged = reminders.upsert_settings(
        reminders.get_current_settings(preferences.filter(~in_batch)), updates
    )
    warehouse = Warehouse(spark, output_dir)
    new_events = _filter_new_saves(
        warehouse, "reminder_events", reminders.build_save_events(updates)
    )
    with warehouse.release() as release:
        settings, _ = run_concurrently(
            spark,
            lambda: release.replace("reminder_settings", merged),
            lambda: release.append("reminder_events", new_events),
        )
    return settings.select("customer_id", "action", *reminders.SETTING_COLUMNS[1:])


def upsert_reminder_configurations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Upsert unprocessed per-product changes into the stored configurations in batches.

    Each batch is committed together with its last id as the high-water mark, so a rerun resumes from there.
    """
    preferences = read_table(spark, source_dir, "reminder_preferences")
    warehouse = Warehouse(spark, output_dir)
    schema = reminders.validate_configuration_changes(preferences).accepted.schema
    for last_id, batch in iter_batches_after(
        preferences, "preference_id", warehouse.mark(CONFIGURATIONS_TABLE), batches
    ):
        changes, rejected = reminders.validate_configuration_changes(batch)
        merged = reminders.upsert_configurations(
            warehouse.read_or_empty(CONFIGURATIONS_TABLE, schema), changes
        )
        with warehouse.release() as release:
            release.replace(CONFIGURATIONS_TABLE, merged)
            release.append("reminder_configuration_rejects", rejected)
            release.mark(CONFIGURATIONS_TABLE, last_id)
    return warehouse.read_or_empty(CONFIGURATIONS_TABLE, schema)


def list_reminder_configurations(
    spark: SparkSession,
    source_dir: str,
    *,
    channel: str | None = "sms",
    product_id: int | None = None,
    editor: str | None = None,
) -> DataFrame:
    """List the current per-product configurations that match the filters, newest first."""
    changes, _ = reminders.validate_configuration_changes(
        read_table(spark, source_dir, "reminder_preferences")
    )
    current_configs = reminders.upsert_configurations(
        empty_table(spark, changes.schema), changes
    )
    return reminders.list_configurations(
        current_configs, channel, product_id, editor
    ).select(
        "position",
        "customer_id",
        "product_id",
        "preference_id",
        "reminder_frequency",
        "last_modified_by",
        "updated_at",
    )
