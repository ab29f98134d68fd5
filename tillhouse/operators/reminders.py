"""Reminder settings.

A saved preference without a product is the customer's general *setting*; one with a product is a
*configuration* for that product. In both cases, a higher ``preference_id`` means a more recent save.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    format_string,
    json_array_length,
    lit,
    map_from_arrays,
    schema_of_variant,
    struct,
    timestamp_add,
    timestamp_diff,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
)

from tillhouse.domain import (
    DEFAULT_CHANNEL,
    DEFAULT_FREQUENCY,
    REMINDER_CHANNELS,
    REMINDER_PERIODS,
)
from tillhouse.functions.json_text import json_array_or_empty, to_json_with_nulls
from tillhouse.functions.text import (
    as_column,
    empty_to_null,
    first_matching_label,
    labels,
    allowed_or_default,
    default_if_empty,
)
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.listing import where_equal
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.screening import ValidationResult, split_rejected_rows
from tillhouse.operators.sequences import number_rows
from tillhouse.operators.upserts import upsert
from tillhouse.sources.storage import materialise

SETTING_COLUMNS = (
    "customer_id",
    "frequency",
    "channel",
    "bundle_preferences",
    "next_scheduled",
    "last_notified",
)


def _period_days(frequency: Column | str) -> Column:
    periods = map_from_arrays(
        lit(list(REMINDER_PERIODS)), lit(list(REMINDER_PERIODS.values()))
    )
    return coalesce(
        try_element_at(periods, as_column(frequency)),
        lit(REMINDER_PERIODS[DEFAULT_FREQUENCY]),
    )


def _next_reminder_time(frequency: Column, as_of: datetime) -> Column:
    return timestamp_add("DAY", _period_days(frequency), timestamp_literal(as_of))


def get_general_saves(preferences: DataFrame) -> DataFrame:
    """Return every saved version of each customer's general setting."""
    saves = preferences.filter(
        col("customer_id").isNotNull() & col("product_id").isNull()
    )
    return saves.withColumnsRenamed(
        {"reminder_frequency": "frequency", "preferred_channel": "channel"}
    )


def get_current_settings(preferences: DataFrame) -> DataFrame:
    """Return the latest general setting for each customer."""
    return first_per_key(
        get_general_saves(preferences), ["customer_id"], [desc("preference_id")]
    )


def clean_saves(preferences: DataFrame, as_of: datetime) -> DataFrame:
    """Replace invalid values in general saves with defaults, and schedule each one period after ``as_of``."""
    frequency = allowed_or_default("frequency", REMINDER_PERIODS, DEFAULT_FREQUENCY)
    return get_general_saves(preferences).withColumns(
        {
            "frequency": frequency,
            "channel": allowed_or_default(
                "channel", REMINDER_CHANNELS, DEFAULT_CHANNEL
            ),
            "bundle_preferences": json_array_or_empty("bundle_preferences"),
            "next_scheduled": _next_reminder_time(frequency, as_of),
            "last_notified": lit(None).cast("timestamp"),
        }
    )


def upsert_settings(existing: DataFrame, saves: DataFrame) -> DataFrame:
    """Upsert the output of ``clean_saves`` into the existing settings. Only the sender updates ``last_notified``."""
    existing = existing.select(*SETTING_COLUMNS)
    return upsert(
        existing,
        saves,
        ["customer_id"],
        ["preference_id"],
        insert_only=["last_notified"],
    )


def build_save_events(saves: DataFrame) -> DataFrame:
    """Build an analytics event for each row from ``clean_saves``."""
    payload = struct(
        "frequency",
        "channel",
        json_array_length("bundle_preferences").alias("bundleCount"),
    )
    return saves.select(
        "preference_id",
        col("updated_at").alias("created_at"),
        "customer_id",
        lit("reminder_preferences_saved").alias("event_type"),
        lit("api").alias("source"),
        to_json(payload).alias("payload"),
    )


def describe_schedules(settings: DataFrame) -> DataFrame:
    """Format each schedule from ``get_current_settings`` as text, such as ``2x per month in the evening``."""
    times_per_month = col("frequency_per_month").cast("int").cast("string")
    frequency_text = coalesce(
        concat(times_per_month, lit("x per month")), lit("adaptive reminders")
    )
    description = concat(
        frequency_text, lit(" in the "), default_if_empty("reminder_window", "anytime")
    )
    return settings.select(
        "customer_id",
        col("channel").alias("reminder_channel"),
        "timezone",
        description.alias("reminder_schedule"),
    )


def compute_adherence(
    customers: DataFrame, settings: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each customer's status: overdue if the next reminder is at least a full period after the last one."""

    def setting_or_default(name: str, default: Column) -> Column:
        return (
            when(col("preference_id").isNull(), default)
            .otherwise(col(name))
            .alias(name)
        )

    days_apart = timestamp_diff("DAY", "last_notified", "next_scheduled")
    statuses = {
        "pending": days_apart.isNull(),
        "overdue": days_apart >= _period_days("frequency"),
    }
    return customers.join(settings, "customer_id", "left").select(
        "customer_id",
        setting_or_default("frequency", lit(DEFAULT_FREQUENCY)),
        setting_or_default("channel", lit(DEFAULT_CHANNEL)),
        setting_or_default(
            "next_scheduled", _next_reminder_time(lit(DEFAULT_FREQUENCY), as_of)
        ),
        "last_notified",
        first_matching_label(statuses, "on-track").alias("adherence_status"),
    )


def _format_bundle_lines(bundles: Column) -> Column:
    """Format a variant array as a bulleted list of its strings and its objects' ``name`` fields."""

    def format_bullet(bundle: Column) -> Column:
        name = empty_to_null(try_variant_get(bundle, "$.name", "string"))
        is_string = schema_of_variant(bundle) == "STRING"
        return concat(lit("• "), when(is_string, bundle.cast("string")).otherwise(name))

    elements = bundles.cast("array<variant>")
    lines = array_join(transform(elements, format_bullet), "\n")
    return when(array_size(elements) > 0, lines).otherwise("No bundles selected")


def build_confirmation_messages(saves: DataFrame, customers: DataFrame) -> DataFrame:
    """Build an outbox message for each row from ``clean_saves`` that matches a known customer."""
    body = format_string(
        "Hi %s,\n\nThanks for refreshing your reminder cadence.\nFrequency: %s\nChannel: %s\nPreferred bundles:\n%s",
        default_if_empty("first_name", "there"),
        "frequency",
        "channel",
        _format_bundle_lines(col("bundles")),
    )
    payload = struct(
        "channel",
        lit("reminder-preferences-update").alias("template"),
        struct(col("customer_id").alias("id"), "email").alias("recipient"),
        struct(
            "frequency",
            "channel",
            col("bundles").alias("bundlePreferences"),
            col("next_scheduled").alias("nextScheduled"),
        ).alias("data"),
    )
    return (
        saves.join(
            customers.select("customer_id", "first_name", "email"), "customer_id"
        )
        .withColumn("bundles", try_parse_json("bundle_preferences"))
        .select(
            "preference_id",
            "customer_id",
            col("email").alias("recipient_email"),
            "channel",
            lit("Reminder preferences updated").alias("subject"),
            body.alias("body"),
            lit("pending").alias("status"),
            to_json_with_nulls(payload).alias("payload"),
        )
    )


def validate_configuration_changes(preferences: DataFrame) -> ValidationResult:
    """Validate product-level saves, rejecting those without a customer, channel or frequency."""
    required = ("customer_id", "preferred_channel", "reminder_frequency")
    changes = preferences.filter(col("product_id").isNotNull())
    accepted, rejected = split_rejected_rows(
        changes, labels({f"missing_{name}": col(name).isNull() for name in required})
    )
    cleaned = accepted.select(
        "customer_id",
        "product_id",
        "preference_id",
        "preferred_channel",
        "reminder_frequency",
        empty_to_null("quiet_hours_start").alias("quiet_hours_start"),
        empty_to_null("quiet_hours_end").alias("quiet_hours_end"),
        default_if_empty("last_modified_by", "system").alias("last_modified_by"),
        "updated_at",
    )
    return ValidationResult(cleaned, rejected)


def upsert_configurations(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert accepted changes into the existing configurations. Each row keeps its original ``preference_id``."""
    merged = upsert(
        existing,
        changes,
        ["customer_id", "product_id"],
        ["preference_id"],
        insert_only=["preference_id"],
    )
    return merged.drop("action")


def list_configurations(
    configurations: DataFrame,
    channel: str | None = None,
    product_id: int | None = None,
    editor: str | None = None,
) -> DataFrame:
    """Return all configurations that match the filters, newest first and numbered by ``position``."""
    filtered = where_equal(
        configurations,
        preferred_channel=channel,
        product_id=product_id,
        last_modified_by=editor,
    )
    newest_first = [-unix_micros("updated_at"), "customer_id", "product_id"]
    return number_rows(materialise(filtered), [], newest_first, "position").orderBy(
        "position"
    )
