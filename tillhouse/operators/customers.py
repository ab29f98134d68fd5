"""The customer table: search, registration, partial updates and the history of contact data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, when

from tillhouse.functions.patches import make_patch
from tillhouse.functions.text import (
    contains_ignore_case_and_accents,
    empty_to_null,
    first_matching_label,
    labels,
    default_if_empty,
    trimmed,
)
from tillhouse.operators.history import build_scd2_versions
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.listing import ListingSpec, where_equal
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.screening import MergeResult
from tillhouse.operators.upserts import apply_patches
from tillhouse.operators.validation import (
    customer_error_conditions,
    member,
    parse_requests,
    has_any_member,
)
from tillhouse.sources.storage import materialise

WRITABLE_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "gender",
    "role",
    "theme_preference",
)
CONTACT_FIELDS = ("email", "phone", "address")
NEW_CUSTOMER_DEFAULTS = {
    "gender": "other",
    "role": "customer",
    "theme_preference": "sunrise",
}

CUSTOMER_LISTING = ListingSpec(
    sortable=("signup_date", "updated_at", "email", "first_name", "last_name"),
    default_sort="signup_date:desc",
    key=("customer_id",),
    default_size=10,
    max_size=100,
)


def find_customers(
    customers: DataFrame,
    *,
    role: str | None = None,
    search: str | None = None,
    customer_id: int | None = None,
    email: str | None = None,
) -> DataFrame:
    """Filter customers. ``search`` is matched separately against the email, first name and last name."""
    filtered = where_equal(customers, role=role, customer_id=customer_id)
    if email:
        filtered = filtered.filter(lower("email") == lower(lit(email)))
    if search:
        in_email, in_first_name, in_last_name = (
            contains_ignore_case_and_accents(name, search)
            for name in ("email", "first_name", "last_name")
        )
        filtered = filtered.filter(in_email | in_first_name | in_last_name)
    return filtered


def validate_registrations(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Return every registration request with its ``outcome`` and field validation ``errors``.

    Valid requests are deduplicated by id and then by email, keeping the earliest at each step and excluding
    ids and emails that already exist. Profile columns are populated only for inserted requests.
    """
    profile = {
        "email": member("email"),
        **{name: trimmed(member(name)) for name in ("first_name", "last_name")},
        **{name: empty_to_null(member(name)) for name in ("phone", "address")},
        **{
            name: default_if_empty(member(name), default)
            for name, default in NEW_CUSTOMER_DEFAULTS.items()
        },
        "signup_date": col("created_at"),
        "updated_at": col("created_at"),
    }
    errors = labels(
        {"customer_id": col("customer_id").isNull(), **customer_error_conditions()}
    )
    requests = materialise(
        parse_requests(events, "customer_create").select(
            "event_id",
            "customer_id",
            errors.alias("errors"),
            *[profile[name].alias(name) for name in profile],
        )
    )
    normalized_email = lower("email").alias("mailbox")
    valid_requests = requests.filter(col("errors") == "").select(
        "event_id", "customer_id", normalized_email
    )
    new_id_requests = first_per_key(valid_requests, ["customer_id"], ["event_id"]).join(
        customers, "customer_id", "left_anti"
    )
    existing_emails = customers.select(normalized_email).distinct()
    inserted = first_per_key(new_id_requests, ["mailbox"], ["event_id"]).join(
        existing_emails, "mailbox", "left_anti"
    )
    rejection_conditions = {
        "invalid": col("errors") != "",
        "duplicate_id": col("holds_id").isNull(),
        "duplicate_email": col("is_inserted").isNull(),
    }
    return (
        requests.join(
            new_id_requests.select("event_id", lit(True).alias("holds_id")),
            "event_id",
            "left",
        )
        .join(
            inserted.select("event_id", lit(True).alias("is_inserted")),
            "event_id",
            "left",
        )
        .select(
            "event_id",
            "customer_id",
            first_matching_label(rejection_conditions, "inserted").alias("outcome"),
            "errors",
            *[when(col("is_inserted"), col(name)).alias(name) for name in profile],
        )
    )


def register(customers: DataFrame, registrations: DataFrame) -> MergeResult:
    """Insert the customers accepted by ``validate_registrations``."""
    is_inserted = col("outcome") == "inserted"
    rejected = registrations.filter(~is_inserted).select(
        "event_id", "customer_id", col("outcome").alias("reasons"), "errors"
    )
    return MergeResult(
        union_by_name([customers, registrations.filter(is_inserted)]).select(
            *customers.columns
        ),
        rejected,
    )


def _field_patch(name: str) -> Column:
    """Build the patch for one field. An empty phone or address becomes null; an empty gender gets the default."""
    value = member(name)
    if name in ("phone", "address"):
        value = empty_to_null(value)
    elif name == "gender":
        value = default_if_empty(value, NEW_CUSTOMER_DEFAULTS["gender"])
    return make_patch(value, has_any_member(name))


def patch_customers(customers: DataFrame, events: DataFrame) -> MergeResult:
    """Apply partial updates in arrival order. An omitted field is left unchanged; an explicit null clears it."""
    updates = parse_requests(events, "customer_update")
    patches = {name: _field_patch(name) for name in WRITABLE_FIELDS} | {
        "updated_at": make_patch("created_at")
    }
    patched = apply_patches(
        customers,
        updates.filter(has_any_member(*WRITABLE_FIELDS)),
        "customer_id",
        "event_id",
        patches,
    )
    unmatched_updates = updates.join(customers, "customer_id", "left_anti")
    reasons = lit("unknown_customer").alias("reasons")
    return MergeResult(
        patched,
        unmatched_updates.select(
            "event_id", "created_at", "customer_id", "payload", reasons
        ),
    )


def build_contact_history(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's contact data: signup values first, then updates by event time."""
    signups = customers.select(
        "customer_id",
        lit(False).alias("is_update"),
        col("signup_date").alias("valid_from"),
        *[make_patch(name).alias(name) for name in CONTACT_FIELDS],
    )
    updates = parse_requests(events, "customer_update").select(
        "customer_id",
        lit(True).alias("is_update"),
        col("created_at").alias("valid_from"),
        "event_id",
        *[_field_patch(name).alias(name) for name in CONTACT_FIELDS],
    )
    order_by = ["is_update", "valid_from", "event_id"]
    history = build_scd2_versions(
        union_by_name([signups, updates]), "customer_id", order_by, CONTACT_FIELDS
    )
    return history.join(customers, "customer_id", "left_semi")
