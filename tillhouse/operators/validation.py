"""Validation rules for shop requests.

Each ``*_error_conditions`` function maps field names to conditions that are true when the field is
invalid. A null or missing field is invalid unless it is optional.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    coalesce,
    col,
    forall,
    length,
    lit,
    map_keys,
    when,
)

from tillhouse.domain import GENDERS, ORDER_STATUSES, ROLES, TRANSACTION_STATUSES
from tillhouse.functions.json_text import (
    is_json_null,
    is_json_object,
    get_json_field,
    parse_json_object,
)
from tillhouse.functions.measures import is_not_true, is_true
from tillhouse.functions.parsing import parse_decimal
from tillhouse.functions.text import labels, default_if_empty, trimmed

# Requires no whitespace, exactly one @, a non-empty local part, and a domain with text on both sides of a dot.
EMAIL_PATTERN = r"\A[^\s@]++@(?=[^\s@]++\z)[^@][^.]*+\.[^@]"


def parse_requests(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter events to the given types and parse their payloads for ``member`` and ``has_any_member``."""
    return events.filter(col("event_type").isin(*event_types)).withColumn(
        "members", parse_json_object("payload")
    )


def member(name: str) -> Column:
    """Return a JSON payload member as a string, preserving number formatting, or null if it is missing or null."""
    return get_json_field("payload", "members", name)


def has_any_member(*names: str) -> Column:
    """Check whether the payload contains any of the given keys, even with a null value."""
    return is_true(arrays_overlap(map_keys("members"), lit(list(names))))


def _is_too_short(name: str) -> Column:
    return is_not_true(length(trimmed(member(name))) >= 2)


def _is_disallowed_value(value: Column, allowed: Sequence[str]) -> Column:
    return is_true(~value.isin(*allowed))


def customer_error_conditions() -> dict[str, Column]:
    """Require a valid email, first name and last name; gender and role are optional."""
    return {
        "email": is_not_true(member("email").rlike(EMAIL_PATTERN)),
        "first_name": _is_too_short("first_name"),
        "last_name": _is_too_short("last_name"),
        "gender": _is_disallowed_value(member("gender"), GENDERS),
        "role": _is_disallowed_value(member("role"), ROLES),
    }


def product_error_conditions() -> dict[str, Column]:
    """Require a name, a category and a non-negative price."""
    return {
        "name": _is_too_short("name"),
        "category": _is_too_short("category"),
        "price": is_not_true(parse_decimal(member("price"), "double") >= 0),
    }


def review_error_conditions() -> dict[str, Column]:
    """Require a rating from 1 to 5 and a comment of at least 4 characters."""
    return {
        "rating": is_not_true(col("review.rating").between(1, 5)),
        "comment": is_not_true(length("review.comment") >= 4),
    }


def _status_error_conditions() -> dict[str, Column]:
    return {
        "payment_status": _is_disallowed_value(
            col("order_doc.payment_status"), ORDER_STATUSES
        ),
        "payment.status": _is_disallowed_value(
            col("order_doc.payment.status"), TRANSACTION_STATUSES
        ),
    }


def new_order_error_conditions() -> dict[str, Column]:
    """Require order and customer IDs, a total and at least one item; every item must be valid."""

    def is_valid_item(item: Column) -> Column:
        has_product_details = (
            (item["product_id"] >= 1)
            & (item["product_name"] != "")
            & (item["category"] != "")
        )
        return is_true(has_product_details & (item["price"] >= 0)) & is_not_true(
            item["quantity"] < 1
        )

    return {
        "order_id": col("order_id").isNull(),
        "customer_id": is_not_true(col("customer_id") >= 1),
        "total_amount": is_not_true(col("order_doc.total_amount") >= 0),
        "items": is_not_true(
            (array_size("order_doc.items") > 0)
            & forall("order_doc.items", is_valid_item)
        ),
        **_status_error_conditions(),
    }


def order_update_error_conditions() -> dict[str, Column]:
    """Validate the total and statuses of an order update; all fields are optional."""
    return {
        "total_amount": is_true(col("order_doc.total_amount") < 0),
        **_status_error_conditions(),
    }


def validate_records(events: DataFrame) -> DataFrame:
    """Validate each submitted customer, product and review, listing its invalid fields in ``errors``."""
    rules = {
        "customer_create": customer_error_conditions(),
        "product_create": product_error_conditions(),
        "review_create": review_error_conditions(),
    }
    errors = coalesce(
        *[
            when(col("event_type") == event_type, labels(conditions))
            for event_type, conditions in rules.items()
        ]
    )
    validated = parse_requests(events, *rules).select(
        "event_id", "event_type", errors.alias("errors")
    )
    return validated.withColumn("is_valid", col("errors") == "")


def validate_events(events: DataFrame) -> DataFrame:
    """Apply defaults to analytics events and report an invalid type or payload in ``reasons``."""
    has_no_payload = col("payload").isNull() | is_json_null("payload")
    error_conditions = {
        "blank_event_type": is_not_true(trimmed("event_type") != ""),
        "payload_not_an_object": ~(has_no_payload | is_json_object("payload")),
    }
    return events.select(
        "event_id",
        "created_at",
        "customer_id",
        trimmed("event_type").alias("event_type"),
        default_if_empty("source", "frontend").alias("source"),
        when(has_no_payload, "{}").otherwise(col("payload")).alias("payload"),
        labels(error_conditions).alias("reasons"),
    )
