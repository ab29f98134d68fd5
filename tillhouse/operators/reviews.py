"""Validation of submitted reviews for ingestion into the review table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tillhouse.functions.text import (
    first_matching_label,
    labels,
    default_if_empty,
    trimmed,
)
from tillhouse.operators.validation import review_error_conditions


def author_name() -> Column:
    """Build the reviewer's display name from the customer's ``first_name`` and ``last_name``."""
    return default_if_empty(
        trimmed(concat_ws(" ", "first_name", "last_name")), "Customer"
    ).alias("customer_name")


def validate_reviews(
    requests: DataFrame, catalogue: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each review request with its invalid fields in ``errors`` and its first rejection reason in ``reasons``.

    No purchase is required, and a customer may review the same product multiple times.
    """
    errors = labels(review_error_conditions())
    rejection_conditions = {
        "anonymous": col("customer_id").isNull(),
        "invalid": errors != "",
        "unknown_product": col("is_listed").isNull(),
        "unknown_customer": col("customer_name").isNull(),
    }
    return (
        requests.join(
            catalogue.select("product_id", lit(True).alias("is_listed")),
            "product_id",
            "left",
        )
        .join(customers.select("customer_id", author_name()), "customer_id", "left")
        .select(
            "event_id",
            "product_id",
            "customer_id",
            "review.rating",
            "review.comment",
            "created_at",
            "customer_name",
            errors.alias("errors"),
            first_matching_label(rejection_conditions).alias("reasons"),
        )
    )
