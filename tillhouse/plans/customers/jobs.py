"""Customer jobs."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.domain import REGIONS
from tillhouse.functions.times import DEFAULT_AS_OF, to_utc
from tillhouse.operators import customers, deletions, privacy
from tillhouse.sources.storage import materialise
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse, publish_table

TOKEN_SECRET_SETTING = "spark.tillhouse.token.secret"


def search_customers(
    spark: SparkSession,
    source_dir: str,
    *,
    role: str | None = "customer",
    search: str | None = "ren",
    sort: str | None = None,
    page: int = 1,
    size: int = 100,
) -> DataFrame:
    """Return one page of customer search results, with the total number of matching customers."""
    matches = customers.find_customers(
        read_table(spark, source_dir, "customers_source"), role=role, search=search
    )
    return customers.CUSTOMER_LISTING.page(matches, sort, page, size).select(
        "position",
        "customer_id",
        "email",
        "first_name",
        "last_name",
        "signup_date",
        "total_rows",
        "total_pages",
    )


def register_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customer table with new registrations added; return the outcome of each request."""
    existing, events = read_tables(
        spark, source_dir, "customers_source", "store_events"
    )
    with Warehouse(spark, output_dir).release() as release:
        validated = release.replace(
            "registrations", customers.validate_registrations(existing, events)
        )
        registered, rejected = customers.register(existing, validated)
        release.replace_all(
            {"registered_customers": registered, "registration_rejects": rejected}
        )
    return validated.drop("errors", "phone", "address", "updated_at")


def patch_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply partial updates to the customer table; publish the result and the rejects for unknown customers."""
    patched, rejected = customers.patch_customers(
        *read_tables(spark, source_dir, "customers_source", "store_events")
    )
    published = Warehouse(spark, output_dir).replace_all(
        {"patched_customers": patched, "customer_patch_rejects": rejected}
    )
    return published["patched_customers"].select(
        "customer_id", *customers.WRITABLE_FIELDS, "patch_count", "updated_at"
    )


def customer_history_scd2(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each customer's email, phone and address."""
    history = customers.build_contact_history(
        *read_tables(spark, source_dir, "customers_source", "store_events")
    )
    return publish_table(history, "customer_history", output_dir)


def delete_with_cascade(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply cascading deletes and publish the shop tables; return a report of each request's effect."""
    shop_tables = deletions.ShopTables(
        *read_tables(spark, source_dir, *deletions.ShopTables._fields)
    )
    validated = materialise(deletions.validate_deletions(shop_tables))
    reports = {
        "deletion_report": deletions.deletion_report(shop_tables, validated),
        "deletion_rejects": validated.filter(
            col("outcome") != "deleted"
        ).withColumnRenamed("outcome", "reasons"),
    }
    updated_tables = deletions.apply_deletions(shop_tables, validated)._asdict()
    return Warehouse(spark, output_dir).replace_all(updated_tables | reports)[
        "deletion_report"
    ]


def tokenise_customer_pii(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Publish the customer table for analysts, with contact PII tokenised.

    ``secret`` falls back to the ``spark.tillhouse.token.secret`` setting. Raises ``ValueError`` if neither
    is set, because tokens generated with a known secret are vulnerable to dictionary attacks.
    """
    secret = secret or spark.conf.get(TOKEN_SECRET_SETTING, None)
    if not secret:
        raise ValueError(
            f"tokens need a secret: pass one, or set {TOKEN_SECRET_SETTING}"
        )
    tokenised = privacy.tokenise_pii(
        read_table(spark, source_dir, "customers_source"), secret
    )
    return publish_table(tokenised, "customer_tokens", output_dir)


def private_behaviour_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 181,
    regions: Sequence[str] = REGIONS,
    epsilon: float = 1.0,
    daily_weight: float = 5.0,
) -> DataFrame:
    """Publish event counts by type and region for the ``days`` before ``as_of``, with differential privacy noise.

    Each run samples new noise, so it consumes another ``epsilon`` of privacy budget for each day it covers.
    """
    events, customers_df = read_tables(
        spark, source_dir, "store_events", "customers_source"
    )
    domain = privacy.ReportingDomain(
        to_utc(as_of).date() - timedelta(days), days, regions
    )
    counts = privacy.private_behaviour_counts(
        events, customers_df, domain, secrets.token_hex(32), epsilon, daily_weight
    )
    return publish_table(counts, "private_behaviour_counts", output_dir)
