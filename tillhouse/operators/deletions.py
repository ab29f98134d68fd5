"""Delete orders, products and customers while preserving referential integrity.

Orders are deleted first. Deleting a product or customer that a remaining order line references is refused.
Deleting a product cascades to its basket events and reviews. Deleting a customer cascades to their
reminder preferences and basket events, and anonymises their other events.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.functions.text import first_matching_label
from tillhouse.operators.joins import join_dimension, union_by_name


class ShopTables(NamedTuple):
    """The tables that a deletion can change."""

    order_feed: DataFrame
    product_catalog: DataFrame
    customers_source: DataFrame
    reminder_preferences: DataFrame
    store_events: DataFrame


def _get_requested_ids(events: DataFrame, entity: str) -> DataFrame:
    key = col(f"{entity}_id")
    return (
        events.filter((col("event_type") == f"{entity}_delete") & key.isNotNull())
        .select(key)
        .distinct()
    )


def validate_deletions(shop: ShopTables) -> DataFrame:
    """Return the ``outcome`` of each deletion request in the event log: ``deleted``, ``refused`` or ``not_found``."""
    remaining_lines = join_dimension(
        shop.order_feed,
        _get_requested_ids(shop.store_events, "order"),
        "order_id",
        "left_anti",
    )

    def validate_requests(
        entity: str, table: DataFrame, referenced_by: DataFrame
    ) -> DataFrame:
        key = f"{entity}_id"
        existing_ids = table.select(key, lit(True).alias("is_found")).distinct()
        referenced_ids = referenced_by.select(
            key, lit(True).alias("is_needed")
        ).distinct()
        outcome = first_matching_label(
            {"not_found": col("is_found").isNull(), "refused": col("is_needed")},
            "deleted",
        )
        return (
            _get_requested_ids(shop.store_events, entity)
            .join(existing_ids, key, "left")
            .join(referenced_ids, key, "left")
            .select(
                lit(entity).alias("entity"),
                col(key).alias("entity_id"),
                outcome.alias("outcome"),
            )
        )

    return union_by_name(
        [
            validate_requests(
                "order", shop.order_feed, referenced_by=shop.order_feed.limit(0)
            ),
            validate_requests(
                "product", shop.product_catalog, referenced_by=remaining_lines
            ),
            validate_requests(
                "customer", shop.customers_source, referenced_by=remaining_lines
            ),
        ]
    )


def _get_deleted_ids(outcomes: DataFrame, entity: str) -> DataFrame:
    deleted = outcomes.filter((col("entity") == entity) & (col("outcome") == "deleted"))
    return deleted.select(
        col("entity_id").alias(f"{entity}_id"), lit(True).alias(f"{entity}_is_gone")
    )


def _classify_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add each event's ``fate``: ``with_product`` or ``with_customer`` (cascade delete), ``unlinked`` or ``kept``."""
    event_type = col("event_type")
    is_basket = event_type.startswith("cart_") | event_type.startswith("wishlist_")
    cascade_rules = {
        "with_product": col("product_is_gone")
        & (is_basket | (event_type == "review_create")),
        "with_customer": col("customer_is_gone") & is_basket,
        "unlinked": col("customer_is_gone"),
    }
    return (
        events.join(_get_deleted_ids(outcomes, "product"), "product_id", "left")
        .join(_get_deleted_ids(outcomes, "customer"), "customer_id", "left")
        .select(
            *events.columns, first_matching_label(cascade_rules, "kept").alias("fate")
        )
    )


def apply_deletions(shop: ShopTables, outcomes: DataFrame) -> ShopTables:
    """Apply the ``outcomes`` from ``validate_deletions`` and return the updated tables."""

    def drop_deleted(df: DataFrame, entity: str) -> DataFrame:
        return df.join(
            _get_deleted_ids(outcomes, entity), f"{entity}_id", "left_anti"
        ).select(*df.columns)

    events = (
        _classify_events(shop.store_events, outcomes)
        .filter(col("fate").isin("kept", "unlinked"))
        .withColumn("customer_id", when(col("fate") == "kept", col("customer_id")))
    )
    return ShopTables(
        order_feed=drop_deleted(shop.order_feed, "order"),
        product_catalog=drop_deleted(shop.product_catalog, "product"),
        customers_source=drop_deleted(shop.customers_source, "customer"),
        reminder_preferences=drop_deleted(shop.reminder_preferences, "customer"),
        store_events=events.drop("fate"),
    )


def deletion_report(shop: ShopTables, outcomes: DataFrame) -> DataFrame:
    """Return the outcomes with the number of dependent rows that each deletion removed and unlinked."""

    def select_dependents(
        df: DataFrame, entity: Column, entity_id: Column, is_unlinked: Column
    ) -> DataFrame:
        return df.select(
            entity.alias("entity"),
            entity_id.alias("entity_id"),
            is_unlinked.alias("is_unlinked"),
        )

    is_product_cascade = col("fate") == "with_product"
    affected_rows = [
        select_dependents(
            df.join(_get_deleted_ids(outcomes, entity), f"{entity}_id"),
            lit(entity),
            col(f"{entity}_id"),
            lit(False),
        )
        for df, entity in (
            (shop.order_feed, "order"),
            (shop.reminder_preferences, "customer"),
        )
    ]
    affected_events = select_dependents(
        _classify_events(shop.store_events, outcomes).filter(col("fate") != "kept"),
        when(is_product_cascade, "product").otherwise("customer"),
        when(is_product_cascade, col("product_id")).otherwise(col("customer_id")),
        col("fate") == "unlinked",
    )
    counts = (
        union_by_name([*affected_rows, affected_events])
        .groupBy("entity", "entity_id")
        .agg(
            count_if(~col("is_unlinked")).alias("rows_removed"),
            count_if("is_unlinked").alias("rows_unlinked"),
        )
    )
    return outcomes.join(counts, ["entity", "entity_id"], "left").fillna(
        0, ["rows_removed", "rows_unlinked"]
    )
