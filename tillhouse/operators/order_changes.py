"""Validate and apply order create and update events, which the shop submits as nested documents."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, posexplode, when

from tillhouse.functions.measures import round_money
from tillhouse.functions.patches import make_patch
from tillhouse.functions.text import empty_to_null, labels
from tillhouse.operators.orders import latest_orders, units
from tillhouse.operators.screening import MergeResult, split_rejected_rows
from tillhouse.operators.upserts import apply_patches
from tillhouse.operators.validation import (
    new_order_error_conditions,
    order_update_error_conditions,
)
from tillhouse.sources.storage import materialise


class OrderTables(NamedTuple):
    orders: DataFrame
    items: DataFrame
    payments: DataFrame


def _extract_order_documents(events: DataFrame, event_type: str) -> DataFrame:
    matching_events = events.filter(col("event_type") == event_type)
    return matching_events.select(
        "event_id", "created_at", "order_id", "customer_id", "order_doc"
    )


def _order_status() -> Column:
    return coalesce("order_doc.payment_status", lit("Pending"))


def _transaction_status() -> Column:
    """Return the document's ``payment.status``, falling back to a value derived from the order status."""
    derived_status = when(_order_status() == "Paid", "Completed").otherwise(
        _order_status()
    )
    return coalesce("order_doc.payment.status", derived_status)


def validate_new_orders(events: DataFrame) -> DataFrame:
    """Return each submitted order with its rejection ``reasons``.

    The first valid document for an order is accepted; later valid ones are flagged as duplicates.
    """
    documents = _extract_order_documents(events, "order_create").withColumn(
        "reasons", labels(new_order_error_conditions())
    )
    is_valid = col("reasons") == ""
    first_valid_events = (
        documents.filter(is_valid)
        .groupBy("order_id")
        .agg(F.min("event_id").alias("event_id"))
    )
    flagged = documents.join(
        first_valid_events.select("event_id", lit(True).alias("is_first")),
        "event_id",
        "left",
    )
    reasons = when(is_valid & col("is_first").isNull(), "duplicate_order").otherwise(
        col("reasons")
    )
    return flagged.withColumn("reasons", reasons).drop("is_first")


def split_documents(accepted: DataFrame) -> OrderTables:
    """Normalise accepted documents into rows for the order, item and payment tables.

    Duplicate products within an order keep the first name and category and the last price and
    quantity. A document without a payment method produces no payment row.
    """
    orders = accepted.select(
        "order_id",
        "customer_id",
        col("created_at").alias("order_date"),
        round_money("order_doc.total_amount").alias("total_amount"),
        _order_status().alias("payment_status"),
    )
    items = (
        accepted.select(
            "order_id", posexplode("order_doc.items").alias("place", "item")
        )
        .select("order_id", "place", "item.*")
        .groupBy("order_id", "product_id")
        .agg(
            min_by("product_name", "place").alias("product_name"),
            min_by("category", "place").alias("category"),
            round_money(max_by("price", "place")).alias("price"),
            max_by(units(), "place").alias("quantity"),
        )
    )
    payment_method = col("order_doc.payment.method")
    payments = accepted.filter(payment_method != "").select(
        "order_id",
        payment_method.alias("payment_method"),
        _transaction_status().alias("transaction_status"),
    )
    return OrderTables(orders, items, payments)


def get_current_orders(feed: DataFrame) -> DataFrame:
    """Return the latest version of each order in the feed, with its current payment."""
    return latest_orders(feed).select(
        "order_id",
        "customer_id",
        col("order_level_payment_status").alias("payment_status"),
        "total_amount",
        "order_date",
        "payment_id",
        "payment_method",
        col("transaction_payment_status").alias("transaction_status"),
    )


def apply_updates(current_orders: DataFrame, events: DataFrame) -> MergeResult:
    """Apply updates to the output of ``get_current_orders`` in arrival order, counting them in ``update_count``.

    An update that sets either the payment method or the transaction status overwrites both.
    """
    updates = _extract_order_documents(events, "order_update")
    error_conditions = order_update_error_conditions()

    def patch_if_not_null(value: Column) -> Column:
        return make_patch(value, value.isNotNull())

    payment_method = empty_to_null("order_doc.payment.method")
    replaces_payment = (
        payment_method.isNotNull() | col("order_doc.payment.status").isNotNull()
    )
    patches = {
        "payment_status": patch_if_not_null(col("order_doc.payment_status")),
        "total_amount": patch_if_not_null(round_money("order_doc.total_amount")),
        "order_date": patch_if_not_null(col("order_doc.order_date")),
        "payment_method": make_patch(
            coalesce(payment_method, lit("Manual")), replaces_payment
        ),
        "transaction_status": make_patch(_transaction_status(), replaces_payment),
    }
    valid_updates = split_rejected_rows(updates, labels(error_conditions)).accepted
    updated = materialise(
        apply_patches(current_orders, valid_updates, "order_id", "event_id", patches)
    )
    flagged = updates.join(
        updated.select("order_id", lit(True).alias("is_known")), "order_id", "left"
    )
    rejected = split_rejected_rows(
        flagged, labels({"unknown_order": col("is_known").isNull(), **error_conditions})
    ).rejected
    return MergeResult(
        updated.withColumnRenamed("patch_count", "update_count"),
        rejected.drop("is_known"),
    )
