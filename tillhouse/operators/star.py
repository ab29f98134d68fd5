"""The order star schema: order line facts linked to versioned customer and product dimensions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tillhouse.functions.measures import TAX_RATE, round_money, null_to_zero, prorate
from tillhouse.operators.history import join_version_as_of
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.orders import units
from tillhouse.sources.storage import materialise


def build_order_facts(
    items: DataFrame,
    customer_history: DataFrame,
    product_history: DataFrame,
    deliveries: DataFrame,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Build one fact row per order item, with the customer and product versions as of the order date.

    The order discount is prorated across items by gross revenue, and tax applies to the discounted
    amount. ``fulfilment_hours`` is the time from order placement to the order's last delivery.
    """
    lines = items.select(
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "channel",
        "currency",
        col("order_level_payment_status").alias("order_status"),
        round_money(null_to_zero("price") * units()).alias("gross_revenue"),
        null_to_zero("discount_amount").alias("order_discount"),
    )
    lines = materialise(lines)
    order_totals = lines.groupBy("order_id").agg(
        F.sum("gross_revenue").alias("order_gross")
    )
    last_deliveries = deliveries.groupBy("order_id").agg(
        F.max("actual_delivery_ts").alias("delivered_at")
    )
    facts = materialise(
        join_version_as_of(
            lines, customer_history, "customer_id", "order_date", "customer_version"
        )
    )
    facts = join_version_as_of(
        facts, product_history, "product_id", "order_date", "product_version"
    )
    facts = join_dimension(
        join_dimension(facts, order_totals, "order_id"), last_deliveries, "order_id"
    )
    return facts.withColumn(
        "discount", prorate("order_discount", "gross_revenue", "order_gross")
    ).select(
        *lines.drop("gross_revenue", "order_discount").columns,
        "customer_version",
        "product_version",
        "gross_revenue",
        "discount",
        round_money((col("gross_revenue") - col("discount")) * tax_rate).alias("tax"),
        ((unix_micros("delivered_at") - unix_micros("order_date")) / 3.6e9).alias(
            "fulfilment_hours"
        ),
    )


def find_unmatched_lines(facts: DataFrame) -> DataFrame:
    """Return the fact rows that are missing a customer or product version."""
    unmatched = facts.filter(
        col("customer_version").isNull() | col("product_version").isNull()
    )
    return unmatched.select(
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "customer_version",
        "product_version",
    )
