"""The order line fact table and the revenue marts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    date_trunc,
    desc_nulls_first,
    explode,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    trunc,
    when,
)

from tillhouse.functions.measures import (
    TAX_RATE,
    is_true,
    round_money,
    null_to_zero,
    safe_divide,
)
from tillhouse.functions.text import normalize_code
from tillhouse.operators.deliveries import (
    PENALTY_PER_DAY,
    is_delivered_on_time,
    add_delivery_features,
)
from tillhouse.operators.joins import tiled_left_join, join_dimension, union_by_name
from tillhouse.operators.ranking import top_rows

# With 2^14 registers the standard error of a distinct count is 0.8%.
SKETCH_BITS = 14


def fact_order_items(
    lines: DataFrame, products: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join order lines to their product and customer, producing one row per line and order payment."""
    facts = tiled_left_join(lines, payments, "order_id")
    facts = join_dimension(
        facts, products.select("product_id", "product_name", "category"), "product_id"
    )
    customer_details = customers.select(
        "customer_id", "first_name", "last_name", "email"
    )
    return facts.join(customer_details, "customer_id", "left").select(
        "feed_row",
        "payment_id",
        "order_id",
        *customer_details.columns,
        "product_id",
        "product_name",
        "category",
        "total_amount",
        "order_status",
        "payment_method",
        "payment_status",
        "order_date",
    )


def _aggregate_category_orders(
    lines: DataFrame, products: DataFrame, payments: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute the fact row count and revenue per order and category.

    The fact table repeats each line once per payment. Multiplying by the payment count gives
    the same result without the join fan-out.
    """
    categories = products.select("product_id", "category")
    order_keys = ["order_id", *extra_keys]
    order_totals = (
        join_dimension(
            lines.select(*order_keys, "product_id", "total_amount"),
            categories,
            "product_id",
        )
        .groupBy(*order_keys, "category")
        .agg(count("*").alias("lines"), F.sum("total_amount").alias("amount"))
    )
    fan_out = coalesce("payments", lit(1))
    joined = order_totals.join(
        payments.groupBy(*order_keys).agg(count("*").alias("payments")),
        order_keys,
        "left",
    )
    return joined.select(
        *order_keys,
        "category",
        (col("lines") * fan_out).alias("fact_rows"),
        (col("amount") * fan_out).alias("revenue"),
    )


def compute_order_metrics(
    lines: DataFrame, products: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the distinct order count and revenue per category.

    Revenue sums ``total_amount`` over fact rows, each of which holds the full order total. It therefore
    measures the order value associated with a category; for actual revenue, see ``build_revenue_rollup``.
    """
    return (
        _aggregate_category_orders(lines, products, payments)
        .groupBy("category")
        .agg(
            count("order_id").alias("orders"),
            round_money(F.sum("revenue")).alias("total_revenue"),
        )
    )


def compute_category_totals(
    lines: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    deliveries: DataFrame,
    *extra_keys: str,
) -> DataFrame:
    """Compute the base aggregates for the category KPIs. They are additive across disjoint sets of orders.

    A *pair* is a fact row joined to one parcel of its order. An order without parcels counts as having
    one unlinked parcel that misses its SLA. ``extra_keys`` are additional join and grouping keys, so
    lines and payments that differ in them are aggregated independently.
    """
    parcel_stats = (
        add_delivery_features(deliveries)
        .groupBy("order_id")
        .agg(
            count("*").alias("parcels"),
            count_if("sla_met").alias("met"),
            F.sum("delay_days").alias("delay"),
            F.sum("missing_distributor_flag").alias("unlinked"),
        )
    )
    weight = col("fact_rows")
    return (
        _aggregate_category_orders(lines, products, payments, *extra_keys)
        .join(parcel_stats, "order_id", "left")
        .groupBy("category", *extra_keys)
        .agg(
            count("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum(weight * coalesce("parcels", lit(1))).alias("pairs"),
            F.sum(weight * null_to_zero("met")).alias("met_pairs"),
            F.sum(weight * null_to_zero("delay")).alias("delay_days"),
            F.sum(weight * coalesce("unlinked", lit(1))).alias("unlinked_pairs"),
        )
    )


def build_signed_changelog(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Return the before image (existing rows, ``sign`` -1) and after image (existing and new rows, ``sign`` 1)."""
    return existing.withColumn("sign", explode(lit([-1, 1]))).unionByName(
        new.withColumn("sign", lit(1))
    )


def compute_totals_delta(
    lines: DataFrame, products: DataFrame, payments: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute the delta to the category totals, given lines and payments from ``build_signed_changelog``."""
    totals_by_sign = compute_category_totals(
        lines, products, payments, deliveries, "sign"
    )
    measures = totals_by_sign.drop("category", "sign").columns
    return totals_by_sign.select(
        "category", *[(col("sign") * col(name)).alias(name) for name in measures]
    )


def apply_totals_delta(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta from ``compute_totals_delta`` to the category totals."""
    measures = totals.drop("category").columns
    return (
        totals.unionByName(delta)
        .groupBy("category")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def category_kpis(
    totals: DataFrame, deliveries: DataFrame, penalty_per_day: Decimal = PENALTY_PER_DAY
) -> DataFrame:
    """Derive order value and delivery performance per category from the output of ``compute_category_totals``.

    Empty ``deliveries`` indicates a feed outage, so the delivery measures are null instead of showing failures.
    """
    has_deliveries = lit(not deliveries.isEmpty())
    delivery_measures = {
        "sla_adherence_rate": safe_divide("met_pairs", "pairs"),
        "avg_delay_days": safe_divide("delay_days", "pairs"),
        "total_delay_days": col("delay_days"),
        "unlinked_order_pct": safe_divide("unlinked_pairs", "pairs"),
        "delay_penalty_amount": round_money(col("delay_days") * penalty_per_day),
    }
    return totals.select(
        "category",
        "orders",
        round_money("revenue").alias("total_revenue"),
        safe_divide("revenue", "orders").alias("average_order_value"),
        *[
            when(has_deliveries, measure).alias(name)
            for name, measure in delivery_measures.items()
        ],
    )


def get_top_unlinked_categories(kpis: DataFrame, limit: int = 10) -> DataFrame:
    """Return the categories with the highest share of lines without a distributor."""
    metrics = kpis.select(
        "category", "orders", "unlinked_order_pct", "delay_penalty_amount"
    )
    return top_rows(
        metrics,
        [desc_nulls_first("unlinked_order_pct"), asc_nulls_last("category")],
        limit,
    )


def build_revenue_rollup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up orders and revenue from day, channel and region (level 0) to a grand total (level 3)."""
    dimensions = ["order_day", "channel", "region"]
    base_totals = (
        orders.join(customers.select("customer_id", "region"), "customer_id", "left")
        .withColumn("order_day", to_date("order_date"))
        .groupBy(*dimensions)
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    # A zero-count placeholder row ensures that the grand total appears even for empty input.
    placeholder = orders.sparkSession.sql("SELECT 0L AS orders")
    return (
        union_by_name([base_totals, placeholder])
        .rollup(*dimensions)
        .agg(
            bit_count(grouping_id()).alias("rollup_level"),
            F.sum("orders").alias("orders"),
            round_money(null_to_zero(F.sum("revenue"))).alias("revenue"),
        )
        .filter((col("orders") > 0) | (col("rollup_level") == len(dimensions)))
        .select("rollup_level", *dimensions, "orders", "revenue")
    )


def convert_to_euros(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each order total to euros at the rate for the hour it was placed, or null if there is no rate."""
    keyed_orders = orders.withColumns(
        {
            "currency": normalize_code("currency"),
            "rate_hour": date_trunc("hour", "order_date"),
        }
    )
    rate = (
        when(col("currency") == "EUR", 1)
        .otherwise(col("eur_rate"))
        .cast("decimal(18,6)")
    )
    return join_dimension(keyed_orders, rates, ["currency", "rate_hour"]).select(
        "order_id",
        "order_date",
        "currency",
        "total_amount",
        rate.alias("eur_rate"),
        round_money(col("total_amount") * rate).alias("amount_eur"),
    )


def headline_kpis(
    orders: DataFrame,
    deliveries: DataFrame,
    conversion: DataFrame,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Compute net revenue and the fulfilment, return and conversion rates for each day with orders.

    Fulfilment and return rates are relative to dispatched orders. An order is fulfilled only if
    all of its parcels were delivered on time.
    """
    dispatches = deliveries.groupBy("order_id").agg(
        bool_and(is_delivered_on_time()).alias("fulfilled")
    )
    is_dispatched = col("fulfilled").isNotNull()
    is_refunded = is_true(col("order_level_payment_status") == "Refunded")
    amount = null_to_zero("total_amount")
    discount = null_to_zero("discount_amount")
    daily = (
        orders.filter(col("order_date").isNotNull())
        .join(dispatches, "order_id", "left")
        .groupBy(to_date("order_date").alias("kpi_day"))
        .agg(
            count("*").alias("orders"),
            round_money(F.sum(amount)).alias("gross_revenue"),
            round_money(F.sum(discount)).alias("discounts"),
            round_money(
                null_to_zero(F.sum(when(is_refunded, amount - discount)))
            ).alias("refunds"),
            avg(col("fulfilled").cast("int")).alias("fulfilment_sla"),
            avg(when(is_dispatched, is_refunded.cast("int"))).alias("return_rate"),
        )
    )
    taxable = col("gross_revenue") - col("discounts") - col("refunds")
    taxes = round_money(taxable * tax_rate)
    return daily.join(
        conversion.withColumnRenamed("day", "kpi_day"), "kpi_day", "left"
    ).select(
        "kpi_day",
        "orders",
        "gross_revenue",
        "discounts",
        "refunds",
        taxes.alias("taxes"),
        round_money(taxable - taxes).alias("net_revenue"),
        "fulfilment_sla",
        "return_rate",
        "conversion_rate",
    )


def estimate_category_reach(feed: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per category and month, per category, and overall.

    The feed is scanned once to build monthly HyperLogLog sketches, which are merged for the totals.
    """
    monthly_sketches = (
        feed.filter(col("order_date").isNotNull() & col("category").isNotNull())
        .groupBy("category", trunc("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
        .withColumn("order_month", date_format("order_month", "yyyy-MM"))
    )
    # A zero-count placeholder row ensures that the grand total appears even for empty input.
    placeholder = feed.sparkSession.sql("SELECT 0L AS line_count")
    return (
        union_by_name([monthly_sketches, placeholder])
        .rollup("category", "order_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            (grouping("category") == 1).alias("is_grand_total"),
        )
        .filter((col("line_count") > 0) | col("is_grand_total"))
        .drop("is_grand_total")
    )
