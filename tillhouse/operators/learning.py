"""Models for demand forecasting, late delivery risk and add-on affinity.

Each model is fitted from exact counts and sums, so training takes only a few aggregations and does
not depend on how the data is partitioned. Data on or after ``cutoff`` is excluded from training.
"""

from __future__ import annotations

import math
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    count_if,
    dayofweek,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    timestamp_diff,
    unix_micros,
    when,
)

from tillhouse.functions.measures import null_to_zero
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.joins import explode_sequence, join_dimension
from tillhouse.operators.orders import units
from tillhouse.operators.ranking import top_per_key
from tillhouse.operators.sequences import number_rows
from tillhouse.sources.storage import materialise

# Hyperparameter grid for the demand forecast; a backtest selects the best combination.
HALF_LIVES_IN_DAYS = (14, 45, 180)
MEDIAN_OFFSETS = (0.0, 0.5, 1.0)

# Decay weights are scaled to integers so that their sums do not depend on row order.
_WEIGHT_STEPS = 10_000
_MICROSECONDS_PER_DAY = 86_400_000_000
_ALL_PRODUCTS_KEY = ""


def forecast_demand(
    items: DataFrame, catalogue: DataFrame, cutoff: datetime, horizon_days: int = 14
) -> DataFrame:
    """Return forecast, actual and previous-period units per product for the period starting at ``cutoff``.

    Expected demand is the shop's recent volume multiplied by the product's share of sales, with
    exponential decay applied to older sales. Demand is skewed, so an offset is subtracted to
    approximate the median, which minimises absolute error. The half-life and offset are selected
    by backtesting on the period just before the cutoff.
    """
    day_offset = floor(
        (unix_micros("order_date") - unix_micros(timestamp_literal(cutoff)))
        / _MICROSECONDS_PER_DAY
    )
    daily_sales = items.groupBy("product_id", day_offset.alias("day")).agg(
        F.sum(units()).alias("units")
    )

    def sum_units_between(start_day: int, end_day: int) -> Column:
        return F.sum(when(col("day").between(start_day, end_day - 1), col("units")))

    def sum_decayed_units(origin: int, half_life: int) -> Column:
        weight = ceil(_WEIGHT_STEPS * F.pow(0.5, (origin - col("day")) / half_life))
        return F.sum(
            when((col("day") < origin) & (col("units") > 0), weight * col("units"))
        )

    measures = {
        "previous_units": sum_units_between(-horizon_days, 0),
        "actual_units": sum_units_between(0, horizon_days),
    }
    for name, origin in {"backtest": -horizon_days, "live": 0}.items():
        measures[f"{name}_volume"] = sum_units_between(
            origin - 2 * horizon_days, origin
        )
        measures |= {
            f"{name}_{days}": sum_decayed_units(origin, days)
            for days in HALF_LIVES_IN_DAYS
        }
    sales = daily_sales.groupBy("product_id").agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    history = materialise(
        catalogue.select("product_id").join(sales, "product_id", "left").fillna(0)
    )
    totals = history.agg(
        *[null_to_zero(F.sum(name)).alias(name) for name in measures]
    ).first()

    def forecast(prefix: str, half_life: int, offset: float) -> Column:
        weight_col = f"{prefix}_{half_life}"
        units_per_weight = totals[f"{prefix}_volume"] / 2 / (totals[weight_col] or 1)
        return greatest(col(weight_col) * units_per_weight - offset, lit(0.0)).cast(
            "decimal(24,3)"
        )

    param_grid = list(product(HALF_LIVES_IN_DAYS, MEDIAN_OFFSETS))
    errors = history.agg(
        *[
            F.sum(F.abs(forecast("backtest", *params) - col("previous_units")))
            for params in param_grid
        ]
    )
    _, best_params = min(zip((error or 0 for error in errors.first()), param_grid))
    return history.select(
        "product_id",
        "previous_units",
        "actual_units",
        forecast("live", *best_params).cast("double").alias("forecast_units"),
    )


def predict_late_delivery_risk(
    deliveries: DataFrame, cutoff: datetime, prior_weight: int = 200
) -> DataFrame:
    """Predict the probability of late delivery for each parcel shipped on or after ``cutoff``.

    Uses a naive Bayes model over features known at shipping time. Each feature value shifts the
    log-odds according to its historical late rate. Rates are smoothed with ``prior_weight``
    pseudo-observations at the base rate, so rare values have little effect.
    """
    features = {
        "carrier": col("delivery_partner"),
        "zone": col("delivery_zone"),
        "days_allowed": timestamp_diff("DAY", "shipped_at", "promised_delivery_ts"),
        "weekday": dayofweek("shipped_at"),
    }
    parcels = deliveries.filter(col("promised_delivery_ts").isNotNull()).select(
        "delivery_id",
        "order_id",
        "shipped_at",
        (col("actual_delivery_ts") > col("promised_delivery_ts")).alias("was_late"),
        *[feature.cast("string").alias(name) for name, feature in features.items()],
    )
    counts = materialise(
        parcels.filter(
            (col("shipped_at") < timestamp_literal(cutoff))
            & col("was_late").isNotNull()
        )
        .unpivot("was_late", list(features), "trait", "value")
        .groupBy("trait", "value")
        .agg(
            count_if("was_late").alias("late"),
            count_if(~col("was_late")).alias("punctual"),
        )
    )
    carrier_counts = counts.filter(col("trait") == "carrier")
    late_count, on_time_count = carrier_counts.agg(
        null_to_zero(F.sum("late")), null_to_zero(F.sum("punctual"))
    ).first()
    base_rate = (late_count + 1) / (late_count + on_time_count + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    odds = (col("late") + prior_weight * base_rate) / (
        col("punctual") + prior_weight * (1 - base_rate)
    )

    scored = parcels.filter(col("shipped_at") >= timestamp_literal(cutoff))
    for name in features:
        shifts = counts.filter(col("trait") == name).select(
            col("value").alias(name), (log(odds) - base_log_odds).alias(f"{name}_shift")
        )
        scored = scored.join(shifts, name, "left")
    log_odds = base_log_odds + sum(null_to_zero(f"{name}_shift") for name in features)
    probability = 1 / (1 + exp(-log_odds))
    return scored.select(
        "delivery_id",
        "order_id",
        "shipped_at",
        "was_late",
        probability.alias("late_probability"),
    )


def learn_affinities(
    feed: DataFrame,
    catalogue: DataFrame,
    cutoff: datetime,
    top_n: int = 3,
    prior_weight: float = 5.0,
) -> DataFrame:
    """Return each customer's most likely next products, among those bought only by other customers.

    The score is the probability that the product is the customer's next purchase. The category
    probability comes from the customer's history, smoothed with ``prior_weight`` pseudo-purchases
    from the shop-wide distribution. Within a category, products are weighted by number of buyers.

    Avoids a cross join of customers and products. Within a product group (the ``shelf`` column: one
    category, or all products) the score increases with popularity, so for a customer who bought *n*
    of its products, only the *n* + ``top_n`` most popular are candidates. The result is exact, and
    the cost is linear in the number of purchases.
    """
    purchases = materialise(
        feed.filter(
            col("customer_id").isNotNull()
            & (col("order_date") < timestamp_literal(cutoff))
        )
        .select("customer_id", "product_id")
        .distinct()
        .join(catalogue.select("product_id", "category"), "product_id")
    )
    group_key = explode(
        array(lit(_ALL_PRODUCTS_KEY), concat(lit("category "), "category"))
    ).alias("shelf")
    group_purchases = purchases.select("customer_id", "product_id", group_key)
    popularity = materialise(
        group_purchases.groupBy("shelf", "product_id").agg(count("*").alias("buyers"))
    )
    ranking = number_rows(popularity, ["shelf"], [-col("buyers"), "product_id"], "rank")
    group_totals = popularity.groupBy("shelf").agg(F.sum("buyers").alias("shelf_sales"))
    ranking = join_dimension(ranking, group_totals, "shelf")

    purchase_counts = group_purchases.groupBy("customer_id", "shelf").agg(
        count("*").alias("held")
    )
    is_all_products = col("shelf") == _ALL_PRODUCTS_KEY
    category_weight = when(is_all_products, 0.0).otherwise(
        col("held") / col("shelf_sales")
    )
    raw_score = col("buyers") * (
        category_weight + prior_weight / max(purchases.count(), 1)
    )
    candidates = (
        explode_sequence(purchase_counts, ["customer_id"], col("held") + top_n, "rank")
        .join(ranking, ["shelf", "rank"])
        .groupBy("customer_id", "product_id")
        .agg(F.max(raw_score).alias("pull"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    score = least(col("pull") / (col("held") + prior_weight), lit(1.0))
    return (
        top_per_key(candidates, ["customer_id"], [desc("pull"), "product_id"], top_n)
        .join(purchase_counts.filter(is_all_products), "customer_id")
        .select("customer_id", "position", "product_id", score.alias("affinity_score"))
    )


def to_affinity_feed(affinities: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Convert learnt affinities to the schema of the external scorer's feed, as a drop-in replacement."""
    return (
        number_rows(affinities, [], ["customer_id", "position"], "feed_row")
        .join(catalogue.select("product_id", "name", "category"), "product_id")
        .select(
            "feed_row",
            "customer_id",
            "product_id",
            col("name").alias("add_on_name"),
            "affinity_score",
            col("category").alias("primary_category"),
        )
    )
