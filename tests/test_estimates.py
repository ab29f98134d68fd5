"""Tests for approximate and predictive jobs: error bounds and accuracy on held-out data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import islice

import pytest

from tests.helpers import (
    utc_timestamp,
    collect_rows,
    run_sql,
    read_source_rows,
    values,
    write_source,
)
from tillhouse.plans.learning.jobs import (
    demand_forecast,
    late_delivery_risk,
    learn_add_on_affinity,
)
from tillhouse.plans.logistics.jobs import approx_delivery_hours
from tillhouse.plans.sales.jobs import approx_category_reach
from tillhouse.plans.statements import load_statement
from tillhouse.sources.schemas import get_table_schema
from tillhouse.sources.warehouse import Warehouse

JUNE = utc_timestamp("2025-06-01")


def test_category_reach_is_within_five_percent(spark, source):
    groups = defaultdict(list, {(None, None): []})
    for line in read_source_rows(source, "order_feed"):
        if line["order_date"] is not None and line["category"] is not None:
            for group_key in (
                (line["category"], f"{line['order_date']:%Y-%m}"),
                (line["category"], None),
                (None, None),
            ):
                groups[group_key].append(line)
    result_rows = collect_rows(approx_category_reach(spark, source))
    assert len(result_rows) == len(groups)
    for row in result_rows:
        order_lines = groups[row["category"], row["order_month"]]
        assert row["line_count"] == len(order_lines)
        for approx_col, id_col in ("approx_orders", "order_id"), (
            "approx_customers",
            "customer_id",
        ):
            exact_count = len({line[id_col] for line in order_lines} - {None})
            assert abs(row[approx_col] - exact_count) <= max(2, 0.05 * exact_count)


def test_delivery_hour_percentile_rank_error_is_within_half_a_percent(spark, source):
    groups = defaultdict(list)
    for delivery in read_source_rows(source, "delivery_feed"):
        shipped_ts = delivery["shipped_at"]
        delivered_ts = delivery["actual_delivery_ts"]
        if shipped_ts and delivered_ts and delivered_ts >= shipped_ts:
            hours = (delivered_ts - shipped_ts).total_seconds() / 3600
            groups[delivery["delivery_partner"], delivery["delivery_zone"]].append(
                hours
            )
    result_rows = collect_rows(approx_delivery_hours(spark, source))
    assert len(result_rows) == len(groups)
    for row in result_rows:
        hours = sorted(groups[row["delivery_partner"], row["delivery_zone"]])
        assert (row["deliveries"], row["avg_hours"]) == (
            len(hours),
            pytest.approx(sum(hours) / len(hours)),
        )
        for column, quantile in (
            ("p50_hours", 0.5),
            ("p90_hours", 0.9),
            ("p99_hours", 0.99),
        ):
            assert (
                bisect_left(hours, row[column] - 1e-9)
                <= (quantile + 0.005) * len(hours) + 1
            )
            assert (
                bisect_right(hours, row[column] + 1e-9)
                >= (quantile - 0.005) * len(hours) - 1
            )


def test_forecast_reports_exact_units_for_every_product(spark, source):
    units_sold = Counter()
    for item in run_sql(source, load_statement("newest_item_rows")).to_pylist():
        if item["order_date"] is not None:
            period = (item["order_date"] - utc_timestamp("2025-06-17")).days // 14
            units_sold[item["product_id"], period] += (
                1 if item["quantity"] is None else item["quantity"]
            )
    product_ids = sorted(
        row["product_id"] for row in read_source_rows(source, "product_catalog")
    )
    forecasts = values(demand_forecast(spark, source))
    assert [row[:3] for row in forecasts] == [
        (product_id, units_sold[product_id, -1], units_sold[product_id, 0])
        for product_id in product_ids
    ]
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_forecast_outperforms_naive_baseline(spark, data_dir):
    forecasts = values(demand_forecast(spark, f"{data_dir}/sf0.1"))
    total_abs_error = sum(
        abs(forecast - actual) for _, _, actual, forecast in forecasts
    )
    assert total_abs_error < 0.9 * sum(
        abs(previous - actual) for _, previous, actual, _ in forecasts
    )


def test_forecast_has_no_future_data_leakage(spark, small_source, tmp_path):
    items = run_sql(small_source, load_statement("newest_item_rows")).to_pylist()
    training_items = [
        item
        for item in items
        if item["order_date"] and item["order_date"] < utc_timestamp("2025-06-17")
    ]
    training_source = write_source(
        tmp_path,
        order_feed=training_items,
        product_catalog=read_source_rows(small_source, "product_catalog"),
    )
    with_future_df, without_future_df = (
        demand_forecast(spark, source_dir)
        for source_dir in (small_source, training_source)
    )
    assert values(with_future_df, "product_id", "forecast_units") == values(
        without_future_df, "product_id", "forecast_units"
    )


def test_late_delivery_risk_scores_every_holdout_delivery(spark, source):
    holdout_deliveries = [
        delivery
        for delivery in read_source_rows(source, "delivery_feed")
        if delivery["promised_delivery_ts"]
        and delivery["shipped_at"]
        and delivery["shipped_at"] >= JUNE
    ]
    predictions = values(
        late_delivery_risk(spark, source), "was_late", "late_probability"
    )
    assert Counter(was_late for was_late, _ in predictions) == Counter(
        delivery["actual_delivery_ts"]
        and delivery["actual_delivery_ts"] > delivery["promised_delivery_ts"]
        for delivery in holdout_deliveries
    )
    assert all(0 < probability < 1 for _, probability in predictions)


def test_late_delivery_risk_meets_minimum_auc(spark, data_dir):
    predictions = values(
        late_delivery_risk(spark, f"{data_dir}/sf0.1"), "late_probability", "was_late"
    )
    late_scores, on_time_scores = (
        [score for score, was_late in predictions if was_late is label]
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(on_time_scores, score) + bisect_right(on_time_scores, score)
            for score in late_scores
        )
        / 2
    )
    assert u_statistic / (len(late_scores) * len(on_time_scores)) >= 0.65


def test_late_delivery_risk_has_no_target_leakage(spark, small_source, tmp_path):
    outcome_columns = (
        "delivery_status",
        "status_timestamp",
        "actual_delivery_ts",
        "actual_delivery_date",
        "exception_flag",
    )
    masked_deliveries = [
        (
            delivery | dict.fromkeys(outcome_columns)
            if delivery["shipped_at"] and delivery["shipped_at"] >= JUNE
            else delivery
        )
        for delivery in read_source_rows(small_source, "delivery_feed")
    ]
    masked_source = write_source(tmp_path, delivery_feed=masked_deliveries)
    with_outcomes_df, without_outcomes_df = (
        late_delivery_risk(spark, source_dir).drop("was_late")
        for source_dir in (small_source, masked_source)
    )
    assert values(with_outcomes_df) == values(without_outcomes_df)


def split_purchases(source):
    """Return product categories and each customer's purchases split into training (before June) and holdout sets."""
    categories = {
        row["product_id"]: row["category"]
        for row in read_source_rows(source, "product_catalog")
    }
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for line in read_source_rows(source, "order_feed"):
        if (
            line["customer_id"] is not None
            and line["order_date"]
            and line["product_id"] in categories
        ):
            (train_purchases if line["order_date"] < JUNE else holdout_purchases)[
                line["customer_id"]
            ].add(line["product_id"])
    return categories, train_purchases, holdout_purchases


def test_affinities_match_brute_force_scoring(spark, source, output):
    categories, train_purchases, _ = split_purchases(source)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    category_sales = Counter(categories[product] for product in buyer_counts.elements())
    recommendations = defaultdict(list)
    for customer, position, product, score in values(
        learn_add_on_affinity(spark, source, output)
    ):
        recommendations[customer].append((position, product, score))
    assert set(recommendations) <= set(train_purchases)
    for customer, products in train_purchases.items():
        customer_category_counts = Counter(categories[product] for product in products)
        category_probs = {
            category: (
                customer_category_counts[category]
                + 5 * category_sales[category] / buyer_counts.total()
            )
            / (len(products) + 5)
            for category in category_sales
        }
        scores = {
            product: category_probs[categories[product]]
            * count
            / category_sales[categories[product]]
            for product, count in buyer_counts.items()
            if product not in products
        }
        top_scores = sorted(scores.values(), reverse=True)[:3]
        assert [position for position, _, _ in recommendations[customer]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [
            scores[product] for _, product, _ in recommendations[customer]
        ] == pytest.approx(top_scores)
        assert [score for _, _, score in recommendations[customer]] == pytest.approx(
            top_scores
        )
    affinity_df = Warehouse(spark, output).read("learnt_loyalty_affinity")
    assert affinity_df.schema == get_table_schema("loyalty_affinity")
    assert values(affinity_df, "feed_row") == list(
        range(1, sum(map(len, recommendations.values())) + 1)
    )


def test_affinities_match_or_outperform_best_seller_baseline(spark, data_dir):
    _, train_purchases, holdout_purchases = split_purchases(f"{data_dir}/sf0.1")
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        bool(
            holdout_purchases[customer]
            & set(
                islice(
                    (product for product in best_sellers if product not in products), 3
                )
            )
        )
        for customer, products in train_purchases.items()
    )
    recommendations = values(
        learn_add_on_affinity(spark, f"{data_dir}/sf0.1"), "customer_id", "product_id"
    )
    assert (
        len(
            {
                customer
                for customer, product in recommendations
                if product in holdout_purchases[customer]
            }
        )
        >= baseline_hits
    )
