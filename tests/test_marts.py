"""Tests for the marts' business rules, using boundary values and worked examples."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.helpers import utc_timestamp, create_df, table, values
from tillhouse.operators import (
    deliveries,
    distributors,
    loyalty,
    orders,
    reminders,
    sales,
    stock,
    support,
    trust,
)

AS_OF = utc_timestamp("2025-07-01")


def test_category_kpis_are_weighted_by_lines_payments_and_deliveries():
    line = dict(order_id=1, category="Audio", total_amount=Decimal(125))
    feed_df = table(
        "order_feed",
        line | dict(product_id=1, payment_id=1),
        line | dict(product_id=2, payment_id=2),
    )
    delivery = dict(order_id=1, sla_due_date=date(2025, 5, 1))
    deliveries_df = table(
        "delivery_feed",
        delivery | dict(actual_delivery_date=date(2025, 5, 1), distributor_id="D"),
        delivery | dict(actual_delivery_date=date(2025, 5, 4), distributor_id=""),
    )
    kpis_df = sales.category_kpis(
        sales.compute_category_totals(*orders.split_feed(feed_df), deliveries_df),
        deliveries_df,
    )
    assert values(kpis_df) == [("Audio", 1, 500, 500.0, 0.5, 1.5, 12, 0.5, 300)]


def compute_daily_scores(*daily_metrics, **options):
    """Compute daily trust scores from (on-time rate, badge coverage, resolution minutes) tuples dated a week apart."""
    dated_rows = [
        (date(2025, 1, 1) + timedelta(weeks=week), *metrics)
        for week, metrics in enumerate(daily_metrics)
    ]
    signals_df = create_df(
        "metric_date date, on_time_delivery_rate double, csr_badge_coverage double, avg_resolution_minutes double",
        dated_rows,
    )
    delivery_signals_df = signals_df.selectExpr(
        "metric_date",
        "on_time_delivery_rate",
        "1 AS orders_count",
        "1 AS deliveries_count",
    )
    support_signals_df = signals_df.drop("on_time_delivery_rate").selectExpr(
        "*", "1D AS resolution_success_rate"
    )
    scores_df = trust.daily_scores(
        trust.build_signal_rollups(delivery_signals_df, support_signals_df),
        AS_OF,
        **options,
    )
    columns = (
        "overall_trust_score",
        "trust_score_rolling_30d",
        "trust_health_status",
        "breach_flag",
    )
    return [row[1:] for row in values(scores_df, "metric_date", *columns)]


def test_daily_trust_scores_at_thresholds():
    assert compute_daily_scores(
        (0.9, 0.8, 15), (1, 1, 15), (0.95, 0.75, 30), (0.5, 1, None)
    ) == [
        (79.0, 79.0, "monitor", True),
        (90.0, 84.5, "healthy", False),
        (70.0, 79.67, "critical", False),
        (75.0, 78.5, "monitor", True),
    ]


@pytest.mark.parametrize(
    ("weights", "score"), [((5, 3, 2), 79.0), ((2, 0, 0), 90.0), ((0, 0, 0), 79.0)]
)
def test_trust_weights_are_normalised(weights, score):
    assert compute_daily_scores((0.9, 0.8, 15), weights=weights)[0][0] == score


def test_badge_validity_includes_start_and_excludes_expiry():
    start = utc_timestamp("2025-05-01")
    end = utc_timestamp("2025-05-02")
    badges_df = table(
        "csr_badges", *[dict(csr_id=1, awarded_at=start, expires_at=end)] * 2
    )
    interactions = [(1, start), (2, start), (1, end)]
    contacts_df = table(
        "support_interactions",
        *[dict(csr_id=csr_id, interaction_ts=ts) for csr_id, ts in interactions],
    )
    assert values(
        support.join_contacts_with_badges(contacts_df, badges_df), "badge_active_flag"
    ) == [0, 0, 1, 1]
    daily_df = support.compute_daily_support_signals(contacts_df, badges_df)
    assert values(daily_df, "metric_date", "csr_badge_coverage") == [
        (start.date(), 2 / 3),
        (end.date(), 0.0),
    ]


def test_all_zero_resolution_times_score_differently_across_customer_marts():
    deliveries_df = table(
        "delivery_feed", dict(order_id=1, customer_id=1, actual_delivery_ts=AS_OF)
    )
    contacts_df = table(
        "support_interactions", dict(customer_id=1, resolution_minutes=0)
    )
    lines_df = table("order_feed", dict(order_id=1, customer_id=1))
    assert values(
        trust.compute_customer_scores(deliveries_df, contacts_df, table("csr_badges")),
        "support_score",
    ) == [1.0]
    assert values(
        trust.customer_delivery_trust(deliveries_df, lines_df, contacts_df),
        "support_score",
    ) == [0.5]


def test_logistics_sla_accepts_status_variants_but_snapshot_does_not():
    route = dict(distributor_id="D", stockist_id=1)
    statuses = ["delivered_on_time", "ON TIME", "ontime", None]
    deliveries_df = table(
        "delivery_feed",
        *[route | dict(actual_delivery_ts=AS_OF, delivery_status=s) for s in statuses],
    )
    inventory_df = table(
        "stockist_inventory",
        route | dict(inventory_date=date(2025, 1, 1), inventory_days_on_hand=4),
    )
    inputs = (deliveries_df, inventory_df, table("distributor_master"))
    columns = ("on_time_percentage", "inventory_days_on_hand")
    assert values(deliveries.logistics_sla(*inputs), *columns) == [(2 / 4, 4)]
    assert values(deliveries.logistics_snapshot(*inputs), *columns) == [(1 / 3, None)]


def test_stock_alerts_at_thresholds():
    def make_snapshot(area_id, erp_quantity, warehouse_quantity, age_minutes=0):
        snapshot_ts = (
            None if age_minutes is None else AS_OF - timedelta(minutes=age_minutes)
        )
        return dict(
            area_id=area_id,
            erp_quantity=erp_quantity,
            warehouse_quantity=warehouse_quantity,
            snapshot_ts=snapshot_ts,
        )

    inventory_df = table(
        "stockist_inventory",
        make_snapshot("gap", "40", " 50\t"),
        make_snapshot("negative", "100", "-5"),
        make_snapshot("sound", "50", "40.01", 180),
        make_snapshot("stale", "50", "50", 181),
        make_snapshot("undated", "recount", None, None),
    )
    alerts_df = stock.stock_alerts(stock.area_totals(inventory_df), AS_OF)
    assert values(
        alerts_df, "area_id", "severity", "availability_rate", "alert_reason"
    ) == [
        ("gap", "warning", 1.25, "erp_vs_warehouse_mismatch"),
        ("negative", "critical", 0.0, "negative_stock, erp_vs_warehouse_mismatch"),
        ("stale", "critical", 1.0, "stale_snapshot"),
        ("undated", "critical", 0.0, "stale_snapshot"),
    ]
    assert values(stock.build_critical_digest(alerts_df, areas_per_part=2)) == [
        (1, 2, "negative, stale"),
        (2, 1, "undated"),
    ]


@pytest.mark.parametrize("depth", [0, 7, 8, 140])
def test_hierarchy_supports_any_depth_and_excludes_orphans_and_cycles(depth):
    parents = {
        f"n{level}": f"n{level - 1}" if level else "" for level in range(depth + 1)
    }
    parents |= {
        "orphan": "nobody",
        "self": "self",
        "yin": "yang",
        "yang": "yin",
        "below": "yin",
    }
    master_rows = [
        dict(
            distributor_id=key, distributor_name=key, parent_distributor_id=parents[key]
        )
        for key in parents
    ]
    reparented_row = dict(
        distributor_id="n0",
        parent_distributor_id="yin",
        effective_from=date(2020, 1, 1),
    )
    hierarchy_df = distributors.build_hierarchy(
        table("distributor_master", *master_rows, reparented_row)
    )
    assert values(
        hierarchy_df, "hierarchy_depth", "root_distributor_id", "hierarchy_path"
    ) == [
        (level, "n0", " > ".join(f"n{path_level}" for path_level in range(level + 1)))
        for level in range(depth + 1)
    ]


def test_reports_are_sorted_in_documented_order():
    delivery = dict(order_id=1, distributor_id="D", sla_due_date=date(2025, 6, 20))
    deliveries_df = table(
        "delivery_feed",
        *[
            delivery | dict(actual_delivery_date=date(2025, 6, d))
            for d in (27, 28, 30, 29)
        ],
    )
    at_risk_df = deliveries.find_orders_at_risk(
        *orders.split_feed(table("order_feed", dict(order_id=1))), deliveries_df, AS_OF
    )
    assert [row.delay_days for row in at_risk_df.collect()] == [10, 9, 8]
    history_df = distributors.build_distributor_history(
        table("distributor_master", dict(distributor_id="D"))
    )
    report_df = distributors.compute_sla_by_hierarchy(
        history_df, deliveries.compute_service_metrics(deliveries_df)
    )
    assert [row.delivery_day.day for row in report_df.collect()] == [30, 29, 28, 27]


def test_segment_and_tier_bounds_are_inclusive():
    cases = [
        (Decimal("99.99"), 1, "nurture", "welcome"),
        (Decimal("99.99"), 2, "nurture", "tier_3"),
        (Decimal(100), 4, "emerging", "tier_2"),
        (Decimal(200), 6, "growth", "tier_1"),
        (Decimal(250), 1, "growth", "tier_2"),
        (Decimal(500), 1, "high_value", "tier_1"),
    ]
    summary_df = create_df(
        "total_spent_30d decimal(18,2), purchase_frequency_30d bigint", cases
    )
    assert values(loyalty.segment_customers(summary_df)) == cases


def test_follow_up_tier_upper_bounds_are_inclusive():
    cases = [
        (0.0, 5, "bronze"),
        (1.0, 4, "silver"),
        (0.0, 15, "gold"),
        (0.0, 16, None),
        (0.0, -1, None),
    ]
    feed_df = table(
        "order_feed",
        *[
            dict(product_id=product_id, quantity=case[1])
            for product_id, case in enumerate(cases)
        ],
    )
    products = [
        dict(product_id=product_id, affinity_score=case[0])
        for product_id, case in enumerate(cases)
    ]
    scored_df = loyalty.score_purchases(
        feed_df, table("product_catalog", *products), table("reminder_preferences")
    )
    assert values(scored_df, "product_id", "discount_tier") == [
        (product_id, case[2]) for product_id, case in enumerate(cases)
    ]


def test_overdue_reminders_use_elapsed_days_not_calendar_days():
    daily_preference = dict(
        reminder_frequency="daily", last_notified=utc_timestamp("2025-05-01 12:00")
    )
    preferences_df = table(
        "reminder_preferences",
        daily_preference
        | dict(customer_id=1, next_scheduled=utc_timestamp("2025-05-02 11:59:59")),
        daily_preference
        | dict(customer_id=2, next_scheduled=utc_timestamp("2025-05-02 12:00")),
    )
    customers_df = table(
        "customers_source",
        *[dict(customer_id=customer_id) for customer_id in (1, 2, 3)],
    )
    adherence_df = reminders.compute_adherence(
        customers_df, reminders.get_current_settings(preferences_df), AS_OF
    )
    assert values(adherence_df, "customer_id", "adherence_status") == [
        (1, "on-track"),
        (2, "overdue"),
        (3, "pending"),
    ]
