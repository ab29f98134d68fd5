"""Edge-case tests with expected results computed by hand, independently of the jobs' SQL statements.

All contact data and payloads are synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tests.helpers import utc_timestamp, collect_rows, values, write_source
from tillhouse.cli import jobs

MAY_1, MAY_2 = date(2025, 5, 1), date(2025, 5, 2)


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    return lambda job_name, **tables: jobs()[job_name](
        spark, write_source(tmp_path, **tables)
    )


def order(
    order_id: int, total: str | None, order_date: str | None = "2025-05-01", **columns
) -> dict:
    return (
        dict(
            order_id=order_id,
            total_amount=total and Decimal(total),
            order_date=order_date and utc_timestamp(order_date),
        )
        | columns
    )


def test_headline_kpis(run):
    def make_event(time, event_type="search"):
        return dict(
            customer_id=1,
            created_at=utc_timestamp(f"2025-05-01 {time}"),
            event_type=event_type,
        )

    promised_ts = utc_timestamp("2025-05-03")
    kpis_df = run(
        "headline_kpis",
        order_feed=[
            order(
                1,
                "100",
                discount_amount=Decimal("9.90"),
                updated_at=utc_timestamp("2025-05-02"),
            ),
            order(1, "999"),
            order(
                2,
                "50",
                discount_amount=Decimal(5),
                order_level_payment_status="Refunded",
            ),
            order(3, None),
            order(4, "10", "2025-05-02"),
        ],
        delivery_feed=[
            dict(
                order_id=order_id,
                promised_delivery_ts=promised_ts,
                actual_delivery_ts=delivered_ts,
            )
            for order_id, delivered_ts in [
                (1, promised_ts),
                (2, promised_ts),
                (2, None),
            ]
        ],
        store_events=[
            make_event("10:00:00"),
            make_event("10:30:00", "order_create"),
            make_event("11:00:01"),
        ],
    )
    assert values(kpis_df) == [
        (
            MAY_1,
            3,
            150,
            Decimal("14.90"),
            45,
            Decimal("7.21"),
            Decimal("82.89"),
            0.5,
            0.5,
            0.5,
        ),
        (MAY_2, 1, 10, 0, 0, Decimal("0.80"), Decimal("9.20"), None, None, None),
    ]


def test_invoice_totals(run):
    order_lines = [
        order(1, "0", product_id=1, price=Decimal("1.10"), quantity=0),
        order(1, "0", product_id=2, price=Decimal("2.00"), quantity=3),
        order(2, "-5", product_id=1, quantity=4),
        order(3, None, price=Decimal(9)),
    ]
    assert values(run("invoice_totals", order_feed=order_lines)) == [
        (1, 2, Decimal("7.10"), Decimal("0.57"), Decimal("7.67")),
        (2, 1, 0, 0, -5),
        (3, 0, 0, 0, 0),
    ]


def test_daily_revenue_rollup_distinguishes_null_group_from_subtotal(run):
    order_lines = [order(1, "10", customer_id=1, channel="web")] * 2 + [
        order(2, "-3", "2025-05-01 23:59:59", customer_id=9)
    ]
    rollup_df = run(
        "daily_revenue_rollup",
        order_feed=order_lines,
        customers_source=[dict(customer_id=1, region="N")],
    )
    assert values(rollup_df) == [
        (0, MAY_1, "web", "N", 1, 10),
        (0, MAY_1, None, None, 1, -3),
        (1, MAY_1, "web", None, 1, 10),
        (1, MAY_1, None, None, 1, -3),
        (2, MAY_1, None, None, 2, 7),
        (3, None, None, None, 2, 7),
    ]


def test_feed_volume_anomaly_requires_deviation_above_50_percent(run):
    daily_counts = [2] * 7 + [3, 0, 2]
    order_lines = [
        order(1, "1", f"2025-05-{day:02}")
        for day, row_count in enumerate(daily_counts, 1)
        for _ in range(row_count)
    ]
    actual = values(
        run("feed_volume_anomalies", order_feed=[*order_lines, order(2, "1", None)])
    )
    assert [row[2:] for row in actual] == [(2, None, None)] * 7 + [
        (3, 2, False),
        (0, 15 / 7, True),
        (2, 13 / 7, False),
    ]


def test_reverted_price_creates_new_scd2_version(run):
    daily_prices = [("03", 5), ("01", 5), ("02", 5), ("03", None), ("02", 6)]
    order_lines = [
        order(
            1,
            "1",
            f"2025-05-{day}",
            product_id=1,
            product_name="Tea",
            category="A",
            price=price and Decimal(price),
        )
        for day, price in daily_prices
    ]
    history_df = run("product_history_scd2", order_feed=order_lines)
    assert values(
        history_df, "version_number", "price", "valid_to", "current_flag"
    ) == [
        (1, 5, "2025-05-01 23:59:59", False),
        (2, 6, "2025-05-02 23:59:59", False),
        (3, 5, "9999-12-31 23:59:59", True),
    ]


def test_exactly_seven_days_of_cover_is_not_at_risk(run):
    snapshots = [
        (1, 1, MAY_1, 99),
        (1, 1, MAY_2, 7),
        (1, 2, MAY_2, -4),
        (2, 1, MAY_1, 6),
    ]
    sales = [
        (1, "06-03", 27),
        (1, "06-30 23:59:59", None),
        (1, "06-02 23:59:59", 9),
        (1, "07-01", 9),
        (2, "06-10", 28),
    ]
    risk_df = run(
        "inventory_cover_risk",
        product_catalog=[dict(product_id=product_id) for product_id in (1, 2, 3)],
        stockist_inventory=[
            dict(
                sku_id=sku_id,
                stockist_id=stockist_id,
                inventory_date=day,
                on_hand_qty=Decimal(units),
            )
            for sku_id, stockist_id, day, units in snapshots
        ],
        order_feed=[
            order(
                order_id, "1", f"2025-{sold_at}", product_id=product_id, quantity=units
            )
            for order_id, (product_id, sold_at, units) in enumerate(sales)
        ],
    )
    assert values(risk_df) == [
        (1, 7, 28, 7.0, False),
        (2, 6, 28, 6.0, True),
        (3, 0, 0, None, False),
    ]


def test_flags_latest_snapshot_per_stockist_and_product(run):
    snapshots = [
        (1, MAY_2, "z"),
        (1, None, "a"),
        (None, MAY_1, "a"),
        (None, MAY_1, "a"),
        (None, MAY_1, "B"),
    ]
    rows = [
        dict(
            sku_id=sku_id,
            inventory_date=day,
            snapshot_id=snapshot_id,
            distributor_id="",
        )
        for sku_id, day, snapshot_id in snapshots
    ]
    dim_df = run("dim_stockist_inventory", stockist_inventory=rows)
    assert values(dim_df, "feed_row", "is_latest_snapshot", "distributor_id") == [
        (feed_row, feed_row in (2, 4), None) for feed_row in range(1, 6)
    ]


def test_csat_index(run):
    sentiments_by_channel = {
        "chat": [" Positive\t", "positive", "POSITIVE", "negative", "angry", None],
        None: ["neutral"],
    }
    interactions = [
        dict(
            interaction_ts=utc_timestamp("2025-05-01"),
            channel=channel,
            sentiment=sentiment,
        )
        for channel in sentiments_by_channel
        for sentiment in sentiments_by_channel[channel]
    ]
    assert values(
        run(
            "csat_index",
            support_interactions=[*interactions, dict(sentiment="negative")],
        )
    ) == [
        (MAY_1, "chat", 3, 0, 1, 75.0),
        (MAY_1, None, 0, 1, 0, 50.0),
    ]


def test_not_null_checks_pass_for_blank_strings_and_empty_tables(run):
    report_df = run(
        "not_null_checks",
        csr_badges=[dict(csr_id=1, badge_type=""), dict(badge_type=" ")],
    )
    assert report_df.count() == 21
    assert values(report_df.filter("NOT passed OR row_count > 0")) == [
        ("csr_badges", "awarded_at", 2, 2, False),
        ("csr_badges", "badge_type", 2, 0, True),
        ("csr_badges", "csr_id", 2, 1, False),
    ]


def test_unique_key_checks_ignore_email_case_and_skip_nulls(run):
    emails = ["a@x.example", "A@X.example", "a@X.example", " a@x.example", None, None]
    report_df = run(
        "unique_key_checks",
        customers_source=[
            dict(customer_id=customer_id, email=email)
            for customer_id, email in enumerate(emails)
        ],
        delivery_feed=[
            dict(delivery_id=delivery_id, order_id=1) for delivery_id in ("1", "01")
        ],
    )
    assert report_df.count() == 6
    assert values(report_df.filter("NOT passed OR surplus_rows != 0")) == [
        ("customers_source", "email", 1, 2, False),
        ("delivery_feed", "order_id", 1, 1, False),
    ]


def test_accepted_values_are_compared_exactly(run):
    order_lines = [
        dict(payment_method=method)
        for method in ("Wallet", "wallet", None, "", "wallet", "Wallet ")
    ]
    assert values(run("accepted_value_checks", order_feed=order_lines)) == [
        ("payment_method", "", 1, 4),
        ("payment_method", "Wallet ", 1, 6),
        ("payment_method", "wallet", 2, 2),
    ]


def test_null_parent_key_does_not_mask_orphaned_foreign_keys(run):
    deliveries = [dict(order_id=order_id) for order_id in (1, 2, 2, None)]
    report_df = run(
        "reference_checks",
        order_feed=[dict(order_id=1), dict(order_id=1), {}],
        delivery_feed=deliveries,
    )
    assert values(report_df) == [("delivery_feed", "order_id", 2, 2)]


CERTIFIED_CSR = dict(
    carbon_footprint_kg=Decimal(0),
    supplier_certifications='[" Fair", 7, "Bi\\u00f6", {"a": 1, "a": 2}, null, " Fair"]',
    last_verified=MAY_1,
    data_source="audit",
    data_completeness="",
)
SHOP_TABLES = dict(
    product_catalog=[
        dict(product_id=1, csr=CERTIFIED_CSR),
        dict(product_id=2),
        dict(
            product_id=3,
            csr=dict(supplier_certifications='["cut off', data_completeness="missing"),
        ),
    ],
    order_feed=[
        order(1, "5", product_id=1, quantity=9),
        order(1, "5", product_id=1, quantity=2),
        *[order(order_id, "5", product_id=1) for order_id in (2, 3, 4)],
        order(5, "5", None, product_id=1),
        order(6, "5", "2025-04-01", product_id=1),
        order(6, None, "2025-05-02", product_id=3),
    ],
    store_events=[
        dict(event_type="review_create", product_id=1, review=dict(rating=rating))
        for rating in (0, 1, 4, 6)
    ],
)
CARBON_PENDING_MESSAGE = "Carbon footprint data pending supplier confirmation"
NO_CERTIFICATIONS_MESSAGE = "Supplier certifications not yet documented"
CSR_MISSING_MESSAGE = "CSR data marked as missing; please verify before promoting"


def test_product_stats(run):
    assert [
        (row[0], *row[4:]) for row in values(run("product_stats", **SHOP_TABLES))
    ] == [
        (1, 7, 2, 2.5, 0, "missing", 6),
        (2, 0, 0, 0, None, "missing", 0),
        (3, 1, 0, 0, None, "missing", 0),
    ]


def test_sustainability_alerts(run):
    assert values(run("sustainability_alerts", **SHOP_TABLES)) == [
        (2, 1, CARBON_PENDING_MESSAGE),
        (2, 2, NO_CERTIFICATIONS_MESSAGE),
        (3, 1, CARBON_PENDING_MESSAGE),
        (3, 2, NO_CERTIFICATIONS_MESSAGE),
        (3, 3, CSR_MISSING_MESSAGE),
    ]


def test_recent_orders_per_product(run):
    assert values(
        run("recent_orders_per_product", **SHOP_TABLES),
        "product_id",
        "position",
        "order_id",
    ) == [
        *[
            (1, position, order_id)
            for position, order_id in enumerate([6, 4, 3, 2, 1], 1)
        ],
        (3, 1, 6),
    ]


def test_product_details(run):
    sold, unsold, sold_once = sorted(
        collect_rows(run("product_details", **SHOP_TABLES)),
        key=lambda row: row["product_id"],
    )
    assert [*sold.values()][6:-1] == [
        7,
        2,
        2.5,
        0,
        "missing",
        MAY_1,
        "audit",
        " Fair|Biö| Fair",
        "",
        "6,4,3,2,1",
    ]
    assert [*unsold.values()][6:] == [
        0,
        0,
        0,
        None,
        "missing",
        None,
        None,
        "",
        f"{CARBON_PENDING_MESSAGE}|{NO_CERTIFICATIONS_MESSAGE}",
        "",
        "[]",
    ]
    assert json.loads(sold_once["recent_orders"]) == [
        dict(id=6, date="2025-05-02T00:00:00.000Z", totalAmount=None, status=None)
    ]


def make_request_event(event_type: str, payload: str, **columns) -> dict:
    return (
        dict(
            event_type=event_type,
            payload=payload,
            created_at=utc_timestamp("2025-05-01"),
        )
        | columns
    )


@pytest.mark.parametrize("name", ["patch_customers", "customer_history_scd2"])
def test_json_values_keep_literal_text_and_last_duplicate_key_wins(run, name):
    payload = '{"email": "x", "phone": 4915550100.0, "address": {"no": [12.50, "-1e3 \\" 2"]}, "email": -1e3}'
    update_event = make_request_event("customer_update", payload, customer_id=1)
    result_df = run(
        name, customers_source=[dict(customer_id=1)], store_events=[update_event]
    )
    assert values(result_df, "email", "phone", "address")[0] == (
        "-1e3",
        "4915550100.0",
        '{"no":[12.50,"-1e3 \\" 2"]}',
    )


def test_price_must_use_plain_decimal_notation(run):
    prices = ["12.50", "1e3", '"1e3"', '-1, "price": 4915550100.0', '1, "price": null']
    events = [
        make_request_event(
            "product_create",
            f'{{"name": "Tea", "category": "Drinks", "price": {price}}}',
            product_id=product_id,
        )
        for product_id, price in enumerate(prices, 1)
    ]
    assert values(
        run("validate_store_records", store_events=events).filter("is_valid"),
        "event_id",
    ) == [1, 4]
    merged_df = run("merge_product_changes", store_events=events)
    assert values(merged_df, "product_id", "price") == [
        (1, Decimal("12.50")),
        (4, 4915550100),
    ]


def test_duplicate_json_keys_do_not_drop_bundles(run):
    bundles = (
        '[{"name": "Tea", "id": 1, "id": 2}, "Coffee", {"name": "Old", "name": "New"}]'
    )
    preferences = [
        dict(
            customer_id=1,
            bundle_preferences=bundles,
            updated_at=utc_timestamp("2025-05-01"),
        )
    ]
    (body,) = values(
        run(
            "reminder_outbox",
            reminder_preferences=preferences,
            customers_source=[dict(customer_id=1)],
        ),
        "body",
    )
    assert body.endswith("bundles:\n• Tea\n• Coffee\n• New")


def test_truncated_fx_rate_file_keeps_complete_records(run):
    # This synthetic file is deliberately truncated inside a quoted field.
    content = 'currency,rate_hour,eur_rate\r\n"USD",2025-05-01 10:00:00,0.905\r\n"GBP,2025-05-01 10:00:00,1.1'
    converted_df = run(
        "convert_order_currency",
        landed_files=[dict(feed="fx_rates", content=content)],
        order_feed=[
            order(order_id, "1", "2025-05-01 10:59:59", currency=currency)
            for order_id, currency in enumerate(["USD", "GBP"])
        ],
    )
    assert values(converted_df, "currency", "amount_eur") == [
        ("GBP", None),
        ("USD", Decimal("0.91")),
    ]
