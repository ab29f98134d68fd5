"""Tests for the order quality gate, quarantine and reconciliation."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.helpers import utc_timestamp, table, values, write_source
from tillhouse.operators import quality
from tillhouse.plans.quality.jobs import (
    quarantine_order_rejects,
    reconcile_order_copies,
)
from tillhouse.sources.warehouse import Warehouse

BASE_ORDER_LINE = dict(
    order_id=1,
    customer_id=1,
    product_id=1,
    order_date=utc_timestamp("2025-05-01"),
    total_amount=Decimal(0),
)


def failures(lines_df) -> dict[str, int]:
    return dict(
        values(
            quality.build_order_quality_report(lines_df).filter("NOT passed"),
            "check_name",
            "failures",
        )
    )


def test_quality_gate_passes_valid_lines_and_reports_every_failed_check():
    quality.enforce_quality_gate(
        quality.build_order_quality_report(
            table(
                "order_feed", BASE_ORDER_LINE, BASE_ORDER_LINE | dict(product_id=None)
            )
        )
    )
    invalid_df = table(
        "order_feed", BASE_ORDER_LINE, BASE_ORDER_LINE | dict(total_amount=Decimal(-10))
    )
    with pytest.raises(
        quality.QualityGateError,
        match=r"negative_total_amount \(1\), duplicate_order_product \(1\)",
    ):
        quality.enforce_quality_gate(quality.build_order_quality_report(invalid_df))


def test_missing_required_column_fails_quality_gate():
    assert failures(
        table("order_feed", BASE_ORDER_LINE, BASE_ORDER_LINE).drop(
            "total_amount", "product_id"
        )
    ) == {"null_total_amount": 2}
    assert failures(table("order_feed").drop("order_date")) == {
        "empty_table": 1,
        "null_order_date": 1,
    }


def test_publishing_is_blocked_only_when_null_amount_rate_exceeds_half_a_percent(
    spark, tmp_path, output
):
    for valid_count, expected_blocked in (199, False), (198, True):
        lines = [BASE_ORDER_LINE | dict(currency=" eur")] * valid_count + [
            dict(customer_id=9)
        ]
        lookup_tables = dict(
            customers_source=[dict(customer_id=1)], product_catalog=[dict(product_id=1)]
        )
        source = write_source(
            tmp_path / str(valid_count), order_feed=lines, **lookup_tables
        )
        assert values(
            quarantine_order_rejects(spark, source, output),
            "reasons",
            "publish_blocked",
        ) == [("null_amount,bad_currency,bad_sku,unknown_customer", expected_blocked)]
        assert Warehouse(spark, output).read("accepted_order_lines").count() == 199


def test_reconciliation_ignores_only_row_order(spark, tmp_path):
    web = dict(channel="web")
    app = dict(channel="app")
    daily_cases = [
        ([web, app], [app, web], True),
        ([web, web, app], [web, app, app], False),
        ([dict(channel="")], [dict(channel=None)], False),
        ([web], [dict(currency="web")], False),
        ([web], [], False),
    ]

    def write_copy(side):
        lines = [
            line | dict(feed_row=1, order_date=utc_timestamp(f"2025-05-0{day}"))
            for day, case in enumerate(daily_cases, 1)
            for line in case[side]
        ]
        return write_source(tmp_path / str(side), order_feed=lines)

    report_df = reconcile_order_copies(spark, write_copy(0), replica_dir=write_copy(1))
    actual = [
        row[1:] for row in values(report_df, "order_day", "rows_a", "rows_b", "matches")
    ]
    assert actual == [
        (len(source_rows), len(replica_rows), matches)
        for source_rows, replica_rows, matches in daily_cases
    ]
