"""Tests for the stored output and rerun behaviour of the order star schema, review and retention jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_same_rows,
    utc_timestamp,
    collect_rows,
    run_sql,
    read_source_rows,
    table,
    values,
    write_source,
)
from tests.models import shop
from tillhouse.plans.catalogue.jobs import store_product_reviews
from tillhouse.plans.refresh.jobs import order_star_refresh
from tillhouse.plans.retention import jobs as retention
from tillhouse.plans.statements import load_statement
from tillhouse.sources import storage
from tillhouse.sources.warehouse import Release, Warehouse


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def reference_fact_rows(source: str) -> list[dict]:
    histories = {
        "customer": list(shop.customer_history_scd2(source)),
        "product": run_sql(source, load_statement("product_history_scd2")).to_pylist(),
    }
    versions = defaultdict(list)
    order_totals = Counter()
    delivery_times = defaultdict(list)
    for dimension, history in histories.items():
        for version in history:
            versions[dimension, version[f"{dimension}_id"]].append(
                (version["version_number"], version["valid_from"])
            )
    for delivery in read_source_rows(source, "delivery_feed"):
        delivery_times[delivery["order_id"]] += filter(
            None, [delivery["actual_delivery_ts"]]
        )
    lines = run_sql(source, load_statement("newest_item_rows")).to_pylist()
    for line in lines:
        line["gross_revenue"] = (line["price"] or Decimal(0)) * (
            1 if line["quantity"] is None else line["quantity"]
        )
        order_totals[line["order_id"]] += line["gross_revenue"]

    def build_fact_row(line: dict) -> dict:
        order_date = line["order_date"]
        gross = line["gross_revenue"]
        order_total = order_totals[line["order_id"]]
        discount = (
            round_to_cents((line["discount_amount"] or 0) * gross / order_total)
            if order_total
            else 0
        )
        last_delivery_ts = max(delivery_times[line["order_id"]], default=None)
        candidate_versions = {
            dimension: (
                [
                    number
                    for number, valid_from in versions[
                        dimension, line[f"{dimension}_id"]
                    ]
                    if (valid_from or order_date) <= order_date
                ]
                if order_date
                else []
            )
            for dimension in histories
        }
        passthrough_columns = (
            "order_id",
            "product_id",
            "customer_id",
            "order_date",
            "channel",
            "currency",
            "gross_revenue",
        )
        return {name: line[name] for name in passthrough_columns} | dict(
            order_status=line["order_level_payment_status"],
            customer_version=max(candidate_versions["customer"], default=None),
            product_version=max(candidate_versions["product"], default=None),
            discount=discount,
            tax=round_to_cents((gross - discount) * Decimal("0.08")),
            fulfilment_hours=last_delivery_ts
            and order_date
            and (last_delivery_ts - order_date).total_seconds() / 3600,
        )

    return [build_fact_row(line) for line in lines]


def test_order_fact_matches_reference_model(spark, source):
    assert_same_rows(
        collect_rows(order_star_refresh(spark, source)), reference_fact_rows(source)
    )


def test_star_schema_is_registered_in_catalog_and_fully_overwritten(
    spark, tmp_path, output
):
    def make_line(order_id, product_id, order_date, price, discount="0"):
        attributes = dict(
            product_name="Tea",
            category="Drinks",
            price=Decimal(price),
            discount_amount=Decimal(discount),
        )
        return (
            dict(
                order_id=order_id,
                product_id=product_id,
                customer_id=1,
                order_date=order_date and utc_timestamp(order_date),
            )
            | attributes
        )

    lines = [
        make_line(1, product_id, "2025-05-01", "1", "-0.01") for product_id in (1, 2)
    ]
    lines += [
        make_line(2, 1, "2025-05-02", "3"),
        make_line(3, 1, "2025-05-04", "0", "5"),
        make_line(4, 1, None, "1"),
    ]
    # The customer's second version is dated before the first.
    update_event = dict(
        event_type="customer_update",
        customer_id=1,
        created_at=utc_timestamp("2025-05-02"),
        payload='{"phone": "1"}',
    )
    customer_tables = dict(
        customers_source=[dict(customer_id=1, signup_date=utc_timestamp("2025-05-03"))],
        store_events=[update_event],
    )
    fact_df = order_star_refresh(
        spark,
        write_source(tmp_path / "all", order_feed=lines, **customer_tables),
        output,
        schema="star",
    )
    assert values(
        fact_df, "order_id", "customer_version", "product_version", "discount"
    ) == [
        *[(1, None, 1, Decimal("-0.01"))] * 2,
        (2, 2, 2, 0),
        (3, 2, 3, 0),
        (4, None, None, 0),
    ]
    assert values(spark.table("star.fact_order_unmatched"), "order_id") == [1, 1, 4]
    assert (
        len(
            list(
                Path(*Warehouse(spark, output).folders("fact_order")).glob(
                    "order_day=*"
                )
            )
        )
        == 4
    )

    order_star_refresh(
        spark,
        write_source(tmp_path / "one", order_feed=lines[:1]),
        output,
        schema="star",
    )
    assert [
        spark.table(f"star.{name}").count()
        for name in ("fact_order", "dim_product", "dim_customer")
    ] == [1, 1, 0]


def test_each_review_request_is_stored_or_rejected_exactly_once(
    spark, tmp_path, output
):
    requests = [
        (1, 1, 5, "    "),
        (1, None, 0, ""),
        (9, 9, 6, "🍮🍮🍮"),
        (None, 9, 1, "fine"),
        (1, 9, 1, "fine"),
    ]
    events = [
        dict(
            event_type="review_create",
            product_id=product_id,
            customer_id=customer_id,
            review=dict(rating=rating, comment=comment),
        )
        for product_id, customer_id, rating, comment in [*requests, requests[0]]
    ]
    lookup_tables = dict(
        product_catalog=[dict(product_id=1)],
        customers_source=[dict(customer_id=1, last_name=" ")],
    )
    for count in 2, 6, 6:
        source = write_source(
            tmp_path / str(count), store_events=events[:count], **lookup_tables
        )
        outcomes_df = store_product_reviews(spark, source, output)
    reject_reasons = ["anonymous", "invalid", "unknown_product", "unknown_customer"]
    assert values(outcomes_df, "event_id", "outcome", "rating", "customer_name") == [
        (1, "inserted", 5, "Customer"),
        *[
            (event_id, reason, None, None)
            for event_id, reason in enumerate(reject_reasons, 2)
        ],
        (6, "inserted", 5, "Customer"),
    ]
    assert (3, "rating,comment") in values(
        Warehouse(spark, output).read("review_rejects"), "event_id", "errors"
    )


def make_event(
    customer_id: int | None, month_day_time: str, kind: str = "search"
) -> dict:
    return dict(
        customer_id=customer_id,
        created_at=utc_timestamp(f"2025-{month_day_time}"),
        event_type=kind,
    )


EVENTS = [
    make_event(1, "01-10"),
    make_event(1, "06-20", "customer_delete"),
    make_event(2, "05-31 23:59:59"),
    make_event(2, "06-01"),
    make_event(2, "07-01", "customer_delete"),
    make_event(None, "03-01", "customer_delete"),
]


def read_stored_customer_ids(warehouse_dir: str) -> set[int | None]:
    tables = [
        pq.ParquetFile(path).read() for path in Path(warehouse_dir).rglob("*.parquet")
    ]
    return {
        row.get("customer_id")
        for arrow_table in tables
        for row in arrow_table.to_pylist()
    }


def test_retention_archives_erases_and_recovers_from_failure(
    spark, tmp_path, output, monkeypatch
):
    lines = [
        dict(order_id=customer_id, customer_id=customer_id) for customer_id in (1, 2)
    ]
    source = write_source(tmp_path / "source", store_events=EVENTS, order_feed=lines)
    warehouse = Warehouse(spark, output)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Release, "append", lambda *args: 1 / 0)
        retention.enforce_data_retention(spark, source, output)

    assert [
        (row[0], row[1], *row[3:])
        for row in values(retention.enforce_data_retention(spark, source, output))
    ] == [
        ("latest_orders", None, 1, 0, 1),
        ("store_events", date(2025, 1, 10), 0, 0, 1),
        ("store_events", date(2025, 3, 1), 0, 1, 0),
        ("store_events", date(2025, 5, 31), 0, 1, 0),
        ("store_events", date(2025, 6, 1), 1, 0, 0),
        ("store_events", date(2025, 6, 20), 0, 0, 1),
        ("store_events", date(2025, 7, 1), 1, 0, 0),
    ]
    assert read_stored_customer_ids(output) == {2, None}
    assert set(
        values(warehouse.read(retention.VERIFICATIONS_TABLE), "remaining_rows")
    ) == {0}
    source_events = read_source_rows(source, "store_events")
    assert_same_rows(
        collect_rows(warehouse.read("archived_store_events").drop("data_month")),
        [source_events[2], source_events[5]],
    )

    audit_rows = values(warehouse.read(retention.AUDIT_LOG_TABLE))
    folders = warehouse.folders("archived_store_events")
    retention.apply_retention(
        spark, output, table("store_events", *EVENTS), utc_timestamp("2025-07-01")
    )
    assert (
        values(warehouse.read(retention.AUDIT_LOG_TABLE)),
        warehouse.folders("archived_store_events"),
    ) == (audit_rows, folders)


def test_retention_reports_erased_rows_remaining_in_another_applications_folders(
    spark, tmp_path, output, monkeypatch, caplog
):
    source = write_source(tmp_path / "source", store_events=EVENTS)
    retention.enforce_data_retention(
        spark, source, output, runs=[utc_timestamp("2025-01-01")]
    )
    monkeypatch.setattr(storage, "_own_folders", set())
    report_df = retention.apply_retention(
        spark, output, table("store_events", *EVENTS), utc_timestamp("2025-07-01")
    )
    assert ("store_events", 2) in values(report_df, "table_name", "remaining_rows")
    assert Warehouse(spark, output).superseded()[0] in caplog.text
