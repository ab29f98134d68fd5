"""Tests for the scheduled jobs: published outputs and failure handling."""

from __future__ import annotations

import csv
import io
import json
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.helpers import (
    assert_same_rows,
    utc_timestamp,
    collect_rows,
    run_sql,
    read_part_files,
    values,
    write_source,
)
from tillhouse.cli import main
from tillhouse.operators import trust
from tillhouse.operators.quality import QualityGateError
from tillhouse.plans.admin.jobs import export_admin_grids
from tillhouse.plans.loyalty.jobs import loyalty_recommendations
from tillhouse.plans.orders.jobs import export_orders_csv
from tillhouse.plans.refresh.jobs import (
    FEEDS,
    trust_transparency_refresh,
    warehouse_refresh,
)
from tillhouse.plans.sales.jobs import category_kpis
from tillhouse.plans.statements import has_statement, load_statement
from tillhouse.plans.stock.jobs import stock_alerts
from tillhouse.plans.trust.jobs import export_trust_report
from tillhouse.sources.schemas import MissingColumnsError
from tillhouse.sources.warehouse import Warehouse


def copy_source(source: str, target_dir: Path, *table_names: str) -> str:
    target_dir.mkdir()
    for name in table_names:
        (target_dir / f"{name}.parquet").write_bytes(
            Path(source, f"{name}.parquet").read_bytes()
        )
    return str(target_dir)


def test_refresh_builds_all_tables_from_valid_order_lines(
    spark, data_dir, tmp_path, output
):
    source = f"{data_dir}/sf0.01"
    warehouse = Warehouse(spark, output)
    report = collect_rows(warehouse_refresh(spark, source, output))
    assert_same_rows(
        report, run_sql(source, load_statement("warehouse_refresh")).to_pylist()
    )

    cleaned_source = copy_source(source, tmp_path / "cleaned", *FEEDS)
    pq.write_table(
        warehouse.read("order_lines").toArrow(), f"{cleaned_source}/order_feed.parquet"
    )
    marts = [row["table_name"] for row in report if has_statement(row["table_name"])]
    assert len(marts) == 13
    for name in marts:
        expected = run_sql(cleaned_source, load_statement(name))
        assert_same_rows(
            collect_rows(warehouse.read(name).select(*expected.column_names)),
            expected.to_pylist(),
        )
    assert {"duplicate_order_product", "negative_total_amount"} <= {
        *values(warehouse.read("order_rejects"), "reasons")
    }
    assert all(values(warehouse.read("uniqueness_report"), "passed"))
    assert ("split_products", 1) in values(
        warehouse.read("not_null_report"), "table_name", "null_count"
    )


def test_failed_refresh_leaves_tables_unchanged(
    spark, small_source, tmp_path, output, monkeypatch
):
    report = values(warehouse_refresh(spark, small_source, output))
    warehouse = Warehouse(spark, output)
    published_folders = {name: warehouse.folders(name) for name in warehouse.tables()}

    with pytest.raises(QualityGateError, match="empty_table"):
        warehouse_refresh(
            spark,
            write_source(tmp_path / "faulty", order_feed=[dict(order_id=1)]),
            output,
        )
    missing_column_source = copy_source(small_source, tmp_path / "narrow", *FEEDS)
    badges_path = f"{missing_column_source}/csr_badges.parquet"
    pq.write_table(pq.read_table(badges_path).drop_columns("awarded_at"), badges_path)
    with pytest.raises(
        MissingColumnsError, match="csr_badges lacks the columns awarded_at"
    ):
        warehouse_refresh(spark, missing_column_source, output)
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(trust, "daily_scores", lambda *args: 1 / 0)
        warehouse_refresh(spark, small_source, output)

    assert {
        name: warehouse.folders(name) for name in warehouse.tables()
    } == published_folders
    assert values(warehouse_refresh(spark, small_source, output)) == report


def test_transparency_tables_refresh_independently(
    spark, small_source, tmp_path, output
):
    partial_source = copy_source(
        small_source,
        tmp_path / "partial",
        "delivery_feed",
        "support_interactions",
        "csr_badges",
    )
    with pytest.raises(AnalysisException):
        trust_transparency_refresh(spark, partial_source, output)
    assert Warehouse(spark, output).tables() == []

    trust_summary_df = trust_transparency_refresh(
        spark, partial_source, output, tables=["customer_trust_scores"]
    )
    assert values(trust_summary_df, "logistics_records") == [0]
    full_summary_df = trust_transparency_refresh(
        spark, small_source, output, tables=["logistics_snapshot"]
    )
    ((record_count, _, latest_date),) = values(full_summary_df)
    assert values(trust_transparency_refresh(spark, small_source, output)) == values(
        full_summary_df
    )
    exported_lines = read_part_files(
        *Warehouse(spark, output).folders("customer_trust_scores_export")
    ).splitlines()
    assert (
        len(exported_lines),
        max(json.loads(line)["score_date"] for line in exported_lines),
    ) == (record_count, latest_date.isoformat())


@pytest.mark.parametrize("job", [category_kpis, loyalty_recommendations])
def test_empty_result_does_not_overwrite_existing_mart(
    spark, small_source, tmp_path, output, job
):
    row_count = job(spark, small_source, output).count()
    warehouse = Warehouse(spark, output)
    assert job(spark, write_source(tmp_path / "empty"), output).isEmpty()
    assert (
        {warehouse.read(name).count() for name in warehouse.tables()}
        == {row_count}
        != {0}
    )


def test_delivery_kpis_are_null_without_delivery_table(spark, small_source, tmp_path):
    kpis_df = category_kpis(
        spark, copy_source(small_source, tmp_path / "orders only", "order_feed")
    )
    assert set(values(kpis_df, "sla_adherence_rate", "delay_penalty_amount")) == {
        (None, None)
    }


def test_resolved_stock_alerts_are_removed(spark, tmp_path, output):
    def make_inventory_rows(quantity):
        return [
            dict(
                area_id=area,
                warehouse_quantity=quantity,
                snapshot_ts=utc_timestamp("2025-07-01"),
            )
            for area in "ba"
        ]

    warehouse = Warehouse(spark, output)
    stock_alerts(
        spark,
        write_source(tmp_path / "bad", stockist_inventory=make_inventory_rows("-1")),
        output,
        schema="operations",
    )
    assert values(warehouse.read("critical_stock_digest"), "area_ids") == ["a, b"]
    assert values(spark.table("operations.stock_alerts"), "area_id") == ["a", "b"]
    stock_alerts(
        spark,
        write_source(tmp_path / "good", stockist_inventory=make_inventory_rows("1")),
        output,
        schema="operations",
    )
    assert (
        spark.table("operations.stock_alerts").isEmpty()
        and warehouse.read("critical_stock_digest").isEmpty()
    )


def test_refresh_clears_resolved_alerts_and_digest_in_catalog(spark, tmp_path, output):
    stock_alerts(
        spark,
        write_source(tmp_path / "bad", stockist_inventory=[dict(area_id="a")]),
        output,
    )
    assert values(spark.table("analytics.critical_stock_digest"), "area_ids") == ["a"]
    order_line = dict(
        order_id=1,
        customer_id=1,
        order_date=utc_timestamp("2025-05-01"),
        total_amount=Decimal(1),
    )
    warehouse_refresh(
        spark,
        write_source(tmp_path / "good", order_feed=[order_line, order_line]),
        output,
    )
    table_names = [
        "stock_alerts",
        "critical_stock_digest",
        "fact_order_items",
        "order_rejects",
    ]
    assert [spark.table(f"analytics.{name}").count() for name in table_names] == [
        0,
        0,
        1,
        1,
    ]


def test_schema_is_created_without_output_dir(spark, small_source):
    alerts_df = stock_alerts(spark, small_source, schema="brand_new")
    assert values(spark.table("brand_new.stock_alerts")) == values(alerts_df) != []


def test_grid_export_applies_filters_and_sort_order(spark, tmp_path, output):
    names = ['Lamp, "tall"', "Rug", "lamp\nshade", "Old lamp"]
    products = [
        dict(
            product_id=i,
            name=name,
            price=Decimal(i),
            created_at=utc_timestamp(f"2025-05-0{i}"),
        )
        for i, name in enumerate(names, 1)
    ]
    source = write_source(tmp_path, product_catalog=products)
    export = partial(export_admin_grids, spark, source, output, grid="products")
    sorted_df = export(filters={"max_price": 3}, search="lamp", sort="name")
    assert values(sorted_df, "position", "label") == [(1, names[0]), (2, names[2])]
    records = csv.reader(
        io.StringIO(read_part_files(*Warehouse(spark, output).folders("products_grid")))
    )
    assert [record[:2] for record in records] == [
        ["ID", "Name"],
        ["1", names[0]],
        ["3", names[2]],
    ]
    assert values(export(sort="unknown"), "position", "record_id") == [
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 1),
    ]
    assert export(grid="customers").columns == sorted_df.columns
    with pytest.raises(ValueError, match="must be one of"):
        export(grid="payments")


def test_exports_use_admin_labels_as_headers(spark, small_source, output):
    export_orders_csv(spark, small_source, output)
    warehouse = Warehouse(spark, output)
    assert {
        name: read_part_files(*warehouse.folders(name)).splitlines()[0]
        for name in warehouse.tables()
    } == {
        "orders_export": "Order ID,Customer,Total,Payment Status,Transaction Status,Order Date",
        "products_export": "ID,Name,Category,Price,Created At,Updated At",
        "customers_export": "ID,Email,First Name,Last Name,Role,Signup Date,Updated At",
    }


def test_trust_report_defaults_to_30_days_descending_when_days_is_zero(
    spark, small_source, output
):
    export_trust_report(spark, small_source, output, days=0)
    header, *records = csv.reader(
        io.StringIO(read_part_files(*Warehouse(spark, output).folders("trust_report")))
    )
    days = [record[0] for record in records]
    assert (len(header), len(days), days) == (23, 30, sorted(days, reverse=True))


def test_cli_parses_typed_options(spark, tmp_path, capsys):
    coupon_event = dict(
        event_type="coupon_check",
        created_at=utc_timestamp("2025-05-01"),
        coupon=dict(code="x", subtotal=Decimal(9)),
    )
    source = write_source(tmp_path / "source", store_events=[coupon_event])
    coupons_json = json.dumps(
        [dict(code="X", percent=5, min_subtotal=9.5, starts_at="2025-01-01")]
    )
    main(
        [
            "validate_coupons",
            source,
            "--coupons",
            coupons_json,
            "--save",
            str(tmp_path / "saved"),
            "--save-as",
            "json",
        ]
    )
    assert json.loads(read_part_files(tmp_path / "saved"))["outcome"] == "below_minimum"
    main(["search_orders", source, "--start", "", "--end", "now", "--size", "5"])
    assert "total_orders" in capsys.readouterr().out
    with pytest.raises(QualityGateError):
        main(["order_quality_gate", source, "--stop-on-failure", "true"])
