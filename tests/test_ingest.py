"""Landing, loading and staging files. All file contents, the damaged ones too, are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.helpers import utc_timestamp, create_df, table, values, write_source
from tillhouse.operators import lake as layers
from tillhouse.operators import landing
from tillhouse.plans.ingest import jobs as ingest
from tillhouse.plans.lake import jobs as lake
from tillhouse.plans.loyalty.jobs import partner_loyalty_recommendations
from tillhouse.plans.sales.jobs import category_kpis
from tillhouse.sources import csv_text
from tillhouse.sources.files import read_feed
from tillhouse.sources.schemas import FEEDS, MissingColumnsError
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

ORDER_HEADER = "order_id,order_date,total_amount,currency,updated_at\n"


def make_upload(content, feed="orders", path="a.csv", origin="bucket"):
    return dict(
        content=content,
        feed=feed,
        path=path,
        origin=origin,
        uploaded_at=utc_timestamp("2025-03-01 12:00"),
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a é,"\r\n\\🍮', max_size=5), min_size=1, max_size=4),
        max_size=20,
    ),
    line_end=st.sampled_from(["\n", "\r\n", "\r\n\n"]),
    mark=st.sampled_from(["", "\ufeff"]),
)
def test_csv_round_trip(records, line_end, mark):
    content = io.StringIO(newline="")
    csv.writer(content, lineterminator=line_end).writerows([["one", "t,wo"], *records])
    parsed_df = csv_text.records(
        create_df("file int, content string", [(1, mark + content.getvalue())]), "file"
    ).drop("file")
    assert values(parsed_df) == [
        (row_number, ["one", "t,wo"], record)
        for row_number, record in enumerate(records, 1)
    ]


def test_large_file_is_fully_parsed_across_multiple_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    content = 'text\n"' + 'a""\n' * 200_000 + '"\n' + "b\n" * 200_000
    parsed_df = csv_text.records(
        create_df("file int, content string", [(1, content)]), "file"
    )
    assert values(parsed_df.selectExpr("count(*)", "max(length(fields[0]))")) == [
        (200_001, 600_000)
    ]
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_landing_persists_content_hashes_between_runs(spark, tmp_path, output):
    uploads = [
        make_upload(content)
        for content in ("hello world", None, "hello world", "", "hello world")
    ]
    ingest.land_changed_files(
        spark, write_source(tmp_path / "first", landed_files=uploads[:2]), output
    )
    for _ in range(2):
        log_df = ingest.land_changed_files(
            spark, write_source(tmp_path / "all", landed_files=uploads), output
        )
        assert values(log_df, "upload_id", "action") == list(
            enumerate(["new", "missing", "unchanged", "changed", "changed"], 1)
        )
    assert values(log_df, "upload_id", "content_md5")[0] == (
        1,
        "5eb63bbbe01eeed093cb22bb8f5acdc3",
    )
    assert values(Warehouse(spark, output).read("landing_area"), "upload_id") == [
        1,
        4,
        5,
    ]


def test_raw_load_matches_columns_by_name_and_keeps_data_after_rejected_upload(
    spark, tmp_path, output
):
    valid_upload = make_upload(
        "note,expires_at,awarded_at,badge_type,csr_id\nhi,,2025,gold,7\n", "csr_badges"
    )
    unknown_feed_uploads = [
        make_upload("x\n1\n", "../Odd Feed"),
        make_upload("y\n2\n3\n", "returns"),
    ]
    ingest.load_raw_feeds(
        spark,
        write_source(
            tmp_path / "first", landed_files=[valid_upload, *unknown_feed_uploads]
        ),
        output,
    )
    later_source = write_source(
        tmp_path / "later",
        landed_files=[
            valid_upload,
            make_upload("csr_id,badge_type\n8,tin\n", "csr_badges"),
        ],
    )
    report_df = ingest.load_raw_feeds(spark, later_source, output)
    assert values(report_df, "outcome", "missing_columns") == [
        ("rejected", "awarded_at,expires_at")
    ]
    warehouse = Warehouse(spark, output)
    assert values(
        warehouse.read("raw_csr_badges"), "csr_id", "expires_at", "extra.note"
    ) == [("7", None, "hi")]
    assert values(warehouse.read("raw_returns"), "extra.y") == ["2", "3"]
    assert len(warehouse.tables()) == 4 and all(
        name.isidentifier() for name in warehouse.tables()
    )


def test_fallback_is_used_for_unreadable_but_not_malformed_files(
    spark, tmp_path, output
):
    primary_files = {
        "unreadable": None,
        "damaged": 'customer_id\n"1',
        "bare": "customer_id\n",
    }
    uploads = [
        make_upload(content, "loyalty_affinity", path)
        for path, content in primary_files.items()
    ]
    uploads += [
        make_upload("customer_id\n5\n", "loyalty_affinity", path, "fallback")
        for path in primary_files
    ]
    source = write_source(tmp_path, landed_files=uploads)
    assert values(
        ingest.loyalty_feed_ingest(spark, source, output), "path", "origin", "outcome"
    ) == [
        ("bare", "bucket", "skipped"),
        ("damaged", "bucket", "failed"),
        ("unreadable", "fallback", "loaded"),
    ]
    assert Warehouse(spark, output).tables() == [
        "loyalty_load_report",
        "raw_loyalty_affinity",
    ]
    with pytest.raises(ValueError, match="unknown feed"):
        ingest.loyalty_feed_ingest(spark, source, feeds=["loyalty_points"])


def test_partner_recommendations_handle_mixed_timestamp_formats_and_future_dates(
    spark, tmp_path
):
    purchases_csv = "customer_id,order_id,purchase_date,purchase_amount\n"
    purchases_csv += "1,1,2025-06-01,150\n1,2,2025-06-02T08:00Z,60\n2,3,2024-12-01 00:00:00,900\n3,4,2052-06-01,5\n"
    uploads = [
        make_upload(purchases_csv, "loyalty_purchases"),
        make_upload(
            "customer_id,preferred_channel,frequency_per_month\n1,push,1\n1,sms,2.5\n",
            "loyalty_preferences",
        ),
        make_upload(
            "customer_id,product_id,affinity_score\n1,8,0.5\n1,7,0.5\n1,9,0.9\n",
            "loyalty_affinity",
        ),
    ]
    recommendations_df = partner_loyalty_recommendations(
        spark, write_source(tmp_path, landed_files=uploads)
    )
    assert values(
        recommendations_df,
        "customer_id",
        "segment",
        "discount_tier",
        "reminder_schedule",
        "add_on_ids",
    ) == [
        (1, "growth", "tier_3", "2x per month in the anytime", "9,8,7"),
        (3, "nurture", "welcome", "adaptive reminders", ""),
    ]


def test_service_staging_casts_types_and_defaults_missing_flag_to_false(
    spark, tmp_path, output
):
    uploads = [
        make_upload(
            "distributor_id,is_current,checked_at\nA,TRUE,never\n",
            "distributor_master",
            "a",
        ),
        make_upload(
            "effective_from,distributor_id\n2025-02-30,B\n", "distributor_master", "b"
        ),
    ]
    profile_df = ingest.stage_service_files(
        spark, write_source(tmp_path, landed_files=uploads), output
    )
    assert values(profile_df, "column_name", "null_count", "distinct_count") == [
        ("checked_at", 2, 0),
        ("distributor_id", 0, 2),
        ("effective_from", 2, 0),
        ("is_current", 0, 2),
    ]
    staged_df = Warehouse(spark, output).read("stg_distributor_master")
    assert values(staged_df, "distributor_id", "is_current") == [
        ("A", True),
        ("B", False),
    ]


@pytest.mark.parametrize("feed", FEEDS)
def test_uploads_and_feed_files_are_cast_consistently(spark, tmp_path, feed):
    samples = {
        "timestamp": "2025-01-02 03:04:05",
        "date": "2025-01-02",
        "boolean": "True",
    }
    columns = list(reversed(FEEDS[feed].schema))
    lines = [column.name for column in columns], [
        samples.get(column.dataType.typeName(), "7.0") for column in columns
    ]
    content = "\r\n".join(map(",".join, lines))
    (tmp_path / "feed.csv").write_text(content, newline="")
    staged_df = landing.staged_records(
        table("landed_files", make_upload(content, feed)), feed
    ).drop(*landing.PROVENANCE_COLUMNS)
    (record,) = values(staged_df)
    # Only these ID columns differ: feed files may contain alphanumeric codes, so they are kept as strings.
    string_id_columns = {
        "delivery_status": ["stockist_id"],
        "stockist_inventory": ["stockist_id", "sku_id"],
    }.get(feed, [])
    expected = tuple(
        "7.0" if name in string_id_columns else value
        for name, value in zip(staged_df.columns, record)
    )
    assert None not in record and values(
        read_feed(spark, str(tmp_path / "feed.csv"), feed)
    ) == [expected]


@pytest.mark.parametrize(
    ("feed", "content", "record"),
    [
        (
            "support_cases",
            "case_id,customer_id,resolved_at\n007,C-1,2024-06-01T12:30+02:00",
            ["007", "C-1", "10:30"],
        ),
        (
            "logistics_delivery_status",
            "shipment_id,status,shipped_at\n8,late,2024-06-01",
            [8, "late", "00:00"],
        ),
        (
            "logistics_distributor_master",
            "distributor_id,onboarded_at\n2,2024-06-01 09:00:01.5",
            [2, "09:00:01.5"],
        ),
        (
            "logistics_stockist_inventory",
            "inventory_days_on_hand,updated_at\n12,2024-06-01",
            [12, "00:00"],
        ),
    ],
)
def test_feeds_parse_dates_and_iso_timestamps(spark, tmp_path, feed, content, record):
    (tmp_path / "feed.csv").write_text(content)
    columns = content.splitlines()[0].split(",")
    expected = [(*record[:-1], utc_timestamp(f"2024-06-01 {record[-1]}"))]
    assert (
        values(
            landing.staged_records(
                table("landed_files", make_upload(content, feed)), feed
            ),
            *columns,
        )
        == expected
    )
    assert (
        values(read_feed(spark, str(tmp_path / "feed.csv"), feed), *columns) == expected
    )


def test_feed_files_accept_string_ids_and_date_only_timestamps_unlike_uploads(
    spark, tmp_path
):
    content = "stockist_id,sku_id,order_date\nST-01,007,2025-05-01"
    (tmp_path / "feed.csv").write_text(content)
    path = str(tmp_path / "feed.csv")
    assert values(
        read_feed(spark, path, "stockist_inventory"), "stockist_id", "sku_id"
    ) == [("ST-01", "007")]
    assert values(read_feed(spark, path, "orders"), "order_date") == [
        utc_timestamp("2025-05-01")
    ]
    assert values(
        landing.staged_records(table("landed_files", make_upload(content)), "orders"),
        "order_date",
    ) == [None]


def test_medallion_refresh_replays_from_bronze_after_failure(
    spark, tmp_path, output, monkeypatch
):
    first_upload = make_upload(
        ORDER_HEADER + "1,2025-02-01 10:00:00,10,eur,2025-02-02 00:00:00\n2,NA,5,EUR,\n"
    )
    late_stale_upload = make_upload(
        ORDER_HEADER + "1,2025-02-01 10:00:00,99,EUR,\n3,2025-02-01 11:00:00,7,EUR,\n"
    )
    lake.medallion_refresh(
        spark, write_source(tmp_path / "first", landed_files=[first_upload]), output
    )
    source = write_source(
        tmp_path / "all",
        landed_files=[first_upload, late_stale_upload, make_upload('order_id\n"cut')],
    )
    warehouse = Warehouse(spark, output)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(layers, "gold_revenue", lambda silver_df: 1 / 0)
        lake.medallion_refresh(spark, source, output)
    assert values(lake.SILVER_TABLE.read(warehouse), "order_id") == [1]

    for _ in range(2):
        assert values(
            lake.medallion_refresh(spark, source, output), "orders", "revenue"
        ) == [(2, 17)]
        expected_counts = {
            lake.BRONZE_TABLE: 4,
            "silver_rejects": 1,
            lake.SILVER_TABLE.name: 2,
            lake.GOLD_TABLE: 1,
        }
        assert dict(values(warehouse.read("layer_row_counts"))) == expected_counts
    assert values(warehouse.read("silver_rejects"), "reasons") == ["null_order_date"]
    assert values(warehouse.read("bronze_damaged_files"), "content") == [
        'order_id\n"cut'
    ]
    assert (
        Path(warehouse.folders(lake.BRONZE_TABLE)[0]) / "landing_date=2025-03-01"
    ).is_dir()


def test_bronze_captures_out_of_order_uploads(spark, tmp_path, output):
    uploads = [
        make_upload(f"order_id\n{upload_id}\n") | dict(upload_id=upload_id)
        for upload_id in (1, 3, 2)
    ]
    lake.bronze_capture(
        spark, write_source(tmp_path / "first", landed_files=uploads[:2]), output
    )
    bronze_df = lake.bronze_capture(
        spark, write_source(tmp_path / "all", landed_files=uploads), output
    )
    assert values(bronze_df, "order_id") == ["1", "2", "3"]


def test_incremental_upsert_rerun_writes_nothing(spark, small_source, output):
    first_result = values(lake.incremental_order_upsert(spark, small_source, output))
    folders = Warehouse(spark, output).folders(lake.CURRENT_LINES_TABLE.name)
    assert (
        values(lake.incremental_order_upsert(spark, small_source, output))
        == first_result
    )
    assert Warehouse(spark, output).folders(lake.CURRENT_LINES_TABLE.name) == folders


def test_append_order_feed_adds_only_new_rows(spark, tmp_path, output):
    lines = [
        dict(order_id=1, updated_at=utc_timestamp("2025-01-31 23:59:59")),
        dict(order_id=2),
        dict(order_id=3),
    ]
    for count in 2, 2, 3:
        totals_df = ingest.append_order_feed(
            spark, write_source(tmp_path / str(count), order_feed=lines[:count]), output
        )
        assert values(totals_df, "line_count") == [count]


def test_read_feed_matches_columns_by_name_and_uses_fallback_path(spark, tmp_path):
    fallback_path = tmp_path / "customers.csv"
    missing_path = str(tmp_path / "absent.csv")
    fallback_path.write_text(
        '\ufeffphone,address,customer_id,other\n+0049,"1 ""Elm""\nTown",12.0,x\n',
        encoding="utf-8",
    )
    customers_df = read_feed(
        spark, missing_path, "customers", fallback=str(fallback_path)
    )
    assert values(customers_df, "customer_id", "phone", "address", "email") == [
        (12, "+0049", '1 "Elm"\nTown', None)
    ]
    with pytest.raises(AnalysisException):
        read_feed(spark, missing_path, "customers", fallback=missing_path)
    with pytest.raises(
        MissingColumnsError, match="awarded_at, badge_type, csr_id, expires_at"
    ):
        read_feed(spark, str(fallback_path), "csr_badges")


def test_csv_import_preserves_row_order_for_marts(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    lines = [
        f"{'First' if order_id == 1 else 'Later'},7,{order_id},2.50\n"
        for order_id in range(1, 601)
    ]
    (tmp_path / "order_feed.csv").write_text(
        "category,product_id,order_id,total_amount\n" + "".join(lines)
    )
    source = str(tmp_path / "source")
    counts = dict(
        values(
            ingest.import_csv_tables(
                spark, source, csv_dir=str(tmp_path), multiline=False
            )
        )
    )
    assert (counts["order_feed"], counts["delivery_feed"]) == (600, 0)
    assert (
        read_table(spark, source, "order_feed").filter("feed_row = order_id").count()
        == 600
    )
    kpis_df = category_kpis(spark, source)
    assert values(kpis_df, "category", "total_revenue", "sla_adherence_rate") == [
        ("First", Decimal(1500), None)
    ]


def test_collect_uploads_ingests_each_file_version_once(spark, tmp_path):
    drop_dir = tmp_path / "drop zone"
    source = str(tmp_path / "source")
    (drop_dir / "shop 1").mkdir(parents=True)

    def write_file(name, content, mtime):
        (drop_dir / name).write_bytes(content)
        os.utime(drop_dir / name, (mtime, mtime))

    write_file("shop 1/orders-1.csv", b"order_id\n1\n", 2000)
    write_file("csr_badges.csv", b"\xff\xfe", 1000)
    assert ingest.collect_uploads(spark, source, drop_dir=str(drop_dir)).count() == 2
    assert ingest.collect_uploads(spark, source, drop_dir=str(drop_dir)).isEmpty()
    write_file("shop 1/orders-1.csv", b"order_id\n2\n", 3000)
    ingest.collect_uploads(spark, source, drop_dir=str(drop_dir))
    assert values(
        read_table(spark, source, "landed_files"),
        "upload_id",
        "path",
        "feed",
        "content",
    ) == [
        (1, "csr_badges.csv", "csr_badges", None),
        (2, "shop 1/orders-1.csv", "orders", "order_id\n1\n"),
        (3, "shop 1/orders-1.csv", "orders", "order_id\n2\n"),
    ]
