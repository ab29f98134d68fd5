"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replayed batches."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import utc_timestamp, create_df, table, values, write_source
from tillhouse.operators.increments import iter_batches_after, build_id_range_filters
from tillhouse.sources.schemas import get_table_schema
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import jobs, sinks
from tillhouse.streaming.batches import Sink
from tillhouse.streaming.jobs import StreamOptions

STREAMING_JOBS = [
    jobs.stream_ingest_events,
    jobs.stream_category_kpis,
    jobs.stream_cart_state,
    jobs.stream_stock_alerts,
    jobs.stream_visit_sessions,
]


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, small_source, output, monkeypatch, stream
):
    expected = values(stream(spark, small_source, pace=StreamOptions(batches=1)))
    original_apply_once = Sink.apply_once
    failure_points = ["before", "after"]

    def fail_on_second_batch(sink, batch_df, batch_id, warehouse):
        failure_point = (
            failure_points.pop(0) if batch_id == 1 and failure_points else None
        )
        if failure_point != "before":
            original_apply_once(sink, batch_df, batch_id, warehouse)
        if failure_point:
            raise OSError("stopped by the test")

    monkeypatch.setattr(Sink, "apply_once", fail_on_second_batch)
    while failure_points:
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            stream(spark, small_source, output)
    assert (
        values(stream(spark, small_source, output, pace=StreamOptions(batches=2)))
        == expected
    )
    assert values(stream(spark, small_source, output)) == expected
    assert not list(Path(output, "_streams").rglob("*.parquet"))


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, output):
    with Warehouse(spark, output).release() as release:
        release.mark(sinks.EVENTS_TABLE, 5)
    with pytest.raises(RuntimeError, match="its checkpoint is at 0"):
        sinks.build_event_log_sink().apply_once(
            table("store_events"), 0, Warehouse(spark, output)
        )


def test_late_event_merges_two_sessions(spark, tmp_path, output):
    events = [
        dict(customer_id=1, created_at=utc_timestamp(f"2025-05-{day_time}"))
        for day_time in ("01 23:30", "02 00:30", "02 00:00")
    ]
    separate_df = jobs.stream_visit_sessions(
        spark, write_source(tmp_path / "two", store_events=events[:2]), output
    )
    assert values(separate_df, "event_count") == [1, 1]
    merged_df = jobs.stream_visit_sessions(
        spark, write_source(tmp_path / "all", store_events=events), output
    )
    assert values(merged_df) == [
        (
            1,
            utc_timestamp("2025-05-01 23:30"),
            utc_timestamp("2025-05-02 00:30"),
            3,
            0,
            False,
        )
    ]


def test_session_extends_into_next_week_without_rewriting_older_weeks(
    spark, tmp_path, output
):
    timestamps = "2025-01-01 12:00", "2025-04-30 23:50", "2025-05-01 00:20"
    events = [dict(customer_id=1, created_at=utc_timestamp(ts)) for ts in timestamps]
    warehouse = Warehouse(spark, output)
    jobs.stream_visit_sessions(
        spark, write_source(tmp_path / "two", store_events=events[:2]), output
    )
    january_folder, _ = warehouse.folders(sinks.SESSIONS_TABLE)
    sessions_df = jobs.stream_visit_sessions(
        spark, write_source(tmp_path / "all", store_events=events), output
    )
    assert values(sessions_df, "event_count") == [
        1,
        2,
    ] and january_folder in warehouse.folders(sinks.SESSIONS_TABLE)


def test_late_event_merges_into_session_ending_weeks_later(spark, tmp_path, output):
    start = utc_timestamp("2025-01-01")
    events = [
        dict(customer_id=1, created_at=start + timedelta(minutes=30 * step))
        for step in [*range(1500), -1]
    ]
    jobs.stream_visit_sessions(
        spark, write_source(tmp_path / "most", store_events=events[:-1]), output
    )
    sessions_df = jobs.stream_visit_sessions(
        spark, write_source(tmp_path / "all", store_events=events), output
    )
    assert values(sessions_df, "session_start", "event_count") == [
        (utc_timestamp("2024-12-31 23:30"), 1501)
    ]


@pytest.mark.parametrize(
    ("stream", "name"),
    [
        (jobs.stream_visit_sessions, sinks.SESSIONS_TABLE),
        (jobs.stream_cart_state, sinks.BASKETS_TABLE.name),
    ],
)
def test_late_event_rewrites_one_folder_and_leaves_no_staging_files(
    spark, tmp_path, output, stream, name
):
    events = [
        dict(
            event_type="cart_add",
            customer_id=1000 * month,
            product_id=1,
            created_at=utc_timestamp(f"2025-0{month}-01"),
        )
        for month in (1, 2, 3, 4, 5, 1)
    ]
    folders = []
    for event_count in 5, 6:
        source = write_source(
            tmp_path / str(event_count),
            store_events=events[:event_count],
            product_catalog=[dict(product_id=1)],
        )
        assert stream(spark, source, output, pace=StreamOptions(batches=1)).count() == 5
        folders.append(set(Warehouse(spark, output).folders(name)))
    assert (len(folders[0]), len(folders[1]), len(folders[0] & folders[1])) == (5, 5, 4)
    assert not list(Path(output, "_streams").rglob("*.parquet"))


def test_directory_source_is_streamed_in_place_with_bounded_batch_size(
    spark, tmp_path, output
):
    for event_ids in range(2), range(2, 3):
        for event_id in event_ids:
            event_df = table(
                "store_events", dict(event_id=event_id, event_type="search")
            )
            event_df.coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/store_events.parquet"
            )
        event_log_df = jobs.stream_ingest_events(
            spark, str(tmp_path), output, pace=StreamOptions(batch_bytes=1)
        )
    assert (
        values(event_log_df, "event_id") == [0, 1, 2]
        and Warehouse(spark, output).mark(sinks.EVENTS_TABLE) == 2
    )
    assert not Path(output, "_streams", sinks.EVENTS_TABLE, "inbox").exists()


def test_batch_size_is_bounded_for_large_tables(spark):
    log_df = spark.range(12_000).selectExpr("id * id AS id")
    batch_sizes = [
        batch_df.count()
        for _, batch_df in iter_batches_after(log_df, "id", 0, 3, most_rows=1000)
    ]
    assert sum(batch_sizes) == 11_999 and max(batch_sizes) < 1400


def test_outlier_id_does_not_cause_full_table_scan(spark, tmp_path):
    spark.range(100_000).write.parquet(f"{tmp_path}/history")
    ids = [-5, 7, *range(99_000, 99_500, 3), None]
    history_df = spark.read.parquet(f"{tmp_path}/history").filter(
        build_id_range_filters(create_df("id long", zip(ids)), "id")["id"]
    )
    matched_ids = values(history_df, "id")
    assert set(ids[1:-1]) <= set(matched_ids) and len(matched_ids) <= 501
    assert (
        "PushedFilters: [Or("
        in history_df._jdf.queryExecution().executedPlan().toString()
    )


def test_payment_in_later_batch_doubles_revenue_of_earlier_lines(
    spark, tmp_path, output
):
    base_line = dict(
        order_id=1,
        customer_id=1,
        order_date=utc_timestamp("2025-05-01"),
        total_amount=Decimal(10),
    )
    order_lines = [
        base_line | dict(product_id=i, category=category, payment_id=i)
        for i, category in enumerate("AB")
    ]
    source = write_source(
        tmp_path, order_feed=[*order_lines, order_lines[0] | dict(payment_id=9)]
    )
    kpis_df = jobs.stream_category_kpis(spark, source, output)
    assert values(kpis_df, "category", "orders", "total_revenue") == [
        ("A", 1, 20),
        ("B", 1, 20),
    ]
    quarantine_df = Warehouse(spark, output).read("live_order_quarantine")
    assert values(quarantine_df, "feed_row", "reasons") == [
        (3, "duplicate_order_product")
    ]


def test_each_batch_publishes_changed_basket_lines(spark, tmp_path, output):
    event_types = ["cart_add", "cart_to_wishlist", "wishlist_remove"]
    events = [
        dict(
            event_type=event_type,
            customer_id=1,
            product_id=1,
            created_at=utc_timestamp("2025-05-01"),
        )
        for event_type in event_types
    ]
    source = write_source(
        tmp_path, store_events=events, product_catalog=[dict(product_id=1)]
    )
    assert jobs.stream_cart_state(spark, source, output).isEmpty()
    assert values(
        Warehouse(spark, output).read("basket_changes"), "batch_id", "change", "place"
    ) == [
        (0, "added", "cart"),
        (1, "changed", "wishlist"),
        (2, "removed", None),
    ]


def test_sink_processes_new_files_from_live_source(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    warehouse = Warehouse(spark, output)
    input_dir.mkdir()
    stream_df = spark.readStream.schema(get_table_schema("stockist_inventory")).parquet(
        str(input_dir)
    )
    query = (
        sinks.stock_alerts(lambda: utc_timestamp("2025-07-01"))
        .writer(stream_df, warehouse)
        .start()
    )
    try:
        for quantity, expected_alerts in ("-5", ["negative_stock"]), ("6", []):
            inventory_row = dict(
                area_id="north",
                warehouse_quantity=quantity,
                snapshot_ts=utc_timestamp("2025-07-01"),
            )
            table("stockist_inventory", inventory_row).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            assert (
                values(warehouse.read(sinks.ALERTS_TABLE), "alert_reason")
                == expected_alerts
            )
    finally:
        query.stop()
