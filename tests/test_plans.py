"""Scalability checks on the physical plans of the DataFrames that jobs write and return."""

from __future__ import annotations

import inspect
import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from tillhouse.cli import jobs
from tillhouse.operators.increments import filter_increment
from tillhouse.plans.admin.jobs import list_customers
from tillhouse.plans.customers.jobs import TOKEN_SECRET_SETTING
from tillhouse.plans.ingest.jobs import append_order_feed, load_raw_feeds
from tillhouse.plans.orders.jobs import invoice_totals, search_orders
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table

FORBIDDEN_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|Coalesce 1\b"
)


def has_no_required_options(job) -> bool:
    return all(
        param.default is not param.empty
        for param in list(inspect.signature(job).parameters.values())[2:]
    )


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    captured_plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, rows):
        captured_plans.append(plan_of(rows))
        original_init(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return captured_plans


def test_jobs_avoid_cross_joins_python_udfs_and_single_partition_coalesce(
    spark, small_source, plans, configure
):
    configure({TOKEN_SECRET_SETTING: "made up for the test"})
    job_runs = [
        partial(job, spark, small_source)
        for job in jobs().values()
        if has_no_required_options(job)
    ]
    plans += map(plan_of, run_concurrently(spark, *job_runs))
    assert len(plans) > 2 * len(job_runs)
    assert [plan for plan in plans if FORBIDDEN_OPERATORS.search(plan)] == []


def test_unused_columns_are_pruned(spark, small_source, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(invoice_totals(spark, small_source))
    )
    assert "total_amount" in read_schema and "product_name" not in read_schema


def test_high_water_mark_filter_is_pushed_down(spark, small_source):
    increment_df = filter_increment(
        read_table(spark, small_source, "order_feed"), "feed_row", after=500
    )
    assert "GreaterThan(feed_row,500)" in plan_of(increment_df)


def test_order_search_filters_are_pushed_down_to_candidate_scan(
    spark, small_source, plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    search_orders(spark, small_source, role="customer", user_id=7, search=None)
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plans[0]))
    for predicate in (
        "EqualTo(customer_id,7)",
        "GreaterThanOrEqual(order_date,",
        "LessThanOrEqual(order_date,",
    ):
        assert predicate in pushed_filters
    assert "".join(plans).count("order_feed.parquet") == 2


def test_deep_pagination_avoids_single_task_top_n(spark, small_source, plans):
    plans.append(plan_of(list_customers(spark, small_source, page=1_000_000)))
    assert not re.search("TakeOrderedAndProject", "".join(plans))


def test_all_months_are_appended_in_a_single_scan(spark, small_source, plans):
    append_order_feed(spark, small_source)
    assert [plan.count("FileScan") for plan in plans] == [1]


def test_upload_selection_does_not_sort_or_shuffle_file_contents(
    spark, small_source, plans
):
    load_raw_feeds(spark, small_source)
    selection_plan, content_plan = plans[:2]
    assert re.search(
        r"Sort .*\n.*Project \[upload_id#\d+L, feed#\d+, path#\d+, isnull\(content",
        selection_plan,
    )
    assert "Sort" not in content_plan and "Exchange hash" not in content_plan
