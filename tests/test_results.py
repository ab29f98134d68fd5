"""Compare each job that has an exact result with its reference SQL or row-by-row reference model."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows, collect_rows, run_sql, read_source_rows
from tests.models import files, shop
from tillhouse.cli import jobs
from tillhouse.plans.statements import has_statement, load_statement

JOBS = jobs()
REFERENCE_MODELS = {
    "land_changed_files": files.land_changed_files,
    "load_raw_feeds": files.load_raw_feeds,
    "loyalty_feed_ingest": files.loyalty_feed_ingest,
    "stage_order_files": files.stage_order_files,
    "stage_customer_files": files.stage_customer_files,
    "stage_service_files": files.stage_service_files,
    "bronze_capture": files.bronze_capture,
    "medallion_refresh": files.medallion_refresh,
    "convert_order_currency": files.convert_order_currency,
    "validate_store_records": shop.validate_store_records,
    "register_customers": shop.register_customers,
    "patch_customers": shop.patch_customers,
    "customer_history_scd2": shop.customer_history_scd2,
    "merge_product_changes": shop.merge_product_changes,
    "delete_with_cascade": shop.delete_with_cascade,
    "replay_cart_events": shop.replay_cart_events,
    "stream_cart_state": shop.replay_cart_events,
    "cart_snapshots": shop.cart_snapshots,
    "checkout_totals": shop.checkout_totals,
    "reminder_outbox": shop.reminder_outbox,
}


def run_reference_sql(source: str, name: str) -> list[dict]:
    return run_sql(source, load_statement(name)).to_pylist()


@pytest.fixture(scope="module")
def running(request, spark, source) -> Iterator[dict[str, Future]]:
    """Run the selected tests' jobs concurrently, since one job leaves most cores idle on small tables."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "running" in item.fixturenames
    ]

    def run_job(name: str):
        return JOBS[name](spark, source).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if has_statement(name) and name != "warehouse_refresh"],
)
def test_job_matches_reference_sql(running, source, name):
    actual = running[name].result()
    expected = run_sql(source, load_statement(name))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", REFERENCE_MODELS)
def test_job_matches_reference_model(running, source, name):
    assert_same_rows(running[name].result().to_pylist(), REFERENCE_MODELS[name](source))


def test_order_documents(spark, source):
    image_urls = {
        row["product_id"]: row["image_url"]
        for row in read_source_rows(source, "product_catalog")
    }
    items_by_order = defaultdict(list)
    for line in sorted(
        run_reference_sql(source, "newest_item_rows"),
        key=lambda line: line["product_id"],
    ):
        items_by_order[line["order_id"]].append(
            dict(
                productId=line["product_id"],
                productName=line["product_name"],
                category=line["category"],
                price=line["price"],
                quantity=1 if line["quantity"] is None else line["quantity"],
                imageUrl=image_urls.get(line["product_id"]),
            )
        )
    documents = collect_rows(JOBS["order_documents"](spark, source))
    for document in documents:
        assert (
            json.loads(document.pop("items_json"), parse_float=Decimal)
            == items_by_order[document["order_id"]]
        )
    assert_same_rows(documents, run_reference_sql(source, "orders_with_item_lists"))


def test_top_add_ons(spark, source):
    add_ons_by_customer = defaultdict(list)
    for row in sorted(
        read_source_rows(source, "loyalty_affinity"), key=lambda row: row["feed_row"]
    ):
        if row["affinity_score"] is not None and math.isnan(row["affinity_score"]):
            row["affinity_score"] = None
        del row["feed_row"]
        add_ons_by_customer[row.pop("customer_id")].append(row)
    actual = collect_rows(JOBS["top_add_ons"](spark, source))
    for row in actual:
        ranked = sorted(
            add_ons_by_customer[row["customer_id"]],
            key=lambda add_on: (
                math.inf
                if add_on["affinity_score"] is None
                else -add_on["affinity_score"]
            ),
        )
        assert json.loads(row.pop("recommended_add_ons")) == ranked[:3]
    assert_same_rows(actual, run_reference_sql(source, "primary_add_ons"))


def test_trust_transparency_summary(spark, source):
    scores = run_reference_sql(source, "customer_trust_scores")
    assert collect_rows(JOBS["trust_transparency_refresh"](spark, source)) == [
        dict(
            trust_records=len(scores),
            logistics_records=len(run_reference_sql(source, "logistics_snapshot")),
            latest_trust_date=max((row["score_date"] for row in scores), default=None),
        )
    ]
