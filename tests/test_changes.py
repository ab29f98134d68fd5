"""Tests for keyed inserts, updates and deletes: stored rows, rejection reasons and idempotency.

All people and addresses are synthetic.
"""

from __future__ import annotations

import json
from decimal import Decimal

from tests.helpers import utc_timestamp, table, values, write_source
from tillhouse.operators import catalogue, customers
from tillhouse.plans.customers.jobs import delete_with_cascade
from tillhouse.plans.orders.jobs import apply_order_updates, ingest_order_documents
from tillhouse.plans.reminders import jobs as reminders
from tillhouse.sources.warehouse import Warehouse

NOON = utc_timestamp("2025-05-01 12:00")


def make_event(kind, payload=None, **columns):
    return (
        dict(event_type=kind, payload=payload and json.dumps(payload), created_at=NOON)
        | columns
    )


def test_registration_rejected_for_duplicate_email_still_reserves_its_id():
    def make_registration(customer_id, email):
        return make_event(
            "customer_create",
            dict(email=email, first_name="Al", last_name="Bo"),
            customer_id=customer_id,
        )

    existing_df = table(
        "customers_source", dict(customer_id=1, email="Taken@shop.example")
    )
    requests = [
        (2, "taken@shop.example"),
        (2, "free@shop.example"),
        (3, "free@shop.example"),
        (4, "no address"),
    ]
    events_df = table(
        "store_events", *[make_registration(*request) for request in requests]
    )
    validated_df = customers.validate_registrations(existing_df, events_df)
    expected_outcomes = ["duplicate_email", "duplicate_id", "inserted", "invalid"]
    assert values(validated_df, "event_id", "outcome") == list(
        enumerate(expected_outcomes, 1)
    )
    updated_df, rejected_df = customers.register(existing_df, validated_df)
    assert (values(updated_df, "customer_id"), values(rejected_df, "event_id")) == (
        [1, 3],
        [1, 2, 4],
    )
    assert values(
        customers.register(
            updated_df, customers.validate_registrations(updated_df, events_df)
        ).table
    ) == values(updated_df)


def test_patch_distinguishes_missing_field_from_explicit_null():
    existing_df = table(
        "customers_source",
        dict(customer_id=1, email="a@shop.example", phone="1", address="Elm", role="x"),
    )
    update_event = make_event(
        "customer_update",
        dict(email=None, phone="", gender=None, region="North"),
        customer_id=1,
    )
    events_df = table(
        "store_events", update_event, update_event, update_event | dict(customer_id=2)
    )
    patched_df, rejected_df = customers.patch_customers(existing_df, events_df)
    columns = "email", "phone", "address", "gender", "role", "region", "patch_count"
    assert values(patched_df, *columns) == [(None, None, "Elm", "other", "x", None, 2)]
    assert values(rejected_df, "event_id", "reasons") == [(3, "unknown_customer")]
    assert values(
        customers.build_contact_history(existing_df, events_df),
        "version_number",
        "valid_to",
    ) == [
        (1, "2025-05-01 11:59:59"),
        (2, "9999-12-31 23:59:59"),
    ]


def test_product_update_requires_existing_product():
    new_product = dict(name=" Lamp ", category="Home", price=12345678.125)
    changes = [
        ("update", dict(image_url="early")),
        ("create", new_product),
        ("create", new_product),
        ("update", dict(name="Torch", price=None)),
        ("update", dict(category="Light")),
    ]
    events_df = table(
        "store_events",
        *[
            make_event(f"product_{operation}", payload, product_id=1)
            for operation, payload in changes
        ],
    )
    merged_df, rejected_df = catalogue.merge_changes(
        table("product_catalog"), events_df
    )
    assert values(merged_df, *catalogue.WRITABLE_FIELDS) == [
        ("Lamp", "Light", Decimal("12345678.13"), None)
    ]
    assert values(rejected_df, "event_id", "reasons") == [
        (1, "unknown_product"),
        (3, "duplicate_id"),
        (4, "price"),
    ]


def test_invalid_item_rejects_entire_order_document(spark, tmp_path, output):
    item = dict(
        product_id=1,
        product_name="First",
        category="Home",
        price=Decimal(1),
        quantity=3,
    )

    def make_order_event(*items):
        return make_event(
            "order_create",
            order_id=1,
            customer_id=1,
            order_doc=dict(total_amount=Decimal(5), items=items),
        )

    duplicate_item = item | dict(product_name="Second", price=Decimal(2), quantity=None)
    events = [
        make_order_event(item | dict(product_id=2), item | dict(quantity=0)),
        make_order_event(item, duplicate_item),
        make_order_event(item),
    ]
    ingested_df = ingest_order_documents(
        spark, write_source(tmp_path, store_events=events), output
    )
    assert values(
        ingested_df, "product_name", "price", "quantity", "payment_method"
    ) == [("First", 2, 1, None)]
    rejected_df = Warehouse(spark, output).read("shop_order_rejects")
    assert values(rejected_df, "event_id", "reasons") == [
        (1, "items"),
        (3, "duplicate_order"),
    ]


def test_rejected_order_updates_are_stored_with_reasons(spark, tmp_path, output):
    documents = [
        (1, dict(payment=dict(status="Refunded"))),
        (1, dict(payment_status="paid")),
        (2, None),
    ]
    events = [
        make_event("order_update", order_id=order_id, order_doc=document)
        for order_id, document in documents
    ]
    apply_order_updates(
        spark,
        write_source(tmp_path, store_events=events, order_feed=[dict(order_id=1)]),
        output,
    )
    warehouse = Warehouse(spark, output)
    assert values(warehouse.read("current_payments")) == [
        (1, None, "Manual", "Refunded")
    ]
    assert values(warehouse.read("order_update_rejects"), "reasons") == [
        "payment_status",
        "unknown_order",
    ]


def test_deleting_order_allows_deleting_its_product_and_customer(
    spark, tmp_path, output
):
    deleted_order, retained_order = (
        dict(order_id=key, product_id=key, customer_id=key) for key in (1, 2)
    )
    events = [
        make_event("cart_add", **deleted_order),
        make_event("cart_clear", customer_id=1),
        make_event("page_view", **deleted_order),
    ]
    events += [make_event("order_delete", order_id=1)]
    events += [
        make_event(f"{entity}_delete", **{f"{entity}_id": key})
        for entity in ("product", "customer")
        for key in (1, 2, 3)
    ]
    source = write_source(
        tmp_path,
        order_feed=[deleted_order, retained_order],
        product_catalog=[dict(product_id=1), dict(product_id=2)],
        customers_source=[dict(customer_id=1), dict(customer_id=2)],
        reminder_preferences=[dict(customer_id=1), dict(customer_id=2)],
        store_events=events,
    )
    delete_with_cascade(spark, source, output)
    read_table = Warehouse(spark, output).read
    for table_name in "order_feed", "customers_source", "reminder_preferences":
        assert values(read_table(table_name), "customer_id") == [2]
    assert values(read_table("product_catalog"), "product_id") == [2]
    assert values(
        read_table("store_events").filter("event_id <= 3"), "event_type", "customer_id"
    ) == [("page_view", None)]
    assert (
        values(read_table("deletion_rejects"), "entity_id", "reasons")
        == [(2, "refused")] * 2 + [(3, "not_found")] * 2
    )


def test_configuration_upsert_is_idempotent_and_independent_of_batch_count(
    spark, small_source, output
):
    single_batch_rows = values(
        reminders.upsert_reminder_configurations(spark, small_source, batches=1)
    )
    for _ in range(2):
        assert (
            values(
                reminders.upsert_reminder_configurations(
                    spark, small_source, output, batches=4
                )
            )
            == single_batch_rows
        )
    assert len(Warehouse(spark, output).folders("reminder_configuration_rejects")) == 4


def test_saved_preference_is_logged_and_confirmed_exactly_once(spark, tmp_path, output):
    bundles = [
        "Bath",
        {"name": "Audio"},
        {"name": ""},
        7,
        None,
        '{"name": "just text"}',
    ]
    preference = dict(
        customer_id=1,
        reminder_frequency="hourly",
        bundle_preferences=json.dumps(bundles),
        updated_at=NOON,
    )
    source = write_source(
        tmp_path,
        reminder_preferences=[preference],
        customers_source=[dict(customer_id=1)],
    )
    for _ in range(2):
        reminders.save_reminder_preferences(spark, source, output)
        reminders.reminder_outbox(spark, source, output)
    read_table = Warehouse(spark, output).read
    (event_payload,) = values(read_table("reminder_events"), "payload")
    assert json.loads(event_payload) == dict(
        frequency="weekly", channel="email", bundleCount=6
    )
    ((body, payload),) = values(read_table("notification_outbox"), "body", "payload")
    assert body.startswith("Hi there,\n\n") and body.endswith(
        ':\n• Bath\n• Audio\n• {"name": "just text"}'
    )
    assert json.loads(payload)["recipient"] == dict(id=1, email=None)
    assert json.loads(payload)["data"]["bundlePreferences"] == bundles
