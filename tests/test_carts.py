"""Tests for cart event replay, coupon validation and checkout totals."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from itertools import product

import pytest

from tests.helpers import (
    assert_same_rows,
    utc_timestamp,
    collect_rows,
    values,
    write_source,
)
from tests.models import shop
from tillhouse.plans.carts.jobs import (
    checkout_totals,
    replay_cart_events,
    validate_coupons,
)
from tillhouse.streaming.jobs import stream_cart_state

ACTIONS = [
    ("cart_add", None),
    ("cart_add", 998),
    ("cart_set", 5),
    ("cart_set", 0),
    ("cart_remove", None),
    ("wishlist_remove", None),
    ("cart_to_wishlist", None),
    ("wishlist_to_cart", None),
    ("cart_clear", None),
]
START = utc_timestamp("2025-05-01")


@pytest.mark.parametrize(
    ("job", "length"), [(replay_cart_events, 5), (stream_cart_state, 4)]
)
def test_cart_state_matches_sequential_replay_for_all_action_sequences(
    spark, tmp_path, job, length
):
    action_sequences = list(product(ACTIONS, repeat=length))
    events = [
        dict(
            customer_id=customer_id,
            product_id=1,
            event_type=actions[step][0],
            quantity=actions[step][1],
            created_at=START - timedelta(minutes=step),
        )
        for step in range(length)
        for customer_id, actions in enumerate(action_sequences)
    ]
    source = write_source(
        tmp_path, store_events=events, product_catalog=[dict(product_id=1)]
    )
    assert_same_rows(collect_rows(job(spark, source)), shop.replay_cart_events(source))


def make_coupon_check(code, subtotal, created_at=START, customer=None):
    coupon = dict(code=code, subtotal=subtotal and Decimal(subtotal))
    return dict(
        event_type="coupon_check",
        coupon=coupon,
        created_at=created_at,
        customer_id=customer,
    )


def test_coupon_validity_bounds_are_inclusive(spark, tmp_path):
    cases = [
        (make_coupon_check(" crown25\t", "200", utc_timestamp("2025-03-01")), "valid"),
        (make_coupon_check("CROWN25", "200", utc_timestamp("2025-07-01")), "valid"),
        (
            make_coupon_check("CROWN25", "200", utc_timestamp("2025-07-01 00:00:01")),
            "not_active",
        ),
        (make_coupon_check("CROWN25", "199.99"), "below_minimum"),
        (make_coupon_check("HELLO10", "-1"), "valid"),
        (make_coupon_check("POST15", None), "below_minimum"),
        (make_coupon_check("PAUSED5", "500"), "not_active"),
        (make_coupon_check(None, "500"), "not_active"),
    ]
    source = write_source(tmp_path, store_events=[event for event, _ in cases])
    assert values(validate_coupons(spark, source), "event_id", "outcome") == [
        (event_id, outcome) for event_id, (_, outcome) in enumerate(cases, 1)
    ]
    assert set(values(validate_coupons(spark, source, coupons=[]), "outcome")) == {
        "not_active"
    }


def test_checkout_validates_only_latest_coupon_against_cart_subtotal(spark, tmp_path):
    events = [
        dict(
            event_type="cart_add",
            customer_id=customer_id,
            product_id=1,
            created_at=START,
        )
        for customer_id in (1, 2, 3)
    ]
    events += [
        make_coupon_check("HELLO10", "999", customer=customer_id)
        for customer_id in (1, 2, 3)
    ]
    events += [
        make_coupon_check("POST15", "0", customer=2),
        make_coupon_check("CROWN25", "999", customer=3),
    ]
    source = write_source(
        tmp_path,
        store_events=events,
        product_catalog=[dict(product_id=1, price=Decimal("100.05"))],
    )
    assert values(
        checkout_totals(spark, source), "customer_id", "applied_code", "total"
    ) == [
        (1, "HELLO10", Decimal("90.04")),
        (2, "POST15", Decimal("85.05")),
        (3, None, Decimal("100.05")),
    ]
