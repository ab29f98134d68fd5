"""Tests for filtering, sorting and pagination."""

from __future__ import annotations

import pytest

from tests.helpers import utc_timestamp, create_df, values, write_source
from tillhouse.operators.listing import ListingSpec, filter_rows
from tillhouse.plans.admin.jobs import list_products
from tillhouse.plans.catalogue.jobs import search_products
from tillhouse.plans.orders.jobs import search_orders
from tillhouse.plans.trust.jobs import list_trust_scores

LISTING = ListingSpec(
    sortable=("id", "zone"),
    default_sort="id:desc",
    key=("id",),
    default_size=2,
    max_size=4,
)
NO_FILTERS = dict(
    payment_status=None, payment_method=None, start=None, end=None, search=None
)


@pytest.fixture
def zones():
    return create_df(
        "id int, zone string", enumerate(["North", "South", None, "North", "East"], 1)
    )


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        ({"zone": "North"}, [1, 4]),
        ({"zone": "%th"}, [1, 2, 4]),
        ({"zone": ["East", "South"]}, [2, 5]),
        ({"zone": "N_rth"}, []),
        *[
            ({"zone": empty_value, "id": 1}, [1, 2, 3, 4, 5])
            for empty_value in (None, "", [])
        ],
    ],
)
def test_filters(zones, filters, ids):
    assert values(filter_rows(zones, filters, allowed=["zone"]), "id") == ids


@pytest.mark.parametrize(
    ("request_", "ids", "pages"),
    [
        (dict(sort="password", page=-3, size="many"), [5, 4], 3),
        (dict(sort="zone", size=99), [5, 1, 4, 2], 2),
        (dict(sort="zone:DESC", page=2), [4, 5], 3),
        (dict(sort="zone:desc", page=5, size=-1), [3], 5),
    ],
)
def test_pagination(zones, request_, ids, pages):
    page = values(
        LISTING.page(zones, **request_), "position", "id", "total_rows", "total_pages"
    )
    assert [row[1:] for row in page] == [(row_id, 5, pages) for row_id in ids]


def test_customer_sees_only_their_own_orders(spark, small_source):
    own_orders_df = search_orders(
        spark, small_source, role="customer", user_id=1, customer_id=2, **NO_FILTERS
    )
    assert set(values(own_orders_df, "customer_id")) == {1}
    assert search_orders(spark, small_source, role="customer", **NO_FILTERS).isEmpty()


def test_numeric_search_matches_order_or_product_id(spark, small_source):
    order_id = max(values(search_orders(spark, small_source, **NO_FILTERS), "order_id"))
    results_df = search_orders(
        spark, small_source, **NO_FILTERS | dict(search=str(order_id))
    )
    assert order_id in values(results_df, "order_id")
    assert 17 in values(list_products(spark, small_source, search="17"), "product_id")


@pytest.mark.parametrize(
    ("sort", "column", "descending"),
    [("name", "name", False), ("price_desc", "price", True)],
)
def test_storefront_sort_order(spark, data_dir, sort, column, descending):
    page_df = search_products(
        spark, f"{data_dir}/sf0.01", search=None, sort=sort, size=500
    )
    sort_values = [value for _, value in values(page_df, "position", column)]
    assert (len(sort_values), sort_values) == (
        50,
        sorted(sort_values, reverse=descending),
    )


def test_max_score_of_zero_is_treated_as_unbounded(spark, small_source):
    zero_bound_df, unbounded_df = (
        list_trust_scores(spark, small_source, max_score=bound) for bound in (0, None)
    )
    assert values(zero_bound_df) == values(unbounded_df) != []


def test_pages_are_contiguous_across_deep_pagination_threshold(spark):
    df = spark.range(10_006).selectExpr(
        "id", "nullif(format_string('%04d', id DIV 2), '0000') AS zone"
    )
    pages = [
        values(LISTING.page(df, "zone:desc", page, 4), "position", "id")
        for page in (2500, 2501, 2502, 2503)
    ]
    assert sum(pages, []) == list(enumerate([8, 9, 6, 7, 4, 5, 2, 3, 0, 1], 9997))


def test_search_excludes_orders_whose_latest_version_does_not_match(spark, tmp_path):
    versions = [
        (1, 7, "Paid"),
        (1, 7, "Refunded"),
        (2, 7, "Paid"),
        (2, 8, "Paid"),
        (3, 8, "Pending"),
        (3, 7, "Paid"),
    ]
    lines = [
        dict(
            order_id=order_id,
            customer_id=customer_id,
            order_level_payment_status=status,
            order_date=utc_timestamp("2025-03-01"),
        )
        for order_id, customer_id, status in versions
    ]
    # Order 3's payment appears only on the version that does not match the filters.
    for line in lines[::2]:
        line |= dict(payment_id=line["order_id"], payment_method="Credit Card")
    source = write_source(
        tmp_path,
        order_feed=lines,
        customers_source=[dict(customer_id=7), dict(customer_id=8)],
    )
    assert values(
        search_orders(spark, source, customer_id=7, search=None), "order_id"
    ) == [3]
