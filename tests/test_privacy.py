"""Tokens and noisy counts. All secrets and contact data are made up for the tests."""

from __future__ import annotations

from datetime import date
from statistics import mean

import pytest

from tests.helpers import utc_timestamp, table, values, write_source
from tillhouse.operators import privacy
from tillhouse.plans.customers.jobs import (
    TOKEN_SECRET_SETTING,
    private_behaviour_counts,
    tokenise_customer_pii,
)


def test_tokens_depend_on_normalised_value_and_secret(spark, tmp_path, configure):
    emails = ["a@shop.example", " A@Shop.example\n", "b@shop.example", " ", None]
    customers = [
        dict(customer_id=customer_id, email=email, phone=email)
        for customer_id, email in enumerate(emails)
    ]
    source = write_source(tmp_path, customers_source=customers)

    def get_tokens(column="email_token", **options):
        return [
            token
            for _, token in values(
                tokenise_customer_pii(spark, source, **options), "customer_id", column
            )
        ]

    first_token, equivalent_token, other_token, blank_token, null_token = get_tokens(
        secret="one"
    )
    assert (
        first_token == equivalent_token != other_token
        and blank_token is null_token is None
    )
    assert first_token not in get_tokens(secret="two") + get_tokens(
        "phone_token", secret="one"
    )
    with pytest.raises(ValueError, match="need a secret"):
        get_tokens()
    configure({TOKEN_SECRET_SETTING: "one"})
    assert get_tokens()[0] == first_token


def make_page_views(count, **overrides):
    return [
        dict(event_type="page_view", created_at=utc_timestamp("2025-05-01")) | overrides
    ] * count


def test_contribution_is_bounded_per_customer_day():
    heavy_user_events = make_page_views(300, customer_id=1) + make_page_views(
        100, customer_id=1, event_type="strange"
    )
    events_df = table(
        "store_events",
        *heavy_user_events,
        *make_page_views(2, customer_id=2),
        *make_page_views(50),
    )
    customers_df = table(
        "customers_source",
        dict(customer_id=1, region="North"),
        dict(customer_id=2, region="South"),
    )
    domain = privacy.ReportingDomain(date(2025, 5, 1), 1, ["North", "South"])
    assert values(
        privacy.compute_bounded_behaviour_counts(events_df, customers_df, domain, 4.0),
        "region",
        "event_type",
        "weight",
    ) == [
        ("North", "other", 1.0),
        ("North", "page_view", 3.0),
        ("South", "page_view", 2.0),
        ("unknown", "page_view", 50.0),
    ]


def test_noise_is_laplace_with_expected_scale(spark):
    events_df = spark.range(2000 * 100).selectExpr(
        "CAST(NULL AS BIGINT) AS customer_id",
        "timestamp_seconds(id % 2000 * 86400) AS created_at",
        "'search' AS event_type",
    )
    domain = privacy.ReportingDomain(date(1970, 1, 1), 2000, [])
    counts_df = privacy.private_behaviour_counts(
        events_df, table("customers_source"), domain, "made up", epsilon=0.5
    )
    noise = [
        count - 100
        for count in values(counts_df.filter("event_type = 'search'"), "noisy_count")
    ]
    assert mean(noise) == pytest.approx(0, abs=1)
    assert mean(map(abs, noise)) == pytest.approx(10, rel=0.1)
    assert mean(value**2 for value in noise) == pytest.approx(200, rel=0.2)


def test_every_cell_is_published_with_fresh_noise(spark, small_source):
    first_run, second_run = (
        values(private_behaviour_counts(spark, small_source)) for _ in range(2)
    )
    days, event_types, regions = (
        {row[index] for row in first_run} for index in range(3)
    )
    assert len(first_run) == ((max(days) - min(days)).days + 1) * len(
        event_types
    ) * len(regions)
    assert [row[:3] for row in first_run] == [
        row[:3] for row in second_run
    ] and first_run != second_run


def test_published_cells_are_independent_of_customers_and_outlier_dates(
    spark, tmp_path
):
    outlier_tables = dict(
        customers_source=[dict(customer_id=1, region="Atlantis")],
        store_events=make_page_views(
            1, customer_id=1, created_at=utc_timestamp("1970-01-01")
        )
        + make_page_views(1, customer_id=1),
    )
    columns = (
        "event_day",
        "event_type",
        "region",
        "privacy_unit",
        "epsilon_per_customer",
    )
    without_outlier, with_outlier = (
        values(
            private_behaviour_counts(
                spark, source, as_of=utc_timestamp("2025-05-03"), days=2
            ),
            *columns,
        )
        for source in (
            write_source(tmp_path / "without"),
            write_source(tmp_path / "with", **outlier_tables),
        )
    )
    assert without_outlier == with_outlier and len(without_outlier) == 2 * 16 * 7
    assert without_outlier[0] == (
        date(2025, 5, 1),
        "cart_add",
        "Central",
        "customer_day",
        2.0,
    )
