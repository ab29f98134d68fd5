"""Tests for column expressions on inputs where a plain cast or Spark's default behaviour would be wrong."""

from __future__ import annotations

import hashlib
import hmac
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tests.helpers import utc_timestamp, create_df, values
from tillhouse.functions.hashing import hmac_sha256
from tillhouse.functions.json_text import is_json_array, is_json_null, is_json_object
from tillhouse.functions.parsing import parse_field
from tillhouse.functions.text import contains_ignore_case_and_accents, trimmed


def apply_to_texts(column_fn, texts) -> dict:
    df = create_df("text string", [(text,) for text in texts])
    return dict(values(df.select("text", column_fn(col("text")).alias("result"))))


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "bigint",
            {"12": 12, "12.00": 12, "-007": -7, "+3": 3},
            ["12.5", " 12", "12\n", "1e3", "9" * 20, "NA"],
        ),
        (
            "decimal(18,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["1,5", "1e3", "NaN", "9" * 17],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025", "2025-1-1", "2025-01-01 00:00:00"],
        ),
        (
            "timestamp",
            {"2025-01-02 03:04:05": utc_timestamp("2025-01-02 03:04:05")},
            ["2025-01-02", "2025-01-02 24:00:00"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1", "true "]),
        (
            "string",
            {" NA": " NA", "+0049": "+0049", "none": "none"},
            ["NA", "n/a", "NULL", "None", "nan"],
        ),
    ],
)
def test_fields_are_parsed_strictly(data_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert (
        apply_to_texts(
            lambda text: parse_field(text, DataType.fromDDL(data_type)), expected
        )
        == expected
    )


def test_trimmed_strips_only_ascii_whitespace():
    expected = {"\t a b\r\n": "a b", " a": " a", "\v\f": ""}
    assert apply_to_texts(trimmed, expected) == expected


def test_search_ignores_case_and_accents_and_treats_wildcards_literally():
    expected = {
        "CRÈME pot": True,
        "crème": True,
        "a Creme": True,
        "cream": False,
        None: None,
    }
    for search_term in "creme", "CRÈME":
        assert (
            apply_to_texts(
                lambda text: contains_ignore_case_and_accents(text, search_term),
                expected,
            )
            == expected
        )
    expected = {"50% off": True, "500 off": False}
    assert (
        apply_to_texts(
            lambda text: contains_ignore_case_and_accents(text, "0% o"), expected
        )
        == expected
    )


def test_json_checks_match_strict_parser():
    # Generate synthetic malformed documents by randomly mutating valid ones.
    valid_documents = [
        '{"a": 1, "b": "x\\"\\u00e9", "c": -0.5e3}',
        '[1, {"a": null}, "]"]',
        '{"a": {"b": [true]}}',
        " null ",
    ]
    texts = {
        *valid_documents,
        "",
        "{}",
        "[ ]",
        "{'a': 1}",
        "{} x",
        "{},0]",
        "[1,]",
        '{"a":1,}',
        '{"a":1,"a":2}',
        "[01]",
    }
    rng = random.Random(1)
    for _ in range(3000):
        text = rng.choice(valid_documents)
        offset = rng.randrange(len(text))
        texts.add(
            text[:offset]
            + rng.choice(["", *'{}[],:"\\ \n0e.-'])
            + text[offset + rng.randrange(3) :]
        )

    def get_json_type(text):
        try:
            return type(json.loads(text))
        except ValueError:
            return ValueError

    for predicate, expected_type in (
        (is_json_object, dict),
        (is_json_array, list),
        (is_json_null, type(None)),
    ):
        assert apply_to_texts(predicate, texts) == {
            text: get_json_type(text) is expected_type for text in texts
        }


def test_json_checks_handle_large_documents():
    long_object = json.dumps({f"key {index}": 'a "b" ' * 5 for index in range(20_000)})
    assert apply_to_texts(is_json_object, [long_object, long_object[:-1]]) == {
        long_object: True,
        long_object[:-1]: False,
    }


# These secrets are dummy test values.
@pytest.mark.parametrize("secret", ["short", "longer than one block " * 4])
def test_hmac_sha256_matches_standard_library(secret):
    expected = {
        text: hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
        for text in ("", "Zoë")
    }
    assert apply_to_texts(
        lambda text: hmac_sha256(text, secret), [*expected, None]
    ) == expected | {None: None}
