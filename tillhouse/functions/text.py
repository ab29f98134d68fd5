"""Column functions for cleaning, defaulting and searching strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collate,
    concat_ws,
    contains,
    lit,
    lower,
    nullif,
    upper,
    when,
)

ASCII_WHITESPACE = " \t\n\v\f\r"


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` would leave tabs and newlines."""
    return btrim(text, lit(ASCII_WHITESPACE))


def normalize_code(text: Column | str) -> Column:
    """Normalize a currency or coupon code by trimming and uppercasing it."""
    return upper(trimmed(text))


def empty_to_null(text: Column | str) -> Column:
    return nullif(as_column(text), lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return coalesce(empty_to_null(text), lit(default))


def allowed_or_default(
    text: Column | str, allowed: Iterable[str], default: str
) -> Column:
    """Return ``text`` if it exactly matches a value in ``allowed``, otherwise ``default``."""
    text = as_column(text)
    return when(text.isin(*allowed), text).otherwise(default)


def contains_ignore_case_and_accents(text: Column | str, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case and accents."""
    collated_match = contains(collate(text, "UNICODE_CI_AI"), lit(substring))
    if not (substring.isascii() and substring.isprintable()):
        return collated_match
    # Fast path: printable ASCII has no accents, and lowercasing is much faster than collation.
    is_printable_ascii = as_column(text).rlike(r"\A[ -~]*+\z")
    return when(is_printable_ascii, lower(text).contains(substring.lower())).otherwise(
        collated_match
    )


def labels(conditions: Mapping[str, Column], separator: str = ",") -> Column:
    """Concatenate the labels of all true conditions, or return an empty string if there are none."""
    return concat_ws(
        separator, *[when(condition, label) for label, condition in conditions.items()]
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if there is none."""
    matches = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*matches, lit(default))
