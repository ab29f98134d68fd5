"""Parse raw feed strings into typed values. Unparseable values become null.

Spark's casts are too lenient on their own (``2025`` casts to a date, ``1e3`` to a decimal), so each
value is validated against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, regexp_replace, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

from tillhouse.functions.measures import MONEY_TYPE

# Placeholders that export tools write for missing values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

INTEGER_PATTERN = r"\A([+-]?\d+)(?:\.0+)?\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
# Timestamp formats: second precision, or ISO 8601 from a date alone to a timestamp with a zone offset.
TIMESTAMP_SECONDS_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def _cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DataType | str = MONEY_TYPE) -> Column:
    """Parse digits with an optional sign and decimal point, rounding half away from zero to the target scale."""
    return _cast_if_matches(text, DECIMAL_PATTERN, data_type)


def parse_field(
    text: Column,
    data_type: DataType,
    timestamp_pattern: str = TIMESTAMP_SECONDS_PATTERN,
) -> Column:
    """Parse a feed field as its declared data type.

    Integers may be written like ``12.0``, and booleans are case-insensitive. Strings are never trimmed.
    Timestamps must match ``timestamp_pattern``; the zone defaults to UTC and the time to midnight.
    """
    match data_type:
        case StringType():
            return when(~text.isin(*NULL_TOKENS), text)
        case IntegralType():
            return regexp_extract(text, INTEGER_PATTERN, 1).try_cast(data_type)
        case FractionalType():
            return parse_decimal(text, data_type)
        case DateType():
            return _cast_if_matches(text, ISO_DATE_PATTERN, data_type)
        case TimestampType():
            # Spark's cast accepts a zone offset only when seconds are present.
            with_seconds = regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
            return when(
                text.rlike(timestamp_pattern),
                coalesce(text.try_cast(data_type), with_seconds.try_cast(data_type)),
            )
        case BooleanType():
            return _cast_if_matches(text, BOOLEAN_PATTERN, data_type)
    raise TypeError(f"a feed field cannot have the type {data_type.simpleString()}")
