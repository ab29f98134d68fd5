"""Strict validation and field extraction for JSON stored in string columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    format_string,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    nullifzero,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    to_json,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
)

from tillhouse.functions.measures import is_true
from tillhouse.functions.text import as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# RFC 8259 grammar for flat objects (scalar values only) and for arrays of scalars and flat objects.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR_PATTERN = rf"(?:{_STRING_PATTERN}|-?(?:0|[1-9]\d{{0,99}}+)(?:\.\d{{1,99}}+)?(?:[eE][+-]?\d{{1,9}}+)?|true|false|null)"
_FLAT_OBJECT_PATTERN = rf'\{{{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{_SCALAR_PATTERN}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?=")|(?=\}})))*+\}}'
_FLAT_ARRAY_PATTERN = rf"\[{_WHITESPACE_PATTERN}(?:(?:{_SCALAR_PATTERN}|{_FLAT_OBJECT_PATTERN}){_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?!\])|(?=\])))*+\]"


def _is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    Spark's parsers stop after the first value, so they accept ``{} junk``. To detect trailing content,
    wrap the text in an array followed by a sentinel and check that the sentinel is the second element.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == sentinel


def _is_json_container(text: Column, opening_bracket: str, flat_pattern: str) -> Column:
    """Check whether ``text`` is a JSON object or array that starts with ``opening_bracket``.

    Most values are flat, and the regex fast path validates those several times faster than the parser.
    """
    is_flat = text.rlike(
        rf"\A{_WHITESPACE_PATTERN}{flat_pattern}{_WHITESPACE_PATTERN}\z"
    )
    return is_true(
        is_flat
        | (
            text.rlike(rf"\A{_WHITESPACE_PATTERN}{re.escape(opening_bracket)}")
            & _is_single_json_value(text)
        )
    )


def is_json_object(text: Column | str) -> Column:
    return _is_json_container(as_column(text), "{", _FLAT_OBJECT_PATTERN)


def is_json_array(text: Column | str) -> Column:
    return _is_json_container(as_column(text), "[", _FLAT_ARRAY_PATTERN)


def is_json_null(text: Column | str) -> Column:
    return is_true(
        as_column(text).rlike(rf"\A{_WHITESPACE_PATTERN}null{_WHITESPACE_PATTERN}\z")
    )


def json_array_or_empty(text: Column | str) -> Column:
    """Return ``text`` if it is a JSON array, otherwise ``[]``."""
    return when(is_json_array(text), as_column(text)).otherwise("[]")


def parse_json_object(text: Column | str) -> Column:
    """Parse a JSON object into a map for ``get_json_field``; return null for any other input.

    A field set to JSON null stays in the map with a null value, which distinguishes it from a missing field.
    Spark's parser would convert numbers to doubles, so each is first wrapped in sentinels and quoted.
    """
    text = as_column(text)
    next_number_pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-])*+)(-?\d[\d.eE+-]*+)'
    quoted = regexp_replace(
        text,
        lit(next_number_pattern),
        format_string('$1"%1$s$2%1$s"', _number_sentinel(text)),
    )
    return when(is_json_object(text), from_json(quoted, "map<string,string>"))


def get_json_field(text: Column | str, fields: Column | str, name: str) -> Column:
    """Return field ``name`` as a string, where ``fields`` is the result of ``parse_json_object(text)``.

    Numbers keep their original formatting. For duplicate keys, the last occurrence is used.
    """
    index_from_end = nullifzero(array_position(reverse(map_keys(fields)), name)).cast(
        "int"
    )
    value = try_element_at(map_values(fields), -index_from_end)
    sentinel = _number_sentinel(text)
    quote = lit('"')
    # Numbers in nested objects and arrays are still quoted, so strip those quotes along with the sentinels.
    return replace(
        replace(replace(value, concat(quote, sentinel)), concat(sentinel, quote)),
        sentinel,
    )


def _number_sentinel(text: Column | str) -> Column:
    """Build a sentinel from the hash of ``text`` so that it does not collide with the content."""
    return concat(lit("<"), F.hex(xxhash64(text)), lit(">"))


def extract_json_strings(text: Column | str) -> Column:
    """Return the unescaped string elements of a JSON array, or an empty array for any other input."""
    elements = try_parse_json(json_array_or_empty(text)).cast("array<variant>")
    return F.filter(
        elements, lambda element: schema_of_variant(element) == "STRING"
    ).cast("array<string>")


def to_json_with_nulls(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false"})
