"""Parse CSV files stored in a string column into records, resolving fields by header name.

Spark's CSV reader binds a schema by position, applies one file's header to every file in a scan,
and cannot number records. Partners reorder, drop and add columns between uploads, so here every
record carries the header of its own file. The format is RFC 4180 with LF or CRLF line endings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import parse_field

# Possessive quantifiers keep matching linear and avoid stack overflows on large files.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n|\z))++'
_FIELD_AND_COMMA_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_BYTE_ORDER_MARK = "\ufeff"
_RECORDS_PER_BLOCK = 10_000


def _strip_bom(content: Column) -> Column:
    return when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)


def _split_records(content: Column) -> Column:
    """Split content into its header and records, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(_strip_bom(content), lit(_RECORD_PATTERN), 0)


def _unquote_field(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def _fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(line, ",")
    )


def has_balanced_quotes(content: Column) -> Column:
    """Check that quotes are balanced: false for a file truncated inside a quoted field, null for null content."""
    quote_count = octet_length(content) - octet_length(replace(content, lit('"')))
    return quote_count % 2 == 0


def drop_unterminated_line(content: Column) -> Column:
    """Remove the line that opens an unterminated quoted field, if there is one."""
    last_quote_line_pattern = r'(?md)^(?:[^"\n]*+")++[^"\n]*+(?=[^"]*+\z)'
    return when(has_balanced_quotes(content), content).otherwise(
        regexp_replace(content, last_quote_line_pattern, "")
    )


def header(content: Column) -> Column:
    """Return the file's column names, or null if it has no header."""
    first_line = regexp_substr(_strip_bom(content), lit(_RECORD_PATTERN))
    return transform(array(first_line), _fields)[0]


def has_records(content: Column) -> Column:
    """Check whether at least one record follows the header. Only the start of the file is scanned."""
    return _strip_bom(content).rlike(
        rf"\A(?:\r?\n)*+{_RECORD_PATTERN}(?:\r?\n)++{_RECORD_PATTERN}"
    )


def records(
    files_df: DataFrame, partition_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode the ``content`` column of ``files_df`` into one row per CSV record.

    Returns ``partition_col``, ``passthrough_cols``, a 1-based ``record_number``, and the arrays
    ``header`` and ``fields``, which differ in length if a record has too few or too many fields.
    Only line splitting runs in a single task per file. The lines are then grouped into blocks, each
    with one copy of the header, and rebalanced by ``partition_col`` and block for parallel parsing.
    """
    columns = [partition_col, *passthrough_cols]
    block_starts = sequence(
        lit(1), greatest(array_size("lines") - 1, lit(1)), lit(_RECORDS_PER_BLOCK)
    )
    blocks = transform(
        block_starts, lambda start: F.slice("lines", start + 1, _RECORDS_PER_BLOCK)
    )
    record_number = (col("block") * _RECORDS_PER_BLOCK + col("place") + 1).alias(
        "record_number"
    )
    return (
        files_df.select(*columns, _split_records(col("content")).alias("lines"))
        .select(*columns, get("lines", 0).alias("first_line"), blocks.alias("blocks"))
        .select(
            *columns, "first_line", posexplode_outer("blocks").alias("block", "lines")
        )
        .hint("rebalance", partition_col, "block")
        .select(*columns, "block", _fields(col("first_line")).alias("header"), "lines")
        .select(*columns, "block", "header", posexplode("lines").alias("place", "line"))
        .select(*columns, record_number, "header", _fields(col("line")).alias("fields"))
    )


def field(name: Column | str) -> Column:
    """Look up a field by header name. Returns null if the header lacks the name or the record is too short."""
    return get("fields", array_position("header", name).cast("int") - 1)


def select_by_header(
    records_df: DataFrame, names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and one string column per header name from the output of ``records``."""
    expected_header = lit(list(names)).cast("array<string>")
    # Fast path: most files have the expected header and need no lookup by name.
    ordered_fields = when(col("header") == expected_header, col("fields")).otherwise(
        transform(expected_header, field)
    )
    string_cols = [
        get("in_order", index).alias(name) for index, name in enumerate(names)
    ]
    return records_df.withColumn("in_order", ordered_fields).select(
        *passthrough_cols, *string_cols
    )


def cast_to_schema(
    records_df: DataFrame,
    schema: StructType,
    timestamp_pattern: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Parse the output of ``records`` into the typed columns of ``schema``, preceded by ``passthrough_cols``."""
    typed_cols = [
        parse_field(col(column.name), column.dataType, timestamp_pattern).alias(
            column.name
        )
        for column in schema
    ]
    return select_by_header(records_df, schema.names, *passthrough_cols).select(
        *passthrough_cols, *typed_cols
    )
