"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import TABLE_SCHEMAS, get_table_schema


def utc_timestamp(iso_string: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, (dict(zip(schema.names, row)) for row in rows))
    )


def _build_source_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = get_table_schema(name)
    id_columns = [
        column
        for column in ("feed_row", "event_id", "preference_id", "upload_id")
        if column in schema.names
    ]
    return _to_arrow_table(
        schema,
        (
            dict.fromkeys(id_columns, row_number) | row
            for row_number, row in enumerate(rows, 1)
        ),
    )


def table(name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame for a raw table. Sequential IDs auto-increment from 1; other omitted columns are null."""
    return SparkSession.active().createDataFrame(_build_source_table(name, rows))


def write_source(source_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a source directory with the given rows, using the defaults of ``table``. Other raw tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _build_source_table(name, tables.get(name, ())),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def read_source_rows(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars if only one column is given."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))),
        key=_sort_key,
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-11)
    return found == expected


def assert_same_rows(found: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    found, expected = list(found), list(expected)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    columns = list(found[0]) if found else []
    assert all(
        set(row) == set(columns) for row in expected[:1]
    ), f"the columns differ: {columns}"
    sorted_inputs = [
        sorted((tuple(map(row.get, columns)) for row in rows), key=_sort_key)
        for rows in (found, expected)
    ]
    for found_row, expected_row in zip(*sorted_inputs):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{columns}\n   found {found_row}\nexpected {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_part_files(directory: str) -> str:
    """Concatenate the text of a directory's part files in order, preserving line endings."""
    return "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(directory).glob("part-*"))
    )
