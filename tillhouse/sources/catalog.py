"""Register published tables in the Spark catalog.

Each table is registered as a view over its current directories. Replacing the view switches readers
to the next version in a single step and never deletes the underlying data.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_REGISTRATION_LOCKS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the catalog schema at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {_quote_sql_literal(location)}"
    )


def register_parquet_folders(
    spark: SparkSession,
    schema: str,
    name: str,
    table_schema: StructType,
    base_path: str,
    folders: Sequence[str],
) -> None:
    """Create or replace the view ``<schema>.<name>`` over the Parquet files in ``folders`` under ``base_path``."""
    view_name = f"{quoted(schema)}.{quoted(name)}"

    def create_or_replace_view(source_clause: str, expressions: Sequence[str]) -> None:
        casts = [
            f"CAST({expression} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for expression, field in zip(expressions, table_schema)
        ]
        with _REGISTRATION_LOCKS[view_name]:
            spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(casts)} {source_clause}"
            )

    if folders:
        path_glob = quoted(f"{base_path}/{{{','.join(folders)}}}")
        try:
            return create_or_replace_view(
                f"FROM parquet.{path_glob} WITH (basePath = {_quote_sql_literal(base_path)})",
                [*map(quoted, table_schema.names)],
            )
        except AnalysisException as error:
            # A partitioned write of an empty DataFrame produces no files to infer a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return create_or_replace_view("WHERE false", ["NULL"] * len(table_schema))
