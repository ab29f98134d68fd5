"""Read raw tables and enforce their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently, configure_session
from tillhouse.sources.schemas import require_columns, get_table_schema
from tillhouse.sources.storage import Location


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as empty and prunes from joins and unions."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(lit(False))


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the declared schema of the raw table ``name``.

    A missing column raises an error; just reading with the declared schema would silently fill it with nulls.
    """
    schema = get_table_schema(name)
    require_columns(df.columns, schema.names, name)
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return df.selectExpr(*cast_exprs)


def table_path(source_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a directory."""
    return f"{source_dir}/{name}.parquet"


def read_unchecked(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table without schema validation."""
    return configure_session(spark).read.parquet(table_path(source_dir, name))


def read_table(
    spark: SparkSession, source_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a raw table with its declared schema. A missing optional table yields an empty DataFrame."""
    if optional and not Location(spark, table_path(source_dir, name)).exists():
        return empty_table(spark, get_table_schema(name))
    return conform_to_schema(read_unchecked(spark, source_dir, name), name)


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_batch_bytes: int
) -> DataFrame:
    """Stream a raw table's directory in micro-batches of at most ``max_batch_bytes``, or one larger file."""
    reader = spark.readStream.schema(read_unchecked(spark, source_dir, name).schema)
    # Raise maxFileAge so that files copied in with an old modification time are still picked up.
    reader = reader.options(maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d")
    return conform_to_schema(reader.parquet(table_path(source_dir, name)), name)


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark,
        *[lambda name=name: read_table(spark, source_dir, name) for name in names],
    )
