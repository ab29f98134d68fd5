"""File formats and the options that let data round-trip through them unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

_ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source, with one set of options for both writing and reading."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self, df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one file per task to ``output_dir``, which must not already exist."""
        df.write.format(self.name).options(**self.options).partitionBy(
            *partition_by
        ).save(output_dir)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.options).schema(schema)


PARQUET = FileFormat("parquet")

# RFC 4180 with a header row and nulls as empty fields. By default Spark would trim whitespace,
# escape quotes with a backslash, split records at quoted line breaks and drop microseconds.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "lineSep": "\n",
        "timestampFormat": _ISO_TIMESTAMP_FORMAT,
        "mode": "FAILFAST",
    },
)

# JSON Lines, with null fields preserved and dates and timestamps as ISO 8601 strings.
JSON = FileFormat(
    "json", {"ignoreNullFields": "false", "timestampFormat": _ISO_TIMESTAMP_FORMAT}
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON)}
