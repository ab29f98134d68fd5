"""Atomic table publishing, so that failed or retried jobs never corrupt what readers see.

Overwriting a directory deletes the old table before the new one exists. Instead, every write is
staged in a new directory, ``<root>/<table>/load=<id>``, and a *release* commits all of a job's
writes atomically. Progress markers, such as a stream's last batch ID, are committed in the same
release and so stay consistent with the tables. Each release also registers its Parquet tables in
the Spark catalog as ``<schema>.<table>``.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently
from tillhouse.sources import catalog
from tillhouse.sources.formats import FORMATS, PARQUET, FileFormat
from tillhouse.sources.journals import JournalState, commit_release, read_state
from tillhouse.sources.schemas import require_columns
from tillhouse.sources.storage import Location, new_temp_path
from tillhouse.sources.tables import empty_table

SCHEMA_KEY = "spark.tillhouse.schema"
COMPACT_EVERY_KEY = "spark.tillhouse.compactEvery"

_COMMIT_LOCK = threading.Lock()

log = logging.getLogger(__name__)


class Warehouse:
    """The published tables under ``root``, which defaults to a new temporary directory on shared storage.

    ``schema`` is the catalog schema to register tables in. ``compact_every`` enables tiered
    compaction: that many appends are compacted into one directory, that many compacted directories
    into one again, and so on. Both default to their values in the Spark configuration.

    With ``keep_releases``, a superseded directory is deleted after that many further releases, but
    only if this application wrote it. ``superseded`` lists what remains for external cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        schema: str | None = None,
        compact_every: int | None = None,
        keep_releases: int | None = None,
    ):
        self.spark = spark
        self.root = str(root or new_temp_path(spark, "warehouse")).rstrip("/")
        self.schema = schema or spark.conf.get(SCHEMA_KEY, "analytics")
        self.compact_every = compact_every or int(
            spark.conf.get(COMPACT_EVERY_KEY, "0")
        )
        self._keep_releases = keep_releases
        self._retired: deque[list[str]] = deque()
        self._home = Location(spark, self.root)

    def tables(self) -> list[str]:
        return sorted(self._current().tables)

    def folders(self, name: str) -> list[str]:
        """Return the table's current data directories, for external readers."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._entry(name)["folders"]
        ]

    def superseded(self) -> list[str]:
        """List unreferenced directories: old versions and uncommitted writes, including any still in progress."""
        tables = self._current().tables
        unreferenced_paths = []
        for name in self._home.names():
            active_folders = set(tables[name]["folders"] if name in tables else ())
            for load_dir in {
                child
                for child in (self._home / name).names()
                if child.startswith("load=")
            } - active_folders:
                partitions = {
                    f"{load_dir}/{child}"
                    for child in (self._home / name / load_dir).names()
                    if "=" in child
                }
                inactive_folders = (
                    partitions - active_folders
                    if partitions & active_folders
                    else [load_dir]
                )
                unreferenced_paths += [
                    f"{self.root}/{name}/{folder}" for folder in inactive_folders
                ]
        return sorted(unreferenced_paths)

    def read(self, name: str) -> DataFrame:
        return self._read(name, self._entry(name))

    def read_by_name(self, name: str) -> DataFrame:
        """Read the table through the Spark catalog."""
        return self.spark.table(f"{catalog.quoted(self.schema)}.{catalog.quoted(name)}")

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been published yet."""
        entry = self._current().tables.get(name)
        return self._read(name, entry) if entry else empty_table(self.spark, schema)

    def read_partitions(
        self, name: str, schema: StructType, partition_filter: Callable[[int], bool]
    ) -> DataFrame:
        """Read matching partitions written by ``Release.replace_partitions``, pruning the rest before file listing."""
        folders = self._current().tables.get(name, {}).get("folders", [])
        return self._read(
            name,
            _entry(
                [
                    folder
                    for folder in folders
                    if partition_filter(_parse_partition_value(folder))
                ],
                schema,
            ),
        )

    def mark(self, name: str, default: Any = None) -> Any:
        return self._current().marks.get(name, default)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage writes and progress markers and commit them atomically. Roll back if the block raises."""
        release = Release(self)
        try:
            yield release
        except Exception:
            self._remove(release.loads)
            raise
        with _COMMIT_LOCK:
            changes, superseded_folders = release.changes_to(self._current())
            commit_release(self._home / "_releases", changes)
        log.info("published release %d of %s", changes.version, self.root)
        self._name(changes.tables)
        if self._keep_releases is not None:
            self._retired.append(superseded_folders)
            if len(self._retired) > self._keep_releases:
                self._remove(self._retired.popleft())

    def replace(self, name: str, df: DataFrame, **options: Any) -> DataFrame:
        """Publish one table and return the written data. ``options`` are passed to ``Release.replace``."""
        with self.release() as release:
            return release.replace(name, df, **options)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several tables atomically and return the written data."""
        with self.release() as release:
            return release.replace_all(tables)

    def expose(self) -> None:
        """Register all Parquet tables in the catalog, for a session whose catalog is missing their releases."""
        self._name(self._current().tables)

    def _remove(self, folders: Sequence[str]) -> None:
        for folder in folders:
            (self._home / folder).remove_if_own()

    def _name(self, tables: Mapping[str, dict]) -> None:
        def register_table(name: str) -> None:
            table_schema = StructType.fromJson(tables[name]["schema"])
            base_path = (self._home / name).absolute()
            catalog.register_parquet_folders(
                self.spark,
                self.schema,
                name,
                table_schema,
                base_path,
                tables[name]["folders"],
            )

        catalog.create_schema(
            self.spark, self.schema, (self._home / "_catalog").absolute()
        )
        parquet_tables = [
            name for name, entry in tables.items() if entry["format"] == PARQUET.name
        ]
        run_concurrently(
            self.spark, *[partial(register_table, name) for name in parquet_tables]
        )

    def _entry(self, name: str) -> dict:
        entry = self._current().tables.get(name)
        if entry is None:
            raise LookupError(f"no table {name!r} has been published in {self.root}")
        return entry

    def _read(self, name: str, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if not entry["folders"]:
            return empty_table(self.spark, schema)
        reader = (
            FORMATS[entry["format"]]
            .reader(self.spark, schema)
            .option("basePath", f"{self.root}/{name}")
        )
        df = reader.load(
            [f"{self.root}/{name}/{folder}" for folder in entry["folders"]]
        )
        return df.selectExpr(*map(catalog.quoted, schema.names))

    def _current(self) -> JournalState:
        return read_state(self._home / "_releases")


class Release:
    """A transaction of staged, uncommitted writes. Returned DataFrames read from the written files."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.loads: list[str] = []
        self._writes: list[_PendingWrite] = []
        self._withdrawn: set[str] = set()
        self._marks: dict[str, Any] = {}

    def read(self, name: str) -> DataFrame:
        """Read the full table, including this release's staged writes."""
        return self.warehouse._read(name, self._upcoming()[name])

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        skip_empty: bool = False,
    ) -> DataFrame:
        """Overwrite a table. With ``skip_empty``, an empty result leaves the previous version in place."""
        load_dir = self._write(name, df, file_format, partition_by)
        written_df = self._record(
            name, _entry([load_dir], df.schema, file_format), _keep_none
        )
        if skip_empty and written_df.isEmpty():
            self.withdraw(name)
        return written_df

    def replace_all(
        self, tables: Mapping[str, DataFrame], **options: Any
    ) -> dict[str, DataFrame]:
        writes = [
            partial(self.replace, name, df, **options) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.warehouse.spark, *writes)))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        partition_filter: Callable[[int], bool],
    ) -> DataFrame:
        """Overwrite the matching partitions of a table partitioned by an integer column."""
        load_dir = self._write(name, df, PARQUET, [partition_column])
        partitions = [
            child
            for child in (self.warehouse._home / name / load_dir).names()
            if child.startswith(f"{partition_column}=")
        ]
        entry = _entry(
            [f"{load_dir}/{partition}" for partition in partitions], df.schema
        )
        return self._record(
            name,
            entry,
            lambda folder: not partition_filter(_parse_partition_value(folder)),
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows, aligning columns to the table's schema by name. Existing files are not modified."""
        if existing_entry := self._upcoming().get(name):
            schema = StructType.fromJson(existing_entry["schema"]).toNullable()
            require_columns(df.columns, schema.names, f"the batch for {name}")
            df = df.to(schema)
        load_dir = self._write(name, df, file_format, partition_by)
        return self._extend(
            name, _entry([load_dir], df.schema, file_format), partition_by
        )

    def distribute(
        self,
        df: DataFrame,
        destination: Column,
        table_schemas: Mapping[str, StructType],
        append: bool = False,
    ) -> list[DataFrame]:
        """Route each row to the table named by ``destination`` in a single pass.

        All rows are staged under the first table, partitioned by destination. The other tables'
        partitions are then moved to their own directories.
        """
        root, (first_table, *other_tables) = self.warehouse._home, table_schemas
        load_dir = self._write(
            first_table, df.withColumn("table", destination), PARQUET, ["table"]
        )
        folders = {first_table: f"{load_dir}/table={first_table}"} | {
            name: self._new_load(name) for name in other_tables
        }
        for name, folder in folders.items():
            staging_dir = root / first_table / load_dir / f"table={name}"
            staging_dir.make_folder()
            if name != first_table and not staging_dir.rename(root / name / folder):
                raise OSError(f"could not move {staging_dir.url} to its table")
        record_write = (
            self._extend if append else partial(self._record, keeps=_keep_none)
        )
        return [
            record_write(name, _entry([folders[name]], schema))
            for name, schema in table_schemas.items()
        ]

    def divide(
        self,
        validated_df: DataFrame,
        valid_table: str,
        rejected_table: str,
        append: bool = False,
    ) -> list[DataFrame]:
        """Write rows without ``reasons`` to ``valid_table`` and the rest to ``rejected_table`` in a single pass."""
        destination = when(col("reasons") != "", rejected_table).otherwise(valid_table)
        table_schemas = {
            valid_table: validated_df.drop("reasons").schema,
            rejected_table: validated_df.schema,
        }
        return self.distribute(validated_df, destination, table_schemas, append)

    def withdraw(self, name: str) -> None:
        """Exclude a table's staged writes from the commit, leaving the table unchanged."""
        log.warning("%s is not published; any earlier table stays current", name)
        self._withdrawn.add(name)

    def mark(self, name: str, value: Any) -> None:
        self._marks[name] = value

    def changes_to(self, state: JournalState) -> tuple[JournalState, list[str]]:
        """Return the table entries and markers to commit on top of ``state``, and the directories they supersede."""
        tables, superseded_folders = {}, []
        for name, entry, keeps in list(self._writes):
            if name not in self._withdrawn:
                existing_folders = (tables.get(name) or state.tables.get(name, {})).get(
                    "folders", []
                )
                tables[name] = entry | {
                    "folders": [*filter(keeps, existing_folders), *entry["folders"]]
                }
                superseded_folders += [
                    f"{name}/{folder}"
                    for folder in existing_folders
                    if not keeps(folder)
                ]
        return JournalState(state.version + 1, tables, self._marks), superseded_folders

    def _upcoming(self) -> dict[str, dict]:
        state = self.warehouse._current()
        return state.tables | self.changes_to(state)[0].tables

    def _new_load(self, name: str) -> str:
        load_dir = f"load={uuid.uuid4()}"
        (self.warehouse._home / name / load_dir).claim()
        self.loads.append(f"{name}/{load_dir}")
        return load_dir

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: FileFormat,
        partition_by: Sequence[str],
    ) -> str:
        load_dir = self._new_load(name)
        file_format.write(df, f"{self.warehouse.root}/{name}/{load_dir}", partition_by)
        return load_dir

    def _extend(
        self, name: str, entry: dict, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Record an append and compact the table's most recent directories if compaction is due."""
        entry = entry | {
            "appends": self._upcoming().get(name, {}).get("appends", 0) + 1
        }
        written_df = self._record(name, entry, _keep_all)
        if (
            num_folders := _count_folders_to_compact(
                entry["appends"], self.warehouse.compact_every
            )
        ) > 1:
            folders_to_compact = self._upcoming()[name]["folders"][-num_folders:]
            df = self.warehouse._read(name, entry | {"folders": folders_to_compact})
            load_dir = self._write(name, df, FORMATS[entry["format"]], partition_by)
            self._record(
                name,
                entry | {"folders": [load_dir]},
                lambda folder: folder not in folders_to_compact,
            )
        return written_df

    def _record(
        self, name: str, entry: dict, keeps: Callable[[str], bool]
    ) -> DataFrame:
        self._writes.append(_PendingWrite(name, entry, keeps))
        return self.warehouse._read(name, entry)


class _PendingWrite(NamedTuple):
    """A table's staged directories and a predicate selecting which existing directories to retain."""

    table: str
    entry: dict
    keeps: Callable[[str], bool]


def _entry(
    folders: list[str], schema: StructType, file_format: FileFormat = PARQUET
) -> dict:
    return {
        "format": file_format.name,
        "schema": schema.jsonValue(),
        "folders": folders,
    }


def _keep_all(_folder: str) -> bool:
    return True


def _keep_none(_folder: str) -> bool:
    return False


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _count_folders_to_compact(num_appends: int, fanout: int) -> int:
    """Return how many of the most recent directories to compact after ``num_appends`` appends.

    Compaction is tiered: every ``fanout`` directories in one tier merge into one in the next. A table
    therefore has fewer than ``fanout`` directories per tier, and a row is rewritten at most once per tier.
    """
    num_folders = 1
    while fanout > 1 and num_appends % fanout == 0:
        num_appends = num_appends // fanout
        num_folders = num_folders + fanout - 1
    return num_folders


def publish_table(
    df: DataFrame, name: str, output_dir: str | None, **options: Any
) -> DataFrame:
    """Overwrite one table in the warehouse at ``output_dir`` and return the written data."""
    return Warehouse(df.sparkSession, output_dir).replace(name, df, **options)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, counted in a single stage."""
    zero_counts_df = (
        next(iter(tables.values()))
        .sparkSession.range(1)
        .select(explode(lit(list(tables))), lit(0))
    )
    tagged_dfs = [df.select(lit(name), lit(1)) for name, df in tables.items()]
    combined_df = reduce(DataFrame.union, tagged_dfs, zero_counts_df).toDF(
        "table_name", "rows"
    )
    return combined_df.groupBy("table_name").agg(F.sum("rows").alias("row_count"))
