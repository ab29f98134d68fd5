"""Access to the cluster's shared storage through the Hadoop file system that Spark is configured with."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_copies: ContextVar[list[Location]] = ContextVar("scoped_copies")
_own_folders: set[str] = set()


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.url = str(url).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.url)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.url}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URL, in the form Spark uses when reporting file paths."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def claim(self) -> Location:
        """Register this directory as owned by this application before creating it. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.url)
        _own_folders.add(self.url)
        return self

    def remove_if_own(self) -> None:
        """Delete this path if this application claimed it or its direct parent; otherwise do nothing."""
        if {self.url, self.url.rpartition("/")[0]} & _own_folders:
            self._files.delete(self._path, True)
            _own_folders.discard(self.url)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Location) -> bool:
        """Move this path to ``target`` unless ``target`` already exists. Return whether the move succeeded."""
        self._files.mkdirs(target._path.getParent())
        return not target.exists() and self._files.rename(self._path, target._path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = Location(spark, Path(tempfile.mkdtemp(prefix="tillhouse-")).as_uri())
    temp_dir._files.deleteOnExit(temp_dir._path)
    sc.setCheckpointDir(temp_dir.url)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def write_shared_temp_file(
    spark: SparkSession, purpose: str, suffix: str, content: bytes
) -> str:
    """Write a temporary file to shared storage and return its URL. It is deleted when the application exits."""
    temp_file = Location(spark, new_temp_path(spark, purpose) + suffix)
    temp_file.write_bytes(content)
    temp_file._files.deleteOnExit(temp_file._path)
    return temp_file.absolute()


def materialise(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to temporary Parquet and read it back, truncating lineage in a way that survives executor loss.

    Unlike a checkpoint, the Parquet copy supports column pruning and has size statistics that Spark
    can use to choose a join strategy. The copy is deleted when the application exits.
    """
    spark = df.sparkSession
    temp_dir = Location(spark, new_temp_path(spark, "intermediate"))
    df.write.partitionBy(*partition_by).parquet(temp_dir.url)
    temp_dir._files.deleteOnExit(temp_dir._path)
    _scoped_copies.get([]).append(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir.url)


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """Delete the copies ``materialise`` writes inside this block when it exits, for long-running applications."""
    temp_dirs: list[Location] = []
    token = _scoped_copies.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_copies.reset(token)
        for temp_dir in temp_dirs:
            temp_dir._files.cancelDeleteOnExit(temp_dir._path)
            temp_dir._files.delete(temp_dir._path, True)
