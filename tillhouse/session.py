"""Spark session helpers and the configuration that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# All dates and times are UTC. Skew join optimisation is forced even when it adds a shuffle, because
# one customer or product can account for a third of a feed. Duplicate JSON keys keep the last value.
REQUIRED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so they are not applied to caller-provided sessions.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map=DEFAULT_SPARK_CONF | REQUIRED_SPARK_CONF | (settings or {})
    ).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for consistent results and skew handling to an existing session."""
    for key, value in REQUIRED_SPARK_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup in this block, so each action's files are deleted when it finishes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so stragglers in one do not leave the cluster idle.

    Waits for all tasks to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
