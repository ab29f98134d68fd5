from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import write_source
from tests.roughen import write_dirty_source
from tillhouse.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_source(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session", params=["sample", "rough", "empty"])
def source(request, data_dir, tmp_path_factory) -> str:
    """Return a source directory of sample tables, a dirty copy with skewed keys and edge cases, or empty tables."""
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    if request.param == "rough":
        return write_dirty_source(
            f"{data_dir}/sf0.01", tmp_path_factory.mktemp("rough")
        )
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark config for one test and restore the original values afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
