"""Tests for warehouse publishing: the state visible to readers after a success, a failure or a rerun."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import utc_timestamp, create_df, read_part_files, values
from tillhouse.session import run_concurrently
from tillhouse.sources import storage
from tillhouse.sources.formats import CSV, JSON
from tillhouse.sources.schemas import MissingColumnsError
from tillhouse.sources.sharding import ShardedTable
from tillhouse.sources.storage import new_temp_path, materialise, short_lived_copies
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, output) -> Warehouse:
    return Warehouse(spark, output)


def test_failed_release_leaves_tables_and_progress_markers_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="disk on fire"), warehouse.release() as release:
        release.mark("progress", 1)
        release.replace("numbers", spark.range(5))
        release.replace(
            "others", spark.sql("SELECT CAST(raise_error('disk on fire') AS INT) AS id")
        )
    assert (warehouse.tables(), warehouse.mark("progress")) == (["numbers"], None)
    assert (
        values(warehouse.read("numbers"), "id")
        == values(spark.table("analytics.numbers"), "id")
        == [0, 1]
    )
    assert warehouse.superseded() == []


def test_rebuilding_table_from_itself_keeps_previous_version(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(2))
    (original_folder,) = warehouse.folders("numbers")
    warehouse.replace("numbers", original_df.selectExpr("id + 10 AS id"))
    assert (values(original_df, "id"), values(warehouse.read("numbers"), "id")) == (
        [0, 1],
        [10, 11],
    )
    assert warehouse.superseded() == [original_folder]


def test_empty_result_overwrites_table_unless_skip_empty_is_set(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    assert warehouse.replace("numbers", spark.range(0), skip_empty=True).isEmpty()
    assert warehouse.read("numbers").count() == 2
    warehouse.replace("numbers", spark.range(0))
    assert warehouse.read("numbers").isEmpty()


def test_append_preserves_column_order_and_existing_files(warehouse):
    with warehouse.release() as release:
        release.append("feed", create_df("id int, name string", [(1, "a")]), CSV)
    with warehouse.release() as release:
        release.append("feed", create_df("name string, id int", [("b", 2)]), CSV)
        with pytest.raises(MissingColumnsError, match="name"):
            release.append("feed", create_df("id int", [(3,)]), CSV)
    assert [read_part_files(folder) for folder in warehouse.folders("feed")] == [
        "id,name\n1,a\n",
        "id,name\n2,b\n",
    ]


def test_divide_routes_each_row_to_exactly_one_table(warehouse):
    for batch in [(1, ""), (2, None)], [(3, "bad")], []:
        with warehouse.release() as release:
            release.divide(
                create_df("id int, reasons string", batch), "good", "bad", append=True
            )
    assert (values(warehouse.read("good")), values(warehouse.read("bad"))) == (
        [(1,), (2,)],
        [(3, "bad")],
    )
    assert values(warehouse.spark.read.parquet(f"{warehouse.root}/bad"), "id") == [3]
    assert (
        values(warehouse.read_by_name("good")) == [(1,), (2,)]
        and warehouse.superseded() == []
    )


def test_concurrent_releases_are_all_committed(spark, output):
    def commit_marker(job_id):
        with Warehouse(spark, output).release() as release:
            release.mark(f"job {job_id}", job_id)

    run_concurrently(spark, *[partial(commit_marker, job_id) for job_id in range(19)])
    assert [
        Warehouse(spark, output).mark(f"job {job_id}") for job_id in range(19)
    ] == list(range(19))


def test_commits_from_same_snapshot_do_not_lose_updates(spark, warehouse, monkeypatch):
    shared_snapshot = warehouse._current()
    with monkeypatch.context() as patcher:
        patcher.setattr(Warehouse, "_current", lambda _: shared_snapshot)
        for name in "first", "second":
            Warehouse(spark, warehouse.root).replace(name, spark.range(1))
    assert warehouse.tables() == ["first", "second"]
    assert (
        len({file.parent for file in Path(warehouse.root).glob("_releases/*/*.json")})
        == 2
    )


def test_last_write_wins_when_jobs_publish_same_table(spark, warehouse):
    for row_count, other_tables in enumerate([{}, {"other": spark.range(1)}] * 2):
        warehouse.replace_all({"shared": spark.range(row_count)} | other_tables)
        assert (
            warehouse.read("shared").count()
            == spark.table("analytics.shared").count()
            == row_count
        )


def test_tables_can_be_registered_in_another_catalog_schema(spark, tmp_path):
    df = create_df("id int, day string", [(1, "007"), (2, None)])
    Warehouse(spark, f"{tmp_path}/it's here").replace("days", df, partition_by=["id"])
    Warehouse(spark, f"{tmp_path}/it's here", schema="elsewhere").expose()
    assert (
        spark.table("elsewhere.days").dtypes,
        values(spark.table("elsewhere.days")),
    ) == (df.dtypes, values(df))


def test_compaction_bounds_folder_count_across_appends(spark, output):
    warehouse = Warehouse(spark, output, compact_every=3, keep_releases=0)
    for i in range(19):
        with warehouse.release() as release:
            release.append("log", spark.range(i, i + 1, numPartitions=1))
        assert (
            len(list(Path(output, "log").iterdir()))
            == len(warehouse.folders("log"))
            <= 5
        )
    assert (
        values(warehouse.read("log"), "id")
        == values(warehouse.read_by_name("log"), "id")
        == list(range(19))
    )


def test_retention_keeps_recent_versions_and_versions_from_other_applications(
    spark, output, monkeypatch
):
    warehouse, version_folders = Warehouse(spark, output, keep_releases=1), []
    for row_count in range(4):
        if row_count == 1:
            monkeypatch.setattr(storage, "_own_folders", set())
        warehouse.replace("numbers", spark.range(row_count))
        version_folders += warehouse.folders("numbers")
    assert [Path(folder).exists() for folder in version_folders] == [
        True,
        False,
        True,
        True,
    ]


def test_csv_round_trips_with_minimal_quoting(warehouse):
    texts = [" outer ", "a,b", 'say "hi"', "two\r\nlines", "Zoë\\", None]
    written_df = warehouse.replace(
        "texts",
        create_df("id int, text string", enumerate(texts)).coalesce(1),
        file_format=CSV,
    )
    assert values(written_df) == list(enumerate(texts))
    expected = (
        'id,text\n0, outer \n1,"a,b"\n2,"say ""hi"""\n3,"two\r\nlines"\n4,Zoë\\\n5,\n'
    )
    assert read_part_files(*warehouse.folders("texts")) == expected


def test_json_preserves_nulls_and_writes_iso_timestamps(warehouse):
    warehouse.replace(
        "times",
        create_df(
            "moment timestamp, note string", [(utc_timestamp("2025-07-01"), None)]
        ),
        file_format=JSON,
    )
    assert json.loads(read_part_files(*warehouse.folders("times"))) == {
        "moment": "2025-07-01T00:00:00.000000Z",
        "note": None,
    }


def test_reading_unknown_table_raises(warehouse):
    with pytest.raises(LookupError, match="nothing"):
        warehouse.read("nothing")


def test_materialise_uses_shared_dir_and_cleans_up_only_scoped_copies(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    persistent_dir = get_data_dir(materialise(spark.range(1)))
    with short_lived_copies():
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_data_dir(materialise(spark.range(1)))
        )
        assert scoped_dir.exists()
    assert persistent_dir.exists() and not scoped_dir.exists()
    assert (
        persistent_dir.parent
        == Path(new_temp_path(spark, "any").removeprefix("file:")).parent
    )


def test_temp_path_on_cluster_requires_checkpoint_dir():
    # Stub of a SparkSession running on a cluster.
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(cluster_session, "trial")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs://shared/"
    assert new_temp_path(cluster_session, "trial").startswith("hdfs://shared/trial-")


def test_merge_rewrites_only_affected_shards(spark, warehouse):
    sharded_table = ShardedTable("numbers", "id", ids_per_range=10, shards=4)

    def merge_rows(new_df):
        with warehouse.release() as release:
            sharded_table.merge(
                release,
                new_df,
                new_df.schema,
                lambda existing_df: existing_df.union(new_df).distinct(),
            )
        return set(warehouse.folders("numbers"))

    assert (
        merge_rows(spark.range(0)) == set() and sharded_table.read(warehouse).isEmpty()
    )
    folders_before = merge_rows(spark.range(-5, 25))
    folders_after = merge_rows(spark.range(22, 28))
    assert (
        len(folders_before),
        len(folders_after),
        len(folders_before & folders_after),
    ) == (4, 4, 3)
    assert values(sharded_table.read(warehouse), "id") == list(range(-5, 28))
