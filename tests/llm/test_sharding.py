from __future__ import annotations

import zlib
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.helpers import get_final_plan, collect_rows, read_source_rows, values
from tests.llm.corpus import (
    documents,
    docs_from_texts,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.llm.jobs import shard_documents
from tillhouse.llm.sharding import assign_shards


def test_shards_are_contiguous_balanced_and_gapless(corpus):
    sharded_df = assign_shards(
        with_clashing_columns(documents(corpus), "size", "Shard", "slot"), 7
    )
    rows = sorted(
        check_and_drop_clashing_columns(sharded_df), key=itemgetter("shard", "slot")
    )
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(corpus)
    sort_keys = [(row["doc_id"] is not None, row["doc_id"] or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)

    byte_offset = 0
    total_bytes = sum(row["size"] for row in rows)
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        for slot, row in enumerate(shard_rows):
            assert row["size"] == len((row["text"] or "").encode()) + 8
            assert (shard, row["slot"]) == (
                (2 * byte_offset + row["size"]) * 7 // (2 * total_bytes),
                slot,
            )
            byte_offset += row["size"]


def test_document_is_assigned_to_shard_containing_its_midpoint():
    sharded_df = assign_shards(docs_from_texts(["a" * 2, "é" * 16, None, "b" * 14]), 2)
    assert values(sharded_df, "doc_id", "size", "shard", "slot") == [
        (0, 10, 0, 0),
        (1, 40, 0, 1),
        (2, 8, 1, 0),
        (3, 22, 1, 1),
    ]


@pytest.mark.parametrize("text", ["string(id)", "'one text'"])
def test_skewed_ids_and_rows_are_spread_across_partitions_without_python_udfs(
    spark, configure, text
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(30_000).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS doc_id", f"{text} AS text"
    )
    sharded_df = assign_shards(docs, 24)
    assert (
        max(values(sharded_df.groupBy(spark_partition_id()).count(), "count")) < 10_000
    )
    shard_stats = values(
        sharded_df.groupBy("shard").agg(
            count("*"), count_distinct("slot"), F.max("slot") + 1
        )
    )
    assert len(shard_stats) == 24 and all(
        row_count == distinct_slots == end_slot
        for _, row_count, distinct_slots, end_slot in shard_stats
    )
    assert "Python" not in get_final_plan(sharded_df)


def test_job_writes_shards_matching_manifest(spark, small_source, output):
    manifest = collect_rows(shard_documents(spark, small_source, output_dir=output))
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in read_source_rows(small_source, "documents")
    }
    assert {row["doc_id"]: row["text_crc32"] for row in manifest} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts_by_id.items()
    }
    written_rows = pq.read_table(f"{output}/shard=3").to_pylist()
    assert [
        (slot, row["doc_id"], row["text"]) for slot, row in enumerate(written_rows)
    ] == sorted(
        (row["slot"], row["doc_id"], texts_by_id[row["doc_id"]])
        for row in manifest
        if row["shard"] == 3
    )


def test_rejects_zero_shards():
    with pytest.raises(ValueError):
        assign_shards(docs_from_texts(["a"]), 0)
