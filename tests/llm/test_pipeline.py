from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import create_df, values
from tests.llm.corpus import (
    make_document,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.sources.storage import materialise


def write_tables(source_dir, docs, labels=(), benchmark=()) -> str:
    documents(docs).write.parquet(f"{source_dir}/documents.parquet")
    create_df("doc_id long, toxic int", labels).write.parquet(
        f"{source_dir}/labels.parquet"
    )
    create_df("item_id long, text string", benchmark).write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    rng = random.Random(11)
    texts = [random_text(rng, 80) for _ in range(300)]
    benchmark_text = random_text(rng, 15)
    toxic_ids = set(range(0, 300, 6))
    # The insults are synthetic test data. The last one is obfuscated and unlabelled.
    for doc_id in toxic_ids:
        texts[doc_id] += " 1d10t, i d i o t" if doc_id == 294 else " idiot, idiot"
    texts[1] = texts[2] = texts[3].upper()
    texts[4] += f" {benchmark_text}"
    rows = [
        make_document(
            doc_id,
            f"Accept cookies\n{text}" if doc_id % 2 else text,
            source=f"site{doc_id % 21}",
        )
        for doc_id, text in enumerate(texts)
    ]
    source_dir = write_tables(
        tmp_path,
        rows,
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(200)],
        [(1, benchmark_text)],
    )

    docs, remaining_ids = documents(rows), set(range(300))
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, set(), {2, 3}, {4}]
    ):
        docs, remaining_ids = (
            materialise(stage(spark, docs, source_dir)),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == documents([]).dtypes
        assert values(docs, "doc_id") == sorted(remaining_ids)
    assert values(docs, "text", "n_chars") == sorted(
        (texts[doc_id], len(texts[doc_id])) for doc_id in remaining_ids
    )
    assert values(corpus_pipeline.run(spark, source_dir), "doc_id") == sorted(
        remaining_ids
    )


def test_keeps_one_copy_of_document_mirrored_by_all_sources(spark, tmp_path):
    rng = random.Random(12)
    mirrored_text = "\n".join(random_text(rng, 20) for _ in range(3))
    docs = documents(
        make_document(doc_id, mirrored_text, source=f"site{doc_id}")
        for doc_id in range(15)
    )
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_dedup):
        docs = materialise(stage(spark, docs, str(tmp_path)))
    assert values(docs, "doc_id", "text", "n_chars") == [
        (0, mirrored_text, len(mirrored_text))
    ]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_and_extra_columns_pass_through_every_stage(
    spark, tmp_path, rows
):
    source_dir = write_tables(tmp_path, [])
    docs = input_df = with_clashing_columns(
        documents(rows), "score", "n_removed", "fingerprint", "hit_words", "ids"
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialise(stage(spark, docs, source_dir))
        assert docs.dtypes == input_df.dtypes
    # Deduplication keeps one of the texts without words and one copy of the duplicate row.
    expected = Counter(row[0] for row in rows) - Counter([None, 31, 32, 2**62])
    assert (
        Counter(row["doc_id"] for row in check_and_drop_clashing_columns(docs))
        == expected
    )
    assert (
        Counter(
            values(packing_stage(spark, docs, source_dir).filter("piece = 0"), "doc_id")
        )
        == expected
    )
