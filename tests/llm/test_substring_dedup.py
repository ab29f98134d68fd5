from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows, values
from tests.llm.corpus import (
    documents,
    docs_from_texts,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.documents import document_key
from tillhouse.llm.jobs import repeated_passage_removal
from tillhouse.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(rows: Iterable[tuple], width: int) -> Counter:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    windows = [
        [b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for _, words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = Counter()
    for (doc_id, words), doc_windows in zip(tokenized, windows):
        removed = {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        cleaned_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id, len(words), len(removed), cleaned_text] += 1
    return results


def summarize_rows(rows: list[dict]) -> Counter:
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            b" ".join((row["text"] or "").encode().split()),
        )
        for row in rows
    )


def texts_with_shared_passage(count: int) -> list[str]:
    rng = random.Random(5)
    shared_passage = random_text(rng, 33)
    return [
        f"{random_text(rng, 12)} {shared_passage} {random_text(rng, 12)}"
        for _ in range(count)
    ]


def test_removal_matches_brute_force_reference(corpus):
    cleaned = remove_repeated_passages(
        with_clashing_columns(documents(corpus), "n_words", "start", "bucket")
    )
    assert summarize_rows(
        check_and_drop_clashing_columns(cleaned)
    ) == reference_substring_dedup(corpus, 35)


@pytest.mark.parametrize("width", [1, 2, 7, 12, 35])
def test_small_buckets_and_skewed_minimisers_do_not_affect_results(width, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(width)
    small_vocab_texts = [
        " ".join(rng.choices(["a", "b", "longer-word-1", "longer-word-2"], k=90))
        for _ in range(150)
    ]
    texts = (
        texts_with_shared_passage(300) + small_vocab_texts + small_vocab_texts[:3] * 60
    )
    cleaned = remove_repeated_passages(
        docs_from_texts(texts).repartition(3), width, bucket_bytes=2000
    )
    assert summarize_rows(collect_rows(cleaned)) == reference_substring_dedup(
        enumerate(texts), width
    )


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    batch = (
        docs_from_texts(["a b c d", "x b c d", "a b c e"])
        .select(document_key().alias("key"), "text")
        .toArrow()
    )
    strings, origins, _ = substring_dedup._SuperKmerSplitter(3).super_kmers(
        batch.combine_chunks().to_batches()[0]
    )
    expected = substring_dedup._find_repeated_windows(strings, origins, 3)
    monkeypatch.setattr(
        substring_dedup._WordOffsets,
        "hashes",
        lambda words: words.starts.astype("uint64") * 0,
    )
    assert substring_dedup._find_repeated_windows(strings, origins, 3) == expected
    assert len(expected) == 4


def test_balanced_splitter_reduces_skew_from_shared_passage():
    texts = docs_from_texts(texts_with_shared_passage(3000)).select(
        document_key().alias("key"), "text"
    )
    baseline = substring_dedup._SuperKmerSplitter(35)
    balanced = substring_dedup._build_balanced_splitter(texts, 35, 50_000)
    (max_before,), (max_after,) = (
        substring_dedup._shuffle_bytes_by_minimiser(texts, splitter)
        .agg(F.max("bytes"))
        .first()
        for splitter in (baseline, balanced)
    )
    assert max_after < 100_000 < max_before / 4


def test_preserves_whitespace_in_remaining_text():
    docs = docs_from_texts(
        [" one\ta b\nc  two\n\na b c", "a b c\n", "a B c", "no no no no", None]
    )
    assert values(
        remove_repeated_passages(docs, 3), "doc_id", "text", "removed_spans"
    ) == [
        (0, " one\ttwo\n\n", [{"start": 1, "end": 4}, {"start": 5, "end": 8}]),
        (1, "", [{"start": 0, "end": 3}]),
        (2, "a B c", []),
        (3, "", [{"start": 0, "end": 4}]),
        (4, None, []),
    ]


def test_job_outputs_sha256_of_remaining_words(spark, tmp_path):
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 100_000]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (*fields, sha256(cleaned_text).hexdigest())
        for *fields, cleaned_text in reference_substring_dedup(rows, 35).elements()
    ]
    assert Counter(values(repeated_passage_removal(spark, str(tmp_path)))) == Counter(
        expected
    )
