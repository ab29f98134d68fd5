from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import get_final_plan, create_df, read_source_rows, values
from tests.llm.corpus import (
    documents,
    docs_from_texts,
    edge_case_rows,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.jobs import benchmark_contamination
from tillhouse.llm.wu_manber import PatternSet

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for pos in range(max(len(words) - 9, bool(words))):
            ngram_index[words[pos : pos + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for words in map(words_of, texts):
        spans = [
            (pos, pos + size)
            for size in ngram_sizes
            for pos in range(len(words) - size + 1)
        ]
        hits = [(start, end) for start, end in spans if words[start:end] in ngram_index]
        item_ids = {
            item_id for start, end in hits for item_id in ngram_index[words[start:end]]
        } - {None}
        results.append(
            (
                len(words),
                tuple(sorted({pos for hit in hits for pos in range(*hit)})),
                tuple(sorted(item_ids)),
            )
        )
    return results


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", max_size=200),
    st.integers(1, 9),
    st.lists(st.tuples(st.integers(0, 200), st.integers(1, 90))),
)
def test_wu_manber_finds_every_occurrence(base_text, repeats, spans):
    text = base_text.encode() * repeats
    patterns = [
        text[start : start + length] or b"c" * length for start, length in spans
    ]
    offsets = lengths_to_offsets(np.array([len(pattern) for pattern in patterns], int))
    matches = PatternSet(b"".join(patterns), offsets[:-1], offsets[1:]).find(text)
    assert sorted(zip(*matches)) == [
        (pos, index)
        for pos in range(len(text))
        for index, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]


@pytest.mark.parametrize("portion_bytes", [2**23, 5000])
def test_contamination_matches_brute_force_reference(corpus, data_dir, portion_bytes):
    items = [
        tuple(row.values())
        for row in read_source_rows(f"{data_dir}/sf0.01", "benchmark")
    ]
    excerpt = max((row[1] or "" for row in edge_case_rows()), key=len)[-300:]
    items += [(900, excerpt), (900, excerpt), (901, excerpt[100:])]
    items += [(902, "WORD!"), (None, "ha ha"), (903, None), (904, "?")]
    docs = with_clashing_columns(documents(corpus), "n_words", "item_ids")
    rows = check_and_drop_clashing_columns(
        find_contamination(
            docs, create_df(BENCHMARK_SCHEMA, items), portion_bytes=portion_bytes
        )
    )
    actual = [
        (
            row["doc_id"],
            (row["n_words"], tuple(row["hit_words"]), tuple(row["item_ids"])),
        )
        for row in rows
    ]
    expected = zip(
        (row[0] for row in corpus),
        reference_contamination([row[1] for row in corpus], items),
    )
    assert Counter(actual) == Counter(expected)


def test_ngrams_match_whole_words_within_one_document():
    benchmark_df = create_df(BENCHMARK_SCHEMA, [(1, "one two three four"), (2, "Été")])
    docs = docs_from_texts(
        [
            "x ONE, two--three!",
            "one two",
            "three",
            "alone two three",
            "été",
            "Été two three four",
        ]
    )
    contamination_df = find_contamination(docs, benchmark_df, window_words=3)
    assert values(contamination_df, "doc_id", "hit_words", "item_ids") == [
        (0, [1, 2, 3], [1]),
        *[(doc_id, [], []) for doc_id in (1, 2, 3, 4)],
        (5, [0, 1, 2, 3], [1, 2]),
    ]
    assert "Exchange" not in get_final_plan(contamination_df)
    clean_df = drop_contaminated(
        with_clashing_columns(docs, "n_words"), benchmark_df, window_words=3
    )
    assert [
        (row["doc_id"], row["n_words"])
        for row in check_and_drop_clashing_columns(clean_df)
    ] == [(doc_id, "n_words") for doc_id in (1, 2, 3, 4)]


def test_empty_benchmark_produces_no_matches():
    assert values(
        find_contamination(docs_from_texts(["a b"]), create_df(BENCHMARK_SCHEMA, [])),
        "n_words",
        "hit_words",
    ) == [(2, [])]


def test_job_hashes_item_ids_in_lexicographic_order(spark, small_source):
    items = [tuple(row.values()) for row in read_source_rows(small_source, "benchmark")]
    expected = reference_contamination(
        [row["text"] for row in read_source_rows(small_source, "documents")], items
    )
    assert values(benchmark_contamination(spark, small_source)) == [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (n_words, hits, item_ids) in enumerate(expected)
    ]
