from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.helpers import create_df, values
from tests.llm.corpus import (
    documents,
    random_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.llm.jobs import document_fingerprints
from tillhouse.llm.phrase_fingerprints import (
    DICTIONARY_CHARS,
    fingerprint_to_hex,
    likeness,
    phrase_fingerprint,
    lz78_phrases,
    fingerprint_consecutive_texts,
)


def reference_phrases(text: str) -> set[str]:
    phrases, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in phrases:
            phrases.add(text[start:end])
            start = end
    return phrases


def splitmix64(value: int) -> int:
    """Apply the SplitMix64 finaliser to ``value``."""
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def plain_hash(phrase: str) -> int:
    terminated = phrase.encode() + b"\xff"
    first_block, *other_blocks = (
        int.from_bytes(terminated[pos : pos + 8], "little")
        for pos in range(0, len(terminated), 8)
    )
    mixed_blocks = (
        splitmix64(block + index * 0x9E3779B97F4A7C15)
        for index, block in enumerate(other_blocks, 1)
    )
    return splitmix64(first_block + sum(mixed_blocks)) >> 33


def compute_similarities(pairs: list[tuple[str | None, str | None]]) -> list[float]:
    pairs_df = create_df(
        "number long, a string, b string",
        [(index, *pair) for index, pair in enumerate(pairs)],
    )
    fingerprints_df = pairs_df.select(
        "number", *[phrase_fingerprint(column).alias(column) for column in "ab"]
    )
    return [
        similarity
        for _, similarity in values(
            fingerprints_df.select("number", likeness("a", "b").alias("likeness"))
        )
    ]


def test_lz78_emits_shortest_unseen_phrases():
    assert lz78_phrases("aababcaéaa") == {"a", "ab", "abc", "aé", "aa"}


def test_fingerprint_is_bottom_k_phrase_hashes(corpus):
    docs = with_clashing_columns(documents(corpus)).withColumn(
        "fingerprint", phrase_fingerprint("text")
    )
    rows = check_and_drop_clashing_columns(
        docs.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))
    )
    hash_sets = (
        {plain_hash(phrase) for phrase in reference_phrases(row[1] or "")}
        for row in corpus
    )
    expected = (
        "".join(f"{value:08x}" for value in sorted(hashes)[:128])
        for hashes in hash_sets
    )
    doc_ids = [row[0] for row in corpus]
    assert Counter((row["doc_id"], row["fingerprint"]) for row in rows) == Counter(
        zip(doc_ids, expected)
    )


def test_each_row_includes_next_row_fingerprint(corpus):
    texts = [row[1] for row in corpus]
    versions = [
        (index, text, texts[index - 1], "stale") for index, text in enumerate(texts)
    ]
    versions_df = create_df(
        "number long, text string, draft string, fingerprint string", versions
    )
    result_df = fingerprint_consecutive_texts(
        versions_df.coalesce(1).sortWithinPartitions("number"), "draft", hashes=16
    )
    fingerprints = [
        sorted({*map(plain_hash, reference_phrases(text or ""))})[:16] for text in texts
    ]
    expected = zip(
        range(len(texts)),
        fingerprints,
        fingerprints[-1:] + fingerprints,
        [*fingerprints[1:], None],
    )
    assert result_df.columns == [
        "number",
        "fingerprint",
        "draft_fingerprint",
        "next_fingerprint",
    ]
    assert [tuple(row) for row in result_df.collect()] == list(expected)


def test_similarity_is_exact_for_short_texts():
    pairs = [("abc", "abd"), ("abc", "abc"), ("abc", "xyz"), ("abc", ""), ("", None)]
    assert compute_similarities(pairs) == [0.5, 1.0, 0.0, 0.0, 1.0]


def test_phrase_can_end_with_any_character():
    pairs = [
        ("aa\x00", "a"),
        ("aaÿ", "a"),
        ("\x00" * 6, "\x00\x00\x00b"),
        ("😀" * 10, "😀" * 6),
    ]
    assert compute_similarities(pairs) == [0.5, 0.5, 0.5, 0.75]


def test_similarity_approximates_jaccard_index_of_phrase_sets():
    rng = random.Random(6)
    text = random_text(rng, 4000)
    other_text = random_text(rng, 4000, "sch ei en ung ber zu ach ö")
    pairs = [
        (
            text,
            text[: len(text) * tenths // 10]
            + other_text[len(other_text) * tenths // 10 :],
        )
        for tenths in range(11)
    ]
    exact_jaccard = [
        len(reference_phrases(a) & reference_phrases(b))
        / len(reference_phrases(a) | reference_phrases(b))
        for a, b in pairs
    ]
    assert compute_similarities(pairs) == pytest.approx(exact_jaccard, abs=0.13)


def test_text_beyond_dictionary_limit_affects_fingerprint():
    rng = random.Random(7)
    prefix = random_text(rng, 1_000_000)[:DICTIONARY_CHARS]
    assert (
        0.2
        < compute_similarities(
            [(prefix, prefix + random_text(rng, 500_000, "sch ei en ung ber zu ach ö"))]
        )[0]
        < 0.8
    )


def test_job_fingerprints_every_document(spark, small_source):
    fingerprints_df = document_fingerprints(spark, small_source).filter(
        "size(fingerprint) > 0"
    )
    assert values(fingerprints_df, "doc_id") == list(range(200))
