from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import create_df, collect_rows, read_source_rows, values
from tests.llm.corpus import (
    documents,
    docs_from_texts,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.llm import tokenising
from tillhouse.llm.jobs import packed_pieces, read_tokenizer
from tillhouse.llm.packing import assemble_sequences, pack_pieces, plan_slots
from tillhouse.llm.tokenising import tokenize_into_pieces

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_token_pieces(
    rows: Iterable[tuple], tokenizer_json: str, capacity: int
) -> Counter:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, (start, end) in enumerate(
            pairwise([0, *sorted(range(len(ids), 0, -capacity))])
        ):
            pieces[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1
    return pieces


def reference_best_fit(lengths: Iterable[int], capacity: int) -> list[int]:
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence lengths."""
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in bin_loads if load + length <= capacity), default=0
        ):
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def check_and_get_sequence_lengths(
    placements: Iterable[tuple[int, int, int]],
) -> list[int]:
    """Assert that (sequence ID, offset, length) rows have no overlaps or gaps; return the sorted sequence lengths."""
    sequence_lengths = []
    for sequence_id, pieces in groupby(sorted(placements), itemgetter(0)):
        _, offsets, lengths = zip(*pieces)
        assert (sequence_id, offsets) == (
            len(sequence_lengths),
            (0, *accumulate(lengths[:-1])),
        )
        sequence_lengths.append(sum(lengths))
    return sorted(sequence_lengths)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + sequence_index,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 24)
        for rank in range(slots.last_rank - slots.first_rank + 1)
        for sequence_index, slot_index in [divmod(rank, slots.per_sequence)]
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert check_and_get_sequence_lengths(placements) == reference_best_fit(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 10 * 2048
    )


def test_documents_round_trip_through_packed_sequences(corpus):
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(corpus), "pieces", "ids"),
        read_tokenizer(),
        512,
        0,
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df, "rank", "offset"), 512)
    rows = check_and_drop_clashing_columns(packed_df)
    assert Counter(tuple(row.values())[:5] for row in rows) == reference_token_pieces(
        corpus, read_tokenizer(), 512
    )
    sequence_lengths = check_and_get_sequence_lengths(
        map(itemgetter("sequence_id", "offset", "length"), rows)
    )
    assert sequence_lengths == reference_best_fit((row["length"] for row in rows), 512)
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in rows
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_around_whitespace(name):
    rng = random.Random(3)
    whitespace = "     \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\x00\x7f"
    fragments = [*whitespace, "<|endoftext|>", *"a the 's ' 12 é я 語 😀 ! <".split()]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}")
    actual = values(
        tokenize_into_pieces(docs_from_texts(texts), tokenizer_json, 100, 0)
    )
    assert Counter(actual) == reference_token_pieces(
        enumerate(texts), tokenizer_json, 100
    )


def test_token_ids_are_independent_of_word_cache_state(monkeypatch):
    monkeypatch.setattr(tokenising, "_CACHED_WORDS", 20)
    rng = random.Random(4)
    tokenizer_json = read_tokenizer()
    encoder = tokenising._CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch_size, text_length in [
        (1, 0),
        (3, 5),
        (0, 0),
        (200, 12),
        (1, 0),
        (200, 12),
        (5, 1),
    ]:
        texts = [
            "".join(rng.choices("  abé\n", k=text_length)) for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_only_first_piece_of_split_document_is_partial():
    pieces_df = tokenize_into_pieces(
        docs_from_texts([" a" * 3, " a" * 4, " a" * 7, None]), read_tokenizer(), 4, 0
    )
    expected = [(0, 0, 4), (1, 0, 1), (1, 1, 4), (2, 0, 4), (2, 4, 4), (3, 0, 1)]
    assert values(pieces_df, "doc_id", "start", "length") == expected


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        pack_pieces(create_df(PIECE_SCHEMA, [(1, 0, length)]), 8)


def test_job_outputs_checksum_for_each_piece(spark, small_source):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_source_rows(small_source, "documents")
    ]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_token_pieces(texts, read_tokenizer(), 2048)
    ]
    assert sorted(
        tuple(row.values())[:5]
        for row in collect_rows(packed_pieces(spark, small_source))
    ) == sorted(expected)
