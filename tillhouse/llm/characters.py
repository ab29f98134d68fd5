"""Code point arrays for text, and character n-gram models trained on the words of a corpus."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BIT_MASKS,
    flatten_strings,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    mix64,
    concat_ranges,
    substrings,
)
from tillhouse.llm.tasks import Batches, map_batches, rebatch_by_text_size

BOUNDARY = ord(" ")
LETTER_PATTERN = r"[\p{L}\p{M}]"
# A context packs a word's preceding symbols into a uint64, most recent in the low bits. It starts as BOUNDARY.
MAX_ORDER = 5
_SYMBOL_BITS = 16
# Pseudo-count: the number of context occurrences that carry the same weight as the next lower-order estimate.
_SMOOTHING = 4
_UNSEEN_PROBABILITY = 1e-4


def code_point_ranges(pattern: str) -> Iterator[slice]:
    """Yield the code point ranges that match a regex character class."""
    return (
        slice(*match.span())
        for match in regex.finditer(f"{pattern}+", _all_characters())
    )


@cache
def _all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, for a regex character class."""
    matches = np.zeros(sys.maxunicode + 1, bool)
    for code_point_range in code_point_ranges(pattern):
        matches[code_point_range] = True
    return matches


@dataclass(frozen=True)
class CodePointStrings:
    """Strings stored as a flat array of code points, with each string's start offset and a final end offset."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def lower_case(cls, texts: pa.Array) -> CodePointStrings:
        """Lowercase the texts and convert them to code points, preserving character positions."""
        data, _ = flatten_strings(pc.utf8_lower(texts))
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        return cls(code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        data = self.points.astype("<u4").tobytes().decode("utf-32-le").encode()
        byte_widths = (
            1
            + (self.points >= 0x80).astype(np.uint8)
            + (self.points >= 0x800)
            + (self.points >= 0x10000)
        )
        offsets = lengths_to_offsets(byte_widths)[self.offsets].astype(np.int32)
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )


class Tokens:
    """Token spans over a batch of texts, dictionary-encoded so that each distinct token is processed once.

    The value of token ``i`` is entry ``codes[i]`` of the dictionary ``spellings``. Text ``j`` contains
    the tokens from ``firsts[j]`` up to but excluding ``firsts[j + 1]``.
    """

    def __init__(self, texts: CodePointStrings, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = starts, ends
        self.firsts = np.searchsorted(starts, texts.offsets)
        encoded = substrings(texts.points, starts, ends).dictionary_encode()
        data, offsets = flatten_strings(encoded.dictionary)
        self.codes = encoded.indices.to_numpy()
        self.spellings = CodePointStrings(
            data.view(texts.points.dtype), offsets // texts.points.itemsize
        )

    @classmethod
    def words(cls, texts: CodePointStrings) -> Tokens:
        """Tokenize the texts into runs of letters."""
        return cls(
            texts,
            *find_runs(character_class(LETTER_PATTERN)[texts.points], texts.offsets),
        )

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return parent_indices(np.diff(self.firsts))


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to 16-bit symbols. Those above U+FFFF share the surrogate range, which valid text never uses."""
    return np.where(
        code_points >> _SYMBOL_BITS, 0xD800 + code_points % 0x800, code_points
    ).astype(np.uint64)


def advance_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Append one symbol to each context, resetting the context at a word boundary."""
    return np.where(symbols == BOUNDARY, symbols, contexts << _SYMBOL_BITS | symbols)


def extract_char_ngrams(words: CodePointStrings) -> tuple[np.ndarray, np.ndarray]:
    """Return the context and symbol for every letter of each word, and for its trailing boundary."""
    symbols = to_symbols(np.insert(words.points, words.offsets[1:], BOUNDARY))
    contexts = np.zeros_like(symbols)
    for lag in range(MAX_ORDER - 1):
        contexts |= np.roll(symbols, lag + 1) << _SYMBOL_BITS * lag
    context_lengths = np.minimum(concat_ranges(1, words.lengths + 1), MAX_ORDER - 1)
    return contexts & LOW_BIT_MASKS[_SYMBOL_BITS * context_lengths], symbols


def _ngram_bucket(
    contexts: np.ndarray, symbols: np.ndarray, num_buckets: int
) -> np.ndarray:
    return (
        (mix64(contexts * GOLDEN_GAMMA + symbols) >> 32) * np.uint64(num_buckets) >> 32
    ).view(np.int64)


def _context_suffixes(
    contexts: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray | slice, np.ndarray]]:
    """For each length from 1 to ``order - 1``, yield the indices and suffixes of the contexts at least that long."""
    for length in range(1, order):
        indices = (
            np.flatnonzero(contexts >> _SYMBOL_BITS * (length - 1))
            if length > 1
            else slice(None)
        )
        yield indices, contexts[indices] & LOW_BIT_MASKS[_SYMBOL_BITS * length]


@dataclass(frozen=True)
class CharNgramModel:
    """Interpolated character n-gram models, one per column of ``counts``.

    N-grams are hashed into buckets, one per row, so the model covers the full corpus at a fixed size.
    The last row holds the total symbol count.
    """

    counts: np.ndarray
    order: int

    def add(
        self, words: CodePointStrings, frequencies: np.ndarray, column: int = 0
    ) -> None:
        """Add each word's n-grams to the counts, weighted by the word's frequency."""
        contexts, symbols = extract_char_ngrams(words)
        frequencies = np.repeat(frequencies, words.lengths + 1).astype(
            self.counts.dtype
        )
        counts = self.counts[:, column]
        num_buckets = len(self.counts) - 1
        counts[-1] += frequencies.sum()
        np.add.at(
            counts, _ngram_bucket(np.uint64(0), symbols, num_buckets), frequencies
        )
        for indices, suffixes in _context_suffixes(contexts, self.order):
            np.add.at(
                counts,
                _ngram_bucket(suffixes, symbols[indices], num_buckets),
                frequencies[indices],
            )

    def log_chances(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the log probability of each symbol given its context, under each model."""
        probs = self._seen(np.uint64(0), symbols) + _SMOOTHING * _UNSEEN_PROBABILITY
        probs /= self.counts[-1] + _SMOOTHING
        for indices, suffixes in _context_suffixes(contexts, self.order):
            context_counts = self._seen(
                suffixes >> _SYMBOL_BITS, suffixes & LOW_BIT_MASKS[_SYMBOL_BITS]
            )
            ngram_counts = np.minimum(
                self._seen(suffixes, symbols[indices]), context_counts
            )
            probs[indices] = (ngram_counts + _SMOOTHING * probs[indices]) / (
                context_counts + _SMOOTHING
            )
        return np.log(np.maximum(probs, np.finfo(probs.dtype).tiny))

    def word_log_chances(self, words: CodePointStrings) -> np.ndarray:
        """Return the log probability of each word under each model."""
        return np.add.reduceat(
            self.log_chances(*extract_char_ngrams(words)),
            lengths_to_offsets(words.lengths + 1)[:-1],
        )

    def _seen(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self.counts.take(
            _ngram_bucket(contexts, symbols, len(self.counts) - 1), axis=0
        )


def aggregate_counts(
    texts: DataFrame,
    shape: tuple[int, int],
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Build a count table over all rows. Each task fills its own with ``update_counts``; Spark sums them by cell."""

    def count_partition(batches: Batches) -> Batches:
        table = np.zeros(shape, np.int64)
        for batch in rebatch_by_text_size(batches):
            update_counts(table, batch)
        cells = np.flatnonzero(table)
        yield pa.record_batch(
            {"cell": cells.astype(np.int32), "count": table.ravel()[cells]}
        )

    totals_df = (
        map_batches(texts, count_partition, "cell int, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    cells, counts = totals_df.toArrow().columns
    table = np.zeros(shape, np.float32)
    table.flat[cells.to_numpy()] = counts.to_numpy()
    return table
