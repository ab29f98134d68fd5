"""Multi-pattern byte string search (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994).

A window as long as the shortest pattern slides over the text. Its last block of bytes is looked up in
a shift table, which gives how far the window can advance without missing a match. When the shift is
zero, the hashes of that block and of the window's prefix select a bucket of candidate patterns, which
are verified against the text. Large buckets, which occur when many patterns share a prefix (e.g.
templated questions), use binary search.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow.compute as pc

from tillhouse.llm.arrays import GOLDEN_GAMMA, LOW_BIT_MASKS, sliding_uint64, substrings

# Patterns are grouped by length, so that one short pattern does not limit the shift for all of them.
_LENGTH_CLASSES = (8, 20)
_LONGEST_WINDOW = 64
_MAX_HASH_TABLE_BITS = 24
# Each segment of this many bytes has its own window, and NumPy advances all windows in one vectorized step.
_STRIDE = 512
_SMALL_BUCKET_SIZE = 16


class PatternSet:
    """A searchable set of non-empty patterns, each given as a slice ``source[start:end]``."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self._source = source
        self._starts = starts
        self._ends = ends
        self._longest = (ends - starts).max(initial=0)
        data = np.frombuffer(source, np.uint8)
        sorted_ids = (
            pc.sort_indices(substrings(data, starts, ends)).to_numpy().astype(np.int64)
        )
        words = sliding_uint64(data)
        classes = np.digitize(ends - starts, _LENGTH_CLASSES)[sorted_ids]
        self._tables = [
            _PatternTables(words, starts, ends, sorted_ids[classes == class_id])
            for class_id in np.unique(classes)
        ]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and pattern ids of all matches, including overlapping ones, sorted by position."""
        words = sliding_uint64(np.frombuffer(text, np.uint8))
        verified = (
            (position, pattern_id)
            for tables in self._tables
            for position, bucket_start, bucket_end in zip(*tables.buckets(words))
            for pattern_id in self._candidates(
                tables.patterns[bucket_start:bucket_end], text, position
            )
            if text.startswith(self._spelling(pattern_id), position)
        )
        matches = np.fromiter(verified, (np.int64, 2))
        return tuple(matches[np.argsort(matches[:, 0], kind="stable")].T)

    def _spelling(self, pattern_id: int) -> bytes:
        return self._source[self._starts[pattern_id] : self._ends[pattern_id]]

    def _candidates(
        self, bucket: np.ndarray, text: bytes, position: int
    ) -> Iterator[int]:
        """Yield a small subset of the bucket's pattern ids that includes every match at ``position``.

        A matching pattern is a prefix of both the remaining text and the last pattern that sorts at or before it.
        """
        if len(bucket) <= _SMALL_BUCKET_SIZE:
            yield from bucket
            return
        prefix = text[position : position + self._longest]
        end = len(bucket)
        while (
            end := bisect_right(bucket, prefix, hi=end, key=self._spelling) - 1
        ) >= 0:
            yield bucket[end]
            prefix = commonprefix([prefix, self._spelling(bucket[end])])


class _PatternTables:
    """Shift table and hash buckets for one length class. Each bucket preserves the input order of its patterns."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        starts = starts[pattern_ids]
        self._window = min(int((ends[pattern_ids] - starts).min()), _LONGEST_WINDOW)
        block_size = min(self._window // 3 + 2, self._window, 8)
        self._block_mask = LOW_BIT_MASKS[8 * block_size]
        self._last_block = self._window - block_size
        self._bits = min(
            (len(pattern_ids) * (self._last_block + 1)).bit_length() + 5,
            _MAX_HASH_TABLE_BITS,
        )

        self._shifts = np.full(2**self._bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._hash(words[starts + offset])] = self._last_block - offset
        keys = self._bucket_keys(words, starts)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self.patterns = pattern_ids[order]

    def _hash(self, words: np.ndarray) -> np.ndarray:
        return ((words & self._block_mask) * GOLDEN_GAMMA >> 64 - self._bits).view(
            np.int64
        )

    def _bucket_keys(self, words: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
        return self._hash(
            words[window_starts + self._last_block]
        ) << self._bits | self._hash(words[window_starts])

    def buckets(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate match positions, with the start and end of each one's bucket in ``patterns``."""
        num_windows = len(words) - self._window + 1
        cursors = np.arange(0, num_windows, _STRIDE)
        segment_ends = np.minimum(cursors + _STRIDE, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shift = self._shifts[self._hash(words[cursors + self._last_block])]
            candidates.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        positions = np.concatenate(candidates)
        keys = self._bucket_keys(words, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, "right")
        non_empty = bucket_starts < bucket_ends
        return positions[non_empty], bucket_starts[non_empty], bucket_ends[non_empty]
