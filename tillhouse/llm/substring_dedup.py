"""Exact substring deduplication that counts word windows in buckets keyed by minimiser.

A window's *minimiser* is the smallest hash of its short word n-grams. Equal windows have equal
minimisers, and adjacent windows usually do. Consecutive windows that share one form a
*super-k-mer*, which is shuffled to the minimiser's bucket as a single string, so the shuffle carries
the text about three times instead of once per window word. Sorting the windows in a bucket finds
the duplicates. Hashes are only used for partitioning and candidate selection: equality is by bytes.

Two techniques limit bucket skew. Identical super-k-mers within a batch are marked as duplicates on
the map side, and only one copy is shuffled. And when many *distinct* windows share a minimiser, as
around a common phrase, they use the minimiser of a longer n-gram instead. These hot minimisers are
detected by sampling, which only affects where windows are counted, never whether they are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, octet_length, struct, when
from zstandard import ZstdCompressor, ZstdDecompressor

from tillhouse.llm import arrays
from tillhouse.llm.documents import join_by_document_key, document_key
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    rebatch_by_text_size,
    sanitize_text,
)
from tillhouse.operators.joins import unique_column_name
from tillhouse.session import freeing_shuffles, get_shuffle_partitions
from tillhouse.sources.storage import materialise

_SPANS_SCHEMA = "array<struct<start int, end int>>"
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_TEXT_REPLICATION_FACTOR = 3
_BUCKETS_PER_TASK = 4
_MIN_BUCKET_BYTES = 2**17
# Expected number of sampled bytes for a minimiser that would fill a bucket on its own.
_SAMPLED_BYTES = 2**13
_MAX_HOT_MINIMISERS = 2**20
_MAX_WINDOWS_PER_STRING = 64


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, bucket_bytes: int = 2**22
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on
    the input, so every occurrence is removed, including the first, and a duplicate row loses all its
    windows. Texts shorter than a window are unchanged. Each word is removed together with its
    trailing whitespace; null texts stay null.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word positions,
    end exclusive). ``bucket_bytes`` is how much text a task sorts at once and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    spans_col = unique_column_name(docs, "spans")
    result_col = unique_column_name(docs, "result")
    with freeing_shuffles(docs.sparkSession):
        repeated_spans = materialise(
            find_repeated_spans(docs, window_words, bucket_bytes)
        )
    docs_with_spans = join_by_document_key(
        docs,
        repeated_spans.groupBy("key").agg(
            collect_set(struct("start", "end")).alias(spans_col)
        ),
    )
    result_schema = (
        f"text string, n_words long, n_removed long, removed_spans {_SPANS_SCHEMA}"
    )
    columns = {
        name: col(result_col)[name]
        for name in ("n_words", "n_removed", "removed_spans")
    }
    columns["text"] = when(col("text").isNotNull(), col(result_col)["text"])
    deduplicated = docs_with_spans.withColumn(
        result_col, apply_text_udf(_remove_spans, result_schema, "text", col(spans_col))
    )
    return deduplicated.withColumns(columns).drop(spans_col, result_col)


def find_repeated_spans(
    docs: DataFrame, window_words: int, bucket_bytes: int
) -> DataFrame:
    """Return word spans (document ``key``, ``start``, ``end``) that together cover all repeated windows."""
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    shuffle_bytes = _TEXT_REPLICATION_FACTOR * (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    )
    bucket_bytes = min(
        bucket_bytes,
        max(
            shuffle_bytes // (_BUCKETS_PER_TASK * get_shuffle_partitions(spark)),
            _MIN_BUCKET_BYTES,
        ),
    )
    num_buckets = shuffle_bytes // bucket_bytes + 1
    splitter = spark.sparkContext.broadcast(
        _build_balanced_splitter(texts, window_words, bucket_bytes)
    )

    def map_to_buckets(batches: Batches) -> Batches:
        return (
            _serialize_buckets(*splitter.value.super_kmers(batch), num_buckets)
            for batch in rebatch_by_text_size(batches)
        )

    def reduce_buckets(batches: Batches) -> Batches:
        for _, bucket_batches in groupby(_split_by_bucket(batches), itemgetter(0)):
            yield from map(
                pa.RecordBatch.from_struct_array,
                _count(bucket_batches, window_words, 2 * bucket_bytes),
            )

    span_schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, start int, end int"
    )
    # Sort so that a retried task builds the same batches and finds the same map-side duplicates.
    sorted_texts = texts.sortWithinPartitions("key.text_hash", "key.doc_id")
    bucketed = map_batches(
        sorted_texts,
        map_to_buckets,
        f"bucket long, origins array<struct<{span_schema}>>, packed binary",
    )
    return map_batches(
        bucketed.repartition("bucket").sortWithinPartitions("bucket"),
        reduce_buckets,
        span_schema,
    )


class _WordOffsets:
    """Byte offsets of the words in an array of texts."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = arrays.flatten_strings(texts)
        self.starts, self.ends = arrays.find_runs(
            _IS_WORD_BYTE[self.data], self.offsets
        )
        self.firsts = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every window."""
        counts = np.maximum(np.diff(self.firsts) - width + 1, 0)
        return arrays.parent_indices(counts), arrays.concat_ranges(
            self.firsts[:-1], counts
        )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the successive offsets at which to combine values until each one covers ``width`` inputs."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        hashes = (hashes ^ hashes >> 29)[:-step] * arrays.GOLDEN_GAMMA + hashes[step:]
    return hashes


def _compute_minimisers(
    word_hashes: np.ndarray, window_words: int, ngram_size: int
) -> np.ndarray:
    min_hashes = _rolling_hashes(word_hashes, ngram_size)
    for step in _doubling_steps(window_words - ngram_size + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    return min_hashes


@dataclass(frozen=True)
class _SuperKmerSplitter:
    """Splits texts into super-k-mers. Windows with a hot minimiser in ``crowded[i]`` fall back to ``run_lengths[i + 1]``."""

    window_words: int
    crowded: tuple[pa.Array, ...] = ()

    @property
    def run_lengths(self) -> list[int]:
        return sorted({-(-self.window_words * sevenths // 7) for sevenths in (1, 4, 7)})

    def super_kmers(
        self, docs: pa.RecordBatch
    ) -> tuple[pa.Array, pa.StructArray, np.ndarray]:
        """Return the super-k-mer strings (with a space after every word), their source spans and their minimisers."""
        normalised = [
            b" ".join([*text.split(), b""])
            for text in docs["text"].cast(pa.binary()).to_pylist()
        ]
        words = _WordOffsets(pa.array(normalised, pa.large_binary()))
        hashes = words.hashes()
        doc_idx, first_word = words.windows(self.window_words)
        minimisers = _compute_minimisers(
            hashes, self.window_words, self.run_lengths[0]
        )[first_word]
        for hot_minimisers, ngram_size in zip(self.crowded, self.run_lengths[1:]):
            hot_idx = pc.indices_nonzero(
                pc.is_in(minimisers, hot_minimisers)
            ).to_numpy()
            minimisers[hot_idx] = _compute_minimisers(
                hashes, self.window_words, ngram_size
            )[first_word[hot_idx]]

        bounds = np.append(
            np.flatnonzero(
                arrays.run_start_mask(minimisers) | arrays.run_start_mask(doc_idx)
            ),
            len(doc_idx),
        )
        run_starts, run_ends = arrays.split_spans(
            bounds[:-1], bounds[1:], _MAX_WINDOWS_PER_STRING
        )
        doc_idx = doc_idx[run_starts]
        start = first_word[run_starts]
        end = first_word[run_ends - 1] + self.window_words
        strings = arrays.substrings(
            words.data, words.starts[start], words.ends[end - 1] + 1
        )
        source_spans = _make_spans(
            docs["key"].take(doc_idx),
            start - words.firsts[doc_idx],
            end - words.firsts[doc_idx],
        )
        return strings, source_spans, minimisers[run_starts]


def _make_spans(keys: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
    return arrays.make_struct_array(
        key=keys, start=starts.astype(np.int32), end=ends.astype(np.int32)
    )


def _build_balanced_splitter(
    texts: DataFrame, window_words: int, bucket_bytes: int
) -> _SuperKmerSplitter:
    """Build a splitter that avoids hot minimisers, whose strings would fill a bucket on their own."""
    fraction = min(_SAMPLED_BYTES / bucket_bytes, 1.0)
    sample = materialise(texts.sample(fraction=fraction, seed=0))
    splitter = _SuperKmerSplitter(window_words)
    for _ in splitter.run_lengths[1:]:
        oversized = _shuffle_bytes_by_minimiser(sample, splitter).filter(
            col("bytes") > fraction * bucket_bytes
        )
        hot_minimisers = (
            oversized.orderBy(desc("bytes"))
            .limit(_MAX_HOT_MINIMISERS)
            .toArrow()["minimiser"]
            .combine_chunks()
        )
        if not len(hot_minimisers):
            break
        splitter = replace(
            splitter, crowded=(*splitter.crowded, hot_minimisers.view(pa.uint64()))
        )
    return splitter


def _shuffle_bytes_by_minimiser(
    texts: DataFrame, splitter: _SuperKmerSplitter
) -> DataFrame:
    """Return the ``bytes`` that would be shuffled for each ``minimiser``."""

    def measure_sizes(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            strings, _, minimisers = splitter.super_kmers(batch)
            sizes = pa.record_batch(
                {
                    "minimiser": minimisers.view(np.int64),
                    "bytes": pc.binary_length(strings),
                }
            )
            yield sizes.take(_find_distinct_and_duplicates(strings)[0])

    sizes = map_batches(texts, measure_sizes, "minimiser long, bytes long")
    return sizes.groupBy("minimiser").agg(F.sum("bytes").alias("bytes"))


def _find_distinct_and_duplicates(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct string, and the indices of all strings that occur more than once."""
    codes = strings.dictionary_encode().indices.to_numpy()
    _, distinct_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    return distinct_idx, np.flatnonzero(counts[codes] > 1)


def _serialize_buckets(
    strings: pa.Array,
    source_spans: pa.StructArray,
    minimisers: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Return one row per bucket with its strings as compressed lines, plus a spans-only row of known duplicates."""
    distinct_idx, duplicate_idx = _find_distinct_and_duplicates(strings)
    bucket_ids = (arrays.mix64(minimisers) % num_buckets).astype(np.int64)
    sorted_idx = distinct_idx[np.argsort(bucket_ids[distinct_idx], kind="stable")]
    bounds = np.append(
        np.flatnonzero(arrays.run_start_mask(bucket_ids[sorted_idx])), len(sorted_idx)
    )
    lines, offsets = arrays.flatten_strings(strings.take(sorted_idx))
    lines = lines.copy()
    lines[offsets[1:] - 1] = ord("\n")
    compress = ZstdCompressor(level=1).compress
    payloads = [
        compress(lines[start:end]) for start, end in pairwise(offsets[bounds].tolist())
    ]
    arbitrary_bucket = (
        source_spans.field("key").field("text_hash").to_numpy().sum() % num_buckets
    )
    columns = {
        "bucket": np.append(bucket_ids[sorted_idx[bounds[:-1]]], arbitrary_bucket),
        "origins": arrays.make_list_array(
            np.append(bounds, len(sorted_idx) + len(duplicate_idx)),
            source_spans.take(np.append(sorted_idx, duplicate_idx)),
        ),
        "packed": pa.array([*payloads, None], pa.binary()),
    }
    return pa.record_batch(columns)


def _split_by_bucket(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(bucket_ids)), len(batch)]
        ):
            yield bucket_ids[start], batch[start:end]


def _count(
    bucket_batches: Iterable[tuple[int, pa.RecordBatch]],
    window_words: int,
    buffer_limit: int,
) -> Iterator[pa.StructArray]:
    """Yield one bucket's repeated spans, deduplicating buffered strings whenever they exceed ``buffer_limit`` bytes."""
    strings, source_spans, buffered_bytes = [], [], 0
    decompress = ZstdDecompressor().decompress

    def deduplicate_buffer() -> pa.StructArray:
        all_strings = pa.concat_arrays(strings)
        all_spans = pa.concat_arrays(source_spans)
        distinct_idx, duplicate_idx = _find_distinct_and_duplicates(all_strings)
        strings[:], source_spans[:] = [all_strings.take(distinct_idx)], [
            all_spans.take(distinct_idx)
        ]
        return all_spans.take(duplicate_idx)

    for _, batch in bucket_batches:
        is_known_duplicate = batch["packed"].is_null()
        yield batch["origins"].filter(is_known_duplicate).flatten()
        lines = np.frombuffer(
            b"".join(map(decompress, batch["packed"].drop_null().to_pylist())), np.uint8
        )
        strings.append(
            arrays.make_binary_array(
                lines, np.append(0, np.flatnonzero(lines == ord("\n")) + 1)
            )
        )
        source_spans.append(
            batch["origins"].filter(pc.invert(is_known_duplicate)).flatten()
        )
        buffered_bytes += len(lines)
        if buffered_bytes > buffer_limit:
            yield deduplicate_buffer()
            buffered_bytes = strings[0].nbytes
            buffer_limit = max(buffer_limit, 2 * buffered_bytes)
    yield deduplicate_buffer()
    yield _find_repeated_windows(strings[0], source_spans[0], window_words)


def _find_repeated_windows(
    strings: pa.Array, source_spans: pa.StructArray, window_words: int
) -> pa.StructArray:
    """Return the spans of repeated windows: sort by hash to find candidates, then by bytes to confirm them."""
    words = _WordOffsets(strings)
    string_idx, first_word = words.windows(window_words)
    hashes = _rolling_hashes(words.hashes(), window_words)[first_word]
    order = np.argsort(hashes)
    candidates = _find_duplicate_positions(pa.array(hashes), order)
    candidate_starts = first_word[candidates]
    windows = arrays.substrings(
        words.data,
        words.starts[candidate_starts],
        words.ends[candidate_starts + window_words - 1],
    )
    is_repeated = np.zeros(len(first_word), bool)
    is_repeated[
        candidates[
            _find_duplicate_positions(windows, pc.sort_indices(windows).to_numpy())
        ]
    ] = True

    run_starts, run_ends = arrays.find_runs(
        is_repeated, np.flatnonzero(arrays.run_start_mask(string_idx))
    )
    string_idx = string_idx[run_starts]
    shift = (
        source_spans.field("start").to_numpy()[string_idx] - words.firsts[string_idx]
    )
    return _make_spans(
        source_spans.field("key").take(string_idx),
        first_word[run_starts] + shift,
        first_word[run_ends - 1] + window_words + shift,
    )


def _find_duplicate_positions(values: pa.Array, order: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur more than once, given the sort indices ``order``."""
    sorted_values = values.take(order)
    equals_next = pc.equal(sorted_values[1:], sorted_values[:-1]).to_numpy(
        zero_copy_only=False
    )
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[1:] = equals_next
    is_duplicate[:-1] |= equals_next
    return order[is_duplicate]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = _WordOffsets(texts)
    shift = np.repeat(words.firsts[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (shift + bound.to_numpy() for bound in spans.flatten().flatten())
    num_bins = len(words.starts) + 1
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=num_bins)
            - np.bincount(ends, minlength=num_bins)
        )[:-1]
        > 0
    )

    starts, ends = arrays.find_runs(is_removed, words.firsts)
    span_offsets = np.searchsorted(starts, words.firsts)
    text_idx = arrays.parent_indices(np.diff(span_offsets))
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[text_idx + 1]
    )
    retained_segments = arrays.substrings(
        words.data, np.append(0, byte_ends), np.append(byte_starts, len(words.data))
    )
    retained_bytes, _ = arrays.flatten_strings(retained_segments)
    start, end = (
        (bound - words.firsts[text_idx]).astype(np.int32) for bound in (starts, ends)
    )
    return arrays.make_struct_array(
        text=arrays.make_binary_array(
            retained_bytes,
            words.offsets
            - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        ).cast(pa.string()),
        n_words=np.diff(words.firsts),
        n_removed=np.diff(arrays.lengths_to_offsets(ends - starts)[span_offsets]),
        removed_spans=arrays.make_list_array(
            span_offsets, arrays.make_struct_array(start=start, end=end)
        ),
    )
