"""Detect benchmark contamination in a corpus.

The word windows (n-grams) of the benchmark items are indexed as Wu-Manber patterns and broadcast, so the
corpus is scanned once and never shuffled. A benchmark too large to broadcast is split into size-bounded
chunks. The corpus is then scanned once per chunk, and the hits are joined back to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    octet_length,
    size,
    sort_array,
    struct,
)

from tillhouse.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    make_struct_array,
    substrings,
)
from tillhouse.llm.documents import join_by_document_key, document_key
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.tasks import apply_text_udf, sanitize_text
from tillhouse.llm.wu_manber import PatternSet
from tillhouse.operators.joins import unique_column_name, union_by_name
from tillhouse.sources.storage import materialise

_ROW_BYTES = 8
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    portion_bytes: int = 2**23,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` by matching against a benchmark of ``item_id`` and ``text``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's
    windows are its n-grams of ``window_words`` words, or the whole item if it is shorter; an item with
    no words has none. ``hit_words`` holds the zero-based positions of the document's words covered by
    a matching window, and ``item_ids`` the distinct items those windows come from. Both are sorted,
    and empty for a clean document. An item with a null id produces hits but is not listed.

    No process holds more than ``portion_bytes`` of the benchmark, plus one item.
    """
    hits_col = unique_column_name(docs, "hits")
    extra_hits_col = unique_column_name(docs, "more")
    id_type = benchmark.schema["item_id"].dataType.simpleString()

    def build_search_expr(items: pa.Table) -> Column:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _WindowIndex(items, window_words)
        )
        result_schema = f"n_words long, hit_words array<int>, item_ids array<{id_type}>"
        return apply_text_udf(
            lambda texts: broadcast_index.value.hits(texts), result_schema, "text"
        )

    search_exprs = map(
        build_search_expr, _iter_benchmark_chunks(benchmark, portion_bytes)
    )
    annotated_df = docs.withColumn(hits_col, next(search_exprs))
    hit_fields = {name: col(hits_col)[name] for name in ("hit_words", "item_ids")}
    extra_hit_dfs = [
        materialise(
            docs.select(document_key().alias("key"), search_expr.alias("hits")).filter(
                "size(hits.hit_words) > 0"
            )
        )
        for search_expr in search_exprs
    ]
    if extra_hit_dfs:
        merged_hits = struct(
            *[
                flatten(collect_set(col("hits")[name])).alias(name)
                for name in hit_fields
            ]
        )
        annotated_df = join_by_document_key(
            annotated_df,
            union_by_name(extra_hit_dfs)
            .groupBy("key")
            .agg(merged_hits.alias(extra_hits_col)),
        )
        hit_fields = {
            name: coalesce(array_union(values, col(extra_hits_col)[name]), values)
            for name, values in hit_fields.items()
        }
    output_cols = {"n_words": col(hits_col)["n_words"]} | {
        name: sort_array(values) for name, values in hit_fields.items()
    }
    return annotated_df.withColumns(output_cols).drop(hits_col, extra_hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Filter out documents with any ``find_contamination`` hit, leaving the remaining rows unchanged."""
    annotated_df = find_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, window_words
    )
    return annotated_df.filter(size("hit_words") == 0).select("row.*")


def _iter_benchmark_chunks(
    benchmark: DataFrame, portion_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items in size-bounded chunks. Always yields at least one chunk."""
    items = benchmark.select(
        col("item_id").alias("doc_id"), sanitize_text().alias("text")
    )
    total_bytes = items.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    if total_bytes <= portion_bytes:
        yield items.toArrow()
        return
    num_chunks = -(-total_bytes // portion_bytes)
    sharded_df = materialise(assign_shards(items, num_chunks, _ROW_BYTES))
    for shard in range(num_chunks):
        yield sharded_df.filter(col("shard") == shard).toArrow()


class _NormalizedTexts:
    """Texts concatenated into one buffer, with one space on either side of every word and a newline after each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        normalized = [
            b" ".join(text.translate(_WORD_TRANSLATION_TABLE).split())
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        self.data = b"".join(
            b" %b \n" % text if text else b" \n" for text in normalized
        )
        self.spaces = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" "))
        self.counts = np.array(
            [text.count(b" ") + bool(text) for text in normalized], np.int64
        )
        self.first_space = lengths_to_offsets(self.counts + 1)


class _WindowIndex:
    """Inverted index from each distinct word window to the benchmark items that contain it."""

    def __init__(self, items: pa.Table, window_words: int):
        normalized = _NormalizedTexts(items["text"])
        window_sizes = np.minimum(normalized.counts, window_words)
        window_counts = np.where(
            window_sizes > 0, normalized.counts - window_sizes + 1, 0
        )
        item_idx = parent_indices(window_counts)
        start_words = concat_ranges(normalized.first_space[:-1], window_counts)
        starts = normalized.spaces[start_words]
        ends = normalized.spaces[start_words + window_sizes[item_idx]] + 1
        window_ids = (
            substrings(np.frombuffer(normalized.data, np.uint8), starts, ends)
            .dictionary_encode()
            .indices.to_numpy()
        )

        order = np.argsort(window_ids)
        self._ids = items["doc_id"].combine_chunks()
        self._items = item_idx[order]
        self._first_item = lengths_to_offsets(np.bincount(window_ids))
        distinct_idx = order[self._first_item[:-1]]
        self._widths = window_sizes[item_idx[distinct_idx]]
        self._patterns = PatternSet(
            normalized.data, starts[distinct_idx], ends[distinct_idx]
        )

    def hits(self, texts: pa.Array) -> pa.StructArray:
        normalized = _NormalizedTexts(texts)
        positions, window_ids = self._patterns.find(normalized.data)
        start_words = np.searchsorted(normalized.spaces, positions)
        num_spaces = len(normalized.spaces)
        coverage_deltas = np.bincount(start_words, minlength=num_spaces) - np.bincount(
            start_words + self._widths[window_ids], minlength=num_spaces
        )
        hit_words = np.flatnonzero(np.cumsum(coverage_deltas))
        hit_offsets = np.searchsorted(hit_words, normalized.first_space)
        hit_words -= np.repeat(normalized.first_space[:-1], np.diff(hit_offsets))

        match_ranges = pairwise(np.searchsorted(start_words, normalized.first_space))
        item_ids = [
            self._item_ids(window_ids[start:end]) if start < end else []
            for start, end in match_ranges
        ]
        return make_struct_array(
            n_words=normalized.counts,
            hit_words=make_list_array(hit_offsets, hit_words.astype(np.int32)),
            item_ids=pa.array(item_ids, pa.list_(self._ids.type)),
        )

    def _item_ids(self, window_ids: np.ndarray) -> list:
        window_ids = np.unique(window_ids)
        starts = self._first_item[window_ids]
        ends = self._first_item[window_ids + 1]
        return (
            self._ids.take(self._items[concat_ranges(starts, ends - starts)])
            .unique()
            .drop_null()
            .to_pylist()
        )
