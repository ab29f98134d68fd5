"""Near-duplicate detection using 64-bit SimHash fingerprints and bit-sliced Hamming distance.

1. Fingerprint every text. Exact duplicates share a fingerprint, and only distinct fingerprints are compared.
2. Split the bits into bands. Two fingerprints within the Hamming radius differ in at most ``radius``
   bands, so they share a bucket for some combination of bands. Oversized buckets are split into tiles
   such that every pair of members shares a tile; no bucket is truncated.
3. Each task transposes its fingerprints into bit planes, one machine word per plane and block of 64.
   A single bitwise operation then updates 64 distances held in carry-save counters, and a block is
   pruned as soon as all its distances exceed the radius.
4. Tasks emit a spanning forest instead of all matching pairs, and connected components merges the forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import (
    UINT64_MAX,
    LOW_BIT_MASKS,
    run_start_mask,
    concat_ranges,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.documents import document_key
from tillhouse.llm.tasks import Batches, map_batches, apply_text_udf
from tillhouse.operators.joins import join_dimension, unique_column_name
from tillhouse.operators.ranking import first_per_key
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.storage import materialise

FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_BLOCK_BATCH_SIZE = 2**15
# Interleave planes from different bands, because members of a bucket are identical on some bands.
_PLANE_ORDER = np.arange(FINGERPRINT_BITS).reshape(8, 8).T


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return apply_text_udf(compute_fingerprints, "long", text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while hashes := [
        xxh64_intdigest(shingle, _SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its IDs are null. Texts
    with no words share fingerprint 0, so they belong to one group.
    """
    members_df = _assign_groups(docs, shingle_words, radius)
    groups_df = members_df.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_dimension(members_df, groups_df, "group").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``: the one with the smallest ``doc_id``.

    Null IDs sort last, and ties are broken by a hash of the row.
    """
    key_col = unique_column_name(docs, "key")
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical_keys_df = (
        _assign_groups(docs, shingle_words, radius)
        .groupBy("group")
        .agg(F.min(sort_key)["key"].alias(key_col))
    )
    # Match the type of the canonical keys exactly, so the join does not shuffle the texts a second time.
    keyed_df = docs.select(
        document_key().cast(canonical_keys_df.schema[key_col].dataType).alias(key_col),
        struct("*").alias("row"),
    )
    deduplicated_df = first_per_key(
        keyed_df, [key_col], [xxhash64(col("row").cast("string"))]
    )
    return deduplicated_df.join(canonical_keys_df, key_col, "left_semi").select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``group`` (the smallest fingerprint in its component)."""
    fingerprints_df = materialise(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    roots_df = connected_components(
        build_fingerprint_edges(fingerprints_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    group = coalesce("root", "fingerprint").alias("group")
    return join_dimension(fingerprints_df, roots_df, "fingerprint").select(
        "key", "fingerprint", group
    )


def build_fingerprint_edges(
    df: DataFrame, radius: int, tile_size: int = 4096
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) with the same connected components as all pairs within ``radius``.

    ``tile_size`` is the approximate maximum number of fingerprints per tile. It does not affect the components.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS - 1}")
    fingerprints_df = materialise(df.select("fingerprint").distinct())
    masks = _band_masks(fingerprints_df.count(), radius, tile_size // 4)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = fingerprints_df.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    oversized_buckets_df = (
        bucketed_df.groupBy("bucket").count().filter(col("count") > tile_size)
    )

    # Salt each oversized bucket into sub-buckets of about half a tile; every pair of sub-buckets forms a tile.
    num_salts = ceil(2 * col("count") / tile_size)
    salt = pmod(xxhash64("fingerprint"), num_salts)
    salted_df = join_dimension(
        bucketed_df, materialise(oversized_buckets_df), "bucket"
    ).withColumn(
        "other", explode_outer(array_remove(sequence(lit(0), num_salts - 1), salt))
    )
    tile_id = xxhash64("bucket", least(salt, "other"), greatest(salt, "other"))
    tiles_df = salted_df.select(tile_id.alias("tile"), "fingerprint").repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    )
    sorted_df = tiles_df.sortWithinPartitions("tile", "fingerprint")
    return map_batches(
        sorted_df, partial(_spanning_forest_edges, radius=radius), "a long, b long"
    )


def _band_masks(num_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Return a bitmask per combination of all but ``radius`` bands, using enough bands to keep random buckets small."""
    num_bands = radius + 1
    while (
        num_bands < min(2 * radius + 1, FINGERPRINT_BITS)
        and num_fingerprints
        > bucket_size << FINGERPRINT_BITS * (num_bands - radius) // num_bands
    ):
        num_bands += 1
    band_bits = [
        2**end - 2**start
        for start, end in pairwise(
            FINGERPRINT_BITS * band // num_bands for band in range(num_bands + 1)
        )
    ]
    return (
        np.array(
            [
                sum(combination)
                for combination in combinations(band_bits, num_bands - radius)
            ],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted rows as arrays of tile IDs and fingerprints, splitting only at tile boundaries."""
    tile_ids = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tile_ids = np.append(tile_ids, batch["tile"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield tile_ids[:last_tile_start], fingerprints[:last_tile_start]
        tile_ids = tile_ids[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield tile_ids, fingerprints


def _spanning_forest_edges(batches: Batches, radius: int) -> Batches:
    for tile_ids, fingerprints in _rebatch_by_tile(batches):
        roots = np.arange(len(fingerprints))
        for left, right in _find_close_pairs(
            fingerprints.view(np.uint64),
            np.searchsorted(tile_ids, tile_ids, "right"),
            radius,
        ):
            roots = _union_sets(roots, left, right)
        has_parent = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
        )


def _find_close_pairs(
    fingerprints: np.ndarray, tile_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs ``i < j < tile_ends[i]`` of fingerprints within the radius, in batches of bounded size."""
    planes = _to_bit_planes(fingerprints)
    all_query_idx = np.flatnonzero(np.arange(len(fingerprints)) + 1 < tile_ends)
    first_block = (all_query_idx + 1) // FINGERPRINT_BITS
    block_counts = (tile_ends[all_query_idx] - 1) // FINGERPRINT_BITS - first_block + 1
    batch_starts = np.flatnonzero(
        run_start_mask(np.cumsum(block_counts) // _BLOCK_BATCH_SIZE)
    )
    for start, end in pairwise([*batch_starts, len(all_query_idx)]):
        query_idx = np.repeat(all_query_idx[start:end], block_counts[start:end])
        block_idx = concat_ranges(first_block[start:end], block_counts[start:end])
        start_mask, end_mask = (
            LOW_BIT_MASKS[
                np.clip(bound - FINGERPRINT_BITS * block_idx, 0, FINGERPRINT_BITS)
            ]
            for bound in (query_idx + 1, tile_ends[query_idx])
        )
        matched_idx, lane_masks = _match_within_radius(
            planes, fingerprints[query_idx], block_idx, end_mask & ~start_mask, radius
        )
        row, lane = np.nonzero(_bits(lane_masks))
        yield query_idx[matched_idx[row]], FINGERPRINT_BITS * block_idx[
            matched_idx[row]
        ] + lane


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that bit ``lane`` of ``planes[bit, block]`` is bit ``bit`` of fingerprint ``64 * block + lane``."""
    padded = np.append(
        fingerprints, np.zeros(-len(fingerprints) % FINGERPRINT_BITS, np.uint64)
    )
    return (
        np.packbits(_bits(padded).T.ravel(), bitorder="little")
        .view("<u8")
        .reshape(FINGERPRINT_BITS, len(padded) // FINGERPRINT_BITS)
    )


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block, and return the matching query indices and lane masks.

    ``counters[k]`` holds bit k of 64 Hamming distances. The counters start with a bias so that the top
    one overflows exactly when a distance exceeds the radius, which clears that lane from the mask.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = [
        np.full(len(queries), UINT64_MAX * np.uint64(bias >> bit & 1))
        for bit in range(counter_width)
    ]
    active_idx = np.arange(len(queries))
    for bit_positions in _PLANE_ORDER.tolist():
        differences = [
            planes[bit][block_idx] ^ (queries >> bit & 1) * UINT64_MAX
            for bit in bit_positions
        ]
        for first, second in zip(differences[::2], differences[1::2]):
            partial_sum = first ^ second
            counters[0], carry = (
                counters[0] ^ partial_sum,
                first & second | counters[0] & partial_sum,
            )
            for level in range(1, counter_width):
                counters[level], carry = (
                    counters[level] ^ carry,
                    counters[level] & carry,
                )
            lane_masks = lane_masks & ~carry
        keep_idx = np.flatnonzero(lane_masks)
        active_idx, queries, block_idx, lane_masks = (
            active_idx[keep_idx],
            queries[keep_idx],
            block_idx[keep_idx],
            lane_masks[keep_idx],
        )
        counters = [counter[keep_idx] for counter in counters]
    return active_idx, lane_masks


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, ``roots`` maps each element to its set's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
