"""Compression-based text similarity using Lempel-Ziv phrase fingerprints.

Lempel-Ziv (LZ78) parsing splits a text into phrases, each the shortest one not yet in the dictionary.
Texts that compress well together share many phrases. A fingerprint is a bottom-k MinHash sketch of
the phrase set, so two fingerprints give an estimate of the Jaccard similarity of their sets
(Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance", 2017).
Fingerprints are computed without a shuffle and compared in the JVM.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    greatest,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
)

from tillhouse.llm.arrays import (
    run_start_mask,
    flatten_strings,
    hash_spans,
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    rebatch_by_text_size,
    sanitize_text,
)

DEFAULT_NUM_HASHES = 128
# As in a compressor, the dictionary is reset after this many characters to bound memory use.
DICTIONARY_CHARS = 2**22
# Bytes of text hashed per batch, chosen so that the arrays fit in the CPU cache.
_SLICE_BYTES = 2**17
# Phrases are terminated by a byte that never occurs in UTF-8.
_TERMINATOR_BYTE = 0xFF
_TERMINATOR = bytes([_TERMINATOR_BYTE]).decode(errors="surrogateescape")


def phrase_fingerprint(text: Column | str, hashes: int = DEFAULT_NUM_HASHES) -> Column:
    """Return the smallest 31-bit hashes of the text's phrases, as a sorted array of at most ``hashes`` values.

    Identical texts have identical fingerprints. A null or empty text has an empty fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return _bottom_k_hashes(texts.to_pylist(), hashes)

    return apply_text_udf(
        compute_fingerprints, "array<int>", text, slice_bytes=_SLICE_BYTES
    )


def fingerprint_consecutive_texts(
    df: DataFrame, *extra_text_cols: str, hashes: int = DEFAULT_NUM_HASHES
) -> DataFrame:
    """Fingerprint consecutive texts within each partition, such as the sorted versions of a page.

    ``text`` is replaced by ``fingerprint``, and each of ``extra_text_cols`` by ``<name>_fingerprint``.
    ``next_fingerprint`` is the ``fingerprint`` of the next row, or null for the last row of a partition.
    Existing columns with these names are overwritten. This uses a single Python worker per task,
    whereas each ``phrase_fingerprint`` column needs its own.
    """
    output_names = {"text": "fingerprint"} | {
        name: f"{name}_fingerprint" for name in extra_text_cols
    }
    placeholder_cols = dict.fromkeys(
        [*output_names.values(), "next_fingerprint"], lit(None).cast("array<int>")
    )
    texts_df = df.drop(*placeholder_cols).withColumns(
        {name: sanitize_text(name) for name in output_names}
    )

    def fingerprint_batches(batches: Batches) -> Batches:
        pending = []
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            for name, output_name in output_names.items():
                fingerprints = _bottom_k_hashes(batch[name].to_pylist(), hashes)
                batch = batch.drop_columns(name).append_column(
                    output_name, fingerprints
                )
            batch = pa.concat_batches([*pending, batch])
            yield batch[:-1].append_column("next_fingerprint", batch["fingerprint"][1:])
            pending = [batch[-1:]]
        for last_row in pending:
            yield last_row.append_column(
                "next_fingerprint", pa.nulls(1, last_row["fingerprint"].type)
            )

    return map_batches(
        texts_df,
        fingerprint_batches,
        texts_df.drop(*output_names).withColumns(placeholder_cols).schema.toDDL(),
    )


def lz78_phrases(text: str) -> set[str]:
    """Return the text's character-level LZ78 dictionary."""
    dictionary: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _bottom_k_hashes(texts: list[str], hashes: int) -> pa.Array:
    keys = np.empty(0, np.int64)
    counts = np.zeros(len(texts), np.int64)
    for start in range(0, max(map(len, texts), default=0), DICTIONARY_CHARS):
        keys = np.sort(
            np.append(
                keys,
                _phrase_keys(
                    [text[start : start + DICTIONARY_CHARS] for text in texts]
                ),
            )
        )
        keys = keys[run_start_mask(keys)]
        text_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        counts = np.minimum(np.diff(text_offsets), hashes)
        keys = keys[concat_ranges(text_offsets[:-1], counts)]
    return make_list_array(lengths_to_offsets(counts), keys.astype(np.int32))


def _phrase_keys(texts: list[str]) -> np.ndarray:
    """Return one key per phrase, with the text index in the high 32 bits and the phrase hash in the low 32 bits."""
    encoded_phrases = [
        _TERMINATOR.join([*lz78_phrases(text), ""]).encode(errors="surrogateescape")
        for text in texts
    ]
    data, text_offsets = flatten_strings(pa.array(encoded_phrases, pa.large_binary()))
    phrase_offsets = np.append(0, np.flatnonzero(data == _TERMINATOR_BYTE) + 1)
    phrase_hashes = hash_spans(data, phrase_offsets[:-1], phrase_offsets[1:]) >> 33
    return parent_indices(
        np.diff(np.searchsorted(phrase_offsets, text_offsets))
    ) << 32 | phrase_hashes.view(np.int64)


def likeness(
    left: Column | str, right: Column | str, hashes: int = DEFAULT_NUM_HASHES
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The estimate is the fraction of the smallest ``hashes`` values in the union that appear in both
    fingerprints. Returns 1 for two empty texts, and null if either fingerprint is null.
    """
    union_sketch = F.slice(sort_array(array_union(left, right)), 1, hashes)
    num_unmatched = array_size(array_except(union_sketch, array_intersect(left, right)))
    return 1 - num_unmatched / greatest(array_size(union_sketch), lit(1))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format the fingerprint as a string with eight hexadecimal digits per hash."""
    return lower(
        array_join(transform(fingerprint, lambda value: lpad(F.hex(value), 8, "0")), "")
    )
