"""Tokenize documents with a ``tokenizers`` JSON definition and split the ids into pieces that fit a sequence."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import (
    make_binary_array,
    flatten_strings,
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    make_struct_array,
)
from tillhouse.llm.tasks import apply_text_udf

TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 64
_ENCODE_BATCH_SIZE = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of at most ``capacity``.

    ``tokenizer_json`` is the content of a tokenizer file. The result has ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    uint32). Only documents longer than ``capacity`` are split, and only their first piece may be
    short. A null or empty text produces one piece containing only ``end_id``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = _get_encoder(broadcast_json.value).encode(texts)
        lengths = np.diff(offsets) + 1
        piece_counts = -(-lengths // capacity)
        doc_idx = parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        ends = lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        packed_ids = make_binary_array(
            np.insert(ids, offsets[1:], end_id), lengths_to_offsets(ends - starts)
        ).cast(pa.binary())
        pieces = make_struct_array(
            piece=piece_idx.astype(np.int32),
            start=starts,
            length=ends - starts,
            ids=packed_ids,
        )
        return make_list_array(lengths_to_offsets(piece_counts), pieces)

    pieces_col = apply_text_udf(
        tokenize_batch,
        "array<struct<piece int, start long, length long, ids binary>>",
        "text",
    )
    return docs.select("doc_id", pieces_col.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return _CachingEncoder(definition)


class _CachingEncoder:
    """Tokenizer wrapper that caches the token ids of common words.

    A byte-level tokenizer never merges across a single space between two words, so a text's ids
    are the concatenated ids of its words, each with its leading space. Other tokenizers bypass the
    cache and encode whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._opens_word = np.zeros(256, bool)
        if not _preserves_word_boundaries(tokenizer):
            return
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._opens_word[ord(" ") + 1 :] = True
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *[content[0] for content in added_tokens.values()],
            ]
        ] = False
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = [
            len(token) for token in id_to_token.values()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._opens_word.any():
            return self._ask(texts)
        data, offsets = flatten_strings(texts)
        spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[
            spaces[
                (data[spaces - 1] > ord(" "))
                & self._opens_word[data[spaces + 1]]
                & ~is_boundary[spaces + 1]
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_strings(
            self._ids_of(make_binary_array(data, boundaries))
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Dictionary encoding keeps first-seen order, so cached words precede new ones."""
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._ask_words(dict_encoded.dictionary[num_cached:])]
        )
        # Words seen first tend to be the most common, so evict the newest entries.
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:_CACHED_WORDS],
            ids[:_CACHED_WORDS],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _ask_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(words)
        first_byte, second_byte = (
            data.take(offsets[:-1] + i, mode="clip") for i in range(2)
        )
        is_inner = (
            (np.diff(offsets) > 1)
            & (first_byte == ord(" "))
            & self._opens_word[second_byte]
        )
        leading_word_ids = make_binary_array(*self._ask(words.filter(~is_inner)))
        word_ids = pa.concat_arrays(
            [leading_word_ids, self._ask_inner_words(words.filter(is_inner))]
        )
        return word_ids.take(
            np.where(
                is_inner,
                len(leading_word_ids) + np.cumsum(is_inner),
                np.cumsum(~is_inner),
            )
            - 1
        )

    def _ask_inner_words(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed words in concatenated groups, then split the ids per word using token byte lengths."""
        data, offsets = flatten_strings(words)
        ids, _ = self._ask(
            make_binary_array(
                data, np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
            )
        )
        return make_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = strings.cast(pa.large_string()).to_pylist()
        id_lists = [
            encoding.ids
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer: it is lossless, and no token spans two words."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(char) is not None for char in ByteLevel.alphabet()
        )
        and not any(
            getattr(model, affix, None)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )
