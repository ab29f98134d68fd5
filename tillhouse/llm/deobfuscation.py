"""Restore obfuscated words (``1d10t``, ``i.d.i.o.t``, ``i d i o t``, ``idi ot``, ``idiooot``) with a noisy channel model.

Each character of a token can decode to itself, a letter that it resembles, a word boundary or nothing
(epsilon). These candidates form a lattice. The channel model scores each arc, a character n-gram model of
the corpus scores each decoded sequence, and Viterbi finds the lowest-cost path. No word list is required.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    run_start_mask,
    split_spans,
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    concat_ranges,
)
from tillhouse.llm.characters import (
    BOUNDARY,
    LETTER_PATTERN,
    MAX_ORDER,
    CharNgramModel,
    CodePointStrings,
    Tokens,
    advance_contexts,
    to_symbols,
    character_class,
    aggregate_counts,
)
from tillhouse.llm.tasks import apply_text_udf, sanitize_text

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Channel model costs, as negative log probabilities (natural log).
HOMOGLYPH_COST = 3.0
SYMBOL_AS_BOUNDARY_COST = 5.0
SPACING_COST = 2.0
SPLIT_WORD_COST = 8.0
REPETITION_COST = 4.5
# A word may be a fragment if its end-of-word cost under the character model exceeds this threshold.
_FRAGMENT_END_COST = 5.0
# Longer tokens are decoded in chunks to bound the lattice depth.
_MAX_LATTICE_LENGTH = 256
_EPSILON_SYMBOL = 0


def train_char_model(docs: DataFrame, table_size: int = 2**22) -> CharNgramModel:
    """Train a character n-gram model on all words in the corpus, with ``table_size`` rows in its hash table."""

    def update_counts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        words = Tokens.words(CodePointStrings.lower_case(batch["text"]))
        CharNgramModel(table, MAX_ORDER).add(words.spellings, np.bincount(words.codes))

    return CharNgramModel(
        aggregate_counts(
            docs.select(sanitize_text().alias("text")), (table_size, 1), update_counts
        ),
        MAX_ORDER,
    )


def deobfuscate(docs: DataFrame, char_model: CharNgramModel) -> DataFrame:
    """Add ``restored_text``: the most likely words, lowercased and separated by single spaces.

    Characters not decoded as letters act only as word separators. Text without letters yields an empty string.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)
    return docs.withColumn(
        "restored_text",
        apply_text_udf(
            lambda texts: deobfuscate_texts(texts, broadcast_model.value),
            "string",
            "text",
        ),
    )


def deobfuscate_texts(texts: pa.Array, char_model: CharNgramModel) -> pa.Array:
    """Deobfuscate a batch of texts, decoding each distinct token only once."""
    tokens = _tokenize(CodePointStrings.lower_case(texts), char_model)
    decoded_tokens = _decode(tokens.spellings, char_model).to_arrow().take(tokens.codes)
    return pc.ascii_rtrim(
        pc.binary_join(make_list_array(tokens.firsts, decoded_tokens), ""), " "
    )


def _tokenize(texts: CodePointStrings, char_model: CharNgramModel) -> Tokens:
    """Split on whitespace, except where it may fall inside a word and must be resolved by the lattice.

    Whitespace is ambiguous after a fragment, and between adjacent spans with at most one letter or digit each.
    """
    starts, ends = find_runs(character_class(r"\S")[texts.points], texts.offsets)
    is_short = (
        np.add.reduceat(
            character_class(r"[\p{L}\d]")[texts.points], starts, dtype=np.int32
        )
        <= 1
    )
    is_token_start = np.ones(len(starts) + 1, bool)
    is_token_start[1:-1] = ~(
        is_short[1:] & is_short[:-1]
        | _is_fragment(texts, starts, ends, char_model)[:-1]
    )
    is_token_start[np.searchsorted(starts, texts.offsets)] = True
    return Tokens(
        texts,
        *split_spans(
            starts[is_token_start[:-1]], ends[is_token_start[1:]], _MAX_LATTICE_LENGTH
        ),
    )


def _is_fragment(
    texts: CodePointStrings,
    starts: np.ndarray,
    ends: np.ndarray,
    char_model: CharNgramModel,
) -> np.ndarray:
    """Return a mask of the spans whose trailing letters are unlikely to end a word under the model."""
    contexts = np.full(len(ends), BOUNDARY, np.uint64)
    for lag in range(MAX_ORDER - 1, 0, -1):
        code_points = texts.points.take(ends - lag, mode="clip")
        is_letter = character_class(LETTER_PATTERN)[code_points] & (
            ends - lag >= starts
        )
        contexts = advance_contexts(
            contexts, to_symbols(np.where(is_letter, code_points, BOUNDARY))
        )
    encoded = pa.array(contexts).dictionary_encode()
    distinct_contexts = encoded.dictionary.to_numpy()
    costs = -char_model.log_chances(
        distinct_contexts, np.full_like(distinct_contexts, BOUNDARY)
    )[:, 0]
    return ((distinct_contexts != BOUNDARY) & (costs > _FRAGMENT_END_COST))[
        encoded.indices.to_numpy()
    ]


class _Arcs(NamedTuple):
    """Lattice arcs. Character ``i`` can decode to any of ``points[offsets[i]:offsets[i + 1]]``, at the matching cost."""

    offsets: np.ndarray
    points: np.ndarray
    costs: np.ndarray


def _decode(tokens: CodePointStrings, char_model: CharNgramModel) -> CodePointStrings:
    """Decode each token into its most likely words, each followed by a space."""
    code_points = np.insert(tokens.points, tokens.offsets[1:], BOUNDARY)
    offsets = lengths_to_offsets(tokens.lengths + 1)
    is_letter = character_class(LETTER_PATTERN)[code_points]
    decoded = np.where(is_letter, code_points, BOUNDARY)

    # Only tokens that contain both a letter and an ambiguous character need a lattice.
    precedes_letter = np.roll(is_letter, -1)
    precedes_letter[offsets[1:] - 1] = False
    is_ambiguous = np.isin(code_points, [*map(ord, HOMOGLYPHS)]) | np.where(
        is_letter, ~run_start_mask(code_points), precedes_letter
    )
    needs_lattice = np.logical_or.reduceat(
        is_ambiguous, offsets[:-1]
    ) & np.logical_or.reduceat(is_letter, offsets[:-1])
    lengths = np.diff(offsets)[needs_lattice]
    positions = concat_ranges(offsets[:-1][needs_lattice], lengths)
    ambiguous_tokens = CodePointStrings(
        code_points[positions], lengths_to_offsets(lengths)
    )
    decoded[positions] = _viterbi(
        _build_arcs(ambiguous_tokens), ambiguous_tokens.offsets, char_model
    )

    emitted_idx = np.flatnonzero(decoded != _EPSILON_SYMBOL)
    is_boundary = decoded[emitted_idx] == BOUNDARY
    output_idx = emitted_idx[~(is_boundary & np.roll(is_boundary, 1))]
    return CodePointStrings(decoded[output_idx], np.searchsorted(output_idx, offsets))


def _build_arcs(tokens: CodePointStrings) -> _Arcs:
    """Build the lattice arcs and their channel costs. Each token must end in a boundary."""
    code_points = tokens.points
    is_letter = character_class(LETTER_PATTERN)[code_points]
    is_repeat = ~run_start_mask(code_points)
    is_last = np.zeros(len(code_points), bool)
    is_last[tokens.offsets[1:] - 1] = True
    follows_letter = np.roll(is_letter, 1)
    precedes_letter = np.roll(is_letter, -1)
    # A digit, @ or $ next to a letter, or any homoglyph between two letters, is rarely just punctuation.
    is_suspicious = character_class(r"[\d@$]")[code_points] & (
        follows_letter | precedes_letter
    )
    is_suspicious |= (
        np.isin(code_points, [*map(ord, HOMOGLYPHS)]) & follows_letter & precedes_letter
    )
    # Runs of three or more identical characters are not normal spelling, so deleting from them has zero cost.
    is_elongated = np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
    # Whitespace next to two or more letters is almost always a real word boundary.
    adjacent_to_word = follows_letter & np.roll(
        is_letter, 2
    ) | precedes_letter & np.roll(is_letter, -2)
    spacing_cost = np.where(
        character_class(r"\s")[code_points] & adjacent_to_word,
        SPLIT_WORD_COST,
        SPACING_COST,
    )

    arc_rules = [
        (is_letter, code_points, 0),
        (~is_letter, BOUNDARY, SYMBOL_AS_BOUNDARY_COST * is_suspicious),
        (
            ~is_letter & ~is_last & ~is_repeat,
            _EPSILON_SYMBOL,
            spacing_cost + HOMOGLYPH_COST * is_suspicious,
        ),
        (
            is_repeat & ~is_last,
            _EPSILON_SYMBOL,
            REPETITION_COST * (is_letter & ~is_elongated),
        ),
        *[
            (code_points == ord(glyph), ord(letter), HOMOGLYPH_COST)
            for glyph in HOMOGLYPHS
            for letter in HOMOGLYPHS[glyph]
        ],
    ]
    arcs_by_rule = [
        (
            positions := np.flatnonzero(mask),
            *[
                np.broadcast_to(value, len(code_points))[positions]
                for value in (output, cost)
            ],
        )
        for mask, output, cost in arc_rules
    ]
    positions, outputs, costs = map(np.concatenate, zip(*arcs_by_rule))
    order = np.argsort(positions, kind="stable")
    return _Arcs(
        lengths_to_offsets(np.bincount(positions, minlength=len(code_points))),
        outputs[order],
        costs[order],
    )


def _viterbi(
    arcs: _Arcs, offsets: np.ndarray, char_model: CharNgramModel
) -> np.ndarray:
    """Return each character's output on its token's lowest-cost path. All tokens are decoded in lockstep.

    A path's state is its context in the character model, and only the lowest-cost path into each state
    survives. Every token ends in a boundary, so its paths converge to a single final state.
    """
    positions = offsets[:-1]
    contexts = np.full(len(positions), BOUNDARY, np.uint64)
    costs = np.zeros(len(positions))
    is_last = np.zeros(offsets[-1], bool)
    is_last[offsets[1:] - 1] = True
    active = np.arange(len(positions))
    backpointers = []
    while len(active):
        fan_out = arcs.offsets[positions + 1] - arcs.offsets[positions]
        parents = parent_indices(fan_out)
        arc_idx = concat_ranges(arcs.offsets[positions], fan_out)
        positions = positions[parents]
        contexts = contexts[parents]
        costs = costs[parents] + arcs.costs[arc_idx]
        symbols = to_symbols(arcs.points[arc_idx])
        emitted_idx = np.flatnonzero(
            (symbols != _EPSILON_SYMBOL)
            & ((symbols != BOUNDARY) | (contexts != BOUNDARY))
        )
        costs[emitted_idx] -= char_model.log_chances(
            contexts[emitted_idx], symbols[emitted_idx]
        )[:, 0]
        contexts[emitted_idx] = advance_contexts(
            contexts[emitted_idx], symbols[emitted_idx]
        )

        best = _cheapest_per_state(positions, contexts, costs)
        finished = is_last[positions[best]]
        backpointers.append(
            (
                positions[best],
                arc_idx[best],
                active[parents[best]],
                np.flatnonzero(finished),
            )
        )
        active = np.flatnonzero(~finished)
        positions = positions[best[active]] + 1
        contexts = contexts[best[active]]
        costs = costs[best[active]]

    decoded = np.zeros(offsets[-1], np.uint32)
    paths = np.empty(0, np.int64)
    for positions, arc_idx, parents, finished in reversed(backpointers):
        paths = np.append(paths, finished)
        decoded[positions[paths]] = arcs.points[arc_idx[paths]]
        paths = parents[paths]
    return decoded


def _cheapest_per_state(
    positions: np.ndarray, contexts: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of the lowest-cost path per (position, context). Ties go to the first path."""
    state_keys = (
        positions << 32 | pa.array(contexts).dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(state_keys, kind="stable")
    is_group_start = run_start_mask(state_keys[order])
    group_ids = np.cumsum(is_group_start) - 1
    min_cost_idx = np.flatnonzero(
        costs[order]
        == np.minimum.reduceat(costs[order], np.flatnonzero(is_group_start))[group_ids]
    )
    return np.sort(order[min_cost_idx[run_start_mask(group_ids[min_cost_idx])]])
