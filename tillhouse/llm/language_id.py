"""Span-level language identification.

A word's script restricts its candidates to the languages that use that script. A character n-gram model
per language scores the word, and Viterbi decoding finds the most likely label sequence under a penalty for
each language switch. As a result, a quoted passage gets its own span, while a single ambiguous word does not.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillhouse.llm.arrays import make_list_array, find_runs, make_struct_array
from tillhouse.llm.characters import (
    CharNgramModel,
    CodePointStrings,
    Tokens,
    character_class,
    code_point_ranges,
    aggregate_counts,
)
from tillhouse.llm.tasks import SLICE_BYTES, apply_text_udf, sanitize_text
from tillhouse.operators.joins import unique_column_name

UNDETERMINED_LANG = "und"
MAX_LANGUAGES = 1024
# Recognised Unicode scripts. Letters from any other script are grouped under _OTHER_SCRIPT.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada "
    "Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han"
).split()
_OTHER_SCRIPT = len(SCRIPTS) + 1
_MARK = len(SCRIPTS) + 2
# A language uses a script if more than this fraction of its words are in that script.
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e6
_NGRAM_ORDER = 3
_SPANS_SCHEMA = "array<struct<start int, end int, lang string, confidence double>>"


@cache
def _build_script_table() -> np.ndarray:
    """Map each code point to a 1-based script ID for letters, ``_MARK`` for combining marks, or 0 otherwise."""
    script_ids = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, name in enumerate(SCRIPTS, 1):
        for code_points in code_point_ranges(rf"\p{{Script={name}}}"):
            script_ids[code_points] = script_id
    script_ids[~character_class(r"\p{L}")] = 0
    script_ids[character_class(r"\p{M}")] = _MARK
    return script_ids


def _tokenize_by_script(texts: CodePointStrings) -> tuple[Tokens, np.ndarray]:
    """Return the runs of same-script letters and their combining marks, and the script ID of each distinct token."""
    script_ids = _build_script_table()[texts.points]
    mark_starts, mark_ends = find_runs(script_ids == _MARK, texts.offsets)
    base_script_ids = np.where(
        np.isin(mark_starts, texts.offsets), 0, script_ids[mark_starts - 1]
    )
    script_ids[script_ids == _MARK] = np.repeat(
        base_script_ids, mark_ends - mark_starts
    )
    words = Tokens(texts, *find_runs(script_ids, texts.offsets))
    return (
        words,
        _build_script_table()[words.spellings.points[words.spellings.offsets[:-1]]],
    )


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model with one column per language (``spelling``) and a script-by-language mask (``is_written_in``)."""

    languages: tuple[str, ...]
    spelling: CharNgramModel
    is_written_in: np.ndarray

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        lowercased = CodePointStrings.lower_case(texts)
        words, script_ids = _tokenize_by_script(lowercased)
        scores = np.where(
            self.is_written_in[script_ids],
            self.spelling.word_log_chances(words.spellings),
            -np.inf,
        )
        scores[~self.is_written_in.any(axis=1)[script_ids]] = 0
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE)
        labels = viterbi_decode(scores, words.codes, words.firsts, switch_penalty)

        starts, ends = find_runs(labels + 1, words.firsts)
        span_offsets = np.searchsorted(starts, words.firsts)
        text_idx = words.texts[starts]
        lang_idx = labels[starts]
        span_scores = np.add.reduceat(
            scores.take(words.codes, axis=0), starts, dtype=np.float64
        )
        confidence = np.exp(
            span_scores[np.arange(len(lang_idx)), lang_idx]
            - np.logaddexp.reduce(span_scores, axis=1)
        )
        letter_counts = np.add.reduceat(words.ends - words.starts, starts)

        weighted_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(weighted_counts, (text_idx, lang_idx), letter_counts * confidence)
        total_letters = np.bincount(text_idx, letter_counts, len(texts))
        lang_names = pa.array([*self.languages, UNDETERMINED_LANG])
        start, end = (
            bound - lowercased.offsets[text_idx]
            for bound in (words.starts[starts], words.ends[ends - 1])
        )
        spans = make_struct_array(
            start=np.int32(start),
            end=np.int32(end),
            lang=lang_names.take(lang_idx),
            confidence=confidence,
        )
        return make_struct_array(
            lang_pred=lang_names.take(
                np.where(
                    total_letters > 0,
                    weighted_counts.argmax(axis=1),
                    len(self.languages),
                )
            ),
            score=np.minimum(
                weighted_counts.max(axis=1) / np.maximum(total_letters, 1), 1
            ),
            spans=make_list_array(span_offsets, spans),
        )


def viterbi_decode(
    scores: np.ndarray,
    token_ids: np.ndarray,
    text_offsets: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return the labels that maximise ``scores[token_ids]`` minus switch penalties, for texts at ``text_offsets``.

    If a word's best label leads by more than twice the penalty, it is on the best path regardless of
    context. Texts are split into segments after such words, and all segments are decoded as one batch.
    """
    is_unambiguous = (
        scores >= scores.max(axis=1, keepdims=True) - 2 * switch_penalty
    ).sum(axis=1) == 1
    is_text_start = np.zeros(len(token_ids) + 1, bool)
    is_text_start[text_offsets] = True
    boundaries = np.flatnonzero(
        is_text_start | np.append(False, is_unambiguous[token_ids])
    )
    longest_first = np.argsort(-np.diff(boundaries), kind="stable")
    starts = boundaries[longest_first]
    lengths = np.diff(boundaries)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    # ``path_scores`` holds the score of the best path into each label, relative to the best path overall.
    is_prev_best = scores.argmax(axis=1)[token_ids[starts - 1], None] == np.arange(
        scores.shape[1]
    )
    path_scores = np.where(
        is_prev_best | is_text_start[starts, None], 0, -switch_penalty
    ).astype(scores.dtype)
    backpointers = []
    for step, num_active in enumerate(active_counts):
        totals = path_scores[:num_active] + scores.take(
            token_ids[starts[:num_active] + step], axis=0
        )
        best_labels = totals.argmax(axis=1)
        relative_scores = totals - totals[np.arange(num_active), best_labels, None]
        backpointers.append((best_labels, relative_scores >= -switch_penalty))
        path_scores = np.maximum(relative_scores, -switch_penalty)

    labels = np.zeros(len(token_ids), np.int64)
    next_labels = np.empty(0, np.int64)
    for step, (step_labels, can_keep_label) in reversed(list(enumerate(backpointers))):
        unchanged_idx = np.flatnonzero(
            can_keep_label[np.arange(len(next_labels)), next_labels]
        )
        step_labels[unchanged_idx] = next_labels[unchanged_idx]
        labels[starts[: len(step_labels)] + step] = next_labels = step_labels
    return labels


def train_language_model(docs: DataFrame, table_cells: int = 2**22) -> LanguageModel:
    """Learn the character n-grams and scripts of each ``lang`` from all its texts, ignoring null ``lang`` rows.

    All languages share one table of ``table_cells`` hashed n-gram counts; allow about 100,000 cells
    or more per language. If there are no labelled rows, the model's only language is ``und``.
    """
    labelled_df = docs.filter(col("lang").isNotNull())
    lang_counts_df = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
    )
    languages = tuple(row.lang for row in lang_counts_df.collect()) or (
        UNDETERMINED_LANG,
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def update_counts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for lang in batch["lang"].unique():
            words, script_ids = _tokenize_by_script(
                CodePointStrings.lower_case(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
            )
            lang_idx = languages.index(lang.as_py())
            word_counts = np.bincount(words.codes)
            np.add.at(table[:, lang_idx], script_ids, word_counts)
            CharNgramModel(table[_MARK:], _NGRAM_ORDER).add(
                words.spellings, word_counts, lang_idx
            )

    # The first _MARK rows hold word counts per script; the remaining rows hold n-gram counts.
    shape = (_MARK + table_cells // len(languages), len(languages))
    table = aggregate_counts(
        labelled_df.select("lang", sanitize_text().alias("text")), shape, update_counts
    )
    script_counts = table[:_MARK]
    return LanguageModel(
        languages,
        CharNgramModel(table[_MARK:], _NGRAM_ORDER),
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed from ``text`` only.

    Each span has a ``start`` and ``end`` (0-based code point offsets, end exclusive), a ``lang``, and a
    ``confidence``: the probability of that language given the span's words. ``lang_pred`` is the language
    with the highest confidence-weighted letter count, and ``score`` is that count divided by the total
    number of letters. Ties, and texts in a script that no language uses, resolve to the most frequent
    training language. Null texts and texts without letters get ``und``, a score of 0 and no spans.

    ``switch_penalty`` is the natural log of the odds against a language switch between adjacent words.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    # Scale down the slice size, since the score matrix grows with the number of languages.
    slice_bytes = SLICE_BYTES // -(-len(model.languages) // 8)
    return_schema = f"lang_pred string, score double, spans {_SPANS_SCHEMA}"
    labels = apply_text_udf(
        lambda texts: broadcast_model.value.label(texts, switch_penalty),
        return_schema,
        "text",
        slice_bytes=slice_bytes,
    )
    labels_col = unique_column_name(docs, "labels")
    output_cols = {
        field: col(labels_col)[field] for field in ("lang_pred", "score", "spans")
    }
    return docs.withColumn(labels_col, labels).withColumns(output_cols).drop(labels_col)
