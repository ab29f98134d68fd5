"""Toxicity scoring for texts that may contain obfuscated words.

Texts are first deobfuscated with a character model trained on the whole corpus (see ``deobfuscation``).
The classifier's features (``cues``) are words and word prefixes that are much more frequent in the
toxic labelled examples. It is a logistic regression on feature counts and text length. Feature
weights are constrained to be non-negative, so benign words cannot cancel out toxic ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, log, when, xxhash64

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    mix64,
    concat_ranges,
    make_struct_array,
)
from tillhouse.llm.characters import BOUNDARY, CharNgramModel, CodePointStrings, Tokens
from tillhouse.llm.deobfuscation import deobfuscate, train_char_model, deobfuscate_texts
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    rebatch_by_text_size,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.storage import materialise

DEFAULT_THRESHOLD = 0.5
_SHORTEST_STEM, _LONGEST_STEM = 3, 12
# Feature selection thresholds: minimum ratio of toxic to non-toxic frequency, and minimum G statistic.
_MIN_LIFT = 3
_MIN_EVIDENCE = 4
_SPARSITY, _SHRINKAGE = 0.5, 0.02
_TRAINING_STEPS = 1500


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``weights`` holds one entry per feature in ``cues``, then the length weight and the intercept."""

    spelling: CharNgramModel
    cues: pa.Array
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                _DesignMatrix(
                    _count_features(deobfuscate_texts(texts, self.spelling), self.cues)
                ).times(self.weights)
            )
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_cues: int = 2048
) -> ToxicityModel:
    """Train the character model on all texts, and the classifier on ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The classifier is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their
    id, and only their counts of at most ``max_cues`` features are collected to the driver. Null labels
    and labels with no matching document are ignored. Duplicate texts count as one example, which is
    toxic if any of its labels is. With no toxic examples, every text scores below the threshold.
    """
    char_model = train_char_model(docs)
    valid_labels = labels.filter(col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    repartitioned = deduplicated.repartition(
        get_shuffle_partitions(docs.sparkSession), xxhash64("text")
    )
    examples = materialise(
        deobfuscate(repartitioned, char_model).select(
            col("restored_text").alias("text"), "toxic"
        )
    )

    features = _select_features(examples, max_cues)
    counts_schema = "words long, cues array<struct<cue int, count int>>"
    counts = apply_text_udf(
        lambda texts: _count_features(texts, features), counts_schema, "text"
    ).alias("counts")
    featurised = examples.select(xxhash64("text").alias("draw"), "toxic", counts)
    sample = featurised.orderBy("draw", "toxic").limit(max_examples).toArrow()
    weights = _fit_logistic_regression(
        _DesignMatrix(sample["counts"].combine_chunks()),
        sample["toxic"].to_numpy(),
        len(features),
    )
    return ToxicityModel(char_model, features, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 that depends only on the text. Null and empty texts are scored as having no features."""
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged."""
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.scores(texts), "double", "text"
    )


def _hash_prefixes(words: CodePointStrings) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every candidate feature: each word's prefixes, and the whole word with its end marker."""
    code_points = np.insert(words.points, words.offsets[1:], BOUNDARY)
    lengths = words.lengths + 1
    word_idx = parent_indices(lengths)
    prefix_len = concat_ranges(1, lengths)
    hash_sums = np.append(
        np.uint64(0),
        np.cumsum(mix64(code_points + prefix_len.astype(np.uint64) * GOLDEN_GAMMA)),
    )
    end_idx = np.flatnonzero(
        (code_points == BOUNDARY)
        | (prefix_len >= _SHORTEST_STEM) & (prefix_len <= _LONGEST_STEM)
    )
    return word_idx[end_idx], (
        hash_sums[end_idx + 1] - hash_sums[end_idx + 1 - prefix_len[end_idx]]
    ).view(np.int64)


def _count_prefix_occurrences(
    words: Tokens, vocab_ids: np.ndarray, prefix_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (text index, prefix id, count) arrays, given the prefix ids of each vocabulary word."""
    prefix_offsets = lengths_to_offsets(
        np.bincount(vocab_ids, minlength=len(words.spellings.lengths))
    )
    counts = np.diff(prefix_offsets)[words.codes]
    pairs = np.sort(
        np.repeat(words.texts, counts) << 32
        | prefix_ids[concat_ranges(prefix_offsets[words.codes], counts)]
    )
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts].astype(np.int32),
        np.diff(run_starts, append=len(pairs)).astype(np.int32),
    )


def _select_features(examples: DataFrame, max_features: int) -> pa.Array:
    """Return the hashes of the prefixes most strongly associated with the toxic label, ranked by G statistic."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words = Tokens.words(CodePointStrings.lower_case(batch["text"]))
            vocab_ids, hashes = _hash_prefixes(words.spellings)
            prefixes = pa.array(hashes).dictionary_encode()
            text_idx, prefix_ids, _ = _count_prefix_occurrences(
                words, vocab_ids, prefixes.indices.to_numpy()
            )
            toxic_counts = np.bincount(
                prefix_ids, batch["toxic"].to_numpy()[text_idx]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "stem": prefixes.dictionary,
                    "texts": np.bincount(prefix_ids),
                    "toxic": toxic_counts,
                }
            )

    total_texts, total_toxic = examples.agg(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()
    by_prefix = map_batches(
        examples, count_doc_frequencies, "stem long, texts long, toxic long"
    ).groupBy("stem")
    text_count = col("texts")
    toxic_count = col("toxic")
    null_log_likelihood = _log_likelihood(lit(total_toxic), lit(total_texts))
    g_statistic = 2 * (
        _log_likelihood(toxic_count, text_count)
        + _log_likelihood(total_toxic - toxic_count, total_texts - text_count)
        - null_log_likelihood
    )
    candidates = (
        by_prefix.agg(
            F.sum(text_count).alias("texts"), F.sum(toxic_count).alias("toxic")
        )
        .filter(
            (toxic_count > 1)
            & (
                toxic_count * (total_texts - total_toxic)
                >= _MIN_LIFT * (text_count - toxic_count) * total_toxic
            )
        )
        .filter(g_statistic >= _MIN_EVIDENCE)
    )
    return (
        candidates.orderBy(g_statistic.desc(), "stem")
        .limit(max_features)
        .select("stem")
        .toArrow()["stem"]
        .combine_chunks()
    )


def _log_likelihood(toxic_count: Column, text_count: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``toxic_count`` positives in ``text_count`` texts, at the observed rate."""
    return sum(
        when(count > 0, count * log(count / text_count)).otherwise(0.0)
        for count in (toxic_count, text_count - toxic_count)
    )


def _count_features(deobfuscated_texts: pa.Array, features: pa.Array) -> pa.StructArray:
    """Return each text's number of ``words`` and the ``count`` of each feature (``cue``) it contains."""
    words = Tokens.words(CodePointStrings.lower_case(deobfuscated_texts))
    vocab_ids, hashes = _hash_prefixes(words.spellings)
    feature_ids = pc.index_in(hashes, features).fill_null(-1).to_numpy()
    text_idx, feature_idx, counts = _count_prefix_occurrences(
        words, vocab_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]
    )
    offsets = np.searchsorted(text_idx, np.arange(len(deobfuscated_texts) + 1))
    return make_struct_array(
        words=np.diff(words.firsts),
        cues=make_list_array(offsets, make_struct_array(cue=feature_idx, count=counts)),
    )


class _DesignMatrix:
    """Sparse design matrix with one column per feature, then a text length column and an intercept column."""

    def __init__(self, counts: pa.StructArray):
        feature_ids, feature_counts = counts.field("cues").flatten().flatten()
        self._text = parent_indices(counts.field("cues").value_lengths().to_numpy())
        self._cue = feature_ids.to_numpy()
        self._value = np.log1p(feature_counts.to_numpy())
        self._length = np.log1p(counts.field("words").to_numpy() / 100)

    def times(self, weights: np.ndarray) -> np.ndarray:
        feature_terms = np.bincount(
            self._text, self._value * weights[self._cue], len(self._length)
        )
        return feature_terms + weights[-2] * self._length + weights[-1]

    def transposed_times(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        feature_sums = np.bincount(
            self._cue, self._value * row_values[self._text], num_features
        )
        return np.append(
            feature_sums, [np.sum(self._length * row_values), row_values.sum()]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    design: _DesignMatrix, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit an elastic-net logistic regression by accelerated projected gradient descent.

    Feature weights are constrained to be non-negative and the length weight non-positive. One empty,
    non-toxic pseudo-observation keeps the intercept finite, and negative when there are no toxic examples.
    """
    is_feature = np.arange(num_features + 2) < num_features
    lower_bounds = np.where(is_feature, 0, -np.inf)
    upper_bounds = np.append(np.full(num_features, np.inf), [0, np.inf])
    # The row sums of an upper bound on the Hessian give a safe step size for each weight.
    curvature = (
        design.transposed_times(design.times(np.ones(num_features + 2)), num_features)
        / 4
        + 1
    )
    weights = lookahead = np.zeros(num_features + 2)
    for step in range(_TRAINING_STEPS):
        gradient = design.transposed_times(
            _sigmoid(design.times(lookahead)) - labels, num_features
        )
        gradient += _SPARSITY * is_feature + _SHRINKAGE * lookahead
        gradient[-1] += _sigmoid(lookahead[-1])
        prev_weights = weights
        weights = np.clip(lookahead - gradient / curvature, lower_bounds, upper_bounds)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
