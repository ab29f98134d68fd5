from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import when

from tests.helpers import collect_rows, read_source_rows, values
from tests.llm.corpus import (
    make_document,
    documents,
    docs_from_texts,
    random_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.documents import is_held_out
from tillhouse.llm.jobs import document_languages
from tillhouse.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)

# Syllables for generating text in synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu ne sa lo",
    "bb": "sch ei en ung ber zu ö",
    "cc": "да не по сто ли ва",
    "dd": "कि मा सु रे",
}


@pytest.fixture(scope="module")
def model():
    rng = random.Random(8)
    langs = ["bb", *SYLLABLES] * 10
    return train_language_model(
        documents(
            make_document(0, random_text(rng, 300, SYLLABLES[lang]), lang)
            for lang in langs
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.tuples(*[st.integers(-12, 0)] * 3), max_size=6), max_size=4)
)
def test_viterbi_finds_optimal_label_sequence(texts):
    def score_path(words, labels):
        return sum(word[label] for word, label in zip(words, labels)) - 2 * sum(
            a != b for a, b in pairwise(labels)
        )

    scores = np.array([word for words in texts for word in words], np.float32).reshape(
        -1, 3
    )
    offsets = lengths_to_offsets(np.array([len(words) for words in texts], int))
    labels = viterbi_decode(scores, np.arange(len(scores)), offsets, 2.0)
    for words, (start, end) in zip(texts, pairwise(offsets)):
        best_score = max(
            score_path(words, path) for path in product(range(3), repeat=len(words))
        )
        assert score_path(words, labels[start:end]) == best_score


def test_mixed_language_text_is_labelled_per_span(model):
    rng = random.Random(9)
    span_lengths = [("aa", 40), ("bb", 8), ("cc", 1), ("dd", 3), ("aa", 9)]
    segments = [
        (lang, random_text(rng, num_words, SYLLABLES[lang]))
        for lang, num_words in span_lengths
    ]
    text = "😀 " + ", ".join(segment for _, segment in segments).upper() + "."
    (row,) = collect_rows(identify_languages(docs_from_texts([text]), model))
    assert [
        (span["lang"], text[span["start"] : span["end"]].lower())
        for span in row["spans"]
    ] == segments
    assert row["lang_pred"] == "aa" and 0.6 < row["score"] < 0.9


def test_switch_penalty_prevents_span_for_single_ambiguous_word(model):
    docs = docs_from_texts(["karito munesa en loka rito"])
    span_counts = [
        len(collect_rows(identify_languages(docs, model, penalty))[0]["spans"])
        for penalty in (20.0, 0.0)
    ]
    assert span_counts == [1, 3]


def test_texts_without_known_features_get_fallback_predictions(model):
    predictions_df = identify_languages(
        docs_from_texts([None, "", "12 ?! ́", "αβγ"]), model
    )
    assert values(predictions_df, "lang_pred", "score") == [
        ("bb", 0.25),
        *[("und", 0)] * 3,
    ]


def test_every_row_gets_trained_language_or_undetermined(corpus):
    docs = with_clashing_columns(documents(corpus), "score", "spans", "count")
    rows = check_and_drop_clashing_columns(
        identify_languages(docs, train_language_model(docs))
    )
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(corpus)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (("en", "de", "fr", "es") if has_letter else ("und",))
            and 0 <= row["score"] <= 1
        )


def test_predicts_undetermined_without_training_labels():
    docs = documents([make_document(1, "some words", None)])
    assert values(
        identify_languages(docs, train_language_model(docs)), "lang_pred"
    ) == ["und"]


def test_held_out_accuracy_is_high_without_label_leakage(spark, data_dir, tmp_path):
    source_dir = f"{data_dir}/sf0.01"
    predictions = values(
        document_languages(spark, source_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_source_rows(source_dir, "documents")
    }
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    assert (
        np.mean(
            [
                lang == true_langs[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.97
    )

    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out(), "xx").otherwise(docs.lang)
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        values(
            document_languages(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "lang_pred",
            "score",
        )
        == predictions
    )
