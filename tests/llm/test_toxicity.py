"""Tests for toxicity scoring and deobfuscation. All insults and their obfuscated forms are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import when

from tests.helpers import create_df, read_source_rows, values
from tests.llm.corpus import (
    documents,
    docs_from_texts,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tillhouse.llm import deobfuscation
from tillhouse.llm.characters import CodePointStrings
from tillhouse.llm.documents import is_held_out
from tillhouse.llm.jobs import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model

LABEL_SCHEMA = "doc_id long, toxic int"
BENIGN_WORDS = "you are a good little friend and i will see the letter in my garden so well known room".split()
INSULTS = ["idiot", "loser", "stupid", "fool"]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(10)
    texts = [
        rng.choices(BENIGN_WORDS, k=30) + rng.choices(INSULTS, k=doc_id % 4 == 0)
        for doc_id in range(1200)
    ]
    labels = create_df(
        LABEL_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1200)]
    )
    return train_toxicity_model(docs_from_texts(map(" ".join, texts)), labels)


def test_deobfuscation_restores_obfuscated_words_and_preserves_plain_words(model):
    expected = {
        "You 1d10t": "you idiot",
        "1o$er!!": "loser",
        "my s.t.u.p.i.d friend": "my stupid friend",
        "you are a f o o l, friend": "you are a fool friend",
        "stuuuuupiiid foooool": "stupid fool",
        "stuupid": "stupid",
        "id*ot 5-7-u-p-!-d": "idiot stupid",
        "Good little letter! Well-known room 101.": "good little letter well known room",
        "?! 2025": "",
    }
    result_df = deobfuscation.deobfuscate(docs_from_texts(expected), model.spelling)
    assert dict(values(result_df, "text", "restored_text")) == expected


def test_split_words_are_joined_but_never_across_texts(model):
    expected = {
        "you idi ot": "you idiot",
        "my stu  pid friend": "my stupid friend",
        "so st up id and well known": "so stupid and well known",
        "a los 3r": "a loser",
        "the idi": "the idi",
        "ot": "ot",
    }
    assert deobfuscation.deobfuscate_texts(
        pa.array(list(expected)), model.spelling
    ).to_pylist() == list(expected.values())


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([word for word in BENIGN_WORDS + INSULTS if len(word) > 1])
    ).map(" ".join)
)
def test_known_words_are_not_joined(model, text):
    assert deobfuscation.deobfuscate_texts(
        pa.array([text]), model.spelling
    ).to_pylist() == [text]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("fol10.!", min_size=1, max_size=5), max_size=3))
def test_viterbi_finds_minimum_cost_path(model, tokens):
    lattices = CodePointStrings.lower_case(
        pa.array([f"{token} " for token in tokens], pa.string())
    )
    arcs = deobfuscation._build_arcs(lattices)
    decoded = deobfuscation._viterbi(arcs, lattices.offsets, model.spelling)
    for start, end in zip(lattices.offsets, lattices.offsets[1:]):
        costs = {}
        for path in map(
            list,
            product(
                *[
                    range(arcs.offsets[i], arcs.offsets[i + 1])
                    for i in range(start, end)
                ]
            ),
        ):
            words = "".join(
                chr(code_point) for code_point in arcs.points[path] if code_point
            ).split()
            log_probs = model.spelling.word_log_chances(
                CodePointStrings.lower_case(pa.array(words, pa.string()))
            )
            costs[tuple(arcs.points[path])] = arcs.costs[path].sum() - log_probs.sum()
        assert costs[tuple(decoded[start:end])] == pytest.approx(
            min(costs.values()), abs=1e-3
        )


def test_drops_obfuscated_insults_and_keeps_clean_texts(model):
    clean = ["you are a good friend", "", None, "little letter " * 50_000]
    toxic = [
        "you are a l0s3r",
        "s t u p i d",
        "you idiooooot",
        "well, f.o.o.l",
        "good garden " * 5000 + "1diot " * 30,
    ]
    rows = check_and_drop_clashing_columns(
        drop_toxic(
            with_clashing_columns(docs_from_texts(clean + toxic), "score"), model
        )
    )
    assert [(row["text"], row["score"]) for row in rows] == [
        (text, "score") for text in clean
    ]


def test_every_row_is_scored(corpus):
    docs = with_clashing_columns(documents(corpus), "score", "toxic", "restored_text")
    labels = create_df(
        LABEL_SCHEMA,
        [
            (1, 1),
            (1, 0),
            (2, 1),
            (3, 0),
            (4, None),
            (None, 1),
            (30, 0),
            (-7, 0),
            (10**9, 1),
        ],
    )
    rows = check_and_drop_clashing_columns(
        score_toxicity(docs, train_toxicity_model(docs, labels))
    )
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(corpus)
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len({(row["text"] or "", row["score"]) for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )


def test_model_trained_without_labels_drops_no_rows():
    docs = docs_from_texts(["you idiot", None])
    assert (
        drop_toxic(
            docs, train_toxicity_model(docs, create_df(LABEL_SCHEMA, []))
        ).count()
        == 2
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    predicted = dict(
        values(toxicity_scores(spark, source).filter("held_out"), "doc_id", "predicted")
    )
    labelled = [
        row for row in read_source_rows(source, "labels") if row["doc_id"] in predicted
    ]
    confusion_matrix = Counter(
        (row["toxic"], predicted[row["doc_id"]]) for row in labelled
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_source, tmp_path):
    labels = spark.read.parquet(f"{small_source}/labels.parquet")
    flipped = when(is_held_out(), 1 - labels.toxic).otherwise(labels.toxic)
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_source}/documents.parquet")
    assert values(toxicity_scores(spark, str(tmp_path))) == values(
        toxicity_scores(spark, small_source)
    )
