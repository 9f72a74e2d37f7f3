"""Tests for toxicity model accuracy on held-out labels and for toxic sentence detection."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from reqsift.llm import jobs
from reqsift.llm.toxicity import (
    FEATURE_BITS,
    ToxicityModel,
    ToxicityTrainingSettings,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, generate_words, create_test_df

LABEL_SCHEMA = "doc_id long, toxic int"
# A synthetic insult used as the toxic sentence.
INSULT = "You útter Snarglewump"


def generate_sentences(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [*generate_words(0, 200), "you", "útter"]
    return [" ".join(rng.choices(vocabulary, k=8)) for _ in range(count)]


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (n, ". ".join(generate_sentences(n, 5) + [INSULT] * (n % 4 == 0)))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9001, 1),
        (9002, 0),
        (9008, 0),
        (9009, 0),
    ]
    return create_test_df(spark, texts + corpus.EDGE_CASE_DOCUMENTS), create_test_df(
        spark, labels, LABEL_SCHEMA
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, examples):
    toxic_text = "! ".join(
        [*generate_sentences(1000, 300), INSULT, *generate_sentences(1001, 3)]
    )
    rows = [
        (1, toxic_text),
        (2, ". ".join(generate_sentences(1002, 20))),
        *corpus.EDGE_CASE_DOCUMENTS,
    ]
    scored_df = score_toxicity(
        create_test_df(spark, rows, clashing=["Score"]), train_toxicity(*examples)
    )
    actual = collect_by_id(scored_df)
    assert [
        toxic_text[s["start"] : s["end"]] for s in actual[1]["offending_sentences"]
    ] == [INSULT]
    assert [doc_id for doc_id, row in actual.items() if row["predicted"]] == [1]
    assert actual[2]["offending_sentences"] == []
    assert actual[9001]["score"] == actual[9002]["score"] == actual[9003]["score"] == 0
    assert scored_df.count() == len(rows)


def test_sentence_scores_combine_by_noisy_or_and_threshold_is_inclusive(spark):
    zero_weight_model = ToxicityModel(
        np.zeros(1 << FEATURE_BITS, dtype=np.float32), 0.0
    )
    actual = collect_by_id(
        score_toxicity(
            create_test_df(spark, [(1, "one"), (3, "a... b?\nc")]), zero_weight_model
        )
    )
    assert (actual[1]["score"], actual[1]["predicted"]) == (0.5, 1)
    assert actual[3]["score"] == pytest.approx(1 - 0.5**3)


def test_bounded_sample_is_independent_of_partitioning_and_duplicates(examples):
    documents, labels = examples
    settings = ToxicityTrainingSettings(max_documents=120, max_bytes=20_000, steps=40)
    expected = train_toxicity(documents, labels, settings)
    actual = train_toxicity(
        documents.union(documents).repartition(5), labels.coalesce(1), settings
    )
    assert expected.bias == actual.bias
    assert np.array_equal(expected.weights, actual.weights)


def test_scores_are_zero_without_toxic_training_examples(examples):
    documents, labels = examples
    model = train_toxicity(documents, labels.filter("toxic = 0"))
    assert {row["score"] for row in collect_rows(score_toxicity(documents, model))} == {
        0
    }


def test_held_out_accuracy(spark, large_corpus_dir):
    actual = collect_by_id(jobs.toxicity_scores(spark, large_corpus_dir))
    assert all(
        r["held_out"] == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, r in actual.items()
    )
    labels = corpus.read_input_rows(large_corpus_dir, "labels", "doc_id", "toxic")
    held_out = [
        (label, actual[n]["predicted"]) for n, label in labels if actual[n]["held_out"]
    ]
    y_true, y_pred = np.array(held_out).T
    assert y_pred[y_true == 1].mean() > 0.85
    assert y_pred[y_true == 0].mean() < 0.01
