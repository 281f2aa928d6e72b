"""Tests for the convolutional toxicity classifier and its per-language thresholds."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlake.llm import toxicity
from postlake.llm.convnet import ConvNet, encode
from postlake.llm.texts import TextBatch
from postlake.llm.toxicity import best_threshold, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Made-up insults.
INSULTS = ["grolsh", "snerkle", "plimth", "wazzock"]
LABELLED_SCHEMA = "doc_id long, text string, lang string, toxic int"


def labelled(spark, ids):
    rows = []
    for n in ids:
        rng = random.Random(n)
        words = generate_text(n, 60).split()
        for _ in range(2 * (n % 5 == 0)):
            words.insert(rng.randrange(60), rng.choice(INSULTS))
        rows.append((n, " ".join(words), ["aa", "bb"][n % 2], int(n % 5 == 0)))
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = spark.createDataFrame(
        [(None, None, None, 1), (None, "words", None, None)], LABELLED_SCHEMA
    )
    return train_toxicity_model(labelled(spark, range(500)).union(invalid_df))


def test_classifies_held_out_texts(spark, model):
    rows = score_toxicity(labelled(spark, range(1_000, 1_300)), model).collect()

    assert sum(row.flagged == row.toxic for row in rows) >= 294
    assert set(model.thresholds) == {"aa", "bb"}
    assert all(row.threshold == model.thresholds[row.lang] for row in rows)


def test_every_row_is_used_for_training_or_calibration(spark, monkeypatch, either_size):
    training_labels, calibration_counts = [], []
    monkeypatch.setattr(
        ConvNet, "fit", lambda self, encoded, labels: training_labels.extend(labels)
    )
    monkeypatch.setattr(
        toxicity, "best_threshold", lambda counts: calibration_counts.append(counts)
    )
    train_toxicity_model(labelled(spark, [*range(300)] * 2).coalesce(2), max_rows=40)

    pooled_counts = calibration_counts[-1].sum(axis=1)
    assert 0 < len(training_labels) <= 40
    assert (pooled_counts + 2 * np.bincount(training_labels)).tolist() == [480, 120]


def test_flags_insult_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 200_000)
    docs = documents(spark, [long_text, f"{long_text} grolsh and snerkle"]).withColumn(
        "lang", F.lit("aa")
    )
    assert [
        row.flagged for row in collect_sorted_by_id(score_toxicity(docs, model))
    ] == [False, True]


def test_gradients_match_finite_differences():
    network, labels = ConvNet(), np.array([1, 0, 1])
    network.embeddings *= 50
    network.biases += 0.1
    encoded = encode(TextBatch(["one two three four", "five six", ""]))
    dense_grads, row_indices, row_grads = network.gradients(encoded, labels)
    embedding_grads = np.zeros(network.embeddings.shape)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss():
        logits = network.logits(encoded)
        return (np.logaddexp(0, logits) - labels * logits).sum()

    for weights, gradient in zip(
        [*network.dense, network.embeddings], [*dense_grads, embedding_grads]
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.03
        )
        weights[index] -= 1e-3


def test_wide_filters_learn_word_order():
    def make_examples(ids):
        bigrams = (["blue moon", "moon blue"][n % 2] for n in ids)
        texts = [
            f"{generate_text(n, 3, 'ba bo')} {bigram} {generate_text(-n, 3, 'ba bo')}"
            for n, bigram in zip(ids, bigrams)
        ]
        return encode(TextBatch(texts)), np.array(ids) % 2

    network = ConvNet()
    network.fit(*make_examples(range(400)))
    encoded, labels = make_examples(range(1_000, 1_100))
    assert ((network.logits(encoded) > 0) == labels).mean() > 0.95


def test_score_is_independent_of_other_texts_in_batch():
    network = ConvNet()
    texts = ["one", "", "two three four five", "six"]
    unbatched_logits = [network.logits(encode(TextBatch([text])))[0] for text in texts]
    assert network.logits(encode(TextBatch(texts))) == pytest.approx(
        unbatched_logits, abs=1e-7
    )


def test_best_threshold_is_midpoint_between_classes():
    counts = np.zeros((2, 10))
    counts[0, :2], counts[1, 6:] = 50, 5
    assert best_threshold(counts) == 0.4
    assert best_threshold(counts * 0) == 0.5


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark, "you grolsh, you plimth")
    for row in assert_extra_columns_preserved(score_toxicity(docs, model)):
        assert (row.flagged, row.threshold) == (
            "grolsh" in (row.text or ""),
            model.default_threshold,
        )

    empty_model = train_toxicity_model(labelled(spark, []))
    assert not any(row.flagged for row in score_toxicity(docs, empty_model).collect())
    assert score_toxicity(docs.limit(0), model).isEmpty()
