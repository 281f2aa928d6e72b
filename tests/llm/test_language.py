"""Tests for language identification, checked against a per-word reference implementation."""

import math
import re
from collections import Counter

import pytest

from postlake.llm.language import LONGEST_GRAM, identify_language, train_language_model
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Synthetic languages. The first two share some syllables.
LANGUAGES = {
    "aa": "ka ki ku ta to na",
    "bb": "sch ung ein ta to er",
    "cc": "жи ло ва ст ой",
}
TRAINING_EXAMPLES = [
    (lang, generate_text(n, 40, syllables))
    for lang, syllables in LANGUAGES.items()
    for n in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_EXAMPLES, (None, "unlabelled"), ("dd", None)]
    return train_language_model(spark.createDataFrame(rows, "lang string, text string"))


def features(word, ngram_size):
    padded = f" {word} "
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def tokenize_words(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def word_scores(word):
    for ngram_size in (0, *range(LONGEST_GRAM, 0, -1)):
        counts = {lang: Counter() for lang in LANGUAGES}
        for lang, text in TRAINING_EXAMPLES:
            counts[lang].update(
                feature
                for token in tokenize_words(text)
                for feature in features(token, ngram_size)
            )
        if known_features := [
            feature
            for feature in features(word, ngram_size)
            if any(c[feature] for c in counts.values())
        ]:
            return [
                sum(
                    math.log1p(lang_counts[feature] / lang_counts.total() / 1e-7)
                    for feature in known_features
                )
                / len(known_features)
                for lang_counts in counts.values()
            ]


def test_scores_match_reference_implementation(spark, model):
    texts = [
        "tato",
        "Kakikukakiku 12 tota!",
        "ungungungeinung",
        "жиловастойжи ka",
        "xq tato",
    ]
    for row in collect_sorted_by_id(identify_language(documents(spark, texts), model)):
        scores = [word_scores(word) for word in tokenize_words(row.text)]
        likelihoods = [
            math.exp(sum(lang_scores) / len(scores)) for lang_scores in zip(*scores)
        ]

        assert row.lang_pred == list(LANGUAGES)[likelihoods.index(max(likelihoods))]
        assert row.score == pytest.approx(max(likelihoods) / sum(likelihoods), rel=1e-4)


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text(1, 60_000, LANGUAGES['aa'])} {generate_text(2, 120_000, LANGUAGES['cc'])}"
    assert identify_language(documents(spark, [text]), model).first().lang_pred == "cc"


def test_handles_edge_case_rows(spark, model):
    text = generate_text(9, 20, LANGUAGES["bb"])
    for row in assert_extra_columns_preserved(
        identify_language(make_edge_case_documents(spark, text), model)
    ):
        assert (row.lang_pred, row.score > 0) == (
            ("bb", True) if row.text == text else ("und", False)
        )

    rows = collect_sorted_by_id(
        identify_language(documents(spark, ["12 + 3 \u0301", "漢"]), model)
    )
    assert [row.lang_pred in LANGUAGES for row in rows] == [False, True]


def test_empty_model_predicts_undetermined(spark):
    docs = make_edge_case_documents(spark, "some words")
    empty_model = train_language_model(docs.limit(0))

    assert {
        row.lang_pred for row in identify_language(docs, empty_model).collect()
    } == {"und"}
    assert identify_language(docs.limit(0), empty_model).isEmpty()
