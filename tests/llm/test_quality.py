"""Tests for quality rules, text count metrics and rule evaluation order."""

import pytest
from pyspark.sql import functions as F

from postlake.llm import quality
from postlake.llm.quality import (
    COUNT_COLUMNS,
    RULES,
    Rule,
    RuleProfile,
    filter_quality,
    annotate_quality,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

HIGH_QUALITY_TEXT = generate_text("good", 64)

# One deliberately low-quality text per rule, keyed by the rule it should fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": "only four words here",
    "repeated_phrases": f"{HIGH_QUALITY_TEXT} {HIGH_QUALITY_TEXT}",
    "repeated_lines": HIGH_QUALITY_TEXT + "\nclick" * 5,
    "symbols": HIGH_QUALITY_TEXT.replace(".", "##"),
    "word_length": " ".join(word * 5 for word in HIGH_QUALITY_TEXT.split()),
    "letterless_words": HIGH_QUALITY_TEXT.replace(" ", " -- "),
    "capitals": HIGH_QUALITY_TEXT.upper(),
    "digits": " ".join(f"n{7919 * n}" for n in range(1, 30)),
    "exclamations": HIGH_QUALITY_TEXT.replace(" ", "! "),
    "undecodable": HIGH_QUALITY_TEXT.replace("a", "\ufffd"),
    "bullet_list": "- " + HIGH_QUALITY_TEXT.replace(". ", "\n- "),
    "cut_off_lines": HIGH_QUALITY_TEXT.replace(". ", "...\n"),
    "placeholder": f"Lorem ipsum {HIGH_QUALITY_TEXT}",
}


def test_each_rule_rejects_its_low_quality_example(spark):
    docs = documents(spark, [HIGH_QUALITY_TEXT, *LOW_QUALITY_TEXTS.values()])
    assert [
        row.rejected_by for row in collect_sorted_by_id(annotate_quality(docs))
    ] == [None, *LOW_QUALITY_TEXTS]
    assert set(LOW_QUALITY_TEXTS) == {rule.name for rule in RULES}


def test_counts_match_hand_computed_values(spark):
    texts = [
        "a b c d e x a b c d e",
        "a a a a a a",
        "a a a a a",
        "é😀 #|\n \nx\nx\r\nx\n \n",
        "a b",
    ]
    assert annotate_quality(documents(spark, texts)).orderBy("doc_id").select(
        *COUNT_COLUMNS
    ).collect() == [
        (11, 11, 0, 0, 10),
        (6, 6, 0, 0, 6),
        (5, 5, 0, 0, 0),
        (5, 7, 2, 1, 0),
        (1, 3, 0, 0, 0),
    ]


def test_rules_are_ordered_by_rejections_per_cost():
    costs_and_rates = [(100, 0.5), (1, 0.01), (10, 0.2), (5, 0.0), (2, 0.0)]
    profiles = [
        RuleProfile(rule, *metrics) for rule, metrics in zip(RULES, costs_and_rates)
    ]
    assert quality.order_rules_by_efficiency(profiles) == [
        RULES[i] for i in (2, 1, 0, 4, 3)
    ]


def test_profiling_measures_cost_and_selectivity(spark):
    docs = documents(
        spark, [generate_text(n, 2_000) for n in range(30)] + ["short"] * 10
    )
    cheap, expensive = quality.profile_rules(
        docs, [quality.TOO_FEW_WORDS, quality.REPEATED_PHRASES]
    )

    assert (cheap.rejection_rate, expensive.rejection_rate) == (0.25, 0.0)
    assert cheap.nanoseconds < expensive.nanoseconds


def test_rules_short_circuit_after_first_rejection(spark, monkeypatch):
    raising_rule = Rule("trap", lambda m: F.assert_true(m.n_words >= 10).isNotNull())
    profiles = [
        RuleProfile(raising_rule, 1, 0.0),
        RuleProfile(quality.TOO_FEW_WORDS, 1, 0.5),
    ]
    monkeypatch.setattr(quality, "profile_rules", lambda *_: profiles)
    filtered_df = filter_quality(documents(spark, ["short", HIGH_QUALITY_TEXT]))
    assert [row.text for row in filtered_df.collect()] == [HIGH_QUALITY_TEXT]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, HIGH_QUALITY_TEXT)
    annotated_df = annotate_quality(docs.withColumn("kept", F.lit("stale")))

    assert all(
        row.kept == (row.text == HIGH_QUALITY_TEXT)
        for row in assert_extra_columns_preserved(annotated_df)
    )
    assert len(assert_extra_columns_preserved(filter_quality(docs))) == 3
    assert filter_quality(docs.limit(0)).isEmpty()
    assert_no_python_udfs(annotated_df)


@pytest.mark.parametrize("ending, repeats", [("", 0), (f" {HIGH_QUALITY_TEXT}", 128)])
def test_long_text_is_measured_without_truncation(spark, ending, repeats):
    row = annotate_quality(
        documents(
            spark, [f"{HIGH_QUALITY_TEXT} {generate_text('long', 200_000)}{ending}"]
        )
    ).first()
    assert (row.n_repeat_words, row.kept) == (repeats, True)
