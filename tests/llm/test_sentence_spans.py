"""Tests for sentence span deduplication, checked against a set-based reference implementation."""

import random

from postlake.llm.sentence_spans import SpanConfig, remove_repeated_spans
from postlake.llm.texts import TextBatch
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    generate_unspaced_text,
)

PASSAGE = generate_text("passage", 56)


def reference_spans(sentences, config):
    def meets_min_length(start, end):
        num_words = len(" ".join(sentences[start:end]).split())
        reaches_target = (
            end - start >= config.sentences or num_words >= config.enough_words
        )
        return reaches_target and num_words >= config.min_words

    spans = set()
    for i in range(len(sentences)):
        forward_spans = [(i, end) for end in range(i + 1, len(sentences) + 1)]
        backward_spans = [(start, i + 1) for start in range(i, -1, -1)]
        for candidates in (forward_spans, backward_spans):
            spans.update([span for span in candidates if meets_min_length(*span)][:1])
    return sorted(spans)


def reference_span_removal(sentences_by_doc, config):
    seen, results = set(), []
    for sentences in sentences_by_doc:
        duplicate_indices = set()
        for start, end in reference_spans(sentences, config):
            words = tuple(" ".join(sentences[start:end]).lower().split())
            duplicate_indices.update(range(start, end) if words in seen else ())
            seen.add(words)
        results.append(
            " ".join(
                s for i, s in enumerate(sentences) if i not in duplicate_indices
            ).split()
        )
    return results


def test_span_removal_matches_reference_implementation(spark, either_size):
    rng = random.Random(0)
    config = SpanConfig(sentences=3, min_words=6, enough_words=12)
    sentence_pool = [
        generate_text(n, n) + rng.choice([".", "!", '?"']) for n in range(1, 8)
    ]
    sentences_by_doc = [
        rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(60)
    ]
    texts = [
        rng.choice([" ", "\n", "  "]).join(sentences) for sentences in sentences_by_doc
    ]

    rows = collect_sorted_by_id(remove_repeated_spans(documents(spark, texts), config))
    assert [row.text.split() for row in rows] == reference_span_removal(
        sentences_by_doc, config
    )
    assert 0 < sum(row.removed_chars > 0 for row in rows) < len(texts)


def test_fully_removes_duplicate_with_uneven_sentence_lengths(spark):
    passage = " ".join(
        generate_text(num_words, num_words).replace(".", "") + "."
        for num_words in (45, 17, 12)
    )
    texts = [passage, passage, f"Before. {passage} After."]
    rows = collect_sorted_by_id(remove_repeated_spans(documents(spark, texts)))
    assert [row.text for row in rows] == [passage, "", "Before. After."]


def test_reports_removed_spans_and_preserves_line_breaks(spark):
    texts = [
        f"First.\n{PASSAGE}",
        f"Ünï 😀. {PASSAGE.upper()}\nEnd.",
        f"A.\n{PASSAGE}\nB.",
        PASSAGE,
    ]
    first, second, third, duplicate = collect_sorted_by_id(
        remove_repeated_spans(documents(spark, texts))
    )

    assert (first.text, first.removed_spans, first.removed_chars) == (texts[0], [], 0)
    assert (second.text, third.text, duplicate.text) == ("Ünï 😀.\nEnd.", "A.\nB.", "")
    assert [tuple(span) for span in second.removed_spans] == [(7, 8 + len(PASSAGE))]


def test_period_ends_sentence_before_closing_punctuation_but_not_inside_word(spark):
    punctuated = PASSAGE.replace(".", '.")**')
    dotted_words = generate_text("short", 32).replace(".", ".org")
    texts = [
        f"A. {punctuated}",
        f"B. {punctuated} End.",
        f"C {dotted_words}",
        f"D {dotted_words}",
    ]
    rows = collect_sorted_by_id(remove_repeated_spans(documents(spark, texts)))
    assert [row.text for row in rows] == [texts[0], "B. End.", *texts[2:]]


def test_detects_all_long_duplicates_without_sentence_boundaries(spark):
    def generate_unpunctuated(seed, num_words):
        return generate_text(seed, num_words).replace(".", "")

    contexts = [
        (
            generate_unpunctuated(f"before {n}", n % 23),
            generate_unpunctuated(f"after {n}", n % 17),
        )
        for n in range(400)
    ]
    texts = [
        f"{prefix} {generate_unpunctuated(n // 2, 51)} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    rows = collect_sorted_by_id(remove_repeated_spans(documents(spark, texts)))

    assert [row.text for row in rows[::2]] == texts[::2]
    for row, text, (prefix, suffix) in list(zip(rows, texts, contexts))[1::2]:
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        assert len(text.split()) - len(row.text.split()) >= 20


def test_removes_whole_sentences_in_text_without_spaces(spark):
    first, shared, second, third = (generate_unspaced_text(n, 48) for n in range(4))
    result_df = remove_repeated_spans(
        documents(spark, [first + shared, second + shared + third])
    )
    assert [row.text for row in collect_sorted_by_id(result_df)] == [
        first + shared,
        second + third,
    ]


def test_repetitive_text_produces_few_spans(spark):
    text = f"{'again ' * 50_000}\n{PASSAGE}"
    assert len(SpanConfig().spans(TextBatch([text]))[0]) < 50
    assert (
        remove_repeated_spans(documents(spark, [text])).first().text
        == f"again\n{PASSAGE}"
    )


def test_removes_high_frequency_passage_including_at_end_of_long_text(
    spark, as_if_large
):
    unique_texts = [generate_text(n, 16) for n in range(300)] + [
        generate_text("long", 200_000)
    ]
    texts = [
        text if n % 3 else f"{text} {PASSAGE}" for n, text in enumerate(unique_texts)
    ]
    rows = collect_sorted_by_id(remove_repeated_spans(documents(spark, texts)))
    assert [row.text for row in rows] == [texts[0], *unique_texts[1:]]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, PASSAGE)
    rows = assert_extra_columns_preserved(remove_repeated_spans(docs))

    assert [row.text for row in rows] == [
        row.text for row in assert_extra_columns_preserved(docs)
    ]
    assert remove_repeated_spans(docs.limit(0)).isEmpty()
    assert remove_repeated_spans(documents(spark, [None])).first().removed_chars == 0
