"""Tests for benchmark decontamination, checked against brute-force edit distance."""

import random
import re

import numpy as np
import pytest

from postlake.llm import decontamination
from postlake.llm.decontamination import (
    LeakRule,
    PassageIndex,
    decontaminate,
    mark_leaks,
)
from postlake.llm.texts import TextBatch
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEMS = [generate_text(f"item {n}", 30) for n in range(6)]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def min_edit_distance(passage, text):
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text_chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(40, 0.2, 4, 12), LeakRule(30, 0.0, 8, 8)]
)
@pytest.mark.parametrize("hits_at_once", [50, 1 << 20])
def test_index_search_matches_brute_force(rule, hits_at_once, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    items = [generate_text(n, num_words) for n, num_words in enumerate([4, 6, 9, 20])]
    passages = rule.passages(TextBatch(items)).flatten().to_pylist()
    texts = [
        generate_text(n, n % 3)
        + apply_random_edits(rng.choice(passages), n % 14, rng)
        + generate_text(-n, n % 2)
        for n in range(70)
    ]
    edit_budgets = rule.budget(np.array([len(passage) for passage in passages]))
    results = (
        PassageIndex(range(len(passages)), passages, rule)
        .search(TextBatch(texts))
        .to_pylist()
    )

    for text, matches in zip(texts, results):
        normalized = " ".join(re.findall(r"\w+", text))
        distances = [min_edit_distance(passage, normalized) for passage in passages]
        min_edits = {
            m["passage_id"]: m["edits"]
            for m in sorted(matches, key=lambda m: -m["edits"])
        }
        assert min_edits == {
            n: edits for n, edits in enumerate(distances) if edits <= edit_budgets[n]
        }
    assert 0 < sum(map(bool, results)) < len(texts)


@pytest.mark.parametrize("block", [8, 20_000])
def test_detects_exact_reformatted_edited_and_partial_quotes(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_PASSAGES", block)
    texts = [
        f"Ünï 😀: {BENCHMARK_ITEMS[0]}, and so on",
        BENCHMARK_ITEMS[1].upper().replace(" ", " --\n"),
        apply_random_edits(BENCHMARK_ITEMS[2], 12, random.Random(0)),
        f"{BENCHMARK_ITEMS[3][:150]} {generate_text('long', 200_000)} {BENCHMARK_ITEMS[4]}",
        BENCHMARK_ITEMS[5][:60],
        BENCHMARK_ITEMS[5][60:120],
        generate_text("clean", 500),
    ]
    rows = collect_sorted_by_id(mark_leaks(documents(spark, texts), benchmark(spark)))

    leaked_item_ids = [[leak.item_id for leak in row.leaks] for row in rows]
    assert leaked_item_ids == [[0], [1], [2], [3, 4], [], [], []]
    assert tuple(rows[0].leaks[0]) == (0, 7, 7 + len(BENCHMARK_ITEMS[0]), 0)


@pytest.mark.parametrize("words", [30, 190])
def test_detects_passage_length_quote_at_every_offset(spark, words):
    item = generate_text("quoted", words).replace(".", "")
    quotes = [item[start : start + 96] for start in range(len(item) - 95)]
    texts = [
        f"{generate_text(n, 5)}{quote}{generate_text(-n, 5)}"
        for n, quote in enumerate(quotes)
    ]
    rows = collect_sorted_by_id(
        mark_leaks(documents(spark, texts), benchmark(spark, [item]))
    )
    assert [[leak.edits for leak in row.leaks] for row in rows] == [[0]] * len(quotes)


def test_detects_edited_quotes_at_any_offset_only_within_edit_budget(spark):
    rng = random.Random(2)
    item = generate_text("quoted", 22).replace(".", "")
    passages = [item[start : start + 96] for start in range(len(item) - 95)]
    # Synthetic quotes, deliberately corrupted with random edits.
    quotes = [
        apply_random_edits(rng.choice(passages), 6 + n % 12, rng) for n in range(36)
    ]
    texts = [
        " ".join(f"{generate_text(n, n % 3)} {quote}".split())
        for n, quote in enumerate(quotes)
    ]
    rows = collect_sorted_by_id(
        mark_leaks(documents(spark, texts), benchmark(spark, [item]))
    )

    distances = [
        min(min_edit_distance(passage, text) for passage in passages) for text in texts
    ]
    expected = [[edits] if edits <= 9 else [] for edits in distances]
    assert [[leak.edits for leak in row.leaks] for row in rows] == expected
    assert {9, 10} <= set(distances)


def test_detects_leak_of_single_repeated_character(spark):
    docs = documents(spark, ["a" * 50_000])
    benchmark_df = benchmark(spark, ["a" * 200])
    assert mark_leaks(docs, benchmark_df).first().contaminated


def test_handles_edge_case_rows(spark, either_size):
    docs = make_edge_case_documents(spark, BENCHMARK_ITEMS[0])
    benchmark_df = benchmark(
        spark, [BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[0], None, "", "ba"]
    )

    for row in assert_extra_columns_preserved(mark_leaks(docs, benchmark_df)):
        assert [leak.item_id for leak in row.leaks] == (
            [0, 1] if row.text == BENCHMARK_ITEMS[0] else []
        )
    assert [
        row.doc_id
        for row in assert_extra_columns_preserved(decontaminate(docs, benchmark_df))
    ] == [None, 2, 3, 4]


def test_handles_empty_inputs(spark):
    docs = documents(spark, BENCHMARK_ITEMS)
    assert decontaminate(docs, benchmark(spark, [])).count() == len(BENCHMARK_ITEMS)
    assert mark_leaks(docs.limit(0), benchmark(spark)).isEmpty()
    assert not mark_leaks(documents(spark, [""]), benchmark(spark)).first().contaminated


def test_rejects_edit_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="gram_chars"):
        LeakRule(edit_rate=0.2)
