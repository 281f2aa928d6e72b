"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from postlake.llm import jaccard
from postlake.llm.jaccard import JaccardJoin, drop_near_duplicates
from postlake.llm.minhash import SimilarityConfig
from postlake.llm.texts import TextBatch
from postlake.runtime.session import settings
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    generate_unspaced_text,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(texts, threshold=0.8):
    sets = [shingles(text) for text in texts]
    pairs = (
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a] & sets[b]
    )
    scores = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}
    return {pair: score for pair, score in scores.items() if score >= threshold}


def brute_force_classes(texts):
    similar_pairs, labels = brute_force_similar_pairs(texts), list(range(len(texts)))
    for pair in similar_pairs:
        min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, label, sum(n in pair for pair in similar_pairs))
        for n, label in enumerate(labels)
    ]


def generate_near_duplicates(seed, count, num_words):
    """Generate a base text and variants that each replace up to two words of an earlier text."""
    rng = random.Random(seed)
    variants = [generate_text(seed, num_words).split()]
    while len(variants) < count:
        variants.append(list(rng.choice(variants)))
        for _ in range(rng.randint(0, 2)):
            variants[-1][rng.randrange(num_words)] = f"x{rng.random()}"
    return [" ".join(variant) for variant in variants]


TEXTS = [
    *generate_near_duplicates(1, 90, 120),
    *generate_near_duplicates(2, 12, 300),
    *(generate_text(n, 50) + " " + generate_text("footer", 60) for n in range(40)),
    *("two words", "Two  WORDS", "two", "", "", None),
]


@pytest.mark.parametrize("block_documents", [7, 512])
def test_classes_and_links_match_brute_force(spark, monkeypatch, block_documents):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", block_documents)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        join = JaccardJoin(documents(spark, TEXTS))
        with_links = collect_sorted_by_id(join.classes_and_links())
        without_links = collect_sorted_by_id(join.classes())

    assert [tuple(row) for row in with_links] == brute_force_classes(TEXTS)
    assert [tuple(row) for row in without_links] == [row[:2] for row in with_links]


def test_deduplicates_large_cluster_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 20)
    original_summarize = JaccardJoin._summarize
    tile_row_counts = []

    def summarize_spy(join, tiles):
        tile_row_counts.append(tiles.count())
        return original_summarize(join, tiles)

    monkeypatch.setattr(JaccardJoin, "_summarize", summarize_spy)
    texts = [f"{generate_text('crowd', 100)} number {n}" for n in range(1_000)]

    assert [
        row.doc_id for row in drop_near_duplicates(documents(spark, texts)).collect()
    ] == [0]
    assert sum(tile_row_counts) <= len(texts) * SimilarityConfig().bands


def test_pairs_and_originals_match_brute_force_at_custom_threshold(spark, as_if_large):
    join = JaccardJoin(documents(spark, TEXTS), SimilarityConfig(threshold=0.5))
    original_ids = dict(join.originals().collect())
    scores = brute_force_similar_pairs(TEXTS, 0.5)

    expected = [
        (a, b, score)
        for (a, b), score in scores.items()
        if (original_ids[a], original_ids[b]) == (a, b)
    ]
    assert sorted(map(tuple, join.pairs().collect())) == expected
    assert all(
        original_id == doc_id or scores[original_id, doc_id] == 1
        for doc_id, original_id in original_ids.items()
    )


def test_sample_corpus_matches_brute_force(corpus):
    texts = [row.text for row in collect_sorted_by_id(corpus.documents)]
    rows = collect_sorted_by_id(JaccardJoin(corpus.documents).classes_and_links())
    assert [tuple(row) for row in rows] == brute_force_classes(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text("tie", 15).split()
    long_text = generate_text("long", 150_000)
    texts = [" ".join(words[:12]), " ".join(words[:14]), " ".join(words[4:])]
    texts += [
        long_text,
        f"{long_text} {generate_text('end', 10_000)}",
        f"{long_text} {generate_text('other end', 50_000)}",
    ]
    deduplicated = collect_sorted_by_id(drop_near_duplicates(documents(spark, texts)))
    assert [row.doc_id for row in deduplicated] == [0, 2, 3, 5]


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config, texts = SimilarityConfig(), []
    for n in range(200):
        words = generate_text(n, 104).split()
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[:44])]
    sketches = config.sketch(TextBatch(texts)).field("signature").to_pylist()
    signatures = np.array([np.frombuffer(sketch, np.uint16) for sketch in sketches])
    base_indices = np.arange(0, 600, 3)

    assert (
        signatures[base_indices] == signatures[base_indices + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert len(config.prune(signatures, base_indices, base_indices + 1)[0]) == 200
    assert len(config.prune(signatures, base_indices, base_indices + 2)[0]) == 0


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    assert SimilarityConfig().posterior(20, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), 1e-3
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, generate_text(0, 30))

    assert [
        tuple(row)
        for row in collect_sorted_by_id(JaccardJoin(docs).classes_and_links())
    ] == [(n, n, 0) for n in (1, 2, 3, 4)]
    deduplicated = assert_extra_columns_preserved(drop_near_duplicates(docs))
    assert [row.doc_id for row in deduplicated] == [None, None, 1, 2, 3, 4]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_drops_near_duplicates_in_text_without_spaces(spark):
    text = generate_unspaced_text("text", 240)
    texts = [text, generate_unspaced_text("other", 240), f"{text[:100]}改{text[101:]}"]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(drop_near_duplicates(documents(spark, texts)))
    ] == [0, 1]
