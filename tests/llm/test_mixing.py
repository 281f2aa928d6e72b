"""Tests for domain posteriors and the sampling rates fitted to per-domain token targets."""

import numpy as np
import pytest

from postlake.llm.mixing import (
    assign_rates,
    fit_mixture,
    resample_documents,
    train_domain_model,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Synthetic domains with disjoint syllable sets.
DOMAINS = {"code": "if fn var", "news": "ta to na", "wiki": "ur em ol"}


def generate_mixed_text(seed, **words):
    return " ".join(
        generate_text(seed, count, DOMAINS[domain]) for domain, count in words.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (domain, generate_mixed_text(n, **{domain: 100}))
        for domain in DOMAINS
        for n in range(10)
    ]
    rows += [(None, "unlabelled"), ("blank", None)]
    return train_domain_model(spark.createDataFrame(rows, "domain string, text string"))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [generate_mixed_text(n, news=64) for n in range(300)]
    texts += [generate_mixed_text(n, news=64, wiki=64) for n in range(60)]
    return documents(
        spark, texts + [generate_mixed_text(n, code=96, wiki=32) for n in range(40)]
    )


def count_domain_tokens(rows, weight_fn):
    return sum(np.array(row.posteriors) * row.n_tokens * weight_fn(row) for row in rows)


def test_posteriors_match_domain_proportions(spark, model):
    texts = [
        generate_mixed_text(1, news=64),
        generate_mixed_text(2, code=96, wiki=32),
        generate_mixed_text(3, code=50_000, wiki=150_000),
    ]
    rows = collect_sorted_by_id(
        assign_rates(
            documents(spark, texts), fit_mixture(documents(spark, []), model, {})
        )
    )

    expected = [[0, 1, 0], [0.75, 0, 0.25], [0.25, 0, 0.75]]
    assert np.array([row.posteriors for row in rows]) == pytest.approx(
        np.array(expected), abs=0.01
    )


def test_expected_and_sampled_token_counts_match_targets(docs, model):
    mixture = fit_mixture(
        docs, model, {"code": 3, "news": 4, "wiki": 3}, total_tokens=30_000
    )
    rows = assign_rates(docs, mixture).collect()
    targets = np.array([9_000, 12_000, 9_000])

    assert count_domain_tokens(rows, lambda row: row.rate) == pytest.approx(
        targets, abs=30
    )
    assert count_domain_tokens(rows, lambda row: row.rate) == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    sampled_rows = resample_documents(docs, mixture).collect()
    assert count_domain_tokens(sampled_rows, lambda row: 1) == pytest.approx(
        targets, rel=0.12
    )
    assert len({(row.doc_id, row.copy) for row in sampled_rows}) == sum(
        row.copies for row in rows
    )


def test_infeasible_targets_use_least_squares_rates(docs, model):
    mixture = fit_mixture(docs, model, {"wiki": 1}, max_rate=2.0)
    rows = assign_rates(docs, mixture).collect()
    available_tokens = count_domain_tokens(rows, lambda row: 1)

    def compute_loss(expected_tokens):
        return (
            (expected_tokens - [0, 0, available_tokens.sum()]) ** 2 / available_tokens
        ).sum(axis=-1)

    tokens_by_group = np.array([[0, 19_200, 0], [0, 3_840, 3_840], [3_840, 0, 1_280]])
    rate_grid = np.stack(np.meshgrid(*[np.linspace(0, 2, 41)] * 3), axis=-1)
    assert (
        compute_loss(count_domain_tokens(rows, lambda row: row.rate))
        <= compute_loss(rate_grid @ tokens_by_group).min() * 1.001
    )
    assert (min(row.rate for row in rows), max(row.rate for row in rows)) == (0, 2)


@pytest.mark.parametrize("common", [49, 1_999])
def test_oversamples_rare_domain_to_meet_target(spark, model, common):
    docs = documents(
        spark,
        [generate_mixed_text(0, code=64)]
        + [generate_mixed_text(n, news=64) for n in range(common)],
    )
    mixture = fit_mixture(docs, model, {"code": 1, "news": 3})
    rows = collect_sorted_by_id(assign_rates(docs, mixture))

    proportions = count_domain_tokens(rows, lambda row: row.rate) / (64 * len(rows))
    assert proportions == pytest.approx([0.25, 0.75, 0], abs=1e-3)
    assert resample_documents(docs, mixture).filter(
        "doc_id = 0"
    ).count() == pytest.approx(rows[0].rate, abs=1)
    assert mixture.missed == ()


def test_warns_on_targets_missed_due_to_max_rate_or_missing_data(spark, model):
    docs = documents(
        spark,
        [generate_mixed_text(0, code=64)]
        + [generate_mixed_text(n, news=64) for n in range(49)],
    )
    with pytest.warns(
        RuntimeWarning, match="code gets 256 tokens for 800, wiki gets 0 "
    ):
        mixture = fit_mixture(
            docs, model, {"code": 1, "news": 2, "wiki": 1}, max_rate=4.0
        )
    assert mixture.missed == ("code", "wiki")


def test_rejects_unknown_domains_and_negative_weights(docs, model):
    for weights in ({"poetry": 1}, {"news": -1}):
        with pytest.raises(ValueError, match="weights"):
            fit_mixture(docs, model, weights)


def test_handles_edge_case_rows(spark, model):
    edge_case_docs = make_edge_case_documents(spark, generate_mixed_text(1, news=40))
    rows = assert_extra_columns_preserved(
        resample_documents(
            edge_case_docs, fit_mixture(edge_case_docs, model, {"news": 1})
        )
    )
    assert [row.rate for row in rows] == pytest.approx([1] * 7)

    assert resample_documents(
        edge_case_docs.limit(0),
        fit_mixture(edge_case_docs.limit(0), model, {"news": 1}),
    ).isEmpty()
    empty_model = train_domain_model(edge_case_docs.withColumnRenamed("lang", "domain"))
    assert (
        resample_documents(
            edge_case_docs, fit_mixture(edge_case_docs, empty_model, {})
        ).count()
        == 7
    )
