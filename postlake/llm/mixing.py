"""Corpus resampling to target domain weights, with soft domain membership.

A naive Bayes classifier, trained on a labeled table, gives each document its *posteriors*: the
probability, for each domain, that a token drawn from the document belongs to it. Each document then
gets a sampling *rate*, its expected number of copies, such that

    sum over documents of rate * tokens * posterior

is the non-negative least squares fit to the domain targets. The rates are fitted by projected
gradient descent, with one Spark pass per step. They are never materialized or collected: each rate
is recomputed from the document's posteriors and the step history, which holds one value per domain
per step.

A token is a whitespace-delimited word or a single Chinese or Japanese character.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.arrays import sizes_to_offsets, expand_ranges, softmax, segment_sum
from postlake.llm.columns import with_struct_fields
from postlake.llm.texts import (
    VISIBLE,
    TextBatch,
    to_list_array,
    map_texts,
    prepare_workers,
    to_struct_array,
    iter_text_chunks,
    valid_utf8_text,
)
from postlake.runtime.scratch import held

# Number of feature hashing buckets for words. At this size, the broadcast model takes 256 KiB
# per domain.
NUM_FEATURES = 1 << 15
MAX_DOMAINS = 256

# Documents can span several domains, so they are classified in passages of up to this length.
PASSAGE_TOKENS = 32


def _hashes_to_features(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(NUM_FEATURES - 1)).astype(np.int64)


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model: sorted domain names, log priors and per-feature log likelihoods."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def classify(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the token-weighted mean of its passage posteriors."""
        words = texts.words(VISIBLE)
        n_tokens = np.diff(words.bounds)
        n_passages = -(-n_tokens // PASSAGE_TOKENS)
        rows, passage_indexes = expand_ranges(np.zeros_like(n_passages), n_passages)
        starts = (
            words.bounds[rows] + passage_indexes * n_tokens[rows] // n_passages[rows]
        )
        offsets = np.append(starts, len(words.hashes))
        log_likelihoods = segment_sum(
            self.log_likelihoods.take(_hashes_to_features(words.hashes), axis=0),
            offsets,
        )
        weighted_posteriors = (
            softmax(log_likelihoods + self.log_priors) * np.diff(offsets)[:, None]
        )
        return (
            n_tokens,
            segment_sum(weighted_posteriors, sizes_to_offsets(n_passages))
            / np.maximum(n_tokens, 1)[:, None],
        )


def _count_features(
    batches: Iterator[pa.RecordBatch], domains: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_FEATURES * len(domains), np.int64)
    for batch in batches:
        labels = pc.index_in(batch["domain"], pa.array(domains)).to_numpy()
        for row_slice, texts in iter_text_chunks(batch["text"]):
            words = texts.words(VISIBLE)
            word_labels = np.repeat(labels[row_slice], np.diff(words.bounds))
            np.add.at(
                counts,
                _hashes_to_features(words.hashes) * len(domains) + word_labels,
                1,
            )
    cell_indexes = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cell_indexes, "count": counts[cell_indexes]})


def train_domain_model(labeled_df: DataFrame) -> DomainModel:
    """Train the classifier on all rows where both ``text`` and ``domain`` are non-null."""
    prepare_workers(labeled_df.sparkSession)
    training_df = labeled_df.select(
        F.col("domain").cast("string"), valid_utf8_text()
    ).dropna()
    domains = sorted(
        row.domain
        for row in training_df.select("domain").distinct().take(MAX_DOMAINS + 1)
    )
    if len(domains) > MAX_DOMAINS:
        raise ValueError(
            f"cannot tell more than {MAX_DOMAINS} domains apart: group them first"
        )
    partial_counts_df = training_df.mapInArrow(
        partial(_count_features, domains=domains), "cell long, count long"
    )
    cell_indexes, totals = (
        partial_counts_df.groupBy("cell").sum("count").toArrow().columns
    )
    counts = np.zeros((NUM_FEATURES, len(domains)))
    counts.reshape(-1)[cell_indexes.to_numpy()] = totals.to_numpy()

    # Smooth toward the pooled distribution so that rare words do not favor small domains.
    pooled_counts = counts.sum(axis=1, keepdims=True) + 1
    smoothed_counts = counts + pooled_counts * (NUM_FEATURES / 4 / pooled_counts.sum())
    log_likelihoods = np.log(smoothed_counts / smoothed_counts.sum(axis=0))
    return DomainModel(domains, np.log1p(counts.sum(axis=0)), log_likelihoods)


@dataclass(frozen=True)
class DescentState:
    """Gradient descent state: the rate cap, the shared initial rate and the step history."""

    max_rate: float
    first_rate: float = 1.0
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay the steps to compute document rates, clipping to ``[0, max_rate]`` after each."""
        rates = np.full(len(posteriors), self.first_rate)
        for step in self.steps:
            rates = np.clip(rates - posteriors @ step, 0, self.max_rate)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain.

    ``missed`` lists the domains that deviate from their target by more than the tolerance.
    """

    model: DomainModel
    descent: DescentState
    target_tokens: dict[str, float] = field(default_factory=dict)
    expected_tokens: dict[str, float] = field(default_factory=dict)
    missed: tuple[str, ...] = ()

    def column(self, spark: SparkSession) -> Column:
        """Return a struct of ``n_tokens``, ``posteriors`` and ``rate`` for the ``text`` column."""
        broadcast_mixture = spark.sparkContext.broadcast(self)

        def score_batch(texts: TextBatch) -> pa.StructArray:
            n_tokens, posteriors = broadcast_mixture.value.model.classify(texts)
            posterior_lists = to_list_array(
                np.arange(len(texts) + 1) * posteriors.shape[1], posteriors.reshape(-1)
            )
            rates = broadcast_mixture.value.descent.rates(posteriors)
            return to_struct_array(
                n_tokens=n_tokens, posteriors=posterior_lists, rate=rates
            )

        result_type = "struct<n_tokens: long, posteriors: array<double>, rate: double>"
        return map_texts(spark, score_batch, result_type)


def _expected_tokens(
    memberships_df: DataFrame, descent: DescentState, domains: int
) -> np.ndarray:
    """Sum expected tokens per domain at the current rates, per partition and then globally."""
    column_names = [f"domain_{index}" for index in range(domains)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(domains)
        for batch in batches:
            posteriors = batch["posteriors"].flatten().to_numpy().reshape(-1, domains)
            totals += (
                descent.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch(list(totals[:, None]), column_names)

    partial_sums_df = memberships_df.mapInArrow(
        sum_partition, ", ".join(f"{name} double" for name in column_names)
    )
    return np.array(partial_sums_df.groupBy().sum().first())


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling rates that allocate ``total_tokens`` (default: corpus size) by ``weights``.

    Domains without a weight have a target of zero. Each domain's squared error is normalized by its
    available tokens, which makes a unit step size stable, and exact for hard memberships. Descent
    stops once every domain is within ``tolerance * total_tokens`` of its target, or when progress
    stalls, e.g. because the targets are infeasible. ``expected_tokens`` reports the fitted counts.
    Domains still outside the tolerance are listed in ``missed`` and in a warning.

    Rates are uncapped unless ``max_rate`` is set, so a rare domain is upsampled as much as its
    target requires.

    If the corpus has no tokens or no weight is positive, fitting is skipped and all rates are 1.
    """
    if set(weights) - set(model.domains) or min(weights.values(), default=0) < 0:
        raise ValueError(f"weights must be at least 0 and name some of {model.domains}")
    baseline = Mixture(model, DescentState(max_rate))
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in model.domains], float
    )
    if not domain_weights.any():
        return baseline

    classified_df = with_struct_fields(
        docs.select("text"), baseline.column(docs.sparkSession)
    )
    with held(
        classified_df.select("n_tokens", "posteriors"), tokens=F.sum("n_tokens")
    ) as memberships:
        if not memberships.measures["tokens"]:
            return baseline
        available_tokens = _expected_tokens(
            memberships.rows, baseline.descent, len(domain_weights)
        )
        token_budget = available_tokens.sum() if total_tokens is None else total_tokens
        targets = token_budget * domain_weights / domain_weights.sum()
        abs_tol = token_budget * tolerance
        descent = DescentState(
            max_rate, float(min(max_rate, token_budget / available_tokens.sum()))
        )
        expected, max_change = available_tokens * descent.first_rate, np.inf
        while np.abs(expected - targets).max() > abs_tol and max_change > abs_tol / 20:
            step = (expected - targets) / np.maximum(available_tokens, abs_tol)
            descent = replace(descent, steps=(*descent.steps, step))
            previous, expected = expected, _expected_tokens(
                memberships.rows, descent, len(domain_weights)
            )
            max_change = np.abs(expected - previous).max()
    target_tokens, expected_tokens = (
        dict(zip(model.domains, tokens.tolist())) for tokens in (targets, expected)
    )
    missed = tuple(
        name
        for name in model.domains
        if abs(expected_tokens[name] - target_tokens[name]) > abs_tol
    )
    if missed:
        details = (
            f"{name} gets {expected_tokens[name]:.0f} tokens for {target_tokens[name]:.0f}"
            for name in missed
        )
        warnings.warn(
            f"targets missed: {', '.join(details)}", RuntimeWarning, stacklevel=2
        )
    return Mixture(model, descent, target_tokens, expected_tokens, missed)


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` (in domain order), ``rate`` and ``copies`` columns.

    ``copies`` is an unbiased stochastic rounding of the rate. The random draw is a hash of
    ``doc_id``, ``text`` and ``seed``, so it is the same across reruns and for duplicate rows. Null
    or empty text belongs to no domain and keeps the initial rate. Reads the full text and requires
    no shuffle.
    """
    rates_df = with_struct_fields(docs, mixture.column(docs.sparkSession))
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text", F.lit(seed)), 32
    ) / float(1 << 32)
    return rates_df.withColumn("copies", F.floor(F.col("rate") + uniform_draw))


def resample_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Explode each :func:`assign_rates` row into ``copies`` rows, numbered from 1 in ``copy``."""
    rates_df = assign_rates(docs, mixture, seed)
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return rates_df.withColumn("copy", F.explode(copy_numbers))
