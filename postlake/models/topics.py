"""Title topic model: a mixture of unigrams (Nigam et al., 2000) fitted by expectation maximisation.

Each title is assigned a single topic, which separates short texts much better than a per-document
topic mixture. Feature hashing bounds the model size without dropping any words. Each EM iteration
scans all titles, aggregates counts within each partition and shuffles only the partial sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import words
from postlake.functions.times import utc_day, week_start
from postlake.runtime.scratch import materialize
from postlake.schemas import DOUBLE, INT, struct

FEATURE_COUNT = 2**18

# Smoothing weight of the corpus-wide word distribution, which limits the influence of common words.
_BACKGROUND_WEIGHT = 0.3

_Posterior = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TopicModel:
    """Topic model with expected ``counts`` per feature and topic, and topic ``sizes`` in titles.

    ``features`` holds the observed feature indices in ascending order, one per row of ``counts``.
    """

    features: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def log_lift(self) -> np.ndarray:
        """Return the smoothed log ratio of each word's per-topic to corpus-wide probability."""
        topic_probs = self.counts / np.maximum(self.counts.sum(axis=0), 1e-9)
        corpus_probs = self.counts.sum(axis=1, keepdims=True) / max(
            self.counts.sum(), 1e-9
        )
        return np.log(
            (1 - _BACKGROUND_WEIGHT) * topic_probs / corpus_probs + _BACKGROUND_WEIGHT
        )

    def labels(self, posts: DataFrame, num_words: int = 5) -> list[str]:
        """Build a label for each topic from its most frequent and distinctive title words."""
        ranked = np.argsort(-self.counts * self.log_lift(), axis=0, kind="stable")
        top_features = self.features[ranked[:num_words]]
        tokens = posts.select(F.explode(words(F.col("title"))).alias("word"))
        feature = _feature_index(F.col("word"))
        counts = (
            tokens.filter(feature.isin(top_features.ravel().tolist()))
            .groupBy("word")
            .count()
        )
        most_frequent_word = F.min(F.struct(-F.col("count"), "word"))["word"]
        names = dict(counts.groupBy(feature).agg(most_frequent_word).collect())
        return [
            " ".join(names[idx] for idx in topic if idx in names)
            for topic in top_features.T
        ]

    def scorer(self) -> Callable[[pa.RecordBatch], _Posterior]:
        """Return a function mapping a batch's ``words`` to title and word indices and posteriors.

        The closure captures only plain arrays, so executors do not need this package installed.
        """
        vocabulary = pa.array(self.features, pa.int32())
        log_lift = self.log_lift()
        log_sizes = np.log1p(self.sizes)

        def score(batch: pa.RecordBatch) -> _Posterior:
            word_idx = pc.index_in(pc.list_flatten(batch["words"]), vocabulary)
            row_idx = (
                pc.list_parent_indices(batch["words"])
                .filter(word_idx.is_valid())
                .to_numpy()
            )
            word_idx = word_idx.drop_null().to_numpy()
            scores = [
                np.bincount(row_idx, lift[word_idx], batch.num_rows)
                for lift in log_lift.T
            ]
            log_odds = np.column_stack(scores) + log_sizes
            odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
            return row_idx, word_idx, odds / odds.sum(axis=1, keepdims=True)

        return score


def _feature_index(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(FEATURE_COUNT))


def _with_hashed_words(posts: DataFrame) -> DataFrame:
    hashed = F.transform(words(F.col("title")), _feature_index)
    return posts.withColumn("words", F.array_distinct(hashed)).drop("title")


def _run_em_iteration(titles: DataFrame, model: TopicModel) -> TopicModel:
    """Run one EM iteration. An extra final row in the count matrix holds the topic sizes."""
    score, (vocab_size, topics) = model.scorer(), model.counts.shape
    names = [f"topic_{topic}" for topic in range(topics)]

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((vocab_size + 1, topics))
        for batch in batches:
            row_idx, word_idx, probs = score(batch)
            for topic in range(topics):
                sums[:vocab_size, topic] += np.bincount(
                    word_idx, probs[row_idx, topic], vocab_size
                )
            sums[vocab_size] += probs.sum(axis=0)
        seen = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [seen.astype(np.int32), *sums[seen].T.copy()], ["word", *names]
        )

    partial_sums = titles.mapInArrow(
        sum_counts, struct(word=INT, **dict.fromkeys(names, DOUBLE))
    )
    totals = partial_sums.groupBy("word").sum(*names).toArrow().sort_by("word")
    matrix = np.column_stack([column.to_numpy() for column in totals.columns[1:]])
    return TopicModel(model.features, matrix[:vocab_size], matrix[vocab_size])


def fit(
    posts: DataFrame, topics: int = 10, tolerance: float = 0.01, seed: int = 0
) -> TopicModel:
    """Fit on all titles until the fraction of word counts reassigned is at most ``tolerance``."""
    titles = materialize(_with_hashed_words(posts.select("title")))
    counts = (
        titles.rows.select(F.explode("words").alias("feature"))
        .groupBy("feature")
        .count()
    )
    features, freqs = (
        column.to_numpy() for column in counts.toArrow().sort_by("feature").columns
    )
    init_probs = np.random.default_rng(seed).dirichlet(
        np.full(topics, 5.0), len(features)
    )
    model = TopicModel(features, init_probs * freqs[:, None], np.ones(topics))
    delta = freqs.sum()
    while delta > tolerance * freqs.sum():
        model, previous_model = _run_em_iteration(titles.rows, model), model
        delta = np.abs(model.counts - previous_model.counts).sum() / 2
    titles.folder.remove()
    return model


def assign_topics(posts: DataFrame, model: TopicModel) -> DataFrame:
    """Replace ``title`` with its most likely ``topic`` and that topic's ``confidence``.

    Both are null if none of the title's words are in the vocabulary.
    """
    score = model.scorer()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, _, probs = score(batch)
            null_mask = np.bincount(row_idx, minlength=batch.num_rows) == 0
            yield (
                batch.append_column(
                    "topic", pa.array(probs.argmax(axis=1), "int32", null_mask)
                )
                .append_column(
                    "confidence", pa.array(probs.max(axis=1), "double", null_mask)
                )
                .drop_columns("words")
            )

    schema = struct(posts.drop("title").schema, topic=INT, confidence=DOUBLE)
    return _with_hashed_words(posts).mapInArrow(predict, schema)


def weekly_shares(posts: DataFrame, model: TopicModel) -> DataFrame:
    """Return each topic's post count and share of posts by community and UTC week."""
    group_keys = ["community", "week_start"]
    posts_with_week = posts.withColumn(
        "week_start", week_start(utc_day(F.col("created_utc")))
    )
    share = F.col("post_count") / F.sum("post_count").over(
        Window.partitionBy(group_keys)
    )
    return (
        assign_topics(posts_with_week.select(*group_keys, "title"), model)
        .groupBy(*group_keys, "topic")
        .agg(F.count("*").alias("post_count"))
        .select(
            *group_keys,
            "topic",
            F.get(F.lit(model.labels(posts)), F.col("topic")).alias("topic_words"),
            "post_count",
            share.alias("topic_share"),
        )
    )
