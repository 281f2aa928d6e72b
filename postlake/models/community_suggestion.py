"""Predict a post's community from its text with multinomial naive Bayes.

The model is a table of counts by word and community that is joined to the posts, so there is no
limit on the vocabulary size or the number of communities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import words
from postlake.models.backtest import BacktestResult, split_by_creation
from postlake.operators.joins import lookup_join
from postlake.runtime.scratch import materialize

_SMOOTHING = 0.05
_PREDICTION_COLUMN = "suggested_community"

# Sum log-likelihood terms as fixed-point integers so that summation order cannot affect ties.
_FIXED_POINT_SCALE = 1e6


def _post_text() -> Column:
    return F.concat_ws(" ", "title", "selftext")


def _explode_words(posts: DataFrame, key: str) -> DataFrame:
    return posts.select(
        key, F.explode(F.array_distinct(words(_post_text()))).alias("word")
    )


def predict(train_df: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``suggested_community``, the most likely community that shares a word with the post.

    Posts with no in-vocabulary words fall back to the community with the most training posts.
    """
    word_counts = materialize(
        _explode_words(train_df, "community").groupBy("word", "community").count()
    )
    word_totals = word_counts.rows.groupBy("community").agg(
        F.sum("count").alias("uses")
    )
    post_counts = train_df.groupBy("community").agg(F.count("*").alias("posts"))
    communities = materialize(
        post_counts.join(word_totals, "community", "left"),
        largest=F.min(F.struct(-F.col("posts"), "community"))["community"],
    )
    weight = (
        (F.log1p(F.col("count") / _SMOOTHING) * _FIXED_POINT_SCALE)
        .cast("long")
        .alias("evidence")
    )
    community_weights = F.collect_list(F.struct("community", weight)).alias("users")
    vocabulary = materialize(word_counts.rows.groupBy("word").agg(community_weights))

    keyed_posts = posts.withColumn("_text", F.xxhash64(_post_text()))
    distinct_texts = keyed_posts.select("_text", "title", "selftext").dropDuplicates(
        ["_text"]
    )
    matched_words = lookup_join(
        _explode_words(distinct_texts, "_text"),
        vocabulary.rows,
        ["word"],
        lookup_rows=word_counts.count,
    )
    match_counts = matched_words.groupBy("_text").agg(F.count("*").alias("known_words"))
    candidates = matched_words.select("_text", F.inline("users")).groupBy(
        "_text", "community"
    )
    candidates = candidates.agg(F.sum("evidence").alias("evidence")).join(
        match_counts, "_text"
    )
    candidates = lookup_join(
        candidates, communities.rows, ["community"], lookup_rows=communities.count
    )

    unseen_log_prob = F.log(
        _SMOOTHING / (F.col("uses") + _SMOOTHING * vocabulary.count)
    )
    score = (
        F.log("posts")
        + F.col("known_words") * unseen_log_prob
        + F.col("evidence") / _FIXED_POINT_SCALE
    )
    best_candidates = candidates.groupBy("_text").agg(
        F.min(F.struct(-score, "community"))["community"].alias("_best")
    )
    suggestion = F.coalesce("_best", F.lit(communities.measures["largest"]))
    joined_df = lookup_join(keyed_posts, best_candidates, ["_text"], "left")
    return joined_df.select(*posts.columns, suggestion.alias(_PREDICTION_COLUMN))


def backtest(posts: DataFrame, cutoff: dt.date) -> BacktestResult:
    """Train on posts created before ``cutoff`` and evaluate accuracy on later posts."""
    scored_df = predict(*split_by_creation(posts, cutoff))
    predictions = materialize(
        scored_df.select("id", "community", "suggested_community")
    ).rows
    is_correct = (F.col("community") == F.col("suggested_community")).cast("int")
    return BacktestResult(
        predictions,
        predictions.agg(F.avg(is_correct).alias("accuracy")).first().asDict(),
    )
