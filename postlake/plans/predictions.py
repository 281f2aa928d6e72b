"""Queries that fit a model.

Queries with a cutoff append their holdout metrics to the table in the ``metrics`` directory
(scratch space by default) and expose them as the view ``<query>_metrics``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlake.models import (
    community_suggestion,
    engagement,
    later_score,
    recommendation,
    topics,
    volume_forecast,
)
from postlake.sources.export import Export

POST_CUTOFF = dt.date(2024, 2, 1)
SIGHTING_CUTOFF = dt.date(2024, 3, 10)
FORECAST_START = dt.date(2024, 2, 23)


def predict_high_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = POST_CUTOFF,
    metrics: str | None = None,
) -> DataFrame:
    """Predict the probability that each held-out post reaches high engagement."""
    backtest = engagement.backtest(Export(spark, data_dir).stored_posts, cutoff)
    return backtest.report("predict_high_engagement", metrics)


def predict_later_score(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = SIGHTING_CUTOFF,
    metrics: str | None = None,
) -> DataFrame:
    """Predict each held-out post's score at least one day ahead from its first sighting."""
    backtest = later_score.backtest(Export(spark, data_dir).source_posts, cutoff)
    return backtest.report("predict_later_score", metrics)


def suggest_community(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = POST_CUTOFF,
    metrics: str | None = None,
) -> DataFrame:
    """Predict each held-out post's community from its text."""
    backtest = community_suggestion.backtest(
        Export(spark, data_dir).stored_posts, cutoff
    )
    return backtest.report("suggest_community", metrics)


def recommend_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = POST_CUTOFF,
    metrics: str | None = None,
) -> DataFrame:
    """Recommend three communities per author that they have not yet posted in."""
    backtest = recommendation.backtest(Export(spark, data_dir).stored_posts, cutoff)
    return backtest.report("recommend_communities", metrics)


def forecast_post_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: dt.date = FORECAST_START,
    metrics: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily posts per community for the week starting ``first_day``."""
    backtest = volume_forecast.backtest(Export(spark, data_dir).stored_posts, first_day)
    return backtest.report("forecast_post_volume", metrics)


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to titles and return each topic's weekly share of posts per community."""
    posts = Export(spark, data_dir).stored_posts
    return topics.weekly_shares(posts, topics.fit(posts))
