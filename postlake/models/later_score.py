"""Predict a post's score a day or more after its first observation by regressing on log growth."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import HOUR_MICROS, HOUR_SECONDS, day_start_seconds
from postlake.models.backtest import BacktestResult
from postlake.operators.curation import filter_valid_posts
from postlake.operators.timelines import Timeline, apply_over_timelines
from postlake.runtime.scratch import materialize

HORIZON_HOURS = 24

_OPTIONAL_COLUMNS = ["num_comments", "upvote_ratio"]
_SIGHTING_COLUMNS = ["fetched_at", "created_utc", "score", *_OPTIONAL_COLUMNS]

# Growth is modelled as piecewise linear in log post age, with knots at these ages in hours.
_AGE_KNOTS = (0.25, 1, 4, 16, 64)
_MIN_AGE_HOURS = 1 / 60
_MAX_LOG_SCORE = 63 * math.log(2)


def _pair_first_and_later_sightings(seen: DataFrame, post: Timeline) -> DataFrame:
    seen = post.least_before(seen, F.struct(*_SIGHTING_COLUMNS), "first")
    seen = post.previous(seen, F.col("fetched_at"), "previous_at")
    horizon_end = F.unix_micros("first.fetched_at") + HORIZON_HOURS * HOUR_MICROS
    crosses_horizon = (F.unix_micros("previous_at") < horizon_end) & (
        F.unix_micros("fetched_at") >= horizon_end
    )
    return seen.filter(crosses_horizon).select(
        "id",
        "first.*",
        F.col("fetched_at").alias("later_at"),
        F.col("score").alias("later_score"),
    )


def build_examples(observations: DataFrame) -> DataFrame:
    """Return each post's first observation, labelled with its ``later_score``.

    The label is the first score observed at least :data:`HORIZON_HOURS` hours later.
    """
    valid_df = filter_valid_posts(observations).select("id", *_SIGHTING_COLUMNS)
    return apply_over_timelines(
        valid_df, ["id"], F.unix_micros("fetched_at"), _pair_first_and_later_sightings
    )


def _with_features(first_observations: DataFrame) -> DataFrame:
    """Add ``features``: age at first observation, early engagement, and their interactions."""
    age_hours = (F.unix_seconds("fetched_at") - F.col("created_utc")) / HOUR_SECONDS
    log_age = F.log(F.greatest(age_hours, F.lit(_MIN_AGE_HOURS)))
    age_hinges = [
        F.greatest(math.log(knot) - log_age, F.lit(0.0)) for knot in _AGE_KNOTS
    ]
    signals = [
        F.log1p("score"),
        F.log1p(F.greatest("num_comments", F.lit(0))),
        F.least(F.greatest("upvote_ratio", F.lit(0.5)), F.lit(1.0)),
    ]
    age_unknown = (F.col("created_utc") == 0).cast("double")
    terms = [
        *age_hinges,
        *signals,
        *(signal * age_hinges[-1] for signal in signals),
        age_unknown,
    ]
    feature_cols = {f"_term_{index}": term for index, term in enumerate(terms)}
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(first_observations.withColumns(feature_cols)).drop(
        *feature_cols
    )


def predict(train_df: DataFrame, first_observations: DataFrame) -> DataFrame:
    """Train on ``train_df``, rows from :func:`build_examples`, and add ``predicted_score``.

    Null comment counts and upvote ratios are imputed with the training median. Smaller training
    sets are regularized more strongly towards the mean growth. If growth has no variance, the mean
    is used without fitting a model.
    """
    log_growth = F.log1p("later_score") - F.log1p("score")
    median_exprs = (
        F.zeroifnull(F.percentile_approx(name, 0.5)) for name in _OPTIONAL_COLUMNS
    )
    summary = train_df.agg(
        F.count("*"), F.avg(log_growth), F.stddev_pop(log_growth), *median_exprs
    )
    count, mean, stddev, *medians = summary.first()
    if not stddev:
        growth_df = first_observations.withColumn("prediction", F.lit(mean or 0.0))
    else:
        fill_values = dict(zip(_OPTIONAL_COLUMNS, medians))
        estimator = LinearRegression(solver="normal", regParam=1 / count)
        model = estimator.fit(
            _with_features(train_df.fillna(fill_values)).withColumn("label", log_growth)
        )
        growth_df = model.transform(
            _with_features(first_observations.fillna(fill_values))
        )
    log_score = F.least(F.log1p("score") + F.col("prediction"), F.lit(_MAX_LOG_SCORE))
    score = F.greatest(F.expm1(log_score), F.lit(0.0))
    return growth_df.select(*first_observations.columns, score.alias("predicted_score"))


def backtest(observations: DataFrame, cutoff: dt.date) -> BacktestResult:
    """Train on labels known before ``cutoff`` and evaluate on posts first observed on or after it.

    Reports the mean absolute error of ``ln(1 + score)`` for the model and a no-change baseline.
    """
    examples = materialize(build_examples(observations)).rows
    cutoff_ts = F.timestamp_seconds(day_start_seconds(F.lit(cutoff)))
    predictions = predict(
        examples.filter(F.col("later_at") < cutoff_ts),
        examples.filter(F.col("fetched_at") >= cutoff_ts),
    ).select(
        "id", F.col("score").alias("first_score"), "later_score", "predicted_score"
    )
    mae_exprs = [
        F.avg(F.abs(F.log1p(prediction_col) - F.log1p("later_score"))).alias(name)
        for name, prediction_col in (
            ("error", "predicted_score"),
            ("no_change_error", "first_score"),
        )
    ]
    return BacktestResult(predictions, predictions.agg(*mae_exprs).first().asDict())
