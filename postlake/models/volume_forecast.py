"""Forecast next week's daily posts per community as level * trend * day-of-week seasonality."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.times import utc_day
from postlake.models.backtest import BacktestResult
from postlake.runtime.scratch import materialize

# All history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_WEEKS = 3

_DECAY = math.log(2) / HALF_LIFE_WEEKS
_MAX_LOG_CHANGE = math.log(2)

# Daily counts are capped at _BURST_FACTOR times the median of their four-week window, plus
# _BURST_DEVIATIONS standard deviations of Poisson noise.
_BURST_DEVIATIONS = 3
_BURST_FACTOR = 1.5


def daily_counts(posts: DataFrame, first_day: dt.date) -> DataFrame:
    """Count posts by ``community`` and ``offset``, the number of UTC days since ``first_day``."""
    offset = F.datediff(utc_day(F.col("created_utc")), F.lit(first_day)).alias("offset")
    return posts.groupBy("community", offset).agg(F.count("*").alias("posts"))


def _forecast_weekly_volume(weeks: np.ndarray, counts: np.ndarray) -> float:
    """Extrapolate a log-linear trend to week 0, weighting weeks by volume and recency."""
    weights = counts * np.exp(_DECAY * (weeks - weeks.max()))
    mean_week, level = (
        np.average(values, weights=weights) for values in (weeks, np.log(counts))
    )
    sum_squares = weights @ (weeks - mean_week) ** 2 + 1
    slope = weights @ ((weeks - mean_week) * np.log(counts)) / sum_squares
    return math.exp(
        level + np.clip(-slope * mean_week, -_MAX_LOG_CHANGE, _MAX_LOG_CHANGE)
    )


def _forecast_daily_totals(totals: Mapping[int, float]) -> list[float]:
    """Forecast seven daily totals across communities from totals keyed by negative day offset."""
    if not totals:
        return [0.0] * 7
    weeks = np.arange(min(totals) // 7, 0)
    counts = np.array(
        [[totals.get(7 * week + day, 0.0) for day in range(7)] for week in weeks]
    )
    weekly = counts.sum(axis=1)
    by_weekday = np.exp(_DECAY * weeks) @ counts
    next_week_total = _forecast_weekly_volume(weeks[weekly > 0], weekly[weekly > 0])
    return (next_week_total * by_weekday / by_weekday.sum()).tolist()


def forecast(counts: DataFrame) -> DataFrame:
    """Return ``forecast_posts`` for offsets 0 to 6, using the :func:`daily_counts` before offset 0.

    Per-community counts are too noisy to estimate trend or weekly seasonality, so the total across
    communities is forecast and then allocated by recent share. Outliers are capped first.
    """
    history = counts.filter(F.col("offset") < 0)
    median = F.median("posts").over(
        Window.partitionBy("community", F.floor(F.col("offset") / 28))
    )
    upper_bound = _BURST_FACTOR * median + _BURST_DEVIATIONS * F.sqrt(median)
    capped = history.withColumn("posts", F.least("posts", upper_bound))

    totals = dict(capped.groupBy("offset").sum("posts").collect())
    weighted_total = sum(
        count * math.exp(_DECAY * offset / 7) for offset, count in totals.items()
    )
    share = F.sum(F.col("posts") * F.exp(_DECAY * F.col("offset") / 7)) / (
        weighted_total or 1
    )
    return (
        capped.groupBy("community")
        .agg(share.alias("share"))
        .select(
            "*",
            F.posexplode(F.lit(_forecast_daily_totals(totals))).alias(
                "offset", "total"
            ),
        )
        .select(
            "community",
            "offset",
            (F.col("share") * F.col("total")).alias("forecast_posts"),
        )
    )


def _total_absolute_error(prediction_col: str) -> Column:
    return F.sum(F.abs(F.col(prediction_col) - F.col("actual_posts")))


def backtest(posts: DataFrame, first_day: dt.date) -> BacktestResult:
    """Forecast the week from ``first_day`` and compare its error with a previous-week baseline."""
    counts = materialize(daily_counts(posts, first_day)).rows
    keys = ["community", "offset"]
    actual = counts.withColumnRenamed("posts", "actual_posts")
    last_week = counts.select("community", F.col("offset") + 7, "posts").toDF(
        *keys, "last_week"
    )
    scored = materialize(
        forecast(counts)
        .join(actual, keys, "left")
        .join(last_week, keys, "left")
        .fillna(0),
        error=_total_absolute_error("forecast_posts"),
        last_week_error=_total_absolute_error("last_week"),
    )
    forecast_day = F.date_add(F.lit(first_day), "offset").alias("forecast_day")
    predictions = scored.rows.select(
        "community", forecast_day, "actual_posts", "forecast_posts"
    )
    return BacktestResult(predictions, scored.measures)
