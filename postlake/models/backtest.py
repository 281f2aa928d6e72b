"""Backtest results and time-based train/test splitting."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import day_start_seconds
from postlake.runtime.scratch import scratch_folder
from postlake.runtime.state import save_report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Predictions and evaluation metrics for held-out rows. Undefined metrics are None."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    def report(self, model_name: str, output_dir: str | None = None) -> DataFrame:
        """Save the metrics and return the predictions.

        Metrics are appended as (``model``, ``metric``, ``value``) rows to the JSON Lines table in
        ``output_dir``, which defaults to a scratch directory. This model's rows are registered as
        the temporary view ``<model_name>_metrics``.
        """
        spark = self.predictions.sparkSession
        output_dir = output_dir or scratch_folder(spark, "metrics").path
        rows = (
            {"model": model_name, "metric": key, "value": value}
            for key, value in self.metrics.items()
        )
        save_report(spark, output_dir, rows)
        metrics_df = spark.read.json(
            output_dir, "model string, metric string, value double, reported_at string"
        )
        metrics_df.filter(F.col("model") == model_name).createOrReplaceTempView(
            f"{model_name}_metrics"
        )
        log.info("held-out metrics of %s: %s", model_name, self.metrics)
        return self.predictions


def split_by_creation(posts: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split posts into those created before 00:00 UTC on ``cutoff`` and those at or after it."""
    is_before_cutoff = F.col("created_utc") < day_start_seconds(F.lit(cutoff))
    return posts.filter(is_before_cutoff), posts.filter(~is_before_cutoff)
