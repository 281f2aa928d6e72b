"""Queries that replay an export through a streaming job in multiple micro-batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlake.plans import DEFAULT_RUN_DATE
from postlake.runtime.scratch import scratch_folder
from postlake.sources.export import Export
from postlake.sources.feed import replay_as_stream
from postlake.sources.lake import Lake
from postlake.streaming.activity import HourlyActivity
from postlake.streaming.alerts import EngagementAlerts
from postlake.streaming.early_comments import EarlyComments
from postlake.streaming.landing import RawLanding
from postlake.streaming.top_words import TopWords
from postlake.streaming.upsert import IncrementalUpsert
from postlake.streaming.validation import LineValidation


def _create_job_root(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream").path


def incremental_upsert(
    spark: SparkSession, data_dir: str, *, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the warehouse contents after upserting all raw lines from a JSON Lines stream."""
    export = Export(spark, data_dir)
    warehouse = Lake.temporary(spark).warehouse.seed(export.stored_posts)
    lines = replay_as_stream(export.raw_lines.select("payload"), file_format="text")
    return IncrementalUpsert(
        spark, _create_job_root(spark), warehouse, run_date
    ).catch_up(lines)


def stream_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone contents after ingesting each post observation exactly once."""
    posts = Export(spark, data_dir).post_feed(RawLanding.post_columns)
    return RawLanding(spark, _create_job_root(spark)).catch_up(posts)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all raw lines and count valid, dead-letter and blank lines per partition."""
    lines = Export(spark, data_dir).line_feed()
    return LineValidation(spark, _create_job_root(spark)).catch_up(lines)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly activity for each community."""
    posts = Export(spark, data_dir).post_feed(HourlyActivity.post_columns)
    return HourlyActivity(spark, _create_job_root(spark)).catch_up(posts)


def stream_engagement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each post first reached high engagement and whether it still qualifies."""
    posts = Export(spark, data_dir).post_feed(EngagementAlerts.post_columns)
    return EngagementAlerts(spark, _create_job_root(spark)).catch_up(posts)


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent title words in new posts over a one-day sliding window."""
    posts = Export(spark, data_dir).post_feed(TopWords.post_columns)
    return TopWords(spark, _create_job_root(spark)).catch_up(posts)


def stream_early_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments created within one hour of their post."""
    export = Export(spark, data_dir)
    posts = export.post_feed(EarlyComments.post_columns)
    comments = export.comment_feed(EarlyComments.comment_columns)
    return EarlyComments(spark, _create_job_root(spark)).catch_up(posts, comments)
