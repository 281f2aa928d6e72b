"""Queries on the volume, engagement and history of posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlake.analytics import engagement, history, reposts, sketches, volume
from postlake.jobs.report import run_report
from postlake.operators.conform import to_warehouse_schema
from postlake.runtime.scratch import scratch_folder
from postlake.sources.export import Export, last_batch_date


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard warehouse-wide report: volume, engagement, top posts and top words."""
    folder = scratch_folder(spark, "report")
    to_warehouse_schema(Export(spark, data_dir).stored_posts).createTempView(
        folder.name
    )
    try:
        return run_report(spark, folder.name, folder.path)
    finally:
        spark.catalog.dropTempView(folder.name)


def preview_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of 1,000 warehouse rows, with the table's row count."""
    return volume.preview(Export(spark, data_dir).stored_posts)


def post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's post count, share of all posts and rank."""
    return volume.post_volume(Export(spark, data_dir).stored_posts)


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily posts per community, with trailing seven-day volume and its growth."""
    return volume.daily_volume_trend(Export(spark, data_dir).stored_posts)


def posting_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post performance by community, weekday and hour."""
    return volume.posting_time_heatmap(Export(spark, data_dir).stored_posts)


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post performance by link host."""
    return volume.link_hosts(Export(spark, data_dir).stored_posts)


def engagement_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter plot points of score against comment count per community."""
    return engagement.engagement_points(Export(spark, data_dir).stored_posts)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 100 posts per community for plotting."""
    return engagement.scatter_sample(Export(spark, data_dir).stored_posts)


def score_comment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between score and comment count per community."""
    return engagement.score_comment_correlation(Export(spark, data_dir).stored_posts)


def high_engagement_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-engagement post share by community, video and adult flag, with subtotals."""
    return engagement.high_engagement_share(Export(spark, data_dir).stored_posts)


def high_engagement_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top ten posts by votes per comment."""
    return engagement.high_engagement_posts(Export(spark, data_dir).stored_posts)


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose scores are high outliers within their community."""
    return engagement.engagement_outliers(Export(spark, data_dir).stored_posts)


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of score, comment count and engagement ratio per community."""
    return sketches.engagement_quantiles(Export(spark, data_dir).stored_posts)


def repost_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts connected by a matching link or title, and identify each cluster's original."""
    return reposts.cluster_reposts(Export(spark, data_dir).stored_posts)


def posts_as_of(spark: SparkSession, data_dir: str, *, days_back: int = 7) -> DataFrame:
    """Return each post as of ``days_back`` days before the last batch, with its current score."""
    sightings = Export(spark, data_dir).source_posts
    last_date = last_batch_date(sightings)
    return history.posts_as_of(
        sightings, last_date and last_date - dt.timedelta(days=days_back)
    )


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table of post versions with validity intervals, and read it back."""
    versions = history.version_history(Export(spark, data_dir).source_posts)
    folder = scratch_folder(spark, "post_history")
    versions.write.saveAsTable(folder.name, format="parquet", path=folder.path)
    return spark.table(folder.name)


def score_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each post gains votes and comments between sightings."""
    return history.score_velocity(Export(spark, data_dir).source_posts)


def post_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect titles, authors, links and bodies that changed or were removed between sightings."""
    return history.post_edits(Export(spark, data_dir).source_posts)


def hot_listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive days that posts stay in their community's top-50 hot listing."""
    return history.hot_listing_streaks(Export(spark, data_dir).source_posts)
