"""Queries on comments and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.analytics import authors, discussions, sketches
from postlake.sources.export import Export


def post_discussion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise comments, participants and time to first comment for each stored post."""
    export = Export(spark, data_dir)
    return discussions.discussion_summary(export.stored_posts, export.source_comments)


def comment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List posts with uncollected comments and the number of pages needed to fetch them."""
    export = Export(spark, data_dir)
    return discussions.comment_backlog(export.source_posts, export.source_comments)


def post_score_at_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to its post's last observed state as of the comment's creation time."""
    export = Export(spark, data_dir)
    return discussions.post_state_at_comment(
        export.source_comments, export.source_posts
    )


def comment_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's depth and top-level ancestor."""
    return discussions.comment_depths(Export(spark, data_dir).source_comments)


def comment_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals over each comment's reply subtree."""
    return discussions.comment_subtree_totals(Export(spark, data_dir).source_comments)


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors by votes in each community."""
    export = Export(spark, data_dir)
    return authors.build_author_leaderboard(export.stored_posts, export.source_comments)


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting retention for weekly cohorts of new authors."""
    return authors.compute_cohort_retention(Export(spark, data_dir).stored_posts)


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities that have authors in common."""
    return authors.community_overlap(Export(spark, data_dir).stored_posts)


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by replies received, weighted by the influence of the replying author."""
    return authors.compute_author_influence(Export(spark, data_dir).source_comments)


def author_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors who mostly reply to one another."""
    return authors.cluster_authors(Export(spark, data_dir).source_comments)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author counts by community and batch date, with totals."""
    return sketches.distinct_authors(Export(spark, data_dir).source_posts)
