"""Queries that list, normalise and monitor source data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.analytics import collection
from postlake.operators import listings, normalize
from postlake.runtime.scratch import materialize
from postlake.schemas import RAW_COMMENT
from postlake.sources.export import Export, last_batch_date

log = logging.getLogger(__name__)


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise source posts to the raw schema."""
    return normalize.normalize_posts(Export(spark, data_dir).source_posts)


def normalize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise source comments to the raw schema, dropping stubs."""
    comments = normalize.drop_stubs(Export(spark, data_dir).source_comments)
    return normalize.normalize_comments(comments)


def invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid listing requests with the rejection reason and the community's post count."""
    export = Export(spark, data_dir)
    return collection.find_invalid_requests(
        export.source_posts, export.listing_requests
    )


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw posts for each valid listing request, and log invalid requests."""
    export = Export(spark, data_dir)
    sightings = export.source_posts
    requests = export.listing_requests
    invalid = materialize(
        listings.invalid_requests(requests), problems=F.collect_set("problem")
    )
    if invalid.count:
        reasons = ", ".join(sorted(invalid.measures["problems"]))
        report_path = invalid.folder.path
        log.warning(
            "%d invalid requests (%s), see %s", invalid.count, reasons, report_path
        )
    return listings.serve_requests(sightings, requests, last_batch_date(sightings))


def listing_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top 100 posts by score for each period ending at the last batch."""
    sightings = Export(spark, data_dir).source_posts
    return listings.top_listings(sightings, last_batch_date(sightings))


def top_level_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 top-level comments per post, as listed by the source."""
    comments = listings.top_level_comments(Export(spark, data_dir).source_comments)
    return listings.comment_listing(comments).select(*RAW_COMMENT.names, "comment_rank")


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 top-level comments per warehouse post, as listed by the source."""
    comments = top_level_comments(spark, data_dir)
    stored_posts = Export(spark, data_dir).stored_posts
    return comments.join(
        stored_posts, comments["post_id"] == stored_posts["id"], "left_semi"
    )


def top_comments_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's 100 highest-scoring top-level comments and its top-level comment count."""
    comments = listings.top_level_comments(Export(spark, data_dir).source_comments)
    comment_counts = comments.groupBy("post_id").agg(
        F.count("*").alias("top_level_comments")
    )
    return (
        listings.comment_listing(comments, "top")
        .join(comment_counts, "post_id")
        .select(
            "post_id",
            "comment_rank",
            "id",
            "author",
            "body",
            "score",
            "top_level_comments",
        )
    )


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and pages fetched per community and batch, with running totals."""
    return collection.ingest_stats(Export(spark, data_dir).source_posts)


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days between fetch and delivery for each day's sightings."""
    return collection.delivery_lag(Export(spark, data_dir).source_posts)


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each community's posts ever appear in its daily top-50 hot listing."""
    return collection.listing_coverage(Export(spark, data_dir).source_posts)


def batch_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and sizes for each column of each incoming batch."""
    return collection.quality_profile(Export(spark, data_dir).source_posts)
