"""Ingestion metrics. Input: post sightings (one row per fetch), including duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.engagement import is_high_engagement
from postlake.functions.text import digest
from postlake.functions.times import utc_day
from postlake.operators.listings import (
    DAILY_LIMIT,
    daily_hot_listing,
    filter_requested_communities,
    invalid_requests,
)

# Number of posts the source returns per page.
PAGE_SIZE = 100

PROFILED_TEXT = ["id", "title", "author", "community", "url", "selftext"]
PROFILED_INTEGERS = ["score", "num_comments"]

_DIGEST_BYTES = 32


def ingest_stats(sightings: DataFrame) -> DataFrame:
    """Count items and full pages per community and batch, with a running total per community."""
    running_window = Window.partitionBy("community").orderBy("ds")
    return (
        sightings.groupBy("community", "ds")
        .agg(
            F.count("*").alias("items_fetched"),
            F.floor(F.count("*") / PAGE_SIZE).alias("full_pages"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn("total_items_fetched", F.sum("items_fetched").over(running_window))
    )


def delivery_lag(sightings: DataFrame) -> DataFrame:
    """Compute the distribution of batch delivery lag for each UTC fetch date.

    ``share_delivered`` is the cumulative fraction delivered within ``lag_days``, which shows how
    long to wait for late-arriving data. Rerunning an old batch gives a negative lag.
    """
    fetched_day = utc_day(F.unix_seconds("fetched_at"))
    running_window = Window.partitionBy("fetched_day").orderBy("lag_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    delivered = F.sum("sighting_count")
    return (
        sightings.withColumn("fetched_day", fetched_day)
        .groupBy("fetched_day", F.datediff("ds", "fetched_day").alias("lag_days"))
        .agg(F.count("*").alias("sighting_count"))
        .withColumn(
            "share_delivered",
            delivered.over(running_window) / delivered.over(full_window),
        )
    )


def listing_coverage(sightings: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Count each community's posts and high-engagement posts that ever reach the hot listing.

    The daily job collects only the top ``limit`` hot posts, so this measures how much it misses.
    """
    keys = ["id", "community"]
    all_posts = sightings.groupBy(keys).agg(
        F.bool_or(is_high_engagement()).alias("high")
    )
    listed_posts = (
        daily_hot_listing(sightings, limit)
        .groupBy(keys)
        .agg(F.count("*").alias("days"))
    )
    is_listed = F.col("days").isNotNull()
    return (
        all_posts.join(listed_posts, keys, "left")
        .groupBy("community")
        .agg(
            F.count("*").alias("post_count"),
            F.count_if(is_listed).alias("listed_count"),
            F.count_if("high").alias("high_count"),
            F.count_if(is_listed & F.col("high")).alias("listed_high_count"),
        )
        .withColumn("coverage", F.col("listed_count") / F.col("post_count"))
    )


def find_invalid_requests(sightings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return invalid requests with the distinct post count of each request's community.

    The count helps prioritize which requests to fix.
    """
    invalid = invalid_requests(requests)
    post_counts = (
        filter_requested_communities(sightings, invalid)
        .groupBy("community")
        .agg(F.count_distinct("id").alias("community_posts"))
    )
    joined = invalid.join(post_counts, "community", "left").fillna(0, "community_posts")
    return joined.select(*invalid.columns, "community_posts")


def _value_fingerprint(name: str) -> Column:
    """Encode a column value as a struct whose ``size`` and ``content`` uniquely identify it."""
    value = F.col(name)
    if name in PROFILED_INTEGERS:
        size, content = value, F.lit(None).cast("binary")
    else:
        is_short = F.octet_length(value) < _DIGEST_BYTES
        size = F.length(value)
        content = F.when(is_short, value.cast("binary")).otherwise(digest(value))
    return F.struct(
        F.lit(name).alias("column_name"),
        size.cast("long").alias("size"),
        content.alias("content"),
    )


def quality_profile(sightings: DataFrame) -> DataFrame:
    """Profile null count, exact distinct count and size range per batch and column in one scan.

    Size is the length of a string or the value of an integer. Long strings are hashed in full
    so that only their digests are shuffled.
    """
    fingerprints = F.array(*map(_value_fingerprint, PROFILED_TEXT + PROFILED_INTEGERS))
    grouped = sightings.select("ds", F.inline(fingerprints)).groupBy(
        "ds", "column_name", "size", "content"
    )
    return (
        grouped.count()
        .groupBy("ds", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("size").isNull(), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count("size").alias("distinct_count"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
        )
    )
