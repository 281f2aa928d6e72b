"""Curate raw posts by filtering, deduplicating and enriching them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.engagement import engagement_ratio, is_high_engagement
from postlake.functions.text import clean_title
from postlake.functions.times import epoch_to_timestamp
from postlake.operators.ranking import first_per_key
from postlake.schemas import DOUBLE, RAW_POST

# Columns that order the versions of a post; greater values mean a newer version.
RECENCY_COLUMNS = ["extracted_at", "score"]


def has_valid_score() -> Column:
    """Check whether ``score`` is non-null and non-negative."""
    return F.col("score").isNotNull() & (F.col("score") >= 0)


def has_creation_time() -> Column:
    """Check whether ``created_utc`` is non-null; 0 is a valid value."""
    return F.col("created_utc").isNotNull()


def filter_valid_posts(posts: DataFrame) -> DataFrame:
    """Keep posts that have a valid score and a creation time."""
    return posts.filter(has_valid_score() & has_creation_time())


def content_order() -> list[Column]:
    """Return the final tie-breakers that keep deduplication deterministic across task retries."""
    return [
        F.asc_nulls_last(name)
        for name in RAW_POST.names
        if name not in ("id", *RECENCY_COLUMNS)
    ]


def content_hash() -> Column:
    """Hash a post's content, for ordering versions that never appear in the same batch."""
    field_exprs = []
    for field in RAW_POST:
        expr = field.name
        if field.dataType == DOUBLE:
            expr = f"try_cast(floor({expr} * 1e6) AS bigint)"
        field_exprs.append(f"nvl(string({expr}), chr(0))")
    return F.expr(f"md5(concat_ws(chr(31), {', '.join(field_exprs)}))")


def dedupe_posts(posts: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the latest version of each id within ``partition_cols``, across communities.

    Null ids are treated as a single post.
    """
    order = [*map(F.desc_nulls_last, RECENCY_COLUMNS), *content_order()]
    return first_per_key(posts, ["id", *partition_cols], order)


def enrich(posts: DataFrame, run_date: dt.date) -> DataFrame:
    """Add the five derived columns of the curated schema."""
    return posts.withColumns(
        {
            "created_ts": epoch_to_timestamp(F.col("created_utc")),
            "title_clean": clean_title(F.col("title")),
            "engagement_ratio": engagement_ratio(),
            "high_engagement": is_high_engagement(),
            "processed_date": F.lit(run_date),
        }
    )


def curate(posts: DataFrame, run_date: dt.date) -> DataFrame:
    """Curate raw posts, treating each ``ds`` partition as a separate batch.

    Filtering runs before deduplication so an invalid record never supersedes an older valid one.
    """
    return enrich(dedupe_posts(filter_valid_posts(posts), "ds"), run_date)
