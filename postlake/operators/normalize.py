"""Normalize fetched posts and comments to the raw schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import (
    BODY_LENGTH,
    SELFTEXT_LENGTH,
    default_author,
    truncate_text,
)
from postlake.functions.times import stored_time_text
from postlake.operators.ranking import get_latest_sightings
from postlake.schemas import RAW_COMMENT, RAW_POST


def _normalize_common_columns(
    sightings: DataFrame, body_col: str, max_length: int
) -> DataFrame:
    return sightings.withColumns(
        {
            "author": default_author(F.col("author")),
            body_col: truncate_text(F.col(body_col), max_length),
            "extracted_at": stored_time_text(F.col("fetched_at")),
        }
    )


def normalize_posts(sightings: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert sightings to raw posts with ``extra_cols`` prepended. Duplicates are kept."""
    return _normalize_common_columns(sightings, "selftext", SELFTEXT_LENGTH).select(
        *extra_cols, *RAW_POST.names
    )


def normalize_comments(comments: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert comments to the raw schema with ``extra_cols`` appended. Duplicates are kept."""
    return _normalize_common_columns(comments, "body", BODY_LENGTH).select(
        *RAW_COMMENT.names, *extra_cols
    )


def drop_stubs(comment_sightings: DataFrame) -> DataFrame:
    """Filter out "load more" placeholders, which are not real comments."""
    return comment_sightings.filter(~F.col("is_stub"))


def get_latest_comments(comment_sightings: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each comment."""
    return get_latest_sightings(drop_stubs(comment_sightings), "id")
