"""Engagement metrics derived from a post's ``score`` and ``num_comments`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ratio above which a post counts as high engagement.
HIGH_ENGAGEMENT_RATIO = 10


def engagement_ratio() -> Column:
    """Return ``score / (num_comments + 1)``, or null if either is null or the divisor is zero."""
    return F.try_divide(F.col("score"), F.col("num_comments").cast("double") + 1)


def is_high_engagement(threshold: float = HIGH_ENGAGEMENT_RATIO) -> Column:
    """Check whether the engagement ratio is strictly above ``threshold``; false if it is null."""
    return F.coalesce(engagement_ratio() > threshold, F.lit(False))
