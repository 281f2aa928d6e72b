"""Conform posts to the warehouse schema and validate its column limits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.engagement import engagement_ratio, is_high_engagement
from postlake.schemas import INT, TEXT_WIDTHS, WAREHOUSE_POST


def violations(length_fn: Callable[[str], Column] = F.length) -> Column:
    """Return comma-separated names of columns exceeding their limits, or an empty string if none.

    Names are in schema order. Text length is measured in code points; pass ``F.octet_length`` for
    a database that counts bytes.
    """
    checks = []
    for field in WAREHOUSE_POST:
        name = field.name
        if name in TEXT_WIDTHS:
            checks.append(F.when(length_fn(name) > TEXT_WIDTHS[name], name))
        elif field.dataType == INT:
            checks.append(F.when(~F.col(name).between(-(2**31), 2**31 - 1), name))
    return F.concat_ws(",", *checks)


def is_within_limits() -> Column:
    """Check whether a post satisfies all warehouse column limits."""
    return violations() == ""


def to_warehouse_schema(posts: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Cast valid posts to the warehouse schema by column name and append ``extra_cols``."""
    derived = {
        "engagement_ratio": engagement_ratio(),
        "high_engagement": is_high_engagement(),
    }
    columns = [
        derived.get(field.name, F.col(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in WAREHOUSE_POST
    ]
    return posts.select(*columns, *extra_cols)


def split_by_limits(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into valid warehouse rows and unmodified rejects with their ``violations``."""
    rejected = posts.filter(~is_within_limits()).withColumn("violations", violations())
    return to_warehouse_schema(posts.filter(is_within_limits())), rejected


def rejection_reason() -> Column:
    """Return why a post cannot be merged by id (e.g. ``beyond_limits:title``), or null if valid."""
    limit_reason = F.concat(F.lit("beyond_limits:"), violations())
    return F.when(F.col("id").isNull(), "null_id").when(
        ~is_within_limits(), limit_reason
    )
