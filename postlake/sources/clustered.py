"""Catalog tables bucketed by join key, so downstream joins can read them without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake.functions.sql_text import quote_literal
from postlake.operators.joins import find_hot_keys
from postlake.runtime.files import qualify_path

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8
# The largest power of two within Spark's default bucket limit.
MAX_BUCKETS = 65_536


def bucket_count(rows: int) -> int:
    """Return the smallest power-of-two bucket count that fits ``rows`` at the target bucket size.

    The result is clamped between ``MIN_BUCKETS`` and ``MAX_BUCKETS``.
    """
    required_buckets = 1 << (max(rows - 1, 0) // ROWS_PER_BUCKET).bit_length()
    return min(max(required_buckets, MIN_BUCKETS), MAX_BUCKETS)


def should_bucket(rows: DataFrame, keys: Sequence[str], row_count: int) -> bool:
    """Return whether a table is large enough to benefit from bucketing and has no hot keys.

    A join reads each bucket in a single task, so an oversized bucket would cause skew.
    """
    return row_count > MIN_BUCKETS * ROWS_PER_BUCKET and not find_hot_keys(
        rows, keys, ROWS_PER_BUCKET
    )


def save_bucketed_table(
    rows: DataFrame,
    name: str,
    path: str,
    keys: Sequence[str],
    sort_by: Sequence[str],
    buckets: int,
) -> None:
    """Create table ``name`` at ``path``, bucketed by ``keys`` and sorted within each file.

    Shuffling and bucketing use the same hash, so each shuffle partition maps to one bucket, which
    gets one file instead of one per task. An oversized bucket is written by multiple tasks.
    """
    (
        rows.hint("rebalance", buckets, *keys)
        .write.bucketBy(buckets, *keys)
        .sortBy(*sort_by)
        .saveAsTable(name, format="parquet", path=qualify_path(rows.sparkSession, path))
    )


def read_bucketed_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a table written by :func:`save_bucketed_table`, adding it to the catalog if missing."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS"
        f" LOCATION {quote_literal(qualify_path(spark, path))}"
    )
    return spark.table(name)
