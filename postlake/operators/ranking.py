"""Top-N rows per group, without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 64


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def map_side_limit(spark: SparkSession) -> int:
    """Return the largest window group limit that Spark applies before a shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, ranked from 1 in ``rank_col``.

    Spark applies the limit map-side, so each task shuffles at most ``limit`` rows of a hot group.
    This optimisation only applies up to a threshold. For larger limits, groups are salted and
    each salt bucket is reduced to its top rows before the final ranking.
    """
    if not keys:
        return _rank_and_limit(
            df.orderBy(*order_by).limit(limit), keys, order_by, limit, rank_col
        )
    if limit > map_side_limit(df.sparkSession):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        df = _rank_and_limit(df, [*keys, salt], order_by, limit, rank_col).drop(
            rank_col
        )
    return _rank_and_limit(df, keys, order_by, limit, rank_col)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys form one group.

    List the highest-cardinality key first: sorting is fastest when it resolves most comparisons.
    """
    return top_n(df, keys, order_by, 1, "_first").drop("_first")


def get_latest_sightings(sightings: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently fetched row for each key."""
    return first_per_key(sightings, keys, [F.desc("fetched_at")])
