"""Exact ranks and quantiles of integers, computed from histograms to avoid a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.timelines import preceding_rows_window

_VALUE_BUCKET_WIDTH = 2**16


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Compute the exact distribution of a non-null 32-bit integer column by non-null ``keys``.

    Returns one row per key and distinct value, with the number of rows equal to it (``ties``),
    less than it (``below``) and in the whole key (``total``). These give exact quantiles and ranks
    without sorting the input. Cumulative counts are computed within and then across value buckets,
    so no window partition exceeds 65,536 rows. If given, ``weight`` is each row's frequency.
    """
    bucket_keys = [*keys, "_slice"]
    histogram = (
        df.groupBy(*keys, value_col)
        .agg((F.count("*") if weight is None else F.sum(weight)).alias("ties"))
        .withColumn("_slice", F.floor(F.col(value_col) / _VALUE_BUCKET_WIDTH))
    )
    bucket_offsets = (
        histogram.groupBy(bucket_keys)
        .agg(F.sum("ties").alias("_rows"))
        .select(
            *bucket_keys,
            F.sum("_rows")
            .over(preceding_rows_window(keys, "_slice"))
            .alias("_carried"),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    below_in_bucket = F.sum("ties").over(preceding_rows_window(bucket_keys, value_col))
    below = F.coalesce(below_in_bucket, F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return histogram.join(bucket_offsets, bucket_keys).select(
        *keys, value_col, "ties", below.alias("below"), "total"
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate :func:`value_ranks` output to the value at a 1-based position in sort order."""
    return F.max(F.when(F.col("below") < position, F.col(value_col)))
