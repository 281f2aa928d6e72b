"""Approximate aggregations with bounded error, using mergeable sketches to avoid shuffling rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.analytics.authors import filter_named_authors
from postlake.functions.engagement import engagement_ratio
from postlake.functions.text import words

_MERGE_GROUPS = 256


def distinct_authors(sightings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count sightings and estimate distinct authors by community and batch; ``*`` marks a total.

    Builds one HyperLogLog sketch per community and batch date, then unions them for totals. The
    standard error is about 0.8% at 14 bits.
    """
    dimensions = ["community", "batch_day"]
    daily_sketches = (
        filter_named_authors(sightings)
        .groupBy("community", "ds")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("author", precision_bits).alias("sketch"),
        )
        .withColumn("batch_day", F.col("ds").cast("string"))
    )
    return (
        daily_sketches.cube(*dimensions)
        .agg(
            F.sum("rows").alias("sighting_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("author_estimate"),
        )
        .fillna("*", dimensions)
    )


def engagement_quantiles(
    posts: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate score, comment count and engagement ratio percentiles per community in one pass.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    metrics = {
        "score": F.col("score").cast("double"),
        "num_comments": F.col("num_comments").cast("double"),
        "engagement_ratio": engagement_ratio(),
    }
    fractions = [pct / 100 for pct in percentiles]
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, fractions, accuracy).alias("estimates"),
        )
        for name, value in metrics.items()
    ]
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        posts.groupBy("community")
        .agg(F.array(*summaries).alias("summaries"))
        .select("community", F.inline("summaries"))
        .select("*", F.explode(percentile_map).alias("pct", "estimate"))
        .select("community", "metric", "pct", "value_count", "estimate")
    )


def frequent_words(
    posts: DataFrame, min_share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find title words with a relative frequency of at least ``min_share``, using fixed memory.

    The frequent-items sketch overestimates relative frequency by at most ``error``, so there are
    no false negatives and no word below ``min_share - error`` is reported. Per-task sketches are
    merged in two stages.
    """
    max_tracked = math.ceil(4 / error)
    top_k = math.ceil(1 / (min_share - error))
    partial_sketches = (
        posts.select(F.explode(words(F.col("title"))).alias("word"))
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
            F.count("*").alias("words"),
        )
    )
    # Without a group key, a task that has no rows would emit an empty sketch, which Spark rejects.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_words"
        )
        .toDF("word", "estimate", "total_words")
        .filter(F.col("estimate") / F.col("total_words") >= min_share)
    )
