"""Engagement metrics comparing scores with comment counts. Input: warehouse posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.engagement import engagement_ratio, is_high_engagement
from postlake.operators.joins import lookup_join
from postlake.operators.quantiles import value_at, value_ranks
from postlake.operators.ranking import top_n
from postlake.runtime.scratch import materialize

_SCATTER_COLUMNS = ["community", "num_comments", "score"]


def _filter_with_comment_count(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("num_comments").isNotNull())


def engagement_points(posts: DataFrame) -> DataFrame:
    """Count posts by community, comment count and score to produce weighted scatter plot points."""
    return (
        _filter_with_comment_count(posts)
        .groupBy(_SCATTER_COLUMNS)
        .agg(F.count("*").alias("post_count"))
    )


def scatter_sample(posts: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` posts per community and add each post's sampling ``weight``.

    Selects the posts with the smallest id hashes, so the result is independent of row order.
    """
    eligible = _filter_with_comment_count(posts).select(
        "id", "community", "score", "num_comments"
    )
    sampled = top_n(
        eligible, ["community"], [F.xxhash64("id", F.lit(seed)), F.asc("id")], size
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(size))
    weights = eligible.groupBy("community").agg(weight.alias("weight"))
    return sampled.join(weights, "community").select(*eligible.columns, "weight")


def _spearman_correlation(posts: DataFrame) -> DataFrame:
    """Compute Spearman correlation per community from distinct points and their centred ranks."""
    points = materialize(engagement_points(posts))
    centred_rank = F.col("below") + (F.col("ties") - F.col("total")) / 2
    ranked = points.rows
    for value_col, rank_col in (("num_comments", "x"), ("score", "y")):
        keys = ["community", value_col]
        ranks = value_ranks(
            points.rows, ["community"], value_col, weight=F.col("post_count")
        )
        lookup = ranks.select(*keys, centred_rank.alias(rank_col))
        ranked = lookup_join(ranked, lookup, keys, lookup_rows=points.count)

    def sum_weighted_products(left_col: str, right_col: str) -> Column:
        return F.sum(F.col("post_count") * F.col(left_col) * F.col(right_col))

    spearman = F.try_divide(
        sum_weighted_products("x", "y"),
        F.sqrt(sum_weighted_products("x", "x") * sum_weighted_products("y", "y")),
    )
    return ranked.groupBy("community").agg(spearman.alias("spearman"))


def score_comment_correlation(posts: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations and regress score on comment count per community.

    A statistic is null when a constant column makes it undefined.
    """
    x, y = F.col("num_comments"), F.col("score")
    x_variance, y_variance = (F.when(F.min(v) < F.max(v), F.var_pop(v)) for v in (x, y))
    slope = F.covar_pop(x, y) / x_variance
    linear_stats = (
        _filter_with_comment_count(posts)
        .groupBy("community")
        .agg(
            F.count("*").alias("post_count"),
            (F.covar_pop(x, y) / F.sqrt(x_variance * y_variance)).alias("pearson"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        )
    )
    return linear_stats.join(_spearman_correlation(posts), "community").select(
        "community", "post_count", "pearson", "spearman", "slope", "intercept"
    )


def high_engagement_share(posts: DataFrame) -> DataFrame:
    """Compute the high-engagement share by community, video and adult flag; ``*`` marks a total.

    The cube's eight grouping sets are computed from pre-aggregated counts, not individual posts.
    """
    dimensions = ["community", "video", "adult"]
    flags = {
        name: F.coalesce(F.col(flag).cast("string"), F.lit("unknown"))
        for name, flag in (("video", "is_video"), ("adult", "over_18"))
    }
    base_counts = (
        posts.withColumns(flags)
        .groupBy(dimensions)
        .agg(
            F.count("*").alias("posts"), F.count_if(is_high_engagement()).alias("high")
        )
    )
    return (
        base_counts.cube(*dimensions)
        .agg(F.sum("posts").alias("post_count"), F.sum("high").alias("high_count"))
        .fillna("*", dimensions)
        .withColumn("high_share", F.col("high_count") / F.col("post_count"))
    )


def high_engagement_posts(
    posts: DataFrame, limit: int = 10, per_community: bool = True
) -> DataFrame:
    """Return the top high-engagement posts by engagement ratio, per community or overall."""
    output_cols = ["id", "title", "score", "num_comments", "engagement_ratio"]
    candidates = posts.filter(is_high_engagement()).withColumn(
        "engagement_ratio", engagement_ratio()
    )
    keys = ["community"] if per_community else []
    order = [F.desc("engagement_ratio"), F.asc("id")]
    ranked = top_n(candidates.select("community", *output_cols), keys, order, limit)
    return ranked.select("community", "place", *output_cols)


def engagement_outliers(posts: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return posts whose score exceeds ``Q3 + iqr_multiplier * IQR`` for their community.

    Exact quartiles are computed from the score histogram to avoid sorting the posts.
    """
    ranks = materialize(value_ranks(posts, ["community"], "score"))
    quartiles = materialize(
        ranks.rows.groupBy("community").agg(
            value_at("score", F.ceil(F.col("total") / 4)).alias("q1"),
            value_at("score", F.ceil(F.col("total") * 3 / 4)).alias("q3"),
        )
    )
    q1 = F.col("q1").cast("long")
    q3 = F.col("q3").cast("long")
    with_quartiles = lookup_join(
        posts, quartiles.rows, ["community"], lookup_rows=quartiles.count
    )
    outliers = with_quartiles.filter(F.col("score") > q3 + iqr_multiplier * (q3 - q1))
    ranked = lookup_join(
        outliers, ranks.rows, ["community", "score"], lookup_rows=ranks.count
    )
    share_below = (F.col("below") / F.col("total")).alias("share_below")
    return ranked.select("id", "community", "score", "q1", "q3", share_below)
