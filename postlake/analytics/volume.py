"""Post volume by community, time and link host. Input: the warehouse posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.engagement import is_high_engagement
from postlake.functions.text import link_host
from postlake.functions.times import utc_day, utc_hour
from postlake.operators.quantiles import value_at, value_ranks
from postlake.runtime.scratch import materialize


def preview(posts: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the first ``limit`` posts by id, each with the table's total row count."""
    columns = [
        "id",
        "title",
        "author",
        "community",
        "score",
        "num_comments",
        "processed_date",
    ]
    row_count = posts.agg(F.count("*")).scalar()
    return (
        posts.select(columns)
        .orderBy("id")
        .limit(limit)
        .withColumn("table_rows", row_count)
    )


def community_sizes(posts: DataFrame) -> DataFrame:
    """Return the ``post_count`` per community, excluding posts with a null community."""
    with_community = posts.filter(F.col("community").isNotNull())
    return with_community.groupBy("community").agg(F.count("*").alias("post_count"))


def post_volume(posts: DataFrame) -> DataFrame:
    """Return each community's post count, share and rank. Only aggregated counts are ranked."""
    rank_window = Window.orderBy(F.desc("post_count"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return community_sizes(posts).withColumns(
        {
            "post_share": F.col("post_count") / F.sum("post_count").over(total_window),
            "volume_rank": F.rank().over(rank_window),
        }
    )


def daily_volume_trend(posts: DataFrame) -> DataFrame:
    """Count posts per community and UTC day, with a rolling 7-day sum and week-over-week growth."""
    daily_counts = posts.groupBy(
        "community", utc_day(F.col("created_utc")).alias("created_day")
    ).agg(
        F.count("*").alias("post_count"),
        F.count_if(is_high_engagement()).alias("high_count"),
    )
    window = Window.partitionBy("community").orderBy(F.unix_date("created_day"))
    week_total = F.sum("post_count").over(window.rangeBetween(-6, 0))
    prior_total = F.coalesce(
        F.sum("post_count").over(window.rangeBetween(-13, -7)), F.lit(0)
    )
    growth = F.try_divide(
        F.col("week_posts") - F.col("prior_week_posts"), "prior_week_posts"
    )
    rolling = daily_counts.withColumns(
        {"week_posts": week_total, "prior_week_posts": prior_total}
    )
    return rolling.withColumn("growth", growth)


def posting_time_heatmap(posts: DataFrame) -> DataFrame:
    """Compute volume, exact median score and high-engagement share by community, weekday and UTC hour."""
    created = F.col("created_utc")
    keys = ["community", "iso_weekday", "utc_hour"]
    with_time_parts = posts.filter(created > 0).withColumns(
        {"iso_weekday": F.weekday(utc_day(created)) + 1, "utc_hour": utc_hour(created)}
    )
    score_counts = materialize(
        with_time_parts.groupBy(*keys, "score").agg(
            F.count("*").alias("posts"), F.count_if(is_high_engagement()).alias("high")
        )
    ).rows
    median_rank = (F.col("total") + 1) / 2
    lower, upper = (
        value_at("score", round_fn(median_rank)).cast("double")
        for round_fn in (F.floor, F.ceil)
    )
    medians = (
        value_ranks(score_counts, keys, "score", weight=F.col("posts"))
        .groupBy(keys)
        .agg(((lower + upper) / 2).alias("median_score"))
    )
    counts = score_counts.groupBy(keys).agg(
        F.sum("posts").alias("post_count"),
        (F.sum("high") / F.sum("posts")).alias("high_share"),
    )
    return counts.join(medians, keys).select(
        *keys, "post_count", "median_score", "high_share"
    )


def link_hosts(posts: DataFrame) -> DataFrame:
    """Aggregate post count, distinct communities, mean score and engagement by link host."""
    return posts.groupBy(link_host(F.col("url")).alias("host")).agg(
        F.count("*").alias("post_count"),
        F.count_distinct("community").alias("community_count"),
        F.avg("score").alias("mean_score"),
        F.count_if(is_high_engagement()).alias("high_count"),
    )
