"""Analysis job: build the standard report over the whole warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.analytics.engagement import engagement_points, high_engagement_posts
from postlake.analytics.vocabulary import top_words
from postlake.analytics.volume import community_sizes
from postlake.functions.engagement import is_high_engagement
from postlake.operators.joins import union_all


def _section(name: str, df: DataFrame, label_col: str, amount_col: str) -> DataFrame:
    return df.select(
        F.lit(name).alias("report_part"),
        "place",
        F.col(label_col).alias("label"),
        F.col(amount_col).cast("long").alias("amount"),
    )


def build_summary(posts: DataFrame, best_posts: DataFrame) -> DataFrame:
    """Return report metrics in long format: ``report_part``, ``place``, ``label``, ``amount``."""
    by_size = Window.orderBy(F.desc("post_count"), "community")
    volume = community_sizes(posts).withColumn("place", F.row_number().over(by_size))
    engagement = posts.agg(
        F.count_if(is_high_engagement()).alias("high"), F.count("*").alias("posts")
    ).selectExpr("stack(2, 1, 'high', high, 2, 'all', posts) AS (place, label, amount)")
    return union_all(
        [
            _section("volume", volume, "community", "post_count"),
            _section("engagement", engagement, "label", "amount"),
            _section("high_post", best_posts, "id", "score"),
            _section("word", top_words(posts), "word", "occurrences"),
        ]
    )


def run_report(spark: SparkSession, table: str, output_path: str) -> DataFrame:
    """Build the report from all posts in ``table`` and return the saved summary.

    Writes three new tables under ``output_path``: ``points`` (score vs. comments scatter data per
    community), ``best_posts`` (the top ten posts by engagement) and ``summary``.
    """

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_path}/{name}")

    posts = spark.table(table)
    write_and_reload(engagement_points(posts), "points")
    best_posts = write_and_reload(
        high_engagement_posts(posts, per_community=False), "best_posts"
    )
    return write_and_reload(build_summary(posts, best_posts), "summary")
