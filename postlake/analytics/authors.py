"""Author analytics: leaderboards, cohort retention and the reply graph.

Null, empty and ``[deleted]`` names do not identify an author and are excluded throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import named_author
from postlake.functions.times import utc_day, week_start
from postlake.operators.clustering import detect_communities
from postlake.operators.components import relabel
from postlake.operators.joins import find_hot_keys, lookup_join
from postlake.operators.normalize import get_latest_comments
from postlake.operators.pagerank import pagerank
from postlake.operators.pairs import count_co_occurrences
from postlake.operators.ranking import top_n
from postlake.runtime.scratch import Snapshot, materialize


def filter_named_authors(df: DataFrame) -> DataFrame:
    """Drop rows whose author is null, empty or deleted."""
    return df.filter(named_author(F.col("author")).isNotNull())


def build_author_leaderboard(
    posts: DataFrame, comment_sightings: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top authors in each community by combined post and comment score."""
    comments = lookup_join(
        filter_named_authors(get_latest_comments(comment_sightings)),
        posts.select(F.col("id").alias("post_id"), "community"),
        ["post_id"],
        hot=find_hot_keys(comment_sightings, ["post_id"]),
    )
    columns = ["community", "author", "score"]
    post_scores = filter_named_authors(posts).select(
        *columns, F.lit(True).alias("is_post")
    )
    totals = (
        post_scores.union(comments.select(*columns, F.lit(False)))
        .groupBy("community", "author")
        .agg(
            F.count_if("is_post").alias("post_count"),
            F.count_if(~F.col("is_post")).alias("comment_count"),
            F.coalesce(F.sum("score"), F.lit(0)).alias("total_score"),
        )
    )
    ranked = top_n(
        totals, ["community"], [F.desc("total_score"), F.asc("author")], limit
    )
    return ranked.select("community", "place", *totals.columns[1:])


def compute_cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly author retention, with cohorts defined by the week of the first post."""
    week = week_start(utc_day(F.col("created_utc")))
    # The collected set is bounded by the number of calendar weeks, regardless of post volume.
    author_activity = (
        filter_named_authors(posts)
        .filter(F.col("created_utc") > 0)
        .groupBy("author")
        .agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        author_activity.select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_authors"))
        .withColumn(
            "cohort_size",
            F.max("active_authors").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_authors") / F.col("cohort_size"))
    )


def collect_author_communities(posts: DataFrame) -> DataFrame:
    """Collect each author's sorted ``communities``, a set bounded by the total community count."""
    communities = F.sort_array(F.collect_set("community")).alias("communities")
    return filter_named_authors(posts).groupBy("author").agg(communities)


def community_overlap(posts: DataFrame) -> DataFrame:
    """Return community pairs that share authors, with exact counts and their Jaccard index."""
    pairs = count_co_occurrences(
        collect_author_communities(posts), F.col("communities")
    ).toDF("community_a", "community_b", "shared_authors", "authors_a", "authors_b")
    shared = F.col("shared_authors")
    return pairs.withColumn(
        "jaccard", shared / (F.col("authors_a") + F.col("authors_b") - shared)
    )


def build_reply_graph(comment_sightings: DataFrame) -> Snapshot:
    """Build edges from reply author ``src`` to parent author ``dst``, weighted by reply count."""
    comments = materialize(
        filter_named_authors(get_latest_comments(comment_sightings)).select(
            "post_id", "id", "parent_id", "author"
        )
    )
    replies = comments.rows.filter(F.col("parent_id").isNotNull()).select(
        "post_id", "parent_id", F.col("author").alias("src")
    )
    parents = comments.rows.select(
        "post_id", F.col("id").alias("parent_id"), F.col("author").alias("dst")
    )
    return materialize(
        lookup_join(
            replies, parents, ["post_id", "parent_id"], lookup_rows=comments.count
        )
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def compute_author_influence(comment_sightings: DataFrame) -> DataFrame:
    """Compute each author's received reply count and PageRank in the reply graph."""
    graph = build_reply_graph(comment_sightings)
    in_degree = graph.rows.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("replies")
    )
    return (
        pagerank(graph)
        .join(in_degree, "node", "left")
        .select(
            F.col("node").alias("author"),
            F.coalesce("replies", F.lit(0)).alias("replies_received"),
            F.col("rank").alias("influence"),
        )
    )


def cluster_authors(comment_sightings: DataFrame) -> DataFrame:
    """Assign every author in the reply graph to a cluster using community detection.

    Each cluster (``circle``) is labelled with its most active member. ``replies`` counts an
    author's sent and received replies, ``inside_share`` is the fraction of those within the
    cluster, and ``circle_cohesion`` is the same fraction for the whole cluster.
    """
    graph = build_reply_graph(comment_sightings)
    clusters = detect_communities(graph.rows)
    edges = graph.rows.withColumns(
        {"src_group": F.col("src"), "dst_group": F.col("dst")}
    )
    for endpoint in ("src_group", "dst_group"):
        edges = relabel(edges, endpoint, clusters.rows, clusters.count)

    internal_weight = F.when(
        F.col("src_group") == F.col("dst_group"), F.col("weight")
    ).otherwise(0)
    endpoints = F.expr("stack(2, src, src_group, dst, dst_group)").alias(
        "author", "label"
    )
    members = materialize(
        edges.select(endpoints, "weight", internal_weight.alias("inside"))
        .groupBy("author", "label")
        .agg(F.sum("weight").alias("replies"), F.sum("inside").alias("inside"))
    )
    cluster_stats = members.rows.groupBy("label").agg(
        F.min(F.struct(-F.col("replies"), "author"))["author"].alias("circle"),
        F.count("*").alias("circle_size"),
        (F.sum("inside") / F.sum("replies")).alias("circle_cohesion"),
    )
    inside_share = (F.col("inside") / F.col("replies")).alias("inside_share")
    return lookup_join(
        members.rows, cluster_stats, ["label"], lookup_rows=members.count
    ).select(
        "author", "circle", "circle_size", "replies", inside_share, "circle_cohesion"
    )
