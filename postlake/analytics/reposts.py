"""Repost detection using connected components. Input: warehouse posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import clean_title, digest
from postlake.operators.components import connected_components, relabel
from postlake.operators.joins import lookup_join
from postlake.runtime.scratch import materialize


def _with_edge_keys(posts: DataFrame) -> DataFrame:
    """Represent each post as an edge from its URL hash (``src``) to its title hash (``dst``)."""
    url, title = F.col("url"), F.col("title")
    return posts.withColumn("title", clean_title(title)).select(
        "id",
        "community",
        "created_utc",
        F.when(url != "", digest(F.concat(F.lit("url:"), url))).alias("src"),
        F.when(title.rlike("[a-z0-9]"), digest(F.concat(F.lit("title:"), title))).alias(
            "dst"
        ),
    )


def cluster_reposts(posts: DataFrame) -> DataFrame:
    """Return posts transitively linked by URL or cleaned title, with their cluster's original post.

    Modelling URLs and titles as nodes and posts as edges avoids pairwise comparison: a URL posted
    a million times is still one node. Keys used by only one post cannot link posts, so they are
    pruned before computing connected components.
    """
    keyed = materialize(_with_edge_keys(posts))
    shared_keys = materialize(
        keyed.rows.select(F.explode(F.array("src", "dst")).alias("key"))
        .groupBy("key")
        .agg(F.count("key").alias("posts"))
        .filter(F.col("posts") > 1)
    )
    edges = keyed.rows
    for endpoint in ("src", "dst"):
        lookup = shared_keys.rows.select(F.col("key").alias(endpoint), "key")
        edges = lookup_join(
            edges, lookup, [endpoint], "left", lookup_rows=shared_keys.count
        )
        edges = edges.drop(endpoint).withColumnRenamed("key", endpoint)
    edges = edges.withColumn("family", F.coalesce("src", "dst"))
    linked = materialize(edges.dropna(subset="family"))

    components = connected_components(linked.rows)
    members = materialize(
        relabel(linked.rows.drop("src", "dst"), "family", components, shared_keys.count)
    )
    cluster_stats = members.rows.groupBy("family").agg(
        F.min(F.struct("created_utc", "id"))["id"].alias("original_id"),
        F.count("*").alias("family_size"),
        F.count_distinct("community").alias("community_count"),
    )
    joined = lookup_join(
        members.rows, cluster_stats, ["family"], lookup_rows=shared_keys.count
    )
    return joined.select("id", "original_id", "family_size", "community_count")
