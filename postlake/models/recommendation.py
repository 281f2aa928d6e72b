"""Recommend new communities to authors with item-based collaborative filtering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.analytics.authors import collect_author_communities
from postlake.models.backtest import BacktestResult, split_by_creation
from postlake.operators.joins import fan_out_join, lookup_join
from postlake.operators.pairs import count_co_occurrences
from postlake.operators.ranking import top_n
from postlake.runtime.scratch import Snapshot, held, materialize


def _rank_by_popularity(authors: DataFrame) -> Snapshot:
    """Return each community (``candidate``) with its rank by author count (``standing``)."""
    author_counts = (
        authors.select(F.explode("communities").alias("candidate"))
        .groupBy("candidate")
        .count()
    )
    window = Window.orderBy(F.desc("count"), "candidate")
    return materialize(
        author_counts.select("candidate", F.row_number().over(window).alias("standing"))
    )


def _compute_affinities(authors: DataFrame) -> Snapshot:
    """Compute the fraction of each ``community``'s authors who also post in each ``candidate``.

    Pairs with no authors in common are omitted.
    """
    stack_expr = (
        "stack(2, item_a, item_b, both / sets_a, item_b, item_a, both / sets_b)"
    )
    pairs = count_co_occurrences(authors, F.col("communities"))
    return materialize(
        pairs.select(F.expr(stack_expr).alias("community", "candidate", "affinity"))
    )


def recommend(authors: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top new communities for each ``author``, based on their current ``communities``.

    Candidates are scored by summed affinity from the author's communities. Popularity breaks ties
    and backfills short lists: the ``limit`` most popular new communities are always within the top
    ``size(communities) + limit`` overall. Authors with the same communities share a profile that
    is scored once.
    """
    author_profiles = authors.withColumn(
        "profile", F.sha2(F.array_join("communities", " "), 256)
    )
    profiles = materialize(
        author_profiles.select("profile", "communities").distinct()
    ).rows
    popularity = _rank_by_popularity(authors)
    affinities = _compute_affinities(authors)

    profile_communities = profiles.select(
        "profile", F.explode("communities").alias("community")
    )
    affinity_candidates = fan_out_join(
        profile_communities, affinities.rows, ["community"], affinities.count
    )
    ranks = F.explode(F.sequence(F.lit(1), F.size("communities") + limit)).alias(
        "standing"
    )
    popular_candidates = lookup_join(
        profiles.select("profile", ranks),
        popularity.rows,
        ["standing"],
        lookup_rows=popularity.count,
    )
    exclusions = profile_communities.select(
        "profile", F.col("community").alias("candidate"), F.lit(1).alias("taken")
    )

    candidates = (
        affinity_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(exclusions, allowMissingColumns=True)
        .groupBy("profile", "candidate")
        .agg(
            F.round(F.sum("affinity"), 9).alias("affinity"),
            F.min("standing").alias("standing"),
            F.max("taken").alias("taken"),
        )
        .filter(F.col("taken").isNull())
    )
    sort_order = [
        F.desc_nulls_last("affinity"),
        F.asc_nulls_last("standing"),
        F.asc("candidate"),
    ]
    top_candidates = materialize(
        top_n(candidates, ["profile"], sort_order, limit)
        .groupBy("profile")
        .agg(
            F.collect_list(
                F.struct("place", F.col("candidate").alias("community"))
            ).alias("best")
        )
    )
    recommendations = lookup_join(
        author_profiles,
        top_candidates.rows,
        ["profile"],
        lookup_rows=top_candidates.count,
    )
    return recommendations.select("author", F.inline("best"))


def hit_rate(
    recommendations: DataFrame, train_df: DataFrame, test_df: DataFrame
) -> float | None:
    """Return the fraction of eligible authors who later posted in a recommended community.

    An author is eligible if they appear in both datasets and went on to post in a community that
    is new to them but present in the training data.
    """
    known_communities = train_df.select(
        F.explode("communities").alias("community")
    ).distinct()
    new_communities = train_df.join(
        test_df.withColumnRenamed("communities", "later"), "author"
    ).select(
        "author", F.explode(F.array_except("later", "communities")).alias("community")
    )
    with held(new_communities) as snapshot:
        author_hits = (
            lookup_join(snapshot.rows, known_communities, ["community"], "left_semi")
            .join(recommendations, ["author", "community"], "left")
            .groupBy("author")
            .agg((F.count("place") > 0).cast("int").alias("foreseen"))
        )
        return author_hits.agg(F.avg("foreseen")).first()[0]


def backtest(posts: DataFrame, cutoff: dt.date) -> BacktestResult:
    """Recommend from posts created before ``cutoff`` and evaluate the hit rate on later posts."""
    train_df, test_df = split_by_creation(posts, cutoff)
    authors = materialize(collect_author_communities(train_df)).rows
    recommendations = recommend(authors)
    rate = hit_rate(recommendations, authors, collect_author_communities(test_df))
    return BacktestResult(recommendations, {"hit_rate": rate})
