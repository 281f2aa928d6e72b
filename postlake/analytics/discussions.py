"""Discussion and comment tree analytics, using the latest fetched version of each comment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.analytics.collection import PAGE_SIZE
from postlake.functions.text import named_author
from postlake.functions.times import epoch_micros
from postlake.operators.joins import find_hot_keys
from postlake.operators.normalize import get_latest_comments
from postlake.operators.ranking import get_latest_sightings
from postlake.operators.timelines import Timeline, apply_over_timelines
from postlake.operators.trees import resolve_roots, subtree_totals


def discussion_summary(posts: DataFrame, comment_sightings: DataFrame) -> DataFrame:
    """Compute comment and commenter counts, time to first comment and coverage per stored post."""
    count_exprs = {
        "comment_count": F.count("*"),
        "top_level_count": F.count_if(F.col("parent_id").isNull()),
        "submitter_count": F.count_if("is_submitter"),
        "commenter_count": F.count_distinct(named_author(F.col("author"))),
    }
    comment_stats = (
        get_latest_comments(comment_sightings)
        .groupBy(F.col("post_id").alias("id"))
        .agg(
            F.min("created_utc").alias("first_comment"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    reported = F.col("num_comments")
    return (
        posts.join(comment_stats, "id", "left")
        .fillna(0, list(count_exprs))
        .select(
            "id",
            *count_exprs,
            (F.col("first_comment") - F.col("created_utc")).alias(
                "first_comment_seconds"
            ),
            F.when(reported > 0, F.col("comment_count") / reported).alias("coverage"),
        )
    )


def comment_backlog(
    post_sightings: DataFrame, comment_sightings: DataFrame
) -> DataFrame:
    """Return posts whose latest reported comment count exceeds the number collected.

    Comments are expensive to fetch, so use this list and its missing page counts to plan fetches.
    """
    posts = get_latest_sightings(post_sightings, "id")
    comment_stats = (
        get_latest_comments(comment_sightings)
        .groupBy(F.col("post_id").alias("id"))
        .agg(
            F.count("*").alias("collected"),
            F.max("fetched_at").alias("last_collected_at"),
        )
    )
    reported = F.col("num_comments")
    collected = F.zeroifnull("collected")
    return (
        posts.join(comment_stats, "id", "left")
        .filter(reported > collected)
        .select(
            "id",
            "community",
            reported.alias("reported"),
            collected.alias("collected"),
            F.ceil((reported - collected) / PAGE_SIZE).alias("missing_pages"),
            "last_collected_at",
        )
    )


def _join_latest_post_state(events: DataFrame, post: Timeline) -> DataFrame:
    matched = post.previous(events, F.col("state"), "match")
    return matched.filter(F.col("id").isNotNull()).select("id", "post_id", "match.*")


def post_state_at_comment(
    comment_sightings: DataFrame, post_sightings: DataFrame
) -> DataFrame:
    """Join each comment to its post's latest sighting at or before the comment's creation time.

    This as-of join unions both inputs into one timeline per post and forward-fills the latest
    sighting, so cost scales with the sum of the input sizes rather than their product.
    """
    state = F.struct(
        F.col("fetched_at").alias("seen_at"),
        F.col("score").alias("post_score"),
        F.col("num_comments").alias("post_comments"),
    )
    # Positions are in half microseconds, so a sighting sorts before a comment on timestamp ties.
    # A comment with no timestamp has a null position and sorts before every sighting.
    sightings = post_sightings.select(
        F.col("id").alias("post_id"),
        (F.unix_micros("fetched_at") * 2).alias("position"),
        state.alias("state"),
    )
    comments = get_latest_comments(comment_sightings).select(
        "id", "post_id", (epoch_micros(F.col("created_utc")) * 2 + 1).alias("position")
    )
    events = sightings.unionByName(comments, allowMissingColumns=True)
    post_ids = sightings.select("post_id").union(comment_sightings.select("post_id"))
    hot_keys = find_hot_keys(post_ids, ["post_id"])
    return apply_over_timelines(
        events, ["post_id"], F.col("position"), _join_latest_post_state, hot_keys
    )


def comment_depths(comment_sightings: DataFrame) -> DataFrame:
    """Return each comment's depth and root comment. Both are null if no root is reachable."""
    forest = resolve_roots(
        get_latest_comments(comment_sightings).select("id", "post_id", "parent_id")
    )
    depths = forest.rooted.select(
        "id",
        "post_id",
        F.col("up").alias("root_id"),
        F.col("distance").alias("reply_depth"),
    )
    return depths.unionByName(
        forest.unrooted.select("id", "post_id"), allowMissingColumns=True
    )


def comment_subtree_totals(comment_sightings: DataFrame) -> DataFrame:
    """Compute subtree reply counts, score and height for each comment with a reachable root."""
    comments = get_latest_comments(comment_sightings).select(
        "id", "post_id", "parent_id", "score"
    )
    return subtree_totals(resolve_roots(comments), "score").select(
        "id",
        F.col("children").alias("direct_replies"),
        (F.col("size") - 1).alias("all_replies"),
        F.col("total").alias("subtree_score"),
        F.col("height").alias("levels_below"),
    )
