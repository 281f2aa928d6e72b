"""Post change history. Input: post sightings (one row per fetch)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import digest, named_author
from postlake.functions.times import HOUR_MICROS
from postlake.operators.curation import filter_valid_posts
from postlake.operators.listings import DAILY_LIMIT, daily_hot_listing
from postlake.operators.timelines import (
    Timeline,
    apply_over_timelines,
    consecutive_days_group,
)

_TRACKED_COLUMNS = ["score", "num_comments", "stickied"]
_METRIC_COLUMNS = ["fetched_at", "score", "num_comments"]
_EDITABLE_COLUMNS = ["title", "author", "url", "selftext"]


def posts_as_of(sightings: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Return each post's state as of batch ``cutoff``, with its latest score across all batches.

    The cutoff applies to ``ds``, so sightings fetched before it but delivered after are excluded.
    """
    state = F.struct(
        "community", "score", "num_comments", "fetched_at", F.col("ds").alias("seen_ds")
    )
    eligible_fetched_at = F.when(F.col("ds") <= F.lit(cutoff), F.col("fetched_at"))
    return (
        filter_valid_posts(sightings)
        .groupBy("id")
        .agg(
            F.max_by(state, eligible_fetched_at).alias("known"),
            F.max_by("score", "fetched_at").alias("score_now"),
        )
        .filter(F.col("known").isNotNull())
        .select("id", "known.*", "score_now")
        .withColumn("score_change", F.col("score_now") - F.col("score"))
    )


def _build_versions(seen: DataFrame, post: Timeline) -> DataFrame:
    state = F.struct(*_TRACKED_COLUMNS)
    change_flag = F.col("starts")
    seen = post.previous(seen, state, "before")
    seen = seen.withColumn("starts", (~state.eqNullSafe(F.col("before"))).cast("int"))
    seen = post.total_before(seen, change_flag, "earlier_starts")
    seen = post.following(
        seen, F.when(change_flag == 1, F.col("fetched_at")), "valid_to"
    )
    version = (F.col("earlier_starts") + change_flag).cast("int").alias("version_no")
    return seen.groupBy("id", version, *_TRACKED_COLUMNS).agg(
        F.min("fetched_at").alias("valid_from"),
        F.min("valid_to").alias("valid_to"),
        F.count("*").alias("sighting_count"),
    )


def version_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each post's score, comment count and stickied flag."""
    states = filter_valid_posts(sightings).select("id", "fetched_at", *_TRACKED_COLUMNS)
    return apply_over_timelines(
        states, ["id"], F.unix_micros("fetched_at"), _build_versions
    )


def _gains(seen: DataFrame, post: Timeline) -> DataFrame:
    with_previous = post.previous(seen, F.struct(*_METRIC_COLUMNS), "before")
    hours = (
        F.unix_micros("fetched_at") - F.unix_micros("before.fetched_at")
    ) / HOUR_MICROS
    score_gain = F.col("score") - F.col("before.score")
    return with_previous.filter(F.col("before").isNotNull()).select(
        "id",
        "fetched_at",
        hours.alias("hours_elapsed"),
        score_gain.alias("score_gain"),
        (F.col("num_comments") - F.col("before.num_comments")).alias("comment_gain"),
        (score_gain / hours).alias("score_per_hour"),
    )


def score_velocity(sightings: DataFrame) -> DataFrame:
    """Compute score and comment count deltas between a post's consecutive scored sightings."""
    metrics = sightings.filter(F.col("score").isNotNull()).select(
        "id", *_METRIC_COLUMNS
    )
    return apply_over_timelines(metrics, ["id"], F.unix_micros("fetched_at"), _gains)


def _detect_edits(seen: DataFrame, post: Timeline) -> DataFrame:
    with_previous = post.previous(
        seen, F.struct("fetched_at", *_EDITABLE_COLUMNS), "before"
    )
    fields = ", ".join(f"'{name}', before.{name}, {name}" for name in _EDITABLE_COLUMNS)
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("edited")
    )
    return (
        with_previous.filter(F.col("before").isNotNull())
        .selectExpr(
            "*", f"stack({len(_EDITABLE_COLUMNS)}, {fields}) AS (field_name, old, new)"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "id",
            "field_name",
            change_type.alias("change"),
            F.col("before.fetched_at").alias("last_unchanged_at"),
            F.col("fetched_at").alias("first_changed_at"),
        )
    )


def post_edits(sightings: DataFrame) -> DataFrame:
    """Detect added, edited or removed titles, authors, URLs and bodies between sightings.

    Removals identify earlier snapshots that still contain text the author has since deleted. Values
    are compared by full-text digest; nulls, empty strings and deleted authors count as missing.
    """
    normalized = sightings.withColumn("author", named_author(F.col("author")))
    digests = [
        digest(F.nullif(F.col(name), F.lit(""))).alias(name)
        for name in _EDITABLE_COLUMNS
    ]
    hashed = normalized.select("id", "fetched_at", *digests)
    return apply_over_timelines(
        hashed, ["id"], F.unix_micros("fetched_at"), _detect_edits
    )


def hot_listing_streaks(sightings: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Find each post's streaks of consecutive batch dates in its community's hot listing."""
    keys = ["community", "id"]
    return (
        daily_hot_listing(sightings, limit)
        .withColumn("run", consecutive_days_group(keys, "ds"))
        .groupBy(*keys, "run")
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("*").cast("int").alias("streak_days"),
            F.min("listing_rank").alias("best_rank"),
            F.max("score").alias("peak_score"),
        )
        .drop("run")
    )
