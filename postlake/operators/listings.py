"""Build ranked listings of the top posts per community and top comments per post."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import BODY_LENGTH, truncate_text
from postlake.functions.times import DAY_SECONDS, HOUR_SECONDS, day_start_seconds
from postlake.operators.joins import lookup_join, union_all
from postlake.operators.normalize import (
    get_latest_comments,
    normalize_comments,
    normalize_posts,
)
from postlake.operators.ranking import get_latest_sightings, map_side_limit, top_n
from postlake.runtime.scratch import Snapshot, materialize
from postlake.schemas import RAW_POST

# The descending sort column for each sort mode, and the lookback window for each "top" period.
SORT_COLUMNS = {
    "hot": "hot_key",
    "new": "created_utc",
    "top": "score",
    "rising": "rising_key",
}
PERIOD_SECONDS = {
    "hour": HOUR_SECONDS,
    "day": DAY_SECONDS,
    "week": 7 * DAY_SECONDS,
    "month": 30 * DAY_SECONDS,
    "year": 365 * DAY_SECONDS,
}
ALL_TIME = "all"
PERIODS = [*PERIOD_SECONDS, ALL_TIME]

# Defaults for unset request options, and the size of the daily hot listing.
DEFAULT_SORT = "hot"
DEFAULT_PERIOD = "day"
DEFAULT_LIMIT = 100
DAILY_LIMIT = 50

# Maximum number of community names to push down to the scan as a filter.
MAX_FILTER_NAMES = 10_000

_SIGHTING_KEYS = ["id", "fetched_at"]
_LISTING_KEYS = ["community", "sort_by", "time_period"]


def filter_requested_communities(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep rows whose community appears in at least one request."""
    requested = requests.select("community").distinct()
    names = [row.community for row in requested.take(MAX_FILTER_NAMES + 1)]
    if len(names) <= MAX_FILTER_NAMES:
        return rows.filter(F.col("community").isin(names))
    return lookup_join(
        rows, requested, ["community"], "left_semi", lookup_rows=requested.count()
    )


def in_period(period: Column, last_day: dt.date | None) -> Column:
    """Check whether a post was created in the ``period`` ending with ``last_day`` (inclusive)."""
    durations = F.create_map(
        *(F.lit(item) for pair in PERIOD_SECONDS.items() for item in pair)
    )
    end = day_start_seconds(F.lit(last_day)) + DAY_SECONDS
    created = F.col("created_utc")
    in_window = (created > end - F.try_element_at(durations, period)) & (created <= end)
    return (period == ALL_TIME) | in_window


def fetch_posts(sightings: DataFrame, keys: Snapshot, *extra_cols: str) -> DataFrame:
    """Return the deduplicated raw posts for each ``id`` and ``fetched_at`` in ``keys``.

    Listings are ranked on a few narrow columns and the text is fetched afterwards, which avoids
    sorting the bodies of unlisted posts.
    """
    matched = lookup_join(
        sightings, keys.rows, _SIGHTING_KEYS, "left_semi", lookup_rows=keys.count
    )
    return normalize_posts(matched, *extra_cols).distinct()


def daily_hot_listing(sightings: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Rank the hottest posts per community and batch date, using that date's latest sightings."""
    projected = sightings.select("ds", "community", *_SIGHTING_KEYS, "hot_key", "score")
    candidates = get_latest_sightings(projected, "id", "ds", "community")
    order = [F.desc_nulls_last("hot_key"), F.asc("id")]
    return top_n(candidates, ["ds", "community"], order, limit, "listing_rank")


def top_listings(
    sightings: DataFrame, last_day: dt.date | None, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank the highest-scoring posts per community for each period ending with ``last_day``."""
    columns = ["id", "title", "score", "created_utc"]
    candidates = (
        get_latest_sightings(
            sightings.select("community", "fetched_at", *columns), "id", "community"
        )
        .withColumn("time_period", F.explode(F.lit(PERIODS)))
        .filter(in_period(F.col("time_period"), last_day))
    )
    keys = ["community", "time_period"]
    order = [F.desc_nulls_last("score"), F.asc("id")]
    ranked = top_n(candidates, keys, order, limit, "listing_rank")
    return ranked.select(*keys, "listing_rank", *columns)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in request defaults and add a ``problem`` column, which is null for valid requests.

    Only the "top" sort supports a period; other sorts use "all" regardless of the requested value.
    """
    sort = F.coalesce("sort_by", F.lit(DEFAULT_SORT))
    requested_period = F.coalesce("time_period", F.lit(DEFAULT_PERIOD))
    period = F.when(sort == "top", requested_period).otherwise(ALL_TIME)
    limit = F.coalesce("post_limit", F.lit(DEFAULT_LIMIT))
    problem = (
        F.when(~sort.isin(*SORT_COLUMNS), "unknown_sort")
        .when(~period.isin(PERIODS), "unknown_period")
        .when(limit < 0, "negative_limit")
    )
    return requests.withColumns(
        {
            "sort_by": sort,
            "time_period": period,
            "post_limit": limit,
            "problem": problem,
        }
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, each with its ``problem``."""
    validated = validate_requests(requests)
    return validated.dropna(subset="problem").select(
        "request_id", "community", "problem"
    )


def _rank_listings(
    sightings: DataFrame,
    listings: DataFrame,
    count: int,
    limit: int,
    last_day: dt.date | None,
) -> DataFrame:
    """Rank the top ``limit`` posts of ``count`` listings, reading only their communities."""
    community_listings = listings.groupBy("community").agg(
        F.collect_list(F.struct("sort_by", "time_period")).alias("listings")
    )
    projected = sightings.select("community", *_SIGHTING_KEYS, *SORT_COLUMNS.values())
    posts = get_latest_sightings(
        filter_requested_communities(projected, listings), "id", "community"
    )
    candidates = (
        lookup_join(posts, community_listings, ["community"], lookup_rows=count)
        .select(*posts.columns, F.inline("listings"))
        .filter(in_period(F.col("time_period"), last_day))
    )
    order = [
        F.when(F.col("sort_by") == sort, F.col(column)).desc_nulls_last()
        for sort, column in SORT_COLUMNS.items()
    ]
    return top_n(
        candidates, _LISTING_KEYS, [*order, F.asc("id")], max(limit, 1), "listing_rank"
    )


def rank_requested_listings(
    sightings: DataFrame, requests: DataFrame, last_day: dt.date | None
) -> DataFrame:
    """Build one ranking per community, sort and period in ``requests``, which must be valid.

    Listings that exceed the map-side limit cannot be truncated before the shuffle, so they are
    ranked separately.
    """
    listings = requests.groupBy(_LISTING_KEYS).agg(F.max("post_limit").alias("longest"))
    is_long = F.col("longest") > map_side_limit(requests.sparkSession)
    tiers = listings.groupBy(is_long).agg(F.count("*"), F.max("longest")).collect()
    return union_all(
        _rank_listings(
            sightings, listings.filter(is_long == tier), count, limit, last_day
        )
        for tier, count, limit in tiers or [(False, 0, 0)]
    )


def serve_requests(
    sightings: DataFrame, requests: DataFrame, last_day: dt.date | None
) -> DataFrame:
    """Return the raw posts for each valid request, numbered by ``listing_rank``."""
    valid_requests = validate_requests(requests).filter(F.col("problem").isNull())
    ranked = rank_requested_listings(sightings, valid_requests, last_day)
    keys = materialize(
        ranked.join(valid_requests, _LISTING_KEYS)
        .filter(F.col("listing_rank") <= F.col("post_limit"))
        .select("request_id", "listing_rank", *_SIGHTING_KEYS)
    )

    posts = fetch_posts(
        filter_requested_communities(sightings, valid_requests), keys, "fetched_at"
    )
    results = keys.rows.join(posts, _SIGHTING_KEYS)
    return results.select("request_id", "listing_rank", *RAW_POST.names)


def top_level_comments(comment_sightings: DataFrame) -> DataFrame:
    """Return each top-level comment's latest version in the raw schema, with ``served_order``."""
    is_top_level = F.col("parent_id").isNull()
    # Reply sightings help determine the latest version, but their bodies need not be shuffled.
    body = F.when(is_top_level, truncate_text(F.col("body"), BODY_LENGTH))
    latest = get_latest_comments(comment_sightings.withColumn("body", body))
    return normalize_comments(latest.filter(is_top_level), "served_order")


def comment_listing(
    comments: DataFrame, sort_by: str = "served", limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each post's first comments by "served" order or "top" score, with ``comment_rank``."""
    orderings = {"served": [], "top": [F.desc_nulls_last("score")]}
    if sort_by not in orderings:
        raise ValueError(
            f"comments are sorted by one of {sorted(orderings)}, not {sort_by!r}"
        )
    order = [*orderings[sort_by], F.asc("served_order"), F.asc("id")]
    return top_n(comments, ["post_id"], order, limit, "comment_rank")
