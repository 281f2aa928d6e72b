"""Test normalisation and listings of source posts and comments."""

import pytest

from postlake.analytics.collection import ingest_stats
from postlake.operators import listings
from postlake.operators.normalize import normalize_posts
from postlake.schemas import LISTING_REQUEST, RAW_POST, SOURCE_COMMENT, SOURCE_POST
from tests.rows import (
    START_SECONDS,
    at_hour,
    comment,
    day,
    make_df,
    get_physical_plan,
    request,
    sighting,
    values,
)


def get_listings_by_request(spark, snapshots, requests):
    listings_df = listings.serve_requests(
        make_df(spark, SOURCE_POST, snapshots),
        make_df(spark, LISTING_REQUEST, requests),
        day(1),
    )
    ids_by_request = {}
    for request_id, _, post_id in values(
        listings_df, "request_id", "listing_rank", "id"
    ):
        ids_by_request[request_id] = ids_by_request.get(request_id, "") + post_id
    return ids_by_request


def test_normalize_posts_preserves_duplicates_and_passthrough_fields(spark):
    snapshots = [
        sighting("a", author=None, selftext="x" * 5000, score=42, title="t" * 600)
    ] * 5
    posts_df = normalize_posts(make_df(spark, SOURCE_POST, snapshots))

    assert posts_df.columns == RAW_POST.names
    assert values(
        posts_df, "author", "selftext", "score", "title", "extracted_at"
    ) == 5 * [("[deleted]", "x" * 2000, 42, "t" * 600, "2024-03-01T00:00:00")]


def test_each_sort_order_ranks_latest_snapshots(spark):
    snapshots = [
        sighting("a", hot_key=9.0, score=99, fetched_at=at_hour(0)),
        *2
        * [sighting("a", hot_key=1.0, rising_key=3.0, score=-2, fetched_at=at_hour(1))],
        sighting("b", hot_key=2.0, rising_key=None, score=2**53 + 1, created_utc=None),
        sighting(
            "c",
            hot_key=2.0,
            rising_key=2.0,
            score=2**53 + 2,
            created_utc=START_SECONDS + 1,
        ),
        sighting("d", community="Cats"),
    ]
    requests = [
        request(1),
        request(2, sort_by="rising", time_period="ignored"),
        request(3, sort_by="new"),
        request(4, sort_by="top", time_period="all"),
        request(5, post_limit=1),
        request(6, post_limit=0),
        request(7, "nowhere"),
    ]

    assert get_listings_by_request(spark, snapshots, requests) == {
        1: "bca",
        2: "acb",
        3: "cab",
        4: "cba",
        5: "b",
    }


def test_time_period_includes_end_and_excludes_start(spark):
    end = START_SECONDS + 86400
    created = {
        "a": end + 0.5,
        "b": end,
        "c": end - 3599.5,
        "d": end - 3600,
        "e": end - 86400,
    }
    snapshots = [
        sighting(post_id, created_utc=seconds) for post_id, seconds in created.items()
    ]
    requests = [
        request(1, sort_by="top", time_period="hour"),
        request(2, sort_by="top"),
    ]

    assert get_listings_by_request(spark, snapshots, requests) == {1: "bc", 2: "bcd"}


def test_invalid_requests_are_reported_without_affecting_valid_requests(spark):
    requests = [
        request(1, sort_by="Hot"),
        request(2, sort_by="top", time_period="decade"),
        request(3, post_limit=-1),
        request(4, post_limit=5000),
    ]
    invalid_df = listings.invalid_requests(make_df(spark, LISTING_REQUEST, requests))

    assert dict(values(invalid_df, "request_id", "problem")) == {
        1: "unknown_sort",
        2: "unknown_period",
        3: "negative_limit",
    }
    assert get_listings_by_request(spark, [sighting("a")], requests) == {4: "a"}


def test_community_filter_switches_from_pushdown_to_semi_join_above_limit(
    medium, monkeypatch
):
    snapshots_df = medium.source_posts.select("id", "community")
    filtered_df = listings.filter_requested_communities(
        snapshots_df, medium.listing_requests
    )
    monkeypatch.setattr(listings, "MAX_FILTER_NAMES", 2)
    joined_df = listings.filter_requested_communities(
        snapshots_df, medium.listing_requests
    )

    assert "PushedFilters: [In(community" in get_physical_plan(filtered_df)
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert values(joined_df, "id", "community") == values(
        filtered_df, "id", "community"
    )


def test_hot_listing_limits_rows_before_each_shuffle_and_prunes_selftext(medium):
    plan = get_physical_plan(listings.daily_hot_listing(medium.source_posts))

    assert plan.count("Partial") == 2
    assert "selftext" not in plan


def test_comment_ranking_excludes_replies_stubs_and_duplicates(spark):
    snapshots = [
        comment("stub", is_stub=True),
        comment("reply", parent_id="a"),
        comment("a", served_order=1, score=9),
        comment("a", served_order=1, score=None, fetched_at=at_hour(1)),
        comment("b", served_order=2, score=3),
        comment("c", served_order=2, score=5),
    ]
    comments_df = listings.top_level_comments(make_df(spark, SOURCE_COMMENT, snapshots))

    def get_top_two(sort_by):
        return values(
            listings.comment_listing(comments_df, sort_by, 2), "comment_rank", "id"
        )

    assert get_top_two("served") == [(1, "a"), (2, "b")]
    assert get_top_two("top") == [(1, "c"), (2, "b")]
    with pytest.raises(ValueError, match="best"):
        get_top_two("best")


def test_ingest_stats_count_only_full_pages(spark):
    snapshots = 250 * [sighting("a")] + 50 * [
        sighting("a", ds=day(2), fetched_at=at_hour(30))
    ]

    assert values(ingest_stats(make_df(spark, SOURCE_POST, snapshots))) == [
        ("cats", day(1), 250, 2, at_hour(0), 250),
        ("cats", day(2), 50, 0, at_hour(30), 300),
    ]


def test_rankings_push_down_community_filters_and_isolate_large_limits(spark, medium):
    requests_df = make_df(
        spark, LISTING_REQUEST, [request(1), request(2, "dogs", post_limit=1001)]
    )

    plan = get_physical_plan(
        listings.rank_requested_listings(
            medium.source_posts, listings.validate_requests(requests_df), day(1)
        )
    )

    assert all(f"EqualTo(community,{name})" in plan for name in ("cats", "dogs"))
    assert "row_number(), 100, Partial" in plan
