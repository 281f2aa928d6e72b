"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundaries."""

import datetime as dt
import math

import pytest

from postlake.jobs.report import run_report
from postlake.operators.conform import to_warehouse_schema
from postlake.plans.directory import all_queries
from postlake.schemas import STORED_POST
from tests.exports import write_export
from tests.rows import (
    START_SECONDS,
    at_hour,
    comment,
    day,
    make_df,
    line,
    post,
    raw_post,
    request,
    sighting,
    values,
)

DAY = 86_400
approx = pytest.approx


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return values(
            all_queries()[name](spark, write_export(tmp_path, tables)), *columns
        )

    return run_query


def posts(*overrides):
    """Build stored posts with sequential IDs (p00, p01, ...)."""
    return [post(f"p{index:02}", **fields) for index, fields in enumerate(overrides)]


def rows_with_titles(*titles, **common_fields):
    return [{"title": title, **common_fields} for title in titles]


def rows_with_engagement(*pairs, **common_fields):
    return [
        {"score": score, "num_comments": num_comments, **common_fields}
        for score, num_comments in pairs
    ]


def rows_at_day_offsets(*offsets, **common_fields):
    """Build rows for posts created at the given day offsets from Friday, 2024-03-01 00:00 UTC."""
    return [
        {"created_utc": START_SECONDS + offset * DAY, **common_fields}
        for offset in offsets
    ]


def test_engagement_points(run):
    stored = posts(
        *rows_with_engagement((5, 2), (5, 2), (0, -1), (7, None)),
        *rows_with_engagement((5, 2), community="Cats"),
    )
    assert run("engagement_points", stored_posts=stored) == [
        ("Cats", 2, 5, 1),
        ("cats", -1, 0, 1),
        ("cats", 2, 5, 2),
    ]


def test_high_engagement_posts(run):
    stored = posts(
        *rows_with_engagement(*10 * [(11, 0)], (45, 1)),
        *rows_with_engagement((20, 1), (99, -1), community="dogs"),
    )
    actual = run(
        "high_engagement_posts", "place", "id", "engagement_ratio", stored_posts=stored
    )
    assert actual == [(1, "p10", 22.5), *((2 + n, f"p0{n}", 11.0) for n in range(9))]


def test_high_engagement_share(run):
    stored = posts(
        *rows_with_engagement((11, 0), (10, 0), is_video=None),
        *rows_with_engagement((99, None), is_video=True),
    )
    actual = run("high_engagement_share", stored_posts=stored)
    assert actual == [
        (community, is_video, over_18, *metrics)
        for community in ("*", "cats")
        for is_video, *metrics in [
            ("*", 3, 1, 1 / 3),
            ("true", 1, 0, 0),
            ("unknown", 2, 1, 0.5),
        ]
        for over_18 in ("*", "false")
    ]


def test_engagement_outliers(run):
    inliers = [(score, 0) for score in (1, 2, 2, 3, 3, 4)]
    stored = posts(
        *rows_with_engagement(*inliers, (10, 0), (11, 0)),
        *rows_with_engagement((500, 0), community="dogs"),
    )
    assert run("engagement_outliers", stored_posts=stored) == [
        ("p07", "cats", 11, 2, 4, 7 / 8)
    ]


def test_score_comment_correlation(run):
    stored = posts(
        *rows_with_engagement((1, 0), (1, 1), (7, 5), (9, None)),
        *rows_with_engagement((3, 1), (3, 2), community="flat"),
        *rows_with_engagement((3, 1), community="lone"),
    )
    assert run("score_comment_correlation", stored_posts=stored) == [
        (
            "cats",
            3,
            approx(18 / math.sqrt(14 * 24)),
            approx(0.75**0.5),
            approx(9 / 7),
            approx(3 / 7),
        ),
        ("flat", 2, None, None, 0, 3),
        ("lone", 1, None, None, None, None),
    ]


def test_preview_posts(run):
    stored = [post(str(number)) for number in range(1001)]
    assert run("preview_posts", "id", "table_rows", stored_posts=stored) == sorted(
        (str(number), 1001) for number in range(1001) if number != 999
    )


def test_post_volume(run):
    stored = posts(*({"community": name} for name in "aaAAb"))
    assert run("post_volume", stored_posts=stored) == [
        ("A", 2, 0.4, 1),
        ("a", 2, 0.4, 1),
        ("b", 1, 0.2, 3),
    ]


def test_daily_volume_trend(run):
    stored = posts(
        *rows_at_day_offsets(0, 0.999, 6, 7),
        *rows_at_day_offsets(14, score=11),
        {"created_utc": 0.0},
    )
    assert [row[1:] for row in run("daily_volume_trend", stored_posts=stored)] == [
        (dt.date(1970, 1, 1), 1, 0, 1, 0, None),
        (day(1), 2, 0, 2, 0, None),
        (day(7), 1, 0, 3, 0, None),
        (day(8), 1, 0, 2, 2, 0.0),
        (day(15), 1, 1, 1, 2, -0.5),
    ]


def test_posting_time_heatmap(run):
    stored = posts(
        *rows_with_engagement((1, 0), (2, 0), (5, 0), (40, 0)),
        *rows_at_day_offsets(2.999),
        {"created_utc": 0.0},
    )
    assert run("posting_time_heatmap", stored_posts=stored) == [
        ("cats", 5, 0, 4, 3.5, 0.25),
        ("cats", 7, 23, 1, 1.0, 0.0),
    ]


def test_link_hosts(run):
    stored = posts(
        {"url": "HTTPS://a@b@WWW.Example.org:80/x@y", "score": 11},
        {"url": "http://example.org?q", "community": "dogs"},
        {"url": "http://www.www.example.org#top"},
        *(
            {"url": url}
            for url in (None, " http://example.org", "http://www.", "/relative")
        ),
    )
    assert run("link_hosts", stored_posts=stored) == [
        ("(none)", 4, 1, 1.0, 0),
        ("example.org", 2, 2, 6.0, 1),
        ("www.example.org", 1, 1, 1.0, 0),
    ]


REPORT_POSTS = posts(
    {"title": "owl Owl bat", "score": 22, "num_comments": 1},
    {"title": "ant", "score": 11, "community": "ants"},
    {"title": None, "score": 10, "num_comments": None},
)


def test_analytics_report(run):
    assert run("analytics_report", stored_posts=REPORT_POSTS) == [
        ("engagement", 1, "high", 2),
        ("engagement", 2, "all", 3),
        ("high_post", 1, "p00", 22),
        ("high_post", 2, "p01", 11),
        ("volume", 1, "cats", 2),
        ("volume", 2, "ants", 1),
        ("word", 1, "owl", 2),
        ("word", 2, "ant", 1),
        ("word", 3, "bat", 1),
    ]


def test_report_writes_points_and_best_posts(spark, tmp_path):
    to_warehouse_schema(
        make_df(spark, STORED_POST, REPORT_POSTS)
    ).createOrReplaceTempView("reported")
    run_report(spark, "reported", str(tmp_path))

    points_df, best_posts_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("points", "best_posts")
    )
    assert values(points_df) == [("ants", 0, 11, 1), ("cats", 1, 22, 1)]
    assert values(best_posts_df, "place", "title") == [(1, "owl Owl bat"), (2, "ant")]


def test_word_frequency(run):
    stored = posts(
        *rows_with_titles("don't spark3 data-lake naïve", "DATA data_x data, an", None)
    )
    actual = run("word_frequency", stored_posts=stored)
    assert actual == [("data", 3, 2), ("don", 1, 1), ("lake", 1, 1)]


def test_top_words_overall_and_by_community(run):
    words = [letter * 3 for letter in "abcdefghijklmnopqr"]
    stored = posts(
        *rows_with_titles(" ".join(words), "zzz zzz"),
        *rows_with_titles("rrr rrr", community="dogs"),
    )

    assert run("top_words", stored_posts=stored) == [
        (1, "rrr", 3),
        (2, "zzz", 2),
        *((3 + n, word, 1) for n, word in enumerate(words[:13])),
    ]
    assert run("top_words_by_community", stored_posts=stored) == [
        ("cats", 1, "zzz", 2, 0.1),
        *(("cats", 2 + n, word, 1, 0.05) for n, word in enumerate(words[:14])),
        ("dogs", 1, "rrr", 2, 1.0),
    ]


def test_distinctive_words(run):
    stored = posts(
        *rows_with_titles("purr " * 5, "the " * 6, "nap " * 4),
        *rows_with_titles("the " * 5, community="z"),
    )
    assert run("distinctive_words", stored_posts=stored) == [
        ("cats", 1, "purr", 5, 5, approx(4 / 3)),
        ("cats", 2, "the", 6, 11, approx(8 / 11)),
        ("z", 1, "the", 5, 11, approx(20 / 11)),
    ]


def test_word_engagement_lift(run):
    baseline_rows = rows_with_titles(*4 * ["wow rare rare"], *5 * [None])
    for score, expected in ((11, (1, 3.0, approx(2))), (6, (0, 2.0, None))):
        stored = posts(*baseline_rows, *rows_with_titles("WOW wow", score=score))
        assert run("word_engagement_lift", stored_posts=stored) == [
            ("wow", 5, *expected)
        ]


def test_trending_words(run):
    stored = posts(
        *rows_at_day_offsets(2.999, 2.999, 2.999, title="flat"),
        *rows_at_day_offsets(0, title="grown"),
        *rows_at_day_offsets(3, 3, 9.999, title="flat grown new new"),
        *rows_at_day_offsets(3, 3, title="few"),
    )
    assert run("trending_words", stored_posts=stored) == [
        (dt.date(2024, 2, 26), 1, "flat", 3, 0, 4.0),
        (day(4), 1, "new", 3, 0, 4.0),
        (day(4), 2, "grown", 3, 1, 2.0),
    ]


def test_title_word_pairs(run):
    stored = posts(
        *rows_with_titles(
            *4 * ["owl ant owl bee"], "ANT owl", "owl", "cat", "cat", "42", None
        )
    )
    assert run("title_word_pairs", stored_posts=stored) == [
        ("ant", "owl", 5, 5, 6, approx(4 / 3))
    ]


def test_author_leaderboard(run):
    stored = posts(
        {"score": 3}, {"author": "[deleted]", "score": 9}, {"author": "Bob", "score": 1}
    )
    comments = [
        comment("c", post_id="p01", author="ann", score=50),
        comment("c", post_id="p01", author="ann", score=-2, fetched_at=at_hour(1)),
        comment("d", post_id="p00", score=None),
        comment("elsewhere", score=7),
        comment("stub", post_id="p00", is_stub=True),
    ]
    assert run("author_leaderboard", stored_posts=stored, source_comments=comments) == [
        ("cats", 1, "Bob", 1, 0, 1),
        ("cats", 2, "ann", 1, 1, 1),
        ("cats", 3, "bob", 0, 1, 0),
    ]


def test_author_retention(run):
    stored = posts(
        *rows_at_day_offsets(0, 10, 11),
        *rows_at_day_offsets(2.999, author="bob"),
        *rows_at_day_offsets(3, author="cy"),
        *rows_at_day_offsets(0, 3, author="[deleted]"),
        {"author": "cy", "created_utc": 0.0},
    )
    assert run("author_retention", stored_posts=stored) == [
        (dt.date(2024, 2, 26), 0, 2, 2, 1.0),
        (dt.date(2024, 2, 26), 2, 1, 2, 0.5),
        (day(4), 0, 1, 1, 1.0),
    ]


def test_community_overlap(run):
    communities_by_author = {
        "ann": "aab",
        "bob": "a",
        "Ann": "b",
        "cy": "b",
        "[deleted]": "abc",
    }
    stored = posts(
        *(
            {"author": author, "community": c}
            for author, communities in communities_by_author.items()
            for c in communities
        )
    )
    assert run("community_overlap", stored_posts=stored) == [("a", "b", 1, 2, 3, 0.25)]


def test_post_discussion_summary(run):
    comments = [
        *2
        * [
            comment(
                "c", post_id="p00", created_utc=START_SECONDS - 5, is_submitter=True
            )
        ],
        comment("d", post_id="p00", parent_id="c", created_utc=None),
        comment("e", post_id="p00", parent_id="c", author=""),
        comment("stub", post_id="p01", is_stub=True),
    ]
    stored = posts({"num_comments": 2}, {"num_comments": 0})
    assert run(
        "post_discussion_summary", stored_posts=stored, source_comments=comments
    ) == [
        ("p00", 3, 1, 1, 1, -5.0, 1.5),
        ("p01", 0, 0, 0, 0, None, None),
    ]


def test_comment_backlog(run):
    observations = [
        sighting("p", num_comments=999),
        sighting("p", num_comments=102, fetched_at=at_hour(1)),
        sighting("q", num_comments=100),
        sighting("complete", num_comments=1),
    ]
    comments = [
        comment("c"),
        comment("c", fetched_at=at_hour(2)),
        comment("d", post_id="complete"),
    ]
    assert run(
        "comment_backlog", source_posts=observations, source_comments=comments
    ) == [
        ("p", "cats", 102, 1, 2, at_hour(2)),
        ("q", "cats", 100, 0, 1, None),
    ]


def test_post_score_at_comment(run):
    observations = [
        *2 * [sighting("p", score=5)],
        sighting("p", score=None, fetched_at=at_hour(1)),
    ]
    created_offsets = {
        "before": -1e-6,
        "exactly": 0,
        "later": 3600,
        "nearly": 3599.999999,
    }
    comments = [
        comment(comment_id, created_utc=START_SECONDS + offset)
        for comment_id, offset in created_offsets.items()
    ]
    comments.append(comment("undated", created_utc=None))
    assert run(
        "post_score_at_comment", source_posts=observations, source_comments=comments
    ) == [
        ("before", "p", None, None, None),
        ("exactly", "p", at_hour(0), 5, 0),
        ("later", "p", at_hour(1), None, 0),
        ("nearly", "p", at_hour(0), 5, 0),
        ("undated", "p", None, None, None),
    ]


def hourly_observations(*states):
    return [
        sighting("a", fetched_at=at_hour(hour), **state)
        for hour, state in enumerate(states)
    ]


def test_posts_as_of(run):
    observations = hourly_observations(
        {"score": 2}, {"score": 9, "ds": day(2)}, {"score": -1}
    )
    observations.append(sighting("too_new", ds=day(8)))
    assert run("posts_as_of", source_posts=observations) == [
        ("a", "cats", 2, 0, at_hour(0), day(1), 9, 7)
    ]


def test_post_version_history(run):
    observations = 2 * hourly_observations(
        *rows_with_engagement((1, None), (-5, 0), (1, None), (2, None), (1, None))
    )
    assert run("post_version_history", source_posts=observations) == [
        ("a", 1, 1, None, False, at_hour(0), at_hour(3), 2),
        ("a", 2, 2, None, False, at_hour(3), at_hour(4), 1),
        ("a", 3, 1, None, False, at_hour(4), None, 1),
    ]


def test_score_velocity(run):
    observations = 2 * hourly_observations(
        *rows_with_engagement((4, 1), (None, 2), (-2, 6), (1, None))
    )
    assert run("score_velocity", source_posts=observations) == [
        ("a", at_hour(2), 2.0, -6, 5, -3.0),
        ("a", at_hour(3), 1.0, 3, None, 3.0),
    ]


def test_post_edits(run):
    observations = hourly_observations(
        {}, {"selftext": None}, {"selftext": "x"}, {"selftext": "y", "author": ""}
    )
    assert run("post_edits", source_posts=observations) == [
        ("a", "author", "removed", at_hour(2), at_hour(3)),
        ("a", "selftext", "added", at_hour(1), at_hour(2)),
        ("a", "selftext", "edited", at_hour(2), at_hour(3)),
    ]


# Post a is listed on days 1, 2 and 4; on day 3 it ties for the last rank and loses the ID tiebreak.
DISPLACED_POST_OBSERVATIONS = [
    sighting("a", score=3),
    sighting("a", score=None, ds=day(2), fetched_at=at_hour(24), hot_key=None),
    sighting("b", score=1, ds=day(2), fetched_at=at_hour(24)),
    *(sighting(f"{n:02}", ds=day(3), fetched_at=at_hour(48)) for n in range(50)),
    sighting("a", score=99, ds=day(3), fetched_at=at_hour(48)),
    sighting("z", score=99, ds=day(3), fetched_at=at_hour(48)),
    sighting("a", score=None, ds=day(4), fetched_at=at_hour(72)),
]


def test_hot_listing_streaks(run):
    assert [
        row[1:]
        for row in run("hot_listing_streaks", source_posts=DISPLACED_POST_OBSERVATIONS)[
            50:
        ]
    ] == [
        ("a", day(1), day(2), 2, 1, 3),
        ("a", day(4), day(4), 1, 1, None),
        ("b", day(2), day(2), 1, 1, 1),
    ]


def test_listing_coverage(run):
    assert run("listing_coverage", source_posts=DISPLACED_POST_OBSERVATIONS) == [
        ("cats", 53, 52, 2, 1, 52 / 53)
    ]


def test_listing_top(run):
    observations = [
        sighting("at_end", created_utc=START_SECONDS + DAY, score=-1),
        sighting("day_old", score=99, fetched_at=at_hour(-1)),
        sighting("day_old", score=None),
        sighting("undated", created_utc=None, score=-1),
    ]
    listings = {}
    for _, period, _, post_id, *_ in run("listing_top", source_posts=observations):
        listings.setdefault(period, []).append(post_id)
    assert listings == {
        **dict.fromkeys(["hour", "day"], ["at_end"]),
        **dict.fromkeys(["week", "month", "year"], ["at_end", "day_old"]),
        "all": ["at_end", "undated", "day_old"],
    }


def test_delivery_lag(run):
    batch_days = {"rerun": 1, "prompt": 2, "also_prompt": 2, "late": 5}
    observations = [
        sighting(post_id, fetched_at=at_hour(47.9), ds=day(n))
        for post_id, n in batch_days.items()
    ]
    assert run("delivery_lag", source_posts=observations) == [
        (day(2), -1, 1, 0.25),
        (day(2), 0, 2, 0.75),
        (day(2), 3, 1, 1.0),
    ]


def test_batch_quality_profile(run):
    title_scores = [("", -3), ("😀a", 7), ("😀A", 7), (None, None)]
    observations = hourly_observations(
        *(
            {"title": title, "score": score, "url": None}
            for title, score in title_scores
        )
    )
    profile = {
        column: stats
        for _, column, *stats in run("batch_quality_profile", source_posts=observations)
    }

    assert len(profile) == 8
    assert profile["title"] == [4, 1, 3, 0, 2]
    assert profile["score"] == [4, 1, 2, -3, 7]
    assert profile["url"] == [4, 4, 0, None, None]


def test_curation_counts(run):
    records = [
        raw_post("a", score=0, created_utc=0),
        raw_post("a"),
        raw_post(None),
        raw_post(None),
    ]
    records += [
        raw_post("b", score=-1, created_utc=None),
        {},
        raw_post("c", created_utc=None),
    ]
    lines = [*map(line, [*records, "[made-up damage", ""]), line(" \t", ds=day(2))]
    assert run("curation_counts", raw_lines=lines) == [
        (day(1), 8, 1, 2, 1, 2, 2, 6, "ok"),
        (day(2), 0, 0, 0, 0, 0, 0, 0, "empty"),
    ]


def test_landing_manifest(run):
    lines = [
        line(text, community="007") for text in ("{}", "{}", "made-up damage", " ")
    ]
    assert run("landing_manifest", raw_lines=[*lines, line("")]) == [
        ("007", day(1), "raw/007/year=2024/month=03/day=01", 3)
    ]


def test_landing_gaps(run):
    lines = [line(""), line("{}", ds=day(2)), line("[]", ds=day(3))]
    lines.append(line("{}", ds=day(5), community="unasked"))
    requests = [request(1), request(2), request(3, "Cats")]
    assert run("landing_gaps", raw_lines=lines, listing_requests=requests) == [
        ("Cats", day(1), day(5), 5),
        ("cats", day(1), day(1), 1),
        ("cats", day(3), day(5), 3),
    ]


EARLIER = {"extracted_at": "2024-02-29T23:59:59"}
LATER = {"extracted_at": "2024-03-01T00:00:00.5"}
