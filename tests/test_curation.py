"""Tests for post filtering, deduplication, enrichment and warehouse schema conformance."""

from pyspark.sql import functions as F

from postlake.analytics.audits import find_limit_violations
from postlake.operators.conform import rejection_reason, split_by_limits
from postlake.operators.curation import curate
from postlake.schemas import (
    CURATED_POST,
    DATE,
    RAW_POST,
    STAGED_POST,
    WAREHOUSE_POST,
    struct,
)
from tests.rows import RUN_DATE, at_hour, day, make_df, post, values

_LATER_EXTRACTED_AT = "2024-03-01T09:00:00"


def curated(spark, posts):
    return curate(make_df(spark, struct(RAW_POST, ds=DATE), posts), RUN_DATE)


def test_score_and_timestamp_filters_accept_zero_and_reject_null(spark):
    posts = [
        post("zeros", score=0, created_utc=0.0),
        post("negative", score=-1),
        post("unscored", score=None),
        post("undated", created_utc=None),
    ]
    assert values(curated(spark, posts), "id") == ["zeros"]


def test_deduplication_keeps_latest_valid_version_per_batch(spark):
    posts = [
        post("a", score=5),
        post("a", score=-1, extracted_at=_LATER_EXTRACTED_AT),
        post("a", score=6, ds=day(2)),
        post("b", score=9),
        post("b", score=2, extracted_at=_LATER_EXTRACTED_AT, community="dogs"),
        post("c", score=3),
        post("c", score=4),
        post("c", score=99, extracted_at=None),
        post(None, score=7),
        post(None, score=8),
    ]
    actual = values(curated(spark, posts), "id", "score")
    assert actual == [("a", 5), ("a", 6), ("b", 2), ("c", 4), (None, 8)]


def test_tiebreak_is_independent_of_row_order(spark):
    posts = [post("a", title="one"), post("a", title="two")]
    assert values(curated(spark, posts), "title") == values(
        curated(spark, posts[::-1]), "title"
    )


def test_curation_adds_five_derived_columns(spark):
    posts = curated(
        spark, [post("a", title="Hi, Café!", score=33, num_comments=2)]
    ).drop("ds")

    assert posts.schema.simpleString() == CURATED_POST.simpleString()
    assert values(posts.drop(*RAW_POST.names)) == [
        (at_hour(0), "hi caf", 11.0, True, RUN_DATE)
    ]


def test_limits_are_checked_in_characters_and_in_bytes(spark):
    posts = [
        post("a" * 10, score=2**31 - 1, num_comments=-(2**31), title=None),
        post("b", selftext="é" * 2000),
        post("c" * 11, score=2**31, url="u" * 500 + " "),
    ]
    report = find_limit_violations(make_df(spark, STAGED_POST, posts))

    assert values(report, "id", "char_violations", "byte_violations", "fits") == [
        ("a" * 10, "", "", True),
        ("b", "", "selftext", True),
        ("c" * 11, "id,score,url", "id,score,url", False),
    ]


def test_rows_exceeding_limits_are_rejected_unmodified(spark):
    posts = make_df(spark, STAGED_POST, [post("a"), post("b", score=2**40), post(None)])
    valid_df, rejected_df = split_by_limits(posts.select(*reversed(posts.columns)))

    assert valid_df.schema.simpleString() == WAREHOUSE_POST.simpleString()
    assert values(valid_df, "id") == ["a", None]
    assert values(rejected_df, "id", "score", "violations") == [("b", 2**40, "score")]
    assert dict(
        values(posts.select(F.col("id"), rejection_reason().alias("reason")))
    ) == {
        "a": None,
        "b": "beyond_limits:score",
        None: "null_id",
    }
