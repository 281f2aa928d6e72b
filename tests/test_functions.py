"""Tests for column expressions against fixed cases and Python's text and date handling."""

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from postlake.functions import text, times
from postlake.functions.engagement import engagement_ratio, is_high_engagement
from postlake.functions.json_text import encode_json
from postlake.functions.sql_text import quote_literal, quote_identifier
from tests.rows import START, make_df, values


def apply(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def generate_random_titles():
    fragments = [*"abcXYZ09_ -'é\t\x0b İß中²😀𝐀𠀀", "data", "Lake", " spark "]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]


def test_default_author_replaces_only_null_or_empty(spark):
    cases = {None: "[deleted]", "": "[deleted]", " ": " ", "Ann": "Ann"}
    assert_maps(spark, text.default_author, cases)


def test_named_author_is_null_for_missing_or_deleted_authors(spark):
    cases = {
        None: None,
        "": None,
        "[deleted]": None,
        " ": " ",
        "[Deleted]": "[Deleted]",
    }
    assert_maps(spark, text.named_author, cases)


def test_truncation_counts_code_points(spark):
    cases = {
        None: "",
        "x" * 2000: "x" * 2000,
        "y" * 5000: "y" * 2000,
        "😀" * 2001: "😀" * 2000,
    }
    assert_maps(
        spark, lambda body: text.truncate_text(body, text.SELFTEXT_LENGTH), cases
    )


def test_clean_title_removes_special_characters_without_trimming(spark):
    cases = {
        "Olá, Café_2 C++": "ol caf_2 c",
        " a - b\x0b": " a  b\x0b",
        "": "",
        None: None,
    }
    assert_maps(spark, text.clean_title, cases)


def test_clean_title_matches_python(spark):
    titles = generate_random_titles()
    expected = [re.sub(r"[^a-z0-9_ \t-\r]", "", title.lower()) for title in titles]
    assert apply(spark, text.clean_title, titles) == expected


def test_tokenization_extracts_whole_ascii_words(spark):
    cases = {
        "don't spark3 data-lake naïve": ["don", "data", "lake"],
        "The THE the": ["the", "the", "the"],
        "𝐀abc abc𝐀 😀abc": ["abc"],
        None: [],
    }
    assert_maps(spark, text.words, cases)


def test_tokenization_matches_python(spark):
    titles = generate_random_titles()
    expected = [
        [
            token
            for token in re.findall(r"\w+", title.lower())
            if re.fullmatch("[a-z]{3,}", token)
        ]
        for title in titles
    ]
    assert apply(spark, text.words, titles) == expected


def test_link_host(spark):
    cases = {
        "HTTPS://WWW.News.example/a": "news.example",
        "http://a@b:c@www.www.site.example:80?x=@y": "www.site.example",
        "https://site.example#top": "site.example",
        "https://www./": "(none)",
        " https://site.example": "(none)",
        "/c/cats/1": "(none)",
        None: "(none)",
    }
    assert_maps(spark, text.link_host, cases)


def test_high_engagement_requires_valid_denominator_and_ratio_above_ten(spark):
    cases = [
        (0, 0, 0.0, False),
        (5, -1, None, False),
        (6, None, None, False),
        (10, 0, 10.0, False),
        (11, 0, 11.0, True),
        (2**63 - 1, 2**63 - 1, 1.0, False),
        (None, 3, None, False),
    ]
    posts = make_df(spark, "score long, num_comments long", cases)
    actual_df = posts.withColumns(
        {"ratio": engagement_ratio(), "high": is_high_engagement()}
    )
    assert values(actual_df) == cases


def test_stored_time_text_is_iso_and_sorts_chronologically(spark):
    timestamps = [
        START + dt.timedelta(microseconds=n)
        for n in (0, 1, 120, 500_000, 10**6, 10**13)
    ]
    formatted = apply(spark, times.stored_time_text, timestamps, "timestamp")

    assert formatted == [ts.replace(tzinfo=None).isoformat() for ts in timestamps]
    assert formatted == sorted(formatted)


def test_epoch_seconds_convert_in_utc(spark):
    seconds = [
        0.0,
        86399.999999,
        86400.0,
        1710000000.5,
        1709251199.000001,
        float(2**32),
    ]
    timestamps = [
        dt.datetime.fromtimestamp(value, dt.timezone.utc) for value in seconds
    ]

    assert apply(spark, times.epoch_to_timestamp, seconds, "double") == timestamps
    assert apply(spark, times.utc_day, seconds, "double") == [
        ts.date() for ts in timestamps
    ]
    assert apply(spark, times.utc_hour, seconds, "double") == [
        ts.hour for ts in timestamps
    ]


def test_weeks_start_on_monday_and_partition_paths_are_zero_padded(spark):
    monday = dt.date(2024, 3, 4)
    sunday = dt.date(2024, 3, 10)
    assert_maps(spark, times.week_start, {monday: monday, sunday: monday}, "date")
    assert_maps(spark, times.day_folder, {monday: "year=2024/month=03/day=04"}, "date")


def test_encode_json_preserves_nulls_and_escapes_newlines(spark):
    record = {"title": 'two\nlines, "quoted" 😀', "score": None}
    df = make_df(spark, "title string, score long", [record])
    (encoded,) = values(df.select(encode_json(df.columns).alias("json")))

    assert "\n" not in encoded
    assert json.loads(encoded) == record


def test_sql_quoting_round_trips_special_characters(spark):
    unescaped = "it's a \\ `name`"
    row = spark.sql(
        f"SELECT {quote_literal(unescaped)} AS {quote_identifier(unescaped)}"
    ).first()
    assert row.asDict() == {unescaped: unescaped}
