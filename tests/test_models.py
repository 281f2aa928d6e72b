"""Test that models beat their baselines on held-out posts, avoid leakage and handle edge cases."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlake.models import (
    community_suggestion,
    engagement,
    later_score,
    recommendation,
    topics,
    volume_forecast,
)
from postlake.plans.predictions import (
    POST_CUTOFF,
    SIGHTING_CUTOFF,
    forecast_post_volume,
)
from postlake.schemas import SOURCE_POST, STORED_POST
from tests.rows import START_SECONDS, at_hour, day, make_df, post, sighting, values

_DAY = 86400


@pytest.fixture
def posts(spark):
    return lambda *rows: make_df(spark, STORED_POST, rows)


def test_engagement_auc_is_well_above_chance(medium):
    result = engagement.backtest(medium.stored_posts, POST_CUTOFF)

    rows = values(result.predictions, "high_engagement", "probability")
    pos, neg = (
        [prob for label, prob in rows if label == target] for target in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in pos for b in neg) / len(pos) / len(neg)
    assert all(0 <= prob <= 1 for _, prob in rows)
    assert auc > 0.72
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_engagement_model_learns_synthetic_signal(posts):
    train_rows = [
        post("old", title=title, score=score, created_utc=0.0)
        for title, score in 30 * [("amazing cat", 99), ("dull cat", 1), (None, 1)]
    ]
    test_rows = [
        post("a", title="Amazing dog", score=50),
        post("b", title="dull dog", score=50, num_comments=-1),
        post(
            "c",
            title=None,
            url=None,
            author="newcomer",
            community="unseen",
            is_video=None,
        ),
    ]

    result = engagement.backtest(posts(*train_rows, *test_rows), POST_CUTOFF)

    probabilities = dict(values(result.predictions, "id", "probability"))
    assert (
        max(probabilities["b"], probabilities["c"]) < 0.2 and probabilities["a"] > 0.5
    )
    assert result.metrics == {"area_under_roc": 1.0}


def test_engagement_features_do_not_leak_future_data(posts):
    future_fields = {
        "score": 99,
        "num_comments": 7,
        "upvote_ratio": 0.1,
        "stickied": True,
    }
    df = posts(
        post("a", title=None, url=None),
        post("b", title=None, url=None, **future_fields),
    )

    first, second = engagement.with_features(df).select("features").collect()

    assert first == second


def test_models_return_defaults_without_training_data(posts):
    test_df = posts(post("a", title=None))

    assert values(engagement.backtest(test_df, POST_CUTOFF).predictions) == [
        ("a", False, 0.5)
    ]
    suggestions_df = community_suggestion.backtest(test_df, POST_CUTOFF).predictions
    assert values(suggestions_df) == [("a", "cats", None)]


def test_later_score_model_beats_no_change_baseline(medium):
    result = later_score.backtest(medium.source_posts, SIGHTING_CUTOFF)

    assert result.metrics["error"] < 0.4 * result.metrics["no_change_error"]
    assert all(
        0 <= score < 2**63 for score in values(result.predictions, "predicted_score")
    )


@pytest.mark.parametrize("examples", [29, 30, 60])
def test_score_growth_is_predicted_only_for_recent_posts(spark, examples):
    def make_snapshots(post_id, first_hour, age_hours, score, **overrides):
        fields = {
            "created_utc": at_hour(first_hour - age_hours).timestamp(),
            **overrides,
        }
        target_score = score * (10 if age_hours == 1 else 1)
        yield sighting(post_id, score=score, fetched_at=at_hour(first_hour), **fields)
        yield sighting(
            post_id, score=target_score, fetched_at=at_hour(first_hour + 30), **fields
        )

    train_pairs = (
        make_snapshots(f"p{n}", 0, (1, 90)[n % 2], 70 + n) for n in range(examples)
    )
    snapshots = [row for pair in train_pairs for row in pair]
    snapshots += [
        *make_snapshots("young", 300, 1, 100),
        *make_snapshots("old", 300, 90, 100),
    ]
    snapshots += make_snapshots(
        "odd", 300, 1, 100, num_comments=None, upvote_ratio=None
    )

    result = later_score.backtest(
        make_df(spark, SOURCE_POST, snapshots), SIGHTING_CUTOFF
    )

    predicted = dict(values(result.predictions, "id", "predicted_score"))
    assert predicted == pytest.approx({"young": 1000, "old": 100, "odd": 1000}, rel=0.1)


def test_later_score_uses_first_snapshot_at_least_24_hours_later(spark, either_size):
    snapshots = [
        *2 * [sighting("a", num_comments=None, upvote_ratio=None)],
        sighting("a", score=2, fetched_at=at_hour(23.9)),
        sighting("a", score=3, fetched_at=at_hour(24)),
        sighting("a", score=4, fetched_at=at_hour(48)),
        sighting("seen_once"),
    ]
    result = later_score.backtest(make_df(spark, SOURCE_POST, snapshots), day(1))
    assert values(result.predictions) == [("a", 1, 3, pytest.approx(1))]


def test_suggestion_accuracy_beats_majority_class_baseline(medium):
    result = community_suggestion.backtest(medium.stored_posts, POST_CUTOFF)

    class_counts = Counter(values(result.predictions, "community"))
    assert result.metrics["accuracy"] > max(
        0.4, 2 * max(class_counts.values()) / class_counts.total()
    )


def test_suggestions_depend_only_on_text(posts):
    train_df = posts(
        *2 * [post("a", title="purr")], post("b", title="bark", community="dogs")
    )
    test_df = posts(
        post("c", title=None, selftext="Bark!"),
        post("d", title="new", community="dogs"),
    )

    suggestions_df = community_suggestion.predict(train_df, test_df)

    assert values(suggestions_df, "id", "suggested_community") == [
        ("c", "dogs"),
        ("d", "cats"),
    ]


def test_suggestions_fall_back_to_largest_community_with_empty_vocabulary(posts):
    train_df = posts(
        *2 * [post("a", title="")], post("b", title=None, community="ants")
    )
    suggestions_df = community_suggestion.predict(train_df, posts(post("c")))
    assert values(suggestions_df, "suggested_community") == ["cats"]


def test_recommendation_hit_rate_exceeds_threshold(medium):
    assert (
        recommendation.backtest(medium.stored_posts, POST_CUTOFF).metrics["hit_rate"]
        > 0.5
    )


def test_recommends_unseen_related_communities_and_pads_with_fallbacks(spark):
    history = {
        "ann": "a",
        "bob": "ab",
        "cy": "c",
        "dee": "c",
        "eve": "d",
        "fay": "e",
        "gus": "cde",
    }
    rows = [(author, list(communities)) for author, communities in history.items()]

    result_df = recommendation.recommend(
        make_df(spark, "author string, communities array<string>", rows)
    )

    by_author = dict.fromkeys(history, "")
    for author, _, community in values(result_df):
        by_author[author] += community
    assert (by_author["ann"], by_author["cy"], by_author["gus"]) == ("bcd", "dea", "ab")


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week_baseline_and_reports_metrics(spark, sample):
    forecast_post_volume(spark, os.path.join(os.environ["TEST_DATA_DIR"], sample))

    metrics = dict(
        values(spark.table("forecast_post_volume_metrics"), "metric", "value")
    )
    assert metrics["error"] <= 0.9 * metrics["last_week_error"]


def test_old_posts_still_contribute_to_forecast(posts):
    recent_posts = [
        post("a", created_utc=START_SECONDS - days * _DAY) for days in range(1, 29)
    ]
    old_post = post("b", community="quiet", created_utc=START_SECONDS - 100 * _DAY)

    result = volume_forecast.backtest(posts(*recent_posts, old_post), day(1))

    totals = dict(
        result.predictions.groupBy("community").sum("forecast_posts").collect()
    )
    assert 0 < totals["quiet"] < 0.1 and 5 < totals["cats"] < 8


def test_forecast_learns_weekly_seasonality_without_leakage(posts):
    daily_counts = [2, 2, 2, 2, 2, 4, 0]
    history = [
        offset for offset in range(-28, 0) for _ in range(daily_counts[offset % 7])
    ]
    rows = [
        post("a", created_utc=START_SECONDS + offset * _DAY)
        for offset in [*history, *50 * [0]]
    ]

    result = volume_forecast.backtest(
        posts(*rows, post("b", community="founded_later")), day(1)
    )

    assert values(result.predictions) == [
        ("cats", day(1 + offset), 0 if offset else 50, pytest.approx(expected))
        for offset, expected in enumerate(daily_counts)
    ]


def test_topic_model_recovers_synthetic_topics(posts):
    rng = random.Random(12)
    topic_words = {
        "cats": ["purr", "paw", "fur", "nap"],
        "cars": ["gear", "fuel", "tyre", "road"],
    }
    posts_df = posts(
        *(
            post("a", community=name, title=" ".join(["the", *rng.sample(words, 3)]))
            for name, words in 60 * list(topic_words.items())
        ),
        *20 * [post("b", title=None)],
    )

    model = topics.fit(posts_df, topics=2)
    shares_df = topics.weekly_shares(posts_df, model).filter(F.col("topic").isNotNull())

    actual = values(shares_df, "community", "topic_words", "topic_share")
    assert [(name, set(words.split()[:4]), share) for name, words, share in actual] == [
        ("cars", set(topic_words["cars"]), 1.0),
        ("cats", set(topic_words["cats"]), 0.75),
    ]


def one_word_posts(spark, count):
    """Generate posts across 40 communities, each titled with a unique synthetic word."""
    word = F.translate(
        F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "abcdefghij"
    )
    community = (F.col("id") % 40).cast("string").alias("community")
    return spark.range(count).select(
        word.alias("title"), F.lit("").alias("selftext"), community
    )


def test_every_title_is_assigned_a_topic_with_large_vocabulary(spark):
    posts_df = one_word_posts(spark, 60_000)
    assert (
        topics.assign_topics(posts_df, topics.fit(posts_df))
        .filter("topic IS NULL")
        .isEmpty()
    )


def test_suggestions_use_full_training_vocabulary(spark):
    train_df = one_word_posts(spark, 300_000)
    suggestions_df = community_suggestion.predict(train_df, train_df)
    assert suggestions_df.filter("suggested_community = community").count() == 300_000
