"""Tests that check the error bounds of sketches and samples against exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import pytest

from postlake.analytics import sketches
from postlake.analytics.engagement import scatter_sample
from postlake.runtime.session import settings
from postlake.schemas import SOURCE_POST, STORED_POST
from tests.rows import day, make_df, post, sighting, values


def test_distinct_authors_counts_each_author_once_per_group(spark):
    rng = random.Random(9)
    names = [f"user{number}" for number in range(30_000)] + [" ", "User1"]
    authored_rows = [
        (rng.choice(["cats", "Cats"]), day(rng.randint(1, 2)), rng.choice(names))
        for _ in range(40_000)
    ]
    missing_author_rows = [("dogs", day(1), name) for name in (None, "", "[deleted]")]
    authors_by_group = defaultdict(list)
    for community, ds, author in authored_rows:
        for group in product([community, "*"], [ds.isoformat(), "*"]):
            authors_by_group[group].append(author)

    df = make_df(
        spark,
        "community string, ds date, author string",
        authored_rows + missing_author_rows,
    )
    actual = values(sketches.distinct_authors(df))

    assert actual == [
        (*group, len(authors), pytest.approx(len(set(authors)), rel=0.03))
        for group, authors in sorted(authors_by_group.items())
    ]


def test_percentiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(10)
    engagement = [
        (int(rng.paretovariate(0.9)), rng.randint(-1, 50)) for _ in range(20_000)
    ]
    metric_values = {
        ("cats", "score"): sorted(score for score, _ in engagement),
        ("cats", "num_comments"): sorted(
            num_comments for _, num_comments in engagement
        ),
        ("cats", "engagement_ratio"): sorted(
            score / (n + 1) for score, n in engagement if n != -1
        ),
        ("dogs", "score"): [7],
    }
    rows = [("cats", *pair) for pair in engagement] + [("dogs", 7, None)]

    posts = make_df(spark, "community string, score int, num_comments int", rows)
    actual = values(sketches.engagement_quantiles(posts))

    assert len(actual) == 5 * len(metric_values)
    for community, metric, percentile, count, estimate in actual:
        sorted_values = metric_values[community, metric]
        rank_tolerance = 0.002 * count + 1
        assert count == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate) + 1 - rank_tolerance
            <= count * percentile / 100
        )
        assert (
            bisect_right(sorted_values, estimate) + rank_tolerance
            >= count * percentile / 100
        )


def test_frequent_words_handles_vocabulary_exceeding_sketch_capacity(spark):
    rng = random.Random(11)
    vocabulary = ["".join(letters) for letters in product(ascii_lowercase, repeat=4)]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    tokens = rng.choices(vocabulary, weights, k=300_000)
    titles = [
        " ".join(tokens[start : start + 30]) for start in range(0, len(tokens), 30)
    ]
    exact_counts = Counter(tokens)

    posts = make_df(
        spark, SOURCE_POST, [sighting("a", title=title) for title in [*titles, None]]
    )
    actual = values(sketches.frequent_words(posts))

    assert len(exact_counts) > 50_000
    assert {word for word, count in exact_counts.items() if count >= 300} <= {
        row[0] for row in actual
    }
    for word, estimate, total in actual:
        assert total == len(tokens)
        assert exact_counts[word] >= 240 and abs(estimate - exact_counts[word]) <= 60


def test_frequent_words_handles_empty_partitions(spark):
    posts = make_df(spark, SOURCE_POST, [sighting("a", title="one two two")])

    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert values(sketches.frequent_words(posts)) == [("one", 1, 3), ("two", 2, 3)]
        assert sketches.frequent_words(posts.filter("score < 0")).isEmpty()


def test_scatter_sample_is_uniform_and_independent_of_data_layout(spark):
    rows = [post(f"p{number:04}", score=number) for number in range(2000)]
    rows += [
        post("small", community="dogs"),
        post("unfit", community="dogs", num_comments=None),
    ]

    sample = values(scatter_sample(make_df(spark, STORED_POST, rows)))

    assert sample == values(
        scatter_sample(make_df(spark, STORED_POST, rows[::-1]).repartition(3))
    )
    assert Counter((row[1], row[4]) for row in sample) == {
        ("cats", 20.0): 100,
        ("dogs", 1.0): 1,
    }
    assert (
        max(abs(rank / 100 - row[2] / 2000) for rank, row in enumerate(sample[:100]))
        < 0.2
    )
