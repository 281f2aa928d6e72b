"""Test skew-aware operators against brute force. A third of the rows share one hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postlake.operators import joins, pairs
from postlake.operators.quantiles import value_ranks
from postlake.operators.ranking import top_n
from postlake.operators.timelines import apply_over_timelines
from postlake.runtime.session import settings
from tests.rows import row_multiset, make_df, get_physical_plan, values


def generate_skewed_keys(count, seed=0):
    rng = random.Random(seed)
    return [
        "hot" if index % 3 == 0 else f"k{rng.randrange(count)}"
        for index in range(count)
    ]


@pytest.fixture
def no_automatic_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    df = make_df(
        spark,
        "n int, key string",
        enumerate(generate_skewed_keys(90) + 6 * [None, "absent"]),
    )
    lookup_df = make_df(
        spark, "key string, found int", [("hot", 0), *((f"k{n}", n) for n in range(40))]
    )

    joined_df = joins.lookup_join(df, lookup_df, ["key"], how, lookup_rows=41)

    assert row_multiset(joined_df) == row_multiset(df.join(lookup_df, "key", how))


def test_repeated_join_matches_standard_joins(spark, either_size):
    df = make_df(
        spark,
        "n int, key string",
        enumerate(generate_skewed_keys(90) + 6 * [None, "absent"]),
    )
    keys = ["hot", None, *(f"k{n}" for n in range(40))]

    with joins.repeated_join(
        df, ["key"], 102, joins.find_hot_keys(df, ["key"])
    ) as join:
        for value in range(2):
            lookup_df = make_df(
                spark, "key string, found int", [(key, value) for key in keys]
            )
            assert row_multiset(join(lookup_df)) == row_multiset(
                df.join(lookup_df, "key")
            )


def test_fan_out_join_matches_standard_join(spark, either_size):
    df = make_df(
        spark, "n int, key string", enumerate([*generate_skewed_keys(90), None])
    )
    other_df = make_df(
        spark, "key string, found int", [("hot", 1), ("hot", 2), ("k5", 3), (None, 4)]
    )

    assert row_multiset(joins.fan_out_join(df, other_df, ["key"], 4)) == row_multiset(
        df.join(other_df, "key")
    )


def test_lookup_is_broadcast_only_when_size_is_known_and_small(
    spark, no_automatic_broadcast
):
    df = spark.range(10)

    def uses_broadcast(lookup_rows):
        return "Broadcast" in get_physical_plan(
            joins.lookup_join(df, df, ["id"], lookup_rows=lookup_rows)
        )

    assert uses_broadcast(joins.BROADCAST_ROWS)
    assert not uses_broadcast(joins.BROADCAST_ROWS + 1)
    assert not uses_broadcast(None)


def test_shuffle_option_prevents_broadcast_of_small_lookup(spark):
    df = spark.range(10)

    joined_df = joins.lookup_join(df, df, ["id"], lookup_rows=10, shuffle=True)

    assert row_multiset(joined_df) == row_multiset(df)
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_hot_key_stays_distributed_across_partitions(spark, no_automatic_broadcast):
    df = spark.range(0, 300_000, 1, 6).select(F.expr("if(id % 3 = 0, 0, id) AS key"))
    lookup_df = spark.range(300_000).toDF("key")

    joined_df = joins.lookup_join(df, lookup_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )

    assert len(joins.find_hot_keys(df, ["key"])) == 1
    assert joined_df.filter("key = 0").select("task").distinct().count() == 6


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_below_and_above_window_group_limit_threshold(spark, limit):
    keys = generate_skewed_keys(4500)
    key_counts, expected = Counter(), []
    for index, key in enumerate(keys):
        key_counts[key] += 1
        if key_counts[key] <= limit:
            expected.append((index, key, key_counts[key]))

    ranked_df = top_n(
        make_df(spark, "n int, key string", enumerate(keys)),
        ["key"],
        [F.asc("n")],
        limit,
    )

    assert values(ranked_df) == expected


def test_lag_lead_and_running_totals_span_slice_boundaries(spark, either_size):
    rng = random.Random(3)
    rows = [
        (position - 150, key, rng.choice([None, None, None, 1, 7, -4]))
        for position, key in enumerate(generate_skewed_keys(300))
    ]
    expected = []
    for position, key, value in rows:
        non_null = [
            (pos, val)
            for pos, row_key, val in rows
            if row_key == key and val is not None
        ]
        before = [val for pos, val in non_null if pos < position]
        after = [val for pos, val in non_null if pos > position]
        expected.append(
            (position, key, value, [None, *before][-1], [*after, None][0], sum(before))
        )

    def add_window_columns(df, timeline):
        value = F.col("value")
        df = timeline.following(timeline.previous(df, value, "before"), value, "after")
        return timeline.total_before(df, value, "total")

    duplicated_df = make_df(spark, "position long, key string, value int", 2 * rows)
    assert (
        values(
            apply_over_timelines(
                duplicated_df, ["key"], F.col("position"), add_window_columns
            )
        )
        == expected
    )


def test_hot_key_timeline_is_split_evenly_despite_tied_positions(spark):
    skewed_df = spark.range(80_000).selectExpr(
        "id", "'hot' AS key", "if(id < 10, id, 10) AS position"
    )
    slice_sizes = []

    def record_slice_sizes(df, timeline):
        if timeline.sliced:
            slice_sizes.extend(values(df.groupBy("_slice").count(), "count"))
        return df

    apply_over_timelines(skewed_df, ["key"], F.col("position"), record_slice_sizes)

    assert sum(slice_sizes) == 80_000 and max(slice_sizes) < 20_000


def test_value_ranks_are_exact_over_full_integer_range(spark):
    rng = random.Random(4)
    choices = [-(2**31), -65537, -1, 0, 0, 0, 1, 65535, 65536, 2**31 - 1]
    rows = [(key, rng.choice(choices)) for key in generate_skewed_keys(200)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)

    assert values(
        value_ranks(make_df(spark, "key string, v int", rows), ["key"], "v")
    ) == sorted(
        (
            key,
            value,
            group.count(value),
            sum(other < value for other in group),
            len(group),
        )
        for key, group in values_by_key.items()
        for value in set(group)
    )


def test_co_occurrences_are_exact_across_tiles(spark, either_size, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ITEMS", 3)
    rng = random.Random(5)
    itemsets = [rng.choices("abcdefghijklmn", k=rng.randrange(12)) for _ in range(40)]
    itemsets += 20 * [["a", "z"]]
    item_counts = Counter(item for items in itemsets for item in set(items))
    pair_counts = Counter(
        pair for items in itemsets for pair in combinations(sorted(set(items)), 2)
    )
    df = make_df(
        spark, "items array<string>", [(items,) for items in [*itemsets, None]]
    )

    assert values(pairs.count_co_occurrences(df, F.col("items"), min_sets=4)) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 4
    )
