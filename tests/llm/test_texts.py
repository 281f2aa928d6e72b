"""Tests for array helpers, word tokenization, and bounded sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.llm.arrays import (
    RollingHash,
    expand_ranges,
    iter_chunk_slices,
    segment_sum,
)
from postlake.llm.sampling import training_sample
from postlake.llm.texts import VISIBLE, TextBatch, map_texts
from tests.llm.corpora import generate_text


@given(st.lists(st.none() | st.text("aAb éÉж\n\t 😀.", max_size=12), min_size=1))
@settings(deadline=None, database=None)
def test_tokenization_matches_str_split(strings):
    words = TextBatch(strings).words(VISIBLE)
    expected = [(string or "").lower().split() for string in strings]
    all_tokens = [token for tokens in expected for token in tokens]

    assert np.diff(words.bounds).tolist() == [len(tokens) for tokens in expected]
    assert (
        len(set(zip(all_tokens, words.hashes)))
        == len(set(all_tokens))
        == len(set(words.hashes))
    )


def test_each_chinese_or_japanese_character_starts_a_token():
    text = "東京の ok山。「カ 한국어"
    words = TextBatch([text]).words(VISIBLE)
    tokens = [text[start:end] for start, end in zip(words.starts, words.ends)]
    assert tokens == ["東", "京", "の", "ok", "山。「", "カ", "한국어"]


def test_rolling_hash_is_position_independent():
    values = np.tile(np.arange(7, dtype=np.uint32), 200_000)
    starts = np.array([0, 7, 1_399_993, 1])
    hashes = RollingHash(values).between(starts, starts + 5)

    assert hashes[0] == hashes[1] == hashes[2] != hashes[3]
    assert hashes[0] == RollingHash(values[:5]).between(np.array([0]), np.array([5]))[0]


def test_range_expansion_chunking_and_segment_sums():
    range_indices, positions = expand_ranges(np.array([5, 9, 2]), np.array([2, 0, 3]))

    assert (range_indices.tolist(), positions.tolist()) == (
        [0, 0, 2, 2, 2],
        [5, 6, 2, 3, 4],
    )
    assert list(iter_chunk_slices(np.array([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
    sums = segment_sum(np.array([1.0, 2.0, 4.0]), np.array([0, 0, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 4, 0]


def test_invalid_utf8_does_not_fail_task(spark):
    # Deliberately malformed: 0xFF is not valid UTF-8.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF2062")).cast("string").alias("text")
    )
    word_count = map_texts(
        spark, lambda texts: pa.array(np.diff(texts.words(VISIBLE).bounds)), "long"
    )
    assert malformed_df.select(word_count).first()[0] == 2


def test_training_sample_is_bounded_stratified_and_deterministic(spark):
    rows = [("big", generate_text(n, 10)) for n in range(2_000)] + [
        ("big", "copied")
    ] * 1_000
    rows += [("small", generate_text(-n, 10)) for n in range(1, 6)] + [
        (None, "x"),
        ("small", None),
    ]
    examples = spark.createDataFrame(rows, "label string, text string")

    sample = sorted(training_sample(examples, 200, 10**6).collect())
    assert 80 <= sum(row.label == "big" for row in sample) <= 100
    assert sum(row.label == "small" for row in sample) == 5
    assert sample == sorted(
        training_sample(examples.repartition(5), 200, 10**6).collect()
    )
    size_limited_sample = training_sample(examples, 200, 4_000).collect()
    assert 0 < sum(len(row.text) for row in size_limited_sample) <= 4_000
