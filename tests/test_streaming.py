"""Tests for streaming jobs with late-arriving data, duplicate records and restarts."""

import json
from contextlib import contextmanager
from itertools import chain

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postlake.jobs.crawl import RawCatalog
from postlake.jobs.transform import run_transform
from postlake.schemas import RAW_LINE, SOURCE_COMMENT, SOURCE_POST, STORED_POST
from postlake.sources import feed
from postlake.sources.export import Export
from postlake.sources.keyed_table import KeyedTable
from postlake.streaming import activity
from postlake.streaming.activity import HourlyActivity
from postlake.streaming.alerts import EngagementAlerts
from postlake.streaming.early_comments import EarlyComments
from postlake.streaming.landing import RawLanding
from postlake.streaming.top_words import TopWords
from postlake.streaming.validation import LineValidation
from tests.rows import (
    START_SECONDS,
    make_arrow_table,
    at_hour,
    row_multiset,
    comment,
    day,
    line,
    post,
    raw_post,
    sighting,
    values,
)


class ParquetStreamSource:
    """A streaming file source that adds one Parquet file per ``deliver`` call."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.schema, rows), self.folder / f"{file_index}.parquet"
        )
        return self.stream


@pytest.fixture
def posts(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "source_posts.parquet", SOURCE_POST)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@contextmanager
def stopped_after(owner, method):
    """Inject a failure after ``method`` completes and assert that the streaming query fails."""
    original_method = getattr(owner, method)

    def call_then_fail(*args):
        original_method(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


def replay_uncommitted_batch(job, *streams):
    """Fail between a micro-batch's writes and its checkpoint commit, then restart the job."""
    with stopped_after(job, "apply"):
        job.catch_up(*streams)
    return job.catch_up(*streams)


def test_raw_landing_writes_each_sighting_exactly_once(spark, posts, root):
    job = RawLanding(spark, root)
    job.catch_up(posts.deliver(sighting("a"), sighting("a")))

    stream = posts.deliver(
        sighting("a"), sighting("a", fetched_at=at_hour(1)), sighting("b", ds=day(2))
    )

    assert values(
        replay_uncommitted_batch(job, stream), "id", "extracted_at", "ds"
    ) == [
        ("a", "2024-03-01T00:00:00", day(1)),
        ("a", "2024-03-01T01:00:00", day(1)),
        ("b", "2024-03-01T00:00:00", day(2)),
    ]
    catalog = RawCatalog(spark, root, "streamed")
    catalog.crawl(job.zone)
    assert values(catalog.register(), "id") == ["a", "a", "b"]
    batches = run_transform(spark, [job.zone.root], f"{root}/curated", day(20))
    assert [(batch.raw_count, batch.curated_count) for batch in batches] == [
        (2, 1),
        (1, 1),
    ]


def test_validation_counts_match_outputs(spark, tmp_path, root):
    job = LineValidation(spark, root)
    lines = ParquetStreamSource(spark, tmp_path / "lines", RAW_LINE)
    job.catch_up(
        lines.deliver(line(raw_post("a")), line("{made-up damage"), line("", ds=day(2)))
    )

    counts_df = replay_uncommitted_batch(
        job, lines.deliver(line("{made-up damage"), line("[]"), line(" "))
    )

    assert values(counts_df) == [
        (day(1), "cats", 1, 3, 1, 0.75),
        (day(2), "cats", 0, 0, 1, None),
    ]
    assert values(spark.read.parquet(f"{root}/records"), "id") == ["a"]
    dead_letters_df = spark.read.parquet(f"{root}/dead_letters")
    assert row_multiset(dead_letters_df, "reason") == {"not_json": 2, "not_object": 1}


def test_late_sighting_updates_hourly_aggregate(spark, posts, root):
    job = HourlyActivity(spark, root)
    initial_df = job.catch_up(
        posts.deliver(sighting("a"), sighting("b", fetched_at=at_hour(99), score=None))
    )
    assert values(initial_df, "sighting_count") == [1, 1]

    stream = posts.deliver(
        sighting("a"),
        sighting("a", fetched_at=at_hour(0.5), score=11),
        sighting("a", fetched_at=at_hour(1)),
    )

    assert values(replay_uncommitted_batch(job, stream)) == [
        ("cats", at_hour(0), 2, 1, 1, 11),
        ("cats", at_hour(1), 1, 1, 0, 1),
        ("cats", at_hour(99), 1, 1, 0, None),
    ]


def test_out_of_order_high_engagement_sighting_updates_alert(spark, posts, root):
    job = EngagementAlerts(spark, root)
    high_engagement = sighting("a", score=50, fetched_at=at_hour(5))
    low_engagement = sighting("b", fetched_at=at_hour(9))
    assert values(
        job.catch_up(posts.deliver(high_engagement, low_engagement)), "id"
    ) == ["a"]

    stream = posts.deliver(
        sighting("a", score=20, fetched_at=at_hour(2), community="dogs"),
        sighting("a", score=-1, fetched_at=at_hour(7)),
        sighting("b", score=30, fetched_at=at_hour(3)),
    )

    assert values(replay_uncommitted_batch(job, stream)) == [
        ("a", "dogs", at_hour(2), 20.0, at_hour(5), True),
        ("b", "cats", at_hour(3), 30.0, at_hour(9), False),
    ]


def test_retracts_word_counts_for_superseded_title(spark, posts, root):
    job = TopWords(spark, root)
    job.catch_up(
        posts.deliver(sighting("a", title="edited news", fetched_at=at_hour(2)))
    )
    stream = posts.deliver(
        sighting("a", title="old news news"), sighting("b", title=None)
    )

    with stopped_after(KeyedTable, "_publish"):
        job.catch_up(stream)

    assert values(replay_uncommitted_batch(job, stream)) == [
        (at_hour(window_start), *ranked_word)
        for window_start in (-18, -12, -6, 0)
        for ranked_word in ((1, "news", 2), (2, "old", 1))
    ]


def test_late_posts_add_and_retract_early_comment_matches(
    spark, posts, tmp_path, root, either_size
):
    job = EarlyComments(spark, root)
    comments = ParquetStreamSource(spark, tmp_path / "comments", SOURCE_COMMENT)
    posts.deliver(sighting("p", fetched_at=at_hour(2)))
    comments.deliver(
        comment("quick", created_utc=START_SECONDS + 60),
        comment("edge", created_utc=START_SECONDS + 3600),
        comment("waiting", post_id="q"),
        comment("stub", is_stub=True),
    )
    assert values(job.catch_up(posts.stream, comments.stream), "comment_id") == [
        "edge",
        "quick",
    ]

    posts.deliver(
        sighting("p", created_utc=START_SECONDS - 1, community="dogs"), sighting("q")
    )
    comments.deliver(comment("quick", created_utc=0.0, fetched_at=at_hour(3)))

    assert values(replay_uncommitted_batch(job, posts.stream, comments.stream)) == [
        ("quick", "p", "dogs", 61.0),
        ("waiting", "q", "cats", 0.0),
    ]


@pytest.mark.parametrize("file_count", [1, 6])
def test_replays_full_table_in_multiple_micro_batches(
    spark, posts, tmp_path, file_count
):
    sightings = [sighting(f"p{i}", fetched_at=at_hour(i)) for i in range(6)]
    for file_index in range(file_count):
        posts.deliver(*sightings[file_index::file_count])
    batches = []

    writer = (
        Export(spark, str(tmp_path))
        .post_feed(["id"])
        .writeStream.trigger(availableNow=True)
    )
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(values(batch_df)))
    writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()

    assert len(batches) == 3
    assert sorted(chain(*batches)) == [row["id"] for row in sightings]


def test_late_row_recomputes_only_affected_post(spark, posts, root, monkeypatch):
    initial_sightings = (
        sighting(f"p{i}", community=f"c{i % 5}", fetched_at=at_hour(0.5))
        for i in range(100)
    )
    HourlyActivity(spark, root).catch_up(posts.deliver(*initial_sightings))
    original_gains = activity._gains
    recomputed_ids = []

    def spy_on_gains(sightings_df, batch):
        recomputed_ids.extend(values(sightings_df, "id"))
        return original_gains(sightings_df, batch)

    monkeypatch.setattr(activity, "_gains", spy_on_gains)
    late_stream = posts.deliver(sighting("p0", community="c0", score=50))
    hourly_df = HourlyActivity(spark, root).catch_up(late_stream)

    assert recomputed_ids == ["p0", "p0"]
    assert values(hourly_df)[:2] == [
        ("c0", at_hour(0), 21, 20, 1, 50),
        ("c1", at_hour(0), 20, 20, 0, 1),
    ]


def test_new_post_reprocesses_only_its_pending_comments(spark, posts, root, tmp_path):
    comments = ParquetStreamSource(spark, tmp_path / "comments", SOURCE_COMMENT)
    job = EarlyComments(spark, root)
    comment_stream = comments.deliver(
        comment("c"), comment("d", post_id="q"), comment("e", post_id="r")
    )
    job.catch_up(posts.deliver(sighting("p")), comment_stream)
    assert values(job.waiting.read(), "comment_id") == ["d", "e"]

    matches_df = job.catch_up(
        posts.deliver(sighting("q"), sighting("p", fetched_at=at_hour(-1))),
        comment_stream,
    )

    assert values(matches_df, "comment_id") == ["c", "d"]
    assert values(job.waiting.read(), "comment_id") == ["e"]
    assert job.matches.parts()[-1].rows == 1


def test_micro_batch_size_is_limited_by_bytes(spark, posts, root, monkeypatch):
    for i in range(6):
        posts.deliver(sighting(f"p{i}"))
    monkeypatch.setattr(feed, "MAX_DELIVERY_BYTES", 100)
    stream = feed.read_file_stream(spark, str(posts.folder), "parquet", SOURCE_POST, 3)
    batch_sizes = []

    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(checkpointLocation=root).awaitTermination()

    assert batch_sizes == 6 * [1]
