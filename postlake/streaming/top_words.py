"""The most frequent words in new post titles, over a one-day sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.analytics.vocabulary import top_words_by_key
from postlake.functions.text import words
from postlake.functions.times import DAY_SECONDS, HOUR_SECONDS
from postlake.operators.merge import select_upserts
from postlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from postlake.sources.keyed_table import KeyedTable
from postlake.streaming.delivery import StreamingJob, upsert_counts

WINDOW_SECONDS = DAY_SECONDS
SLIDE_SECONDS = 6 * HOUR_SECONDS

_POST_SCHEMA = struct(id=STRING, fetched_at=TIMESTAMP, created_utc=DOUBLE, title=STRING)
_COUNT_SCHEMA = struct(window_start=TIMESTAMP, word=STRING, occurrences=LONG)


def _window_counts(posts: DataFrame) -> DataFrame:
    """Sum ``sign`` per word and window, pre-aggregating by slide before exploding into windows."""
    slide_start = (
        F.floor(F.floor("created_utc") / SLIDE_SECONDS) * SLIDE_SECONDS
    ).alias("slide")
    offsets = F.lit(list(range(0, WINDOW_SECONDS, SLIDE_SECONDS)))
    window_start = F.timestamp_seconds(F.col("slide") - F.col("offset"))
    return (
        posts.select(
            slide_start, "sign", F.explode(words(F.col("title"))).alias("word")
        )
        .groupBy("slide", "word")
        .agg(F.sum("sign").alias("sign"))
        .withColumn("offset", F.explode(offsets))
        .groupBy(window_start.alias("window_start"), "word")
        .agg(F.sum("sign").alias("occurrences"))
        .filter(F.col("occurrences") != 0)
    )


class TopWords(StreamingJob):
    """Counts title words per creation-time window, using each post's earliest sighting.

    When an earlier sighting arrives late, the superseded sighting's word counts are retracted.
    """

    post_columns = tuple(_POST_SCHEMA.names)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.posts = KeyedTable(spark, f"{self.root}/posts", _POST_SCHEMA, ["id"])
        self.counts = KeyedTable(
            spark, f"{self.root}/counts", _COUNT_SCHEMA, ["window_start", "word"]
        )

    def prepare(self, sightings: DataFrame) -> DataFrame:
        return sightings.dropna(subset=["title", "created_utc"]).select(
            _POST_SCHEMA.names
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserts = select_upserts(
            self.posts.candidates(batch_df), batch_df, ["id"], ["fetched_at"], F.asc
        )
        # Commit the posts after the counts so that a replayed batch can still detect what changed.
        with self.posts.upserting(upserts) as staged:
            retractions = self.posts.matching(staged.rows, staged.count).withColumn(
                "sign", F.lit(-1)
            )
            changes = staged.rows.withColumn("sign", F.lit(1)).unionByName(retractions)
            upsert_counts(self.counts, _window_counts(changes), batch_id)

    def result(self) -> DataFrame:
        ranked = top_words_by_key(
            self.counts.read().filter(F.col("occurrences") > 0), "window_start"
        )
        return ranked.select("window_start", "place", "word", "occurrences")
