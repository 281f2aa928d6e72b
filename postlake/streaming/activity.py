"""Streaming aggregation of hourly activity per community."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.engagement import is_high_engagement
from postlake.functions.times import hour_start, utc_day
from postlake.operators.joins import lookup_join
from postlake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct
from postlake.sources.keyed_table import KeyedTable
from postlake.streaming.delivery import MicroBatchLog, StreamingJob, upsert_counts

_SIGHTING_SCHEMA = struct(
    community=STRING,
    hour=LONG,
    id=STRING,
    fetched_at=TIMESTAMP,
    score=LONG,
    high=BOOLEAN,
)
_ACTIVITY_SCHEMA = struct(
    community=STRING,
    window_start=TIMESTAMP,
    sighting_count=LONG,
    post_count=LONG,
    high_count=LONG,
    max_score=LONG,
)
_POST_HOUR_KEYS = ["community", "hour", "id"]


def _gains(sightings: DataFrame, delivery: int) -> DataFrame:
    """Compute a micro-batch's hourly increments from all logged sightings of its posts."""
    is_prior_batch = F.col("delivery") < delivery
    deduplicated = sightings.groupBy(
        *_POST_HOUR_KEYS, "fetched_at", "score", "high"
    ).agg(F.bool_or(is_prior_batch).alias("known"))
    is_known, is_high = F.col("known"), F.col("high")
    posts = deduplicated.groupBy(_POST_HOUR_KEYS).agg(
        F.count_if(~is_known).alias("sightings"),
        (~F.bool_or(is_known)).alias("new"),
        (F.bool_or(is_high) & ~F.bool_or(is_known & is_high)).alias("newly_high"),
        F.max("score").alias("score"),
    )
    return posts.groupBy(
        "community", F.timestamp_seconds("hour").alias("window_start")
    ).agg(
        F.sum("sightings").alias("sighting_count"),
        F.count_if("new").alias("post_count"),
        F.count_if("newly_high").alias("high_count"),
        F.max("score").alias("max_score"),
    )


class HourlyActivity(StreamingJob):
    """Tracks sightings, distinct posts, high-engagement posts and max score by community and UTC hour.

    Exact distinct counts are not additive, so a narrow projection of each micro-batch is logged.
    The batch's posts are looked up in that log, within their hours, and only the deltas are added.
    """

    post_columns = ("id", "community", "score", "num_comments", "fetched_at")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.log = MicroBatchLog(spark, f"{self.root}/sightings", _SIGHTING_SCHEMA)
        self.hours = KeyedTable(
            spark, f"{self.root}/hours", _ACTIVITY_SCHEMA, _ACTIVITY_SCHEMA.names[:2]
        )

    def prepare(self, sightings: DataFrame) -> DataFrame:
        hour = F.unix_seconds(hour_start(F.col("fetched_at")))
        return sightings.withColumns(
            {"hour": hour, "day": utc_day(hour), "high": is_high_engagement()}
        ).select(*_SIGHTING_SCHEMA.names, "day")

    def apply(self, rows: DataFrame, delivery: int) -> None:
        periods = self.log.write(rows, delivery, "hour")
        logged = self.log.read(periods["day"]).filter(
            F.col("hour").isin(periods["hour"])
        )
        batch_keys = logged.filter(F.col("delivery") == delivery).select(
            _POST_HOUR_KEYS
        )
        history = lookup_join(
            logged,
            batch_keys,
            _POST_HOUR_KEYS,
            "left_semi",
            lookup_rows=batch_keys.count(),
        )
        upsert_counts(
            self.hours, _gains(history, delivery), delivery, maxima=["max_score"]
        )

    def result(self) -> DataFrame:
        return self.hours.read()
