"""Exactly-once ingestion of a stream of sightings into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.normalize import normalize_posts
from postlake.operators.ranking import first_per_key
from postlake.schemas import POST_CONTENT, STRING, TIMESTAMP, struct
from postlake.sources.raw_zone import RawZone
from postlake.streaming.delivery import MicroBatchLog, StreamingJob

_SIGHTING_SCHEMA = struct(id=STRING, fetched_at=TIMESTAMP)


class RawLanding(StreamingJob):
    """Deduplicates sightings across micro-batches and appends them to ``<root>/raw``.

    Each micro-batch adds a ``delivery=<n>`` subpartition to every community and day it writes to.
    Duplicates of a sighting share the same ``ds``, so a batch is checked only against the keys
    that earlier batches logged for the same dates.
    """

    post_columns = (*POST_CONTENT, "fetched_at", "ds")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.zone = RawZone(spark, f"{self.root}/raw")
        self.seen = MicroBatchLog(spark, f"{self.root}/seen", _SIGHTING_SCHEMA)

    def prepare(self, sightings: DataFrame) -> DataFrame:
        return sightings.select(*self.post_columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = _SIGHTING_SCHEMA.names
        days = self.seen.write(batch_df.withColumnRenamed("ds", "day"), batch_id)["day"]
        seen_keys = (
            self.seen.read(days)
            .filter(F.col("delivery") < batch_id)
            .select(key_columns)
            .distinct()
        )
        posts = first_per_key(
            normalize_posts(batch_df, "ds", "fetched_at"), key_columns, [F.asc("ds")]
        )
        new_posts = posts.join(seen_keys, key_columns, "left_anti")
        self.zone.land(new_posts.withColumn("delivery", F.lit(batch_id)), "delivery")

    def result(self) -> DataFrame:
        return self.zone.posts()
