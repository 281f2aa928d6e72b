"""Alerts on posts that reach high engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.engagement import engagement_ratio, is_high_engagement
from postlake.operators.curation import filter_valid_posts
from postlake.runtime.session import settings
from postlake.schemas import BOOLEAN, DOUBLE, STRING, TIMESTAMP, struct
from postlake.sources.keyed_table import KeyedTable
from postlake.streaming.delivery import StreamingJob

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_ALERT_SCHEMA = struct(
    id=STRING,
    community=STRING,
    first_high_at=TIMESTAMP,
    engagement_ratio=DOUBLE,
    last_seen_at=TIMESTAMP,
    still_high=BOOLEAN,
)


class EngagementAlerts(StreamingJob):
    """Maintains one alert per post: when its engagement first became high and whether it still is.

    An alert needs only the post's earliest high-engagement sighting and its latest sighting. Min
    and max are unaffected by duplicates and arrival order, so a streaming aggregation is enough.
    State is one small row per post, stored in RocksDB unless the session sets another provider.
    """

    output_mode = "update"
    post_columns = (
        "id",
        "community",
        "score",
        "num_comments",
        "created_utc",
        "fetched_at",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.alerts = KeyedTable(spark, f"{self.root}/alerts", _ALERT_SCHEMA, ["id"])

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        provider = (
            self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER
        )
        with settings(self.spark, {_STATE_STORE_PROVIDER_KEY: provider}):
            return super().start(*streams, every=every)

    def prepare(self, sightings: DataFrame) -> DataFrame:
        is_high = is_high_engagement()
        fetched_at = F.col("fetched_at")
        first_high = F.struct(
            fetched_at.alias("first_high_at"),
            "community",
            engagement_ratio().alias("engagement_ratio"),
        )
        last_seen = F.struct(
            fetched_at.alias("last_seen_at"), is_high.alias("still_high")
        )
        return (
            filter_valid_posts(sightings)
            .groupBy("id")
            .agg(
                F.min(F.when(is_high, first_high)).alias("first"),
                F.max(last_seen).alias("last"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(
            batch_df.filter(F.col("first").isNotNull()).select(
                "id", "first.*", "last.*"
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
