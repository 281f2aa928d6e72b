"""Base class and replay-safe state helpers for the streaming jobs.

After a restart, Spark replays the unfinished micro-batch with the same batch ID and rows, so every
write here either is idempotent or checks that ID. The batch ID is stored as ``delivery``.

These jobs accept arbitrarily late data, so no watermark could evict rows from a state store. They
keep their history in tables instead, which live on shared storage and can be read while a job runs.
"""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlake.runtime import files
from postlake.runtime.scratch import held
from postlake.schemas import DATE, LONG, struct
from postlake.sources.keyed_table import KeyedTable


class StreamingJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs under ``root``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream whose micro-batches go to :meth:`apply`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the outputs. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, with ``every`` as the trigger interval or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.root}/checkpoint")
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


def upsert_counts(
    table: KeyedTable, increments: DataFrame, batch_id: int, maxima: Sequence[str] = ()
) -> None:
    """Merge ``increments`` (one row per key) into ``table``, skipping batches already applied.

    Columns in ``maxima`` keep their maximum; all other value columns are summed.
    """
    if table.note().get("delivery", -1) >= batch_id:
        return
    keys = list(table.keys)
    value_columns = (name for name in table.schema.names if name not in keys)
    aggregations = [
        (F.max if name in maxima else F.sum)(name).alias(name) for name in value_columns
    ]
    with held(increments) as snapshot:
        combined = snapshot.rows.unionByName(
            table.matching(snapshot.rows, snapshot.count)
        )
        table.upsert(combined.groupBy(keys).agg(*aggregations), {"delivery": batch_id})


class MicroBatchLog:
    """A row log partitioned by ``day`` and batch ID, so a micro-batch reads only the days it affects."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark = spark
        self.root = root
        self.schema = struct(schema, day=DATE, delivery=LONG)

    def write(
        self, batch_df: DataFrame, batch_id: int, *period_columns: str
    ) -> dict[str, list]:
        """Write a micro-batch's distinct rows, overwriting any earlier attempt at the same batch.

        Returns the distinct values of ``day`` and of each column in ``period_columns``.
        """
        observation = Observation()
        entries = (
            batch_df.withColumn("delivery", F.lit(batch_id)).to(self.schema).distinct()
        )
        with files.partitioned_io_settings(batch_df.sparkSession):
            (
                files.rebalance_by_partition(entries, "day")
                .observe(
                    observation,
                    *(
                        F.collect_set(name).alias(name)
                        for name in ("day", *period_columns)
                    ),
                )
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(self.root, "overwrite", ["day", "delivery"])
            )
        return {name: list(values) for name, values in observation.get.items()}

    def read(self, days: Sequence[dt.date]) -> DataFrame:
        """Read all rows logged for ``days``."""
        paths = [f"{self.root}/day={day}" for day in days]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return files.read_partitions(
            self.spark, self.root, existing_paths, "parquet", self.schema
        )
