"""Scratch directories on shared storage, and DataFrame materialization to truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.runtime import files


class ManagedFolder:
    """A directory with a unique random name. This library only deletes directories of this kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = files.resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the Spark application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may lack it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    folder = ManagedFolder(spark, shared_root(spark), f"postlake_{purpose}")
    folder.remove_at_exit()
    return folder


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    folder: ManagedFolder

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot in another session of the same application."""
        return spark.read.schema(self.rows.schema).parquet(self.folder.path)


def write_snapshot(
    rows: DataFrame, folder: ManagedFolder, **measures: Column
) -> Snapshot:
    """Write ``rows`` as Parquet, computing the row count and given aggregates in the same pass."""
    observation = Observation()
    aggregates = [column.alias(name) for name, column in measures.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_count"), *aggregates)
    observed_df.write.mode("append").parquet(folder.path)
    metrics = dict(observation.get)
    snapshot_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    return Snapshot(snapshot_df, metrics.pop("_count"), metrics, folder)


def materialize(rows: DataFrame, **measures: Column) -> Snapshot:
    """Materialize ``rows`` to shared scratch storage.

    The result survives executor loss, has truncated lineage, and has a known size for later joins.
    """
    return write_snapshot(rows, scratch_folder(rows.sparkSession, "rows"), **measures)


@contextmanager
def held(rows: DataFrame, **measures: Column) -> Iterator[Snapshot]:
    """Materialize ``rows`` for the duration of the block and delete the files on exit."""
    snapshot = materialize(rows, **measures)
    try:
        yield snapshot
    finally:
        snapshot.folder.remove()
