"""Retention job: compact the many small files of old raw partitions into an archive.

A run verifies the archived lines against the originals, then atomically commits them with the names
of their source files. After the commit those files are no longer considered live. This job does not
delete them; it lists them for the storage lifecycle policy to expire.
"""

from __future__ import annotations

import datetime as dt
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.operators.joins import lookup_join
from postlake.runtime import files
from postlake.runtime.scratch import ManagedFolder
from postlake.runtime.state import SavedState
from postlake.schemas import DATE, LONG, STRING, struct
from postlake.sources.raw_zone import RawZone

_LINE_SCHEMA = struct(
    community=STRING, ds=DATE, payload=STRING, file=STRING, version=LONG
)
_FILE_SCHEMA = struct(file=STRING, version=LONG)


def _compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Compute the line count and an order-independent checksum for each file."""
    checksum = F.sum(F.xxhash64("community", "ds", "payload").cast("decimal(38, 0)"))
    return lines.groupBy(_FILE_SCHEMA.names).agg(
        F.count("*").alias("lines"), checksum.alias("checksum")
    )


class RawArchive:
    """Raw lines stored as Zstandard-compressed Parquet, with many raw partitions per file."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _state(self) -> SavedState:
        return SavedState.load(self.spark, f"{self.root}/commits")

    def _read(self, table: str, schema: StructType) -> DataFrame:
        paths = [f"{self.root}/{run}/{table}" for run in self._state().value]
        return files.read_partitions(self.spark, None, paths, "parquet", schema)

    def lines(self) -> DataFrame:
        """Return all archived lines with the ``community`` and ``ds`` of their source partition."""
        return self._read("lines", _LINE_SCHEMA).drop(*_FILE_SCHEMA.names)

    def live_lines(self, zone: RawZone) -> DataFrame:
        """Return the lines of the zone's unarchived files, with ``file`` and ``version``."""
        return self._against_retired(zone.lines(*_FILE_SCHEMA.names), "left_anti")

    def retired_files(self, zone: RawZone) -> DataFrame:
        """Return the ``path`` of each raw file whose current version is archived and can expire."""
        return self._against_retired(zone.listing(), "left_semi").select("path")

    def _against_retired(self, df: DataFrame, how: str) -> DataFrame:
        archived_files = self._read("files", _FILE_SCHEMA)
        file_count = sum(self._state().value.values())
        return lookup_join(
            df, archived_files, _FILE_SCHEMA.names, how, lookup_rows=file_count
        )

    def add(self, lines: DataFrame) -> int:
        """Write ``lines``, verify them before committing, and return the line count."""
        state = self._state()
        run_dir = ManagedFolder(self.spark, self.root, "run")
        with ExitStack() as rollback:
            rollback.callback(run_dir.remove)
            rebalanced = files.rebalance_by_partition(lines, "ds").sortWithinPartitions(
                "ds", "community"
            )
            rebalanced.write.parquet(f"{run_dir.path}/lines", compression="zstd")
            checksums = _compute_file_checksums(
                self.spark.read.schema(_LINE_SCHEMA).parquet(f"{run_dir.path}/lines")
            )
            comparison = (
                checksums.union(_compute_file_checksums(lines))
                .groupBy(checksums.columns)
                .count()
            )
            comparison.write.parquet(f"{run_dir.path}/files")
            totals = F.count("*"), F.count_if(F.col("count") != 2), F.sum("lines")
            saved_comparison = self.spark.read.parquet(f"{run_dir.path}/files")
            file_count, mismatch_count, line_count = saved_comparison.agg(
                *totals
            ).first()
            if mismatch_count:
                raise RuntimeError(
                    "the archived lines differ from those in the raw zone"
                )
            if not file_count:
                return 0
            rollback.pop_all()
        state.update({run_dir.name: file_count})
        return line_count


def run_archive(
    zone: RawZone, archive: RawArchive, run_date: dt.date, age_days: int = 30
) -> int:
    """Archive live partitions that are at least ``age_days`` old and return the line count.

    Newer partitions are pruned. An interrupted run commits nothing, and reruns are idempotent.
    Late-arriving files in an old partition are picked up by the next run.
    """
    is_eligible = F.col("ds") <= run_date - dt.timedelta(days=age_days)
    return archive.add(archive.live_lines(zone).filter(is_eligible))
