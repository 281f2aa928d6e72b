"""Extract, transform and load as separately scheduled stages that share only files.

Each stage writes metadata for the next under ``<lake>/handover``, partitioned by batch date::

    manifest/ds=<date>/    community, path and record_count of each raw partition written
    curated/ds=<date>/     manifest counts plus curated_count, snapshot path and checksum
    loaded/ds=<date>/      load status, source and resulting warehouse row count

A stage with missing or empty input fails before writing. Every stage is safe to rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.jobs.extract import run_extract
from postlake.jobs.load import StagedBatch, run_load
from postlake.jobs.transform import CuratedBatch, EmptyInputError, run_transform
from postlake.runtime import files
from postlake.runtime.state import SavedState
from postlake.schemas import DATE, LONG, RAW_POST, STRING, struct
from postlake.sources.export import batch_dates
from postlake.sources.lake import Lake

_MANIFEST_SCHEMA = struct(community=STRING, ds=DATE, path=STRING, record_count=LONG)
_CURATED_SCHEMA = struct(_MANIFEST_SCHEMA, curated_count=LONG, checksum=LONG)


class _DailyTable:
    """A Parquet table partitioned by batch date and written with dynamic partition overwrite."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema

    def path(self, day: dt.date) -> str:
        return f"{self._root}/ds={day}"

    def save(self, df: DataFrame) -> None:
        writer = files.partition_overwrite_writer(
            df.hint("rebalance", "ds"), self._root
        )
        writer.partitionBy("ds").parquet(self._root)

    def read(self, days: Sequence[dt.date]) -> DataFrame:
        paths = [
            path for path in map(self.path, days) if files.exists(self._spark, path)
        ]
        return files.read_partitions(
            self._spark, self._root, paths, "parquet", self._schema
        )


class DailyStages:
    """The daily job's extract, transform and load stages for the lake at ``lake_root``."""

    def __init__(self, spark: SparkSession, lake_root: str) -> None:
        self.spark = spark
        self.lake = Lake(spark, lake_root)
        self.manifests = _DailyTable(
            spark, f"{self.lake.root}/handover/manifest", _MANIFEST_SCHEMA
        )
        self.results = _DailyTable(
            spark, f"{self.lake.root}/handover/curated", _CURATED_SCHEMA
        )

    def extract(
        self, sightings: DataFrame, requests: DataFrame, days: Sequence[dt.date]
    ) -> DataFrame:
        """Write the hot listings for ``days`` to the raw zone and return the saved manifest."""
        batch_sightings = sightings.filter(F.col("ds").isin(list(days)))
        self.manifests.save(run_extract(batch_sightings, requests, self.lake.raw))
        return self.manifests.read(days)

    def transform(
        self, days: Sequence[dt.date], run_date: dt.date
    ) -> list[CuratedBatch]:
        """Curate only the partitions listed in the saved manifests for ``days``."""
        manifest = self.manifests.read(days)
        if missing := sorted(set(days) - set(batch_dates(manifest))):
            raise EmptyInputError(
                f"no manifest lists anything for {', '.join(map(str, missing))}"
            )
        batches = curate_landed(manifest, self.lake, run_date)

        curated_stats = (
            self.lake.curated.read(days)
            .groupBy("community", "ds")
            .agg(
                F.count("*").alias("curated_count"),
                F.bit_xor(F.xxhash64(*RAW_POST.names)).alias("checksum"),
            )
        )
        results = manifest.join(curated_stats, ["community", "ds"], "left").fillna(0)
        self.results.save(
            results.withColumn("path", self.lake.curated.path_of(F.col("ds")))
        )
        return batches

    def load(self, day: dt.date) -> StagedBatch:
        """Upsert the snapshot referenced by the saved transform result for ``day``.

        If the same content was already loaded or rejected, return the saved outcome instead, so
        a retry cannot overwrite newer batches with stale data.
        """
        totals = self.results.read([day]).agg(
            F.sum("curated_count"), F.bit_xor("checksum")
        )
        row_count, checksum = totals.first()
        if row_count is None:
            raise EmptyInputError(f"there is no transform result for {day}")
        state = SavedState.load(
            self.spark, f"{self.lake.root}/handover/loaded/ds={day}"
        )
        if state.value.get("checksum") == checksum:
            return StagedBatch(**state.value["batch"] | {"ds": day})
        (batch,) = run_load(
            self.lake.warehouse, self.lake.curated, [day], {day: row_count}
        )
        if batch.complete:
            state.update(
                {"checksum": checksum, "status": batch.status, "batch": asdict(batch)}
            )
        return batch


def curate_landed(
    manifest: DataFrame, lake: Lake, run_date: dt.date
) -> list[CuratedBatch]:
    """Curate the partitions in a manifest and validate the total record count against it."""
    paths, expected_count = manifest.agg(
        F.collect_list("path"), F.sum("record_count")
    ).first()
    if not paths:
        return []
    batches = run_transform(manifest.sparkSession, paths, lake.curated.root, run_date)
    actual_count = sum(batch.raw_count for batch in batches)
    if actual_count != expected_count:
        raise RuntimeError(
            f"landed {expected_count} records, but read {actual_count} back"
        )
    return batches
