"""The curated zone: Parquet under ``year=<yyyy>/month=<MM>/day=<dd>/community=<name>``.

If a community name is unsafe as a directory name (e.g. too long), its digest is used as the
partition value and the original name is stored in the ``full_community`` column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.functions.times import date_partitions, day_folder, partition_date
from postlake.runtime import files
from postlake.runtime.files import DATE_PARTITION_COLUMNS
from postlake.runtime.session import settings
from postlake.schemas import CURATED_POST, STRING, struct

_FILE_SCHEMA = struct(
    CURATED_POST, full_community=STRING, **dict.fromkeys(DATE_PARTITION_COLUMNS, STRING)
)

# The marker file that Spark creates in an output directory after a successful write.
_SUCCESS_MARKER = "_SUCCESS"

_SMALL_READ_MAX_DAYS = 31
# Avoid a Spark listing job per day, which is not worth the overhead for a few small days.
_SMALL_READ_LISTING_CONFIG = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 128
}


class CuratedZone:
    """One snapshot per batch date under ``root``, each partitioned by the ``split_by`` columns."""

    def __init__(
        self, spark: SparkSession, root: str, split_by: Sequence[str] = ("community",)
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.split_by = list(split_by)

    def path(self, day: dt.date) -> str:
        """Return the partition path of a day's snapshot."""
        return files.date_partition_path(self.root, day)

    def path_of(self, day: Column) -> Column:
        """Return :meth:`path` as a column expression for a date column."""
        return F.concat(F.lit(f"{self.root}/"), day_folder(day))

    def is_complete(self, day: dt.date) -> bool:
        """Return whether a day's snapshot was fully written, even if it is empty."""
        return files.exists(self.spark, f"{self.path(day)}/{_SUCCESS_MARKER}")

    def write_groups(self, days: Sequence[dt.date]) -> list[list[dt.date]]:
        """Group ``days`` into write jobs of one existing day or up to a month of new days."""
        existing_days = [
            day for day in days if files.exists(self.spark, self.path(day))
        ]
        new_days = [day for day in days if day not in existing_days]
        chunks = (
            new_days[start : start + _SMALL_READ_MAX_DAYS]
            for start in range(0, len(new_days), _SMALL_READ_MAX_DAYS)
        )
        return [*([day] for day in existing_days), *chunks]

    def replace_days(
        self, posts: DataFrame, days: Sequence[dt.date]
    ) -> dict[dt.date, int]:
        """Overwrite the snapshots for ``days`` with ``posts`` and return row counts per day.

        Existing days use a static overwrite of their own directory, which removes stale community
        partitions even if the new snapshot is empty.
        """
        counts, ds = {}, F.col("ds")
        for group in self.write_groups(days):
            observation = Observation()
            path = self.path(group[0])
            count_exprs = (F.count_if(ds == day).alias(str(day)) for day in group)
            output_df = self._placed(posts.filter(ds.isin(group))).observe(
                observation, *count_exprs
            )
            with files.partitioned_io_settings(self.spark):
                if files.exists(self.spark, path):
                    writer = output_df.drop("ds").write.option(
                        "partitionOverwriteMode", "static"
                    )
                    writer.parquet(path, "overwrite", self.split_by)
                else:
                    self._write_folders(output_df)
            for day in group:
                files.touch(self.spark, f"{self.path(day)}/{_SUCCESS_MARKER}")
            counts |= zip(group, observation.get.values(), strict=True)
        return counts

    def replace_folders(self, posts: DataFrame) -> None:
        """Overwrite only the partitions present in ``posts``."""
        with files.partitioned_io_settings(self.spark):
            self._write_folders(self._placed(posts))

    def _placed(self, posts: DataFrame) -> DataFrame:
        if "community" in self.split_by:
            partition_value = files.safe_partition_value(F.col("community"))
            full_name = F.nullif("community", partition_value)
            posts = posts.withColumns(
                {"full_community": full_name, "community": partition_value}
            )
        return files.rebalance_by_partition(posts, "ds", *self.split_by)

    def _write_folders(self, df: DataFrame) -> None:
        output_df = df.withColumns(date_partitions(F.col("ds"))).drop("ds")
        writer = files.partition_overwrite_writer(output_df, self.root)
        writer.partitionBy(*DATE_PARTITION_COLUMNS, *self.split_by).parquet(self.root)

    def read(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Read the curated posts for ``days`` (all days by default), including ``ds``.

        Both data columns and partition columns are resolved by name.
        """
        paths = [self.root] if days is None else [self.path(day) for day in days]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        with settings(
            self.spark,
            (
                _SMALL_READ_LISTING_CONFIG
                if days and len(days) <= _SMALL_READ_MAX_DAYS
                else {}
            ),
        ):
            posts = files.read_partitions(
                self.spark, self.root, existing_paths, "parquet", _FILE_SCHEMA
            )
        posts = posts.withColumn("community", F.coalesce("full_community", "community"))
        return posts.select(partition_date().alias("ds"), *CURATED_POST.names)
