"""Partition layout and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.runtime.session import settings, shuffle_partitions

DATE_PARTITION_COLUMNS = ["year", "month", "day"]

_MIN_WRITE_PARTITIONS = 1000


def date_partition_path(root: str, day: dt.date) -> str:
    """Return the partition path for a batch date under ``root``."""
    return f"{root}/year={day.year:04}/month={day.month:02}/day={day.day:02}"


def safe_partition_value(value: Column) -> Column:
    """Return ``value``, or its SHA-256 digest if unsafe as a directory name (e.g. too long)."""
    digest = F.concat(F.lit("sha256-"), F.sha2(value, 256))
    return F.when(value.rlike(r"\A\w{1,200}\z"), value).otherwise(digest)


def partitioned_io_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for partitioned I/O, where per-directory overhead dominates.

    Even small writes stay parallelized across all cores. File listing uses one task per core
    instead of one per directory. Partition type inference is disabled to preserve values
    like ``007``.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            "spark.sql.sources.partitionColumnTypeInference.enabled": False,
        },
    )


def rebalance_by_partition(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance so that small output partitions share a task and large ones span several.

    AQE coalesces and splits shuffle partitions by size. A high initial partition count keeps
    output partitions separate, so splitting a skewed shuffle partition does not also fragment
    the small output partitions that hash to it.
    """
    spark = df.sparkSession
    aqe_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    can_coalesce = all(spark.conf.get(flag) == "true" for flag in aqe_flags)
    num_partitions = max(
        shuffle_partitions(spark), _MIN_WRITE_PARTITIONS if can_coalesce else 1
    )
    return df.hint("rebalance", num_partitions, *columns)


def partition_overwrite_writer(df: DataFrame, root: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions under ``root`` present in ``df``.

    Append mode is faster and is used when the root is missing or empty. Otherwise, appending
    would also commit task files left behind by a killed job.
    """
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, root)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return df.write.mode("append")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def read_partitions(
    spark: SparkSession,
    root: str | None,
    paths: Sequence[str],
    file_format: str,
    schema: StructType,
    **options: str,
) -> DataFrame:
    """Read zero or more ``paths`` under ``root``, discovering ``name=value`` partition columns."""
    if not paths:
        return empty_dataframe(spark, schema)
    reader = spark.read.options(ignoreInvalidPartitionPaths=True, **options)
    if root:
        reader = reader.option("basePath", root)
    with partitioned_io_settings(spark):
        return reader.load(list(paths), file_format, schema)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so the catalog does not resolve it against its own directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or an entire directory tree."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Return sorted non-hidden subdirectory names, or an empty list if ``path`` is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return sorted(name for name in names if not name.startswith((".", "_")))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as UTF-8 using :func:`write_bytes_atomically`."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, tmp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(tmp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(tmp_path, hadoop_path):
        fs.delete(tmp_path, False)
        raise FileExistsError(f"{path} was created by another writer")
