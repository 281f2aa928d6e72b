"""The raw zone: JSON Lines under ``community=<name>/year=<yyyy>/month=<MM>/day=<dd>``.

Zones written by other collectors, which use a bare ``<name>`` as the community directory, can also
be read. Community names that are not safe partition values are hashed, and the mapping back to the
original names is stored under ``_names``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from postlake.functions.json_text import encode_json
from postlake.functions.times import date_partitions, day_folder, partition_date
from postlake.runtime import files
from postlake.runtime.files import DATE_PARTITION_COLUMNS
from postlake.runtime.state import SavedState
from postlake.schemas import LONG, RAW_POST, STRING, TIMESTAMP, struct

PARTITION_COLUMNS = ["community", *DATE_PARTITION_COLUMNS]

_BINARY_FILE_SCHEMA = struct(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)
_PARTITION_SUFFIX_PATTERN = re.compile(r"/(community=[^/]*|[^/]+/year=\d+)(/.*)?\Z")


def _load_community_names(spark: SparkSession, root: str) -> SavedState:
    return SavedState.load(spark, f"{root}/_names")


def _resolve_community(spark: SparkSession, root: str) -> Column:
    """Map the ``community`` partition value back to the original community name."""
    partition_value = F.col("community")
    names = _load_community_names(spark, root).value
    if not names:
        return partition_value
    name_map = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    return F.coalesce(F.try_element_at(name_map, partition_value), partition_value)


def _read_with_partition_columns(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read ``paths``, adding each row's source ``file`` and its partition's ``community`` and ``ds``.

    The ``version`` column distinguishes a file from a later one written to the same path.
    """
    roots = {
        _PARTITION_SUFFIX_PATTERN.sub("", path)
        for path in paths
        if _PARTITION_SUFFIX_PATTERN.search(path)
    }
    if len(roots) > 1:
        raise ValueError(
            f"expected paths of one raw zone, got paths of {sorted(roots)}"
        )
    root = roots.pop() if roots else None
    df = files.read_partitions(spark, root, paths, file_format, schema)
    file_path, file_size, modified_at = (
        F.col(f"_metadata.file_{name}") if paths else F.lit("")
        for name in ("path", "size", "modification_time")
    )
    if "day" not in df.columns:
        community = F.lit(None).cast("string")
        ds = F.lit(None).cast("date")
    elif "community" not in df.columns:
        community = F.regexp_extract(file_path, r".*/([^/]+)/year=", 1)
        ds = partition_date()
    else:
        community = _resolve_community(spark, root or paths[0])
        ds = partition_date()
    version = F.xxhash64(file_path, file_size, modified_at)
    return df.withColumns(
        {"community": community, "ds": ds, "file": file_path, "version": version}
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Read each line under ``paths`` as ``payload``, with its partition's ``community`` and ``ds``.

    ``paths`` may be a zone's root, or directories and files within it. Files outside a raw zone can
    also be read and get a null community and date. ``extra_columns`` may include ``file`` and
    ``version``.
    """
    lines = _read_with_partition_columns(spark, paths, "text", struct(payload=STRING))
    return lines.select("community", "ds", "payload", *extra_columns)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List each file's ``path``, ``file``, ``version`` and ``ds`` without opening it."""
    listing = _read_with_partition_columns(
        spark, paths, "binaryFile", _BINARY_FILE_SCHEMA
    )
    return listing.select("path", "file", "version", "ds")


class RawZone:
    """Reads and writes raw posts under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def write_lines(self, lines: DataFrame, *subpartitions: str) -> None:
        """Write ``payload`` lines partitioned by ``community``, ``ds`` and any ``subpartitions``.

        Only partitions that receive rows are overwritten. Each is written by a single task, or by
        several if it is large.
        """
        partition_columns = [*PARTITION_COLUMNS, *subpartitions]
        observation = Observation()
        name = F.col("community")
        safe_name = files.safe_partition_value(F.col("community"))
        output = lines.withColumns(date_partitions(F.col("ds"))).select(
            "payload", *partition_columns
        )
        name_pairs = F.collect_set(
            F.when(safe_name != name, F.array(safe_name, name))
        ).alias("all")
        rebalanced = files.rebalance_by_partition(output, *PARTITION_COLUMNS).observe(
            observation, name_pairs
        )
        rebalanced = rebalanced.withColumn("community", safe_name)
        with files.partitioned_io_settings(lines.sparkSession):
            files.partition_overwrite_writer(rebalanced, self.root).partitionBy(
                partition_columns
            ).text(self.root)
        if names := dict(observation.get["all"]):
            _load_community_names(self.spark, self.root).update(names)

    def land(self, posts: DataFrame, *subpartitions: str) -> None:
        """Write raw posts, overwriting only the ``community`` and ``ds`` partitions they cover."""
        self.write_lines(
            posts.withColumn("payload", encode_json(RAW_POST.names)), *subpartitions
        )

    def manifest(self, df: DataFrame) -> DataFrame:
        """Return the ``path`` and ``record_count`` for each ``community`` and ``ds`` in ``df``."""
        path_parts = files.safe_partition_value(F.col("community")), day_folder(
            F.col("ds")
        )
        path = F.format_string("%s/community=%s/%s", F.lit(self.root), *path_parts)
        counts = df.groupBy("community", "ds").agg(F.count("*").alias("record_count"))
        return counts.select("community", "ds", path.alias("path"), "record_count")

    def lines(self, *extra_columns: str) -> DataFrame:
        """Read every line in the zone. See :func:`read_lines`."""
        return read_lines(self.spark, self._everything(), *extra_columns)

    def listing(self) -> DataFrame:
        """List every file in the zone. See :func:`list_files`."""
        return list_files(self.spark, self._everything())

    def folders(self) -> DataFrame:
        """Return each non-empty directory's ``path`` and a hash of its file versions (``contents``)."""
        directory = F.regexp_replace("path", "/[^/]*$", "").alias("path")
        checksum = F.bit_xor("version").alias("contents")
        return self.listing().groupBy(directory).agg(checksum)

    def posts(self) -> DataFrame:
        """Read the posts written by :meth:`land`, with their ``ds``. Fails on malformed lines.

        Column and partition pruning apply. To quarantine malformed lines instead of failing,
        parse the output of :meth:`lines`.
        """
        schema = struct(RAW_POST, **dict.fromkeys(DATE_PARTITION_COLUMNS, STRING))
        paths = self._everything()
        posts = files.read_partitions(
            self.spark, self.root, paths, "json", schema, mode="FAILFAST"
        )
        posts = posts.withColumn("community", _resolve_community(self.spark, self.root))
        return posts.select(partition_date().alias("ds"), *RAW_POST.names)

    def renamed_communities(self) -> dict[str, str]:
        """Return the mapping from hashed partition values to original community names."""
        return _load_community_names(self.spark, self.root).value

    def levels(self) -> list[str | None]:
        """Return the partition column of each directory level, top down; None for bare values."""
        columns, directory = [], self.root
        while subdirs := files.list_folders(self.spark, directory):
            column, separator, _ = subdirs[0].partition("=")
            columns.append(column if separator else None)
            directory = f"{directory}/{subdirs[0]}"
        return columns

    def _everything(self) -> list[str]:
        return [self.root] if files.exists(self.spark, self.root) else []
