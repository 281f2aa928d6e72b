"""Reader for an export: a directory with one Parquet table per pipeline stage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake import schemas
from postlake.sources.feed import (
    DEFAULT_MICRO_BATCHES,
    read_file_stream,
    replay_as_stream,
)


@dataclass(frozen=True)
class Export:
    """Reads ``<folder>/<table>.parquet`` with an explicit schema to avoid an inference job."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _feed(self, table: str, df: DataFrame) -> DataFrame:
        """Stream a table in place, or split it into more files first if it has too few."""
        if len(df.inputFiles()) < DEFAULT_MICRO_BATCHES:
            return replay_as_stream(df)
        return read_file_stream(
            self.spark, self.path(table), "parquet", df.schema, DEFAULT_MICRO_BATCHES
        )

    def post_feed(self, columns: Sequence[str]) -> DataFrame:
        """Stream the given columns of :attr:`source_posts` in multiple micro-batches."""
        return self._feed("source_posts", self.source_posts.select(*columns))

    def comment_feed(self, columns: Sequence[str]) -> DataFrame:
        """Stream the given columns of :attr:`source_comments` in multiple micro-batches."""
        return self._feed("source_comments", self.source_comments.select(*columns))

    def line_feed(self) -> DataFrame:
        """Stream :attr:`raw_lines` in multiple micro-batches."""
        return self._feed("raw_lines", self.raw_lines)

    @property
    def source_posts(self) -> DataFrame:
        """All post observations, as returned by the source."""
        return self._read("source_posts", schemas.SOURCE_POST)

    @property
    def source_comments(self) -> DataFrame:
        """All observations of comments and "load more" stubs, as returned by the source."""
        return self._read("source_comments", schemas.SOURCE_COMMENT)

    @property
    def listing_requests(self) -> DataFrame:
        """The listings that the collector is configured to fetch."""
        return self._read("listing_requests", schemas.LISTING_REQUEST)

    @property
    def raw_lines(self) -> DataFrame:
        """All lines from the raw zone's files, with their partition values."""
        return self._read("raw_lines", schemas.RAW_LINE)

    @property
    def staged_posts(self) -> DataFrame:
        """Curated batches staged for loading."""
        return self._read("staged_posts", schemas.STAGED_POST)

    @property
    def stored_posts(self) -> DataFrame:
        """Warehouse posts, excluding the two engagement columns."""
        return self._read("stored_posts", schemas.STORED_POST)


def batch_dates(df: DataFrame) -> list[dt.date]:
    """Return the distinct ``ds`` values in ascending order, collecting at most one row per day."""
    return sorted(row.ds for row in df.select("ds").distinct().collect())


def last_batch_date(df: DataFrame) -> dt.date | None:
    """Return the latest ``ds``, or None if ``df`` is empty."""
    return df.agg(F.max("ds")).first()[0]
