"""Spark session creation and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming and iterative jobs repeat their plans; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for unattended runs. Library results do not depend on these defaults."""
    builder = SparkSession.builder.appName("postlake").config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override Spark SQL settings within the block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
