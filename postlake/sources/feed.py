"""Replay a stored table as a file stream to backfill a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake.runtime import files
from postlake.runtime.scratch import scratch_folder

DEFAULT_MICRO_BATCHES = 3
MAX_DELIVERY_BYTES = 2**38

# Split each micro-batch into up to one file per core, provided each has at least this many rows.
_MIN_FILE_ROWS = 5_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType,
    deliveries: int,
) -> DataFrame:
    """Stream ``folder`` in about ``deliveries`` micro-batches, or more if the input is large."""
    if files.total_bytes(spark, folder) > deliveries * MAX_DELIVERY_BYTES:
        return spark.readStream.load(
            folder, file_format, schema, maxBytesPerTrigger=MAX_DELIVERY_BYTES
        )
    file_count = len(spark.read.load(folder, file_format, schema).inputFiles())
    files_per_trigger = max(1, math.ceil(file_count / deliveries))
    return spark.readStream.load(
        folder, file_format, schema, maxFilesPerTrigger=files_per_trigger
    )


def replay_as_stream(
    rows: DataFrame,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``rows`` unchanged to scratch storage and read them back as a file stream."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "feed").path
    batch_size = rows.count() / deliveries
    file_count = min(
        max(batch_size // _MIN_FILE_ROWS, 1), spark.sparkContext.defaultParallelism
    )
    rows_per_file = math.ceil(batch_size / file_count)
    rows.write.save(folder, file_format, "append", maxRecordsPerFile=rows_per_file)
    return read_file_stream(spark, folder, file_format, rows.schema, deliveries)
