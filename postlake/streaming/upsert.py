"""Incrementally upsert posts into the warehouse as raw files arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.jobs.load import merge_newer_posts
from postlake.operators.conform import rejection_reason
from postlake.operators.curation import content_hash, has_creation_time, has_valid_score
from postlake.operators.parsing import (
    with_column_computed_once,
    parse_lines,
    clear_parsed_payload,
)
from postlake.runtime.scratch import held
from postlake.sources.feed import MAX_DELIVERY_BYTES
from postlake.sources.warehouse import Warehouse
from postlake.streaming.delivery import StreamingJob


def read_raw_line_stream(
    spark: SparkSession, raw_root: str, max_bytes_per_trigger: int = MAX_DELIVERY_BYTES
) -> DataFrame:
    """Stream lines from all files under ``raw_root``, recursively and regardless of file age."""
    return spark.readStream.load(
        raw_root,
        "text",
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_bytes_per_trigger,
        maxFileAge="36500d",
    )


def _validate_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid posts in ``parsed``, plus the rejected lines with their ``reason``."""
    is_usable = has_valid_score() & has_creation_time()
    lines = parsed.select("file", "payload", "reason", "record.*")
    validated = with_column_computed_once(
        lines, "reason", F.coalesce("reason", F.when(is_usable, rejection_reason()))
    )
    return clear_parsed_payload(
        validated.filter(is_usable | F.col("reason").isNotNull())
    )


class IncrementalUpsert(StreamingJob):
    """Curates each micro-batch of a JSON Lines file stream and merges it into ``warehouse``.

    The latest version of each post is kept, so files may arrive out of order or more than once.
    Malformed lines, null IDs and posts that exceed the limits go to ``<root>/rejected``.
    ``processed_date`` is set to ``run_date``, defaulting to the UTC date the batch is processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        warehouse: Warehouse,
        run_date: dt.date | None = None,
        community_field: str = "community",
    ) -> None:
        super().__init__(spark, root)
        self.warehouse = warehouse
        self.run_date = run_date
        self.community_field = community_field

    def prepare(self, lines: DataFrame) -> DataFrame:
        (text_column,) = lines.columns
        payloads = lines.select("_metadata.file_path", text_column).toDF(
            "file", "payload"
        )
        return _validate_lines(parse_lines(payloads, self.community_field))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_date = self.run_date or dt.datetime.now(dt.timezone.utc).date()
        audit_columns = {
            "processed_date": F.lit(run_date),
            "fingerprint": content_hash(),
        }
        is_valid = F.col("reason").isNull()
        with held(batch_df) as lines:
            rejected = lines.rows.filter(~is_valid).select("file", "reason", "payload")
            rejected.write.parquet(
                f"{self.root}/rejected/delivery={batch_id}", "overwrite"
            )
            merge_newer_posts(
                self.warehouse, lines.rows.filter(is_valid).withColumns(audit_columns)
            )

    def result(self) -> DataFrame:
        return self.warehouse.posts()
