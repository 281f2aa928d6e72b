"""Streaming validation of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.analytics.raw_health import line_counts
from postlake.operators.parsing import (
    select_dead_letters,
    parse_lines,
    select_records,
    clear_parsed_payload,
)
from postlake.runtime.scratch import held
from postlake.schemas import DATE, LONG, STRING, struct
from postlake.sources.keyed_table import KeyedTable
from postlake.streaming.delivery import StreamingJob, upsert_counts

_COUNTS_SCHEMA = struct(
    ds=DATE, community=STRING, record_count=LONG, dead_count=LONG, blank_count=LONG
)


class LineValidation(StreamingJob):
    """Routes lines to ``<root>/records`` and ``<root>/dead_letters`` and counts them per folder.

    Both outputs are Parquet with one folder per delivery. The counts are published last, so they
    never include a line that is not in its output.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.counts = KeyedTable(
            spark, f"{self.root}/counts", _COUNTS_SCHEMA, ["ds", "community"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(clear_parsed_payload(parse_lines(batch_df))) as parsed:
            records = select_records(parsed.rows, "ds")
            dead_letters = select_dead_letters(parsed.rows)
            for name, output in (("records", records), ("dead_letters", dead_letters)):
                output.write.parquet(
                    f"{self.root}/{name}/delivery={batch_id}", "overwrite"
                )
            upsert_counts(self.counts, line_counts(parsed.rows), batch_id)

    def result(self) -> DataFrame:
        dead_letter_count = F.col("dead_count")
        return self.counts.read().withColumn(
            "dead_share",
            F.try_divide(dead_letter_count, F.col("record_count") + dead_letter_count),
        )
