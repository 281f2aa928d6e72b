"""Transform job: process raw data into the curated zone and quarantine invalid records."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.operators.curation import curate
from postlake.operators.parsing import (
    select_dead_letters,
    is_blank,
    is_record,
    parse_lines,
    select_records,
    clear_parsed_payload,
)
from postlake.runtime.state import save_report
from postlake.sources.curated_zone import CuratedZone
from postlake.sources.export import batch_dates
from postlake.sources.raw_zone import list_files, read_lines

log = logging.getLogger(__name__)


class EmptyInputError(ValueError):
    """Raised when there are no input rows to process."""


@dataclass(frozen=True)
class CuratedBatch:
    """Transform result for one batch date. ``path`` is None if it was skipped as empty."""

    ds: dt.date
    raw_count: int
    curated_count: int
    path: str | None

    @property
    def status(self) -> str:
        """``curated``, even if all rows were filtered out, or ``empty`` if there was no input."""
        return "curated" if self.path else "empty"


class _DailyLineCounter:
    """Counts ``lines`` per batch date during a write, using observed metrics."""

    def __init__(self, lines: DataFrame, days: Sequence[dt.date]) -> None:
        self._plain = lines
        self._days = days
        self._observation = Observation()
        self._by_day = [F.count_if(F.col("ds") == day).alias(str(day)) for day in days]
        is_first_in_partition = F.monotonically_increasing_id() % 2**33 == 0
        tagged = lines.withColumn(
            "task", F.when(is_first_in_partition, F.spark_partition_id())
        )
        reruns = (F.count("task") - F.size(F.collect_set("task"))).alias("reruns")
        self.lines = tagged.observe(self._observation, reruns, *self._by_day).drop(
            "task"
        )

    def counts(self, any_written: bool) -> dict[dt.date, int]:
        """Return the line count for each batch date. Call only after the write completes.

        Counts are recomputed if a retried task was double-counted, or if nothing was written, in
        which case Spark discards the stage along with its observed metrics.
        """
        is_reliable = any_written and not self._observation.get["reruns"]
        metrics = (
            self._observation.get
            if is_reliable
            else self._plain.agg(*self._by_day).first()
        )
        return {day: metrics[str(day)] for day in self._days}


def run_transform(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_path: str,
    run_date: dt.date,
    community_field: str = "community",
) -> list[CuratedBatch]:
    """Curate each batch date under ``input_paths`` into the curated zone at ``output_path``.

    A file's batch date comes from its partition path, or ``run_date`` if it is outside a raw zone.

    Each day's snapshot is fully overwritten. A day with only blank lines is skipped and keeps its
    existing snapshot, without blocking other days. A day whose rows are all filtered out succeeds
    with an empty snapshot. Each day is scanned up to its first row to check for data, then read
    once. The outcomes are also appended to the table ``<output_path>_reports``.

    Raises :class:`EmptyInputError` before writing anything if no day has any rows.
    """
    if not input_paths:
        raise EmptyInputError("no input paths were given")
    ds_fallback = {"ds": F.coalesce("ds", F.lit(run_date))}
    lines = read_lines(spark, input_paths).withColumns(ds_fallback).filter(~is_blank())
    input_days = batch_dates(list_files(spark, input_paths).withColumns(ds_fallback))
    nonempty_days = [
        day for day in input_days if not lines.filter(F.col("ds") == day).isEmpty()
    ]
    if not nonempty_days:
        raise EmptyInputError(f"the {len(input_paths)} input path(s) hold no rows")

    zone = CuratedZone(spark, output_path)
    outcomes = {day: CuratedBatch(day, 0, 0, None) for day in input_days}
    for group in zone.write_groups(nonempty_days):
        group_lines = lines.filter(F.col("ds").isin(group))
        counter = _DailyLineCounter(group_lines, group)
        posts = select_records(parse_lines(counter.lines, community_field), "ds")
        curated_counts = zone.replace_days(curate(posts, run_date), group)
        raw_counts = counter.counts(any_written=any(curated_counts.values()))
        for day in group:
            outcomes[day] = CuratedBatch(
                day, raw_counts[day], curated_counts[day], zone.path(day)
            )

    batches = list(outcomes.values())
    save_report(
        spark,
        f"{zone.root}_reports",
        (asdict(b) | {"status": b.status} for b in batches),
    )
    for batch in batches:
        log.log(logging.INFO if batch.path else logging.WARNING, "%s", batch)
    return batches


def run_quarantine(lines: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed records and dead letters, write both and return the saved data.

    Writes the ``kind=records`` and ``kind=dead_letters`` partitions of the new directory
    ``output_path`` in a single pass and commit, so each non-blank line goes to exactly one. Both
    keep the other input columns. Parsed records are in the ``record`` struct, and dead letters
    keep their raw ``payload``.
    """
    kind = F.when(is_record(), "records").otherwise("dead_letters")
    routed = clear_parsed_payload(parse_lines(lines.filter(~is_blank()))).withColumn(
        "kind", kind
    )
    routed.write.parquet(output_path, partitionBy="kind")
    written = lines.sparkSession.read.schema(routed.schema).parquet(output_path)
    valid, invalid = (
        written.filter(F.col("kind") == name) for name in ("records", "dead_letters")
    )
    return valid.drop("kind", "payload", "reason"), select_dead_letters(
        invalid.drop("kind")
    )
