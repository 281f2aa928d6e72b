"""Daily ETL job for a single batch date or a date range."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.jobs.extract import run_extract
from postlake.jobs.handover import curate_landed
from postlake.jobs.load import publish, stage
from postlake.jobs.transform import CuratedBatch
from postlake.runtime.state import SavedState
from postlake.sources.export import batch_dates
from postlake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchOutcome:
    """Outcome of one batch date: ``loaded``, ``rejected`` (limits exceeded) or ``empty``."""

    ds: dt.date
    status: str
    raw_count: int = 0
    curated_count: int = 0
    misfit_count: int = 0


def load_batch_history(lake: Lake) -> dict[dt.date, BatchOutcome]:
    """Return the latest recorded outcome for each processed batch date."""
    return _deserialize_records(
        BatchOutcome, lake.warehouse.post_table.note().get("batches", [])
    )


def _deserialize_records(
    cls: type, items: Sequence[dict[str, Any]]
) -> dict[dt.date, Any]:
    records = (
        cls(**item | {"ds": dt.date.fromisoformat(item["ds"])}) for item in items
    )
    return {record.ds: record for record in records}


def _load_progress(lake: Lake) -> SavedState:
    return SavedState.load(lake.spark, f"{lake.root}/progress")


def _run_days(
    sightings: DataFrame,
    requests: DataFrame,
    lake: Lake,
    days: Sequence[dt.date],
    run_date: dt.date,
    resume: bool = False,
) -> list[BatchOutcome]:
    """Extract, transform and load ``days`` together. Stages exchange only paths and counts.

    With ``resume``, days that an interrupted run curated but did not load skip to the load stage,
    and rows already loaded by later batch dates are preserved.
    """
    progress = _load_progress(lake)
    saved = _deserialize_records(
        CuratedBatch, progress.value.get("curated", []) if resume else []
    )
    ready = {
        day: saved[day]
        for day in days
        if day in saved and lake.curated.is_complete(day)
    }
    if pending := [day for day in days if day not in ready]:
        manifest = run_extract(
            sightings.filter(F.col("ds").isin(pending)), requests, lake.raw
        )
        ready |= {batch.ds: batch for batch in curate_landed(manifest, lake, run_date)}
    curated = [ready[day] for day in sorted(ready)]
    progress.update({"curated": list(map(asdict, curated))})
    staging = stage(lake.curated, [batch.ds for batch in curated])

    outcomes = {day: BatchOutcome(day, "empty") for day in days}
    for batch, staged in zip(curated, staging.batches, strict=True):
        outcomes[batch.ds] = BatchOutcome(
            batch.ds,
            staged.status,
            batch.raw_count,
            batch.curated_count,
            staged.misfits,
        )
    history = load_batch_history(lake)
    later_days = [
        day
        for day, prev in history.items()
        if prev.status == "loaded" and day > days[0]
    ]
    commit_metadata = {"batches": list(map(asdict, (history | outcomes).values()))}
    publish(lake.warehouse, staging, commit_metadata, later_days if resume else [])
    _load_progress(lake).update({"curated": []})
    for outcome in outcomes.values():
        log.log(
            logging.INFO if outcome.status == "loaded" else logging.WARNING,
            "%s",
            outcome,
        )
    return list(outcomes.values())


def run_day(
    sightings: DataFrame,
    requests: DataFrame,
    lake_root: str,
    ds: dt.date,
    run_date: dt.date,
) -> BatchOutcome:
    """Extract, curate and load the hot posts for batch date ``ds``.

    Curation is skipped if nothing is extracted. Each stage overwrites its previous output, so the
    job can be rerun after a failure at any point without creating duplicates.
    """
    lake = Lake(sightings.sparkSession, lake_root)
    return _run_days(sightings, requests, lake, [ds], run_date)[0]


def run_backfill(
    sightings: DataFrame,
    requests: DataFrame,
    lake_root: str,
    start_date: dt.date | None,
    end_date: dt.date | None,
    run_date: dt.date,
    days_per_commit: int = 31,
    retry_rejected: bool = False,
) -> list[BatchOutcome]:
    """Backfill pending batch dates with sightings from ``start_date`` through ``end_date``.

    A bound of None defaults to the source's earliest or latest date. Empty days stay pending
    because their data may arrive late. Rejected days are retried only with ``retry_rejected``.

    The result matches calling :func:`run_day` for each date in order, even with late-arriving
    data, but each Spark job processes ``days_per_commit`` days. Outcomes are committed atomically
    with their rows, so resuming after a failure neither skips nor repeats a batch.
    Returns the outcomes for the whole range.
    """
    lake = Lake(sightings.sparkSession, lake_root)
    outcomes = load_batch_history(lake)
    in_range = F.col("ds").between(start_date or F.col("ds"), end_date or F.col("ds"))
    available = batch_dates(sightings.filter(in_range))
    final = ("loaded",) if retry_rejected else ("loaded", "rejected")
    pending = [
        day
        for day in available
        if day not in outcomes or outcomes[day].status not in final
    ]
    for offset in range(0, len(pending), days_per_commit):
        days = pending[offset : offset + days_per_commit]
        results = _run_days(sightings, requests, lake, days, run_date, resume=True)
        outcomes |= zip(days, results, strict=True)
    start_date = start_date or min(available, default=dt.date.max)
    end_date = end_date or max(available, default=dt.date.min)
    date_range = (
        start_date + dt.timedelta(days=i)
        for i in range((end_date - start_date).days + 1)
    )
    return [outcomes.get(day, BatchOutcome(day, "empty")) for day in date_range]
