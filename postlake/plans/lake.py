"""Queries that load, crawl and inspect the raw and curated zones."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.analytics import raw_health
from postlake.jobs.archive import RawArchive, run_archive
from postlake.jobs.crawl import RawCatalog, field_usage, summarize_partitions
from postlake.jobs.extract import run_extract
from postlake.jobs.handover import DailyStages
from postlake.jobs.transform import EmptyInputError, run_quarantine, run_transform
from postlake.operators.joins import union_all
from postlake.plans import DEFAULT_RUN_DATE
from postlake.runtime.scratch import scratch_folder
from postlake.sources.export import Export, last_batch_date
from postlake.sources.lake import Lake
from postlake.sources.raw_zone import RawZone

log = logging.getLogger(__name__)


def extract_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the requested communities' daily hot posts with a manifest, and read the files back."""
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    manifest = run_extract(export.source_posts, export.listing_requests, lake.raw)
    DailyStages(spark, lake.root).manifests.save(manifest)
    return lake.raw.posts()


def curate_posts(
    spark: SparkSession, data_dir: str, *, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Restore the raw zone, curate each of its batches, and read the curated zone back."""
    lake = Lake.temporary(spark)
    lake.raw.write_lines(Export(spark, data_dir).raw_lines)
    try:
        run_transform(spark, [lake.raw.root], lake.curated.root, run_date)
    except EmptyInputError as error:
        log.warning("nothing was curated: %s", error)
    return lake.curated.read()


def catalog_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and crawl the raw zone, and summarise its last seven days through the catalog."""
    lines = Export(spark, data_dir).raw_lines
    folder = scratch_folder(spark, "raw")
    zone = RawZone(spark, f"{folder.path}/raw")
    zone.write_lines(lines)
    catalog = RawCatalog(spark, folder.path, folder.name)
    catalog.crawl(zone)
    return summarize_partitions(catalog.register(), last_batch_date(lines))


def lasting_catalog(
    spark: SparkSession, data_dir: str, *, second_from: dt.date = dt.date(2024, 3, 8)
) -> DataFrame:
    """Crawl the raw zone after each of two loads, and count every field's values by day."""
    lines = Export(spark, data_dir).raw_lines
    folder = scratch_folder(spark, "raw")
    zone = RawZone(spark, f"{folder.path}/raw")
    is_first_load = F.col("ds") < second_from
    for load_filter in (is_first_load, ~is_first_load):
        zone.write_lines(lines.filter(load_filter))
        RawCatalog(spark, folder.path, folder.name).crawl(zone)
    persisted_catalog = RawCatalog(spark, folder.path, folder.name)
    return field_usage(persisted_catalog.register(), persisted_catalog.fields())


def archive_raw_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[dt.date] = (dt.date(2024, 4, 3), dt.date(2024, 4, 7)),
) -> DataFrame:
    """Restore the raw zone, archive old partitions on each run date, and read both tiers back."""
    lake = Lake.temporary(spark)
    lake.raw.write_lines(Export(spark, data_dir).raw_lines)
    archive = RawArchive(spark, f"{lake.root}/archive")
    for run_date in run_dates:
        run_archive(lake.raw, archive, run_date)
    tiers = {"archive": archive.lines(), "live": archive.live_lines(lake.raw)}
    return union_all(
        lines.select(F.lit(tier).alias("tier"), "community", "ds", "payload")
        for tier, lines in tiers.items()
    )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw lines into records and dead letters, and return the dead letters."""
    lines = Export(spark, data_dir).raw_lines
    _, dead_letters = run_quarantine(lines, f"{Lake.temporary(spark).root}/quarantine")
    return dead_letters.select("line_id", "community", "ds", "reason", "payload")


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and record count of each non-empty raw community/date partition."""
    return raw_health.landing_manifest(Export(spark, data_dir).raw_lines)


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which no valid records landed for a requested community."""
    export = Export(spark, data_dir)
    return raw_health.landing_gaps(export.raw_lines, export.listing_requests)


def discover_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in the raw zone, and when each was first and last seen."""
    return raw_health.profile_json_fields(Export(spark, data_dir).raw_lines)


def curation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's raw rows by curation outcome."""
    return raw_health.curation_counts(Export(spark, data_dir).raw_lines)
