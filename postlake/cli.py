"""The command line: one command per job, for a scheduler or a shell to call.

A command exits with 1 if a batch was empty, missing or rejected, for the scheduler to see.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.jobs.archive import RawArchive, run_archive
from postlake.jobs.crawl import RawCatalog
from postlake.jobs.daily import run_backfill, run_day
from postlake.jobs.deletions import run_deletions
from postlake.jobs.handover import DailyStages
from postlake.jobs.load import run_comment_load, run_database_load, run_load
from postlake.jobs.report import run_report
from postlake.jobs.transform import EmptyInputError, run_transform
from postlake.plans.directory import all_queries
from postlake.runtime.files import list_folders
from postlake.runtime.session import build_session
from postlake.sources.database import Database
from postlake.sources.export import Export
from postlake.sources.lake import Lake
from postlake.streaming.upsert import IncrementalUpsert, read_raw_line_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100
_FAILURE_STATUSES = ("empty", "missing", "rejected")
_DATE_OPTION = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS: dict[str, dict[str, Any]] = {
    "--export": {"required": True, "help": "folder of the exported Parquet tables"},
    "--lake": {
        "required": True,
        "help": "root of the raw zone, curated zone and warehouse",
    },
    "--date": {"required": True, "help": "the batch date", **_DATE_OPTION},
    "--first": {"required": True, "help": "the first batch date", **_DATE_OPTION},
    "--last": {"required": True, "help": "the last batch date", **_DATE_OPTION},
    "--run-date": {
        "help": "the date to run as (default: today in UTC)",
        **_DATE_OPTION,
    },
    "--community-field": {
        "default": "community",
        "help": "the records' name for the community",
    },
    "--database": {
        "type": Path,
        "help": "JSON file with a JDBC url and optional properties",
    },
    "--table": {"default": "posts", "help": "the table's name (default: posts)"},
    "--retry-rejected": {
        "action": "store_true",
        "help": "also run the days that were rejected",
    },
    "--age": {
        "type": int,
        "default": 30,
        "help": "days after which to archive (default: 30)",
    },
    "--every": {"help": "keep looking for files at this interval, such as '5 minutes'"},
    "--output": {
        "help": "write Parquet to this new folder instead of printing the first rows"
    },
    "paths": {"nargs": "+", "help": "folders or files of a raw zone"},
    "dates": {"nargs": "+", "help": "the batch dates", **_DATE_OPTION},
    "view": {"help": "the name to register in the catalog"},
    "folder": {"help": "a new folder for the report's tables"},
    "statement": {"help": "Spark SQL over posts, comments and any crawled view"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of the names below",
    },
}


def _print_outcomes(outcomes: Sequence[Any]) -> int:
    for outcome in outcomes:
        print(json.dumps(asdict(outcome) | {"status": outcome.status}, default=str))
    return int(any(outcome.status in _FAILURE_STATUSES for outcome in outcomes))


def _write_or_show(df: DataFrame, output_path: str | None = None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=80)
    return 0


def _resolve_run_date(args: Arguments) -> dt.date:
    return args.run_date or dt.datetime.now(dt.timezone.utc).date()


def seed(spark: SparkSession, args: Arguments) -> int:
    """Start the warehouse from an export's stored posts, unless it exists."""
    Lake(spark, args.lake).warehouse.seed(Export(spark, args.export).stored_posts)
    return 0


def daily(spark: SparkSession, args: Arguments) -> int:
    """Extract, transform and load one batch date."""
    export = Export(spark, args.export)
    sources = export.source_posts, export.listing_requests
    return _print_outcomes(
        [run_day(*sources, args.lake, args.date, _resolve_run_date(args))]
    )


def backfill(spark: SparkSession, args: Arguments) -> int:
    """Run the daily job for a range of batch dates, skipping those that are done."""
    export = Export(spark, args.export)
    sources = export.source_posts, export.listing_requests
    dates = args.first, args.last, _resolve_run_date(args)
    outcomes = run_backfill(
        *sources, args.lake, *dates, retry_rejected=args.retry_rejected
    )
    return _print_outcomes(outcomes)


def extract(spark: SparkSession, args: Arguments) -> int:
    """Land one batch date's hot posts in the raw zone and save their manifest."""
    export = Export(spark, args.export)
    stages = DailyStages(spark, args.lake)
    manifest = stages.extract(export.source_posts, export.listing_requests, [args.date])
    partition_count, record_count = manifest.agg(
        F.count("*"), F.zeroifnull(F.sum("record_count"))
    ).first()
    manifest_path = stages.manifests.path(args.date)
    print(
        json.dumps(
            {
                "manifest": manifest_path,
                "folders": partition_count,
                "records": record_count,
            }
        )
    )
    return int(not partition_count)


def transform(spark: SparkSession, args: Arguments) -> int:
    """Curate the folders in one batch date's saved manifest, and save the result."""
    return _print_outcomes(
        DailyStages(spark, args.lake).transform([args.date], _resolve_run_date(args))
    )


def load(spark: SparkSession, args: Arguments) -> int:
    """Upsert one batch date's saved transform result into the warehouse, unless it is there."""
    return _print_outcomes([DailyStages(spark, args.lake).load(args.date)])


def curate(spark: SparkSession, args: Arguments) -> int:
    """Curate any raw files, replacing the snapshot of each batch date among them."""
    zone = Lake(spark, args.lake).curated
    batches = run_transform(
        spark, args.paths, zone.root, _resolve_run_date(args), args.community_field
    )
    return _print_outcomes(batches)


def upsert(spark: SparkSession, args: Arguments) -> int:
    """Upsert any curated days into the warehouse, or into a table of an SQL database."""
    lake = Lake(spark, args.lake)
    if not args.database:
        return _print_outcomes(run_load(lake.warehouse, lake.curated, args.dates))
    database = Database(spark, **json.loads(args.database.read_text(encoding="utf-8")))
    return _print_outcomes(
        run_database_load(database, args.table, lake.curated, args.dates)
    )


def comments(spark: SparkSession, args: Arguments) -> int:
    """Upsert an export's comments into the warehouse, the latest fetch winning."""
    source_comments = Export(spark, args.export).source_comments
    changed_count = run_comment_load(Lake(spark, args.lake).warehouse, source_comments)
    print(json.dumps({"changed_comments": changed_count}))
    return 0


def follow(spark: SparkSession, args: Arguments) -> int:
    """Curate and upsert the raw zone's new files as a stream."""
    lake = Lake(spark, args.lake)
    state_path = f"{lake.root}/follow"
    job = IncrementalUpsert(
        spark, state_path, lake.warehouse, args.run_date, args.community_field
    )
    job.start(
        read_raw_line_stream(spark, lake.raw.root), every=args.every
    ).awaitTermination()
    return 0


def crawl(spark: SparkSession, args: Arguments) -> int:
    """Add the raw zone's new folders and fields to a view that is saved with the lake."""
    lake = Lake(spark, args.lake)
    catalog = RawCatalog(spark, f"{lake.root}/catalog", args.view)
    partition_count = catalog.crawl(lake.raw)
    columns = {field.column: field.field_type for field in catalog.fields()}
    print(json.dumps({"new_folders": partition_count, "columns": columns}))
    return 0


def archive(spark: SparkSession, args: Arguments) -> int:
    """Archive the raw zone's old days in compact files."""
    lake = Lake(spark, args.lake)
    raw_archive = RawArchive(spark, f"{lake.root}/archive")
    print(
        json.dumps(
            {
                "archived_lines": run_archive(
                    lake.raw, raw_archive, _resolve_run_date(args), args.age
                )
            }
        )
    )
    return 0


def forget(spark: SparkSession, args: Arguments) -> int:
    """Remove the names of deleted accounts from the snapshots and the warehouse."""
    source_posts = Export(spark, args.export).source_posts
    print(
        json.dumps(
            {"changed_rows": run_deletions(Lake(spark, args.lake), source_posts)}
        )
    )
    return 0


def report(spark: SparkSession, args: Arguments) -> int:
    """Write the standing report on the warehouse and print its summary."""
    Lake(spark, args.lake).warehouse.register()
    return _write_or_show(
        run_report(spark, "posts", args.folder).orderBy("report_part", "place")
    )


def sql(spark: SparkSession, args: Arguments) -> int:
    """Run an SQL statement on the warehouse and the crawled raw zone."""
    lake = Lake(spark, args.lake)
    lake.warehouse.register()
    for view in list_folders(spark, f"{lake.root}/catalog"):
        if view.lower() in args.statement.lower():
            RawCatalog(spark, f"{lake.root}/catalog", view).register()
    return _write_or_show(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: Arguments) -> int:
    """Run a ready-made query on an export."""
    return _write_or_show(all_queries()[args.name](spark, args.export), args.output)


_COMMANDS: dict[Callable[[SparkSession, Arguments], int], list[str]] = {
    seed: ["--export", "--lake"],
    daily: ["--export", "--lake", "--date", "--run-date"],
    backfill: [
        "--export",
        "--lake",
        "--first",
        "--last",
        "--run-date",
        "--retry-rejected",
    ],
    extract: ["--export", "--lake", "--date"],
    transform: ["--lake", "--date", "--run-date"],
    load: ["--lake", "--date"],
    curate: ["paths", "--lake", "--run-date", "--community-field"],
    upsert: ["dates", "--lake", "--database", "--table"],
    comments: ["--export", "--lake"],
    follow: ["--lake", "--every", "--run-date", "--community-field"],
    crawl: ["view", "--lake"],
    archive: ["--lake", "--run-date", "--age"],
    forget: ["--export", "--lake"],
    report: ["folder", "--lake"],
    sql: ["statement", "--lake", "--output"],
    query: ["name", "--export", "--output"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_help = "\n".join(
        f"{name:28} {func.__doc__}" for name, func in all_queries().items()
    )
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__,
            help=func.__doc__,
            description=func.__doc__,
            epilog=query_help if func is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=func)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postlake").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args)
    except EmptyInputError as error:
        log.error("%s", error)
        return 1
