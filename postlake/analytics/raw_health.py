"""Raw zone data quality checks. Input: raw lines with ``community``, ``ds`` and ``payload``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.json_text import json_type
from postlake.functions.times import day_folder
from postlake.operators.curation import has_creation_time, has_valid_score
from postlake.operators.parsing import (
    is_blank,
    is_malformed,
    is_record,
    explode_json_fields,
    parse_lines,
)


def landing_manifest(lines: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Return the path and non-blank line count of each community/date partition with data.

    The community name is appended directly to ``prefix``; for a zone written by this library, pass
    ``<root>/community=``.
    """
    path = F.format_string(
        "%s%s/%s", F.lit(prefix), "community", day_folder(F.col("ds"))
    )
    return (
        lines.filter(~is_blank())
        .groupBy("community", "ds")
        .agg(F.count("*").alias("record_count"))
        .select("community", "ds", path.alias("path"), "record_count")
    )


def landing_gaps(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Find date ranges in which a requested community has no well-formed records.

    Gaps are detected between consecutive landing dates. Each community gets a sentinel row one day
    after the last batch date, which closes trailing gaps without enumerating the missing dates.
    """
    min_ds, max_ds = (
        F.lit(day).cast("date") for day in lines.agg(F.min("ds"), F.max("ds")).first()
    )
    requested = requests.select("community").distinct()
    landing_dates = (
        parse_lines(lines)
        .filter(is_record())
        .groupBy("community", "ds")
        .count()
        .join(requested, "community")
        .select("community", "ds")
        .union(requested.select("community", F.date_add(max_ds, 1)))
    )
    previous_ds = F.lag("ds").over(Window.partitionBy("community").orderBy("ds"))
    return (
        landing_dates.select(
            "community",
            F.coalesce(F.date_add(previous_ds, 1), min_ds).alias("gap_start"),
            F.date_sub("ds", 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") > 0)
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Report counts and first/last batch dates per top-level field and type in JSON objects."""
    return (
        explode_json_fields(lines, "ds")
        .groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count_distinct("ds").alias("batch_count"),
        )
    )


def line_counts(parsed: DataFrame) -> DataFrame:
    """Count well-formed, malformed and blank lines per partition of the parsed input."""
    return parsed.groupBy("ds", "community").agg(
        F.count_if(is_record()).alias("record_count"),
        F.count_if(is_malformed()).alias("dead_count"),
        F.count_if(~is_record() & ~is_malformed()).alias("blank_count"),
    )


def curation_counts(lines: DataFrame) -> DataFrame:
    """Count each batch's non-blank lines as curated or dropped, broken down by drop reason."""
    outcome = (
        F.when(is_blank(), "blank")
        .when(~is_record(), "malformed")
        .when(~has_valid_score(), "bad_score")
        .when(~has_creation_time(), "no_created")
        .otherwise("usable")
    )
    classified = (
        parse_lines(lines)
        .select(
            "ds", "payload", "record", "record.id", "record.score", "record.created_utc"
        )
        .select("ds", "id", outcome.alias("fate"))
    )
    is_usable = F.col("fate") == "usable"
    raw_count = F.count_if(F.col("fate") != "blank")
    # Wrap the id in a struct so that null counts as one distinct value.
    curated_count = F.count_distinct(F.when(is_usable, F.struct("id")))
    return classified.groupBy("ds").agg(
        raw_count.alias("raw_count"),
        *(
            F.count_if(F.col("fate") == name).alias(f"{name}_count")
            for name in ("malformed", "bad_score", "no_created")
        ),
        (F.count_if(is_usable) - curated_count).alias("duplicate_count"),
        curated_count.alias("curated_count"),
        (raw_count - curated_count).alias("dropped_count"),
        F.when(raw_count == 0, "empty").otherwise("ok").alias("status"),
    )
