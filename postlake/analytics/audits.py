"""Audits that reconcile the warehouse with staged and raw data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import digest
from postlake.operators.conform import is_within_limits, violations
from postlake.operators.curation import filter_valid_posts
from postlake.operators.joins import can_broadcast, lookup_join
from postlake.operators.parsing import parse_lines, select_records
from postlake.schemas import DOUBLE, POST_CONTENT, RAW_POST


def find_limit_violations(staged: DataFrame) -> DataFrame:
    """List each staged row's columns that exceed the warehouse limits, in characters and bytes."""
    return staged.select(
        "ds",
        "id",
        "extracted_at",
        violations().alias("char_violations"),
        violations(F.octet_length).alias("byte_violations"),
        is_within_limits().alias("fits"),
    )


def _content_digest() -> Column:
    """Hash a post's content for equality checks. Adding zero normalizes -0.0 to 0.0."""
    values = [
        (
            (F.col(name) + 0.0).alias(name)
            if RAW_POST[name].dataType == DOUBLE
            else F.col(name)
        )
        for name in POST_CONTENT
    ]
    return digest(F.to_json(F.struct(*values)))


def audit_batch_loads(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Dry-run each batch load independently against ``stored``, whose ids must be unique.

    Rows are compared by digest to avoid shuffling text. If ``staged`` is small enough to broadcast,
    a semi join prefilters the warehouse so that it is not shuffled.
    """
    staged_count, candidates = staged.count(), stored
    if can_broadcast(staged_count):
        candidates = lookup_join(
            stored, staged, ["id"], "left_semi", lookup_rows=staged_count
        )
    existing = candidates.select(
        "id",
        F.col("extracted_at").alias("stored_at"),
        _content_digest().alias("stored_content"),
    )
    incoming = staged.select(
        "ds", "id", "extracted_at", _content_digest().alias("content")
    )
    change_type = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("stored_content").isNull(), "new")
        .when(F.col("extracted_at") < F.col("stored_at"), "older")
        .when(F.col("content") == F.col("stored_content"), "equal")
        .otherwise("changed")
    )
    replaced_id = F.when(F.col("stored_content").isNotNull(), F.col("id"))
    stored_count = stored.agg(F.count("*")).scalar()
    return (
        lookup_join(incoming, existing, ["id"], "left", lookup_rows=staged_count)
        .withColumn("effect", change_type)
        .groupBy("ds")
        .agg(
            F.count("*").alias("staged_rows"),
            *(
                F.count_if(F.col("effect") == name).alias(f"{name}_rows")
                for name in ("null_id", "new", "older", "equal", "changed")
            ),
            F.count_distinct(replaced_id).alias("deleted_rows"),
        )
        .withColumn(
            "rows_after", stored_count - F.col("deleted_rows") + F.col("staged_rows")
        )
    )


def reconcile_raw_with_warehouse(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare warehouse posts with their latest raw version and count by community and status.

    The status is ``missing`` (not in the warehouse), ``no_raw`` (no raw version), ``stale``,
    ``current`` or ``ahead``.
    """
    latest_raw = (
        filter_valid_posts(
            select_records(parse_lines(lines), F.col("community").alias("folder"))
        )
        .dropna(subset=["id", "extracted_at"])
        .groupBy("id")
        .agg(
            F.max("extracted_at").alias("raw_version"), F.min("folder").alias("folder")
        )
    )
    existing = stored.select(
        "id", "community", "extracted_at", F.lit(True).alias("is_stored")
    )
    stored_version = F.col("extracted_at")
    raw_version = F.col("raw_version")
    status = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(raw_version.isNull(), "no_raw")
        .when(stored_version > raw_version, "ahead")
        .when(stored_version == raw_version, "current")
        .otherwise("stale")
    )
    return (
        existing.join(latest_raw, "id", "full")
        .groupBy(
            F.coalesce("community", "folder").alias("community"), status.alias("status")
        )
        .agg(F.count("*").alias("post_count"))
    )
