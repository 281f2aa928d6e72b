"""Propagate account deletions to the curated snapshots and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import DELETED_AUTHOR, default_author
from postlake.operators.joins import lookup_join
from postlake.operators.ranking import get_latest_sightings
from postlake.runtime.scratch import ManagedFolder, Snapshot, held, write_snapshot
from postlake.runtime.state import SavedState, save_report
from postlake.sources.export import batch_dates
from postlake.sources.lake import Lake

WAREHOUSE = "warehouse"


def orphaned_posts(sightings: DataFrame) -> DataFrame:
    """Return the ``id`` of each post whose latest sighting has a deleted author."""
    latest = get_latest_sightings(sightings.select("id", "fetched_at", "author"), "id")
    return latest.filter(default_author(F.col("author")) == DELETED_AUTHOR).select("id")


def _find_unredacted_posts(posts: DataFrame, orphans: Snapshot) -> DataFrame:
    unredacted = posts.filter(~F.col("author").eqNullSafe(DELETED_AUTHOR))
    return lookup_join(
        unredacted, orphans.rows, ["id"], "left_semi", lookup_rows=orphans.count
    )


def _load_correction_state(lake: Lake) -> SavedState:
    return SavedState.load(lake.spark, f"{lake.root}/corrections/state")


def _commit_pending_corrections(lake: Lake) -> None:
    """Overwrite curated partitions with their staged corrections, if any are pending."""
    state = _load_correction_state(lake)
    if pending := state.value.get("waiting"):
        lake.curated.replace_folders(
            lake.spark.read.parquet(f"{lake.root}/corrections/{pending}")
        )
        state.update({"waiting": None})


def _redact_snapshots(lake: Lake, orphans: Snapshot) -> dict[str, int]:
    """Rewrite only the partitions that contain an author name to redact.

    Corrected rows are staged in the lake before any partition is modified, so the next run can
    complete an interrupted rewrite.
    """
    _commit_pending_corrections(lake)
    partition = F.struct("ds", *lake.curated.split_by).alias("folder")
    with held(
        _find_unredacted_posts(lake.curated.read(), orphans)
        .groupBy("ds", partition)
        .count()
    ) as stale:
        if not stale.count:
            return {}
        posts = lake.curated.read(batch_dates(stale.rows)).select("*", partition)
        posts = lookup_join(
            posts, stale.rows, ["folder"], "left_semi", lookup_rows=stale.count
        )
        replacements = orphans.rows.withColumn("stand_in", F.lit(DELETED_AUTHOR))
        posts = lookup_join(
            posts, replacements, ["id"], "left", lookup_rows=orphans.count
        )
        corrected = posts.withColumn("author", F.coalesce("stand_in", "author"))

        staging_dir = ManagedFolder(lake.spark, f"{lake.root}/corrections", "rows")
        write_snapshot(corrected.drop("folder", "stand_in"), staging_dir)
        _load_correction_state(lake).update({"waiting": staging_dir.name})
        _commit_pending_corrections(lake)
        staging_dir.remove()
        counts = stale.rows.groupBy("ds").sum("count").collect()
    return {str(day): count for day, count in sorted(counts)}


def _redact_warehouse(lake: Lake, orphans: Snapshot) -> int:
    """Redact authors by rewriting the table; a plain upsert would leave names in older files."""
    table = lake.warehouse.post_table
    with held(_find_unredacted_posts(table.read(), orphans).select("id")) as stale:
        posts = table.matching(stale.rows, stale.count)
        table.upsert(posts.withColumn("author", F.lit(DELETED_AUTHOR)), rewrite=True)
        return stale.count


def run_deletions(lake: Lake, sightings: DataFrame) -> dict[str, int]:
    """Redact the author in every curated and warehouse row of the :func:`orphaned_posts`.

    No rows are dropped; other columns and the author's other posts are unchanged. Returns updated
    row counts for each affected snapshot, keyed by date, and for the ``warehouse``. The counts are
    also appended to ``<lake>/deletion_reports``. Redaction is idempotent.
    """
    with held(orphaned_posts(sightings)) as orphans:
        counts = _redact_snapshots(lake, orphans) | {
            WAREHOUSE: _redact_warehouse(lake, orphans)
        }
    rows = (
        {"held_in": location, "changed_rows": count}
        for location, count in counts.items()
    )
    save_report(lake.spark, f"{lake.root}/deletion_reports", rows)
    return counts
