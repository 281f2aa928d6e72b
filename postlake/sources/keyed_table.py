"""Atomic merge-on-read upserts for Parquet, with write cost proportional to batch size.

Plain Parquet has no MERGE, and overwriting a directory while reading it destroys the data. Each
batch is therefore written as a new segment under ``data``, and a small commit file then lists the
table's segments. Reads anti-join the base segment against the later delta segments. Once the deltas
grow too many or too large, all segments are compacted into one. Segments not listed in the commit
are never read.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.operators.joins import can_broadcast, lookup_join
from postlake.operators.merge import delete_matching, keep_latest_batch
from postlake.runtime import files
from postlake.runtime.scratch import ManagedFolder, Snapshot, write_snapshot
from postlake.runtime.state import SavedState
from postlake.sources.clustered import (
    bucket_count,
    read_bucketed_table,
    save_bucketed_table,
    should_bucket,
)

# Compact when the delta segments exceed this count, or this fraction of the base segment's rows.
MAX_CHANGE_PARTS = 32
COMPACTION_RATIO = 0.2

CommitMetadata = dict[str, Any]

# Temp views registered in each session: view name -> (table root, selected columns).
_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, Sequence[str]]]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class Segment:
    """One data directory of a table; ``buckets`` is 1 unless it is bucketed by key."""

    name: str
    rows: int
    buckets: int = 1


def _get_segments(commit: SavedState) -> list[Segment]:
    return [Segment(**part) for part in commit.value.get("parts", [])]


def _exceeds_compaction_threshold(rows: int, beside: Segment) -> bool:
    return rows > COMPACTION_RATIO * beside.rows and not can_broadcast(rows)


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table under ``root`` that supports upserts by key.

    Set ``repeats`` if a batch may contain duplicate keys. If ``required`` names a column, a row
    with a null in that column is a tombstone that deletes its key.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    sort_by: Sequence[str] = ()
    repeats: bool = False
    required: str | None = None

    def parts(self) -> list[Segment]:
        """Return the segments in the latest commit, oldest first."""
        return _get_segments(self._commit())

    def note(self) -> CommitMetadata:
        """Return the commit metadata saved by writers, with the latest value for each key."""
        return self._commit().value.get("note", {})

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        return self._merge(self.parts())

    def register(self, name: str, columns: Sequence[str]) -> None:
        """Register ``columns`` as temp view ``name``, refreshed on each upsert in this session."""
        self.read().select(*columns).createOrReplaceTempView(name)
        _views.setdefault(self.spark, {})[name] = (self.root, columns)

    def matching(self, batch: DataFrame, batch_size: int) -> DataFrame:
        """Return current rows with keys in ``batch``. A small batch avoids shuffling the table."""
        hot_keys = None if self.repeats else []
        return lookup_join(
            self.read(),
            batch,
            self.keys,
            "left_semi",
            lookup_rows=batch_size,
            hot=hot_keys,
        )

    def candidates(self, batch: DataFrame, batch_size: int | None = None) -> DataFrame:
        """Return the :meth:`matching` rows, or all rows if filtering is not worth the cost.

        Filtering is skipped only for a small table or a large batch, so a small batch yields a
        small result.
        """
        parts = self.parts()
        if can_broadcast(sum(part.rows for part in parts)):
            return self._merge(parts)
        if batch_size is None:
            batch_size = batch.count()
        if _exceeds_compaction_threshold(batch_size, beside=parts[0]):
            return self._merge(parts)
        return self.matching(batch, batch_size)

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populating it with ``rows``."""
        commit = self._commit()
        if commit.number:
            return
        with ExitStack() as rollback:
            parts = (
                [] if rows is None else [self._write_base(rows, rows.count(), rollback)]
            )
            rollback.pop_all()
        self._publish(commit, parts, {})

    @contextmanager
    def upserting(
        self, rows: DataFrame, note: CommitMetadata | None = None, rewrite: bool = False
    ) -> Iterator[Snapshot]:
        """Stage ``rows``, yield the staged snapshot, and commit if the block succeeds.

        The commit atomically replaces all rows with matching keys and saves the ``note`` metadata,
        which the block may add to. Any failure before the commit leaves the table unchanged and
        deletes the staged files. ``rewrite`` forces compaction, so the replaced rows are absent
        from the table's active files.
        """
        commit = self._commit()
        parts = _get_segments(commit)
        with ExitStack() as rollback:
            batch = write_snapshot(rows.to(self.schema), self._new_folder(rollback))
            yield batch
            if batch.count:
                parts.append(Segment(batch.folder.name, batch.count))
                base = parts[0]
                delta_rows = sum(part.rows for part in parts[1:])
                if (
                    rewrite
                    or _exceeds_compaction_threshold(delta_rows, beside=base)
                    or len(parts) > 1 + MAX_CHANGE_PARTS
                ):
                    parts = [
                        self._write_base(
                            self._merge(parts), base.rows + delta_rows, rollback
                        )
                    ]
                rollback.pop_all()
        self._publish(commit, parts, note or {})

    def upsert(
        self, rows: DataFrame, note: CommitMetadata | None = None, rewrite: bool = False
    ) -> int:
        """Atomically upsert ``rows``, replacing all rows with their keys; return the batch size."""
        with self.upserting(rows, note, rewrite) as batch:
            return batch.count

    def unused_folders(self) -> list[str]:
        """Return data directories not referenced by the latest commit. Call only between loads."""
        active = {part.name for part in self.parts()}
        data_dir = f"{self.root}/data"
        return [
            f"{data_dir}/{name}"
            for name in files.list_folders(self.spark, data_dir)
            if name not in active
        ]

    def _commit(self) -> SavedState:
        return SavedState.load(self.spark, f"{self.root}/versions")

    def _publish(
        self, commit: SavedState, parts: list[Segment], note: CommitMetadata
    ) -> None:
        commit.update(
            {
                "parts": list(map(asdict, parts)),
                "note": commit.value.get("note", {}) | note,
            }
        )
        for name, (root, columns) in list(_views.get(self.spark, {}).items()):
            if root == self.root:
                self.register(name, columns)

    def _new_folder(self, rollback: ExitStack) -> ManagedFolder:
        folder = ManagedFolder(self.spark, f"{self.root}/data", "part")
        rollback.callback(folder.remove)
        return folder

    def _scan(self, part: Segment) -> DataFrame:
        path = f"{self.root}/data/{part.name}"
        if part.buckets > 1:
            return read_bucketed_table(
                self.spark, part.name, path, self.schema, self.keys, part.buckets
            )
        return self._read_plain([part])

    def _read_plain(self, parts: list[Segment]) -> DataFrame:
        paths = (f"{self.root}/data/{part.name}" for part in parts)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merge(self, parts: list[Segment]) -> DataFrame:
        if not parts:
            return files.empty_dataframe(self.spark, self.schema)
        base, *deltas = parts
        rows = self._scan(base)
        if deltas:
            delta_rows = sum(part.rows for part in deltas)
            segment_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
            commit_order = F.array_position(
                F.lit([part.name for part in deltas]), segment_name
            )
            delta_df = self._read_plain(deltas).withColumn("_part", commit_order)
            hot_keys = None if self.repeats and base.buckets == 1 else []
            unchanged_df = delete_matching(
                rows, delta_df, self.keys, delta_rows, hot_keys
            )
            if len(deltas) > 1:
                delta_df = keep_latest_batch(delta_df, self.keys, "_part", delta_rows)
            rows = unchanged_df.unionByName(delta_df.drop("_part"))
        return rows.dropna(subset=self.required) if self.required else rows

    def _write_base(
        self, rows: DataFrame, max_rows: int, rollback: ExitStack
    ) -> Segment:
        folder = self._new_folder(rollback)
        rows = rows.to(self.schema)
        if not should_bucket(rows, self.keys, max_rows):
            sorted_df = (
                rows.sortWithinPartitions(*self.sort_by) if self.sort_by else rows
            )
            return Segment(folder.name, write_snapshot(sorted_df, folder).count)
        num_buckets = bucket_count(max_rows)
        sort_by = self.sort_by or self.keys
        save_bucketed_table(
            rows, folder.name, folder.path, self.keys, sort_by, num_buckets
        )
        return Segment(folder.name, self.spark.table(folder.name).count(), num_buckets)
