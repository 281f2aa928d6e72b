"""Join the post and comment streams to find comments written in a post's first hour."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.times import HOUR_SECONDS
from postlake.operators.joins import lookup_join
from postlake.operators.merge import delete_matching, select_upserts
from postlake.operators.normalize import drop_stubs
from postlake.operators.ranking import first_per_key
from postlake.runtime.scratch import Snapshot, held
from postlake.schemas import DOUBLE, STRING, TIMESTAMP, struct
from postlake.sources.keyed_table import KeyedTable
from postlake.streaming.delivery import StreamingJob

EARLY_SECONDS = HOUR_SECONDS

_SIGHTING_SCHEMA = struct(post_id=STRING, fetched_at=TIMESTAMP, created_utc=DOUBLE)
_POST_SCHEMA = struct(_SIGHTING_SCHEMA, community=STRING)
_COMMENT_SCHEMA = struct(_SIGHTING_SCHEMA, comment_id=STRING)
_MATCH_SCHEMA = struct(
    comment_id=STRING, post_id=STRING, community=STRING, delay_seconds=DOUBLE
)


def _upsert_or_delete(table: KeyedTable, comments: Snapshot, condition: Column) -> None:
    """Upsert the ``comments`` that satisfy ``condition`` into ``table`` and delete the rest from it."""
    existing_keys = table.matching(comments.rows, comments.count).select("comment_id")
    changes = comments.rows.filter(condition).unionByName(
        existing_keys, allowMissingColumns=True
    )
    table.upsert(first_per_key(changes, ["comment_id"], [F.asc_nulls_last("post_id")]))


class EarlyComments(StreamingJob):
    """Finds comments written within an hour of their post, regardless of which arrives first.

    Each post and comment is represented by its earliest sighting, which can arrive late and
    invalidate a match. A stream-stream join cannot retract rows, so this job stores the earliest
    sightings and evaluates only the comments a micro-batch affects: those in the batch and those
    ``waiting`` for one of its posts. The full comments table is scanned only when a batch changes
    an existing post.
    """

    post_columns = ("id", "community", "created_utc", "fetched_at")
    comment_columns = ("id", "post_id", "is_stub", "created_utc", "fetched_at")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.posts = KeyedTable(spark, f"{self.root}/posts", _POST_SCHEMA, ["post_id"])
        self.comments = KeyedTable(
            spark, f"{self.root}/comments", _COMMENT_SCHEMA, ["comment_id"]
        )
        self.waiting = replace(
            self.comments, root=f"{self.root}/waiting", required="post_id"
        )
        self.matches = KeyedTable(
            spark,
            f"{self.root}/matches",
            _MATCH_SCHEMA,
            ["comment_id"],
            required="delay_seconds",
        )

    def prepare(
        self, post_sightings: DataFrame, comment_sightings: DataFrame
    ) -> DataFrame:
        posts = post_sightings.select(*self.post_columns).withColumnRenamed(
            "id", "post_id"
        )
        comments = drop_stubs(comment_sightings.select(*self.comment_columns))
        combined = posts.unionByName(
            comments.withColumnRenamed("id", "comment_id"), allowMissingColumns=True
        )
        return combined.dropna(subset="created_utc")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_size = batch_df.count()
        is_post = F.col("comment_id").isNull()

        def select_earliest_upserts(
            table: KeyedTable, incoming: DataFrame
        ) -> DataFrame:
            stored = table.candidates(incoming, batch_size)
            return select_upserts(stored, incoming, table.keys, ["fetched_at"], F.asc)

        # Commit the sightings last so that a replayed batch can still detect what changed.
        with (
            self.posts.upserting(
                select_earliest_upserts(self.posts, batch_df.filter(is_post))
            ) as posts,
            self.comments.upserting(
                select_earliest_upserts(self.comments, batch_df.filter(~is_post))
            ) as comments,
            held(self._affected(posts, comments)) as affected,
            held(self._with_posts(affected, posts)) as enriched,
        ):
            _upsert_or_delete(
                self.matches, enriched, F.col("delay_seconds").between(0, EARLY_SECONDS)
            )
            _upsert_or_delete(self.waiting, enriched, F.col("delay_seconds").isNull())

    def _affected(self, posts: Snapshot, comments: Snapshot) -> DataFrame:
        """Return the changed ``comments`` plus stored comments to re-evaluate for the changed ``posts``."""
        superseded = self.posts.matching(posts.rows, posts.count)
        modified = superseded.join(
            posts.rows, ["post_id", "created_utc", "community"], "left_anti"
        )
        candidates = (self.waiting if modified.isEmpty() else self.comments).read()
        affected = lookup_join(
            candidates, posts.rows, ["post_id"], "left_semi", lookup_rows=posts.count
        )
        unchanged = delete_matching(
            affected, comments.rows, ["comment_id"], comments.count, hot=[]
        )
        return comments.rows.unionByName(unchanged)

    def _with_posts(self, comments: Snapshot, changed_posts: Snapshot) -> DataFrame:
        """Join posts to add ``community`` and ``delay_seconds``, both null until the post arrives."""
        stored = self.posts.candidates(comments.rows, comments.count)
        unchanged = delete_matching(
            stored, changed_posts.rows, ["post_id"], changed_posts.count, hot=[]
        )
        posts = unchanged.unionByName(changed_posts.rows).select(
            "post_id", "community", F.col("created_utc").alias("posted_utc")
        )
        estimated_rows = comments.count + changed_posts.count
        joined = lookup_join(
            comments.rows, posts, ["post_id"], "left", lookup_rows=estimated_rows
        )
        return joined.withColumn(
            "delay_seconds", F.col("created_utc") - F.col("posted_utc")
        )

    def result(self) -> DataFrame:
        return self.matches.read()
