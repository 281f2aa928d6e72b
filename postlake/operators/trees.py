"""Depths and subtree totals of comment trees, computed by pointer jumping in O(log depth) passes.

Each pass joins individual comments, so a whole tree is never collected in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.joins import lookup_join, union_all
from postlake.runtime.scratch import Snapshot, materialize


@dataclass(frozen=True)
class Forest:
    """Snapshots of each pass of :func:`resolve_roots`.

    In pass k a comment is either ``rooted``, with its top-level comment in ``up`` and its depth in
    ``distance``, or unresolved, with the ancestor exactly 2**k levels above it in ``up``.
    """

    passes: tuple[Snapshot, ...]

    @property
    def rooted(self) -> DataFrame:
        """Comments that resolve to a top-level comment."""
        return union_all(
            snapshot.rows.filter("rooted").drop("anchor") for snapshot in self.passes
        )

    @property
    def unrooted(self) -> DataFrame:
        """Replies whose ancestor chain has a missing parent or a cycle."""
        rooted_replies = self.rooted.filter(F.col("distance") > 0)
        return self.climbing(0).join(rooted_replies.select("id"), "id", "left_anti")

    def climbing(self, pass_index: int) -> DataFrame:
        """Return the comments that are still unresolved after pass ``pass_index``."""
        return self.passes[pass_index].rows.filter(~F.col("rooted"))


def _jump_pointers(snapshot: Snapshot) -> DataFrame:
    """Replace each unresolved comment's ancestor pointer with that ancestor's own pointer.

    The ancestor is either in the same pass or was resolved earlier, in which case it is the
    ``anchor`` of a comment resolved in this pass. Earlier passes therefore never need rereading.
    """
    pointers = snapshot.rows.select("post_id", "id", "up", "distance", "rooted")
    if "anchor" in snapshot.rows.columns:
        anchors = snapshot.rows.filter("rooted").select(
            "post_id", "anchor.id", "up", "anchor.distance", "rooted"
        )
        pointers = pointers.unionByName(anchors.distinct())
    ancestors = pointers.select(
        "post_id",
        F.col("id").alias("up"),
        F.struct("up", "distance", "rooted").alias("above"),
    )
    unresolved = snapshot.rows.filter(~F.col("rooted"))
    max_lookup_rows = snapshot.count + snapshot.measures["rooted"]
    updated_cols = {
        "anchor": F.struct(
            F.col("up").alias("id"), F.col("above.distance").alias("distance")
        ),
        "up": F.col("above.up"),
        "distance": F.col("distance") + F.col("above.distance"),
        "rooted": F.col("above.rooted"),
    }
    joined = lookup_join(
        unresolved, ancestors, ["post_id", "up"], lookup_rows=max_lookup_rows
    )
    return joined.withColumns(updated_cols).drop("above")


def resolve_roots(comments: DataFrame) -> Forest:
    """Resolve roots by following ``parent_id`` within each ``post_id``, using pointer doubling.

    IDs must be unique; extra columns are passed through. Comments with a missing ancestor are
    dropped. Tree depths are contiguous, so iteration stops once a pass resolves nothing: any
    remaining comments are in a cycle or descend from one.
    """
    is_top_level = F.col("parent_id").isNull()
    initial_cols = {
        "up": F.coalesce("parent_id", "id"),
        "distance": (~is_top_level).cast("int"),
        "rooted": is_top_level,
    }
    df = comments.withColumns(initial_cols).drop("parent_id")
    passes = []
    while True:
        snapshot = materialize(df, rooted=F.count_if("rooted"))
        passes.append(snapshot)
        if snapshot.measures["rooted"] in (0, snapshot.count):
            return Forest(tuple(passes))
        df = _jump_pointers(snapshot)


def subtree_totals(forest: Forest, value_col: str) -> DataFrame:
    """Compute ``children`` and subtree ``size``, ``total`` and ``height`` for each rooted ``id``.

    Any distance is a sum of distinct powers of two, so propagating totals upwards once per jump
    length counts each comment exactly once in every ancestor. This avoids enumerating all
    ancestor-descendant pairs.
    """

    def init_totals(snapshot: Snapshot) -> DataFrame:
        total = F.coalesce(value_col, F.lit(0)).alias("total")
        leaf_stats = map(F.expr, ["0L AS children", "1L AS size", "0 AS height"])
        return snapshot.rows.filter("rooted").select("id", total, *leaf_stats)

    # Each comment is only added at its longest jump, so the long jumps shuffle few rows. The
    # one-level jump runs last, so the final sum of ``sent`` is the number of direct children.
    totals = init_totals(forest.passes[-1])
    for pass_index in reversed(range(len(forest.passes) - 1)):
        self_and_ancestor = F.posexplode(F.array("id", "up")).alias("sent", "id")
        propagated = (
            totals.join(forest.climbing(pass_index).select("id", "up"), "id", "left")
            .select("size", "total", "height", self_and_ancestor)
            .filter(F.col("id").isNotNull())
        )
        initial_totals = init_totals(forest.passes[pass_index]).withColumnRenamed(
            "children", "sent"
        )
        totals = (
            propagated.unionByName(initial_totals)
            .groupBy("id")
            .agg(
                F.sum("sent").alias("children"),
                F.sum("size").alias("size"),
                F.sum("total").alias("total"),
                F.max(F.col("height") + F.col("sent") * 2**pass_index)
                .cast("int")
                .alias("height"),
            )
        )
    return totals
