"""Community detection using a parallel version of the Louvain method (Blondel et al., 2008).

The method maximises modularity: the fraction of edge weight within clusters minus the fraction
expected by chance. Unlike plain label propagation, it keeps a few hubs from spreading one label
across the whole graph.

Each of the many passes produces a new node table. These tables use shuffle joins, since
broadcasting would send every one through the driver. Only the few lookup rows for hubs and very
large clusters are broadcast, which keeps their edges and members from skewing partitions.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.components import relabel
from postlake.operators.joins import (
    Join,
    can_have_hot_keys,
    find_hot_keys,
    lookup_join,
    repeated_join,
)
from postlake.runtime.scratch import Snapshot, held, materialize


def _detect_hot_keys(table: Snapshot, key: str) -> list[int]:
    return find_hot_keys(table.rows, [key]) if can_have_hot_keys(table.count) else []


@dataclass(frozen=True)
class _GraphLevel:
    """One Louvain level, with edges stored in both directions and each node in its own cluster.

    ``hubs`` holds the hot key hashes, which apply to both ``src`` and ``dst``.
    """

    edges: Snapshot
    nodes: Snapshot
    hubs: list[int]

    @classmethod
    def of(cls, edges: DataFrame) -> _GraphLevel:
        merged = materialize(
            edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
            total=F.sum("weight"),
            inside=F.sum(
                F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
            ),
        )
        nodes = (
            merged.rows.groupBy(F.col("src").alias("node"))
            .agg(F.sum("weight").cast("double").alias("degree"))
            .withColumn("label", F.col("node"))
        )
        sum_squares = F.sum(F.col("degree") ** 2)
        return cls(
            merged,
            materialize(nodes, squares=sum_squares),
            _detect_hot_keys(merged, "src"),
        )

    @property
    def ties(self) -> DataFrame:
        """Edges between distinct nodes, with the source node's ``degree``.

        A zero-weight self-loop is added to each node so its current cluster is always a candidate.
        """
        degrees = self.nodes.rows.select(F.col("node").alias("src"), "degree")
        edges = self.edges.rows.filter(F.col("src") != F.col("dst"))
        loops = degrees.withColumns({"dst": F.col("src"), "weight": F.lit(0)})
        return lookup_join(
            edges, degrees, ["src"], hot=self.hubs, shuffle=True
        ).unionByName(loops)

    @property
    def weight(self) -> float:
        return self.edges.measures["total"]

    def modularity(
        self, internal_weight: int = 0, squared_volumes: float = 0.0
    ) -> float:
        """Return modularity given the increases in intra-cluster weight and squared volumes."""
        internal_weight += self.edges.measures["inside"]
        squared_volumes += self.nodes.measures["squares"]
        return internal_weight / self.weight - squared_volumes / self.weight**2


def _move_nodes(
    level: _GraphLevel, join_edges: Join, nodes: Snapshot, can_move: Column | None
) -> Snapshot:
    """Move nodes to the neighbouring cluster with the highest modularity gain.

    Neighbours moving simultaneously could swap clusters indefinitely, so only nodes matching
    ``can_move`` are moved. Pass None while all clusters are singletons: any node may then move, but
    only towards a higher-degree node, with ties broken by hash.
    """
    if can_move is None:
        members = nodes.rows.withColumn("volume", F.col("degree"))
        has_higher_degree = F.col("volume") > F.col("degree")
        wins_tie = (F.col("volume") == F.col("degree")) & (
            F.xxhash64("dst") > F.xxhash64("src")
        )
        can_move = has_higher_degree | wins_tie
    else:
        volumes = nodes.rows.groupBy("label").agg(F.sum("degree").alias("volume"))
        hot_keys = _detect_hot_keys(nodes, "label")
        members = lookup_join(
            nodes.rows, volumes, ["label"], hot=hot_keys, shuffle=True
        )
    candidates = join_edges(
        members.select(F.col("node").alias("dst"), "label", "volume")
    )

    candidate_cols = ["degree", "label", "volume"]
    is_self_loop = F.col("src") == F.col("dst")
    volume_without_node = F.col("volume") - F.col("own") * F.col("degree")
    gain = F.col("weight") - F.col("degree") * volume_without_node / level.weight
    return materialize(
        candidates.filter(is_self_loop | can_move)
        .groupBy(F.col("src").alias("node"), *candidate_cols)
        .agg(
            F.sum("weight").alias("weight"),
            F.max(is_self_loop.cast("int")).alias("own"),
        )
        .groupBy("node", "degree")
        .agg(F.max(F.struct(gain, "own", "label"))["label"].alias("label"))
    )


def _modularity(level: _GraphLevel, join_edges: Join, clusters: Snapshot) -> float:
    """Compute the modularity of a clustering without building the contracted graph."""
    labels = clusters.rows.select("node", "label")
    edges = join_edges(labels.toDF("dst", "dst_label")).filter(
        F.col("src") < F.col("dst")
    )
    internal_weights = (
        lookup_join(
            edges,
            labels.toDF("src", "src_label"),
            ["src"],
            hot=level.hubs,
            shuffle=True,
        )
        .filter(F.col("src_label") == F.col("dst_label"))
        .select((2 * F.col("weight")).alias("inside"))
    )
    squared_volumes = clusters.rows.groupBy("label").agg(
        (F.sum("degree") ** 2 - F.sum(F.col("degree") ** 2)).alias("squares")
    )
    deltas = internal_weights.unionByName(squared_volumes, allowMissingColumns=True)
    sums = (F.zeroifnull(F.sum(name)) for name in ("inside", "squares"))
    return level.modularity(*deltas.agg(*sums).first())


def _contract(level: _GraphLevel, clusters: Snapshot) -> _GraphLevel:
    """Contract each cluster into a single node, preserving the clustering's modularity."""
    edges = level.edges.rows
    for endpoint in ("src", "dst"):
        edges = relabel(edges, endpoint, clusters.rows, hot=level.hubs, shuffle=True)
    return _GraphLevel.of(edges)


def _settle(level: _GraphLevel, tolerance: float) -> tuple[Snapshot, float]:
    """Run local moves, on one random half of the nodes at a time, until modularity converges."""
    best_clusters = level.nodes
    modularity = level.modularity()
    with (
        held(level.ties) as edges,
        repeated_join(edges.rows, ["dst"], edges.count, level.hubs) as join_edges,
    ):
        clusters = _move_nodes(level, join_edges, level.nodes, None)
        for iteration in itertools.count():
            in_first_half = F.xxhash64("src", F.lit(iteration)) < 0
            for can_move in (in_first_half, ~in_first_half):
                clusters = _move_nodes(level, join_edges, clusters, can_move)
            new_modularity = _modularity(level, join_edges, clusters)
            gain = new_modularity - modularity
            if gain > 0:
                best_clusters, modularity = clusters, new_modularity
            if gain <= tolerance:
                return best_clusters, modularity


def detect_communities(edges: DataFrame, tolerance: float = 1e-4) -> Snapshot:
    """Assign a cluster ``label`` to each ``node`` of ``src``/``dst`` edges with integer ``weight``.

    Edges are treated as undirected. Once local moves stop improving modularity, clusters are
    contracted into the nodes of a smaller graph. This repeats until modularity converges to within
    ``tolerance``. The result is deterministic.
    """
    reversed_edges = edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"
    )
    level = _GraphLevel.of(
        edges.select("src", "dst", "weight").unionByName(reversed_edges)
    )
    labels = level.nodes
    while level.edges.count:
        clusters, modularity = _settle(level, tolerance)
        hot_keys = _detect_hot_keys(labels, "label")
        labels = materialize(
            relabel(labels.rows, "label", clusters.rows, hot=hot_keys, shuffle=True)
        )
        if modularity - level.modularity() <= tolerance:
            break
        level = _contract(level, clusters)
    return labels
