"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.joins import lookup_join
from postlake.runtime.scratch import Snapshot, materialize


def relabel(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    label_count: int | None = None,
    *,
    hot: Sequence[int] | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Replace each node in ``column`` with its ``label``, leaving unmatched nodes unchanged.

    ``label_count`` (the row count of ``labels``), ``hot`` and ``shuffle`` select the join strategy;
    see :func:`lookup_join`.
    """
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    joined = lookup_join(
        df, lookup, [column], "left", lookup_rows=label_count, hot=hot, shuffle=shuffle
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _simplify_edges(edges: DataFrame) -> Snapshot:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return materialize(
        edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()
    )


def _label_by_min_hash(edges: DataFrame, seed: int) -> Snapshot:
    """Label each node with the minimum-hash node among itself and its neighbours."""
    hashed_nodes = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("draw"),
            F.col(endpoint).alias("label"),
        )
        for endpoint in ("src", "dst")
    ]
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.least(*hashed_nodes).alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` linked to another by a ``src``/``dst`` edge.

    The label is one of the component's nodes. Each iteration merges nodes into their
    representatives and shrinks the graph by a constant factor on average, so even a long chain
    needs only O(log n) iterations, each on a smaller graph.
    """
    graph = _simplify_edges(edges)
    mappings: list[Snapshot] = []
    while graph.count:
        representatives = _label_by_min_hash(graph.rows, seed=len(mappings))
        mappings.append(representatives)
        contracted = graph.rows
        for endpoint in ("src", "dst"):
            contracted = relabel(
                contracted, endpoint, representatives.rows, representatives.count
            )
        graph, previous_graph = _simplify_edges(contracted), graph
        previous_graph.folder.remove()

    if not mappings:
        return graph.rows.toDF("node", "label")
    labels = mappings[-1].rows
    label_count = mappings[-1].count
    for mapping in reversed(mappings[:-1]):
        labels = relabel(mapping.rows, "label", labels, label_count)
        label_count = mapping.count
    return labels.select("node", "label")
