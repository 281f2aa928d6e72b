"""Weighted PageRank, iterated until convergence.

Dangling nodes distribute their rank uniformly. This only rescales the solution of
``mass = 1 + damping * incoming mass``, so iterations need no global sum. Edges are partitioned
once, with hot source keys salted across all tasks, and each step shuffles only partial sums.

Closed components limit the convergence rate of plain iteration to the damping factor. After each
cycle of steps, reduced rank extrapolation (Sidi, 2008) combines the cycle's iterates into a much
better estimate, which roughly halves the number of steps.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.joins import find_hot_keys, is_hot_key, lookup_join, union_all
from postlake.runtime.scratch import Snapshot, materialize

_STEPS_PER_CYCLE = 10
_MIN_EDGES_PER_TASK = 10_000
_MAX_EDGES_PER_TASK = 2_000_000

# Later cycles skip extrapolation, which is slower but guaranteed to converge.
_EXTRAPOLATED_CYCLES = 12

_Step = Callable[[DataFrame], DataFrame]


def _task_count(graph: Snapshot) -> int:
    """Return one task per core, adjusted to keep the number of edges per task within bounds."""
    cores = graph.rows.sparkSession.sparkContext.defaultParallelism
    max_useful_tasks = math.ceil(graph.count / _MIN_EDGES_PER_TASK)
    return max(
        1, min(cores, max_useful_tasks), math.ceil(graph.count / _MAX_EDGES_PER_TASK)
    )


def _build_transition_edges(graph: Snapshot, hot_keys: Sequence[int]) -> DataFrame:
    """Normalise edge weights per source into ``share`` and add a zero-weight self-loop per node.

    The self-loops keep nodes with no incoming edges in the output of every step.
    """
    edges = graph.rows
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    weighted = lookup_join(
        edges, out_weights, ["src"], lookup_rows=graph.count, hot=hot_keys
    )
    transitions = weighted.select(
        "src", "dst", (F.col("weight") / F.col("outgoing")).alias("share")
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    return transitions.union(nodes.select("src", "src", F.lit(0.0)))


def _propagate_mass(
    links: DataFrame, salts: Column | None, damping: float, mass: DataFrame
) -> DataFrame:
    join_keys = ["src"]
    if salts is not None:
        mass = mass.withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        join_keys.append("salt")
    contributions = links.join(mass.hint("shuffle_hash"), join_keys)
    new_mass = F.expr(f"1 + {damping}D * sum(share * mass) AS mass")
    return contributions.groupBy(F.col("dst").alias("src")).agg(new_mass)


def _run_cycle(step: _Step, mass: DataFrame) -> Snapshot:
    """Run one cycle and materialise its iterates per ``src``: ``mass_0`` (input), ``mass_1``, etc.

    Each iterate is cached where it is computed, already partitioned for the next step.
    """
    iterates = [mass.repartition("src")]
    with ExitStack() as stack:
        for _ in range(_STEPS_PER_CYCLE):
            iterates.append(step(iterates[-1]).persist())
            stack.callback(iterates[-1].unpersist)
        indexed = union_all(
            df.withColumn("n", F.lit(n)) for n, df in enumerate(iterates)
        )
        columns = (
            F.expr(f"max(if(n = {n}, mass, NULL)) AS mass_{n}")
            for n in range(_STEPS_PER_CYCLE + 1)
        )
        return materialize(indexed.groupBy("src").agg(*columns))


def _relative_change_sql(step: int) -> str:
    return f"((mass_{step + 1} - mass_{step}) / mass_{_STEPS_PER_CYCLE})"


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> Column:
    return F.expr(
        " + ".join(f"{weight:.17e} * {term}" for weight, term in zip(weights, terms))
    )


def _extrapolation_weights(
    iterates: DataFrame, default_weights: np.ndarray
) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the combined residual of the steps.

    Falls back to ``default_weights`` unless extrapolation reduces the residual substantially.
    """
    upper_indices = np.triu_indices(_STEPS_PER_CYCLE)
    products = [
        f"sum({_relative_change_sql(row)} * {_relative_change_sql(column)})"
        for row, column in zip(*upper_indices)
    ]
    gram = np.zeros((_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    gram[upper_indices] = gram.T[upper_indices] = iterates.selectExpr(*products).first()
    if not gram[-1, -1] > 0:
        return default_weights
    gram /= np.trace(gram)
    weights = np.linalg.solve(
        gram + 1e-14 * np.eye(_STEPS_PER_CYCLE), np.ones(_STEPS_PER_CYCLE)
    )
    weights /= weights.sum()
    return weights if weights @ gram @ weights < gram[-1, -1] / 4 else default_weights


def _iterate_until_converged(
    step: _Step, mass: DataFrame, tolerance: float
) -> tuple[Snapshot, Column]:
    """Run cycles until convergence; return the final iterates and a rank expression over them."""
    default_weights = np.eye(_STEPS_PER_CYCLE)[-1]
    previous_state = None
    for cycle in itertools.count():
        state = _run_cycle(step, mass)
        if previous_state:
            previous_state.folder.remove()
        weights = (
            _extrapolation_weights(state.rows, default_weights)
            if cycle < _EXTRAPOLATED_CYCLES
            else default_weights
        )
        estimate = _weighted_sum(
            weights, [f"mass_{step + 1}" for step in range(_STEPS_PER_CYCLE)]
        )
        residual = _weighted_sum(
            weights, [_relative_change_sql(step) for step in range(_STEPS_PER_CYCLE)]
        )
        max_residual, total_mass = state.rows.agg(
            F.max(F.abs(residual)), F.sum(estimate)
        ).first()
        if not state.count or max_residual <= tolerance:
            return state, estimate / F.lit(total_mass)
        mass = state.rows.select("src", F.greatest(estimate, F.lit(1.0)).alias("mass"))
        previous_state = state


def pagerank(
    graph: Snapshot, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from ``src``/``dst`` edges with positive ``weight``.

    Ranks sum to 1. Iteration stops when the largest relative change from one more step would be
    at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    num_partitions = _task_count(graph)
    hot_keys = find_hot_keys(graph.rows, ["src"])
    links = _build_transition_edges(graph, hot_keys)
    partition_keys = ["src"]
    num_salts = None
    if hot_keys:
        num_salts = F.when(is_hot_key(["src"], hot_keys), num_partitions).otherwise(1)
        links = links.withColumn("salt", F.pmod(F.hash("dst"), num_salts))
        partition_keys = [*partition_keys, "salt"]
    links_snapshot = materialize(links)

    session_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.constraintPropagation.enabled": False,
    }
    # Use a separate session so these settings don't affect the caller's other jobs.
    session = links.sparkSession.newSession()
    for name, value in session_conf.items():
        session.conf.set(name, value)
    edges = links_snapshot.read_in(session)
    cached_edges = edges.repartition(num_partitions, *partition_keys).persist()
    initial_mass = edges.filter("share = 0").select("src", F.lit(1.0).alias("mass"))
    try:
        state, rank = _iterate_until_converged(
            partial(_propagate_mass, cached_edges, num_salts, damping),
            initial_mass,
            tolerance,
        )
    finally:
        cached_edges.unpersist()
        links_snapshot.folder.remove()
    return state.read_in(links.sparkSession).select("src", rank).toDF("node", "rank")
