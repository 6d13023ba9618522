"""Weighted PageRank with a guaranteed error bound for every node.

Scores are proportional to the masses that solve ``mass = 1 + damping * incoming mass``. Since
teleportation and dangling nodes only rescale the solution, this form needs no global sum between
iterations, so many iterations run as one job with one shuffle each. It also bounds the error: if an
iteration changes no mass by more than r, every mass is within relative error r of its limit.

After each pass, the iterates are linearly combined to minimize the residual, which roughly halves
the number of iterations (reduced rank extrapolation; Sidi, "Vector extrapolation methods with
applications to solution of large systems of equations and to PageRank computations", 2008).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from controlscope.operators.joins import find_hot_keys, lookup, salted_join
from controlscope.sources.workspace import Scratch, materialize

STEPS_PER_PASS = 8
MASSES = [f"mass_{step}" for step in range(STEPS_PER_PASS + 1)]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` must have ``source``, ``target`` and a positive ``weight``. Scores sum to 1 and each
    is within relative error ``tolerance`` of its stationary value.
    """
    with Scratch(edges.sparkSession) as scratch:
        transitions = scratch.store(_build_transitions(edges, damping))
        hot_keys = find_hot_keys(transitions, ["source"])
        masses = transitions.filter("stays").select("source", lit(1.0).alias(MASSES[0]))
        while True:
            iterates = scratch.store(
                _run_power_iterations(masses, transitions, hot_keys)
            )
            mass, max_residual, total = _extrapolate_masses(iterates)
            # Normalizing by the total can double the error of a single mass.
            if max_residual <= tolerance / (2 + tolerance):
                return materialize(
                    iterates.select("source", mass / total).toDF("node", "score")
                )
            masses = iterates.select("source", mass.alias(MASSES[0]))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability, plus a zero-weight self-loop per node.

    The self-loops, flagged ``stays``, retain nodes without incoming edges and carry forward the
    masses from earlier iterations.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = damping * col("weight") / col("outgoing")
    links = lookup(edges, out_weights, ["source"]).select(
        "source", "target", share, lit(False)
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    self_loops = nodes.select("node", "node", lit(0.0), lit(True))
    return links.union(self_loops).toDF("source", "target", "share", "stays")


def _run_power_iterations(
    masses: DataFrame, transitions: DataFrame, hot_keys: dict[int, int]
) -> DataFrame:
    """Run one pass and return each node's initial mass and its mass after every iteration."""
    node = col("target").alias("source")
    history_cols = []
    for prev_col, next_col in zip(MASSES, MASSES[1:]):
        history_cols.append(F.max(when(col("stays"), col(prev_col))).alias(prev_col))
        next_mass = (1 + F.sum(col("share") * col(prev_col))).alias(next_col)
        # Each iteration's output is already partitioned by the next iteration's join key.
        joined = salted_join(
            transitions, masses.hint("shuffle_hash"), ["source"], "inner", hot_keys
        )
        masses = joined.groupBy(node).agg(*history_cols, next_mass)
    return masses


def _extrapolate_masses(iterates: DataFrame) -> tuple[Column, float, float]:
    """Return the next mass estimate, its maximum absolute residual and the total mass.

    The extrapolated estimate is used only if its L1 residual is no larger than the last
    iteration's, so no pass is worse than plain power iteration, which always converges.
    """
    deltas = [
        f"({next_col} - {prev_col})" for prev_col, next_col in zip(MASSES, MASSES[1:])
    ]
    dot_products = ", ".join(
        f"coalesce(sum({a} * {b}), 0D)" for a in deltas for b in deltas
    )
    [(gram_matrix,)] = iterates.selectExpr(f"array({dot_products})").collect()
    gram_matrix = np.reshape(gram_matrix, (STEPS_PER_PASS, STEPS_PER_PASS))
    ridge = np.eye(STEPS_PER_PASS) * (1e-12 * np.trace(gram_matrix) + 1e-30)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(STEPS_PER_PASS))

    def combine(terms: list[str]) -> Column:
        return sum(
            expr(term) * float(w) for term, w in zip(terms, weights / weights.sum())
        )

    candidates = [
        (combine(MASSES[1:]), combine(deltas)),
        (col(MASSES[-1]), expr(deltas[-1])),
    ]
    metric_cols = [
        array(F.sum(F.abs(residual)), F.max(F.abs(residual)), F.sum(mass))
        for mass, residual in candidates
    ]
    [metrics] = iterates.agg(*metric_cols).collect()
    best_index = min(range(len(candidates)), key=lambda i: metrics[i][0] or 0.0)
    _, max_residual, total = metrics[best_index]
    return candidates[best_index][0], max_residual or 0.0, total or 1.0
