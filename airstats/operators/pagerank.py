"""Weighted PageRank with a proven bound on every score's relative error.

With uniform teleportation, the scores are proportional to the solution x of x = 1 + d * P' x, where P
is the transition matrix, with a row of zeros for each dangling node. If an estimate has residuals
of at most e, each of its entries is within a factor 1 +- e of the solution, because the inverse
of I - d * P' is non-negative and maps the vector of ones to x.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.operators.graph import Graph, is_self_loop
from airstats.operators.joins import lookup_join
from airstats.workspace import Stored, materialize

STEPS_PER_CYCLE = 6


def _estimate(step: int) -> Column:
    return F.col(f"guess_{step}")


def _residual(step: int) -> Column:
    return _estimate(step + 1) - _estimate(step)


def _run_cycle(graph: Graph, state: DataFrame, damping: float) -> Stored:
    """Run one cycle of iterations, keeping each estimate as a column and the residual inner products as metrics."""
    for step in range(STEPS_PER_CYCLE):
        previous_estimates = (
            F.max(F.when(is_self_loop(), _estimate(i))).alias(f"guess_{i}")
            for i in range(step + 1)
        )
        inflow = F.coalesce(F.sum(_estimate(step) * F.col("probability")), F.lit(0.0))
        incoming_edges = graph.follow(state).groupBy(F.col("target").alias("node"))
        state = incoming_edges.agg(
            *previous_estimates, (1 + damping * inflow).alias(f"guess_{step + 1}")
        )
    residuals = [_residual(step) for step in range(STEPS_PER_CYCLE)]
    pairs = zip(*np.triu_indices(STEPS_PER_CYCLE))
    return materialize(
        state,
        **{f"product_{a}_{b}": F.sum(residuals[a] * residuals[b]) for a, b in pairs},
    )


def _compute_extrapolation_weights(cycle: Stored) -> list[float]:
    """Return the weights, summing to 1, that minimise the squared residual of the cycle's combined estimates."""
    steps = range(STEPS_PER_CYCLE)
    gram_matrix = np.array(
        [
            [cycle.metrics[f"product_{min(a, b)}_{max(a, b)}"] for b in steps]
            for a in steps
        ]
    )
    regularised = gram_matrix / (gram_matrix.trace() or 1.0) + 1e-12 * np.eye(
        STEPS_PER_CYCLE
    )
    weights = np.linalg.solve(regularised, np.ones(STEPS_PER_CYCLE))
    return (weights / weights.sum()).tolist()


def _select_best_estimate(cycle: Stored) -> tuple[Column, float]:
    """Return the estimate to continue from and a bound on its relative error.

    Reduced rank extrapolation over a cycle's estimates saves most of the iterations. It is used only if its
    residual is smaller than that of the last estimate, so it never slows convergence.
    """
    weights = list(enumerate(_compute_extrapolation_weights(cycle)))
    extrapolated_residual = F.abs(
        sum(weight * _residual(step) for step, weight in weights)
    )
    last_residual = F.abs(_residual(STEPS_PER_CYCLE - 1))
    use_extrapolation, extrapolated_error, last_error = cycle.frame.select(
        F.sum(extrapolated_residual) < F.sum(last_residual),
        F.max(extrapolated_residual),
        F.max(last_residual),
    ).first()
    if use_extrapolation:
        return (
            sum(weight * _estimate(step + 1) for step, weight in weights),
            extrapolated_error,
        )
    return _estimate(STEPS_PER_CYCLE), last_error


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` has ``node``, ``target`` and a positive ``weight``, and no self-loops. The scores sum to 1, and each
    has a relative error of at most ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    weighted = materialize(edges)
    if not weighted.rows:
        return weighted.frame.select("node", F.lit(0.0).alias("score"))
    out_weights = materialize(
        weighted.frame.groupBy("node").agg(F.sum("weight").alias("total"))
    )
    probability = (F.col("weight") / F.col("total")).alias("probability")
    graph = Graph(
        lookup_join(weighted.frame, out_weights, ["node"]).select(
            "node", "target", probability
        )
    )

    state = graph.nodes.withColumn("guess_0", F.lit(1 / (1 - damping)))
    error = 1.0
    to_discard = [weighted, out_weights]
    # Normalising by the sum, which may be off in the opposite direction, turns an error e into 2e / (1 - e).
    while error > tolerance / (2 + tolerance):
        cycle = _run_cycle(graph, state, damping)
        estimate, error = _select_best_estimate(cycle)
        for stored in to_discard:
            stored.discard()
        state = cycle.frame.select("node", estimate.alias("guess_0"))
        to_discard = [cycle]
    graph.discard()
    return state.select(
        "node",
        (_estimate(0) / state.select(F.sum(_estimate(0))).scalar()).alias("score"),
    )
