"""Directed graphs as edge tables, and minimum-value propagation along their paths.

An edge points from ``node`` to ``target``. Iterations materialize their state to scratch space, which truncates
the lineage and limits recomputation after an executor failure to the steps since the last write.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.operators.joins import find_hot_keys, lookup_join, salted_join
from airstats.operators.records import all_not_null
from airstats.workspace import FIELD_BYTES, Stored, can_broadcast, materialize


def is_self_loop() -> Column:
    """Return whether an edge points from a node to itself."""
    return F.col("node") == F.col("target")


class Graph:
    """Materialized edges, plus a self-loop per node that carries the node's state into the next iteration.

    ``edges`` must not already contain self-loops. Any additional edge columns are null on the added self-loops.
    """

    def __init__(self, edges: DataFrame):
        self.keys = ["node"]
        self._edges = materialize(edges)
        endpoints = self._edges.frame.select(
            F.explode(F.array("node", "target")).alias("node")
        )
        self._nodes = materialize(endpoints.distinct())
        self._hot = None
        self.nodes = self._nodes.frame
        self_loops = self.nodes.withColumn("target", F.col("node"))
        self.edges = self._edges.frame.unionByName(self_loops, allowMissingColumns=True)

    def follow(self, state: DataFrame) -> DataFrame:
        """Join each edge to the ``state`` of its source node.

        ``state`` has at most one row of fixed-width values per node, so its size can be bounded from the measured
        node table. Small state is broadcast to avoid shuffling the edges; otherwise high-degree nodes are salted.
        """
        state_size = self._nodes.size + self._nodes.rows * FIELD_BYTES * len(
            state.columns
        )
        if can_broadcast(state.sparkSession, state_size):
            return self.edges.join(F.broadcast(state), self.keys)
        self._hot = self._hot or materialize(find_hot_keys(self.edges, self.keys))
        return salted_join(self.edges, state, self.keys, hot=self._hot.frame)

    def discard(self) -> None:
        """Release the materialized edges, nodes and hot keys."""
        for stored in filter(None, (self._edges, self._nodes, self._hot)):
            stored.discard()


def _day_filter(column: str, days: Sequence[str]) -> Column:
    """Build a date filter that supports predicate pushdown. A SQL string takes one call to build, not one per day."""
    return F.expr(f"{column} IN ({', '.join(f'DATE {day!r}' for day in days)})")


def _relax(
    edges: DataFrame,
    state: DataFrame,
    front: Stored,
    offers: Mapping[str, Column],
    scope: Sequence[str],
) -> DataFrame:
    """Relax the edges leaving the frontier ``front`` and return the new state, flagging improved nodes as ``changed``."""
    keys = [*scope, "node"]
    candidates = lookup_join(edges, front, keys).select(
        *scope,
        F.col("target").alias("node"),
        *(expr.alias(name) for name, expr in offers.items()),
    )
    improved = (
        ~F.min(name).eqNullSafe(F.min(F.when(F.isnotnull("changed"), F.col(name))))
        for name in offers
    )
    return (
        state.unionByName(
            candidates.filter(all_not_null(*offers)), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            *(F.min(name).alias(name) for name in offers),
            reduce(or_, improved).alias("changed"),
        )
    )


def propagate_min_values(
    edges: DataFrame,
    start: DataFrame,
    offers: Mapping[str, Column],
    day: str | None = None,
) -> DataFrame:
    """Return each reachable node's minimum values over all paths from ``start`` along the materialized ``edges``.

    ``start`` holds the source nodes and their initial values. ``offers`` maps each value column to an expression
    that computes a candidate for an edge's target from the edge columns and its source node's values; a null
    candidate skips the edge. The expressions must be non-decreasing in the node's values. This is Bellman-Ford:
    each iteration joins only the frontier (the nodes that just improved) to the edges, broadcasting it if it fits.

    If the date column ``day`` is given, each day is an independent graph. A day with no improvements has
    converged: its nodes are removed from the state, and later iterations skip its edges.
    """
    scope = [day] if day else []
    changed = F.col("changed")
    frontier_bytes = F.when(
        changed,
        F.octet_length(F.col("node").cast("string")) + FIELD_BYTES * len(start.columns),
    )
    metrics = {"changes": F.count_if(changed), "front_bytes": F.sum(frontier_bytes)}
    if day:
        metrics["days"] = F.concat_ws(
            ",", F.collect_set(F.when(changed, F.col(day).cast("string")))
        )
    state = materialize(start.withColumn("changed", F.lit(True)), **metrics)
    converged = []
    while num_changed := state.metrics["changes"]:
        is_active = (
            _day_filter(day, state.metrics["days"].split(",")) if day else F.lit(True)
        )
        converged.append(state.frame.filter(~is_active))
        frontier = replace(
            state,
            frame=state.frame.filter(changed),
            rows=num_changed,
            size=state.metrics["front_bytes"],
        )
        state = materialize(
            _relax(
                edges.filter(is_active),
                state.frame.filter(is_active),
                frontier,
                offers,
                scope,
            ),
            **metrics,
        )
    return reduce(DataFrame.unionByName, converged, state.frame).drop("changed")
