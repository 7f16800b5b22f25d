"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps rewire the edges until
every component is a star rooted at its minimum node. The edge count never increases, and the number of steps
grows only logarithmically with component size, even for a long chain.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.operators.joins import lookup_join
from airstats.workspace import Stored, materialize


def _join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], links: Stored
) -> DataFrame:
    """Left join an aggregate of ``links``, using the measured size of ``links`` as an upper bound on its size."""
    return lookup_join(df, links.reduced_to(summary), keys, "left")


def _large_star(links: Stored, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.frame.groupBy(*scope, F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return _join_summary(links.frame, min_neighbours, [*scope, "low"], links).select(
        *scope,
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(links: Stored, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.frame.groupBy(*scope, "high").agg(
        F.min("low").alias("least")
    )
    is_moved = F.col("low") != F.col("least")
    return _join_summary(links.frame, min_neighbours, [*scope, "high"], links).select(
        *scope,
        F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        is_moved.alias("moved"),
    )


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node) and ``component_size`` within each ``scope`` group.

    ``edges`` has ``node`` and ``target`` columns and no self-loops. Direction and duplicate edges are ignored.
    """
    endpoints = (
        F.greatest("node", "target").alias("high"),
        F.least("node", "target").alias("low"),
    )
    links = materialize(edges.select(*scope, *endpoints).distinct())
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        rewired = (
            next(steps)(links, scope)
            .groupBy(*scope, "high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        previous_links = links
        links = materialize(rewired, moves=F.count_if("moved"))
        previous_links.discard()
        unchanged_steps = 0 if links.metrics["moves"] else unchanged_steps + 1

    component_keys = [*scope, "component"]
    members = links.frame.select(
        *scope, F.col("high").alias("node"), F.col("low").alias("component")
    )
    sizes = members.groupBy(*component_keys).agg(
        (F.count(F.lit(1)) + 1).alias("component_size")
    )
    roots = sizes.withColumn("node", F.col("component"))
    all_nodes = _join_summary(members, sizes, component_keys, links).unionByName(roots)
    return all_nodes.select(*scope, "node", "component", "component_size")
