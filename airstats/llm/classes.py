"""Connected components of a graph with integer node IDs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.llm.batches import Batches
from airstats.llm.corpus import materialise
from airstats.operators.components import connected_components
from airstats.workspace import Stored

LINKS_PER_TASK = 1_000_000


def find_component_min_ids(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all node IDs in a (2, n) edge array and the minimum ID of each node's connected component."""
    ids, edge_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    edge_indices = edge_indices.reshape(edges.shape)
    while (edge_indices := edge_indices[:, edge_indices[0] != edge_indices[1]]).size:
        np.minimum.at(roots, edge_indices.max(axis=0), edge_indices.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edge_indices = roots[edge_indices]
    return ids, ids[roots]


def _contract_edges(batches: Batches) -> Batches:
    if edge_arrays := [np.array(batch.columns) for batch in batches]:
        ids, min_ids = find_component_min_ids(np.hstack(edge_arrays))
        yield pa.record_batch({"node": ids, "target": min_ids}).filter(ids != min_ids)


def link_to_component_min(edges: DataFrame, count: int) -> Stored:
    """Given ``count`` edges (``node, target``), link each node to its component's minimum ID, omitting self-loops.

    Each task first contracts a bounded partition of the edges into star graphs. Iterative shuffles then merge
    the stars across partitions. That step is skipped if there is only one partition.
    """
    num_partitions = 1 + count // LINKS_PER_TASK
    partitioned_edges = edges.repartitionById(
        num_partitions, F.pmod(F.hash("node", "target"), F.lit(num_partitions))
    )
    star_edges = partitioned_edges.mapInArrow(_contract_edges, "node long, target long")
    if num_partitions > 1:
        components = connected_components(star_edges).select(
            "node", F.col("component").alias("target")
        )
        star_edges = components.filter(F.col("node") != F.col("target"))
    return materialise(star_edges)
