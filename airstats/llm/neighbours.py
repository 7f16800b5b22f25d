"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

See Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015). The
index holds one sorted array per random projection. A search centres a window on the query in each array and
scores only the vectors that fall in enough windows. Widening the windows replaces rehashing with a larger
radius (virtual rehashing), and continues until the radius covers the k-th nearest neighbour found.

Inner product search is reduced to distance search as in Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs
for Inner Product Search" (2015): an extra coordinate maps all vectors onto the unit sphere.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.llm.batches import find_run_starts
from airstats.llm.corpus import materialise, deduplicate_by_id
from airstats.operators.ranking import top_n_per_group

# Minimum and maximum number of projections per index.
_PROJECTIONS = (128, 1024)

# Window half-width as a multiple of the radius, and the growth factor used when a search finds too few neighbours.
_WINDOW = 1.5
_RADIUS_GROWTH = 1.15
_MIN_RADIUS = 0.05
_TRIAL_DIRECTIONS = 4096

# Windows are page-aligned, so a vector's position in each sorted array fits in one byte.
_PAGES = 255


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=-1)
    return max_abs * np.linalg.norm(vectors / max_abs[..., None], axis=-1)


class CollisionIndex:
    """LSH index of sorted random projections for one block of vectors.

    ``miss_rate`` is the probability of missing a vector at the same distance as the k-th neighbour. Closer
    vectors are less likely to be missed.
    """

    def __init__(self, vectors: np.ndarray, miss_rate: float, seed: int):
        rng = np.random.default_rng(seed)
        dimensions = vectors.shape[1] + 1
        # Distances concentrate in high dimensions, so more projections are needed to separate them. Orthogonal
        # axes separate them better than independent ones.
        num_projections = int(np.clip(2 * vectors.shape[1], *_PROJECTIONS))
        shape = (
            -(-num_projections // dimensions),
            dimensions,
            min(dimensions, num_projections),
        )
        self._axes = np.hstack(np.linalg.qr(rng.normal(size=shape))[0]).T[
            :num_projections
        ]
        self._reach = _WINDOW / math.sqrt(dimensions)

        directions = rng.normal(size=(_TRIAL_DIRECTIONS, dimensions))
        collisions = (
            np.abs(directions @ self._axes.T)
            <= self._reach * _l2_norms(directions)[:, None]
        )
        self._threshold = int(
            np.quantile(collisions.sum(axis=1), miss_rate, method="lower")
        )

        norms = _l2_norms(vectors)
        self._vectors, self._scale = vectors, norms.max()
        self._sort(
            np.column_stack(
                [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
            )
        )
        self._first_radius = _MIN_RADIUS

    def _sort(self, unit_vectors: np.ndarray) -> None:
        """Record each vector's page in every sorted projection, and each page's minimum and maximum value."""
        num_rows = len(unit_vectors)
        page_of_rank = np.arange(num_rows) * min(_PAGES, num_rows) // num_rows
        start_ranks = find_run_starts(page_of_rank)
        boundary_ranks = np.array(
            [start_ranks, np.append(start_ranks[1:], num_rows) - 1]
        )
        self._pages, self._scratch = np.empty((2, len(self._axes), num_rows), np.uint8)
        # Projections lie in [-1, 1]. Shifting them into disjoint ranges lets one searchsorted call cover them all.
        self._shifts, page_bounds = 4.0 * np.arange(len(self._axes)), []
        for axis, pages, shift in zip(self._axes, self._pages, self._shifts):
            projected = unit_vectors @ axis
            order = np.argsort(projected)
            pages[order] = page_of_rank
            page_bounds.append(projected[order[boundary_ranks]] + shift)
        self._page_starts, self._page_ends = np.hstack(page_bounds)
        self._pages_before = len(start_ranks) * np.arange(len(self._axes))

    def _pages_below(self, page_bounds: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
        """Count the ``page_bounds`` below each projection's cutoff."""
        positions = page_bounds.searchsorted(cutoffs.clip(-1.5, 1.5) + self._shifts)
        return (positions - self._pages_before).astype(np.uint8)[:, None]

    def _colliding(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of the vectors that meet the collision threshold for the windows around ``centres``."""
        start = self._pages_below(self._page_ends, centres - self._reach * radius)
        end = self._pages_below(self._page_starts, centres + self._reach * radius)
        # Unsigned subtraction wraps around, so one comparison checks both window bounds.
        np.less(
            np.subtract(self._pages, start, out=self._scratch),
            end - start,
            out=self._scratch.view(bool),
        )
        return (
            self._scratch.sum(axis=0, dtype=np.min_scalar_type(len(self._axes)))
            >= self._threshold
        )

    def search(
        self, query: np.ndarray, count: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``count`` ``allowed`` rows, their exact inner products, and the number of rows scored.

        Ties are broken by lowest row index. The initial radius is a moving average of earlier queries' radii.
        """
        query_norm = _l2_norms(query)
        centres = self._axes[:, :-1] @ (query / query_norm)
        unvisited = allowed.copy()
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = self._first_radius
        kth_distance = math.inf
        while unvisited.any():
            candidates = np.flatnonzero(self._colliding(centres, radius) & unvisited)
            unvisited[candidates] = False
            # Sum strictly left to right so that identical vectors score the same regardless of memory position.
            products = np.cumsum(self._vectors[candidates] * query, axis=1)[:, -1]
            rows = np.concatenate([rows, candidates])
            scores = np.concatenate([scores, products])
            top_k = np.lexsort((rows, -scores))[:count]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == count:
                kth_distance = math.sqrt(
                    max(
                        0.0,
                        2
                        - 2
                        * (self._vectors[rows[-1]] / self._scale)
                        @ (query / query_norm),
                    )
                )
                if kth_distance <= radius:
                    self._first_radius = max(
                        _MIN_RADIUS, (3 * self._first_radius + kth_distance) / 4
                    )
                    break
            radius = min(radius * _RADIUS_GROWTH, kth_distance)
        return rows, scores, int(allowed.sum() - unvisited.sum())


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows whose embedding is non-zero and contains only finite values."""
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors = deduplicate_by_id(
        df.select(F.col("vec_id").cast("long").alias("vec_id"), vector), "vec_id"
    )
    return vectors.filter(
        F.forall("vector", lambda x: F.abs(x) < math.inf)
        & F.exists("vector", lambda x: x != 0)
    )


def _as_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ordered = block.sort_by("vec_id")
    return ordered["vec_id"].to_numpy(), pc.list_flatten(
        ordered["vector"]
    ).to_numpy().reshape(len(ordered), -1)


def _search_block(
    block: pa.Table,
    queries: pa.Table,
    count: int,
    match_own_id: bool,
    miss_rate: float,
    seed: int,
) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if len(block) and len(queries):
        ids, vectors = _as_matrix(block)
        index = CollisionIndex(vectors, miss_rate, seed)
        for query_id, query in zip(*_as_matrix(queries)):
            rows, scores, _ = index.search(
                query, count, match_own_id | (ids != query_id)
            )
            results.append(
                pa.table(
                    {
                        "query_id": np.full(len(rows), query_id),
                        "vec_id": ids[rows],
                        "score": scores,
                    }
                )
            )
    return pa.concat_tables(results).combine_chunks()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    match_own_id: bool = False,
    miss_rate: float = 0.05,
    block_rows: int = 16_384,
    block_queries: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``count`` matches by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an ``embedding`` array. Both are hash-partitioned into blocks by id, so
    duplicate vectors do not cause skew. Each task indexes one block of vectors and runs one block of queries
    against it; nothing is broadcast. Every vector is indexed, and scores are exact, in double precision. Ties
    are broken by smallest id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are excluded. Only vectors of the
    same dimension are compared. A query with fewer than ``count`` candidates returns all of them. Rows with a null
    ``vec_id`` are dropped and the rest are deduplicated by ``vec_id``. Other columns are ignored. Empty input
    returns an empty result.
    """
    if min(count, block_rows, block_queries) < 1:
        raise ValueError("the count and the sizes of the blocks must be positive")
    valid_vectors = materialise(_filter_valid_vectors(vectors))
    valid_queries = materialise(_filter_valid_vectors(queries))
    num_blocks = 1 + valid_vectors.rows // block_rows
    num_query_blocks = 1 + valid_queries.rows // block_queries
    partition_cols = ["dimensions", "block", "query_block"]

    def hash_to_block(block_count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(block_count)).cast("int")

    def explode_blocks(block_count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))

    def partition_by_block(
        df: DataFrame, block: Column, query_block: Column
    ) -> DataFrame:
        keys = (
            column.alias(name)
            for column, name in zip(
                (F.size("vector"), block, query_block), partition_cols
            )
        )
        # Each group is small but CPU-heavy, so set the partition count explicitly instead of sizing by bytes.
        return df.select(*keys, "vec_id", "vector").repartition(
            2 * num_blocks * num_query_blocks, *partition_cols
        )

    candidates = (
        partition_by_block(
            valid_vectors.frame,
            hash_to_block(num_blocks),
            explode_blocks(num_query_blocks),
        )
        .groupBy(*partition_cols)
        .cogroup(
            partition_by_block(
                valid_queries.frame,
                explode_blocks(num_blocks),
                hash_to_block(num_query_blocks),
            ).groupBy(*partition_cols)
        )
        .applyInArrow(
            lambda block, query_block: _search_block(
                block, query_block, count, match_own_id, miss_rate, seed
            ),
            "query_id long, vec_id long, score double",
        )
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count
    )
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")
