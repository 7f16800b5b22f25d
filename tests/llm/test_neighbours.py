import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from airstats.llm.neighbours import CollisionIndex, nearest_neighbours
from tests.llm.support import frame
from tests.support import assert_rows


def embeddings(spark, rows):
    return frame(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def brute_force_nearest(vectors, query_id, k):
    scores = vectors @ vectors[query_id]
    return [
        vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query_id
    ][:k]


@pytest.mark.parametrize(
    ("dimensions", "spread", "most_verified"),
    [(64, 0, 0.1), (64, 0.5, 1), (3, 0.2, 0.5), (300, 0, 0.6)],
)
def test_index_meets_recall_target_without_full_scan(dimensions, spread, most_verified):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8000, dimensions))
    vectors *= rng.lognormal(0, spread, (8000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    index = CollisionIndex(vectors, miss_rate=0.05, seed=0)
    hits = 0
    num_verified = 0
    for query_id in range(50):
        neighbour_ids, _, count = index.search(
            vectors[query_id], 20, np.arange(8000) != query_id
        )
        hits = hits + len(
            set(neighbour_ids) & set(brute_force_nearest(vectors, query_id, 20))
        )
        num_verified = num_verified + count
    assert hits >= 0.93 * 50 * 20
    assert num_verified < most_verified * 50 * 8000


def test_merges_blocks_into_ranked_neighbours_with_exact_scores(spark):
    vectors = (
        np.random.default_rng(2)
        .normal(size=(1500, 32))
        .astype(np.float32)
        .astype(float)
    )
    vectors[1000:] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    neighbours_by_query = defaultdict(list)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    for row in nearest_neighbours(
        embeddings_df, queries_df, 10, block_rows=400, block_queries=30
    ).collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        neighbours_by_query[row.query_id].append((row.rank, -row.score, row.vec_id))
    assert len(neighbours_by_query) == 75

    hits = 0
    for query_id, rows in neighbours_by_query.items():
        assert [rank for rank, *_ in sorted(rows, key=lambda row: row[1:])] == list(
            range(1, 11)
        )
        kth_score = (
            vectors[brute_force_nearest(vectors, query_id, 10)[-1]] @ vectors[query_id]
        )
        hits += sum(-negated_score >= kth_score - 1e-9 for _, negated_score, _ in rows)
    assert hits >= 0.93 * 750
    assert [vec_id for *_, vec_id in sorted(neighbours_by_query[1000])] == [
        0,
        *range(1001, 1010),
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 5.0]),
        (4, [1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = embeddings(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    expected = [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -2.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_rows(nearest_neighbours(embeddings_df, embeddings_df), expected)


def test_empty_embeddings_return_no_rows(spark):
    assert_rows(
        nearest_neighbours(embeddings(spark, []), embeddings(spark, [(1, [1.0])])), []
    )
