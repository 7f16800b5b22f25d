from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airstats.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    assign_doc_ids,
    generate_text,
)
from tests.support import assert_rows

WEIGHTS = [1, 2, 1, 4]


@pytest.fixture(scope="module")
def placements(spark):
    layouts = {
        "shard": WEIGHTS,
        "grown": [*WEIGHTS, 2],
        "retired": [1, 0, 1, 4],
        "heavier": [3, 2, 1, 4],
    }
    shard_columns = (
        rendezvous_shard(F.col("id"), weights).alias(name)
        for name, weights in layouts.items()
    )
    return spark.range(40_000).select(*shard_columns).collect()


def test_shard_sizes_are_proportional_to_weights(placements):
    counts = Counter(row.shard for row in placements)
    assert [counts[shard] / 5000 for shard in range(4)] == pytest.approx(
        WEIGHTS, rel=0.05
    )


def test_changing_one_shard_only_moves_rows_to_or_from_it(placements):
    reassigned_counts = Counter(
        row.grown for row in placements if row.grown != row.shard
    )
    assert reassigned_counts == {4: pytest.approx(8000, rel=0.05)}
    assert all((row.retired != row.shard) == (row.shard == 1) for row in placements)
    assert {row.heavier for row in placements if row.heavier != row.shard} == {0}


def test_slots_are_contiguous_and_independent_of_partitioning_and_key_width(
    spark, tmp_path
):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, generate_text(0, 20_000), *["equal"] * 300]
    )
    documents_df = make_corpus(spark, texts).withColumns(
        {"shard": F.lit("old"), "slot": F.lit("old")}
    )
    sharded_df = assign_shards(documents_df, WEIGHTS)
    assert sharded_df.columns == documents_df.columns
    rows = sharded_df.select("doc_id", "text", "shard", "slot").collect()
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(row[:2] for row in rows) == sorted(texts.items())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )

    int_key_df = (
        make_corpus(spark, texts, untidy=False)
        .select(F.col("doc_id").cast("int"), "text")
        .repartition(7)
    )
    write_shards(int_key_df, f"{tmp_path}/shards", WEIGHTS)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(
            "doc_id", "text", "shard", "slot"
        ),
        rows,
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.lit(1), weights)


def test_empty_corpus_returns_no_rows(spark):
    assert_rows(assign_shards(make_corpus(spark, {}), WEIGHTS), [])
