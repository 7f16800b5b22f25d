from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airstats.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from airstats.session import using_settings
from airstats.workspace import BROADCAST_BYTES_SETTING, materialize
from tests.llm.support import EDGE_CASE_TEXTS, frame, split_words
from tests.support import assert_rows, get_physical_plan

DOCUMENTS_BY_SOURCE = {
    "Z": 40,
    "big": 6000,
    "": 30,
    "small": 3,
    "é": 900,
    "😀": 500,
    "￿": 200,
    None: 700,
}
ROWS = [
    (doc_id, *row)
    for doc_id, row in enumerate(
        [
            *(
                (source, "w " * (1 + n % 9))
                for source, count in DOCUMENTS_BY_SOURCE.items()
                for n in range(count)
            ),
            *(("big", text) for text in EDGE_CASE_TEXTS),
            *[("wordless", None), ("long", "w " * 20_000)],
        ]
    )
]


def documents(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


def compute_expected_targets(sizes, weights, budget, max_copies):
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values()))
            * uncapped_weights[source]
            / sum(uncapped_weights.values())
            for source in uncapped_weights
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_targets_are_capped_redistributed_and_met_within_half_a_document(
    spark, join_strategy
):
    dirty_df = documents(spark, [*ROWS, ROWS[0], (None, "big", "no id")])
    plan = plan_mix(
        dirty_df, round_robin_weights([3, 1, 2]), share=1.5, max_copies=2
    ).collect()
    assert sorted((row.doc_id, row.source, row.size) for row in plan) == [
        (n, s, len(split_words(t))) for n, s, t in ROWS
    ]

    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 4)), 1.5 * sizes.total(), 2
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= (max(row.size for row in source_rows) + 1) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_samples_lowest_hashes_so_smaller_mix_is_subset_of_larger(spark):
    clean_df = documents(spark, ROWS)
    weight = weights_by_name({"big": 5, None: 1})
    small_df, large_df = (
        mix_sources(clean_df, weight, share, max_copies=3, size=F.lit(1))
        for share in (0.1, 1.2)
    )
    assert large_df.schema == clean_df.schema
    copies = dict(large_df.groupBy("doc_id").count().collect())
    expected_count = round(len(ROWS) * 0.1 * 5 / 6)
    assert set(copies.values()) == {1, 2, 3} and sum(copies.values()) == pytest.approx(
        1.2 * len(ROWS), abs=1
    )

    sampled_rows = small_df.select("doc_id", "source").collect()
    hash_sorted_df = clean_df.filter("source = 'big'").orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    )
    assert_rows(
        hash_sorted_df.limit(expected_count).select("doc_id", "source"),
        [row for row in sampled_rows if row.source == "big"],
    )
    assert {row.source for row in sampled_rows} == {"big", None} and all(
        row.doc_id in copies for row in sampled_rows
    )


def test_mix_matches_plan_and_preserves_columns(spark, join_strategy):
    dirty_df = documents(spark, [*ROWS, ROWS[0], (None, "big", "no id")])
    tagged_df = dirty_df.withColumn("tags", F.create_map(F.lit("id"), "doc_id"))
    plan_df, mixed_df = (
        mix_fn(tagged_df, round_robin_weights([3, 1, 2]), 1.5, 2)
        for mix_fn in (plan_mix, mix_sources)
    )
    assert mixed_df.dtypes == tagged_df.dtypes
    assert_rows(
        mixed_df.groupBy("tags.id").count(),
        plan_df.filter("copies > 0").select("doc_id", "copies").collect(),
    )


def test_texts_are_not_shuffled_when_ids_exceed_broadcast_threshold(spark):
    materialized_df = materialize(documents(spark, ROWS)).frame
    with using_settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert "hashpartitioning" not in get_physical_plan(
            mix_sources(materialized_df, round_robin_weights([3, 1, 2]), 1.5, 2)
        )


def test_empty_corpus_returns_no_rows(spark):
    assert_rows(mix_sources(documents(spark, []), round_robin_weights([1])), [])
