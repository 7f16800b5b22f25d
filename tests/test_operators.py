"""Tests that compare the skew-safe operators with their naive equivalents."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airstats.operators.joins import (
    TARGET_SALT_BUCKETS,
    find_hot_keys,
    lookup_join,
    salted_join,
    split_skewed_keys,
    prefilter_by_keys,
)
from airstats.operators.ranking import top_n_per_group, max_row_per_key
from airstats.operators.records import count_distinct_records
from airstats.operators.sequences import (
    with_following_min,
    with_range_sum,
    with_previous_value,
)
from airstats.session import using_settings
from airstats.workspace import materialize
from tests.support import assert_rows, get_physical_plan

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return 6000 rows, half of them sharing one key and a few with a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 9, F.col("id"))
    return spark.range(6000, numPartitions=40).select(key.alias("key"))


@pytest.fixture
def partners(spark):
    return spark.createDataFrame(
        [(0, "a"), (0, "b"), (11, "c"), (-1, "d"), (None, "e")],
        "key long, label string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, partners, how):
    assert_rows(
        salted_join(skewed, partners, ["key"], how),
        skewed.join(partners, "key", how).collect(),
    )


def test_salted_join_spreads_identical_rows_across_partitions(spark, skewed, partners):
    with using_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        rows = (
            salted_join(skewed, partners, ["key"], "left")
            .select("key", F.spark_partition_id())
            .collect()
        )
    partition_counts = Counter(partition_id for key, partition_id in rows if key == 0)
    assert max(partition_counts.values()) < partition_counts.total() / 3


def test_salted_join_rejects_full_outer_join(skewed, partners):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, partners, ["key"], "full")


def test_only_hot_keys_get_salt_buckets(skewed):
    assert_rows(find_hot_keys(skewed, ["key"]), [(0, TARGET_SALT_BUCKETS // 2)])


def test_salt_buckets_scale_with_shuffle_partitions(spark, skewed):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        hot_keys_df = find_hot_keys(skewed, ["key"])
    # The target bucket size is now three rows, so the null key (five rows) is also hot.
    assert_rows(hot_keys_df, [(0, 1000), (None, 2)])


def test_salted_join_preserves_unhashable_columns(skewed, partners):
    df = skewed.withColumn("tags", F.create_map(F.lit("kind"), "key"))
    assert (
        salted_join(df, partners, ["key"], spread_by=["key"])
        .filter("tags.kind = key")
        .count()
        == 6001
    )


def test_lookup_join_broadcasts_only_when_measured_size_is_small(
    skewed, partners, join_strategy
):
    joined_df = lookup_join(skewed, materialize(partners), ["key"])
    assert ("_salt" in get_physical_plan(joined_df)) == (join_strategy == "salted")
    assert joined_df.count() == 6001


def test_prefilter_keeps_all_matching_rows(skewed, partners, join_strategy):
    filtered_df = prefilter_by_keys(skewed, materialize(partners), ["key"])
    assert filtered_df.filter("key IN (0, 11) OR key IS NULL").count() == 3006
    assert filtered_df.count() == (3006 if join_strategy == "broadcast" else 6000)


def test_split_skewed_keys_isolates_only_keys_above_threshold(skewed, join_strategy):
    df = skewed.dropna()
    regular_df, hot_df, total = split_skewed_keys(df, ["key"], 2999)
    assert_rows(regular_df, [(key,) for key in range(11, 6000, 2)])
    assert_rows(hot_df, [(0,)] * 3000)
    assert total == 5995

    regular_df, hot_df, total = split_skewed_keys(df, ["key"], 3000)
    assert (
        regular_df.count() == total == 5995
        and hot_df.isEmpty()
        and "Join" not in get_physical_plan(regular_df)
    )


def test_max_row_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", None, "z"),
        ("a", -5, None),
        (None, 1, "x"),
        (None, 2, "w"),
        ("b", None, None),
    ]
    df = spark.createDataFrame(rows, "key string, rank int, label string")
    max_rows_df = max_row_per_key(df, ["key"], ["rank"], count=F.count(F.lit(1)))
    assert_rows(
        max_rows_df, [("a", -5, None, 2), (None, 2, "w", 2), ("b", None, None, 1)]
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_count_distinct_records_deduplicates_across_full_id_range(spark):
    ids = [*range(-70, 200), 2**63 - 1, -(2**63), 2**32, 2**32 + 64]
    records = [(record_id, [None, "a", "b"][record_id % 3]) for record_id in ids]
    df = spark.createDataFrame(
        records + records[::7] + records[:1] * 50, "record_id long, kind string"
    )
    assert_rows(
        count_distinct_records(df, "kind"), Counter(kind for _, kind in records).items()
    )
    assert_rows(count_distinct_records(df), [(len(ids),)])


def make_timestamp_rows(step, count):
    """Generate (key, time, value) rows around the Unix epoch, each within a microsecond of a multiple of `step`."""
    rng = random.Random(7)
    times = [
        datetime(1970, 1, 1)
        + step * rng.randrange(-60, 60)
        + timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        for _ in range(count)
    ]
    return [
        (key, time, rng.randrange(1, 9))
        for key, time in sorted({(rng.choice("ab"), time) for time in times})
    ]


def test_range_sum_matches_brute_force(spark):
    rows = make_timestamp_rows(timedelta(minutes=15), 200)
    radius = timedelta(minutes=30)
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, value long")
    expected = [
        (
            key,
            time,
            value,
            sum(v for k, t, v in rows if k == key and abs(t - time) <= radius),
        )
        for key, time, value in rows
    ]
    assert_rows(
        with_range_sum(df, ["key"], "time", "value", radius, "nearby"), expected
    )


def test_following_min_has_unbounded_lookahead(spark):
    rows = [
        (key, time, value > 1)
        for key, time, value in make_timestamp_rows(timedelta(days=1), 120)
    ]
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, wanted boolean")
    expected = [
        (
            key,
            time,
            True,
            min(
                (t for k, t, s in rows if k == key and t > time and not s), default=None
            ),
        )
        for key, time, is_selected in rows
        if is_selected
    ]
    candidate_time = F.when(~F.col("wanted"), F.col("time"))
    assert_rows(
        with_following_min(df, ["key"], "time", candidate_time, "wanted", "next"),
        expected,
    )


@pytest.mark.parametrize("block", [None, "block"])
def test_previous_value_matches_lag_with_or_without_time_buckets(spark, block):
    rows = make_timestamp_rows(timedelta(hours=7), 120)
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, value long")
    df = df.withColumn(
        "block", F.when(F.col("key") == "a", F.year(F.col("time").cast("date")))
    )
    expected = [
        (*row, prev[2] if prev[0] == row[0] else None)
        for prev, row in zip([(None,), *rows], rows)
    ]
    assert_rows(
        with_previous_value(
            df, ["key"], "time", F.col("value"), "previous", block
        ).drop("block"),
        expected,
    )
