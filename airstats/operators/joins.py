"""Skew-aware joins for data whose larger side may have a hot key, such as a hub airport or one huge file."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.session import get_shuffle_partitions
from airstats.workspace import FIELD_BYTES, Stored, can_broadcast, materialize

# A key is hot if it holds more than 1/N of its table, where N is the larger of this and the shuffle partition count.
TARGET_SALT_BUCKETS = 256


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return the hot keys of ``rows``, with the number of salt buckets each one needs in ``_slices``.

    There are always fewer hot keys than the target bucket count, so the result is safe to broadcast.
    """
    num_buckets = max(TARGET_SALT_BUCKETS, get_shuffle_partitions(rows.sparkSession))
    key_weights = rows.groupBy(*keys).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("_weight")
    )
    total_weight = key_weights.select(F.sum("_weight")).scalar()
    salt_buckets = F.ceil(
        F.try_divide(F.col("_weight"), total_weight) * num_buckets
    ).cast("int")
    return key_weights.select(*keys, salt_buckets.alias("_slices")).filter(
        F.col("_slices") > 1
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to spread them across tasks.

    Rows with a hot key are hashed into salt buckets, and matching rows in ``other`` are replicated to every bucket.
    Other keys use a single bucket. The salt depends on a row's values, so it is deterministic across task
    retries, and on its input partition, so that identical rows are spread too.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``hot`` accepts a precomputed result of
    :func:`find_hot_keys`. ``spread_by`` lists the columns hashed for the salt and defaults to all columns.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the copied side"
        )
    hot = F.broadcast(find_hot_keys(rows, keys) if hot is None else hot)
    salt_buckets = F.coalesce(F.col("_slices"), F.lit(1))
    salted = (
        rows.withColumn(
            "_salt", F.hash(F.spark_partition_id(), *(spread_by or rows.columns))
        )
        .join(hot, list(keys), "left")
        .withColumn("_salt", F.pmod("_salt", salt_buckets))
    )
    replicated = other.join(hot, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame,
    lookup: Stored,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a materialized lookup table to ``rows``, using a broadcast join if it fits and a salted join otherwise."""
    if lookup.small:
        return rows.join(F.broadcast(lookup.frame), list(keys), how)
    return salted_join(rows, lookup.frame, keys, how, hot, spread_by)


def prefilter_by_keys(
    rows: DataFrame, wanted: Stored, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are not in ``wanted``, using a null-safe broadcast semi join on the key hash.

    This only reduces a later shuffle. False positives may remain, and nothing is dropped if ``wanted`` is large.
    """
    if not can_broadcast(rows.sparkSession, wanted.rows * FIELD_BYTES):
        return rows
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    hashes = F.broadcast(wanted.frame.select(key_hash))
    return (
        rows.select("*", key_hash)
        .join(hashes, "_key_hash", "left_semi")
        .drop("_key_hash")
    )


class SkewSplit(NamedTuple):
    """Rows with non-skewed keys (``usual``), rows with skewed keys (``crowded``) and the total row count."""

    usual: DataFrame
    crowded: DataFrame
    rows: int


def split_skewed_keys(
    rows: DataFrame, keys: Sequence[str], max_rows_per_key: int
) -> SkewSplit:
    """Split off the keys with more than ``max_rows_per_key`` rows, so that each remaining key fits in one task.

    ``keys`` must not be null. Skew detection reads only the key columns and shuffles only their counts.
    """
    is_skewed = F.col("count") > max_rows_per_key
    with materialize(
        rows.groupBy(*keys).count(), total=F.sum("count"), crowded=F.count_if(is_skewed)
    ) as key_counts:
        total = key_counts.metrics["total"] or 0
        if not key_counts.metrics["crowded"]:
            return SkewSplit(rows, rows.limit(0), total)
        skewed = materialize(key_counts.frame.filter(is_skewed).select(*keys))
    return SkewSplit(
        lookup_join(rows, skewed, keys, "left_anti"),
        lookup_join(rows, skewed, keys, "left_semi"),
        total,
    )
