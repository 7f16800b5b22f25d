"""Stable sharding by weighted rendezvous hashing.

See Thaler and Ravishankar, "Using Name-Based Mappings to Increase Hit Rates" (1998), and for the weights
Schindelhauer and Schomaker, "Weighted Distributed Hash Tables" (2005). Each key is hashed to an exponentially
distributed score per shard and assigned to the shard with the lowest score. A score depends only on the key and
that shard, so adding a shard moves rows only into it, and disabling one reassigns only its own rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.llm.corpus import deduplicate_by_id
from airstats.llm.numbering import with_offsets

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard for ``key`` as an index into ``weights``.

    Keys are distributed in proportion to the weights, and a weight of 0 disables a shard. Keys are hashed as
    strings, so widening an integer column does not change assignments. Ties are broken by lowest shard index.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(shard: int, weight: float) -> Column:
        if not weight:
            return F.lit(math.inf)
        hash_value = F.xxhash64(F.lit(seed), key.cast("string"), F.lit(shard))
        uniform = (F.shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) + 0.5) / float(
            1 << _FRACTION_BITS
        )
        return -F.log(uniform) / float(weight)

    scores = F.array(
        *(score_shard(shard, weight) for shard, weight in enumerate(weights))
    )
    return (F.array_position(scores, F.array_min(scores)) - 1).cast("int")


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and computed without loading a whole shard into one task. Assignment
    depends only on ``key``, so null, long and duplicate texts get no special handling. Rows with a null key are
    dropped and the rest are deduplicated by key. Existing ``shard`` and ``slot`` columns are overwritten. Empty
    input returns an empty result.
    """
    records = deduplicate_by_id(df.drop("shard", "slot"), key).select(
        F.struct("*").alias("record"),
        F.col(key).cast("string").alias("key"),
        rendezvous_shard(F.col(key), weights, seed).alias("shard"),
    )
    return with_offsets(records, "key", F.lit(1), "slot", within=["shard"]).select(
        "record.*", "shard", "slot"
    )


def write_shards(
    df: DataFrame,
    path: str,
    weights: Sequence[float],
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard. ``path`` must not exist."""
    assign_shards(df, weights, key, seed).write.partitionBy("shard").parquet(path)
