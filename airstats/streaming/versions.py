"""Incremental counts over versioned records, where newer versions replace older ones.

A *version* is a struct with leading fields that define the version order and a flag for each of the four counts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.functions.measures import sum_columns
from airstats.operators.joins import prefilter_by_keys
from airstats.schemas import COUNTS, STATS_KEY
from airstats.sinks.batch_log import KeyedLog
from airstats.streaming.job import MicroBatch
from airstats.workspace import materialize


def upsert_versions(state: KeyedLog, batch: MicroBatch, batch_id: int) -> DataFrame:
    """Upsert each key's latest ``version`` in ``batch`` into ``state``, unless the stored version is newer.

    Returns the keys that changed, with their ``version`` and the one that it ``replaced``, if any.
    """
    existing = prefilter_by_keys(
        state.versions_before(batch_id, batch.extent), batch, state.keys
    )
    changes = materialize(
        batch.frame.select(*state.keys, "version")
        .unionByName(
            existing.withColumn("replaced", F.col("version")), allowMissingColumns=True
        )
        .groupBy(*state.keys)
        .agg(F.max("version").alias("version"), F.max("replaced").alias("replaced"))
        .filter(~F.col("version").eqNullSafe(F.col("replaced")))
    ).frame
    state.append(changes, batch_id)
    return changes


def compute_count_deltas(
    changes: DataFrame, key_fn: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    """Return count deltas for airport-days whose counts changed. ``key_fn`` maps a version to its airport and date."""

    def build_signed_counts(version_column: str, sign: int) -> Column:
        counts = (
            (F.col(version_column)[count_name].cast("long") * sign).alias(count_name)
            for count_name in COUNTS
        )
        return F.when(
            F.isnotnull(version_column),
            F.struct(*key_fn(F.col(version_column)), *counts),
        )

    deltas = changes.select(
        F.inline(
            F.array_compact(
                F.array(
                    build_signed_counts("version", 1),
                    build_signed_counts("replaced", -1),
                )
            )
        )
    )
    return (
        deltas.groupBy(*STATS_KEY)
        .agg(*sum_columns(*COUNTS))
        .filter(" OR ".join(f"{name} <> 0" for name in COUNTS))
    )
