"""Revision history (SCD Type 2) of each airport-day across successive transform runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from airstats.functions.times import floor_divide
from airstats.operators.records import all_not_null
from airstats.schemas import COMPUTED_SCHEMA, COUNTS, STATS_KEY, extend_schema
from airstats.sinks.tables import FolderTable, by_month

HISTORY_SCHEMA = extend_schema(
    COMPUTED_SCHEMA[: len(STATS_KEY)],
    version=IntegerType(),
    **dict.fromkeys(("from_run", "to_run", *COUNTS), LongType()),
)

RUNS_PER_BLOCK = 1 << 12


def open_history_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the table that stores the result of :func:`build_revision_history`."""
    return FolderTable(spark, path, HISTORY_SCHEMA, by_month("date"))


def build_revision_history(
    staged: DataFrame, runs_per_block: int = RUNS_PER_BLOCK
) -> DataFrame:
    """Return one row per version of an airport-day's counts, with the range of runs in which it was current.

    A version starts at a key's first run and whenever its counts differ from the previous run's. To avoid sending
    all of a key's rows through one task, runs are compared within blocks of run ids. Only the block summaries are
    then sorted per key, to detect versions that continue from the previous block.
    """
    block_keys = [*STATS_KEY, "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("run_id")
    version_starts = (
        staged.filter(all_not_null(*STATS_KEY))
        .select(*STATS_KEY, "run_id", *COUNTS)
        .distinct()
        .withColumns(
            {
                "block": floor_divide(F.col("run_id"), runs_per_block),
                "counts": F.struct(*COUNTS),
            }
        )
        .withColumn(
            "unchanged", F.col("counts").eqNullSafe(F.lag("counts").over(block_window))
        )
        .filter(~F.col("unchanged"))
        .withColumns(
            {
                "place": F.row_number().over(block_window),
                "next_run": F.lead("run_id").over(block_window),
            }
        )
    )

    key_window = Window.partitionBy(*STATS_KEY).orderBy("block")
    later_blocks_window = (
        Window.partitionBy(*STATS_KEY)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("first.counts").eqNullSafe(
        F.lag("last_counts").over(key_window)
    )
    first_change = F.when(F.col("carried") == 1, F.col("first.next_run")).otherwise(
        F.col("first.run_id")
    )
    block_summaries = (
        version_starts.groupBy(*block_keys)
        .agg(
            F.min(F.struct("run_id", "next_run", "counts")).alias("first"),
            F.max_by("counts", "run_id").alias("last_counts"),
            F.max("place").alias("starts"),
        )
        .withColumn("carried", is_continuation.cast("int"))
        .select(
            *block_keys,
            "carried",
            (
                F.sum(F.col("starts") - F.col("carried")).over(key_window)
                - F.col("starts")
            ).alias("shift"),
            F.min(first_change).over(later_blocks_window).alias("next_change"),
        )
    )
    return (
        version_starts.join(block_summaries, block_keys)
        .filter(F.col("place") > F.col("carried"))
        .select(
            *STATS_KEY,
            (F.col("shift") + F.col("place")).cast("int").alias("version"),
            F.col("run_id").alias("from_run"),
            F.coalesce("next_run", "next_change").alias("to_run"),
            *COUNTS,
        )
    )
