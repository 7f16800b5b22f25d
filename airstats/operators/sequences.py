"""Per-key time series calculations that avoid sending a key's entire history to one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airstats.functions.flags import holds
from airstats.functions.times import epoch_micros, floor_divide, micros, week_start

# Block size as a multiple of the window radius. At 16, replication across block boundaries adds about 1/8 more rows.
_BLOCK_SIZE_MULTIPLIER = 16


def assign_run_ids(
    df: DataFrame, window: WindowSpec, continues_run: Column, output_col: str = "run"
) -> DataFrame:
    """Number the runs of consecutive rows in ``window``. A row starts a new run unless ``continues_run`` is true."""
    flagged = df.withColumn(output_col, (~holds(continues_run)).cast("long"))
    return flagged.withColumn(
        output_col,
        F.sum(output_col).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def with_range_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    radius: timedelta,
    output_col: str,
) -> DataFrame:
    """Add a per-key rolling sum of ``value_col`` over rows at most ``radius`` away, including the current row.

    Time is partitioned into blocks, and rows near a boundary are replicated to the adjacent block. The sum is
    the difference of two running totals, so the cost doesn't grow with the number of rows in the window.
    """
    radius_micros = micros(radius)
    block_micros = micros(radius) * _BLOCK_SIZE_MULTIPLIER
    ts = F.col("_at")
    blocks = F.sequence(
        floor_divide(ts - radius_micros, block_micros),
        floor_divide(ts + radius_micros, block_micros),
    )
    window = Window.partitionBy(*keys, "_block").orderBy(ts)
    sum_through_end = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, radius_micros)
    )
    sum_before_start = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -radius_micros - 1)
    )
    return (
        df.withColumn("_at", epoch_micros(F.col(time_col)))
        .withColumn("_block", F.explode(blocks))
        .withColumn(
            output_col, sum_through_end - F.coalesce(sum_before_start, F.lit(0))
        )
        .filter(F.col("_block") == floor_divide(ts, block_micros))
        .drop("_at", "_block")
    )


def with_following_min(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    wanted: str,
    output_col: str,
) -> DataFrame:
    """Return the rows where ``wanted`` is true, with the minimum ``value`` over later rows of the same key.

    ``df`` must have one row per key and timestamp. If ``value`` is a struct whose first field is the timestamp, this
    is an unbounded forward as-of join. Rows are searched individually within the same week, and through one
    aggregate per week after that. The search and the weekly aggregates share one shuffle.
    """
    week_keys = [*keys, "_week"]
    partitioned = (
        df.withColumn("_week", week_start(time_col))
        .repartition(*week_keys)
        .withColumn("_value", value)
    )
    strictly_later = (Window.unboundedPreceding, -1)
    same_week = (
        Window.partitionBy(*week_keys)
        .orderBy(F.desc(time_col))
        .rowsBetween(*strictly_later)
    )
    later_weeks = (
        Window.partitionBy(*keys).orderBy(F.desc("_week")).rowsBetween(*strictly_later)
    )
    later_week_mins = (
        partitioned.groupBy(*week_keys)
        .agg(F.min("_value").alias("_value"), F.bool_or(wanted).alias(wanted))
        .withColumn("_beyond", F.min("_value").over(later_weeks))
        .filter(wanted)
        .select(*week_keys, "_beyond")
    )
    return (
        partitioned.withColumn("_within", F.min("_value").over(same_week))
        .filter(wanted)
        .join(later_week_mins, week_keys, "left")
        .select(*df.columns, F.least("_within", "_beyond").alias(output_col))
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    output_col: str,
    block: str | None = None,
) -> DataFrame:
    """Add ``value`` from the previous row of the same key. ``df`` must have one row per key and timestamp.

    Rows are sorted within each day. Only each day's first and last rows are then sorted per key, to lag across days.

    ``block`` names a column to partition by instead of the day. A key whose ``block`` is always null is not split,
    and needs no shuffle here if ``df`` is already partitioned by ``keys`` and ``block``.
    """
    block_key = F.col(block) if block else F.col(time_col).cast("date")
    block_window = Window.partitionBy(*keys, block_key).orderBy(time_col)
    has_block = block_key.isNotNull()
    is_first = F.lag(time_col).over(block_window).isNull()
    is_last = F.lead(time_col).over(block_window).isNull()
    lagged = df.withColumns(
        {
            output_col: F.lag(value).over(block_window),
            "_opens": is_first,
            "_closes": is_last,
        }
    )
    boundary_rows = lagged.filter(has_block & (F.col("_opens") | F.col("_closes")))
    cross_block = boundary_rows.withColumn(
        output_col, F.lag(value).over(Window.partitionBy(*keys).orderBy(time_col))
    )
    return (
        lagged.filter(~(has_block & F.col("_opens")))
        .unionByName(cross_block.filter("_opens"))
        .drop("_opens", "_closes")
    )
