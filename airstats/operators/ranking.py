"""Top-N and max-per-key selection without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``position`` column.

    Each task keeps only its local top rows, so the unpartitioned window sees at most ``n`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return one row per key, the one with the greatest ``order_by`` values. Nulls rank lowest.

    Uses an aggregate rather than a window, so the rows of a hot key are reduced before the shuffle.
    ``extra_aggs`` adds named aggregates computed over all rows of the key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner"),
        *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return max_rows.select(*keys, "_winner.*", *extra_aggs).select(
        *df.columns, *extra_aggs
    )
