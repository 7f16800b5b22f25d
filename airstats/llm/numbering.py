"""Contiguous row offsets, computed without shuffling a whole table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.llm.corpus import attach, materialise


def with_offsets(
    df: DataFrame, key: str, length: Column, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``length`` within each group.

    Rows are ordered by a hash of their unique ``key``, so the result does not depend on the partitioning. The
    leading bits of the hash split n rows into about sqrt(n) buckets. One window accumulates the bucket totals and
    another runs within each bucket, so no window partition holds much more than sqrt(n) rows.
    """
    bucket_bits = max(1, df.count().bit_length() // 2)
    key_hash = F.xxhash64(key)
    bucket_cols = [*within, "_bucket"]
    bucketed = df.withColumn("_bucket", F.shiftright(key_hash, 64 - bucket_bits))

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    totals = bucketed.groupBy(*bucket_cols).agg(F.sum(length).alias("_total"))
    bucket_offsets = materialise(
        totals.select(
            *bucket_cols,
            sum_preceding(F.col("_total"), within, "_bucket").alias("_start")
        )
    )
    local_offsets = bucketed.withColumn(
        output_col, sum_preceding(length, bucket_cols, key_hash, key)
    )
    return attach(local_offsets, bucket_offsets, bucket_cols).select(
        *df.columns, (F.col("_start") + F.col(output_col)).alias(output_col)
    )
