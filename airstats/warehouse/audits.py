"""Warehouse table audits: duplicate keys, inconsistent measures, date gaps and reconciliation with staged runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.operators.records import all_not_null
from airstats.schemas import PERCENTAGE_TO_COUNT, COUNTS, STATS_KEY, STATS_COLUMNS
from airstats.warehouse.keyed_loads import get_latest_per_key


def find_duplicate_keys(stats: DataFrame) -> DataFrame:
    """Return the airport-days with more than one row, with the number of distinct rows in ``versions``."""
    return (
        stats.groupBy(*STATS_COLUMNS)
        .count()
        .groupBy(*STATS_KEY)
        .agg(F.sum("count").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("row_count") > 1)
    )


def _classify_measure_issue(count_name: str, percentage_name: str) -> Column:
    total_flights = F.col("total_flights").cast("long")
    count = F.col(count_name).cast("long")
    basis_points = (F.col(percentage_name) * 100).cast("long")
    # |percentage - 100 * count / total_flights| > 0.005, rearranged to use only integer arithmetic.
    exceeds_tolerance = (
        F.abs(basis_points * total_flights - 10_000 * count) * 2 > total_flights
    )
    return (
        F.when(~all_not_null("total_flights", count_name, percentage_name), "missing")
        .when((total_flights < 1) | ~count.between(0, total_flights), "impossible")
        .when(exceeds_tolerance, "wrong_percentage")
    )


def find_inconsistent_measures(stats: DataFrame) -> DataFrame:
    """Count the rows with missing, out-of-range or inconsistent values per key and measure."""
    checks = (
        F.struct(
            F.lit(name.removesuffix("_percentage")).alias("measure"),
            _classify_measure_issue(count_name, name).alias("problem"),
        )
        for name, count_name in PERCENTAGE_TO_COUNT.items()
    )
    return (
        stats.select(*STATS_KEY, F.inline(F.array(*checks)))
        .filter(all_not_null("problem"))
        .groupBy(*STATS_KEY, "measure", "problem")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def missing_days(stats: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each airport's first and last date.

    Dates are deduplicated first, so each window partition has at most one row per calendar day.
    """
    previous_date = F.lag("date").over(Window.partitionBy("airport").orderBy("date"))
    airport_dates = (
        stats.select(*STATS_KEY).distinct().withColumn("previous", previous_date)
    )
    return airport_dates.select(
        "airport",
        F.date_add("previous", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "previous") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def compare_with_staged(stats: DataFrame, staged: DataFrame) -> DataFrame:
    """For each key on either side, report whether all warehouse rows match the counts of the latest staged row.

    Both sides are reduced to one row per key before the join.
    """
    counts = F.struct(*(F.col(name).cast("long").alias(name) for name in COUNTS))
    latest_staged = get_latest_per_key(
        staged.filter(all_not_null(*STATS_KEY)).select("run_id", *STATS_KEY, *COUNTS)
    ).select(
        *STATS_KEY,
        F.col("total_flights").alias("staged_flights"),
        counts.alias("staged"),
    )
    warehouse_summary = stats.groupBy(*STATS_KEY).agg(
        F.max("total_flights").alias("warehouse_flights"),
        F.count(F.lit(1)).alias("rows"),
        F.min(counts).alias("least"),
        F.max(counts).alias("greatest"),
    )
    status = (
        F.when(F.col("rows").isNull(), "only_staged")
        .when(F.col("staged").isNull(), "only_warehouse")
        .when(
            (F.col("least") == F.col("staged"))
            & (F.col("greatest") == F.col("staged")),
            "equal",
        )
        .otherwise("different")
    )
    return latest_staged.join(warehouse_summary, list(STATS_KEY), "full").select(
        *STATS_KEY,
        status.alias("status"),
        "staged_flights",
        "warehouse_flights",
        F.coalesce("rows", F.lit(0)).alias("warehouse_rows"),
    )
