"""Aggregate flights into counts and percentages per airport and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.functions.flags import is_cancelled, is_delayed, is_diverted
from airstats.functions.measures import count_outcomes, percentage_columns


def airport_date_keys() -> list[Column]:
    """Return the airport and date grouping keys. Codes are not normalised, and nulls form their own group."""
    return [F.col("origin").alias("airport"), F.col("flightdate").alias("date")]


def stats_sort_order() -> list[Column]:
    """Return the sort order for published statistics: date descending, then airport ascending."""
    return [F.col("date").desc_nulls_last(), F.col("airport").asc_nulls_first()]


def filter_valid_airport_date(flights: DataFrame) -> DataFrame:
    """Return the flights with a non-null origin and date."""
    return flights.filter(F.col("origin").isNotNull() & F.col("flightdate").isNotNull())


def add_flight_indicators(flights: DataFrame) -> DataFrame:
    """Return each record's ID, date and origin with 0/1 indicators for delay, cancellation and diversion."""
    return flights.select(
        "record_id",
        "flightdate",
        "origin",
        is_delayed(flights).cast("int").alias("is_delayed"),
        is_cancelled(flights).cast("int").alias("is_cancelled"),
        is_diverted(flights).cast("int").alias("is_diverted"),
    )


def compute_daily_counts(flights: DataFrame) -> DataFrame:
    """Count flights, delays, cancellations and diversions per airport and day. Every input row is counted.

    Partial aggregation means that even a hub airport shuffles only one row per day and task.
    """
    return flights.groupBy(*airport_date_keys()).agg(*count_outcomes(flights))


def compute_daily_stats(flights: DataFrame) -> DataFrame:
    """Return the result of :func:`compute_daily_counts` with percentage columns, sorted for publishing.

    Fails if any of the columns flightdate, origin, cancelled, diverted or depdel15 is missing.
    """
    return (
        compute_daily_counts(flights)
        .withColumns(percentage_columns())
        .orderBy(*stats_sort_order())
    )
