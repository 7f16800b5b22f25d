"""Route-level reliability reports. A route is a directed (origin, destination) pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.functions.flags import is_cancelled, is_delayed
from airstats.functions.measures import count_outcomes, percentage_columns, sum_columns
from airstats.functions.times import minutes_between
from airstats.operators.joins import lookup_join
from airstats.operators.records import all_not_null, deduplicate_records
from airstats.operators.sequences import with_following_min
from airstats.schemas import COUNTS, MEASURES
from airstats.workspace import materialize

ROUTE_KEYS = ("origin", "dest")


def compute_route_reliability(flights: DataFrame) -> DataFrame:
    """Compute per-route measures, including the exact median and 90th percentile of arrival delay.

    Percentiles are derived from a histogram with one row per minute of delay, which avoids collecting
    or sorting the individual flights of a busy route.
    """
    route_window = Window.partitionBy(*ROUTE_KEYS)
    measured_count = F.sum(F.when(all_not_null("arr_delay"), F.col("total_flights")))
    histogram = (
        flights.filter(all_not_null(*ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS, "arr_delay")
        .agg(*count_outcomes(flights))
        .withColumns(
            {
                "up_to_here": measured_count.over(route_window.orderBy("arr_delay")),
                "measured": measured_count.over(route_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("up_to_here") * 100 >= F.col("measured") * percent,
                F.col("arr_delay"),
            )
        )

    return (
        histogram.groupBy(*ROUTE_KEYS)
        .agg(
            *sum_columns(*COUNTS),
            percentile(50).alias("median_arr_delay"),
            percentile(90).alias("p90_arr_delay"),
        )
        .withColumns(percentage_columns())
        .select(*ROUTE_KEYS, *MEASURES, "median_arr_delay", "p90_arr_delay")
    )


def compute_waits_after_cancellation(flights: DataFrame) -> DataFrame:
    """For each cancelled flight, return the next operated flight on its route and the wait in minutes."""
    departure_keys = [*ROUTE_KEYS, "sched_dep"]
    records = flights.filter(all_not_null(*departure_keys)).withColumn(
        "cancelled", is_cancelled(flights)
    )
    departures = records.groupBy(*departure_keys).agg(
        F.min(F.when(~F.col("cancelled"), F.col("record_id"))).alias("operated"),
        F.bool_or("cancelled").alias("any_cancelled"),
    )
    operated_departure = F.when(
        all_not_null("operated"), F.struct("sched_dep", "operated")
    )
    next_departures = with_following_min(
        departures, ROUTE_KEYS, "sched_dep", operated_departure, "any_cancelled", "next"
    ).select(
        *departure_keys,
        F.col("next.operated").alias("next_record_id"),
        minutes_between(F.col("sched_dep"), F.col("next.sched_dep")).alias(
            "wait_minutes"
        ),
    )
    cancelled_flights = deduplicate_records(
        records.filter("cancelled"), *departure_keys
    )
    return lookup_join(
        cancelled_flights, materialize(next_departures), departure_keys
    ).select("record_id", *ROUTE_KEYS, "next_record_id", "wait_minutes")


def find_most_delayed_routes(flights: DataFrame, per_mille: int = 4) -> DataFrame:
    """Return delay counts for routes with at least ``per_mille`` thousandths of all delayed departures.

    Each task shuffles one partial count per route, which costs about as much as a heavy-hitter sketch.
    The counts are exact, so they satisfy any error bound that a sketch could guarantee.
    """
    delay_counts = (
        flights.filter(all_not_null(*ROUTE_KEYS) & is_delayed(flights))
        .groupBy(*ROUTE_KEYS)
        .agg(F.count(F.lit(1)).alias("delays"))
    )
    return delay_counts.filter(
        F.col("delays") * 1000
        >= delay_counts.select(F.sum("delays")).scalar() * per_mille
    )
