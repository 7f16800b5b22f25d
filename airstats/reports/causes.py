"""Reports on delay causes: airline performance, departure congestion and late-aircraft delay propagation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.functions.flags import is_delayed
from airstats.functions.measures import count_delays, sum_columns
from airstats.functions.times import week_start
from airstats.operators.daily_stats import airport_date_keys, filter_valid_airport_date
from airstats.operators.ranking import max_row_per_key
from airstats.operators.records import all_not_null, deduplicate_records
from airstats.operators.sequences import assign_run_ids, with_range_sum
from airstats.schemas import STATS_KEY


def excess_delays(flights: DataFrame) -> DataFrame:
    """Compare each airline's yearly delays with the number expected from the delay rates of its airport-days."""
    airline_counts = (
        filter_valid_airport_date(flights)
        .groupBy(*airport_date_keys(), "airline")
        .agg(*count_delays(flights))
    )
    baseline_rates = airline_counts.groupBy(*STATS_KEY).agg(
        (F.sum("total_delays") / F.sum("total_flights")).alias("share")
    )
    return (
        airline_counts.join(baseline_rates, list(STATS_KEY))
        .groupBy("airline", F.year("date").alias("year"))
        .agg(
            *sum_columns("total_flights", "total_delays"),
            F.sum(F.col("total_flights") * F.col("share")).alias("expected_delays"),
        )
        .withColumn("delay_index", F.try_divide("total_delays", "expected_delays"))
    )


def compute_congestion(
    flights: DataFrame, window_radius: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count flights and delays by airport and number of other departures scheduled within ``window_radius``."""
    departure_counts = (
        deduplicate_records(
            flights.filter(all_not_null("origin", "sched_dep")),
            "origin",
            "sched_dep",
            "depdel15",
        )
        .groupBy(F.col("origin").alias("airport"), "sched_dep")
        .agg(*count_delays(flights))
    )
    return (
        with_range_sum(
            departure_counts,
            ["airport"],
            "sched_dep",
            "total_flights",
            window_radius,
            "nearby",
        )
        .groupBy("airport", (F.col("nearby") - 1).alias("neighbours"))
        .agg(*sum_columns("total_flights", "total_delays"))
    )


def _merge_delay_segments(segments: DataFrame, can_merge: Column) -> DataFrame:
    """Merge consecutive segments of legs within a block when the delay propagates from one to the next.

    ``opens`` and ``closes`` mark the first and last segment of a block. On-time legs between them
    only terminate the preceding chain, so they are dropped.
    """
    block_window = Window.partitionBy("tail_number", "block").orderBy("sched_dep")

    def get_previous(name: str) -> Column:
        return F.lag(name).over(block_window)

    continues_chain = (
        can_merge
        & F.col("delayed")
        & get_previous("delayed")
        & (F.col("flightdate") == get_previous("flightdate"))
        & (F.col("origin") == get_previous("dest"))
    )
    flagged = segments.withColumns(
        {
            "closes": F.lead("sched_dep").over(block_window).isNull(),
            "continues": continues_chain,
        }
    )
    is_first_run = F.col("run") == 1
    return (
        assign_run_ids(flagged, block_window, F.col("continues"))
        .filter(F.col("delayed") | is_first_run | F.col("closes"))
        .groupBy("tail_number", "block", "run")
        .agg(
            F.min(
                F.struct("sched_dep", "record_id", "flightdate", "origin", "delayed")
            ).alias("first"),
            F.max_by("dest", "sched_dep").alias("dest"),
            F.bool_or("closes").alias("closes"),
            *sum_columns("legs", "delay_minutes"),
        )
        .select("*", "first.*", is_first_run.alias("opens"))
        .drop("first", "run")
    )


def find_delay_chains(flights: DataFrame) -> DataFrame:
    """Find runs of two or more connecting delayed legs on the same aircraft, identified by their first leg.

    Legs are first merged within each departure week. Only each week's first and last segment are then
    sorted per aircraft, to merge chains that cross Sunday midnight. This avoids sorting a skewed tail
    number, such as a placeholder shared by many aircraft, in a single task.
    """
    records = flights.filter(all_not_null("tail_number", "sched_dep")).select(
        "tail_number",
        "sched_dep",
        "record_id",
        "flightdate",
        "origin",
        "dest",
        is_delayed(flights).alias("delayed"),
        F.coalesce("dep_delay", F.lit(0)).alias("delay_minutes"),
    )
    legs = max_row_per_key(records, ["tail_number", "sched_dep"], ["record_id"])
    weekly_segments = _merge_delay_segments(
        legs.withColumns({"block": week_start("sched_dep"), "legs": F.lit(1)}),
        F.lit(True),
    )

    is_boundary = F.col("opens") | F.col("closes")
    is_chain = F.col("legs") >= 2
    candidates = weekly_segments.filter(is_boundary | is_chain).withColumn(
        "block", F.when(~is_boundary, F.col("block"))
    )
    return (
        _merge_delay_segments(candidates, F.col("opens"))
        .filter(is_chain)
        .select(
            F.col("record_id").alias("root_record_id"),
            "tail_number",
            F.col("origin").alias("root_airport"),
            "legs",
            "delay_minutes",
        )
    )
