"""Ground time reports: delay recovery during aircraft turnarounds, and missed passenger connections."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.functions.flags import is_cancelled, is_diverted
from airstats.functions.times import epoch_micros, floor_divide, micros, month_start
from airstats.operators.dominance import sum_weights_below
from airstats.operators.joins import split_skewed_keys
from airstats.operators.ranking import max_row_per_key
from airstats.operators.records import all_not_null, deduplicate_records
from airstats.operators.sequences import with_previous_value
from airstats.session import get_shuffle_partitions

LATE_MINUTES = 15
GROUND_BUCKET_MINUTES = 15

_MICROS_PER_MINUTE = micros(timedelta(minutes=1))
_MICROS_PER_DAY = micros(timedelta(days=1))
_EVENTS_PER_TASK = 100_000
_BLOCK_KEYS = ("airport", "airline", "block")
_AIRLINE_DAY_KEYS = ("airline", "block")

# Skew threshold: at two events per flight, an unsplit airline-day fills at most half a task.
_FLIGHTS_PER_AIRLINE_DAY = _EVENTS_PER_TASK // 4

# Skew threshold: an unsplit aircraft fills at most a quarter of a task, or about 15 years of heavy use.
_RECORDS_PER_TASK = 200_000
_RECORDS_PER_AIRCRAFT = _RECORDS_PER_TASK // 4


def turnarounds(flights: DataFrame) -> DataFrame:
    """Count late arrivals that left on time and average the delay recovered, per airport and scheduled ground time.

    A single shuffle colocates each aircraft's records for deduplication and pairing of consecutive legs. Skewed
    tail numbers, such as placeholders, are deduplicated first and then partitioned by day.
    """
    records = flights.filter(all_not_null("tail_number", "sched_dep")).select(
        *("tail_number", "record_id", "flightdate", "origin", "dest"),
        *("sched_dep", "sched_arr", "dep_delay", "arr_delay"),
        (~is_cancelled(flights)).alias("flown"),
        (~is_cancelled(flights) & ~is_diverted(flights)).alias("landed"),
    )
    non_skewed, skewed, row_count = split_skewed_keys(
        records, ["tail_number"], _RECORDS_PER_AIRCRAFT
    )
    num_partitions = max(
        get_shuffle_partitions(flights.sparkSession), 1 + row_count // _RECORDS_PER_TASK
    )
    skewed_legs = max_row_per_key(skewed, ["tail_number", "sched_dep"], ["record_id"])
    skewed_by_day = skewed_legs.withColumn("day", F.col("sched_dep").cast("date"))
    partitioned = non_skewed.unionByName(
        skewed_by_day, allowMissingColumns=True
    ).repartition(num_partitions, "tail_number", "day")
    legs = max_row_per_key(
        partitioned, ["tail_number", "day", "sched_dep"], ["record_id"]
    )
    arrival = F.struct("flightdate", "dest", "sched_arr", "arr_delay", "landed")
    paired_legs = with_previous_value(
        legs, ["tail_number"], "sched_dep", arrival, "inbound", block="day"
    )

    ground_micros = epoch_micros(F.col("sched_dep")) - epoch_micros(
        F.col("inbound.sched_arr")
    )
    bucket = floor_divide(ground_micros, GROUND_BUCKET_MINUTES * _MICROS_PER_MINUTE)
    follows_inbound = (F.col("inbound.flightdate") == F.col("flightdate")) & (
        F.col("inbound.dest") == F.col("origin")
    )
    arrived_late = F.col("inbound.arr_delay") >= LATE_MINUTES
    return (
        paired_legs.filter(
            follows_inbound
            & F.col("inbound.landed")
            & F.col("flown")
            & all_not_null("inbound.arr_delay", "dep_delay")
        )
        .filter(ground_micros >= 0)
        .groupBy(
            F.col("origin").alias("airport"),
            (bucket * GROUND_BUCKET_MINUTES).alias("ground_minutes"),
        )
        .agg(
            F.count(F.lit(1)).alias("turnarounds"),
            F.count_if(arrived_late).alias("late_arrivals"),
            F.count_if(arrived_late & (F.col("dep_delay") < LATE_MINUTES)).alias(
                "recovered"
            ),
            F.avg(
                F.when(
                    arrived_late,
                    F.col("inbound.arr_delay").cast("long") - F.col("dep_delay"),
                )
            ).alias("mean_made_up"),
        )
    )


def _count_connections(
    events: pa.Table, min_layover: int, max_layover: int, min_transfer: int
) -> pa.Table:
    """Count each arrival's scheduled, operated and missed connections to departures in the same block."""
    events = events.sort_by([(name, "ascending") for name in _BLOCK_KEYS])
    keys = np.column_stack(
        [
            events[name].combine_chunks().dictionary_encode().indices
            for name in _BLOCK_KEYS
        ]
    )
    block_ids = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
    is_arrival, actual_times, weights = (
        events[name].to_numpy() for name in ("arrives", "actual", "flights")
    )
    # Offset the blocks along a single timeline, far enough apart that no search window spans two blocks.
    timeline = (
        block_ids * 4 * (_MICROS_PER_DAY + max_layover)
        + events["scheduled"].to_numpy()
        - events["block"].to_numpy() * _MICROS_PER_DAY
    )

    departure_order = np.flatnonzero(~is_arrival)[np.argsort(timeline[~is_arrival])]
    start = np.searchsorted(
        timeline[departure_order], timeline[is_arrival] + min_layover, "left"
    )
    end = np.searchsorted(
        timeline[departure_order], timeline[is_arrival] + max_layover, "right"
    )
    operated_weights = weights * events["operates"].to_numpy()
    ready_times = actual_times[is_arrival] + min_transfer
    scheduled_cumsum, operated_cumsum = (
        np.concatenate([[0], np.cumsum(counts[departure_order])])
        for counts in (weights, operated_weights)
    )
    missed = sum_weights_below(
        actual_times[departure_order],
        operated_weights[departure_order],
        start,
        end,
        ready_times,
    )
    return pa.table(
        {
            **{name: events[name].filter(is_arrival) for name in ("airport", "month")},
            "connections": (scheduled_cumsum[end] - scheduled_cumsum[start])
            * weights[is_arrival],
            "operated": (operated_cumsum[end] - operated_cumsum[start])
            * operated_weights[is_arrival],
            "missed": missed * operated_weights[is_arrival],
        }
    )


def _build_timetable(flights: DataFrame) -> DataFrame:
    """Select the columns needed to count connections, with times as :func:`epoch_micros` and delays in minutes."""

    def build_timing_columns(time_col: str, delay_col: str) -> list[Column]:
        delay_minutes = F.when(
            all_not_null(time_col), F.coalesce(F.col(delay_col).cast("long"), F.lit(0))
        )
        return [
            epoch_micros(F.col(time_col)).alias(time_col),
            delay_minutes.alias(delay_col),
        ]

    is_operated = ~is_cancelled(flights)
    return flights.filter(all_not_null("airline")).select(
        *("record_id", "airline", "origin", "dest"),
        is_operated.alias("flown"),
        (is_operated & ~is_diverted(flights)).alias("landed"),
        *build_timing_columns("sched_dep", "dep_delay"),
        *build_timing_columns("sched_arr", "arr_delay"),
    )


def _month_from_micros(time_col: str) -> Column:
    """Convert a column of :func:`epoch_micros` to the first day of its month."""
    return month_start(
        F.date_from_unix_date(floor_divide(F.col(time_col), _MICROS_PER_DAY))
    )


def _deduplicate(records: DataFrame) -> DataFrame:
    return deduplicate_records(records, *records.drop("record_id").columns)


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition by ``keys`` and store the partition ID in ``task``, so grouping by it needs no extra shuffle."""
    partition_id = F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")
    return rows.withColumn("task", partition_id).repartitionById(num_partitions, "task")


def _events(
    records: DataFrame,
    keys: Sequence[str],
    include_arrival: Column,
    include_departure: Column,
) -> DataFrame:
    """Explode records into arrival and departure events with ``keys``, emitting each only if its condition is true."""

    def build_event(
        airport_col: str, operated_col: str, time_col: str, delay_col: str
    ) -> Column:
        return F.struct(
            F.lit(airport_col == "dest").alias("arrives"),
            F.col(airport_col).alias("airport"),
            F.col(operated_col).alias("operates"),
            F.col(time_col).alias("scheduled"),
            F.col(delay_col).alias("delay"),
        )

    arrival = F.when(
        include_arrival, build_event("dest", "landed", "sched_arr", "arr_delay")
    )
    departure = F.when(
        include_departure, build_event("origin", "flown", "sched_dep", "dep_delay")
    )
    return records.select(*keys, F.inline(F.array(arrival, departure))).filter(
        all_not_null("airport")
    )


def _count_connections_by_task(
    events: DataFrame, time_limits: Sequence[int]
) -> DataFrame:
    actual_time = F.col("scheduled") + F.col("delay") * _MICROS_PER_MINUTE
    return (
        events.withColumns(
            {"month": _month_from_micros("scheduled"), "actual": actual_time}
        )
        .drop("delay")
        .groupBy("task")
        .applyInArrow(
            lambda group: _count_connections(group, *time_limits),
            "airport string, month date, connections long, operated long, missed long",
        )
    )


def count_missed_connections(
    flights: DataFrame,
    min_layover: timedelta = timedelta(minutes=45),
    max_layover: timedelta = timedelta(minutes=180),
    min_transfer: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count scheduled, lost and missed same-airline connections per airport and month.

    A connection is a departure scheduled ``min_layover`` to ``max_layover`` after an arrival. It is lost if either
    flight is cancelled or the inbound flight is diverted. Otherwise, it is missed if delays leave less than
    ``min_transfer``. Pairs are counted from sorted events without being materialized.

    A single shuffle colocates each airline-day for deduplication and counting across all its airports. Skewed
    airline-days are pre-aggregated into distinct arrivals and departures, then partitioned by airport.
    """
    time_limits = [
        micros(duration) for duration in (min_layover, max_layover, min_transfer)
    ]
    records = _build_timetable(flights)
    block = F.col("block")

    # Replicate each flight to its departure day and the days its connections depart, which usually coincide.
    departure_day = floor_divide(F.col("sched_dep"), _MICROS_PER_DAY)
    first_day, last_day = (
        floor_divide(F.col("sched_arr") + layover, _MICROS_PER_DAY)
        for layover in time_limits[:2]
    )
    days = F.array_union(
        F.array(departure_day), F.coalesce(F.sequence(first_day, last_day), F.array())
    )
    records_by_day = records.withColumn("block", F.explode(days)).filter(
        all_not_null("block")
    )
    include_arrival = block.between(first_day, last_day)
    include_departure = block == departure_day

    non_skewed, skewed, row_count = split_skewed_keys(
        records_by_day, _AIRLINE_DAY_KEYS, _FLIGHTS_PER_AIRLINE_DAY
    )
    num_partitions = 1 + 2 * row_count // _EVENTS_PER_TASK
    non_skewed_events = _events(
        _deduplicate(
            _repartition_by_keys(non_skewed, _AIRLINE_DAY_KEYS, num_partitions)
        ),
        ["task", *_AIRLINE_DAY_KEYS],
        include_arrival,
        include_departure,
    )
    skewed_events = _events(
        _deduplicate(skewed), _AIRLINE_DAY_KEYS, include_arrival, include_departure
    )
    unit_weight_events = non_skewed_events.withColumn("flights", F.lit(1).cast("long"))
    aggregated_events = skewed_events.groupBy(*skewed_events.columns).agg(
        F.count(F.lit(1)).alias("flights")
    )
    connection_counts = _count_connections_by_task(
        unit_weight_events, time_limits
    ).union(
        _count_connections_by_task(
            _repartition_by_keys(aggregated_events, _BLOCK_KEYS, num_partitions),
            time_limits,
        )
    )

    # Subtract self-connections: an invalid record that arrives at its own origin before departing can match itself.
    gap = F.col("sched_dep") - F.col("sched_arr")
    landed = F.col("landed")
    below_min_transfer = (
        gap + (F.col("dep_delay") - F.col("arr_delay")) * _MICROS_PER_MINUTE
        < time_limits[2]
    )
    self_connections = _deduplicate(
        records.filter(
            (F.col("dest") == F.col("origin")) & gap.between(*time_limits[:2])
        )
    )
    corrections = (
        -condition.cast("long")
        for condition in (F.lit(True), landed, landed & below_min_transfer)
    )
    return (
        connection_counts.union(
            self_connections.select(
                "dest", _month_from_micros("sched_arr"), *corrections
            )
        )
        .groupBy("airport", "month")
        .agg(
            F.sum("connections").alias("connections"),
            F.sum(F.col("connections") - F.col("operated")).alias("lost"),
            F.sum("missed").alias("missed"),
        )
        .filter(F.col("connections") > 0)
    )
