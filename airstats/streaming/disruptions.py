"""Streaming jobs that detect airport disruptions in flight records: delay spikes and cancellation waves."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from airstats.functions.flags import is_cancelled, is_delayed
from airstats.functions.measures import sum_columns
from airstats.functions.times import time_bucket_index
from airstats.operators.records import all_not_null
from airstats.operators.sequences import assign_run_ids
from airstats.schemas import FLIGHT_SCHEMA, project_schema, schema_of
from airstats.sinks.tables import FolderTable, by_month
from airstats.streaming.job import MicroBatch, merge_aggregates
from airstats.streaming.repeats import DeduplicatingJob

ALERT_WINDOW = "3 hours"
ALERT_SLIDE = "1 hour"
ALERT_MIN_DELAYS = 2
ALERT_MIN_PERCENTAGE = 50

# Maximum gap within a wave, and the slot width. It divides a day evenly, so no slot spans two months.
WAVE_GAP = timedelta(hours=3)
WAVE_MIN_CANCELLATIONS = 2

HOURLY_COUNTS_SCHEMA = schema_of(
    airport=StringType(),
    hour=TimestampNTZType(),
    total_flights=LongType(),
    total_delays=LongType(),
)
SLOT_SCHEMA = schema_of(
    airport=StringType(),
    slot=LongType(),
    wave_start=TimestampNTZType(),
    wave_end=TimestampNTZType(),
    cancellations=LongType(),
)


class _DepartureJob(DeduplicatingJob):
    """Base class for jobs that process flight records with a non-null origin and scheduled departure."""

    id_column = "record_id"

    def _departures(self, flights: DataFrame, *columns: Column) -> DataFrame:
        scheduled = flights.filter(all_not_null("origin", "sched_dep"))
        return scheduled.select(
            "record_id", F.col("origin").alias("airport"), "sched_dep", *columns
        )


class DelayAlerts(_DepartureJob):
    """Alert on airports where at least half the departures in a three-hour sliding window are delayed.

    Hourly counts are persisted in ``output``/hours, so late-arriving records can trigger or retract an alert.
    """

    input_schema = project_schema(
        FLIGHT_SCHEMA, "record_id", "reported_at", "origin", "sched_dep", "depdel15"
    )

    @cached_property
    def hours(self) -> FolderTable:
        return FolderTable(
            self.spark, f"{self.output}/hours", HOURLY_COUNTS_SCHEMA, by_month("hour")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._departures(stream, is_delayed(stream).alias("delayed"))

    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        counts = batch.frame.select(
            "airport",
            F.window("sched_dep", ALERT_SLIDE)["start"].alias("hour"),
            F.lit(1).alias("total_flights"),
            F.col("delayed").cast("int").alias("total_delays"),
        )
        merge_aggregates(
            self.hours,
            counts,
            batch_id,
            ["airport", "hour"],
            sum_columns("total_flights", "total_delays"),
        )

    def read(self) -> DataFrame:
        delays = F.col("total_delays")
        return (
            self.hours.read()
            .withColumn(
                "window_start", F.window("hour", ALERT_WINDOW, ALERT_SLIDE)["start"]
            )
            .groupBy("airport", "window_start")
            .agg(*sum_columns("total_flights", "total_delays"))
            .filter(
                (delays >= ALERT_MIN_DELAYS)
                & (delays * 100 >= F.col("total_flights") * ALERT_MIN_PERCENTAGE)
            )
        )


def _wave_aggregates() -> list[Column]:
    return [
        F.min("wave_start").alias("wave_start"),
        F.max("wave_end").alias("wave_end"),
        *sum_columns("cancellations"),
    ]


class CancellationWaves(_DepartureJob):
    """Sessionize each airport's cancellations into waves with a maximum gap of three hours.

    Cancellations in the same three-hour slot always belong to the same wave, so ``output``/slots stores one row
    per airport and slot. Adjacent slots are merged on read, so a late-arriving record can extend a wave or merge
    two. Unlike with ``session_window``, no single task has to sort all of a hub airport's cancellations.
    """

    input_schema = project_schema(
        FLIGHT_SCHEMA, "record_id", "reported_at", "origin", "sched_dep", "cancelled"
    )

    @cached_property
    def slots(self) -> FolderTable:
        return FolderTable(
            self.spark, f"{self.output}/slots", SLOT_SCHEMA, by_month("wave_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._departures(stream.filter(is_cancelled(stream)))

    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        event_time = F.col("sched_dep")
        cancellations = batch.frame.select(
            "airport",
            time_bucket_index(event_time, WAVE_GAP).alias("slot"),
            event_time.alias("wave_start"),
            event_time.alias("wave_end"),
            F.lit(1).alias("cancellations"),
        )
        merge_aggregates(
            self.slots, cancellations, batch_id, ["airport", "slot"], _wave_aggregates()
        )

    def read(self) -> DataFrame:
        airport_window = Window.partitionBy("airport").orderBy("slot")
        is_within_gap = (
            F.col("wave_start") <= F.lag("wave_end").over(airport_window) + WAVE_GAP
        )
        return (
            assign_run_ids(self.slots.read(), airport_window, is_within_gap)
            .groupBy("airport", "run")
            .agg(*_wave_aggregates())
            .filter(F.col("cancellations") >= WAVE_MIN_CANCELLATIONS)
            .drop("run")
        )
