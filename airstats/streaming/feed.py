"""Streaming jobs for the flight status feed, which has late, duplicate and out-of-order messages."""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    TimestampNTZType,
)

from airstats.functions.cells import to_day
from airstats.functions.flags import holds, parse_text_flag, parse_number
from airstats.functions.payloads import parse_json_fields
from airstats.functions.times import time_bucket_index, minutes_between
from airstats.operators.joins import lookup_join, prefilter_by_keys
from airstats.operators.records import all_not_null
from airstats.schemas import (
    FLIGHT_FILE_COLUMNS,
    MESSAGE_SCHEMA,
    project_schema,
    schema_of,
)
from airstats.sinks.batch_log import BatchLog, LogScope, KeyedLog
from airstats.sinks.tables import by_day, by_id_range
from airstats.streaming.job import MicroBatch
from airstats.streaming.repeats import DeduplicatingJob

# Lowercase event types for departures and landings.
DEPARTURE = "departed"
LANDINGS = ("arrived", "diverted")

RECORD_SCHEMA = schema_of(
    message_id=LongType(),
    flightdate=DateType(),
    origin=StringType(),
    delayed=BooleanType(),
    cancelled=BooleanType(),
    diverted=BooleanType(),
)
PAYLOAD_SCHEMA = project_schema(MESSAGE_SCHEMA, "message_id", "payload")
STATUS_SCHEMA = schema_of(
    flight_id=LongType(),
    status=StringType(),
    status_time=TimestampNTZType(),
    messages=LongType(),
    message_id=LongType(),
)
EVENT_SCHEMA = project_schema(
    MESSAGE_SCHEMA, "flight_id", "message_id", "event_type", "event_time"
)
PAIR_SCHEMA = schema_of(
    flight_id=LongType(),
    departure_id=LongType(),
    landing_id=LongType(),
    landing_type=StringType(),
    minutes=LongType(),
)


class _FeedJob(DeduplicatingJob):
    """Base class for jobs that consume feed messages."""

    id_column = "message_id"
    input_schema = project_schema(MESSAGE_SCHEMA, *EVENT_SCHEMA.names, "published_at")

    def _events(self, messages: DataFrame) -> DataFrame:
        valid_messages = messages.filter(
            all_not_null("flight_id", "event_type", "event_time")
        )
        return valid_messages.select(
            "message_id",
            "flight_id",
            F.lower("event_type").alias("event_type"),
            "event_time",
        )


class MessageIngest(_FeedJob):
    """Appends each message exactly once: to ``output``/records if it parses, otherwise to ``output``/dead_letters."""

    input_schema = project_schema(MESSAGE_SCHEMA, *PAYLOAD_SCHEMA.names, "published_at")

    @cached_property
    def records(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/records", RECORD_SCHEMA)

    @cached_property
    def dead_letters(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/dead_letters", PAYLOAD_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Parse payloads up front so that only malformed ones are stored and shuffled."""
        fields = F.col("members")
        return stream.withColumn(
            "members", parse_json_fields(F.col("payload"), FLIGHT_FILE_COLUMNS)
        ).select(
            "message_id",
            fields.isNotNull().alias("readable"),
            to_day(fields["FlightDate"]).alias("flightdate"),
            fields["Origin"].alias("origin"),
            holds(parse_number(fields["DepDel15"]) == 1).alias("delayed"),
            holds(parse_text_flag(fields["Cancelled"])).alias("cancelled"),
            holds(parse_text_flag(fields["Diverted"])).alias("diverted"),
            F.when(fields.isNull(), F.col("payload")).alias("payload"),
        )

    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        self.records.append(batch.frame.filter(F.col("readable")), batch_id)
        self.dead_letters.append(batch.frame.filter(~F.col("readable")), batch_id)

    def read(self) -> DataFrame:
        valid = self.records.read().withColumn("status", F.lit("ok"))
        malformed = self.dead_letters.read().select(
            "message_id", F.lit("malformed").alias("status")
        )
        return malformed.unionByName(valid, allowMissingColumns=True)


class FlightStatus(_FeedJob):
    """Keeps each flight's latest event in ``output``/status. An older event never replaces a newer one."""

    partitioning = by_id_range("flight_id")

    @cached_property
    def status(self) -> KeyedLog:
        return KeyedLog(
            self.spark,
            f"{self.output}/status",
            STATUS_SCHEMA,
            ["flight_id"],
            self.partitioning,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._events(stream)

    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        incoming = batch.frame.withColumnsRenamed(
            {"event_type": "status", "event_time": "status_time"}
        )
        existing = prefilter_by_keys(
            self.status.versions_before(batch_id, batch.extent), batch, ["flight_id"]
        )
        status_columns = ("status_time", "message_id", "status")
        latest = F.max(F.struct(*status_columns))
        new_count = F.count_if(F.isnull("batch"))
        # A flight's message count only increases, so the maximum stored count is the current one.
        total_count = F.coalesce(F.max("messages"), F.lit(0)) + new_count
        flights = (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy("flight_id")
            .agg(
                *(latest[name].alias(name) for name in status_columns),
                total_count.alias("messages"),
                new_count.alias("added"),
            )
        )
        self.status.append(flights.filter(F.col("added") > 0), batch_id)

    def read(self) -> DataFrame:
        return self.status.read().drop("message_id")


def _is_departure() -> Column:
    return F.col("event_type") == DEPARTURE


@dataclass
class DepartureLandingMatch(_FeedJob):
    """Matches each departure to the same flight's landings that follow within ``longest_flight``.

    Events are written to ``output``/events, and each pair to ``output``/pairs by the batch that completes it.
    Unmatched departures are computed at read time because their landings may still arrive. A stream-stream
    outer join would have to stop waiting for them once the watermark passed.
    """

    partitioning = by_day("CAST(event_time AS DATE)")

    longest_flight: timedelta = timedelta(hours=12)

    @cached_property
    def events(self) -> KeyedLog:
        return KeyedLog(
            self.spark,
            f"{self.output}/events",
            EVENT_SCHEMA,
            ["message_id"],
            self.partitioning,
        )

    @cached_property
    def pairs(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/pairs", PAIR_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._events(
            stream.filter(F.lower("event_type").isin(DEPARTURE, *LANDINGS))
        )

    def _new_pairs(self, batch: MicroBatch, prior_events: DataFrame) -> DataFrame:
        """Return the departure-landing pairs with at least one event in ``batch``.

        Prior events and the batch's departures are joined to the batch only within their own and the adjacent
        time bucket. This avoids a full self-join for a flight id with a very large number of messages.
        """
        bucket = time_bucket_index(F.col("event_time"), self.longest_flight)
        is_departure = _is_departure()
        probe_buckets = F.explode(
            F.array(bucket, F.when(is_departure, bucket + 1).otherwise(bucket - 1))
        )
        event = F.struct("message_id", "event_type", "event_time")
        join_keys = ["flight_id", "slot", "found_departs"]
        lookup = batch.frame.select("flight_id", bucket, is_departure, event).toDF(
            *join_keys, "found"
        )
        probe = prior_events.unionByName(batch.frame.filter(is_departure)).select(
            "flight_id", probe_buckets, ~is_departure, event
        )
        joined = lookup_join(
            probe.toDF(*join_keys, "seeker"), batch.reduced_to(lookup), join_keys
        )

        departure = F.when(F.col("found_departs"), F.col("found")).otherwise(
            F.col("seeker")
        )
        landing = F.when(F.col("found_departs"), F.col("seeker")).otherwise(
            F.col("found")
        )
        departure_time = departure["event_time"]
        landing_time = landing["event_time"]
        return joined.filter(
            landing_time.between(departure_time, departure_time + self.longest_flight)
        ).select(
            "flight_id",
            departure["message_id"].alias("departure_id"),
            landing["message_id"].alias("landing_id"),
            landing["event_type"].alias("landing_type"),
            minutes_between(departure_time, landing_time).alias("minutes"),
        )

    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        max_days = math.ceil(self.longest_flight / timedelta(days=1))
        ordinals = {
            day.toordinal() + offset
            for day in batch.extent.partitions
            for offset in range(-max_days, max_days + 1)
        }
        scope = LogScope(
            [
                date.fromordinal(ordinal)
                for ordinal in ordinals
                if 1 <= ordinal <= date.max.toordinal()
            ]
        )
        prior_events = self.events.latest(
            prefilter_by_keys(
                self.events.versions_before(batch_id, scope), batch, ["flight_id"]
            )
        )
        self.pairs.append(self._new_pairs(batch, prior_events), batch_id)
        self.events.append(batch.frame, batch_id)

    def read(self) -> DataFrame:
        pairs = self.pairs.read()
        departures = (
            self.events.read()
            .filter(_is_departure())
            .withColumnRenamed("message_id", "departure_id")
        )
        unmatched = departures.join(
            pairs.select("departure_id").distinct(), "departure_id", "left_anti"
        )
        return pairs.unionByName(
            unmatched.select("flight_id", "departure_id"), allowMissingColumns=True
        )
