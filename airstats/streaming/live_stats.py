"""Incremental updates to the warehouse table from the status feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from airstats.functions.cells import to_day
from airstats.functions.flags import holds, parse_text_flag, parse_number
from airstats.functions.measures import percentage_columns, sum_columns
from airstats.functions.payloads import extract_json_string, parse_json_fields
from airstats.schemas import (
    AIRPORT_WIDTH,
    COUNTS,
    STATS_KEY,
    MESSAGE_SCHEMA,
    WAREHOUSE_SCHEMA,
    extend_schema,
    project_schema,
    schema_of,
)
from airstats.sinks.batch_log import BatchLog, KeyedLog
from airstats.sinks.tables import FolderTable, by_id_range, by_month
from airstats.streaming.job import MicroBatch, merge_aggregates
from airstats.streaming.repeats import DeduplicatingJob
from airstats.streaming.versions import compute_count_deltas, upsert_versions

_STATE_SCHEMA = extend_schema(
    project_schema(MESSAGE_SCHEMA, "event_time", "message_id"),
    airport=StringType(),
    date=DateType(),
    **dict.fromkeys(COUNTS, BooleanType()),
)
_REJECTED_SCHEMA = extend_schema(
    project_schema(MESSAGE_SCHEMA, "message_id", "payload"), reason=StringType()
)


class FeedToWarehouse(DeduplicatingJob):
    """Maintains daily statistics in ``output``/warehouse, counting each flight once using its latest message.

    ``output``/flights stores that message's values. A newer message retracts the previous counts, even from a
    different airport-day, and rows with no remaining flights are deleted. Invalid messages are written to
    ``output``/unused with their payload and rejection reason.
    """

    id_column = "message_id"
    input_schema = project_schema(
        MESSAGE_SCHEMA,
        "message_id",
        "flight_id",
        "event_time",
        "published_at",
        "payload",
    )
    partitioning = by_id_range("flight_id")

    @cached_property
    def target(self) -> FolderTable:
        path = f"{self.output}/warehouse"
        return FolderTable(
            self.spark,
            path,
            WAREHOUSE_SCHEMA,
            by_month("date"),
            retain="total_flights > 0",
        )

    @cached_property
    def flights(self) -> KeyedLog:
        schema = schema_of(flight_id=LongType(), version=_STATE_SCHEMA)
        return KeyedLog(
            self.spark,
            f"{self.output}/flights",
            schema,
            ["flight_id"],
            self.partitioning,
        )

    @cached_property
    def unused(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/unused", _REJECTED_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        text_fields = ("FlightDate", "Cancelled", "Diverted", "DepDel15")
        fields = F.col("members")
        parsed = stream.withColumn(
            "members",
            parse_json_fields(F.col("payload"), text_fields, typed=["Origin"]),
        ).withColumns(
            {
                "airport": extract_json_string(fields["Origin"]),
                "date": to_day(fields["FlightDate"]),
            }
        )
        reject_reason = (
            F.when(F.isnull("flight_id"), "no_flight_id")
            .when(F.isnull("event_time"), "no_event_time")
            .when(fields.isNull(), "malformed")
            .when(F.isnull("date"), "bad_date")
            .when(~holds(F.length("airport").between(1, AIRPORT_WIDTH)), "bad_airport")
        )
        is_delayed = parse_number(fields["DepDel15"]) == 1
        outcomes = map(
            holds,
            (
                F.lit(True),
                is_delayed,
                parse_text_flag(fields["Cancelled"]),
                parse_text_flag(fields["Diverted"]),
            ),
        )
        return parsed.withColumn("reason", reject_reason).select(
            "message_id",
            "flight_id",
            F.struct("event_time", "message_id", *STATS_KEY, *outcomes)
            .cast(_STATE_SCHEMA)
            .alias("version"),
            F.when(F.isnotnull("reason"), F.col("payload")).alias("payload"),
            "reason",
        )

    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        self.unused.append(batch.frame.filter(F.isnotnull("reason")), batch_id)
        changes = upsert_versions(
            self.flights,
            batch.reduced_to(batch.frame.filter(F.isnull("reason"))),
            batch_id,
        )
        deltas = compute_count_deltas(
            changes, lambda version: [version[name].alias(name) for name in STATS_KEY]
        )
        merge_aggregates(
            self.target,
            deltas,
            batch_id,
            STATS_KEY,
            sum_columns(*COUNTS),
            percentage_columns(),
        )

    def read(self) -> DataFrame:
        return self.target.read()
