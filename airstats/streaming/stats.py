"""Streaming jobs that update daily airport statistics from files, corrected records or staged runs."""

import posixpath
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType

from airstats.functions.measures import (
    outcome_conditions,
    percentage_columns,
    sum_columns,
)
from airstats.operators.daily_stats import airport_date_keys, compute_daily_counts
from airstats.operators.records import (
    FLIGHT_DEDUP_KEY,
    FLIGHT_NATURAL_KEY,
    VERSION_ORDER,
    with_flight_dedup_key,
)
from airstats.schemas import (
    COMPUTED_SCHEMA,
    COUNTS,
    FLIGHT_SCHEMA,
    STATS_KEY,
    STAGED_SCHEMA,
    WAREHOUSE_SCHEMA,
    extend_schema,
    project_schema,
    schema_of,
)
from airstats.sinks.batch_log import KeyedLog
from airstats.sinks.tables import FolderTable, by_day, by_month
from airstats.sources.flight_files import read_flight_files
from airstats.sources.streams import (
    DEFAULT_FILES_PER_BATCH,
    read_csv_file_stream,
    write_hidden_file_markers,
)
from airstats.streaming.job import MicroBatch, StreamJob, merge_aggregates
from airstats.streaming.versions import compute_count_deltas, upsert_versions
from airstats.warehouse.keyed_loads import get_latest_per_key
from airstats.warehouse.rules import validate_and_quarantine
from airstats.workspace import materialize

_VERSION_SCHEMA = extend_schema(
    project_schema(FLIGHT_SCHEMA, *VERSION_ORDER),
    **dict.fromkeys(COUNTS, BooleanType()),
)
_CURRENT_SCHEMA = extend_schema(
    project_schema(FLIGHT_SCHEMA, *FLIGHT_NATURAL_KEY),
    lone_record=LongType(),
    version=_VERSION_SCHEMA,
)


class _DailyStatsJob(StreamJob):
    """Base class for jobs that maintain ``output``/stats, with one row per airport and date."""

    @cached_property
    def stats(self) -> FolderTable:
        return FolderTable(
            self.spark, f"{self.output}/stats", COMPUTED_SCHEMA, by_month("date")
        )

    def _add(self, counts: DataFrame, batch_id: int) -> None:
        merge_aggregates(
            self.stats,
            counts,
            batch_id,
            STATS_KEY,
            sum_columns(*COUNTS),
            percentage_columns(),
        )

    def read(self) -> DataFrame:
        return self.stats.read()


class FilesToDailyStats(_DailyStatsJob):
    """Adds each flight CSV file to the statistics as it lands, parsing it with its own header.

    Scans for hidden files (names starting with ``_`` or ``.``) at startup and after every batch.
    """

    input_schema = schema_of(file=StringType())

    def watch(
        self, folder: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
    ) -> DataFrame:
        return read_csv_file_stream(
            self.spark, folder, f"{self.output}/hidden_files", files_per_batch
        )

    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        # Safe to collect because the source limits the number of files per batch.
        paths = [unquote(row.file) for row in batch.frame.collect()]
        self._add(
            materialize(
                compute_daily_counts(read_flight_files(self.spark, paths))
            ).frame,
            batch_id,
        )
        write_hidden_file_markers(
            self.spark, posixpath.dirname(paths[0]), f"{self.output}/hidden_files"
        )


class CorrectedDailyStats(_DailyStatsJob):
    """Maintains statistics over a stream of flight records, where a correction retracts the previous version.

    ``output``/flights stores each flight's current version, partitioned by day. Each batch reads the affected
    partitions, appends any newer versions, and applies the resulting deltas to the statistics.
    """

    input_schema = project_schema(
        FLIGHT_SCHEMA,
        *FLIGHT_NATURAL_KEY,
        *VERSION_ORDER,
        "cancelled",
        "diverted",
        "depdel15",
    )
    partitioning = by_day("flightdate")

    @cached_property
    def flights(self) -> KeyedLog:
        return KeyedLog(
            self.spark,
            f"{self.output}/flights",
            _CURRENT_SCHEMA,
            FLIGHT_DEDUP_KEY,
            self.partitioning,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        outcome_flags = (
            condition.alias(name)
            for name, condition in outcome_conditions(stream).items()
        )
        version = F.struct(*VERSION_ORDER, *outcome_flags).alias("version")
        return with_flight_dedup_key(stream).select(*FLIGHT_DEDUP_KEY, version)

    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        self._add(
            compute_count_deltas(
                upsert_versions(self.flights, batch, batch_id),
                lambda _: airport_date_keys(),
            ),
            batch_id,
        )


class StatsToWarehouse(StreamJob):
    """Upserts a stream of staged statistics into ``output``/warehouse, keeping the latest run for each key.

    Invalid rows are quarantined in ``output``/rejects with a rejection reason and never overwrite existing rows.
    """

    input_schema = STAGED_SCHEMA

    @cached_property
    def target(self) -> FolderTable:
        schema = extend_schema(WAREHOUSE_SCHEMA, run_id=LongType())
        return FolderTable(
            self.spark, f"{self.output}/warehouse", schema, by_month("date")
        )

    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        valid_rows = validate_and_quarantine(
            batch.frame, f"{self.output}/rejects", load_name=f"batch-{batch_id}"
        ).fitting
        self.target.merge(
            valid_rows,
            lambda existing, incoming: get_latest_per_key(
                existing.unionByName(incoming)
            ),
        )

    def read(self) -> DataFrame:
        return self.target.read()
