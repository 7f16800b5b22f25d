"""Incremental refresh of daily statistics from new and late-arriving flight records, without a full recompute."""

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from airstats import filesystem
from airstats.functions.measures import count_outcomes, percentage_columns, sum_columns
from airstats.operators.daily_stats import airport_date_keys
from airstats.schemas import (
    COMPUTED_SCHEMA,
    COUNTS,
    STATS_KEY,
    STATS_COLUMNS,
    extend_schema,
    schema_of,
)
from airstats.sinks.batch_log import BatchLog
from airstats.sinks.tables import FolderTable, by_month
from airstats.sources.file_sets import FileSet
from airstats.workspace import scratch_scope, materialize

log = logging.getLogger(__name__)

STORED_SCHEMA = extend_schema(
    COMPUTED_SCHEMA, added_flights=LongType(), refresh_no=LongType()
)
_APPLIED_SCHEMA = schema_of(file=StringType(), refresh_no=LongType())


def _merge_counts(existing_df: DataFrame, increment_df: DataFrame) -> DataFrame:
    return (
        existing_df.unionByName(increment_df, allowMissingColumns=True)
        .groupBy(*STATS_KEY)
        .agg(
            *sum_columns(*COUNTS),
            F.max_by("added_flights", "refresh_no").alias("added_flights"),
            F.max("refresh_no").alias("refresh_no"),
        )
        .withColumns(percentage_columns())
    )


class IncrementalStatsTable:
    """Daily statistics in a table at ``path``, divided by month, over a folder to which files are only added.

    ``path``.applied lists the files that each refresh has counted, so a record counts once whatever its dates
    say. A refresh writes its list first, and the list holds only once the statistics bear that refresh's number.
    The two thus can't get out of step, wherever a refresh stops.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = FolderTable(spark, path, STORED_SCHEMA, by_month("date"))
        self._applied = BatchLog(spark, f"{self.table.path}.applied", _APPLIED_SCHEMA)

    def refreshes(self) -> int:
        """Return the number of refreshes that added records."""
        return self.table.read().select(F.max("refresh_no")).first()[0] or 0

    def refresh(self, input_dir: str) -> int:
        """Process the new Parquet files in ``input_dir`` and return the number of airport-days changed.

        Only unprocessed files are read. Monthly partitions without new records aren't rewritten, and unaffected
        airport-days keep their values.
        """
        self.table.recover()
        refresh_no = self.refreshes() + 1
        files = FileSet(self.spark, input_dir, everything=True)
        if files.hidden:
            raise ValueError(
                f"Spark's Parquet reader would pass over {', '.join(files.hidden)}"
            )
        with scratch_scope():
            applied_df = self._applied.read().filter(F.col("refresh_no") < refresh_no)
            new_files = materialize(
                files.listing.join(applied_df, "file", "left_anti").withColumn(
                    "refresh_no", F.lit(refresh_no)
                )
            )
            changed_count = (
                self._add(new_files.frame, refresh_no) if new_files.rows else 0
            )
        log.info(
            "%s: refreshed %d airport-days from %d new files",
            self.table.name,
            changed_count,
            new_files.rows,
        )
        return changed_count

    def _add(self, files_df: DataFrame, refresh_no: int) -> int:
        paths = (unquote(row.file) for row in files_df.collect())
        flights_df = filesystem.load(
            self.spark, self.spark.read.format("parquet"), *paths
        )
        increment = materialize(
            flights_df.groupBy(*airport_date_keys())
            .agg(*count_outcomes(flights_df))
            .withColumns(
                {
                    "added_flights": F.col("total_flights"),
                    "refresh_no": F.lit(refresh_no),
                }
            )
        )
        if increment.rows:
            self._applied.append(files_df, refresh_no)
            self.table.replace(
                _merge_counts(self.table.read_near(increment.frame), increment.frame)
            )
        return increment.rows

    def read(self, added_by: int | None = None) -> DataFrame:
        """Return the statistics with ``added_flights`` for refresh number ``added_by`` (default: the latest).

        Each row only tracks the last refresh that updated it, so ``added_flights`` is 0 for any other refresh.
        """
        refresh_no = self.refreshes() if added_by is None else added_by
        added_flights = F.when(
            F.col("refresh_no") == refresh_no, F.col("added_flights")
        ).otherwise(0)
        return self.table.read().select(
            *STATS_COLUMNS, added_flights.alias("added_flights")
        )
