"""Queries that run the batch jobs against a snapshot directory.

The snapshot's line tables are unpacked into CSV directories and its warehouse table is copied, both to scratch
space. The jobs then run exactly as they do from the command line, and their output is read back.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.filesystem import ManagedDirectory
from airstats.functions.times import timestamp_ntz_literal
from airstats.operators.daily_stats import (
    compute_daily_stats,
    add_flight_indicators,
    stats_sort_order,
)
from airstats.operators.ranking import top_n
from airstats.operators.records import FLIGHT_NATURAL_KEY
from airstats.plans import archive, batch, cleaning, ingest, load, transform
from airstats.plans.corrections import CurrentFlights
from airstats.plans.refresh import IncrementalStatsTable
from airstats.schemas import FLIGHT_FILE_COLUMNS
from airstats.sources.file_sets import relative_path
from airstats.sources.flight_files import read_flight_files
from airstats.sources.line_tables import (
    nonblank_lines,
    restore_original_lines,
    original_path,
    read_line_table,
    unpack_lines,
)
from airstats.sources.snapshot import read_flights, read_table
from airstats.sources.stats_files import read_stats_files
from airstats.warehouse.rules import compute_control_totals, validate_and_quarantine
from airstats.warehouse.targets import open_scratch_warehouse, copy_warehouse_to_scratch
from airstats.workspace import create_scratch_folder, make_scratch_path

RERUN_MODES = ("append", "append", "overwrite", "overwrite")
FIRST_STATS_BEFORE = datetime(2020, 12, 15)


def _unpack_flight_files(spark: SparkSession, sf_dir: str) -> ManagedDirectory:
    return unpack_lines(read_table(spark, sf_dir, "flight_file_lines"))


def _unpack_stats_files(spark: SparkSession, sf_dir: str) -> ManagedDirectory:
    return unpack_lines(read_table(spark, sf_dir, "stats_file_lines"))


def _reports_to_df(
    spark: SparkSession, label: str, reports: Mapping[object, load.LoadReport]
) -> DataFrame:
    """Return one row per load report, with its key in ``reports`` stored in the column named by ``label``."""
    count_fields = ("rows_source", "rows_rejected", "rows_before", "rows_after")
    report_structs = [
        F.struct(
            F.lit(key).alias(label),
            *(
                F.lit(getattr(report, name)).alias(name)
                for name in ("mode", "outcome", "counts_match")
            ),
            *(
                F.lit(getattr(report, name)).cast("long").alias(name)
                for name in count_fields
            ),
        )
        for key, report in reports.items()
    ]
    return spark.tvf.inline(F.array(*report_structs))


def airport_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute flight, delay, cancellation and diversion counts and percentages per airport and day."""
    return compute_daily_stats(read_flights(spark, sf_dir))


def recent_airport_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The statistics of the twenty newest airport-days."""
    return top_n(
        airport_daily_stats(spark, sf_dir),
        stats_sort_order(),
        transform.RESULT_PREVIEW_ROWS,
    )


def flight_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 0/1 delay, cancellation and diversion indicators for each flight record."""
    return add_flight_indicators(read_flights(spark, sf_dir))


def run_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows at each batch stage: flights, airport-days, staged rows and warehouse rows."""
    airport_days_df = (
        read_flights(spark, sf_dir).groupBy("origin", "flightdate").count()
    )
    totals_df = airport_days_df.select(
        F.coalesce(F.sum("count"), F.lit(0)).alias("flight_rows"),
        F.count(F.lit(1)).alias("airport_days"),
    )
    tables = {"staged_rows": "staged_stats", "target_rows": "warehouse_stats"}
    return totals_df.withColumns(
        {
            name: read_table(spark, sf_dir, table).select(F.count(F.lit(1))).scalar()
            for name, table in tables.items()
        }
    )


def batch_control_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly flight control totals for the airport-days that would be loaded or rejected."""
    return compute_control_totals(airport_daily_stats(spark, sf_dir))


def scan_flight_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the five typed flight columns from the input directory, regardless of each file's column layout."""
    input_dir = _unpack_flight_files(spark, sf_dir).path
    file_path = original_path(relative_path(spark, input_dir, F.col("file"))).alias(
        "file_path"
    )
    return read_flight_files(spark, input_dir).select(file_path, "*").drop("file")


def scan_stats_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the staging directory as the load job does, applying the declared schema by column position."""
    return read_stats_files(spark, _unpack_stats_files(spark, sf_dir).path)


def transform_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the transform job on the input directory and read back its sorted CSV output."""
    with _unpack_flight_files(spark, sf_dir) as input_dir:
        report = transform.transform_files(
            spark, input_dir, make_scratch_path(spark, "stats")
        )
    return transform.read_output(spark, report.path)


def transform_job_single_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transform the listed input files into a single sorted CSV file and read it back."""
    with _unpack_flight_files(spark, sf_dir) as input_dir:
        report = transform.transform_to_single_file(
            spark, input_dir, make_scratch_path(spark, "stats")
        )
    return transform.read_output(spark, report.path)


def publish_named_stats_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the statistics as one named file in the staging directory and return all files' non-blank lines."""
    with unpack_lines(
        read_table(spark, sf_dir, "stats_file_lines"), lines_per_piece=None
    ) as staging_dir:
        transform.write_daily_stats(
            read_flights(spark, sf_dir), staging_dir, single_file=True
        )
        return nonblank_lines(spark, staging_dir).withColumn(
            "file_path", original_path(F.col("file_path"))
        )


def ingest_all_flight_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the flight files into one typed table and return each column's type and counts."""
    with _unpack_flight_files(spark, sf_dir) as input_dir:
        return ingest.describe_columns(
            ingest.ingest_files(spark, input_dir, make_scratch_path(spark, "flights"))
        )


def _warehouse_after_load(spark: SparkSession, sf_dir: str, mode: str) -> DataFrame:
    target = copy_warehouse_to_scratch(spark, sf_dir)
    with _unpack_stats_files(spark, sf_dir) as staging_dir:
        load.load_files(staging_dir, target, make_scratch_path(spark, "rejects"), mode)
    return target.read()


def load_job_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse table after appending the staged files."""
    return _warehouse_after_load(spark, sf_dir, "append")


def load_job_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse table after overwriting it with the staged files."""
    return _warehouse_after_load(spark, sf_dir, "overwrite")


def _first_load_outcomes(spark: SparkSession, sf_dir: str, mode: str) -> DataFrame:
    targets = {
        "absent": open_scratch_warehouse(spark),
        "existing": copy_warehouse_to_scratch(spark, sf_dir),
    }
    reports = {}
    with _unpack_stats_files(spark, sf_dir) as staging_dir:
        for name, target in targets.items():
            try:
                reports[name] = load.load_files(
                    staging_dir, target, make_scratch_path(spark, "rejects"), mode
                )
            except load.TargetExistsError as exc:
                reports[name] = exc.report
    outcomes_df = _reports_to_df(spark, "target", reports)
    return outcomes_df.select(
        "target", "outcome", "rows_source", "rows_before", "rows_after", "counts_match"
    )


def load_job_error_if_exists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the outcomes of loading a missing and an existing warehouse table in ``error`` mode."""
    return _first_load_outcomes(spark, sf_dir, "error").drop("counts_match")


def load_job_ignore_if_exists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the outcomes of loading a missing and an existing warehouse table in ``ignore`` mode."""
    return _first_load_outcomes(spark, sf_dir, "ignore")


def load_rerun_reconciliation(
    spark: SparkSession, sf_dir: str, modes: Sequence[str] = RERUN_MODES
) -> DataFrame:
    """Report row counts and distinct key counts for repeated loads of the same staged rows."""
    target = copy_warehouse_to_scratch(spark, sf_dir)
    validated = validate_and_quarantine(
        read_table(spark, sf_dir, "staged_stats"), make_scratch_path(spark, "rejects")
    )
    reports, key_counts = {}, []
    for load_no, mode in enumerate(modes, start=1):
        reports[load_no] = load.load_validated_rows(validated, target, mode)
        key_counts.append(target.read().select("airport", "date").distinct().count())
    return _reports_to_df(spark, "load_no", reports).select(
        "load_no",
        "mode",
        "rows_source",
        "rows_rejected",
        "rows_before",
        "rows_after",
        F.element_at(F.lit(key_counts), F.col("load_no"))
        .cast("long")
        .alias("keys_after"),
        F.col("counts_match").alias("ok"),
    )


def batch_transform_then_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse table after transforming the input directory and appending the result."""
    target = copy_warehouse_to_scratch(spark, sf_dir)
    with _unpack_flight_files(spark, sf_dir) as input_dir:
        batch.transform_then_load(input_dir, make_scratch_path(spark, "batch"), target)
    return target.read()


def batch_clean_and_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild a warehouse table from the input directory, deduplicating flights and normalizing airport codes."""
    target = open_scratch_warehouse(spark)
    with _unpack_flight_files(spark, sf_dir) as input_dir:
        lines_df = restore_original_lines(
            read_line_table(spark, input_dir, everything=False)
        )
        cleaning.clean_and_publish(
            lines_df, make_scratch_path(spark, "cleaning"), target
        )
    return target.read()


def batch_restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load an empty warehouse table with a batch that is interrupted twice and restarted, and return the table.

    The first attempt stops between the stages. The second stops after the load writes its rows but before it
    is marked complete. The third completes the batch, and the fourth is a no-op.
    """
    target = open_scratch_warehouse(spark)
    work_dir = make_scratch_path(spark, "batch")

    def create_batch() -> batch.RestartableBatch:
        return batch.RestartableBatch(
            lambda: read_flights(spark, sf_dir), work_dir, target
        )

    create_batch().run(until="transform")
    create_batch().load()
    create_batch().run()
    create_batch().run()
    return target.read()


def refresh_for_late_flights(
    spark: SparkSession, sf_dir: str, cut: datetime = FIRST_STATS_BEFORE
) -> DataFrame:
    """Build statistics from the records reported before ``cut``, then refresh them incrementally with the rest."""
    flights_df = read_flights(spark, sf_dir)
    is_before_cutoff = F.col("reported_at") < timestamp_ntz_literal(cut)
    stats_table = IncrementalStatsTable(spark, make_scratch_path(spark, "stats"))
    with create_scratch_folder(spark, "records") as input_dir:
        for batch_filter in (is_before_cutoff, ~is_before_cutoff):
            refresh_count = stats_table.refreshes()
            flights_df.filter(batch_filter).select(*FLIGHT_FILE_COLUMNS).write.mode(
                "append"
            ).parquet(input_dir)
            stats_table.refresh(input_dir)
    return stats_table.read(added_by=refresh_count + 1)


def merge_flight_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each flight after merging duplicates and corrections."""
    flights_df = read_flights(spark, sf_dir)
    current_flights = CurrentFlights(
        spark, make_scratch_path(spark, "flights"), flights_df.schema
    )
    current_flights.merge(flights_df)
    return current_flights.read().select(
        "record_id",
        *FLIGHT_NATURAL_KEY,
        "cancelled",
        "diverted",
        "depdel15",
        "versions",
        "first_reported_at",
    )


def archive_flights_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the flight records by month and return the manifest."""
    return archive.manifest(
        archive.write_archive(
            read_flights(spark, sf_dir), make_scratch_path(spark, "archive")
        )
    )
