"""Transform job: aggregate flight CSV files into daily airport statistics and write them as sorted CSV."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airstats import filesystem
from airstats.operators.daily_stats import compute_daily_stats, stats_sort_order
from airstats.previews import log_rows
from airstats.schemas import COMPUTED_SCHEMA, FLIGHT_FILE_COLUMNS
from airstats.sinks.csv_files import write_csv_file, write_csv_folder
from airstats.sources.file_sets import FileSet
from airstats.sources.flight_files import read_flight_files
from airstats.sources.stats_files import read_internal_csv

log = logging.getLogger(__name__)

SINGLE_FILE_NAME = "airport_daily_stats.csv"
INPUT_PREVIEW_ROWS = 5
RESULT_PREVIEW_ROWS = 20


@dataclass(frozen=True)
class TransformReport:
    """Input flight count, output airport-day count and output path of a transform run."""

    flights: int
    airport_days: int
    path: str


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the statistics that the transform job wrote to ``path``."""
    return read_internal_csv(spark, path, COMPUTED_SCHEMA)


def write_daily_stats(
    flights_df: DataFrame, output: str, *, single_file: bool = False
) -> TransformReport:
    """Write daily statistics, overwriting the ``output`` directory or, with ``single_file``, just one file in it.

    The flights are scanned once. Both reported counts are collected as observed metrics during the write,
    and the logged result preview is read back from the output.
    """
    log_rows(
        log,
        "first input rows",
        flights_df.select(*FLIGHT_FILE_COLUMNS),
        INPUT_PREVIEW_ROWS,
    )
    observation = Observation()
    stats_df = compute_daily_stats(flights_df).observe(
        observation,
        F.sum("total_flights").alias("flights"),
        F.count(F.lit(1)).alias("airport_days"),
    )
    path = (
        write_csv_file(stats_df, output, SINGLE_FILE_NAME)
        if single_file
        else write_csv_folder(stats_df, output)
    )

    report = TransformReport(
        observation.get["flights"] or 0, observation.get["airport_days"], path
    )
    log.info(
        "wrote %d airport-days from %d flights to %s",
        report.airport_days,
        report.flights,
        path,
    )
    sorted_df = read_output(flights_df.sparkSession, path).orderBy(*stats_sort_order())
    log_rows(log, "newest airport-days", sorted_df, RESULT_PREVIEW_ROWS)
    return report


def transform_files(
    spark: SparkSession,
    source: str | Sequence[str],
    output: str,
    *,
    single_file: bool = False,
) -> TransformReport:
    """Transform a directory's top-level CSV files, or a list of files, into sorted CSV. Raise if there are none."""
    input_dirs = (
        {source}
        if isinstance(source, str)
        else {posixpath.dirname(path) or "." for path in source}
    )
    if not single_file:
        filesystem.validate_output_path(spark, output, *input_dirs)
    elif filesystem.uri(spark, output) in {
        filesystem.uri(spark, input_dir) for input_dir in input_dirs
    }:
        raise ValueError(
            f"in {output}, the next run would take {SINGLE_FILE_NAME} for a flight file"
        )
    return write_daily_stats(
        read_flight_files(spark, source), output, single_file=single_file
    )


def transform_to_single_file(
    spark: SparkSession, source: str | Sequence[str], output: str
) -> TransformReport:
    """Log the input files in ``source`` (a directory or list) and transform them into one CSV file in ``output``."""
    paths = FileSet(spark, source).paths() if isinstance(source, str) else list(source)
    log.info("found %d flight files\n%s", len(paths), "\n".join(paths))
    return transform_files(spark, paths, output, single_file=True)
