"""Queries that run the data quality checks against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from airstats.quality import flight_files, records, stats_files
from airstats.sources.snapshot import read_flights, read_table
from airstats.workspace import make_scratch_path


def _read_flight_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "flight_file_lines")


def flight_file_header_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each file in the input directory is read, along with any header anomalies."""
    return flight_files.audit_headers(_read_flight_lines(spark, sf_dir))


def infer_flight_file_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each flight file and flag type conflicts across files."""
    return flight_files.infer_column_types(_read_flight_lines(spark, sf_dir))


def flight_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantined flight file lines with their file path, line number and rejection reason."""
    return flight_files.quarantine_lines(
        _read_flight_lines(spark, sf_dir), make_scratch_path(spark, "lines")
    ).bad


def redelivered_flight_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate flight files whose flights would be double-counted."""
    return flight_files.find_redeliveries(_read_flight_lines(spark, sf_dir))


def stats_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strictly validate each staged file against the declared schema."""
    return stats_files.validate_files(read_table(spark, sf_dir, "stats_file_lines"))


def flights_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and skew of every column in the flight records."""
    return records.profile_columns(read_flights(spark, sf_dir))


def flight_record_contradictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the flight records with unparseable or contradictory flags per airline."""
    return records.count_contradictions(read_flights(spark, sf_dir))


def reporting_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the completeness of each airline's records by reporting lag, in days after the flight."""
    return records.compute_reporting_lags(read_flights(spark, sf_dir))


def airport_code_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the code variants that split an airport's statistics, with each variant's share of its flights."""
    return records.find_code_variants(read_flights(spark, sf_dir))


def overcounted_airport_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the airport-days whose counts are inflated by duplicate and corrected records, and by how much."""
    return records.find_overcounted_days(read_flights(spark, sf_dir))
