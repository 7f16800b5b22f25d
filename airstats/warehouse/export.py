"""Preview the warehouse table or export it as a CSV folder, sorted by date and airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.operators.ranking import top_n
from airstats.schemas import MEASURES, STATS_COLUMNS, WAREHOUSE_SCHEMA
from airstats.sinks.csv_files import write_csv_folder
from airstats.sources.file_sets import number_rows, with_places
from airstats.sources.stats_files import read_internal_csv

# Ascending with nulls first. The measures break ties between rows with duplicate keys.
EXPORT_SORT_COLUMNS = ("date", "airport", *MEASURES)


def get_oldest_rows(stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows in export order, numbered in ``position``."""
    return top_n(stats.select(*STATS_COLUMNS), EXPORT_SORT_COLUMNS, limit)


def export_sorted(stats: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files containing all rows, sorted within and across files.

    The input partition id is the last sort key. It doesn't affect the order of distinct rows, but allows a
    large group of identical rows to be split across tasks.
    """
    sorted_stats = stats.withColumn("_part", F.spark_partition_id()).orderBy(
        *EXPORT_SORT_COLUMNS, "_part"
    )
    write_csv_folder(sorted_stats.select(*STATS_COLUMNS), folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export, adding each row's ``position`` across all files."""
    df = with_places(read_internal_csv(spark, folder, WAREHOUSE_SCHEMA))
    return number_rows(df, "position", per_file=False).drop("file")
