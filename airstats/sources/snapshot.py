"""Snapshots: point-in-time copies of the inputs and the warehouse table, stored as Parquet in one directory.

The functions in each package's ``queries`` module take a snapshot directory as ``sf_dir`` and treat it as
read-only. Those that run a job do so on copies in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "flights",
    "flight_file_lines",
    "flight_messages",
    "staged_stats",
    "stats_file_lines",
    "warehouse_stats",
)


def table_path(sf_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a snapshot."""
    if name not in TABLES:
        raise ValueError(f"a snapshot has no table {name!r}")
    return f"{sf_dir}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table from a snapshot."""
    return spark.read.parquet(table_path(sf_dir, name))


def read_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the flight records from a snapshot."""
    return read_table(spark, sf_dir, "flights")
