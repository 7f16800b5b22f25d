"""Open the warehouse table on any supported backend and create scratch copies for dry-run loads."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from airstats import filesystem
from airstats.schemas import WAREHOUSE_SCHEMA, WAREHOUSE_SQL_TYPES
from airstats.sinks.connectors import ConnectorTable, JdbcTable
from airstats.sinks.tables import FolderTable, Table, by_day, by_month
from airstats.sources.snapshot import read_table
from airstats.workspace import make_scratch_path

FOLDER_FORMATS = ("parquet", "orc")
LAYOUTS = {"day": by_day("date"), "month": by_month("date")}


def read_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Read connection options from a JSON object on any Spark-readable storage. Errors never expose the values."""
    try:
        options = json.loads(filesystem.read_text(spark, path))
    except ValueError:
        options = None
    if not isinstance(options, dict):
        raise ValueError(f"{path} does not hold a JSON object")
    return {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in options.items()
    }


def open_warehouse(
    spark: SparkSession,
    name: str,
    table_format: str = "parquet",
    *,
    options: Mapping[str, str] | None = None,
    divide_by: str | None = None,
    journal: str | None = None,
) -> Table:
    """Return a handle to the warehouse table, which need not exist yet.

    For ``parquet`` or ``orc``, ``name`` is a folder, optionally partitioned by ``day`` or ``month`` via
    ``divide_by``. For ``jdbc`` or any other Spark data source, ``name`` is a table name and ``options`` holds
    the connection options. Keyed loads into these other, non-JDBC sources require a ``journal`` folder.
    """
    if journal and table_format in (*FOLDER_FORMATS, "jdbc"):
        raise ValueError(f"a {table_format} table takes no journal folder")
    if table_format in FOLDER_FORMATS:
        if options:
            raise ValueError(f"a {table_format} table takes no connection options")
        partitioning = LAYOUTS[divide_by] if divide_by else None
        return FolderTable(
            spark, name, WAREHOUSE_SCHEMA, partitioning, file_format=table_format
        )
    if divide_by:
        raise ValueError("only a folder table can be divided")
    if table_format == "jdbc":
        return JdbcTable(
            spark,
            name,
            WAREHOUSE_SCHEMA,
            options or {},
            WAREHOUSE_SQL_TYPES,
            day="date",
        )
    return ConnectorTable(
        spark, name, WAREHOUSE_SCHEMA, table_format, options or {}, journal
    )


def open_scratch_warehouse(spark: SparkSession, divide_by: str | None = None) -> Table:
    """Return a handle to a scratch warehouse table that doesn't exist yet."""
    return open_warehouse(
        spark, make_scratch_path(spark, "warehouse"), divide_by=divide_by
    )


def copy_warehouse_to_scratch(
    spark: SparkSession, sf_dir: str, divide_by: str | None = None
) -> Table:
    """Copy a snapshot's warehouse table to scratch space and return the copy."""
    table = open_scratch_warehouse(spark, divide_by)
    table.write(read_table(spark, sf_dir, "warehouse_stats"), "error")
    return table
