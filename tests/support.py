"""Helpers for building small test datasets and comparing results against DuckDB."""

import io
import math
import os
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from airstats.schemas import COUNTS, PERCENTAGES, STATS_COLUMNS
from airstats.session import using_settings
from airstats.sources.snapshot import TABLES, table_path

FLIGHT_HEADER = "FlightDate,Origin,Cancelled,Diverted,DepDel15"
STATS_HEADER = ",".join(STATS_COLUMNS)

_TIME = pa.timestamp("us")
_LINES = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
_KEY = {"airport": pa.string(), "date": pa.date32()}

SCHEMAS = {
    "flights": pa.schema(
        {
            "record_id": pa.int64(),
            "flightdate": pa.date32(),
            "airline": pa.string(),
            "flight_number": pa.int64(),
            "tail_number": pa.string(),
            "origin": pa.string(),
            "dest": pa.string(),
            "sched_dep": _TIME,
            "sched_arr": _TIME,
            "distance": pa.int32(),
            "dep_delay": pa.int32(),
            "arr_delay": pa.int32(),
            "cancelled": pa.string(),
            "diverted": pa.string(),
            "depdel15": pa.float64(),
            "remark": pa.string(),
            "reported_at": _TIME,
        }
    ),
    "flight_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "flight_id": pa.int64(),
            "event_type": pa.string(),
            "event_time": _TIME,
            "published_at": _TIME,
            "payload": pa.string(),
        }
    ),
    "warehouse_stats": pa.schema(
        _KEY
        | dict.fromkeys(COUNTS, pa.int32())
        | dict.fromkeys(PERCENTAGES, pa.decimal128(5, 2))
    ),
    "staged_stats": pa.schema(
        {"run_id": pa.int64()}
        | _KEY
        | dict.fromkeys(COUNTS, pa.int64())
        | dict.fromkeys(PERCENTAGES, pa.float64())
    ),
    "flight_file_lines": _LINES,
    "stats_file_lines": _LINES,
}

_DEFAULT_FLIGHT = {
    "flightdate": date(2019, 1, 1),
    "airline": "Air",
    "origin": "AAA",
    "dest": "BBB",
    "cancelled": "False",
    "diverted": "False",
    "depdel15": 0.0,
    "reported_at": datetime(2019, 1, 2),
}

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    """Raise :class:`Stop`. Patch this over any function to simulate the job being killed at that call."""
    raise Stop


def require_sample_data():
    """Return the sample snapshot directory, or skip the calling test if ``TEST_DATA_DIR`` is not set."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


def inject_task_failure(df):
    """Return ``df`` with an assertion that fails every task that computes its rows."""
    return df.repartition(2).where(
        "assert_true(spark_partition_id() < 0, 'the executor is gone') IS NULL"
    )


def jan(day):
    """Return the date of the given day in January 2019."""
    return date(2019, 1, day)


def make_arrow_table(name, rows):
    """Build an Arrow table with the named snapshot schema from dicts or tuples. Missing fields are null."""
    schema = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, name, rows):
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    arrow_table = make_arrow_table(name, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def flight_rows(rows):
    """Build on-time flights with sequential record_id and flight_number, applying each row as overrides."""
    return [
        {"record_id": n, "flight_number": n, **_DEFAULT_FLIGHT, **row}
        for n, row in enumerate(rows, start=1)
    ]


def flights(spark, rows):
    """Return the result of :func:`flight_rows` as a DataFrame."""
    return table(spark, "flights", flight_rows(rows))


def make_warehouse_row(airport, day, total_flights=1):
    """Build a warehouse row for a day with no delays, cancellations or diversions."""
    return airport, day, total_flights, 0, 0, 0, *[Decimal("0.00")] * 3


def make_staged_row(run_id, airport, day, total_flights=1):
    """Build the staged row that matches :func:`make_warehouse_row` once loaded."""
    return run_id, airport, day, total_flights, 0, 0, 0, 0.0, 0.0, 0.0


def make_line_rows(files):
    """Build line table rows from a mapping of file path to lines."""
    return [
        (path, n, text)
        for path, lines in files.items()
        for n, text in enumerate(lines, start=1)
    ]


def write_files(directory, files):
    """Write a mapping of file path to lines under ``directory`` and return the directory as a string."""
    for path, lines in files.items():
        file = Path(directory, path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
        )
    return str(directory)


def list_data_files(directory):
    """List the files under ``directory`` that Spark would read, sorted by path."""
    return sorted(path for path in Path(directory).rglob("[!._]*") if path.is_file())


def read_data_file_lines(directory):
    """Return the lines of each file found by :func:`list_data_files`."""
    return [
        path.read_text(encoding="utf-8").splitlines()
        for path in list_data_files(directory)
    ]


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df):
    """Execute a DataFrame and return its total shuffle records as ``(written, read)``."""

    def sum_metric(node, metric):
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(n), metric)
            for n in range(node.children().size())
        )

    with using_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan()
    return sum_metric(plan, "shuffleRecordsWritten"), sum_metric(plan, "recordsRead")


def write_snapshot(directory, **tables):
    """Write a snapshot with the given rows. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(directory, name)
        )
    return str(directory)


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(df, expected):
    """Assert that a DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def connect_duckdb(snapshot_dir):
    """Return a DuckDB connection with each snapshot table registered as a view of the same name."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(snapshot_dir, name))
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df, sql, snapshot_dir):
    """Assert that a DataFrame's column names, types and rows match DuckDB's result for ``sql`` on a snapshot."""
    result = connect_duckdb(snapshot_dir).execute(sql)
    expected_schema = [(name, str(dtype)) for name, dtype, *_ in result.description]
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == expected_schema
    assert_rows(df, result.fetchall())
