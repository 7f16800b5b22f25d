"""Clean and deduplicate raw flight files, then rebuild a warehouse table from the result."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.functions.cells import (
    get_field_at,
    matches,
    find_header_positions,
    split_csv_line,
    to_day,
)
from airstats.functions.flags import holds, parse_text_flag, parse_number
from airstats.functions.measures import percentage_columns
from airstats.operators.daily_stats import compute_daily_counts
from airstats.operators.joins import lookup_join
from airstats.operators.records import FLIGHT_NATURAL_KEY, all_not_null
from airstats.schemas import AIRPORT_WIDTH, FLIGHT_FILE_COLUMNS
from airstats.sinks.tables import FolderTable, Table
from airstats.sources.line_tables import is_data_line, is_header
from airstats.workspace import scratch_scope, materialize

log = logging.getLogger(__name__)

_COLUMNS = (*FLIGHT_FILE_COLUMNS, "Airline", "FlightNumber")


@dataclass(frozen=True)
class CleaningReport:
    """Counts of the data lines read, the flights in the target after the run, and the quarantined lines."""

    data_lines: int
    flights: int
    set_aside: int


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse a line table's data lines into typed flights with normalised airport codes and any rejection ``reason``."""
    pos_cols = [f"place_{name}" for name in _COLUMNS]
    headers = lines.filter(is_header()).select(
        "file_path", *find_header_positions(F.col("line_text"), _COLUMNS)
    )
    layouts = materialize(headers.toDF("file_path", *pos_cols))
    if not layouts.rows:
        raise FileNotFoundError("there is no flight file with any content")
    split_lines = lookup_join(
        lines.filter(is_data_line()), layouts, ["file_path"], "left"
    ).withColumn("cells", split_csv_line(F.col("line_text")))
    day, origin, cancelled, diverted, delayed, airline, number = (
        get_field_at(F.col("cells"), F.col(c)) for c in pos_cols
    )
    airport_code = F.trim(origin)
    typed = split_lines.select(
        *lines.columns,
        F.when(
            matches(airport_code, f"[A-Za-z0-9]{{{AIRPORT_WIDTH}}}"),
            F.upper(airport_code),
        ).alias("origin"),
        to_day(day).alias("flightdate"),
        airline.alias("airline"),
        number.alias("flight_number"),
        holds(parse_text_flag(cancelled)).alias("cancelled"),
        holds(parse_text_flag(diverted)).alias("diverted"),
        parse_number(delayed).alias("depdel15"),
    )
    reason = F.when(F.isnull("flightdate"), "bad_date").when(
        F.isnull("origin"), "bad_airport"
    )
    return typed.withColumn("reason", reason)


def mark_superseded(parsed: DataFrame) -> DataFrame:
    """Set ``reason`` to ``superseded`` on each valid line whose flight appears again in a later file or line.

    An aggregate finds each flight's last line, and only flights with several lines are joined back. A
    line without an airline or flight number is treated as a distinct flight.
    """
    line_position = F.struct("file_path", "line_no")
    by_flight = parsed.filter(all_not_null(*FLIGHT_NATURAL_KEY)).groupBy(
        *FLIGHT_NATURAL_KEY
    )
    versions = by_flight.agg(
        F.max(line_position).alias("last"), F.count(F.lit(1)).alias("lines")
    )
    joined = lookup_join(
        parsed,
        materialize(versions.filter(F.col("lines") > 1).drop("lines")),
        FLIGHT_NATURAL_KEY,
        "left",
    )
    reason = F.coalesce("reason", F.when(line_position != F.col("last"), "superseded"))
    return joined.withColumn("reason", reason).select(*parsed.columns)


def _overwrite_table(df: DataFrame, path: str) -> FolderTable:
    table = FolderTable(df.sparkSession, path, df.schema)
    table.write(df, "overwrite")
    return table


def clean_and_publish(lines: DataFrame, work: str, target: Table) -> CleaningReport:
    """Clean the flights in a line table and overwrite all of ``target`` with their daily statistics.

    Clean flights are written to ``work``/flights with their source file. Rejected and superseded lines are quarantined
    in ``work``/set_aside with their file, text and reason. The run fails unless the counts read back from the target
    and the quarantine reconcile with the number of data lines.
    """
    with scratch_scope():
        parsed = materialize(parse_lines(lines))
        flagged = mark_superseded(parsed.frame)
        is_clean = F.isnull("reason")
        quarantine = _overwrite_table(
            flagged.filter(~is_clean).select(*lines.columns, "reason"),
            f"{work}/set_aside",
        )
        flights = _overwrite_table(
            flagged.filter(is_clean).drop("line_text", "reason"), f"{work}/flights"
        )
    target.write(
        compute_daily_counts(flights.read()).withColumns(percentage_columns()),
        "overwrite",
    )

    report = CleaningReport(
        parsed.rows,
        target.read().select(F.sum("total_flights")).first()[0] or 0,
        quarantine.count(),
    )
    log.info("%s: %s", target.name, report)
    if report.flights + report.set_aside != report.data_lines:
        raise RuntimeError(
            f"{target.name} does not account for all data lines: {report}"
        )
    return report
