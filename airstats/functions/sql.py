"""DuckDB SQL fragments shared by the packages' ``sql`` modules.

Those modules provide a reference implementation of each query, written for clarity rather than scale.
The library never runs them. The tests run them against a snapshot's tables and compare the results.
"""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

COUNT_NAMES = "total_flights, total_delays, total_cancellations, total_diversions"
MEASURE_NAMES = (
    f"{COUNT_NAMES}, delay_percentage, cancellation_percentage, diversion_percentage"
)
STATS_NAMES = f"airport, date, {MEASURE_NAMES}"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``text``."""
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a double, or yields null if it is not a decimal number."""
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN TRY_CAST({text} AS DOUBLE) END"


def integer(text: str) -> str:
    """Return SQL that parses ``text`` as a 32-bit integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def day(text: str) -> str:
    """Return SQL that parses ``text`` as a yyyy-MM-dd date, or yields null if it is invalid."""
    is_iso = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {is_iso} THEN TRY_CAST({text} AS DATE) END"


def is_flag_true(flag: str) -> str:
    """Return a SQL predicate for whether the string ``flag`` is true. Never null."""
    return f"coalesce(lower({strip_whitespace(flag)}) IN ('true', 't', 'yes', 'y') OR {number(strip_whitespace(flag))} = 1, false)"


def is_flag_false(flag: str) -> str:
    """Return a SQL predicate for whether the string ``flag`` is false. Never null."""
    return f"coalesce(lower({strip_whitespace(flag)}) IN ('false', 'f', 'no', 'n') OR {number(strip_whitespace(flag))} = 0, false)"


def round_to_hundredths(value: str) -> str:
    """Return SQL that rounds a double's shortest string representation half up to decimal(5,2); null on overflow."""
    return f"TRY_CAST(round(TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(5, 2))"


def cells(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    return f"""CASE WHEN {line} = '' THEN [] ELSE list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"?[^,]*|[^,]*),', 1),
        lambda cell: CASE WHEN starts_with(cell, '"')
            THEN replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"') ELSE cell END
    ) END"""


# Flight records with boolean delay, cancellation and diversion columns.
OUTCOMES = f"""(
    SELECT *, coalesce(depdel15 = 1, false) AS is_delayed,
           {is_flag_true("cancelled")} AS is_cancelled, {is_flag_true("diverted")} AS is_diverted
    FROM flights
)"""

COUNTS = """count(*) AS total_flights,
    count(*) FILTER (is_delayed) AS total_delays,
    count(*) FILTER (is_cancelled) AS total_cancellations,
    count(*) FILTER (is_diverted) AS total_diversions"""

PERCENTAGES = f"""{round_to_hundredths("total_delays / total_flights * 100")}::DOUBLE AS delay_percentage,
    {round_to_hundredths("total_cancellations / total_flights * 100")}::DOUBLE AS cancellation_percentage,
    {round_to_hundredths("total_diversions / total_flights * 100")}::DOUBLE AS diversion_percentage"""

IS_DATA_LINE = f"line_no <> 1 AND {strip_whitespace('line_text')} <> ''"
IS_TOP_LEVEL_CSV = "NOT contains(file_path, '/') AND ends_with(file_path, '.csv')"

# Data lines of the top-level flight CSV files, each with its parsed fields, file header and column names.
FLIGHT_LINES = f"""(
    SELECT file_path, line_no, line_text, header,
           {cells("line_text")} AS cells, {cells("lower(header)")} AS names
    FROM flight_file_lines
    LEFT JOIN (SELECT file_path, line_text AS header FROM flight_file_lines WHERE line_no = 1) USING (file_path)
    WHERE {IS_TOP_LEVEL_CSV} AND {IS_DATA_LINE}
)"""


def get_field_by_name(name: str) -> str:
    """Return SQL that looks up a ``FLIGHT_LINES`` field by its lowercase ``name``; null if missing or empty."""
    return f"nullif(cells[list_position(names, '{name}')], '')"


def cast_to_warehouse_types(stats_query: str) -> str:
    """Return a query that casts the measures of ``stats_query`` to the warehouse column types."""
    types = ["INTEGER"] * 4 + ["DECIMAL(5, 2)"] * 3
    measures = (
        f"{name}::{sql_type} AS {name}"
        for name, sql_type in zip(MEASURE_NAMES.split(", "), types)
    )
    return f"SELECT airport, date, {', '.join(measures)} FROM ({stats_query})"


def daily_stats(outcomes: str) -> str:
    """Return a query for statistics by airport and date over a relation with the ``OUTCOMES`` schema."""
    return f"""SELECT *, {PERCENTAGES} FROM (
        SELECT origin AS airport, flightdate AS date, {COUNTS} FROM {outcomes} GROUP BY ALL
    )"""
