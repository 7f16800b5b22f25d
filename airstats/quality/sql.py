"""DuckDB reference queries that tests compare the data quality checks against."""

from airstats.functions import sql
from airstats.functions.sql import (
    FLIGHT_LINES,
    IS_DATA_LINE,
    IS_TOP_LEVEL_CSV,
    OUTCOMES,
    get_field_by_name,
)
from airstats.plans.sql import CURRENT_RECORDS
from airstats.schemas import FLIGHT_FILE_COLUMNS, STATS_COLUMNS

FLIGHT_FILE_HEADER_AUDIT_SQL = f"""
WITH files AS (
    SELECT file_path, {IS_TOP_LEVEL_CSV} AS selected, count(*) FILTER ({IS_DATA_LINE}) AS data_lines,
           lower(max(line_text) FILTER (line_no = 1)) AS header
    FROM flight_file_lines GROUP BY file_path
), usual AS (
    SELECT header FROM files WHERE selected AND header IS NOT NULL
    GROUP BY header ORDER BY count(*) DESC, header LIMIT 1
)
SELECT file_path, selected, data_lines, len(names)::INTEGER AS column_count,
       coalesce(array_to_string(
           list_filter({list(FLIGHT_FILE_COLUMNS)}, lambda name: NOT list_contains(names, lower(name))), ','
       ), '') AS missing_columns,
       coalesce(header = (SELECT header FROM usual), false) AS usual_header
FROM (SELECT *, {sql.cells("coalesce(header, '')")} AS names FROM files)
"""

INFER_FLIGHT_FILE_TYPES_SQL = rf"""
WITH header_cells AS (
    SELECT file_path, generate_subscripts(cells, 1)::INTEGER AS position, unnest(cells) AS column_name
    FROM (SELECT *, {sql.cells("line_text")} AS cells FROM flight_file_lines WHERE line_no = 1 AND {IS_TOP_LEVEL_CSV})
), data_cells AS (
    SELECT file_path, generate_subscripts(cells, 1) AS position, nullif(unnest(cells), '') AS value
    FROM {FLIGHT_LINES}
), typed AS (
    SELECT file_path, header_cells.position, column_name, count(value) AS value_count, CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        WHEN count({sql.day("value")}) = count(value) THEN 'date'
        ELSE 'string'
    END AS inferred_type
    FROM header_cells LEFT JOIN data_cells USING (file_path, position) GROUP BY 1, 2, 3
)
SELECT *, count(DISTINCT nullif(inferred_type, 'empty')) OVER (PARTITION BY lower(column_name)) > 1
          AS files_disagree
FROM typed
"""

FLIGHT_LINE_QUARANTINE_SQL = f"""
SELECT file_path, line_no, CASE
    WHEN line_text = header THEN 'repeated_header'
    WHEN len(cells) IS DISTINCT FROM len(names) THEN 'cell_count'
    WHEN flightdate IS NULL OR origin IS NULL THEN 'missing_key'
    WHEN {sql.day("flightdate")} IS NULL THEN 'bad_date'
    WHEN length(origin) > 3 THEN 'long_airport'
    WHEN NOT regexp_full_match(depdel15, '{sql.NUMBER_PATTERN}') THEN 'bad_number'
END AS reason, line_text
FROM (
    SELECT *, {get_field_by_name("flightdate")} AS flightdate, {get_field_by_name("origin")} AS origin,
           {get_field_by_name("depdel15")} AS depdel15
    FROM {FLIGHT_LINES}
)
WHERE reason IS NOT NULL
"""

REDELIVERED_FLIGHT_FILES_SQL = f"""
SELECT file_path, min(file_path) OVER (PARTITION BY content) AS copy_of, len(content) AS data_lines
FROM (
    SELECT file_path, list(line_text ORDER BY line_text) AS content
    FROM flight_file_lines WHERE {IS_TOP_LEVEL_CSV} AND {IS_DATA_LINE} GROUP BY file_path
)
QUALIFY file_path <> copy_of
"""

_CELL_PARSERS = [sql.day] + 4 * [sql.integer] + 3 * [sql.number]
_HAS_BAD_CELL = " OR ".join(
    f"cells[{position}] <> '' AND {parse(f'cells[{position}]')} IS NULL"
    for position, parse in enumerate(_CELL_PARSERS, start=2)
)

STATS_FILE_VALIDATION_SQL = f"""
SELECT *, header_ok AND wrong_width = 0 AND bad_cell_lines = 0 AS accepted FROM (
    SELECT file_path,
           bool_or(line_no = 1 AND list_transform(cells, lambda name: lower(name)) = {list(STATS_COLUMNS)})
               AS header_ok,
           count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (is_data AND len(cells) <> 9) AS wrong_width,
           count(*) FILTER (is_data AND len(cells) = 9 AND ({_HAS_BAD_CELL})) AS bad_cell_lines
    FROM (SELECT *, {sql.cells("line_text")} AS cells, {IS_DATA_LINE} AS is_data FROM stats_file_lines)
    GROUP BY file_path
)
"""

FLIGHTS_COLUMN_PROFILE_SQL = """
WITH frequencies AS (
    SELECT column_name, value, count(*) AS times
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (depdel15 + 0.0::DOUBLE AS depdel15) FROM flights))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(times), 0)::BIGINT AS row_count,
       coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_values,
       coalesce(max(times) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM (SELECT column_name FROM (DESCRIBE flights)) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
"""

FLIGHT_RECORD_CONTRADICTIONS_SQL = f"""
SELECT airline, count(*) AS records,
       count(*) FILTER (
           cancelled IS NOT NULL AND NOT is_cancelled AND NOT {sql.is_flag_false("cancelled")}
           OR diverted IS NOT NULL AND NOT is_diverted AND NOT {sql.is_flag_false("diverted")}
       ) AS unknown_flag,
       count(*) FILTER (is_cancelled AND is_diverted) AS both_flags,
       count(*) FILTER (is_cancelled AND arr_delay IS NOT NULL) AS cancelled_but_arrived,
       count(*) FILTER (depdel15 NOT IN (0, 1)) AS odd_depdel15,
       count(*) FILTER (depdel15 = 1 AND dep_delay < 15 OR depdel15 = 0 AND dep_delay >= 15) AS delay_mismatch
FROM (SELECT DISTINCT * FROM {OUTCOMES}) GROUP BY airline
"""

REPORTING_LATENESS_SQL = """
SELECT *, sum(records) OVER (PARTITION BY airline ORDER BY lag_days) / sum(records) OVER (PARTITION BY airline)
          AS cumulative_share
FROM (
    SELECT airline, (reported_at::DATE - flightdate)::INTEGER AS lag_days, count(DISTINCT record_id) AS records
    FROM flights WHERE flightdate IS NOT NULL GROUP BY ALL
)
"""

AIRPORT_CODE_VARIANTS_SQL = f"""
SELECT *, total_flights / sum(total_flights) OVER (PARTITION BY airport) AS share
FROM (
    SELECT upper({sql.strip_whitespace("origin")}) AS airport, origin AS spelling, count(*) AS total_flights
    FROM flights WHERE origin IS NOT NULL GROUP BY ALL
)
QUALIFY spelling <> airport
"""

OVERCOUNTED_AIRPORT_DAYS_SQL = f"""
SELECT published.airport, published.date, published.total_flights,
       published.total_flights - corrected.total_flights AS excess_flights,
       published.total_delays - corrected.total_delays AS excess_delays,
       published.total_cancellations - corrected.total_cancellations AS excess_cancellations,
       published.total_diversions - corrected.total_diversions AS excess_diversions
FROM ({sql.daily_stats(OUTCOMES)}) published
JOIN ({sql.daily_stats(CURRENT_RECORDS)}) corrected
    ON published.airport IS NOT DISTINCT FROM corrected.airport AND published.date IS NOT DISTINCT FROM corrected.date
WHERE excess_flights > 0
"""
