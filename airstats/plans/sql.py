"""DuckDB reference queries that produce the expected results of the batch jobs in tests."""

from airstats.functions import sql
from airstats.functions.sql import OUTCOMES, STATS_NAMES, daily_stats, get_field_by_name
from airstats.warehouse.sql import fitting

AIRPORT_DAILY_STATS_SQL = daily_stats(OUTCOMES)

RECENT_AIRPORT_DAYS_SQL = f"""
SELECT (row_number() OVER (ORDER BY date DESC NULLS LAST, airport NULLS FIRST))::INTEGER AS position, *
FROM ({AIRPORT_DAILY_STATS_SQL}) QUALIFY position <= 20
"""

FLIGHT_FLAGS_SQL = f"""
SELECT record_id, flightdate, origin, is_delayed::INTEGER AS is_delayed,
       is_cancelled::INTEGER AS is_cancelled, is_diverted::INTEGER AS is_diverted
FROM {OUTCOMES}
"""

RUN_COUNTS_SQL = """
SELECT (SELECT count(*) FROM flights) AS flight_rows,
       (SELECT count(*) FROM (SELECT DISTINCT origin, flightdate FROM flights)) AS airport_days,
       (SELECT count(*) FROM staged_stats) AS staged_rows,
       (SELECT count(*) FROM warehouse_stats) AS target_rows
"""

BATCH_CONTROL_TOTALS_SQL = f"""
SELECT date_trunc('month', flightdate)::DATE AS month,
       coalesce(nullif(concat_ws(',',
           CASE WHEN origin IS NULL THEN 'null_airport' END,
           CASE WHEN flightdate IS NULL THEN 'null_date' END,
           CASE WHEN length(origin) > 3 THEN 'long_airport' END,
           CASE WHEN origin = '' THEN 'empty_airport' END
       ), ''), 'loaded') AS fate,
       count(DISTINCT (origin, flightdate)) AS airport_days, {sql.COUNTS}
FROM {OUTCOMES} GROUP BY 1, 2
"""

SCAN_FLIGHT_FILES_SQL = f"""
SELECT file_path, {sql.day("flightdate")} AS flightdate, origin, {sql.is_flag_true("cancelled")} AS cancelled,
       {sql.is_flag_true("diverted")} AS diverted, {sql.number(sql.strip_whitespace("depdel15"))} AS depdel15
FROM (
    SELECT file_path, {get_field_by_name("flightdate")} AS flightdate, {get_field_by_name("origin")} AS origin,
           {get_field_by_name("cancelled")} AS cancelled, {get_field_by_name("diverted")} AS diverted,
           {get_field_by_name("depdel15")} AS depdel15
    FROM {sql.FLIGHT_LINES}
)
"""

TRANSFORM_JOB_SQL = daily_stats(f"""(
    SELECT origin, flightdate, depdel15 = 1 AS is_delayed, cancelled AS is_cancelled, diverted AS is_diverted
    FROM ({SCAN_FLIGHT_FILES_SQL})
)""")

TRANSFORM_JOB_SINGLE_FILE_SQL = TRANSFORM_JOB_SQL

SCAN_STATS_FILES_SQL = f"""
SELECT * FROM (
    SELECT nullif(cells[1], ''), {sql.day("cells[2]")},
           {", ".join(sql.integer(f"cells[{position}]") for position in range(3, 7))},
           {", ".join(sql.number(f"cells[{position}]") for position in range(7, 10))}
    FROM (SELECT {sql.cells("line_text")} AS cells FROM stats_file_lines WHERE {sql.IS_DATA_LINE})
) AS handover({STATS_NAMES})
"""

LOAD_JOB_OVERWRITE_SQL = f"SELECT * FROM {fitting(f'({SCAN_STATS_FILES_SQL})')}"

LOAD_JOB_APPEND_SQL = (
    f"SELECT * FROM warehouse_stats UNION ALL {LOAD_JOB_OVERWRITE_SQL}"
)


def _first_load_outcomes(outcome_if_exists: str) -> str:
    return f"""
    WITH counts AS (
        SELECT (SELECT count(*) FROM ({LOAD_JOB_OVERWRITE_SQL})) AS fitting,
               (SELECT count(*) FROM warehouse_stats) AS existing
    )
    SELECT 'absent' AS target, 'loaded' AS outcome, fitting AS rows_source, 0::BIGINT AS rows_before,
           fitting AS rows_after
    FROM counts
    UNION ALL
    SELECT 'existing', '{outcome_if_exists}', fitting, existing, existing FROM counts
    """


LOAD_JOB_ERROR_IF_EXISTS_SQL = _first_load_outcomes("refused")

LOAD_JOB_IGNORE_IF_EXISTS_SQL = f"""
SELECT *, rows_after = rows_source AS counts_match FROM ({_first_load_outcomes("skipped")})
"""

LOAD_RERUN_RECONCILIATION_SQL = f"""
WITH fitting AS {fitting("staged_stats")}, counts AS (
    SELECT (SELECT count(*) FROM fitting) AS loaded,
           (SELECT count(*) FROM staged_stats) AS staged,
           (SELECT count(*) FROM warehouse_stats) AS existing,
           (SELECT count(DISTINCT (airport, date)) FROM fitting) AS loaded_keys,
           (SELECT count(*) FROM (SELECT airport, date FROM fitting UNION SELECT airport, date FROM warehouse_stats))
               AS all_keys
)
SELECT unnest([1, 2, 3, 4]) AS load_no, unnest(['append', 'append', 'overwrite', 'overwrite']) AS mode,
       loaded AS rows_source, staged - loaded AS rows_rejected,
       unnest([existing, existing + loaded, existing + 2 * loaded, loaded]) AS rows_before,
       unnest([existing + loaded, existing + 2 * loaded, loaded, loaded]) AS rows_after,
       unnest([all_keys, all_keys, loaded_keys, loaded_keys]) AS keys_after, true AS ok
FROM counts
"""

BATCH_TRANSFORM_THEN_LOAD_SQL = f"""
SELECT * FROM warehouse_stats UNION ALL SELECT * FROM {fitting(f"({TRANSFORM_JOB_SQL})")}
"""

BATCH_RESTART_AFTER_STOP_SQL = (
    f"SELECT * FROM {fitting(f'({AIRPORT_DAILY_STATS_SQL})')} WHERE airport <> ''"
)

REFRESH_FOR_LATE_FLIGHTS_SQL = f"""
SELECT * EXCLUDE (added_flights), {sql.PERCENTAGES}, added_flights FROM (
    SELECT origin AS airport, flightdate AS date, {sql.COUNTS},
           count(*) FILTER (reported_at >= TIMESTAMP '2020-12-15') AS added_flights
    FROM {OUTCOMES} GROUP BY ALL
)
"""

# Deduplicate to the latest record for each flight.
CURRENT_RECORDS = f"""(
    SELECT *, count(*) OVER flight AS versions, min(reported_at) OVER flight AS first_reported_at
    FROM (SELECT DISTINCT * FROM {OUTCOMES})
    WINDOW flight AS (
        PARTITION BY flightdate, airline, flight_number, origin,
        CASE WHEN flightdate IS NULL OR airline IS NULL OR flight_number IS NULL OR origin IS NULL
             THEN record_id END
    )
    QUALIFY row_number() OVER (flight ORDER BY reported_at DESC, record_id DESC) = 1
)"""

MERGE_FLIGHT_CORRECTIONS_SQL = f"""
SELECT record_id, flightdate, airline, flight_number, origin, cancelled, diverted, depdel15, versions,
       first_reported_at
FROM {CURRENT_RECORDS}
"""

ARCHIVE_FLIGHTS_BY_MONTH_SQL = f"""
SELECT date_trunc('month', flightdate)::DATE AS month, count(*) AS row_count,
       count(*) FILTER (is_cancelled) AS cancelled_rows, count(*) FILTER (is_diverted) AS diverted_rows,
       coalesce(sum(length(remark)), 0)::BIGINT AS remark_chars
FROM {OUTCOMES} GROUP BY ALL
"""

BATCH_CLEAN_AND_PUBLISH_SQL = sql.cast_to_warehouse_types(daily_stats(f"""(
    SELECT upper(code) AS origin, {sql.day("day_text")} AS flightdate,
           {sql.number(sql.strip_whitespace("depdel15"))} = 1 AS is_delayed,
           {sql.is_flag_true("cancelled")} AS is_cancelled, {sql.is_flag_true("diverted")} AS is_diverted
    FROM (
        SELECT file_path, line_no, {get_field_by_name("flightdate")} AS day_text, trim({get_field_by_name("origin")}, ' ') AS code,
               {get_field_by_name("airline")} AS airline, {get_field_by_name("flightnumber")} AS number,
               {get_field_by_name("cancelled")} AS cancelled, {get_field_by_name("diverted")} AS diverted,
               {get_field_by_name("depdel15")} AS depdel15
        FROM {sql.FLIGHT_LINES}
    )
    WHERE flightdate IS NOT NULL AND regexp_full_match(code, '[A-Za-z0-9]{{3}}')
    QUALIFY airline IS NULL OR number IS NULL
        OR rank() OVER (PARTITION BY origin, flightdate, airline, number ORDER BY file_path DESC, line_no DESC) = 1
)"""))

PUBLISH_NAMED_STATS_FILE_SQL = f"""
WITH published AS (
    SELECT '{STATS_NAMES.replace(" ", "")}' || coalesce(string_agg(chr(10) || concat_ws(',',
        CASE WHEN regexp_matches(airport, '[,"\\r\\n]') THEN '"' || replace(airport, '"', '""') || '"'
            ELSE coalesce(airport, '') END,
        coalesce(date::VARCHAR, ''), {sql.MEASURE_NAMES}
    ), '' ORDER BY date DESC NULLS LAST, airport NULLS FIRST), '') AS content
    FROM ({AIRPORT_DAILY_STATS_SQL})
), lines AS (
    SELECT file_path, line_no, line_text FROM stats_file_lines WHERE file_path <> 'airport_daily_stats.csv'
    UNION ALL
    SELECT 'airport_daily_stats.csv', generate_subscripts(parts, 1), unnest(parts)
    FROM (SELECT regexp_split_to_array(content, '[\\r\\n]') AS parts FROM published)
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS position, line_text
FROM lines WHERE {sql.strip_whitespace("line_text")} <> ''
"""

INGEST_ALL_FLIGHT_COLUMNS_SQL = f"""
WITH named AS (
    SELECT DISTINCT unnest({sql.cells("lower(line_text)")}) AS column_name
    FROM flight_file_lines WHERE line_no = 1 AND {sql.IS_TOP_LEVEL_CSV}
), readings AS (
    SELECT column_name, text, line_text <> header AND text IS NOT NULL AS has_say,
           {sql.integer("text")} AS as_int, {sql.number("text")} AS as_double, {sql.day("text")} AS as_date,
           CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN TRY_CAST(text AS BIGINT) END AS as_bigint,
           CASE WHEN lower(text) IN ('true', 'false') THEN lower(text) END AS as_boolean
    FROM (SELECT *, nullif(cells[list_position(names, column_name)], '') AS text FROM {sql.FLIGHT_LINES}, named)
), types AS (
    SELECT column_name, CASE
        WHEN bool_and(as_int IS NOT NULL) FILTER (has_say) THEN 'int'
        WHEN bool_and(as_bigint IS NOT NULL) FILTER (has_say) THEN 'bigint'
        WHEN bool_and(as_double IS NOT NULL) FILTER (has_say) THEN 'double'
        WHEN bool_and(as_boolean IS NOT NULL) FILTER (has_say) THEN 'boolean'
        WHEN bool_and(as_date IS NOT NULL) FILTER (has_say) THEN 'date'
        ELSE 'string' END AS inferred_type
    FROM named LEFT JOIN readings USING (column_name) WHERE column_name <> '' GROUP BY column_name
), typed AS (
    SELECT column_name, inferred_type, CASE inferred_type
        WHEN 'string' THEN text WHEN 'boolean' THEN as_boolean WHEN 'date' THEN as_date::VARCHAR
        WHEN 'double' THEN (as_double + 0)::VARCHAR WHEN 'int' THEN as_int::VARCHAR ELSE as_bigint::VARCHAR END AS value
    FROM types LEFT JOIN readings USING (column_name)
)
SELECT column_name, inferred_type, (SELECT count(*) FROM {sql.FLIGHT_LINES}) AS row_count,
       (SELECT count(*) FROM {sql.FLIGHT_LINES}) - count(value) AS null_count, count(DISTINCT value) AS distinct_values
FROM typed GROUP BY 1, 2
"""
