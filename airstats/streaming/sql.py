"""DuckDB reference queries that the tests compare with the final results of the streaming jobs."""

from airstats.functions import sql
from airstats.functions.sql import OUTCOMES
from airstats.plans.sql import CURRENT_RECORDS, TRANSFORM_JOB_SQL
from airstats.warehouse.sql import LATEST_VALID_STATS

_SCHEDULED = f"(SELECT DISTINCT * FROM {OUTCOMES} WHERE origin IS NOT NULL AND sched_dep IS NOT NULL)"
_EVENTS = """(
    SELECT DISTINCT message_id, flight_id, lower(event_type) AS event_type, event_time FROM flight_messages
    WHERE flight_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
)"""

STREAM_FILES_TO_DAILY_STATS_SQL = TRANSFORM_JOB_SQL

STREAM_CORRECTED_DAILY_STATS_SQL = sql.daily_stats(CURRENT_RECORDS)

STREAM_STATS_TO_WAREHOUSE_SQL = f"SELECT * FROM {LATEST_VALID_STATS}"

STREAM_MESSAGE_INGEST_SQL = f"""
WITH objects AS (
    SELECT DISTINCT message_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS body
    FROM flight_messages
), members AS (
    SELECT message_id, body IS NOT NULL AS readable, body ->> 'FlightDate' AS day_text,
           body ->> 'Origin' AS origin, body ->> 'DepDel15' AS delayed_text,
           body ->> 'Cancelled' AS cancelled_text, body ->> 'Diverted' AS diverted_text
    FROM objects
)
SELECT message_id, CASE WHEN readable THEN 'ok' ELSE 'malformed' END AS status,
       {sql.day("day_text")} AS flightdate, origin,
       CASE WHEN readable THEN coalesce({sql.number(sql.strip_whitespace("delayed_text"))} = 1, false) END AS delayed,
       CASE WHEN readable THEN {sql.is_flag_true("cancelled_text")} END AS cancelled,
       CASE WHEN readable THEN {sql.is_flag_true("diverted_text")} END AS diverted
FROM members
"""

STREAM_FLIGHT_STATUS_SQL = f"""
SELECT flight_id, event_type AS status, event_time AS status_time,
       count(*) OVER (PARTITION BY flight_id) AS messages
FROM {_EVENTS} QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, message_id DESC) = 1
"""

STREAM_DEPARTURE_LANDING_MATCH_SQL = f"""
WITH events AS {_EVENTS}
SELECT departure.flight_id, departure.message_id AS departure_id, landing.message_id AS landing_id,
       landing.event_type AS landing_type,
       (epoch_us(landing.event_time) - epoch_us(departure.event_time)) // 60000000 AS minutes
FROM (SELECT * FROM events WHERE event_type = 'departed') departure
LEFT JOIN (SELECT * FROM events WHERE event_type IN ('arrived', 'diverted')) landing
    ON landing.flight_id = departure.flight_id
    AND landing.event_time BETWEEN departure.event_time AND departure.event_time + INTERVAL 12 HOURS
"""

STREAM_DELAY_ALERTS_SQL = f"""
SELECT origin AS airport, window_start, count(*) AS total_flights, count(*) FILTER (is_delayed) AS total_delays
FROM (SELECT *, date_trunc('hour', sched_dep) - to_hours(unnest([0, 1, 2])) AS window_start FROM {_SCHEDULED})
GROUP BY 1, 2 HAVING total_delays >= 2 AND 2 * total_delays >= total_flights
"""

STREAM_CANCELLATION_WAVES_SQL = f"""
WITH marked AS (
    SELECT origin, sched_dep, coalesce(
        sched_dep > lag(sched_dep) OVER (PARTITION BY origin ORDER BY sched_dep) + INTERVAL 3 HOURS, true
    ) AS starts
    FROM {_SCHEDULED} WHERE is_cancelled
)
SELECT origin AS airport, min(sched_dep) AS wave_start, max(sched_dep) AS wave_end, count(*) AS cancellations
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY origin ORDER BY sched_dep) AS wave FROM marked)
GROUP BY origin, wave HAVING count(*) >= 2
"""

STREAM_FEED_TO_WAREHOUSE_SQL = sql.cast_to_warehouse_types(sql.daily_stats(f"""(
    SELECT origin, flightdate, delayed AS is_delayed, cancelled AS is_cancelled, diverted AS is_diverted
    FROM flight_messages JOIN ({STREAM_MESSAGE_INGEST_SQL}) USING (message_id)
    WHERE flight_id IS NOT NULL AND event_time IS NOT NULL AND flightdate IS NOT NULL AND length(origin) BETWEEN 1 AND 3
        AND json_type(CASE WHEN status = 'ok' THEN payload END, '$.Origin') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, message_id DESC) = 1
)"""))
