"""DuckDB reference queries that produce the expected report results for the tests."""

from airstats.functions.sql import COUNTS, OUTCOMES, PERCENTAGES

_FLIGHTS_WITH_AIRPORT_DATE = (
    f"(SELECT * FROM {OUTCOMES} WHERE origin IS NOT NULL AND flightdate IS NOT NULL)"
)
_DAILY_COUNTS = f"(SELECT origin AS airport, flightdate AS date, {COUNTS} FROM {_FLIGHTS_WITH_AIRPORT_DATE} GROUP BY ALL)"
_OPERATED = f"(SELECT * FROM {OUTCOMES} WHERE origin <> dest AND NOT is_cancelled)"
_HUB = "(SELECT origin FROM flights WHERE origin IS NOT NULL GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)"

AIRPORT_PERIOD_ROLLUP_SQL = f"""
SELECT *, {PERCENTAGES} FROM (
    SELECT CASE grouping(airport, year, month)
               WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'airport' ELSE 'all' END AS level,
           airport, year, month, {COUNTS}
    FROM (
        SELECT *, origin AS airport, year(flightdate)::INTEGER AS year, month(flightdate)::INTEGER AS month
        FROM {_FLIGHTS_WITH_AIRPORT_DATE}
    )
    GROUP BY ROLLUP (airport, year, month) HAVING count(*) > 0
)
"""

NETWORK_DAILY_SUMMARY_SQL = f"""
SELECT * FROM (SELECT *, {PERCENTAGES} FROM (SELECT flightdate AS date, {COUNTS} FROM {_FLIGHTS_WITH_AIRPORT_DATE} GROUP BY ALL))
JOIN (
    SELECT date, count(*) AS airports, count(*) FILTER (total_cancellations = total_flights) AS airports_shut,
           first(airport ORDER BY total_cancellations DESC, airport) FILTER (total_cancellations > 0)
               AS worst_airport
    FROM {_DAILY_COUNTS} GROUP BY date
) USING (date)
"""

YEAR_OVER_YEAR_SQL = f"""
SELECT origin AS airport, month(flightdate)::INTEGER AS month,
       count(*) FILTER (year = 2019) AS flights_2019, count(*) FILTER (year = 2020) AS flights_2020,
       flights_2020 / nullif(flights_2019, 0) AS traffic_ratio,
       avg(is_delayed::INTEGER) FILTER (year = 2019) AS delay_share_2019,
       avg(is_delayed::INTEGER) FILTER (year = 2020) AS delay_share_2020,
       avg(is_cancelled::INTEGER) FILTER (year = 2019) AS cancel_share_2019,
       avg(is_cancelled::INTEGER) FILTER (year = 2020) AS cancel_share_2020
FROM (SELECT *, year(flightdate) AS year FROM {_FLIGHTS_WITH_AIRPORT_DATE}) WHERE year IN (2019, 2020) GROUP BY 1, 2
"""

ROLLING_WEEK_RATES_SQL = f"""
SELECT *, {PERCENTAGES} FROM (
    SELECT airport, date, {COUNTS}
    FROM (SELECT airport, date FROM {_DAILY_COUNTS})
    JOIN {_FLIGHTS_WITH_AIRPORT_DATE} ON origin = airport AND flightdate BETWEEN date - 6 AND date
    GROUP BY ALL
)
"""

WORST_AIRPORTS_BY_MONTH_SQL = f"""
SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY delay_share DESC, total_flights DESC, airport))::INTEGER
           AS position,
       airport, total_flights, total_delays, delay_share
FROM (
    SELECT date_trunc('month', flightdate)::DATE AS month, origin AS airport, {COUNTS},
           total_delays / total_flights AS delay_share
    FROM {_FLIGHTS_WITH_AIRPORT_DATE} GROUP BY 1, 2 HAVING count(*) >= 10
)
QUALIFY position <= 10
"""

DISRUPTION_STREAKS_SQL = f"""
WITH bad_days AS (
    SELECT origin AS airport, flightdate AS date, count(*) AS flights,
           count(*) FILTER (is_delayed OR is_cancelled OR is_diverted) AS disrupted
    FROM {_FLIGHTS_WITH_AIRPORT_DATE} GROUP BY 1, 2 HAVING 4 * disrupted >= count(*)
)
SELECT airport, min(date) AS first_day, max(date) AS last_day, count(*)::INTEGER AS days,
       sum(flights)::BIGINT AS total_flights, sum(disrupted)::BIGINT AS disrupted_flights
FROM (SELECT *, date - (row_number() OVER (PARTITION BY airport ORDER BY date))::INTEGER AS spell FROM bad_days)
GROUP BY airport, spell HAVING count(*) >= 3
"""

CANCELLATION_SPIKES_SQL = f"""
WITH days AS {_DAILY_COUNTS}
SELECT * FROM (
    SELECT today.airport, today.date, today.total_flights, today.total_cancellations,
           sum(base.total_flights)::BIGINT AS base_flights,
           sum(base.total_cancellations)::BIGINT AS base_cancellations
    FROM days today
    JOIN days base ON base.airport = today.airport AND base.date BETWEEN today.date - 28 AND today.date - 1
    GROUP BY ALL
)
WHERE total_cancellations >= 2 AND base_flights >= 20
  AND total_cancellations * base_flights > 3 * base_cancellations * total_flights
"""

_WEEKDAY_DELAY_RATES = ", ".join(
    f"avg(is_delayed::INTEGER) FILTER (isodow(sched_dep) = {number}) AS {name}"
    for number, name in enumerate(
        ("mon", "tue", "wed", "thu", "fri", "sat", "sun"), start=1
    )
)

DELAY_BY_HOUR_AND_WEEKDAY_SQL = f"""
SELECT origin AS airport, hour(sched_dep)::INTEGER AS hour, count(*) AS total_flights, {_WEEKDAY_DELAY_RATES}
FROM {OUTCOMES} WHERE origin IS NOT NULL AND sched_dep IS NOT NULL GROUP BY 1, 2
"""

AIRLINE_EXCESS_DELAYS_SQL = f"""
SELECT airline, year(flightdate)::INTEGER AS year, count(*) AS total_flights,
       count(*) FILTER (is_delayed) AS total_delays, sum(share) AS expected_delays,
       total_delays / nullif(expected_delays, 0) AS delay_index
FROM (SELECT *, avg(is_delayed::INTEGER) OVER (PARTITION BY origin, flightdate) AS share FROM {_FLIGHTS_WITH_AIRPORT_DATE})
GROUP BY 1, 2
"""

DEPARTURE_CONGESTION_SQL = f"""
SELECT origin AS airport, neighbours, count(*) AS total_flights, count(*) FILTER (is_delayed) AS total_delays
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY origin ORDER BY sched_dep
        RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 30 MINUTES FOLLOWING
    ) - 1 AS neighbours
    FROM (SELECT DISTINCT * FROM {OUTCOMES} WHERE origin IS NOT NULL AND sched_dep IS NOT NULL)
)
GROUP BY ALL
"""

KNOCK_ON_DELAY_CHAINS_SQL = f"""
WITH legs AS (
    SELECT * FROM {OUTCOMES} WHERE tail_number IS NOT NULL AND sched_dep IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tail_number, sched_dep ORDER BY record_id DESC) = 1
), marked AS (
    SELECT *, coalesce(
        is_delayed AND lag(is_delayed) OVER aircraft AND flightdate = lag(flightdate) OVER aircraft
        AND origin = lag(dest) OVER aircraft, false
    ) AS continues
    FROM legs WINDOW aircraft AS (PARTITION BY tail_number ORDER BY sched_dep)
)
SELECT first(record_id ORDER BY sched_dep) AS root_record_id, tail_number,
       first(origin ORDER BY sched_dep) AS root_airport, count(*) AS legs,
       sum(coalesce(dep_delay, 0))::BIGINT AS delay_minutes
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY tail_number ORDER BY sched_dep) AS chain
    FROM marked
)
GROUP BY tail_number, chain HAVING count(*) >= 2
"""

ROUTE_RELIABILITY_SQL = f"""
SELECT * EXCLUDE (delays), {PERCENTAGES},
       delays[(len(delays) + 1) // 2] AS median_arr_delay, delays[(9 * len(delays) + 9) // 10] AS p90_arr_delay
FROM (
    SELECT origin, dest, {COUNTS}, list(arr_delay ORDER BY arr_delay) FILTER (arr_delay IS NOT NULL) AS delays
    FROM {OUTCOMES} WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
)
"""

WAIT_AFTER_CANCELLATION_SQL = f"""
WITH records AS (
    SELECT DISTINCT * FROM {OUTCOMES} WHERE origin IS NOT NULL AND dest IS NOT NULL AND sched_dep IS NOT NULL
), operated AS (
    SELECT origin, dest, sched_dep, min(record_id) AS record_id FROM records WHERE NOT is_cancelled GROUP BY ALL
)
SELECT lost.record_id, lost.origin, lost.dest, operated.record_id AS next_record_id,
       (epoch_us(operated.sched_dep) - epoch_us(lost.sched_dep)) // 60000000 AS wait_minutes
FROM (SELECT * FROM records WHERE is_cancelled) lost
ASOF LEFT JOIN operated
    ON lost.origin = operated.origin AND lost.dest = operated.dest AND lost.sched_dep < operated.sched_dep
"""

APPROX_MOST_DELAYED_ROUTES_SQL = """
SELECT origin, dest, count(*) AS delays FROM flights WHERE depdel15 = 1 AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest QUALIFY count(*) >= 0.004 * sum(count(*)) OVER ()
"""

LINKED_AIRPORT_CORRELATION_SQL = f"""
WITH shares AS (SELECT airport, date, total_delays / total_flights AS share FROM {_DAILY_COUNTS}), links AS (
    SELECT DISTINCT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b
    FROM flights WHERE origin <> dest
)
SELECT airport_a, airport_b, count(*) AS shared_days, CASE
    WHEN count(DISTINCT a.share) = 1 OR count(DISTINCT b.share) = 1 THEN NULL
    WHEN abs(corr(a.share, b.share)) <= 1e-9 THEN 0
    ELSE corr(a.share, b.share)
END AS correlation
FROM links JOIN shares a ON a.airport = airport_a JOIN shares b ON b.airport = airport_b AND b.date = a.date
GROUP BY 1, 2 HAVING count(*) >= 10
"""

MONTHLY_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT date_trunc('month', flightdate)::DATE AS month, unnest([origin, dest]) AS here,
           unnest([dest, origin]) AS there
    FROM {_OPERATED} WHERE flightdate IS NOT NULL
), reach(month, airport, source) AS (
    SELECT month, here, here FROM links
    UNION
    SELECT reach.month, there, source FROM reach JOIN links ON links.month = reach.month AND here = airport
    WHERE source < there
)
SELECT *, count(*) OVER (PARTITION BY month, component) AS component_size
FROM (SELECT month, airport, min(source) AS component FROM reach GROUP BY ALL)
"""

SHORTEST_ROUTES_FROM_HUB_SQL = f"""
WITH RECURSIVE routes AS (
    SELECT origin, dest, min(distance) AS miles FROM {_OPERATED} WHERE distance > 0 GROUP BY ALL
), best(airport, fewest_legs, fewest_miles) USING KEY (airport) AS (
    SELECT origin, 0, 0::BIGINT FROM {_HUB}
    UNION ALL
    SELECT dest, least(min(best.fewest_legs + 1), min(known.fewest_legs)),
           least(min(best.fewest_miles + miles), min(known.fewest_miles))
    FROM best JOIN routes ON origin = best.airport LEFT JOIN recurring.best known ON known.airport = dest
    WHERE known.airport IS NULL OR best.fewest_legs + 1 < known.fewest_legs
       OR best.fewest_miles + miles < known.fewest_miles
    GROUP BY dest
)
SELECT * FROM best
"""

SAME_DAY_REACH_FROM_HUB_SQL = f"""
WITH RECURSIVE timetable AS (
    SELECT flightdate, origin, dest, sched_dep, sched_arr FROM {_OPERATED}
    WHERE flightdate IS NOT NULL AND sched_arr > sched_dep
), journeys(date, airport, arrival) AS (
    SELECT flightdate, dest, sched_arr FROM timetable WHERE origin = {_HUB}
    UNION
    SELECT date, dest, sched_arr FROM journeys
    JOIN timetable ON flightdate = date AND origin = airport AND sched_dep >= arrival + INTERVAL 45 MINUTES
)
SELECT date, airport, min(arrival) AS earliest_arrival FROM journeys WHERE airport <> {_HUB} GROUP BY ALL
"""

AIRCRAFT_TURNAROUNDS_SQL = f"""
WITH legs AS (
    SELECT * FROM {OUTCOMES} WHERE tail_number IS NOT NULL AND sched_dep IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tail_number, sched_dep ORDER BY record_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY sched_dep) AS leg FROM legs
)
SELECT b.origin AS airport, (epoch_us(b.sched_dep) - epoch_us(a.sched_arr)) // 900000000 * 15 AS ground_minutes,
       count(*) AS turnarounds, count(*) FILTER (a.arr_delay >= 15) AS late_arrivals,
       count(*) FILTER (a.arr_delay >= 15 AND b.dep_delay < 15) AS recovered,
       avg(a.arr_delay::BIGINT - b.dep_delay) FILTER (a.arr_delay >= 15) AS mean_made_up
FROM numbered a JOIN numbered b ON a.tail_number = b.tail_number AND a.leg + 1 = b.leg
WHERE a.flightdate = b.flightdate AND a.dest = b.origin AND b.sched_dep >= a.sched_arr
    AND NOT (a.is_cancelled OR a.is_diverted OR b.is_cancelled) AND a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL
GROUP BY 1, 2
"""

MISSED_CONNECTIONS_SQL = f"""
WITH records AS (SELECT DISTINCT * FROM {OUTCOMES}), pairs AS (
    SELECT a.dest AS airport, date_trunc('month', a.sched_arr)::DATE AS month,
           a.is_cancelled OR a.is_diverted OR b.is_cancelled AS is_lost,
           (epoch_us(b.sched_dep) - epoch_us(a.sched_arr)) / 60000000 AS gap,
           gap + coalesce(b.dep_delay, 0) - coalesce(a.arr_delay, 0) AS minutes_left
    FROM records a JOIN records b ON a.airline = b.airline AND a.dest = b.origin AND a.record_id <> b.record_id
)
SELECT airport, month, count(*) AS connections, count(*) FILTER (is_lost) AS lost,
       count(*) FILTER (NOT is_lost AND minutes_left < 30) AS missed
FROM pairs WHERE gap BETWEEN 45 AND 180 GROUP BY 1, 2
"""
