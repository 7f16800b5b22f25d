"""DuckDB reference SQL that the tests use to verify the warehouse queries."""

from airstats.functions.sql import (
    COUNT_NAMES,
    MEASURE_NAMES,
    STATS_NAMES,
    round_to_hundredths,
)
from airstats.schemas import COUNTS, MEASURES, PERCENTAGES

_RULES = {
    "null_airport": "airport IS NULL",
    "null_date": "date IS NULL",
    "long_airport": "length(airport) > 3",
    "count_overflow": " OR ".join(
        f"{name} NOT BETWEEN -2147483648 AND 2147483647" for name in COUNTS
    ),
    "percentage_overflow": " OR ".join(
        f"NOT isfinite({name}) OR abs({name}) >= 999.995" for name in PERCENTAGES
    ),
}
_IS_INVALID = f"coalesce({' OR '.join(_RULES.values())}, false)"


def fitting(relation: str) -> str:
    """Build a subquery that selects the valid rows of ``relation``, cast to the warehouse types."""
    casts = [f"TRY_CAST({name} AS INTEGER) AS {name}" for name in COUNTS]
    casts += [f"{round_to_hundredths(name)} AS {name}" for name in PERCENTAGES]
    return f"(SELECT * REPLACE ({', '.join(casts)}) FROM {relation} WHERE NOT {_IS_INVALID})"


LATEST_VALID_STATS = f"""(
    SELECT {STATS_NAMES}, run_id FROM {fitting("staged_stats")}
    QUALIFY row_number() OVER (PARTITION BY airport, date ORDER BY run_id DESC) = 1
)"""

WAREHOUSE_SORTED_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY date, airport, {", ".join(f"{name} NULLS FIRST" for name in MEASURES)})
       AS position, {STATS_NAMES}
FROM warehouse_stats
"""

OLDEST_AIRPORT_DAYS_SQL = f"""
SELECT * REPLACE (position::INTEGER AS position) FROM ({WAREHOUSE_SORTED_EXPORT_SQL}) WHERE position <= 10
"""

STATS_RULE_VIOLATIONS_SQL = f"""
SELECT run_id, count(*) AS row_count,
       {", ".join(f"count(*) FILTER ({predicate}) AS {rule}" for rule, predicate in _RULES.items())},
       count(*) FILTER ({_IS_INVALID}) AS bad_rows
FROM staged_stats GROUP BY run_id
"""

STATS_TARGET_TYPES_SQL = f"SELECT * FROM {fitting('staged_stats')}"

_VIOLATED_RULES = ", ".join(
    f"CASE WHEN {predicate} THEN '{rule}' END" for rule, predicate in _RULES.items()
)

REJECTED_STATS_SQL = f"SELECT *, concat_ws(',', {_VIOLATED_RULES}) AS reason FROM staged_stats WHERE {_IS_INVALID}"

DUPLICATE_KEYS_SQL = f"""
SELECT airport, date, count(*) AS row_count, count(DISTINCT ({MEASURE_NAMES})) AS versions
FROM warehouse_stats GROUP BY ALL HAVING count(*) > 1
"""

STATS_CONSISTENCY_AUDIT_SQL = """
WITH measures(airport, date, measure, flights, hits, percentage) AS (
    SELECT airport, date, 'delay', total_flights, total_delays, delay_percentage FROM warehouse_stats
    UNION ALL
    SELECT airport, date, 'cancellation', total_flights, total_cancellations, cancellation_percentage
    FROM warehouse_stats
    UNION ALL
    SELECT airport, date, 'diversion', total_flights, total_diversions, diversion_percentage
    FROM warehouse_stats
), judged AS (
    SELECT *, CASE
        WHEN flights IS NULL OR hits IS NULL OR percentage IS NULL THEN 'missing'
        WHEN flights < 1 OR hits < 0 OR hits > flights THEN 'impossible'
        WHEN abs(percentage::DECIMAL(30, 2) * flights - 100 * hits::BIGINT) > 0.005 * flights
            THEN 'wrong_percentage'
    END AS problem
    FROM measures
)
SELECT airport, date, measure, problem, count(*) AS row_count FROM judged WHERE problem IS NOT NULL GROUP BY ALL
"""

MISSING_AIRPORT_DAYS_SQL = """
SELECT airport, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INTEGER AS missing_days
FROM (SELECT airport, date, lead(date) OVER (PARTITION BY airport ORDER BY date) AS next_date FROM warehouse_stats)
WHERE next_date - date > 1
"""

STAGED_VS_WAREHOUSE_DIFF_SQL = f"""
WITH newest AS (
    SELECT * FROM staged_stats WHERE airport IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport, date ORDER BY run_id DESC) = 1
)
SELECT airport, date,
       CASE WHEN count(w.airport) = 0 THEN 'only_staged'
            WHEN count(s.airport) = 0 THEN 'only_warehouse'
            WHEN bool_and({" AND ".join(f"s.{name} IS NOT DISTINCT FROM w.{name}" for name in COUNTS)})
                THEN 'equal'
            ELSE 'different' END AS status,
       max(s.total_flights) AS staged_flights, max(w.total_flights) AS warehouse_flights,
       count(w.airport) AS warehouse_rows
FROM newest s FULL JOIN warehouse_stats w USING (airport, date) GROUP BY 1, 2
"""

STATS_REVISION_HISTORY_SQL = f"""
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM staged_stats WHERE airport IS NOT NULL AND date IS NOT NULL)
    WINDOW runs AS (PARTITION BY airport, date ORDER BY run_id)
    QUALIFY row_number() OVER runs = 1
        OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER runs" for name in COUNTS)}
)
SELECT airport, date, (row_number() OVER runs)::INTEGER AS version, run_id AS from_run,
       lead(run_id) OVER runs AS to_run, {COUNT_NAMES}
FROM starts WINDOW runs AS (PARTITION BY airport, date ORDER BY run_id)
"""

LOAD_NEW_KEYS_ONLY_SQL = f"""
SELECT * FROM warehouse_stats
UNION ALL
SELECT {STATS_NAMES} FROM {LATEST_VALID_STATS} ANTI JOIN warehouse_stats USING (airport, date)
"""

LOAD_UPSERT_SQL = f"""
WITH newest AS {LATEST_VALID_STATS}
SELECT *, 'kept' AS action FROM warehouse_stats ANTI JOIN newest USING (airport, date)
UNION ALL
SELECT {STATS_NAMES}, 'updated' FROM newest SEMI JOIN warehouse_stats USING (airport, date)
UNION ALL
SELECT {STATS_NAMES}, 'inserted' FROM newest ANTI JOIN warehouse_stats USING (airport, date)
"""

LOAD_REPLACE_DAYS_SQL = f"""
WITH newest AS {LATEST_VALID_STATS}
SELECT * FROM warehouse_stats ANTI JOIN newest USING (date)
UNION ALL
SELECT {STATS_NAMES} FROM newest
"""

WAREHOUSE_DEDUPLICATE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY airport, date) - 1 AS removed FROM warehouse_stats
QUALIFY row_number() OVER (
    PARTITION BY airport, date ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in MEASURES)}
) = 1
"""
