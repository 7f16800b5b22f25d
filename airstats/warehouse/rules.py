"""Validate rows against the warehouse table's constraints and quarantine the invalid ones."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airstats.functions.measures import sum_columns
from airstats.functions.times import month_start
from airstats.schemas import (
    AIRPORT_WIDTH,
    COUNTS,
    MEASURES,
    PERCENTAGES,
    WAREHOUSE_SCHEMA,
)

log = logging.getLogger(__name__)


def _try_cast_sql(name: str) -> str:
    return f"try_cast({name} AS {WAREHOUSE_SCHEMA[name].dataType.simpleString()})"


def _overflow_check_sql(names: Sequence[str]) -> str:
    return " OR ".join(
        f"({name} IS NOT NULL AND {_try_cast_sql(name)} IS NULL)" for name in names
    )


# Maps each not-null, length and range rule to its violation predicate. No predicate evaluates to null.
RULES = {
    "null_airport": "airport IS NULL",
    "null_date": "date IS NULL",
    "long_airport": f"(airport IS NOT NULL AND length(airport) > {AIRPORT_WIDTH})",
    "count_overflow": _overflow_check_sql(COUNTS),
    "percentage_overflow": _overflow_check_sql(PERCENTAGES),
}

# The batch job writes CSV, where an empty field means null, so it must also reject empty airport codes.
BATCH_RULES = {**RULES, "empty_airport": "airport <=> ''"}


def _is_invalid(rules: Mapping[str, str] = RULES) -> Column:
    return F.expr(" OR ".join(rules.values()))


def _rejection_reason(rules: Mapping[str, str]) -> Column:
    return F.concat_ws(
        ",", *(F.when(F.expr(predicate), rule) for rule, predicate in rules.items())
    )


def count_violations(stats: DataFrame, *group_cols: str) -> DataFrame:
    """Count total rows, violations of each rule and invalid rows per group."""
    return stats.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        *(
            F.count_if(F.expr(predicate)).alias(rule)
            for rule, predicate in RULES.items()
        ),
        F.count_if(_is_invalid()).alias("bad_rows"),
    )


def compute_control_totals(stats: DataFrame) -> DataFrame:
    """Total the airport-days and their counts by month and ``fate`` (``loaded``, or the violated batch rules).

    The rejected row count alone doesn't show how many flights are excluded.
    """
    load_status = F.when(
        _is_invalid(BATCH_RULES), _rejection_reason(BATCH_RULES)
    ).otherwise("loaded")
    return stats.groupBy(
        month_start("date").alias("month"), load_status.alias("fate")
    ).agg(F.count(F.lit(1)).alias("airport_days"), *sum_columns(*COUNTS))


def get_valid_rows(stats: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Return the valid rows cast to the warehouse types. Percentages are rounded, not recomputed."""
    return stats.filter(~_is_invalid(rules)).withColumns(
        {name: F.expr(_try_cast_sql(name)) for name in MEASURES}
    )


def get_invalid_rows(stats: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Return the invalid rows unchanged, with the names of the violated rules in ``reason``."""
    return stats.filter(_is_invalid(rules)).withColumn(
        "reason", _rejection_reason(rules)
    )


@dataclass(frozen=True)
class ValidationResult:
    """The rows that passed validation, with the valid and rejected row counts."""

    fitting: DataFrame
    rows_fitting: int
    rows_rejected: int


def validate_and_quarantine(
    stats: DataFrame,
    rejects: str,
    load_name: str | None = None,
    rules: Mapping[str, str] = RULES,
) -> ValidationResult:
    """Quarantine invalid rows as Parquet, counting valid and invalid rows in the same pass.

    Each load writes to its own subfolder ``rejects``/load=NAME, so earlier rejects are preserved. The name
    is timestamp-based by default. Pass ``load_name`` so that a rerun overwrites its own rejects.
    """
    load_id = (
        load_name or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"
    )
    quarantine_path = f"{rejects}/load={load_id}"
    observation = Observation()
    observed_df = stats.observe(
        observation,
        F.count(F.lit(1)).alias("all"),
        F.count_if(_is_invalid(rules)).alias("unfit"),
    )
    get_invalid_rows(observed_df, rules).write.mode(
        "overwrite" if load_name else "error"
    ).parquet(quarantine_path)
    counts = observation.get
    if counts["unfit"]:
        log.info(
            "set %d of %d rows aside in %s",
            counts["unfit"],
            counts["all"],
            quarantine_path,
        )
    return ValidationResult(
        get_valid_rows(stats, rules), counts["all"] - counts["unfit"], counts["unfit"]
    )
