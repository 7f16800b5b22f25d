"""Data quality checks on flight records: column profiles, reporting lag, and issues that distort counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.functions.cells import strip
from airstats.functions.flags import flag
from airstats.functions.measures import count_outcomes, outcome_conditions, sum_columns
from airstats.operators.daily_stats import airport_date_keys
from airstats.operators.records import (
    FLIGHT_DEDUP_KEY,
    VERSION_ORDER,
    count_distinct_records,
    all_not_null,
    with_flight_dedup_key,
)
from airstats.schemas import COUNTS

_DIGEST_LENGTH = 64

# Types whose values fit in 64 bits, for which xxhash64 is collision-free.
_FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
}


def _hash_column(name: str) -> Column:
    return F.when(all_not_null(name), F.xxhash64(name))


def _hash_long_text(name: str) -> Column:
    """Replace long strings with the SHA-256 digest of the full value to avoid shuffling free-text remarks."""
    text = F.col(name).cast("string")
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def _count_values(df: DataFrame, columns: Mapping[int, Column]) -> DataFrame:
    """Return value counts for same-typed columns keyed by index. ``filled`` marks non-null values."""
    indexed_values = (
        F.struct(F.lit(index).alias("index"), value.alias("value"))
        for index, value in columns.items()
    )
    value_counts = (
        df.select(F.inline(F.array(*indexed_values))).groupBy("index", "value").count()
    )
    return value_counts.select("index", all_not_null("value").alias("filled"), "count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency.

    Each column is read once, with fixed-width and string columns processed separately. Partial aggregation
    within each task prevents skew when a single value dominates a column.
    """
    fixed_width_cols = {
        index: _hash_column(name)
        for index, (name, dtype) in enumerate(df.dtypes)
        if dtype in _FIXED_WIDTH_TYPES
    }
    string_cols = {
        index: _hash_long_text(name)
        for index, name in enumerate(df.columns)
        if index not in fixed_width_cols
    }
    frequencies = reduce(
        DataFrame.union,
        (
            _count_values(df, columns)
            for columns in (fixed_width_cols, string_cols)
            if columns
        ),
    )
    non_null_count = F.when(F.col("filled"), F.col("count")).otherwise(0)
    profile = frequencies.groupBy("index").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.col("count") - non_null_count).alias("null_count"),
        F.count_if("filled").alias("distinct_values"),
        F.max(non_null_count).alias("top_value_rows"),
    )
    column_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "index", "column_name"
    )
    return column_names.join(profile, "index", "left").drop("index").fillna(0)


def count_contradictions(flights: DataFrame) -> DataFrame:
    """Count records per airline whose flags are unparseable or inconsistent with each other or the delays."""
    cancelled = F.col("cancelled_flag")
    diverted = F.col("diverted_flag")
    depdel15 = F.col("depdel15")
    violations = {
        "unknown_flag": (all_not_null("cancelled") & cancelled.isNull())
        | (all_not_null("diverted") & diverted.isNull()),
        "both_flags": cancelled & diverted,
        "cancelled_but_arrived": cancelled & all_not_null("arr_delay"),
        "odd_depdel15": ~depdel15.isin(0, 1),
        "delay_mismatch": depdel15 == (F.col("dep_delay") < 15).cast("int"),
    }
    flagged = flights.withColumns(
        {f"{name}_flag": flag(flights, name) for name in ("cancelled", "diverted")}
    )
    record_counts = count_distinct_records(
        flagged,
        "airline",
        *(condition.alias(name) for name, condition in violations.items()),
    )
    violation_counts = (
        F.sum(F.when(F.col(name), F.col("records")).otherwise(0)).alias(name)
        for name in violations
    )
    return record_counts.groupBy("airline").agg(
        *sum_columns("records"), *violation_counts
    )


def compute_reporting_lags(flights: DataFrame) -> DataFrame:
    """Return the record count and cumulative share per airline and lag in days from flight to receipt.

    Records are aggregated first, so the window functions process only one row per lag.
    """
    lag = F.datediff(F.col("reported_at").cast("date"), "flightdate").alias("lag_days")
    lag_counts = count_distinct_records(
        flights.filter(all_not_null("flightdate")), "airline", lag
    )
    airline_window = Window.partitionBy("airline")
    cumulative_count = F.sum("records").over(airline_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "cumulative_share", cumulative_count / F.sum("records").over(airline_window)
    )


def find_code_variants(flights: DataFrame) -> DataFrame:
    """Find origins whose ``spelling`` differs from the normalized ``airport`` code in case or padding.

    The statistics don't normalize codes, so each variant causes its airport to be undercounted. ``share`` is the
    variant's fraction of the airport's flights across all spellings. The window processes one row per spelling.
    """
    spelling = F.col("spelling")
    flight_count = F.col("total_flights")
    return (
        flights.filter(all_not_null("origin"))
        .groupBy(F.col("origin").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("total_flights"))
        .select(F.upper(strip(spelling)).alias("airport"), spelling, flight_count)
        .withColumn(
            "share",
            flight_count / F.sum(flight_count).over(Window.partitionBy("airport")),
        )
        .filter(spelling != F.col("airport"))
    )


def find_overcounted_days(flights: DataFrame) -> DataFrame:
    """Find airport-days where duplicates or corrections cause a flight to be counted more than once.

    Each ``excess`` column is the published count minus the count over only the latest record of each flight.
    """
    conditions = (
        condition.cast("int").alias(name)
        for name, condition in outcome_conditions(flights).items()
    )
    latest_record = F.max(F.struct(*VERSION_ORDER, *conditions)).alias("current")
    excess_counts = (
        F.sum(F.col(name) - F.col("current")[name]).alias(
            name.replace("total", "excess")
        )
        for name in COUNTS
    )
    return (
        with_flight_dedup_key(flights)
        .groupBy(*FLIGHT_DEDUP_KEY)
        .agg(*count_outcomes(flights), latest_record)
        .groupBy(*airport_date_keys())
        .agg(*sum_columns("total_flights"), *excess_counts)
        .filter(F.col("excess_flights") > 0)
    )
