"""Time series reports for airports.

Every report first aggregates flights by airport and period. Windows partitioned by airport then process
one row per day, so partition size is bounded by the date range regardless of traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airstats.functions.flags import is_cancelled, is_delayed, is_diverted
from airstats.functions.measures import (
    count_delays,
    count_outcomes,
    percentage_columns,
    sum_columns,
)
from airstats.functions.times import in_year, month_start
from airstats.operators.daily_stats import (
    airport_date_keys,
    compute_daily_counts,
    filter_valid_airport_date,
)
from airstats.operators.ranking import top_n_per_group
from airstats.operators.records import all_not_null
from airstats.operators.sequences import assign_run_ids
from airstats.schemas import COUNTS, STATS_KEY, MEASURES

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def _airport() -> Column:
    return F.col("origin").alias("airport")


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-airport window from ``start_offset`` to ``end_offset`` calendar days after each row's date."""
    return (
        Window.partitionBy("airport")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def compute_period_rollup(flights: DataFrame) -> DataFrame:
    """Roll up the measures by airport and month, by airport and year, by airport, and for the whole network.

    Higher levels are summed from the monthly counts to avoid reaggregating the raw flights.
    """
    period_cols = (
        F.year("flightdate").alias("year"),
        F.month("flightdate").alias("month"),
    )
    level = (
        F.when(F.grouping("airport") == 1, "all")
        .when(F.grouping("year") == 1, "airport")
        .when(F.grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        filter_valid_airport_date(flights)
        .groupBy(_airport(), *period_cols)
        .agg(*count_outcomes(flights))
        .rollup("airport", "year", "month")
        .agg(level.alias("level"), *sum_columns(*COUNTS))
        .withColumns(percentage_columns())
        .select("level", "airport", "year", "month", *MEASURES)
    )


def summarize_network_by_day(flights: DataFrame) -> DataFrame:
    """Return daily network totals, the number of shut-down airports and the airport with the most cancellations."""
    cancellations = F.col("total_cancellations")
    worst_airport = F.min(
        F.when(cancellations > 0, F.struct((-cancellations).alias("rank"), "airport"))
    )
    return (
        compute_daily_counts(filter_valid_airport_date(flights))
        .groupBy("date")
        .agg(
            *sum_columns(*COUNTS),
            F.count(F.lit(1)).alias("airports"),
            F.count_if(cancellations == F.col("total_flights")).alias("airports_shut"),
            worst_airport["airport"].alias("worst_airport"),
        )
        .withColumns(percentage_columns())
        .select("date", *MEASURES, "airports", "airports_shut", "worst_airport")
    )


def compare_years(
    flights: DataFrame, base_year: int = 2019, comparison_year: int = 2020
) -> DataFrame:
    """Compare traffic, delays and cancellations between two years, per airport and calendar month."""
    flight_year = F.year("flightdate")
    flight_counts = {
        year: F.count_if(flight_year == year) for year in (base_year, comparison_year)
    }
    rate_cols = (
        F.try_divide(
            F.count_if((flight_year == year) & outcome), flight_counts[year]
        ).alias(f"{name}_share_{year}")
        for name, outcome in (
            ("delay", is_delayed(flights)),
            ("cancel", is_cancelled(flights)),
        )
        for year in (base_year, comparison_year)
    )
    return (
        flights.filter(
            all_not_null("origin")
            & (
                in_year("flightdate", base_year)
                | in_year("flightdate", comparison_year)
            )
        )
        .groupBy(_airport(), F.month("flightdate").alias("month"))
        .agg(
            *(count.alias(f"flights_{year}") for year, count in flight_counts.items()),
            F.try_divide(
                flight_counts[comparison_year], flight_counts[base_year]
            ).alias("traffic_ratio"),
            *rate_cols,
        )
    )


def compute_rolling_rates(flights: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the measures over the ``window_days`` calendar days ending on each airport-day with flights."""
    trailing_window = day_range_window(1 - window_days, 0)
    return (
        compute_daily_counts(filter_valid_airport_date(flights))
        .select(
            *STATS_KEY,
            *(F.sum(name).over(trailing_window).alias(name) for name in COUNTS),
        )
        .withColumns(percentage_columns())
    )


def rank_airports_by_monthly_delay_rate(
    flights: DataFrame, top_n: int = 10, min_flights: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` airports by departure delay rate, among those with at least ``min_flights``."""
    monthly_rates = (
        filter_valid_airport_date(flights)
        .groupBy(month_start("flightdate").alias("month"), _airport())
        .agg(*count_delays(flights))
        .filter(F.col("total_flights") >= min_flights)
        .withColumn("delay_share", F.col("total_delays") / F.col("total_flights"))
    )
    ranked = top_n_per_group(
        monthly_rates,
        ["month"],
        [F.desc("delay_share"), F.desc("total_flights"), "airport"],
        top_n,
    )
    return ranked.select(
        "month", "position", "airport", "total_flights", "total_delays", "delay_share"
    )


def find_disruption_streaks(
    flights: DataFrame, min_days: int = 3, min_disrupted_pct: int = 25
) -> DataFrame:
    """Find runs of consecutive days on which an airport had a high rate of delayed, cancelled or diverted flights."""
    is_disrupted = is_delayed(flights) | is_cancelled(flights) | is_diverted(flights)
    disrupted_days = (
        filter_valid_airport_date(flights)
        .groupBy(*airport_date_keys())
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            F.count_if(is_disrupted).alias("disrupted_flights"),
        )
        .filter(
            F.col("disrupted_flights") * 100
            >= F.col("total_flights") * min_disrupted_pct
        )
    )
    airport_window = Window.partitionBy("airport").orderBy("date")
    return (
        assign_run_ids(
            disrupted_days,
            airport_window,
            F.datediff("date", F.lag("date").over(airport_window)) == 1,
        )
        .groupBy("airport", "run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            *sum_columns("total_flights", "disrupted_flights"),
        )
        .filter(F.col("days") >= min_days)
        .drop("run")
    )


def find_cancellation_spikes(
    flights: DataFrame,
    baseline_days: int = 28,
    factor: int = 3,
    min_cancellations: int = 2,
    min_baseline_flights: int = 20,
) -> DataFrame:
    """Find airport-days whose cancellation rate exceeds ``factor`` times the rate of the prior ``baseline_days``."""
    baseline_window = day_range_window(-baseline_days, -1)
    daily_counts = compute_daily_counts(filter_valid_airport_date(flights)).select(
        *STATS_KEY,
        "total_flights",
        "total_cancellations",
        F.sum("total_flights").over(baseline_window).alias("base_flights"),
        F.sum("total_cancellations").over(baseline_window).alias("base_cancellations"),
    )
    # Compare rates by cross-multiplying. Use decimals because the products can overflow 64 bits for a hub.
    current_scaled = F.col("total_cancellations").cast("decimal(18,0)") * F.col(
        "base_flights"
    )
    threshold_scaled = F.col("base_cancellations").cast("decimal(18,0)") * (
        F.col("total_flights") * factor
    )
    return daily_counts.filter(
        (F.col("total_cancellations") >= min_cancellations)
        & (F.col("base_flights") >= min_baseline_flights)
        & (current_scaled > threshold_scaled)
    )


def pivot_delay_rates(flights: DataFrame) -> DataFrame:
    """Pivot departure delay rates into one row per airport and scheduled hour, with one column per weekday."""
    hourly_counts = (
        flights.filter(all_not_null("origin", "sched_dep"))
        .groupBy(
            _airport(),
            F.hour("sched_dep").alias("hour"),
            F.weekday("sched_dep").alias("weekday"),
        )
        .agg(*count_delays(flights))
    )
    delay_rate = F.col("total_delays") / F.col("total_flights")
    return hourly_counts.groupBy("airport", "hour").agg(
        *sum_columns("total_flights"),
        *(
            F.max(F.when(F.col("weekday") == day, delay_rate)).alias(name)
            for day, name in enumerate(WEEKDAYS)
        ),
    )
