"""Forecast daily flights and delays for each airport.

Network-wide traffic is forecast first, as a recent linear trend times weekday seasonality, because it is far
less noisy than a single airport's. It is then allocated to airports by their recent traffic share. Delays are
the forecast flights times the airport's delay rate, shrunk towards the network rate for low-traffic airports.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from airstats.functions.measures import count_delays, sum_columns
from airstats.operators.daily_stats import airport_date_keys, filter_valid_airport_date
from airstats.workspace import materialize

# Half-lives of the observation weights, in days. The traffic level changes quickly, seasonality slowly.
LEVEL_HALF_LIFE = 14
SEASONALITY_HALF_LIFE = 180

# Prior weight, in flights, used to shrink airport and weekday estimates towards the overall average.
PRIOR_FLIGHTS = 50

# Ridge penalty on the trend. The slope is halved when the weighted sum of squared, centred day offsets equals this.
TREND_SHRINKAGE = 500


def _day_offset(last_day: date) -> Column:
    return F.datediff("date", F.lit(last_day))


def _weight(last_day: date, half_life: int) -> Column:
    return F.pow(2.0, _day_offset(last_day) / half_life)


def _weighted_counts(last_day: date) -> list[Column]:
    level_weight = _weight(last_day, LEVEL_HALF_LIFE)
    seasonality_weight = _weight(last_day, SEASONALITY_HALF_LIFE)
    return [
        F.sum(level_weight * F.col("total_flights")).alias("recent_flights"),
        F.sum(seasonality_weight * F.col("total_flights")).alias("flights"),
        F.sum(seasonality_weight * F.col("total_delays")).alias("delays"),
    ]


def _aggregate_network_by_day(daily_counts: DataFrame) -> DataFrame:
    """Return network-wide daily counts, with a centred 7-day moving average in ``average_flights``."""
    shift = F.col("shift")
    count_columns = ("total_flights", "total_delays")
    return (
        daily_counts.groupBy("date")
        .agg(*sum_columns(*count_columns))
        .withColumn("shift", F.explode(F.sequence(F.lit(-3), F.lit(3))))
        .groupBy(F.date_add("date", shift).alias("date"))
        .agg(
            *(
                F.max(F.when(shift == 0, F.col(name))).alias(name)
                for name in count_columns
            ),
            F.avg("total_flights").alias("average_flights"),
        )
        .filter(F.col("total_flights").isNotNull())
    )


def _aggregate_network_by_weekday(daily_counts: DataFrame, last_day: date) -> list[Row]:
    """Collect the per-weekday weighted sums needed to estimate the network's seasonality and trend."""
    level_weight = _weight(last_day, LEVEL_HALF_LIFE)
    offset = _day_offset(last_day)
    return (
        _aggregate_network_by_day(daily_counts)
        .groupBy(F.weekday("date").alias("weekday"))
        .agg(
            *_weighted_counts(last_day),
            F.sum(
                _weight(last_day, SEASONALITY_HALF_LIFE) * F.col("average_flights")
            ).alias("average_flights"),
            F.sum(level_weight * offset * F.col("total_flights")).alias(
                "flight_moment"
            ),
            F.array(
                *(F.sum(level_weight * offset**power) for power in range(3))
            ).alias("day_moments"),
        )
        .orderBy("weekday")
        .take(7)
    )


def _total(weekday_stats: list[Row], name: str) -> float:
    return sum(row[name] for row in weekday_stats)


def _forecast_network_flights(weekday_stats: list[Row], last_day: date) -> Column:
    """Return the network-wide flight forecast for each row's date."""
    factors = [1.0] * 7
    for row in weekday_stats:
        factors[row.weekday] = (row.flights + PRIOR_FLIGHTS) / (
            row.average_flights + PRIOR_FLIGHTS
        )

    moments = [
        sum(factors[row.weekday] * row.day_moments[power] for row in weekday_stats)
        for power in range(3)
    ]
    normal_equations = [
        [moments[0], moments[1]],
        [moments[1], moments[2] + TREND_SHRINKAGE],
    ]
    observed = [
        _total(weekday_stats, "recent_flights"),
        _total(weekday_stats, "flight_moment"),
    ]
    level, trend = (np.linalg.pinv(normal_equations) @ observed).tolist()
    return F.greatest(level + trend * _day_offset(last_day), F.lit(0.0)) * F.get(
        F.lit(factors), F.weekday("date")
    )


def forecast_days(flights: DataFrame, last_day: date, horizon: int = 14) -> DataFrame:
    """Forecast the ``horizon`` days after ``last_day`` from flights up to and including that day.

    Only airports with a flight in the last ``horizon`` days are included. Days with no records anywhere in
    the network are treated as missing data, not as zero traffic.
    """
    history = filter_valid_airport_date(flights).filter(F.col("flightdate") <= last_day)
    daily_counts = materialize(
        history.groupBy(*airport_date_keys()).agg(*count_delays(flights))
    ).frame
    weekday_stats = _aggregate_network_by_weekday(daily_counts, last_day)

    traffic_share = F.col("recent_flights") / (
        _total(weekday_stats, "recent_flights") or 1.0
    )
    expected = traffic_share * _forecast_network_flights(weekday_stats, last_day)
    network_rate = _total(weekday_stats, "delays") / (
        _total(weekday_stats, "flights") or 1.0
    )
    delay_rate = (F.col("delays") + PRIOR_FLIGHTS * network_rate) / (
        F.col("flights") + PRIOR_FLIGHTS
    )
    forecast_dates = F.sequence(
        F.lit(last_day + timedelta(days=1)), F.lit(last_day + timedelta(days=horizon))
    )
    return (
        daily_counts.groupBy("airport")
        .agg(*_weighted_counts(last_day), F.max("date").alias("last_flight"))
        .filter(F.col("last_flight") > last_day - timedelta(days=horizon))
        .withColumn("date", F.explode(forecast_dates))
        .select(
            "airport",
            "date",
            expected.alias("forecast_flights"),
            (expected * delay_rate).alias("forecast_delays"),
        )
    )
