"""Detect anomalies in each airport's daily traffic, delays, cancellations and diversions.

Each of the four metrics is converted to a deviance residual: roughly, the number of standard deviations
between the observed and expected count. This makes one diversion at a small airport comparable to a hundred
at a hub. All windows run over an airport's daily counts, so partition size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstats.operators.daily_stats import (
    compute_daily_counts,
    filter_valid_airport_date,
)
from airstats.schemas import COUNTS, STATS_KEY

# Maps each residual column to its source count column.
RESIDUALS = dict(zip(("traffic_z", "delay_z", "cancellation_z", "diversion_z"), COUNTS))

# Traffic is compared with the same weekday in this many weeks before and after.
NEARBY_WEEKS = 4

# Days with a larger absolute residual are excluded when the baseline rate is re-estimated.
MAX_INLIER_RESIDUAL = 3

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed values.
MAD_SCALE_FACTOR = 1.4826

# The Euclidean norm of four independent standard normal values exceeds this with probability 0.001.
ANOMALY_THRESHOLD = 4.297


def _deviance(observed: Column, expected: Column) -> Column:
    log_term = F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
    return 2 * (log_term - observed + expected)


def _deviance_residual(deviance: Column, difference: Column) -> Column:
    return F.signum(difference) * F.sqrt(F.greatest(deviance, F.lit(0.0)))


def _traffic_residual() -> Column:
    radius = 7 * NEARBY_WEEKS
    window = (
        Window.partitionBy("airport", F.weekday("date"))
        .orderBy(F.unix_date("date"))
        .rangeBetween(-radius, radius)
    )
    flights = F.col("total_flights")
    leave_one_out_mean = F.try_divide(
        F.sum(flights).over(window) - flights, F.count(flights).over(window) - 1
    )
    expected = F.coalesce(leave_one_out_mean, flights)
    return _deviance_residual(_deviance(flights, expected), flights - expected)


def _with_rate_residuals(daily_counts: DataFrame) -> DataFrame:
    """Add residuals for the three rates, using each airport's current inlier days as the baseline."""
    window = Window.partitionBy("airport")
    flights = F.col("total_flights")
    expected_counts, residuals = {}, {}
    for name, count_name in list(RESIDUALS.items())[1:]:
        is_inlier = (F.abs(name) <= MAX_INLIER_RESIDUAL).cast("int")
        count = F.col(count_name)
        expected = F.col(f"expected_{count_name}")
        baseline_rate = (F.sum(is_inlier * count).over(window) + 0.5) / (
            F.sum(is_inlier * flights).over(window) + 1
        )
        expected_counts[f"expected_{count_name}"] = baseline_rate * flights
        deviance = _deviance(count, expected) + _deviance(
            flights - count, flights - expected
        )
        residuals[name] = _deviance_residual(deviance, count - expected)
    return daily_counts.withColumns(expected_counts).withColumns(residuals)


def score_days(flights: DataFrame) -> DataFrame:
    """Return each airport-day's counts, four residuals, combined ``score`` and ``unusual`` flag.

    Residuals are scaled down for airports whose daily counts are overdispersed.
    ``main_cause`` names the metric with the largest absolute residual. Days with no records for an airport
    are treated as missing data and are not scored.
    """
    counts_df = compute_daily_counts(filter_valid_airport_date(flights)).withColumns(
        dict.fromkeys(RESIDUALS, F.lit(0.0))
    )
    residuals_df = _with_rate_residuals(_with_rate_residuals(counts_df)).withColumn(
        "traffic_z", _traffic_residual()
    )

    def estimate_scale(name: str) -> Column:
        mad = F.median(F.abs(name)).over(Window.partitionBy("airport"))
        return F.greatest(MAD_SCALE_FACTOR * mad, F.lit(1.0))

    causes = (
        F.struct(
            F.abs(name).alias("size"), F.lit(name.removesuffix("_z")).alias("cause")
        )
        for name in RESIDUALS
    )
    return (
        residuals_df.select(
            *STATS_KEY,
            *COUNTS,
            *((F.col(name) / estimate_scale(name)).alias(name) for name in RESIDUALS),
        )
        .withColumn("score", F.sqrt(sum(F.col(name) ** 2 for name in RESIDUALS)))
        .withColumns(
            {
                "unusual": F.col("score") > ANOMALY_THRESHOLD,
                "main_cause": F.greatest(*causes)["cause"],
            }
        )
    )
