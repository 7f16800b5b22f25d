"""Detect change points (level shifts) in each airport's daily traffic."""

import sys
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstats.operators.records import all_not_null
from airstats.session import get_shuffle_partitions

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_segment_boundaries(
    counts: np.ndarray, num_segments: int, min_days: int
) -> np.ndarray:
    """Return the ``num_segments + 1`` boundaries of the exact least-squares segmentation of ``counts``.

    Minimising the squared error is equivalent to maximising the total of ``sum**2 / length`` over the segments.
    Dynamic programming computes the best total for every end day and segment count.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(counts - counts.mean())))
    positions = np.arange(len(prefix_sums))
    lengths = positions[:, None] - positions
    gains = np.where(
        lengths >= min_days,
        (prefix_sums[:, None] - prefix_sums) ** 2 / np.maximum(lengths, 1),
        -np.inf,
    )
    best_gains, backpointers = gains[:, 0], []
    for _ in range(num_segments - 1):
        candidate_gains = gains + best_gains
        backpointers.append(candidate_gains.argmax(axis=1))
        best_gains = candidate_gains[positions, backpointers[-1]]
    boundaries = [len(counts)]
    for segment_starts in reversed(backpointers):
        boundaries.append(segment_starts[boundaries[-1]])
    return np.array([0, *reversed(boundaries)])


def segment_traffic(
    flights: DataFrame,
    start_date: date,
    end_date: date,
    num_segments: int = 4,
    min_days: int = 14,
    min_flights: int = 100,
) -> DataFrame:
    """Split each airport's traffic from ``start_date`` to ``end_date`` (inclusive) into constant-level segments.

    Airports with fewer than ``min_flights`` flights are excluded. Flights are pre-aggregated in Spark, so the
    pandas function receives at most one row per day for an airport.
    """
    num_days = (end_date - start_date).days + 1
    if num_days < num_segments * min_days:
        raise ValueError(
            f"{num_days} days can't hold {num_segments} periods of at least {min_days} days"
        )

    def segment_airport(daily_counts: pd.DataFrame) -> pd.DataFrame:
        counts = np.bincount(
            daily_counts["day"], weights=daily_counts["flights"], minlength=num_days
        )
        boundaries = find_segment_boundaries(counts, num_segments, min_days)
        return pd.DataFrame(
            {
                "airport": daily_counts["airport"].iloc[0],
                "period": np.arange(1, num_segments + 1),
                "first_day": boundaries[:-1],
                "last_day": boundaries[1:] - 1,
                "mean_flights": np.add.reduceat(counts, boundaries[:-1])
                / np.diff(boundaries),
            }
        )

    return (
        flights.where(
            all_not_null("origin") & F.col("flightdate").between(start_date, end_date)
        )
        .groupBy(
            F.col("origin").alias("airport"),
            F.datediff("flightdate", F.lit(start_date)).alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("flights"))
        .repartition(get_shuffle_partitions(flights.sparkSession), "airport")
        .withColumn("all_flights", F.sum("flights").over(Window.partitionBy("airport")))
        .where(F.col("all_flights") >= min_flights)
        .groupBy("airport")
        .applyInPandas(
            segment_airport,
            "airport string, period int, first_day int, last_day int, mean_flights double",
        )
        .withColumns(
            {
                name: F.date_add(F.lit(start_date), F.col(name))
                for name in ("first_day", "last_day")
            }
        )
    )
