"""Cluster airports with k-means on their standardised delay, cancellation and diversion rates."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.functions.measures import count_outcomes
from airstats.operators.records import all_not_null
from airstats.schemas import COUNTS
from airstats.workspace import Stored, materialize

# Maps each rate column to the count column that is divided by total_flights.
SHARES = dict(zip(("delay_share", "cancel_share", "divert_share"), COUNTS[1:]))

# k-means can converge to a poor local optimum. Try up to MAX_STARTS seeds, stopping early once no
# cluster is empty and the fraction of unexplained variance is at most EARLY_STOP_THRESHOLD.
MAX_STARTS = 8
EARLY_STOP_THRESHOLD = 0.6


def _airport_shares(flights: DataFrame, min_flights: int) -> Stored:
    airports = (
        flights.filter(all_not_null("origin"))
        .groupBy(F.col("origin").alias("airport"))
        .agg(*count_outcomes(flights))
        .filter(F.col("total_flights") >= min_flights)
        .select(
            "airport",
            *(
                (F.col(count) / F.col("total_flights")).alias(name)
                for name, count in SHARES.items()
            )
        )
    )
    moments = {
        name: F.struct(
            F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        )
        for name in SHARES
    }
    return materialize(airports, **moments)


def _standardise(name: str, mean: float, stddev: float | None) -> Column:
    return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)


def _fit_best_kmeans(points: DataFrame, k: int, total_variance: float) -> KMeansModel:
    candidates = []
    for seed in range(MAX_STARTS):
        model = KMeans(k=k, seed=seed, weightCol="weight", predictionCol="cluster").fit(
            points
        )
        num_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        candidates.append((num_empty_clusters, model.summary.trainingCost, seed, model))
        if (
            not num_empty_clusters
            and model.summary.trainingCost <= EARLY_STOP_THRESHOLD * total_variance
        ):
            break
    return min(candidates)[-1]


def assign_airport_clusters(
    flights: DataFrame, k: int = 4, min_flights: int = 30
) -> DataFrame:
    """Return the three rates and a zero-based ``cluster`` for each airport with at least ``min_flights`` flights."""
    airports = _airport_shares(flights, min_flights)
    features = array_to_vector(
        F.array(*(_standardise(name, *airports.metrics[name]) for name in SHARES))
    )
    points = materialize(
        airports.frame.groupBy(*SHARES)
        .agg(F.count(F.lit(1)).alias("weight"))
        .orderBy(*SHARES)
    )
    if min(k, points.rows) < 2:
        return airports.frame.withColumn("cluster", F.lit(0))
    num_varying = sum(bool(stddev) for _, stddev in airports.metrics.values())
    model = _fit_best_kmeans(
        points.frame.withColumn("features", features),
        min(k, points.rows),
        airports.rows * num_varying,
    )
    points.discard()
    return model.transform(airports.frame.withColumn("features", features)).drop(
        "features"
    )
