"""Queries that apply the models to the 2019 and 2020 flight records in a snapshot folder."""

from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.models import (
    anomalies,
    arrival_delay,
    clusters,
    departure_delay,
    forecast,
    level_shifts,
)
from airstats.sources.snapshot import read_flights
from airstats.workspace import make_scratch_path, materialize

FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2020, 12, 31)
FIRST_SCORED_DAY = date(2020, 10, 1)
LAST_TRAINING_DAY = date(2020, 12, 17)


def _train_and_score(model: ModuleType, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on flights before ``FIRST_SCORED_DAY``, score the later ones with the saved model, and log metrics."""
    flights = read_flights(spark, sf_dir)
    model_path = make_scratch_path(spark, "model")
    model.train(flights.filter(F.col("flightdate") < FIRST_SCORED_DAY), model_path)
    predictions = materialize(
        model.score(flights.filter(F.col("flightdate") >= FIRST_SCORED_DAY), model_path)
    ).frame
    model.assess(predictions)
    return predictions


def predict_departure_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability of departing 15 or more minutes late for each flight from October 2020 onwards."""
    return _train_and_score(departure_delay, spark, sf_dir).select(
        "record_id", "delay_probability"
    )


def predict_arrival_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the arrival delay in minutes for each departed flight from October 2020 onwards."""
    return _train_and_score(arrival_delay, spark, sf_dir).select(
        "record_id", "predicted_arr_delay"
    )


def forecast_airport_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each active airport's flights and delays for the last 14 days of 2020 from earlier data."""
    return forecast.forecast_days(read_flights(spark, sf_dir), LAST_TRAINING_DAY)


def cluster_airports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group airports into four clusters by their delay, cancellation and diversion rates."""
    return clusters.assign_airport_clusters(read_flights(spark, sf_dir))


def traffic_level_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each airport's two years of traffic into four constant-level segments."""
    return level_shifts.segment_traffic(
        read_flights(spark, sf_dir), FIRST_DAY, LAST_DAY
    )


def unusual_airport_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an anomaly score for each airport-day relative to that airport's baseline."""
    return anomalies.score_days(read_flights(spark, sf_dir))
