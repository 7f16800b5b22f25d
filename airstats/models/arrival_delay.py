"""Predict a flight's arrival delay given its departure delay.

A linear regression predicts the minutes gained or lost en route, which are added to the departure delay.
It uses the normal equation solver, which needs only a single pass over the training data.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.functions.flags import holds
from airstats.functions.times import minutes_between
from airstats.operators.records import all_not_null, deduplicate_records
from airstats.workspace import materialize

log = logging.getLogger(__name__)

MINUTES_PER_DAY = 24 * 60

# Departure delays outside this range (in minutes) are assumed to have been recorded under the wrong date.
PLAUSIBLE_DELAY = (-12 * 60, 23 * 60)

# Larger en-route delay changes are treated as data errors, since outliers would distort the least-squares fit.
PLAUSIBLE_CHANGE = 120

FEATURES = ("miles", "scheduled_minutes", "lacks_miles", "lacks_both")


def _correct_delay() -> Column:
    delay = F.col("dep_delay").cast("double")
    wrapped_delay = delay - F.round(delay / MINUTES_PER_DAY) * MINUTES_PER_DAY
    return F.when(delay.between(*PLAUSIBLE_DELAY), delay).otherwise(wrapped_delay)


def _prepare_features(flights: DataFrame) -> DataFrame:
    """Deduplicate records and build features from the distance, falling back to the scheduled duration."""
    minutes = minutes_between(F.col("sched_dep"), F.col("sched_arr"))
    has_miles = holds(F.col("distance") > 0)
    has_minutes = holds(minutes.between(1, MINUTES_PER_DAY))
    features = (
        F.when(has_miles, F.col("distance")).otherwise(0),
        F.when(~has_miles & has_minutes, minutes).otherwise(0),
        ~has_miles,
        ~has_miles & ~has_minutes,
    )
    feature_columns = (feature.alias(name) for feature, name in zip(features, FEATURES))
    return deduplicate_records(
        flights.filter(all_not_null("dep_delay")),
        "dep_delay",
        "arr_delay",
        *feature_columns
    )


def train(flights: DataFrame, path: str) -> None:
    """Fit the model on records that have both delays and save it to ``path``, which must not exist.

    Records with identical features are aggregated into one weighted row with their mean label, which gives
    the same coefficients.
    """
    delay_change = F.col("arr_delay") - _correct_delay()
    weighted_df = (
        _prepare_features(flights)
        .filter(F.abs(delay_change) <= PLAUSIBLE_CHANGE)
        .groupBy(*FEATURES)
        .agg(F.avg(delay_change).alias("label"), F.count(F.lit(1)).alias("weight"))
    )
    # The prior is one pseudo-observation with no change in delay. It only matters when
    # there is almost no training data.
    prior_df = flights.sparkSession.range(1, numPartitions=1).select(
        [
            F.lit(int(field.name == "weight")).cast(field.dataType).alias(field.name)
            for field in weighted_df.schema
        ]
    )
    training = materialize(weighted_df.unionByName(prior_df))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=1e-3)
    Pipeline(stages=[assembler, regression]).fit(training.frame).save(path)
    training.discard()


def score(flights: DataFrame, path: str) -> DataFrame:
    """Return ``record_id``, both actual delays and ``predicted_arr_delay`` using the model saved at ``path``."""
    predictions = PipelineModel.load(path).transform(_prepare_features(flights))
    predicted_delay = (_correct_delay() + F.col("prediction")).alias(
        "predicted_arr_delay"
    )
    return predictions.select("record_id", "dep_delay", "arr_delay", predicted_delay)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Mean absolute error in minutes for the model and for a naive baseline that predicts the departure delay."""

    arrived: int
    model_error: float | None
    naive_error: float | None


def assess(predictions: DataFrame) -> EvaluationMetrics:
    """Compute and log evaluation metrics for the output of :func:`score`."""
    actual = F.col("arr_delay").cast("double")
    errors = (
        F.avg(F.abs(actual - F.col(name)))
        for name in ("predicted_arr_delay", "dep_delay")
    )
    metrics = EvaluationMetrics(*predictions.select(F.count(actual), *errors).first())
    log.info("arrival delay model: %s", metrics)
    return metrics
