"""Predict the probability that a scheduled flight departs 15 or more minutes late.

The model is a logistic regression on airline, origin and scheduled hour. Data known only after the flight
is excluded to avoid leakage. Feature hashing removes the need to collect a vocabulary or to handle unseen
and missing categories separately.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.operators.records import count_distinct_records, deduplicate_records
from airstats.workspace import materialize

log = logging.getLogger(__name__)

FEATURES = ("airline", "origin", "hour")
HASH_BUCKETS = 1 << 14

# Prior standard deviation of a category's effect on the log odds. Shrinks rare categories towards zero.
PRIOR_STDDEV = 0.3


def _feature_columns() -> list[Column | str]:
    return ["airline", "origin", F.hour("sched_dep").cast("string").alias("hour")]


def _filter_labelled(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("depdel15").isin(0, 1))


def train(flights: DataFrame, path: str) -> None:
    """Fit the model on records whose ``depdel15`` is 0 or 1 and save it to ``path``, which must not exist.

    Records with the same features and label are aggregated into one weighted row, so the optimizer iterates
    over a table whose size doesn't depend on the number of flights.
    """
    weighted_df = count_distinct_records(
        _filter_labelled(flights), *_feature_columns(), "depdel15"
    ).withColumnRenamed("records", "weight")
    # Laplace smoothing keeps the log odds finite even if one class is missing from the training data.
    prior_df = flights.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("depdel15"), F.lit(1).alias("weight")
    )
    training = materialize(
        weighted_df.unionByName(prior_df, allowMissingColumns=True),
        weight=F.sum("weight"),
    )
    regression = LogisticRegression(
        labelCol="depdel15",
        weightCol="weight",
        regParam=1 / (PRIOR_STDDEV**2 * training.metrics["weight"]),
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=HASH_BUCKETS
    )
    Pipeline(stages=[hasher, regression]).fit(training.frame).save(path)
    training.discard()


def score(flights: DataFrame, path: str) -> DataFrame:
    """Return ``record_id``, the actual ``depdel15`` and ``delay_probability`` using the model saved at ``path``."""
    predictions = PipelineModel.load(path).transform(
        deduplicate_records(flights, *_feature_columns(), "depdel15")
    )
    return predictions.select(
        "record_id",
        "depdel15",
        vector_to_array("probability")[1].alias("delay_probability"),
    )


@dataclass(frozen=True)
class EvaluationMetrics:
    """Ranking (ROC AUC) and calibration metrics for the labelled records."""

    labelled: int
    delayed_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def assess(predictions: DataFrame) -> EvaluationMetrics:
    """Compute and log evaluation metrics for the output of :func:`score`."""
    labelled = _filter_labelled(predictions)
    count, rate, mean_prob = labelled.select(
        F.count(F.lit(1)), F.avg("depdel15"), F.avg("delay_probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="delay_probability", labelCol="depdel15"
    )
    metrics = EvaluationMetrics(
        count,
        rate,
        mean_prob,
        evaluator.evaluate(labelled) if count and 0 < rate < 1 else None,
    )
    log.info("departure delay model: %s", metrics)
    return metrics
