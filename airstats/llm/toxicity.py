"""A toxicity classifier trained with weak supervision.

Voters (lexicons and regex patterns) act as labelling functions on every document. Known labels, if any, are used to
learn additional lexicons. A generative label model estimates the voters' accuracies and correlations from the votes
on the whole corpus, and assigns each document a probability of being toxic. A logistic regression on terms is then
trained on these soft labels. It also learns terms that co-occur with the voters' terms, so it generalises beyond them.
"""

import json
import logging
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats import filesystem
from airstats.llm.batches import Batches, lengths_to_offsets, slice_text_batches
from airstats.llm.corpus import (
    attach,
    replace_invalid_utf8,
    materialise,
    deduplicate_by_id,
    semi_join_ids,
    anti_join_ids,
    get_document_texts,
)
from airstats.llm.label_model import UNKNOWN, LabelModel, fit_label_model, sigmoid
from airstats.llm.terms import WordIndex, select_predictive_terms
from airstats.llm.voters import Voters
from airstats.workspace import Stored, scratch_scope

log = logging.getLogger(__name__)

_VOTER_PRECISION = 0.9
_FEATURE_PRECISION = 0.8
_REG_PARAM = 0.02
_MAX_ITERATIONS = 500
_SAMPLE_MARGIN = 100
_TEXT_BYTES_PER_TASK = 16 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic regression on text features only, with ``weights`` for ``terms`` followed by ``patterns``."""

    terms: list[str]
    patterns: dict[str, str]
    weights: list[float]
    bias: float

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and feature indices of the features present in ``texts``, sorted by row."""
        rows, features = WordIndex(texts).find(pa.array(self.terms, pa.string()))
        matched_rows, pattern_indices = np.nonzero(
            Voters({}, self.patterns).matches(texts)
        )
        rows = np.concatenate([rows, matched_rows])
        features = np.concatenate([features, pattern_indices + len(self.terms)])
        order = np.argsort(rows, kind="stable")
        return rows[order], features[order]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, features = self.features(texts)
        return sigmoid(
            self.bias + np.bincount(rows, np.array(self.weights)[features], len(texts))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier as a new JSON file."""
        filesystem.write_text(spark, path, json.dumps(asdict(self), ensure_ascii=False))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityClassifier":
        """Load a classifier written by :meth:`save`."""
        return cls(**json.loads(filesystem.read_text(spark, path)))


def _clean_labels(labels: DataFrame) -> Stored:
    """Return one ``label`` per ``doc_id``, ignoring values other than 0 and 1 and resolving conflicts as toxic."""
    label = F.col("toxic").try_cast("int")
    labels_by_doc = labels.filter(label.isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    return materialise(labels_by_doc.agg(F.max(label).alias("label")))


def _merge_duplicate_examples(examples: DataFrame) -> Stored:
    return materialise(
        examples.groupBy("text").agg(
            F.max("target").alias("target"), F.max("weight").alias("weight")
        )
    )


def _build_examples(texts: DataFrame, targets: Stored) -> Stored:
    """Join texts to their ``target`` and ``weight``, deduplicating so that copies do not inflate term counts.

    Only texts with a duplicate hash are shuffled for comparison, unless there are too many such hashes to broadcast.
    """
    joined = materialise(
        attach(texts, targets).select(
            "text", "target", "weight", F.xxhash64("text").alias("hash")
        )
    )
    duplicate_hashes = materialise(
        joined.frame.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    if not duplicate_hashes.small:
        with joined:
            return _merge_duplicate_examples(joined.frame)
    merged = _merge_duplicate_examples(
        semi_join_ids(joined.frame, duplicate_hashes, "hash")
    )
    # A large corpus spreads its examples over many small files, and every task reading them shuffles the common terms
    # again. Coalesce by data size, but keep at least two tasks: one would run both the partial and final aggregations.
    joined_tasks, merged_tasks = (
        1 + stored.size // _TEXT_BYTES_PER_TASK for stored in (joined, merged)
    )
    unique = anti_join_ids(
        joined.frame.coalesce(max(2, joined_tasks)), duplicate_hashes, "hash"
    ).drop("hash")
    return joined.reduced_to(unique.union(merged.frame.coalesce(merged_tasks)))


def _unpack_votes(vote_masks: np.ndarray, num_voters: int) -> np.ndarray:
    return (vote_masks[:, None] >> np.arange(num_voters) & 1).astype(np.int8)


def _infer_weak_labels(
    texts: DataFrame, known_labels: Stored, voters: Voters
) -> tuple[LabelModel, Stored]:
    """Return the fitted label model and a ``target`` per ``doc_id``: its known label if any, else its posterior."""
    num_voters = len(voters.names)

    def compute_vote_masks(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            vote_masks = voters.vote(batch["text"]) @ (1 << np.arange(num_voters))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ballot": vote_masks})

    votes = materialise(
        texts.mapInArrow(compute_vote_masks, "doc_id long, ballot long")
    ).frame
    votes = attach(votes, known_labels, how="left").fillna({"label": UNKNOWN})
    # Safe to collect: at most three rows per vote combination, and the number of voters bounds the combinations.
    vote_counts = (
        votes.groupBy("ballot", "label").count().orderBy("ballot", "label").toArrow()
    )
    vote_masks, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    model = fit_label_model(_unpack_votes(vote_masks, num_voters), counts, labels)

    def infer_targets(batches: Batches) -> Batches:
        for batch in batches:
            posterior = model.posterior(
                _unpack_votes(batch["ballot"].to_numpy(), num_voters)
            )
            label = batch["label"].to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "target": np.where(label == UNKNOWN, posterior, label),
                }
            )

    targets = votes.mapInArrow(infer_targets, "doc_id long, target double")
    return model, materialise(targets, likely=F.count_if(F.col("target") >= 0.5))


def _balanced_sample(targets: Stored, max_rows: int) -> Stored:
    """Sample up to half of ``max_rows`` per class (split at 0.5), with the inverse sampling rate as ``weight``."""
    max_per_class = max(1, max_rows // 2)
    num_positives = targets.metrics["likely"]

    def sample_class(toxic: bool, num_rows: int) -> DataFrame:
        class_rows = targets.frame.filter((F.col("target") >= 0.5) == toxic)
        # The lowest hashes are merged in a single task, so first filter out those far too high to be selected.
        candidates = class_rows.filter(
            (F.xxhash64("doc_id") / 2.0**64 + 0.5) * num_rows
            <= 2 * max_per_class + _SAMPLE_MARGIN
        )
        return (
            candidates.orderBy(F.xxhash64("doc_id"))
            .limit(max_per_class)
            .withColumn("weight", F.lit(max(1.0, num_rows / max_per_class)))
        )

    return materialise(
        sample_class(True, num_positives).union(
            sample_class(False, targets.rows - num_positives)
        )
    )


def _fit_logistic(table: pa.Table, num_features: int) -> np.ndarray:
    """Minimise cross-entropy against soft targets using Rprop, and return the weights followed by the bias."""
    feature_lists = table["features"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    columns = feature_lists.flatten().to_numpy()
    total_weight = table["total"].to_numpy()
    toxic_weight = table["toxic"].to_numpy()
    weights = np.zeros(num_features + 1)
    step_sizes = np.full(num_features + 1, 0.1)
    prev_signs = np.zeros(num_features + 1)
    for _ in range(_MAX_ITERATIONS):
        errors = (
            total_weight
            * sigmoid(weights[-1] + np.bincount(rows, weights[columns], len(table)))
            - toxic_weight
        )
        # A non-toxic pseudo-example with no features keeps the bias finite for any training set.
        bias_gradient = errors.sum() + sigmoid(weights[-1]) - 0.1
        gradient = np.append(
            np.bincount(columns, errors[rows], num_features)
            + _REG_PARAM * weights[:-1],
            bias_gradient,
        )
        sign_agreement = np.sign(gradient) * prev_signs
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1e-8,
            1.0,
        )
        prev_signs = np.where(sign_agreement < 0, 0.0, np.sign(gradient))
        weights -= step_sizes * prev_signs
        # Keep feature weights non-negative so that benign words cannot offset toxic ones.
        np.maximum(weights[:-1], 0.0, out=weights[:-1])
    return weights


def _fit_classifier(
    examples: DataFrame, terms: list[str], patterns: dict[str, str]
) -> ToxicityClassifier:
    untrained = ToxicityClassifier(terms, patterns, [], 0.0)

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            rows, features = untrained.features(batch["text"])
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            yield batch.select(["target", "weight"]).append_column(
                "features", feature_lists
            )

    grouped = examples.mapInArrow(
        extract_features, "target double, weight double, features array<int>"
    ).groupBy("features")
    sums = {"total": F.sum("weight"), "toxic": F.sum(F.col("weight") * F.col("target"))}
    aggregated = materialise(
        grouped.agg(*(F.round(value, 6).alias(name) for name, value in sums.items()))
    ).frame
    *weights, bias = _fit_logistic(
        aggregated.orderBy("features").toArrow(), len(terms) + len(patterns)
    ).tolist()
    return ToxicityClassifier(terms, patterns, weights, bias)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = Voters(),
    max_training_rows: int = 50_000,
    max_terms: int = 100_000,
) -> ToxicityClassifier:
    """Train a classifier on ``documents``, using optional ``labels`` (``doc_id, toxic``).

    Lexicons are learned from all labels, and the label model from the votes on all documents. Only the final
    regression is fitted on a sample, of at most ``max_training_rows``. ``max_terms`` bounds the size of the models.

    Null labels and labels of unknown documents are ignored. If there is no evidence of toxicity, as in an empty
    corpus, the classifier predicts non-toxic for every text.
    """
    if labels is None:
        labels = documents.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    with scratch_scope():
        texts = replace_invalid_utf8(get_document_texts(documents))
        known_labels = _clean_labels(labels)
        if known_labels.rows:
            known_targets = known_labels.frame.withColumns(
                {"target": F.col("label").cast("double"), "weight": F.lit(1.0)}
            )
            with _build_examples(
                texts, known_labels.reduced_to(known_targets)
            ) as labelled:
                voters = voters.with_learned(
                    select_predictive_terms(labelled.frame, _VOTER_PRECISION, max_terms)
                )
        model, targets = _infer_weak_labels(texts, known_labels, voters)
        for name, accuracy, recall in zip(
            voters.names, model.accuracies, model.fire_rates[1]
        ):
            log.info("voter %s: accuracy %.3f, recall %.3f", name, accuracy, recall)
        examples = _build_examples(
            texts, _balanced_sample(targets, max_training_rows)
        ).frame
        terms = sorted(
            {
                *voters.terms,
                *select_predictive_terms(examples, _FEATURE_PRECISION, max_terms),
            }
        )
        return _fit_classifier(examples, terms, dict(voters.patterns))


def predict_toxicity(text: Column, classifier: ToxicityClassifier) -> Column:
    """Return the probability that ``text`` is toxic, treating null as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.empty(0), *(classifier.scores(batch["text"]) for batch in slices)]
            )
        )

    return score(F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))))


def score_toxicity(documents: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return each ``doc_id`` with its ``score``, the probability that the full text is toxic.

    Each term counts once regardless of position, so text length alone neither dilutes nor inflates the score.
    A null or empty text scores the same as any text with no features. Rows with a null ``doc_id`` are dropped and
    the rest are deduplicated by ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    score = predict_toxicity(F.col("text"), classifier).alias("score")
    return materialise(get_document_texts(documents).select("doc_id", score)).frame


def drop_toxic(
    documents: DataFrame, classifier: ToxicityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`score_toxicity` scores below ``threshold``, keeping all columns.

    Rows are scored and filtered as they are read, so the texts are not shuffled.
    """
    return deduplicate_by_id(documents).filter(
        predict_toxicity(F.col("text"), classifier) < threshold
    )
