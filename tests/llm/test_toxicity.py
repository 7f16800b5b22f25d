"""Tests for toxicity classification. All insults, including the invented foreign-language ones, are synthetic test data."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airstats.llm import queries, terms, toxicity
from airstats.llm.corpus import materialise, get_document_texts
from airstats.llm.label_model import UNKNOWN, fit_label_model
from airstats.llm.terms import select_predictive_terms
from airstats.llm.toxicity import (
    ToxicityClassifier,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from airstats.llm.voters import Voters
from airstats.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    frame,
    make_invalid_utf8_corpus,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan, count_shuffled_rows

FOREIGN_INSULTS = ["zwyxa", "zwyxung", "zwyxchen", "kvjöq", "qqjyk"]


def make_texts_with_insults(insults, count=600):
    """Generate texts keyed by document ID, appending two of ``insults`` to every eighth text."""
    return {
        n: " ".join(
            [generate_text(n, 30), *random.Random(n).sample(insults, 2 * (n % 8 == 0))]
        )
        for n in range(count)
    }


def scores(spark, classifier, texts):
    scored_df = score_toxicity(make_corpus(spark, dict(enumerate(texts))), classifier)
    return [row.score for row in scored_df.sort("doc_id").collect()]


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    recall = [0.8, 0.6, 0.7, 0.5, 0.6]
    false_positive_rates = [0.01, 0.02, 0.01, 0.03, 0.1]
    true_labels = rng.random(100_000) < 0.2
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], recall, false_positive_rates
    )
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    zero_votes = np.zeros(len(true_labels))
    votes = np.column_stack([votes, correlated_votes, zero_votes]).astype(np.int8)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.full(len(vote_patterns), UNKNOWN))

    assert model.prior[1] == pytest.approx(0.2, abs=0.01)
    assert model.fire_rates[:, :5] == pytest.approx(
        np.array([false_positive_rates, recall]), abs=0.015
    )
    assert model.accuracies[:6] == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T[:6]], abs=0.02
    )
    assert [
        {voter, parent} for voter, parent in enumerate(model.parents) if parent >= 0
    ] == [{4, 5}]
    assert model.correlations[4, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 0]]))[0] < 0.1
    assert ((model.posterior(votes) >= 0.5) == true_labels).mean() > 0.97


def test_voters_match_whole_words_ignoring_case_and_punctuation():
    voters = Voters({"word": ["scum"], "stem": ["créti*"]}, {"phrase": r"\bshut up\b"})
    texts = ["You,SCUM!", "a scumble", "«CRÉTINS»", "Shut up", "", "shut upstairs"]
    assert voters.vote(pa.array(texts)).tolist() == [
        [1, 0, 0],
        [0, 0, 0],
        [0, 1, 0],
        [0, 0, 1],
        [0, 0, 0],
        [0, 0, 0],
    ]


def test_selects_rare_predictive_term_when_common_words_exceed_max_terms(
    spark, join_strategy
):
    common_text = generate_text(0, 200)
    rows = [
        (f"{common_text} {'qqj' * (n < 8)}", float(n < 20), 1.0) for n in range(200)
    ]
    examples_df = frame(
        spark, rows, text=pa.string(), target=pa.float64(), weight=pa.float64()
    )
    assert select_predictive_terms(examples_df, min_precision=0.9, max_terms=3) == [
        "qqj"
    ]


def test_prunes_ineligible_terms_before_full_count(spark, monkeypatch):
    common_text = generate_text(0, 200)
    term_counts_spy = Mock(wraps=terms._term_counts)
    rows = [
        (f"{common_text} {'qqj' * (n < 8)} {'qqk' * (n < 3)}", float(n < 60), 1.0)
        for n in range(200)
    ]
    examples_df = frame(
        spark, rows, text=pa.string(), target=pa.float64(), weight=pa.float64()
    )
    monkeypatch.setattr(terms, "_term_counts", term_counts_spy)
    assert select_predictive_terms(examples_df, min_precision=0.9, max_terms=3) == [
        "qqj"
    ]
    assert term_counts_spy.call_args.args[1].to_pylist() == ["qqj"]


@pytest.mark.parametrize("partitions", [1, 9])
def test_selects_borderline_terms_regardless_of_partitioning(
    spark, join_strategy, partitions
):
    at_min_precision = [("aa bb", 1.0, 1.0)] * 12 + [("aa bb", 0.0, 8.0)]
    below_min_precision = [("bb", 0.0, 0.001)]
    boosted_by_soft_labels = [("cc", 1.0, 3.0), ("cc", 0.499, 11.0)]
    too_rare = [("dd", 1.0, 3.0)]
    common_text = " ".join(f"{n:03}" for n in range(996))
    background_rows = [
        (common_text, 1.0, 3.0),
        (common_text, 0.0, 100.0),
        ("", 0.0, 40.0),
    ]
    rows = [
        *at_min_precision,
        *below_min_precision,
        *boosted_by_soft_labels,
        *too_rare,
        *background_rows,
    ]
    examples_df = frame(
        spark, rows, text=pa.string(), target=pa.float64(), weight=pa.float64()
    ).repartition(partitions)
    assert select_predictive_terms(examples_df, min_precision=0.6, max_terms=9) == [
        "aa",
        "cc",
    ]


def test_selects_no_terms_when_all_are_pruned(spark):
    rows = [(text, float(n < 4), 1.0) for n in range(40) for text in ("good day", "")]
    examples_df = frame(
        spark, rows, text=pa.string(), target=pa.float64(), weight=pa.float64()
    )
    assert select_predictive_terms(examples_df, min_precision=0.9, max_terms=3) == []


def make_training_examples(spark, texts):
    """Build training examples from ``texts``, with targets increasing and weights decreasing by index."""
    documents = materialize(
        get_document_texts(make_corpus(spark, dict(enumerate(texts))))
    )
    targets = materialize(
        spark.range(len(texts)).selectExpr(
            "id AS doc_id", "id / 1000 AS target", "1000D - id AS weight"
        )
    )
    return toxicity._build_examples(documents.frame, targets).frame


def test_unique_training_texts_are_not_shuffled(spark, monkeypatch):
    shuffled_row_counts = []

    def materialise_spy(df):
        if re.search(r"\) Exchange\nInput .*\btext#", get_physical_plan(df)):
            shuffled_row_counts.append(count_shuffled_rows(df.select("*"))[0])
        return materialise(df)

    monkeypatch.setattr(toxicity, "materialise", materialise_spy)
    examples_df = make_training_examples(
        spark, [generate_text(n, 5) for n in [*range(300), 0, 0, 1]]
    )
    assert examples_df.count() == 300
    assert 2 <= sum(shuffled_row_counts) + count_shuffled_rows(examples_df)[0] <= 5


@pytest.mark.parametrize("colliding", [False, True])
def test_only_identical_texts_merge_into_one_example(
    spark, monkeypatch, join_strategy, colliding
):
    if colliding:
        monkeypatch.setattr(F, "xxhash64", F.length)
    texts = [*EDGE_CASE_TEXTS, "one", "One", "one ", "one", None]
    ids_by_text = {
        text
        or "": [n for n, other in enumerate(texts) if (other or "") == (text or "")]
        for text in texts
    }
    assert_rows(
        make_training_examples(spark, texts),
        [
            (text, max(ids) / 1000, 1000.0 - min(ids))
            for text, ids in ids_by_text.items()
        ],
    )


def test_classifier_learns_terms_outside_voter_lexicons_without_labels(spark):
    classifier = train_toxicity(
        make_corpus(
            spark,
            make_texts_with_insults(
                ["idiot", "pathetic", "scum", "bullshit", "qqjyk"], 1200
            ),
        )
    )
    new_term_score, known_term_score, clean_score = scores(
        spark, classifier, ["qqjyk idiot", "pathetic scum", generate_text(-1, 30)]
    )
    assert (
        "qqjyk" in classifier.terms
        and min(new_term_score, known_term_score) > 0.5 > clean_score
    )


def test_classifier_trained_with_labels_detects_foreign_insults_in_short_and_long_texts(
    spark, tmp_path, join_strategy
):
    labels = [
        *((n, int(n % 8 == 0)) for n in range(300)),
        (0, 1),
        (301, None),
        (302, 7),
        (None, 1),
        (10**6, 1),
    ]
    documents_df = make_corpus(
        spark,
        make_texts_with_insults(FOREIGN_INSULTS)
        | dict(enumerate(EDGE_CASE_TEXTS, start=1000)),
    )
    labels_df = frame(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    trained_classifier = train_toxicity(documents_df, labels_df, max_training_rows=400)
    trained_classifier.save(spark, f"{tmp_path}/model.json")
    classifier = ToxicityClassifier.load(spark, f"{tmp_path}/model.json")
    long_text = generate_text(-1, 50_000)

    toxic_texts = ["Kvjöq, QQJYK!", f"{long_text} zwyxa qqjyk", "zwyxlein kvjöq"]
    actual_scores = scores(
        spark, classifier, [*toxic_texts, long_text, *EDGE_CASE_TEXTS]
    )
    assert all(0.5 < score <= 1 for score in actual_scores[:3]) and all(
        0 <= score < 0.1 for score in actual_scores[3:]
    )
    filtered_df = drop_toxic(documents_df, classifier)
    assert filtered_df.schema == documents_df.schema
    assert_rows(
        filtered_df.select("doc_id"),
        [(n,) for n in [*range(600), *range(1000, 1010)] if n % 8 or n >= 1000],
    )


def test_toxic_rows_are_dropped_without_a_join(spark):
    documents_df = materialize(
        make_corpus(spark, {1: "you qqjyk", 2: "good day", 3: None}, untidy=False)
    ).frame
    filtered_df = drop_toxic(
        documents_df, ToxicityClassifier(["qqjyk"], {}, [8.0], -4.0)
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_rows(filtered_df.select("doc_id", "text"), [(2, "good day"), (3, None)])


def test_classifier_trained_on_empty_corpus_flags_nothing(spark):
    classifier = train_toxicity(make_corpus(spark, {}))
    assert_rows(score_toxicity(make_corpus(spark, {}), classifier), [])
    assert (
        score_toxicity(make_invalid_utf8_corpus(spark), classifier).first().score < 0.5
    )


def test_held_out_predictions_have_high_recall_and_few_false_positives(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.1"
    result_df = queries.toxicity(spark, corpus_dir).join(
        queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        result_df.filter("held_out").select("toxic", "predicted").collect()
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
