"""Model tests: holdout accuracy, data leakage and edge-case inputs."""

import math
import random
from collections import Counter
from datetime import date, datetime, time, timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstats.models import arrival_delay, departure_delay, forecast, queries
from airstats.models.clusters import SHARES, assign_airport_clusters
from airstats.models.level_shifts import find_segment_boundaries
from airstats.models.queries import FIRST_DAY, FIRST_SCORED_DAY, LAST_TRAINING_DAY
from tests.support import (
    assert_rows,
    connect_duckdb,
    flight_rows,
    flights,
    write_snapshot,
)

NULL_FEATURES = dict.fromkeys(
    ("airline", "origin", "dest", "sched_dep", "sched_arr", "distance")
)
UNSEEN_FEATURES = {"airline": "😀", "origin": "???", "distance": -1}


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture
def snapshot_of(tmp_path):
    """Return a function that writes a snapshot with the first ten flight records duplicated."""

    def write(rows):
        records = flight_rows(rows)
        return write_snapshot(tmp_path, flights=records + records[:10])

    return write


def join_holdout_outcomes(predictions_df, snapshot_dir):
    """Left-join the deduplicated holdout records to their predictions."""
    holdout_sql = (
        f"SELECT DISTINCT * FROM flights WHERE flightdate >= '{FIRST_SCORED_DAY}'"
    )
    return (
        connect_duckdb(snapshot_dir)
        .execute(holdout_sql)
        .df()
        .merge(predictions_df.toPandas(), how="left", validate="one_to_one")
    )


def test_departure_model_meets_auc_and_calibration_targets_on_holdout(
    spark, sample, log
):
    holdout_pdf = join_holdout_outcomes(
        queries.predict_departure_delay(spark, sample), sample
    )
    assert holdout_pdf.delay_probability.between(0, 1).all()
    delayed, on_time = (
        holdout_pdf.delay_probability[holdout_pdf.depdel15 == label].to_numpy()
        for label in (1, 0)
    )
    area_under_roc = (np.sign(delayed[:, None] - on_time).mean() + 1) / 2
    assert area_under_roc >= 0.65
    assert np.concatenate((delayed, on_time)).mean() == pytest.approx(
        len(delayed) / (len(delayed) + len(on_time)), abs=0.03
    )
    assert log.records[-1].args[0].area_under_roc == pytest.approx(
        area_under_roc, abs=0.005
    )


def test_departure_model_ignores_outcomes_and_handles_null_or_unseen_features(
    spark, snapshot_of
):
    def make_departure(hour, **overrides):
        return {"sched_dep": datetime.combine(FIRST_DAY, time(hour)), **overrides}

    disrupted = make_departure(6, depdel15=1.0, dep_delay=90, cancelled="1")
    scoring_rows = [
        make_departure(6),
        disrupted,
        make_departure(20),
        NULL_FEATURES,
        UNSEEN_FEATURES,
    ]
    training_rows = (
        [make_departure(6)] * 80
        + [make_departure(20, depdel15=1.0)] * 80
        + [make_departure(6, depdel15=2.0)] * 200
    )
    rows = (
        [{**row, "flightdate": FIRST_SCORED_DAY} for row in scoring_rows]
        + training_rows
        + [{"flightdate": None}]
    )
    ids, probabilities = zip(
        *sorted(queries.predict_departure_delay(spark, snapshot_of(rows)).collect())
    )
    assert ids == (1, 2, 3, 4, 5)
    assert probabilities[0] == probabilities[1] < 0.3 < min(probabilities[3:])
    assert max(probabilities[3:]) < 0.7 < probabilities[2]


def test_arrival_model_beats_departure_delay_baseline_on_holdout(spark, sample, log):
    holdout_pdf = join_holdout_outcomes(
        queries.predict_arrival_delay(spark, sample), sample
    )
    assert (
        np.isfinite(holdout_pdf.predicted_arr_delay) == holdout_pdf.dep_delay.notna()
    ).all()
    mae = (holdout_pdf.arr_delay - holdout_pdf.predicted_arr_delay).abs().mean()
    assert mae < (holdout_pdf.arr_delay - holdout_pdf.dep_delay).abs().mean()
    assert log.records[-1].args[0].model_error == pytest.approx(mae)


def test_arrival_model_learns_delay_recovery_despite_invalid_records(
    spark, snapshot_of
):
    def make_flight(distance, dep_delay, arr_delay=None):
        return {"distance": distance, "dep_delay": dep_delay, "arr_delay": arr_delay}

    training_rows = [
        make_flight(100 * n, delay, delay - n)
        for n in range(1, 20)
        for delay in range(0, 90, 5)
    ]
    training_rows += [
        make_flight(500, 2880, -5),
        make_flight(500, 0, 2**31 - 1),
        make_flight(500, None, 7),
    ]
    scoring_rows = [
        make_flight(1000, 30),
        make_flight(1000, 30, 999),
        make_flight(1000, 30 - 1440),
        {**NULL_FEATURES, "dep_delay": 30},
    ]
    rows = [
        {**row, "flightdate": FIRST_SCORED_DAY}
        for row in scoring_rows + [make_flight(1000, None)]
    ] + training_rows
    predictions = dict(
        queries.predict_arrival_delay(spark, snapshot_of(rows)).collect()
    )
    assert predictions == pytest.approx({1: 20, 2: 20, 3: 20, 4: 30}, abs=0.5)
    assert predictions[1] == predictions[2]


def test_models_fall_back_to_priors_without_training_data(spark, tmp_path):
    flights_df = flights(spark, [{"dep_delay": 20, "distance": 300}])
    for model, expected in ((departure_delay, 0.5), (arrival_delay, 20)):
        model_path = f"{tmp_path}/{model.__name__}"
        model.train(flights_df.limit(0), model_path)
        assert model.score(flights_df, model_path).first()[-1] == pytest.approx(
            expected
        )


def test_forecast_beats_seasonal_naive_baseline_on_holdout(spark, sample):
    records = (
        connect_duckdb(sample)
        .execute("SELECT origin, flightdate, depdel15 = 1 FROM flights")
        .fetchall()
    )
    actual = {
        "flights": Counter(record[:2] for record in records),
        "delays": Counter(record[:2] for record in records if record[2]),
    }
    forecasts = queries.forecast_airport_days(spark, sample).collect()
    assert all(0 <= row.forecast_delays <= row.forecast_flights for row in forecasts)

    def get_baseline_date(day):
        return day - timedelta(weeks=math.ceil((day - LAST_TRAINING_DAY).days / 7))

    for metric, counts in actual.items():
        squared_error = sum(
            (row[f"forecast_{metric}"] - counts[row[:2]]) ** 2 for row in forecasts
        )
        assert squared_error < sum(
            (counts[row.airport, get_baseline_date(row.date)] - counts[row[:2]]) ** 2
            for row in forecasts
        )


def test_forecast_covers_active_airports_and_ignores_flights_after_cutoff(spark):
    def make_flight(day_offset, origin):
        return {
            "origin": origin,
            "flightdate": LAST_TRAINING_DAY + timedelta(days=day_offset),
        }

    training_rows = [make_flight(-lag, "AAA") for lag in range(70)] * 4 + [
        make_flight(-13, " a"),
        make_flight(-14, "OLD"),
        make_flight(0, None),
    ]
    expected = forecast.forecast_days(
        flights(spark, training_rows), LAST_TRAINING_DAY
    ).collect()
    expected_keys = {
        tuple(make_flight(horizon, code).values())
        for horizon in range(1, 15)
        for code in ("AAA", " a")
    }
    assert {row[:2] for row in expected} == expected_keys
    assert [
        row.forecast_flights for row in expected if row.airport == "AAA"
    ] == pytest.approx([4] * 14, abs=0.2)
    ignored_rows = [
        make_flight(1, "AAA"),
        make_flight(3, "NEW"),
        {"flightdate": None},
    ] * 50
    assert_rows(
        forecast.forecast_days(
            flights(spark, training_rows + ignored_rows), LAST_TRAINING_DAY
        ),
        expected,
    )


def test_forecast_extrapolates_linear_trend(spark):
    rows = [
        {"flightdate": LAST_TRAINING_DAY - timedelta(days=lag)}
        for lag in range(140)
        for _ in range(160 - lag)
    ]
    forecasts = (
        forecast.forecast_days(flights(spark, rows), LAST_TRAINING_DAY)
        .orderBy("date")
        .collect()
    )
    assert [row.forecast_flights for row in forecasts] == pytest.approx(
        list(range(161, 175)), rel=0.02
    )


def airport(code, delays=0, cancellations=0, total=40):
    return [
        {
            "origin": code,
            "depdel15": float(n < delays),
            "cancelled": "Y" if n < cancellations else None,
        }
        for n in range(total)
    ]


def test_four_airport_clusters_meet_explained_variance_target(spark, sample):
    airports_pdf = queries.cluster_airports(spark, sample).toPandas()
    shares = airports_pdf[list(SHARES)]
    z_scores = (shares - shares.mean()) / shares.std(ddof=0)
    residuals = z_scores - z_scores.groupby(airports_pdf.cluster).transform("mean")
    assert set(airports_pdf.cluster) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.6 * (z_scores**2).sum().sum()


def test_clustering_separates_distinct_airport_profiles(spark):
    profiles = {"a": (0, 0), "b": (30, 0), "c": (0, 30), "d": (30, 30)}
    rows = airport(None) + airport("few", total=29)
    for profile, (delays, cancellations) in profiles.items():
        rows += [
            row
            for n in range(3)
            for row in airport(f"{profile}{n}", delays + n, cancellations)
        ]
    assignments = {
        (row.airport[0], row.cluster)
        for row in assign_airport_clusters(flights(spark, rows)).collect()
    }
    assert sorted(profile for profile, _ in assignments) == list(profiles)
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]


@pytest.mark.parametrize("delays", [(), (5, 5), (5, 5, 9)])
def test_fewer_than_four_distinct_profiles_get_one_cluster_each(spark, delays):
    rows = [row for i, count in enumerate(delays) for row in airport(str(i), count)]
    assignments = assign_airport_clusters(flights(spark, rows)).collect()
    assert len(assignments) == len(delays)
    assert len({row.cluster for row in assignments}) == len(set(delays))
    assert len({(row.delay_share, row.cluster) for row in assignments}) == len(
        set(delays)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=8, max_size=16))
def test_segment_boundaries_minimize_squared_error(counts):
    def compute_squared_error(boundaries):
        segments = np.split(np.array(counts), boundaries)
        return (
            sum(segment.var() * len(segment) for segment in segments)
            if min(map(len, segments)) >= 2
            else math.inf
        )

    min_error = min(map(compute_squared_error, combinations(range(1, len(counts)), 3)))
    assert compute_squared_error(
        find_segment_boundaries(np.array(counts, dtype=float), 4, 2)[1:-1]
    ) == pytest.approx(min_error)


def test_detects_traffic_level_shifts_including_zero_flight_days(spark, tmp_path):
    def to_date(day_offset):
        return FIRST_DAY + timedelta(days=day_offset)

    segments = [(0, 99, 2), (100, 439, 4), (440, 499, 0), (500, 730, 1)]
    rows = [
        {"flightdate": to_date(n)}
        for first, last, level in segments
        for n in [*range(first, last + 1)] * level
    ]
    rows += [
        {"flightdate": to_date(-1)},
        {"flightdate": to_date(731)},
        {"flightdate": None},
        {"origin": None},
    ] * 100
    shifts_df = queries.traffic_level_shifts(
        spark, write_snapshot(tmp_path, flights=flight_rows(rows + airport("few")))
    )
    expected = [
        ("AAA", n, to_date(first), to_date(last), level)
        for n, (first, last, level) in enumerate(segments, start=1)
    ]
    assert_rows(shifts_df, expected)


def test_detects_injected_anomalies_and_their_main_cause(spark, snapshot_of):
    rng = random.Random(2)
    days = [date(2019, 3, 1) + timedelta(days=offset) for offset in range(90)]
    anomalies = {
        days[20]: "delay",
        days[40]: "cancellation",
        days[60]: "diversion",
        days[70]: "traffic",
    }

    def sample_flag(day, cause, base_rate):
        return rng.random() < (0.8 if anomalies.get(day) == cause else base_rate)

    rows = [
        {"origin": "ONE", "diverted": "1"},
        {"origin": None},
        {"flightdate": None},
    ] + [
        {
            "flightdate": day,
            "depdel15": float(sample_flag(day, "delay", 0.2)),
            "cancelled": str(sample_flag(day, "cancellation", 0.03)),
            "diverted": str(sample_flag(day, "diversion", 0.01)),
        }
        for day in days
        for _ in range(
            5 if anomalies.get(day) == "traffic" else 30 if day.weekday() == 5 else 60
        )
    ]
    scored_days = queries.unusual_airport_days(spark, snapshot_of(rows)).collect()
    assert len(scored_days) == len(days) + 1 and all(
        math.isfinite(row.score) for row in scored_days
    )
    assert {row.date: row.main_cause for row in scored_days if row.unusual} == anomalies
