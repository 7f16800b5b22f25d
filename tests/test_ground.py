"""Tests for shuffle volume and correctness under key skew in the ground time reports. All flights are synthetic."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airstats.reports import ground, queries, sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    flight_rows,
    flights,
    jan,
    count_shuffled_rows,
    write_snapshot,
)

NOON = datetime(2019, 1, 1, 12)


def after(minutes):
    return NOON + timedelta(minutes=minutes)


def make_round_trip_flights(num_aircraft=20, num_days=25):
    """Build four legs per aircraft per day, alternating between two airports with one-hour turnarounds."""
    return [
        {
            **{
                "tail_number": str(tail),
                "flightdate": jan(1 + day),
                "dep_delay": 10,
                "arr_delay": 20,
            },
            **{"origin": "AB"[leg % 2], "sched_dep": after(day * 1440 + leg * 120)},
            **{"dest": "BA"[leg % 2], "sched_arr": after(day * 1440 + leg * 120 + 60)},
        }
        for tail in range(num_aircraft)
        for day in range(num_days)
        for leg in range(4)
    ]


@pytest.fixture(scope="module")
def untidy_snapshot(tmp_path_factory):
    """Write flights around the Unix epoch with nulls, duplicates, corrections and arrivals before departure."""
    rng = random.Random(5)

    def make_random_flight():
        departure = datetime(1970, 1, 1) + timedelta(
            minutes=15 * rng.randrange(-250, 250)
        )
        values = {
            "flightdate": jan(rng.choice([1, 1, 1, 2])),
            "airline": rng.choice(["Big"] * 5 + ["big", ""]),
            "tail_number": rng.choice(["T"] * 5 + ["t", ""]),
            "sched_dep": departure + timedelta(microseconds=rng.choice([0, 0, 1, -1])),
            "sched_arr": departure
            + timedelta(minutes=rng.choice([-1500, -180, -45, 0, 15, 90, 3000])),
            **{
                name: rng.choice(["AAA", "AAA", "aaa", ""])
                for name in ("origin", "dest")
            },
            **{
                name: rng.choice([-20, 0, 14, 15, 16, 200, 2**31 - 1])
                for name in ("dep_delay", "arr_delay")
            },
            **{
                name: rng.choice(["False"] * 8 + [" Y ", "odd"])
                for name in ("cancelled", "diverted")
            },
        }
        return {
            name: None if rng.random() < 0.05 else value
            for name, value in values.items()
        }

    rows = flight_rows([make_random_flight() for _ in range(900)])
    return write_snapshot(
        tmp_path_factory.mktemp("untidy"), flights=rows + rows[::3] + rows[:1] * 70
    )


def test_connections_shuffle_each_flight_once(spark):
    rows = make_round_trip_flights()
    rows_written, rows_read = count_shuffled_rows(
        ground.count_missed_connections(flights(spark, rows))
    )
    assert len(rows) <= rows_written == rows_read < 1.1 * len(rows)


def test_connections_deduplicate_skewed_days_before_shuffle(spark):
    duplicated_df = flights(spark, make_round_trip_flights(1, 1)).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    connections_df = ground.count_missed_connections(duplicated_df)
    assert max(count_shuffled_rows(connections_df)) < 100
    assert_rows(connections_df, [("A", jan(1), 1, 0, 0), ("B", jan(1), 2, 0, 0)])


@pytest.mark.parametrize(
    "most", [0, 60, 10_000], ids=["all crowded", "some crowded", "none crowded"]
)
def test_connections_are_independent_of_skew_threshold(
    spark, untidy_snapshot, monkeypatch, most
):
    monkeypatch.setattr(ground, "_FLIGHTS_PER_AIRLINE_DAY", most)
    monkeypatch.setattr(ground, "_EVENTS_PER_TASK", 500)
    assert_matches_sql(
        queries.missed_connections(spark, untidy_snapshot),
        sql.MISSED_CONNECTIONS_SQL,
        untidy_snapshot,
    )


def test_arrivals_with_same_id_and_time_but_different_origins_count_as_separate_connections(
    spark,
):
    arrivals = [
        {"record_id": n, "origin": origin, "sched_arr": NOON}
        for n in (7, None)
        for origin in "XXY"
    ]
    flights_df = flights(
        spark, [*arrivals, {"record_id": 8, "origin": "BBB", "sched_dep": after(60)}]
    )
    assert_rows(ground.count_missed_connections(flights_df), [("BBB", jan(1), 4, 0, 0)])


@pytest.mark.parametrize(
    "rows", [[], [{}], [{"airline": None, "sched_dep": NOON, "sched_arr": NOON}]]
)
def test_connections_are_empty_without_valid_flights(spark, rows):
    assert_rows(ground.count_missed_connections(flights(spark, rows)), [])


def test_turnarounds_shuffle_each_flight_once(spark, tmp_path):
    rows = flight_rows(make_round_trip_flights())
    turnarounds_df = queries.aircraft_turnarounds(
        spark, write_snapshot(tmp_path, flights=rows)
    )
    rows_written, rows_read = count_shuffled_rows(turnarounds_df)
    assert len(rows) <= rows_written == rows_read < 1.1 * len(rows)
    assert_rows(
        turnarounds_df,
        [("A", 60, 500, 500, 500, 10.0), ("B", 60, 1000, 1000, 1000, 10.0)],
    )


def test_turnarounds_deduplicate_legs_of_skewed_aircraft_before_shuffle(spark):
    duplicated_df = flights(spark, make_round_trip_flights(1, 1)).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    turnarounds_df = ground.turnarounds(duplicated_df)
    assert max(count_shuffled_rows(turnarounds_df)) < 100
    assert_rows(turnarounds_df, [("A", 60, 1, 1, 1, 10.0), ("B", 60, 2, 2, 2, 10.0)])


@pytest.mark.parametrize(
    "most", [0, 400, 10_000], ids=["all crowded", "some crowded", "none crowded"]
)
def test_turnarounds_are_independent_of_skew_threshold(
    spark, untidy_snapshot, monkeypatch, most
):
    monkeypatch.setattr(ground, "_RECORDS_PER_AIRCRAFT", most)
    turnarounds_df = queries.aircraft_turnarounds(spark, untidy_snapshot)
    assert_matches_sql(turnarounds_df, sql.AIRCRAFT_TURNAROUNDS_SQL, untidy_snapshot)


@pytest.mark.parametrize(
    "rows",
    [[], [{"tail_number": "T"}] * 2, [{"sched_dep": NOON}, {"sched_dep": after(60)}]],
)
def test_turnarounds_are_empty_without_valid_flights(spark, rows):
    assert_rows(ground.turnarounds(flights(spark, rows)), [])
