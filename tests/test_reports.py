"""Report tests: edge cases at bucket boundaries and error bounds of approximate aggregates."""

import random
from datetime import date, datetime, timedelta

from airstats.reports import causes, queries, routes
from airstats.reports.sketches import QUANTILES, AircraftSketches
from airstats.warehouse.history import build_revision_history
from tests.support import (
    assert_rows,
    flight_rows,
    flights,
    jan,
    collect_sorted_rows,
    make_staged_row,
    table,
    write_snapshot,
)

MONDAY = datetime(2019, 1, 7)


def hours(offset):
    return MONDAY + timedelta(hours=offset)


def test_delay_chain_spans_week_boundary_and_ends_at_on_time_leg(spark):
    delays = {
        -9: 20,
        -8: 0,
        -7: 30,
        -6: 31,
        -5: 0,
        -2: 40,
        -1: None,
        0: 41,
        1: 42,
        2: 0,
        3: 50,
    }
    rows = [
        {
            "tail_number": "T",
            "dest": "AAA",
            "sched_dep": hours(hour),
            "dep_delay": delay,
            "depdel15": float(delay != 0),
        }
        for hour, delay in delays.items()
    ]
    assert_rows(
        causes.find_delay_chains(flights(spark, rows)),
        [(3, "T", "AAA", 2, 61), (6, "T", "AAA", 4, 123)],
    )


def test_next_flight_is_strictly_later_with_unbounded_lookahead(spark):
    schedule = [
        (0, "True"),
        (0, "False"),
        (200, "True"),
        (2000, "False"),
        (2000, None),
        (3000, "True"),
    ]
    flights_df = flights(
        spark,
        [{"sched_dep": hours(hour), "cancelled": flag} for hour, flag in schedule],
    )
    waits_df = routes.compute_waits_after_cancellation(
        flights_df.union(flights_df)
    ).drop("origin", "dest")
    assert_rows(waits_df, [(1, 4, 120_000), (3, 4, 108_000), (6, None, None)])


def test_revision_history_is_independent_of_bucket_size(spark):
    counts = [5, 5, 5, 5, 5, 6, 6, 5, None, None, None, 7]
    staged_df = table(
        spark,
        "staged_stats",
        [
            make_staged_row(run_id, "AAA", jan(1), count)
            for run_id, count in enumerate(counts)
        ],
    )
    for runs_per_bucket in (1, 3, 100):
        history_df = build_revision_history(staged_df, runs_per_bucket).select(
            "version", "from_run", "to_run", "total_flights"
        )
        assert_rows(
            history_df,
            [
                (1, 0, 5, 5),
                (2, 5, 7, 6),
                (3, 7, 8, 5),
                (4, 8, 11, None),
                (5, 11, None, 7),
            ],
        )


def make_flights_for_tails(origin, flight_date, tail_numbers):
    return [
        {"origin": origin, "flightdate": flight_date, "tail_number": tail_number}
        for tail_number in tail_numbers
    ]


def test_approx_distinct_aircraft_is_within_ten_percent_monthly_and_overall(
    spark, tmp_path
):
    february = date(2019, 2, 1)
    rows = make_flights_for_tails(
        "HUB", jan(9), map(str, range(6000))
    ) + make_flights_for_tails("HUB", february, map(str, range(4000, 9000)))
    rows += make_flights_for_tails("", jan(1), ["", "", None]) + make_flights_for_tails(
        "hub", jan(1), ["t", "T", " T", "T"] * 9
    )
    rows += make_flights_for_tails(None, jan(1), ["T"]) + make_flights_for_tails(
        "HUB", None, ["T"]
    )
    estimates = queries.approx_distinct_aircraft(
        spark, write_snapshot(tmp_path, flights=flight_rows(rows))
    ).collect()
    exact_counts = {("HUB", jan(1)): 6000, ("HUB", february): 5000, ("HUB", None): 9000}
    exact_counts |= {
        (airport, month): count
        for airport, count in (("", 1), ("hub", 3))
        for month in (jan(1), None)
    }
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimate / exact_counts[airport, month] - 1) <= 0.1
        for airport, month, estimate in estimates
    )


def test_stored_sketches_update_incrementally_without_double_counting(spark, tmp_path):
    sketches = AircraftSketches(spark, f"{tmp_path}/sketches")
    for tail_numbers in ("abc", "cde", "abc"):
        sketches.add(
            flights(spark, make_flights_for_tails("AAA", jan(1), tail_numbers))
        )
    assert_rows(sketches.estimates(), [("AAA", jan(1), 5), ("AAA", None, 5)])


def test_approx_quantiles_are_observed_values_within_rank_error_bound(spark, tmp_path):
    rng = random.Random(11)
    delays = {
        "HUB": [int(rng.expovariate(0.001)) - 20 for _ in range(30_000)],
        "ONE": [7],
        "ODD": [-(2**31), 2**31 - 1, 0, 0, 0, -1440],
    }
    rows = [
        {"origin": airport, "dep_delay": delay}
        for airport, values in delays.items()
        for delay in values
    ]
    rows += [
        {"origin": "ONE"},
        {"origin": None, "dep_delay": 1},
        {"origin": "ONE", "flightdate": None, "dep_delay": 1},
    ]
    estimates = collect_sorted_rows(
        queries.approx_delay_quantiles(
            spark, write_snapshot(tmp_path, flights=flight_rows(rows))
        )
    )
    assert [row[:3] for row in estimates] == sorted(
        (airport, 2019, len(values)) for airport, values in delays.items()
    )
    for airport, _, count, *quantiles in estimates:
        for probability, quantile in zip(QUANTILES.values(), quantiles):
            assert quantile in delays[airport]
            assert (
                sum(delay < quantile for delay in delays[airport])
                <= (probability + 0.005) * count
            )
            assert (
                sum(delay <= quantile for delay in delays[airport])
                >= (probability - 0.005) * count
            )
