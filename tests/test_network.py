"""Graph algorithm tests, using graphs that need many iterations and single-machine reference implementations."""

import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest

from airstats.operators import graph
from airstats.operators.components import connected_components
from airstats.operators.pagerank import page_rank
from airstats.reports import network
from airstats.reports.queries import airport_importance
from tests.support import (
    assert_rows,
    flight_rows,
    flights,
    jan,
    get_physical_plan,
    write_snapshot,
)


def legs(*routes, **overrides):
    return [{"origin": origin, "dest": dest, **overrides} for origin, dest in routes]


def solve_exact_pagerank(routes):
    """Compute exact PageRank scores by solving the linear system for the stationary distribution."""
    airports = sorted({airport for route in routes for airport in route})
    transitions = np.zeros((len(airports), len(airports)))
    for origin, dest in routes:
        transitions[airports.index(origin), airports.index(dest)] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(airports)) - 0.85 * transitions.T,
        np.full(len(airports), 0.15 / len(airports)),
    )
    return dict(zip(airports, scores))


def test_airport_importance_matches_exact_pagerank_within_tolerance(
    spark, tmp_path, join_strategy
):
    rng = random.Random(3)
    random_routes = [
        tuple(rng.sample(["HUB", "hub", "", "😀", "AAA", "BBB"], 2)) for _ in range(40)
    ]
    routes = (
        random_routes
        + [("AAA", "HUB")] * 200
        + [("HUB", "END"), ("IS1", "IS2"), ("IS2", "IS1"), ("SRC", "IS1")]
    )
    ignored_rows = legs(("HUB", "HUB"), (None, "NUL"), ("NUL", None)) + legs(
        ("HUB", "CAN"), cancelled=" Yes"
    )
    scores = airport_importance(
        spark,
        write_snapshot(tmp_path, flights=flight_rows(legs(*routes) + ignored_rows)),
    )
    scores = dict(scores.collect())
    assert scores == pytest.approx(solve_exact_pagerank(routes), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("settings", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_page_rank_rejects_non_converging_settings(spark, settings):
    with pytest.raises(ValueError):
        page_rank(
            spark.createDataFrame([], "node string, target string, weight long"),
            **settings,
        )


def test_connected_components_are_computed_per_group_for_chain_and_star(
    spark, join_strategy
):
    chain = random.Random(5).sample(range(24), 24)
    edges = [("chain", *edge) for edge in zip(chain, chain[1:])] + [
        ("star", 50, leaf) for leaf in range(3, 30)
    ]
    edges_df = spark.createDataFrame(
        edges * 2 + [("star", 1, 0), ("star", 0, 1)],
        "shape string, node int, target int",
    )
    assert_rows(
        connected_components(edges_df, ["shape"]),
        [("chain", node, 0, 24) for node in chain]
        + [("star", node, 3, 28) for node in (50, *range(3, 30))]
        + [("star", node, 0, 2) for node in (0, 1)],
    )


def test_shortest_routes_minimize_legs_and_miles_independently(spark, join_strategy):
    stops = ["HUB", *(f"S{i}" for i in range(1, 10))]
    rows = legs(*zip(stops, stops[1:]), ("OUT", "HUB"), distance=10) + legs(
        ("HUB", "S9"), distance=500
    )
    rows += legs(("HUB", "ZER"), distance=0) + legs(
        ("HUB", "CAN"), distance=5, cancelled="1"
    )
    expected = [(stop, i, 10 * i) for i, stop in enumerate(stops[:-1])] + [
        ("S9", 1, 90)
    ]
    assert_rows(network.find_shortest_routes(flights(spark, rows), "HUB"), expected)


def test_hub_without_valid_flights_reaches_only_itself(spark):
    flights_df = flights(
        spark,
        legs(
            ("BBB", "CCC"),
            ("AAA", "BBB"),
            (None, "AAA"),
            (None, "BBB"),
            cancelled="True",
        ),
    )
    assert network.find_busiest_airport(flights_df) == "AAA"
    assert_rows(network.find_shortest_routes(flights_df, "AAA"), [("AAA", 0, 0)])


def test_connections_require_min_transfer_time_and_same_flight_date(
    spark, join_strategy
):
    def to_timestamp(minutes):
        return datetime(2019, 1, 1, 20) + timedelta(minutes=minutes)

    timetable = [
        ("HUB", "AAA", 0, 60, 1),
        ("HUB", "BBB", 0, 400, 1),
        ("AAA", "BBB", 105, 200, 1),
        ("AAA", "TIG", 104, 150, 1),
        ("BBB", "CCC", 245, 300, 1),
        ("BBB", "HUB", 245, 300, 1),
        ("CCC", "NXT", 400, 500, 2),
    ]
    rows = [
        {
            "origin": origin,
            "dest": dest,
            "sched_dep": to_timestamp(dep),
            "sched_arr": to_timestamp(arr),
            "flightdate": jan(day),
        }
        for origin, dest, dep, arr, day in timetable
    ]
    expected = [
        (jan(1), "AAA", to_timestamp(60)),
        (jan(1), "BBB", to_timestamp(200)),
        (jan(1), "CCC", to_timestamp(300)),
    ]
    assert_rows(network.find_earliest_arrivals(flights(spark, rows), "HUB"), expected)


def test_each_iteration_scans_only_unconverged_dates(spark, monkeypatch):
    def make_leg(day, origin, dest, hour):
        times = {
            "sched_dep": datetime(2019, 1, day, hour),
            "sched_arr": datetime(2019, 1, day, hour + 1),
        }
        return {"flightdate": jan(day), "origin": origin, "dest": dest, **times}

    def relax_spy(edges_df, *args):
        scanned_dates.append({row.date for row in edges_df.collect()})
        assert re.search(r"PushedFilters: .*\(date,", get_physical_plan(edges_df))
        return original_relax(edges_df, *args)

    original_relax, scanned_dates = graph._relax, []
    monkeypatch.setattr(graph, "_relax", relax_spy)
    flights_df = flights(
        spark,
        [
            make_leg(1, "HUB", "A", 6),
            make_leg(2, "HUB", "A", 6),
            make_leg(2, "A", "B", 9),
            make_leg(3, "A", "B", 6),
        ],
    )
    assert network.find_earliest_arrivals(flights_df, "HUB").count() == 3
    assert scanned_dates == [{jan(1), jan(2)}, {jan(1), jan(2)}, {jan(2)}]
