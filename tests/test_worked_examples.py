"""Boundary-case tests for queries, using small synthetic inputs and hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from airstats.catalog import QUERIES
from tests.support import (
    FLIGHT_HEADER,
    assert_rows,
    flight_rows,
    jan,
    make_line_rows,
    make_warehouse_row,
    make_staged_row,
    write_snapshot,
)

LATE = {"depdel15": 1.0}
CANCELLED = {"cancelled": "True"}
DIVERTED = {"diverted": "1.00"}
ONE_ON_TIME_FLIGHT_STATS = (1, 0, 0, 0, 0.0, 0.0, 0.0)
EXAMPLES = {}


def example(make):
    """Register a test case factory. It must be named after its query and return (input tables, expected rows)."""
    EXAMPLES[make.__name__] = make
    return make


def records(*rows):
    return {"flights": flight_rows(rows)}


def make_daily_flights(origin, day, *overrides):
    """Build one flight from ``origin`` per dict of field overrides, where ``day`` 1 is 2019-01-01."""
    return [
        {"origin": origin, "flightdate": jan(1) + timedelta(days=day - 1), **fields}
        for fields in overrides
    ]


def at(minutes=0, micros=0):
    return datetime(2019, 1, 31, 23) + timedelta(minutes=minutes, microseconds=micros)


@example
def run_counts():
    rows = flight_rows(
        [
            {},
            {"origin": "aaa"},
            {"origin": None},
            {"origin": None},
            {"flightdate": None},
        ]
    )
    return {
        "flights": rows + rows[:1],
        "staged_stats": [make_staged_row(1, "AAA", jan(1))] * 2,
    }, [(6, 4, 2, 0)]


@example
def recent_airport_days():
    codes = [None, "Z", "a"]
    rows = [
        {"flightdate": None},
        *(
            {"origin": code, "flightdate": jan(day)}
            for day in range(1, 9)
            for code in codes
        ),
    ]
    return records(*rows), [
        (n + 1, codes[n % 3], jan(8 - n // 3), *ONE_ON_TIME_FLIGHT_STATS)
        for n in range(20)
    ]


@example
def oldest_airport_days():
    oldest = [make_warehouse_row("Z", jan(1), n) for n in (None, -1, 2, 2)] + [
        make_warehouse_row("a", jan(day)) for day in range(1, 7)
    ]
    return {"warehouse_stats": [make_warehouse_row("A", jan(7)), *oldest[::-1]]}, [
        (n + 1, *row) for n, row in enumerate(oldest)
    ]


@example
def batch_control_totals():
    tables = records(
        {}, LATE, {"origin": ""}, {"origin": "LONG", "flightdate": None, **CANCELLED}
    )
    return tables, [
        (jan(1), "loaded", 1, 2, 1, 0, 0),
        (jan(1), "empty_airport", 1, 1, 0, 0, 0),
        (None, "null_date,long_airport", 1, 1, 0, 1, 0),
    ]


@example
def stats_rule_violations():
    def make_row(run_id, **overrides):
        return {"run_id": run_id, "airport": "😀é ", "date": jan(1), **overrides}

    valid_rows = [
        make_row(1),
        make_row(1, total_flights=2**31 - 1, total_delays=-(2**31)),
        make_row(1, delay_percentage=999.994),
    ]
    invalid_rows = [
        *[make_row(2, airport=None, date=None)] * 2,
        make_row(2, airport="AAA ", total_diversions=2**31),
        *(
            make_row(2, diversion_percentage=value)
            for value in (999.995, -1000.0, float("nan"))
        ),
    ]
    return {"staged_stats": valid_rows + invalid_rows}, [
        (1, 3, 0, 0, 0, 0, 0, 0),
        (2, 6, 2, 2, 1, 1, 3, 6),
    ]


@example
def duplicate_keys():
    rows = [
        make_warehouse_row("AAA", jan(day), n)
        for day, n in [(1, None), (1, None), (2, 1), (2, 1), (2, None), (3, 1)]
    ]
    return {"warehouse_stats": [*rows, make_warehouse_row("aaa", jan(3))]}, [
        ("AAA", jan(1), 2, 1),
        ("AAA", jan(2), 3, 2),
    ]


@example
def stats_consistency_audit():
    def make_row(day, counts, percentages):
        return (
            "AAA",
            jan(day),
            *counts,
            *(value and Decimal(value) for value in percentages),
        )

    # One flight out of 800 is 0.125%, so 0.12 and 0.13 are both off by exactly the tolerance.
    boundary_row = make_row(1, (800, 1, 1, 1), ("0.12", "0.13", "0.14"))
    invalid_row = make_row(2, (2, 3, -1, 2), ("150", "0", None))
    return {"warehouse_stats": [boundary_row, boundary_row, invalid_row]}, [
        ("AAA", jan(1), "diversion", "wrong_percentage", 2),
        ("AAA", jan(2), "delay", "impossible", 1),
        ("AAA", jan(2), "cancellation", "impossible", 1),
        ("AAA", jan(2), "diversion", "missing", 1),
    ]


@example
def missing_airport_days():
    rows = [make_warehouse_row("AAA", jan(day)) for day in (1, 2, 2, 4, 8)] + [
        make_warehouse_row("aaa", jan(3))
    ]
    return {"warehouse_stats": rows}, [
        ("AAA", jan(3), jan(3), 1),
        ("AAA", jan(5), jan(7), 3),
    ]


@example
def staged_vs_warehouse_diff():
    staged = [
        (1, "EQ", 9),
        (2, "EQ", None),
        (1, "DIF", 5),
        (1, "TOO LONG", 2**40),
        (1, None, 1),
    ]
    loaded = [("EQ", None), ("EQ", None), ("DIF", 5), ("DIF", 4), ("eq", 1)]
    tables = {
        "staged_stats": [
            make_staged_row(run_id, airport, jan(1), n) for run_id, airport, n in staged
        ],
        "warehouse_stats": [
            make_warehouse_row(airport, jan(1), n) for airport, n in loaded
        ],
    }
    return tables, [
        ("EQ", jan(1), "equal", None, None, 2),
        ("DIF", jan(1), "different", 5, 5, 2),
        ("TOO LONG", jan(1), "only_staged", 2**40, None, 0),
        ("eq", jan(1), "only_warehouse", None, 1, 1),
    ]


@example
def flight_file_header_audit():
    invalid_header = 'Origin," Diverted","a,b"'
    files = {
        "a.csv": [FLIGHT_HEADER, "x", " ", "x"],
        "b.csv": [invalid_header],
        "c.CSV": [invalid_header],
        "d/.csv": [FLIGHT_HEADER.upper()],
    }
    missing_columns = "FlightDate,Cancelled,Diverted,DepDel15"
    return {"flight_file_lines": [*make_line_rows(files), ("headless.csv", 2, "x")]}, [
        ("a.csv", True, 2, 5, "", True),
        ("b.csv", True, 0, 3, missing_columns, False),
        ("c.CSV", False, 0, 3, missing_columns, False),
        ("d/.csv", False, 0, 5, "", True),
        ("headless.csv", True, 1, 0, FLIGHT_HEADER, False),
    ]


@example
def infer_flight_file_types():
    files = {
        "a.csv": ["N,Flag,Day,X", "-1,TRUE,2020-02-29,1e3", '"+2",false'],
        "b.csv": ["n,flag,day", "1.5,,2019-02-29"],
    }
    return {"flight_file_lines": make_line_rows(files)}, [
        ("a.csv", 1, "N", 2, "integer", True),
        ("a.csv", 2, "Flag", 2, "boolean", False),
        ("a.csv", 3, "Day", 1, "date", True),
        ("a.csv", 4, "X", 1, "string", False),
        ("b.csv", 1, "n", 1, "double", True),
        ("b.csv", 2, "flag", 0, "empty", False),
        ("b.csv", 3, "day", 1, "string", True),
    ]


@example
def flights_column_profile():
    rows = flight_rows({"origin": origin} for origin in ("é", "é", "", None))
    constant_columns = (
        "flightdate",
        "airline",
        "dest",
        "cancelled",
        "diverted",
        "depdel15",
        "reported_at",
    )
    null_columns = (
        "tail_number",
        "sched_dep",
        "sched_arr",
        "distance",
        "dep_delay",
        "arr_delay",
        "remark",
    )
    return {"flights": rows + rows[:1]}, [
        *((name, 5, 0, 4, 2) for name in ("record_id", "flight_number")),
        ("origin", 5, 1, 3, 2),
        *((name, 5, 0, 1, 5) for name in constant_columns),
        *((name, 5, 5, 0, 0) for name in null_columns),
    ]


@example
def flight_record_contradictions():
    consistent = [
        {**LATE, "dep_delay": 15},
        {"dep_delay": 14},
        {"cancelled": " No ", "diverted": None},
        CANCELLED,
    ]
    inconsistent = [{**LATE, "dep_delay": 14}, {"dep_delay": 15, "diverted": "2"}]
    inconsistent += [{"depdel15": -1.0, **CANCELLED, **DIVERTED}]
    rows = flight_rows(
        [
            *consistent,
            *({**row, "airline": None, "arr_delay": 0} for row in inconsistent),
        ]
    )
    return {"flights": rows * 2}, [("Air", 4, 0, 0, 0, 0, 0), (None, 3, 1, 1, 1, 1, 2)]


@example
def reporting_lateness():
    times = [
        datetime(2018, 12, 31, 23, 59),
        datetime(2019, 1, 1),
        datetime(2019, 1, 1, 23, 59),
        datetime(2019, 1, 2),
    ]
    rows = flight_rows(
        [*({"reported_at": time} for time in times), {"flightdate": None}]
    )
    return {"flights": rows + rows[:1]}, [
        ("Air", -1, 1, 0.25),
        ("Air", 0, 2, 0.75),
        ("Air", 1, 1, 1.0),
    ]


@example
def airport_code_variants():
    tables = records(
        *(
            {"origin": code}
            for code in ("AAA", "aaa", "aaa", " AAA", "BBB", "ccc", None)
        )
    )
    return tables, [
        ("AAA", "aaa", 2, 0.5),
        ("AAA", " AAA", 1, 0.25),
        ("CCC", "ccc", 1, 1.0),
    ]


@example
def overcounted_airport_days():
    rows = flight_rows(
        [
            {"flight_number": 7, **LATE},
            {"flight_number": 7, **CANCELLED},
            {},
            {"origin": "BBB"},
        ]
    )
    return {"flights": rows + rows[:1]}, [("AAA", jan(1), 4, 2, 2, 0, 0)]


@example
def airport_period_rollup():
    tables = records(
        *make_daily_flights("A", 31, LATE),
        *make_daily_flights("A", 32, {}, {}),
        *make_daily_flights("B", 366, CANCELLED),
        {"origin": None},
    )
    a_stats = (3, 1, 0, 0, 33.33, 0.0, 0.0)
    b_stats = (1, 0, 1, 0, 0.0, 100.0, 0.0)
    return tables, [
        ("month", "A", 2019, 1, 1, 1, 0, 0, 100.0, 0.0, 0.0),
        ("month", "A", 2019, 2, 2, 0, 0, 0, 0.0, 0.0, 0.0),
        *[("year", "A", 2019, None, *a_stats), ("airport", "A", None, None, *a_stats)],
        *[
            ("month", "B", 2020, 1, *b_stats),
            ("year", "B", 2020, None, *b_stats),
            ("airport", "B", None, None, *b_stats),
        ],
        ("all", None, None, None, 4, 1, 1, 0, 25.0, 25.0, 0.0),
    ]


@example
def network_daily_summary():
    first_day = make_daily_flights("a", 1, CANCELLED) + make_daily_flights(
        "Z", 1, CANCELLED, LATE
    )
    tables = records(*first_day, *make_daily_flights("Z", 2, {}), {"origin": None})
    return tables, [
        (jan(1), 3, 1, 2, 0, 33.33, 66.67, 0.0, 2, 1, "Z"),
        (jan(2), *ONE_ON_TIME_FLIGHT_STATS, 1, 0, None),
    ]


@example
def year_over_year():
    flights_by_day = {
        0: [{}],
        1: [LATE, {}],
        366: [CANCELLED],
        40: [{}],
        731: [LATE],
        732: [{}],
    }
    return records(
        *(
            row
            for day, overrides in flights_by_day.items()
            for row in make_daily_flights("A", day, *overrides)
        )
    ), [
        ("A", 1, 2, 1, 0.5, 0.5, 0.0, 0.0, 1.0),
        ("A", 2, 1, 0, 0.0, 0.0, None, 0.0, None),
        ("A", 12, 0, 1, None, None, 1.0, None, 0.0),
    ]


@example
def rolling_week_rates():
    return records(
        *make_daily_flights("A", 1, LATE),
        *make_daily_flights("A", 7, DIVERTED),
        *make_daily_flights("A", 8, {}),
        *make_daily_flights("A", 15, {}),
    ), [
        ("A", jan(1), 1, 1, 0, 0, 100.0, 0.0, 0.0),
        ("A", jan(7), 2, 1, 0, 1, 50.0, 0.0, 50.0),
        ("A", jan(8), 2, 0, 0, 1, 0.0, 0.0, 50.0),
        ("A", jan(15), *ONE_ON_TIME_FLIGHT_STATS),
    ]


@example
def worst_airports_by_month():
    traffic = {
        "few": (9, 9),
        "top": (10, 6),
        "big": (20, 10),
        **dict.fromkeys("abcdefghZ", (10, 5)),
    }
    rows = (
        row
        for code, (total, delayed) in traffic.items()
        for row in make_daily_flights(
            code, 31, *[LATE] * delayed, *[{}] * (total - delayed)
        )
    )
    ranked = [
        ("top", 10, 6, 0.6),
        ("big", 20, 10, 0.5),
        *((code, 10, 5, 0.5) for code in "Zabcdefg"),
    ]
    return records(*rows), [(jan(1), n + 1, *row) for n, row in enumerate(ranked)]


@example
def disruption_streaks():
    at_threshold = [CANCELLED, {}, {}, {}]
    below_threshold = [{**LATE, **DIVERTED}, {}, {}, {}, {}]
    flights_by_day = {
        30: at_threshold,
        31: [LATE],
        32: [DIVERTED],
        33: below_threshold,
        34: at_threshold,
        35: at_threshold,
        37: at_threshold,
    }
    rows = (
        row
        for day, overrides in flights_by_day.items()
        for row in make_daily_flights("A", day, *overrides)
    )
    return records(*rows), [("A", jan(30), date(2019, 2, 1), 3, 6, 3)]


@example
def cancellation_spikes():
    def make_airport_flights(
        code, baseline_day=1, baseline_flights=20, cancellations=3, flights=19
    ):
        baseline = make_daily_flights(
            code, baseline_day, CANCELLED, *[{}] * (baseline_flights - 1)
        )
        return baseline + make_daily_flights(
            code, 29, *[CANCELLED] * cancellations, *[{}] * (flights - cancellations)
        )

    non_spike_cases = [
        ("thrice", 1, 20, 3, 20),
        ("old base", 0),
        ("small base", 1, 19, 19),
        ("single", 1, 20, 1, 1),
    ]
    return records(
        *make_airport_flights("A"),
        *(row for case in non_spike_cases for row in make_airport_flights(*case)),
    ), [("A", jan(29), 19, 3, 20, 1)]


@example
def delay_by_hour_and_weekday():
    # The Sunday timestamp falls in the DST gap of the session time zone.
    sunday = datetime(2019, 3, 10, 2)
    monday = datetime(2019, 3, 11, 2, 59, 59)
    departures = [
        {"sched_dep": time} for time in (sunday, monday, monday + timedelta(seconds=1))
    ]
    return records({"sched_dep": sunday, **LATE}, *departures, {}), [
        ("AAA", 2, 3, 0.0, *[None] * 5, 0.5),
        ("AAA", 3, 1, 0.0, *[None] * 6),
    ]


@example
def airline_excess_delays():
    null_airline = {"airline": None}
    tables = records(
        *make_daily_flights("A", 1, LATE, null_airline, null_airline, null_airline),
        *make_daily_flights("B", 1, LATE, null_airline),
        *make_daily_flights("A", 366, {}),
    )
    return tables, [
        ("Air", 2019, 2, 2, 0.75, 8 / 3),
        (None, 2019, 4, 0, 1.25, 0.0),
        ("Air", 2020, 1, 0, 0.0, None),
    ]


@example
def route_reliability():
    arrivals = (
        {"dest": dest, "arr_delay": 10 * n}
        for dest, count in (("X", 10), ("Y", 11))
        for n in range(count)
    )
    return records(
        *arrivals, {"origin": "X", "dest": "AAA", **CANCELLED}, {"dest": None}
    ), [
        ("AAA", "X", 10, 0, 0, 0, 0.0, 0.0, 0.0, 40, 80),
        ("AAA", "Y", 11, 0, 0, 0, 0.0, 0.0, 0.0, 50, 90),
        ("X", "AAA", 1, 0, 1, 0, 0.0, 100.0, 0.0, None, None),
    ]


@example
def approx_most_delayed_routes():
    delayed = [
        {"dest": dest, **LATE}
        for dest in ["X"] * 994 + ["Y"] * 4 + ["Z"] * 2 + [None] * 500
    ]
    return records(*delayed, *[{"dest": "Z"}] * 50), [
        ("AAA", "X", 994),
        ("AAA", "Y", 4),
    ]


@example
def linked_airport_correlation():
    daily_delay_flags = {
        "A": "1111100000",
        "B": "1111000001",
        "C": "0000011111",
        "D": "1111111111",
        "E": "111110000",
    }
    rows = [
        {
            "origin": code,
            "dest": "A",
            "flightdate": jan(day + 1),
            "depdel15": float(flag),
        }
        for code, flags in daily_delay_flags.items()
        for day, flag in enumerate(flags)
    ]
    return records(*rows), [
        ("A", "B", 10, 0.6),
        ("A", "C", 10, -1.0),
        ("A", "D", 10, None),
    ]


@example
def aircraft_turnarounds():
    def make_turnaround(
        tail_number, sched_dep, arr_delay, dep_delay, **inbound_overrides
    ):
        inbound = {
            "tail_number": tail_number,
            "sched_dep": at(-60),
            "sched_arr": at(45),
            "arr_delay": arr_delay,
            **inbound_overrides,
        }
        return [
            inbound,
            {
                "tail_number": tail_number,
                "origin": "BBB",
                "sched_dep": sched_dep,
                "dep_delay": dep_delay,
            },
        ]

    included = [
        *make_turnaround("a", at(60), 15, 14),
        *make_turnaround("b", at(75, -1), 20, 15),
        *make_turnaround("c", at(45), 14, 0),
    ]
    excluded = [
        *make_turnaround("d", at(45, -1), 15, 0),
        *make_turnaround("e", at(60), None, 0),
        *make_turnaround("f", at(60), 15, 0, **DIVERTED),
    ]
    corrected = [
        *make_turnaround("g", at(60), 15, 0),
        {"tail_number": "g", "sched_dep": at(60), **CANCELLED},
    ]
    return records(*included, *excluded, *corrected), [
        ("BBB", 15, 2, 2, 1, 3.0),
        ("BBB", 0, 1, 0, 0, None),
    ]


@example
def missed_connections():
    def make_departure(sched_dep, **overrides):
        return {"origin": "BBB", "dest": "CCC", "sched_dep": sched_dep, **overrides}

    arrivals = [{"sched_arr": at(), "arr_delay": 15}, {"sched_arr": at(), **DIVERTED}]
    connecting = [
        make_departure(at(45)),
        make_departure(at(45), dep_delay=-1),
        make_departure(at(180), **CANCELLED),
    ]
    non_connecting = [
        make_departure(at(45, -1)),
        make_departure(at(180, 1)),
        make_departure(at(60), airline="air"),
    ]
    self_connecting = {
        "origin": "X",
        "dest": "X",
        "sched_arr": at(),
        "sched_dep": at(60),
    }
    return {
        "flights": flight_rows(
            [*arrivals, *connecting, *non_connecting, self_connecting]
        )
        * 2
    }, [("BBB", jan(1), 6, 4, 1)]


@example
def stream_corrected_daily_stats():
    versions = [
        {"reported_at": at(2), **CANCELLED},
        {"reported_at": at(2), **LATE},
        {"reported_at": at(), **DIVERTED},
    ]
    rows = flight_rows(
        [
            *({"flight_number": 7, **version} for version in versions),
            *[{"flight_number": None}] * 3,
        ]
    )
    return {"flights": rows * 2}, [("AAA", jan(1), 4, 1, 0, 0, 25.0, 0.0, 0.0)]


def messages(*events):
    """Build two identical messages per (flight_id, event_type, event_time), published in reverse ID order."""
    return {
        "flight_messages": [
            (n, *event, at(-n), None) for n, event in enumerate(events, start=1)
        ]
        * 2
    }


@example
def stream_flight_status():
    tables = messages(
        (1, "arrived", at(1)),
        (1, "Odd", at(1)),
        (1, "old", at()),
        (1, None, at(9)),
        (2, "new", None),
    )
    return tables, [(1, "odd", at(1), 3)]


@example
def stream_departure_landing_match():
    matched_landings = [
        (1, "arrived", at()),
        (1, "DIVERTED", at(720)),
        (1, "arrived", at(2, -1)),
    ]
    unmatched_landings = [
        (2, "arrived", at(720, 1)),
        (2, "arrived", at(0, -1)),
        (3, "arrived", at()),
    ]
    return messages(
        (1, "Departed", at()),
        (2, "departed", at()),
        *matched_landings,
        *unmatched_landings,
    ), [
        (1, 1, 3, "arrived", 0),
        (1, 1, 4, "diverted", 720),
        (1, 1, 5, "arrived", 1),
        (2, 2, None, None, None),
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future per selected example. They run concurrently because small queries leave most cores idle."""

    def run_example(name, snapshot_dir):
        tables, expected = EXAMPLES[name]()
        assert_rows(
            QUERIES[name](spark.newSession(), write_snapshot(snapshot_dir, **tables)),
            expected,
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    outcomes[name].result()
