from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from airstats.operators.daily_stats import compute_daily_stats
from airstats.schemas import FLIGHT_FILE_COLUMNS
from tests.support import flights, jan


def test_denominator_includes_cancelled_flights(spark):
    rows = [
        {"depdel15": 1.0},
        {"depdel15": 1.0, "diverted": "1"},
        {"cancelled": "True", "depdel15": None},
    ]
    assert compute_daily_stats(flights(spark, rows)).collect() == [
        ("AAA", jan(1), 3, 2, 1, 1, 66.67, 33.33, 33.33)
    ]


def test_null_flags_are_treated_as_false(spark):
    rows = [dict.fromkeys(("cancelled", "diverted", "depdel15"))]
    assert compute_daily_stats(flights(spark, rows)).collect() == [
        ("AAA", jan(1), 1, 0, 0, 0, 0.0, 0.0, 0.0)
    ]


def test_sorts_by_date_descending_and_keeps_null_grouping_keys(spark):
    keys = [
        (None, jan(2)),
        (" B", jan(2)),
        ("B", jan(2)),
        ("a", jan(2)),
        ("A", jan(1)),
        (None, None),
        ("A", None),
    ]
    rows = [{"origin": origin, "flightdate": day} for origin, day in reversed(keys)]
    assert [
        row[:2] for row in compute_daily_stats(flights(spark, rows)).collect()
    ] == keys


@pytest.mark.parametrize("column", FLIGHT_FILE_COLUMNS)
def test_missing_column_raises(spark, column):
    with pytest.raises(AnalysisException, match=f"(?i){column}"):
        compute_daily_stats(flights(spark, [{}]).drop(column))


FLIGHTS = st.tuples(
    st.sampled_from([jan(1), jan(2), None]),
    st.sampled_from(["AAA", "aaa", "", None]),
    st.sampled_from([True, False, None]),
    st.sampled_from([1, 0, 2, None]),
    st.sampled_from([1.0, 0.0, -1.0, None]),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(FLIGHTS, max_size=60))
def test_counts_match_python_reference(spark, rows):
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for day, origin, cancelled, diverted, depdel15 in rows:
        for index, increment in enumerate(
            (True, depdel15 == 1, cancelled is True, diverted == 1)
        ):
            expected[origin, day][index] += increment

    schema = "FlightDate date, Origin string, Cancelled boolean, Diverted int, DepDel15 double"
    stats = compute_daily_stats(spark.createDataFrame(rows, schema)).collect()
    assert {row[:2]: list(row[2:6]) for row in stats} == expected
    assert sum(row.total_flights for row in stats) == len(rows)
    assert all(0 <= percentage <= 100 for row in stats for percentage in row[6:])
