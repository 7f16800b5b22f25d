"""Tests comparing column expressions with plain Python on edge cases. All values are synthetic."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstats.functions import cells, times
from airstats.functions.flags import flag, is_delayed
from airstats.functions.measures import percentage_columns
from airstats.functions.payloads import parse_json_fields


def evaluate(spark, expression, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [result for (result,) in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("kind", "set_", "cleared", "neither"),
    [
        ("boolean", [True], [False], [None]),
        ("int", [1], [0], [2, -1, None]),
        ("double", [1.0], [0.0, -0.0], [0.5, float("nan"), None]),
        ("decimal(3,2)", [Decimal("1.00")], [Decimal("0.00")], [Decimal("1.01")]),
        (
            "string",
            [
                "True",
                "TRUE",
                " True ",
                "t",
                "Yes",
                "\tY\xa0",
                "1",
                "1.00",
                "+1",
                "01",
                "1e0",
                "10e-1",
            ],
            ["False", "f", "NO", "n", "0", "0.00", " 0", "-0"],
            [None, "", "x", "2", "-1", "1f", "1d", "NaN", "1,0", "１", "true!"],
        ),
    ],
)
def test_flag_parsing_is_consistent_across_data_types(
    spark, kind, set_, cleared, neither
):
    df = spark.createDataFrame(
        [(value,) for value in set_ + cleared + neither], f"value {kind}"
    )
    parsed_flags = [parsed for (parsed,) in df.select(flag(df, "value")).collect()]
    assert parsed_flags == [True] * len(set_) + [False] * len(cleared) + [None] * len(
        neither
    )


@pytest.mark.parametrize(
    ("kind", "delayed", "others"),
    [
        ("double", 1.0, [0.0, 2.0, -1.0, None]),
        ("int", 1, [0, None]),
        ("string", " 1.00", ["0", "late", "yes", None]),
    ],
)
def test_is_delayed_is_true_only_for_numeric_one(spark, kind, delayed, others):
    df = spark.createDataFrame(
        [(value,) for value in (delayed, *others)], f"DepDel15 {kind}"
    )
    assert [value for (value,) in df.select(is_delayed(df)).collect()] == [True] + [
        False
    ] * len(others)


def test_percentages_round_half_up(spark):
    pairs = [
        (count, total)
        for total in (1, 3, 32, 160, 800, 1600)
        for count in range(total + 1)
    ]
    df = spark.createDataFrame(pairs, "total_delays long, total_flights long")
    rounded = [
        value
        for (value,) in df.select(percentage_columns()["delay_percentage"]).collect()
    ]
    two_places = Decimal("0.01")
    assert rounded == [
        float(Decimal(repr(x / n * 100)).quantize(two_places, ROUND_HALF_UP))
        for x, n in pairs
    ]
    assert rounded[pairs.index((1, 800))] == 0.13


def test_to_day_accepts_only_valid_full_iso_dates(spark):
    invalid = [
        "2019-02-29",
        "2019-1-5",
        "2019",
        "0000-01-01",
        " 2019-01-05",
        "2019-01-05\n",
        "2019-01-05T08",
        "",
        None,
    ]
    assert evaluate(spark, cells.to_day, ["2020-02-29", *invalid]) == [
        date(2020, 2, 29)
    ] + [None] * len(invalid)


def test_to_integer_accepts_only_plain_32_bit_integers(spark):
    values = ["+7", "-2147483648", "2147483648", "12.0", "1,204", " 5", ""]
    assert evaluate(spark, cells.to_integer, values) == [7, -(2**31)] + [None] * 5


def test_is_blank_matches_only_empty_or_whitespace_lines(spark):
    assert (
        evaluate(spark, cells.is_blank, ["", " \t", "　\xa0", " ,", '""'])
        == [True] * 3 + [False] * 2
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é😀', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    assert evaluate(spark, cells.split_cells, buffer.getvalue().splitlines()) == rows


def test_split_cells_preserves_very_long_quoted_field(spark):
    assert evaluate(spark, cells.split_cells, ['a,"' + '"",' * 200_000 + '",b']) == [
        ["a", '",' * 200_000, "b"]
    ]


def test_payload_parses_iff_it_is_a_single_json_object(spark):
    valid_json = json.dumps({"Origin": "AAA", "Remark": {"text": '}], "x"'}})
    payloads = [valid_json[:end] for end in range(len(valid_json) + 1)]
    payloads += [
        valid_json + s
        for s in (
            " ",
            "x",
            "}",
            ",",
            valid_json,
            f",{valid_json}",
            "]}",
            ',{"_seal":"1"}]}',
        )
    ]
    payloads += [
        "{}",
        "[]",
        "[{}]",
        "null",
        "7",
        '"{}"',
        "{'Origin': 'AAA'}",
        '{"Origin": "AAA",}',
    ]

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    parseable = evaluate(
        spark,
        lambda payload: parse_json_fields(payload, ["Origin"]).isNotNull(),
        payloads,
    )
    assert parseable == list(map(is_json_object, payloads))


def test_time_arithmetic_ignores_session_time_zone(spark):
    # 02:30 on 8 March 2020 doesn't exist in the test session's time zone (DST gap).
    timestamps = [
        datetime(2020, 3, 8, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 1, 1),
    ]
    epoch_offsets = [timestamp - datetime(1970, 1, 1) for timestamp in timestamps]
    hour = timedelta(hours=1)
    assert evaluate(spark, times.epoch_micros, timestamps, "timestamp_ntz") == list(
        map(times.micros, epoch_offsets)
    )
    buckets = evaluate(
        spark,
        lambda column: times.time_bucket_index(column, hour),
        timestamps,
        "timestamp_ntz",
    )
    assert buckets == [offset // hour for offset in epoch_offsets]


def test_floor_division_is_exact_for_any_long(spark):
    numbers = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert evaluate(
        spark, lambda number: times.floor_divide(number, 7), numbers, "long"
    ) == [n // 7 for n in numbers]
