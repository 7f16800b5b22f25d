"""Tests for table maintenance: incremental stats refresh, correction upserts, archiving and quarantine."""

from datetime import date, datetime

import pytest

from airstats.operators.daily_stats import compute_daily_stats
from airstats.plans import archive
from airstats.plans.corrections import CurrentFlights
from airstats.plans.refresh import IncrementalStatsTable
from airstats.quality.flight_files import quarantine_lines
from airstats.schemas import FLIGHT_SCHEMA
from tests.support import (
    FLIGHT_HEADER,
    Stop,
    assert_rows,
    list_data_files,
    inject_task_failure,
    flight_rows,
    flights,
    jan,
    make_line_rows,
    get_physical_plan,
    stop,
    table,
)

FEBRUARY = date(2019, 2, 1)


def march(day):
    return datetime(2019, 3, day)


def test_refresh_processes_each_new_file_once_regardless_of_reported_at(
    spark, tmp_path, monkeypatch
):
    initial_rows = [
        {"reported_at": march(2)},
        {"origin": "BBB"},
        {"flightdate": FEBRUARY},
    ]
    late_rows = [
        {"reported_at": march(2), "depdel15": 1.0},
        {"reported_at": march(1), "flightdate": None, "origin": None},
    ]
    input_dir = f"{tmp_path}/records"
    stats = IncrementalStatsTable(spark, f"{tmp_path}/stats")
    flights(spark, initial_rows).write.parquet(input_dir)
    assert stats.refresh(input_dir) == 3
    february_files = list_data_files(f"{tmp_path}/stats/month={FEBRUARY}")

    flights(spark, late_rows).write.mode("append").parquet(input_dir)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(stats.table, "replace", stop)
        stats.refresh(input_dir)
    assert [stats.refresh(input_dir), stats.refresh(input_dir), stats.refreshes()] == [
        2,
        0,
        2,
    ]
    assert february_files and february_files == list_data_files(
        f"{tmp_path}/stats/month={FEBRUARY}"
    )
    assert_rows(
        stats.read().drop("added_flights"),
        compute_daily_stats(flights(spark, initial_rows + late_rows)).collect(),
    )
    assert_rows(
        stats.read().filter("added_flights = 1").select("airport", "date"),
        [("AAA", jan(1)), (None, None)],
    )


def test_corrections_merge_is_idempotent_and_order_independent(
    spark, tmp_path, join_strategy
):
    versions = [
        {"flight_number": 1, "reported_at": march(day), "remark": f"of day {day}"}
        for day in (3, 1, 3, 2)
    ]
    null_key_rows = [
        {"flight_number": None},
        {"flight_number": None},
        {"flightdate": None},
    ]
    rows = flight_rows(versions + null_key_rows + [{"flightdate": FEBRUARY}])
    current_flights = CurrentFlights(spark, f"{tmp_path}/flights", FLIGHT_SCHEMA)
    for batch in (rows[3:] + rows[:1], rows[:4] * 2, rows):
        current_flights.merge(table(spark, "flights", batch))
    assert_rows(
        current_flights.read().select(
            "record_id", "remark", "versions", "first_reported_at"
        ),
        [(3, "of day 3", 4, march(1))]
        + [(record_id, None, 1, datetime(2019, 1, 2)) for record_id in range(5, 9)],
    )


def test_archive_is_typed_partitioned_by_month_and_overwritten_only_on_success(
    spark, tmp_path
):
    archive.write_archive(
        flights(spark, [{"flightdate": date(2018, 5, 5)}, {}]), f"{tmp_path}/archive"
    )
    rows = [
        {"cancelled": " Yes", "remark": "😀é"},
        {"flightdate": FEBRUARY, "diverted": None},
        {"flightdate": None},
    ]
    archive_table = archive.write_archive(flights(spark, rows), f"{tmp_path}/archive")
    with pytest.raises(Exception, match="the executor is gone"):
        archive.write_archive(
            inject_task_failure(flights(spark, [{}])), f"{tmp_path}/archive"
        )
    assert_rows(
        archive.manifest(archive_table),
        [(jan(1), 1, 1, 0, 2), (FEBRUARY, 1, 0, 0, 0), (None, 1, 0, 0, 0)],
    )

    february_df = archive_table.read_partitions([FEBRUARY])
    assert february_df.columns == FLIGHT_SCHEMA.names
    assert_rows(
        february_df.select("record_id", "cancelled", "diverted"), [(2, False, False)]
    )
    assert "PartitionFilters" in get_physical_plan(february_df)


def test_each_checked_line_is_either_valid_or_quarantined(
    spark, tmp_path, join_strategy
):
    # The invalid lines are synthetic test data.
    valid_line = "2019-01-01,AAA,maybe,0,"
    invalid_line = "2019-01-01,AAAA,0,0,0"
    files = {
        "a.csv": [FLIGHT_HEADER, valid_line, invalid_line, " ", invalid_line],
        "unread.txt": [FLIGHT_HEADER, invalid_line],
    }
    result = quarantine_lines(
        table(spark, "flight_file_lines", make_line_rows(files)), f"{tmp_path}/lines"
    )
    assert_rows(result.good, [("a.csv", 2, valid_line)])
    assert_rows(
        result.bad,
        [("a.csv", line_no, "long_airport", invalid_line) for line_no in (3, 5)],
    )
