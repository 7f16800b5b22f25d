"""Tests for raw flight file cleaning, ingestion and batch control totals. The invalid lines are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airstats.operators.daily_stats import compute_daily_stats
from airstats.plans import batch, cleaning, ingest
from airstats.sources.line_tables import read_line_table
from airstats.warehouse.rules import compute_control_totals
from tests.support import (
    assert_rows,
    flights,
    jan,
    make_warehouse_row,
    table,
    write_files,
)

HEADER = "FlightDate,Origin,Airline,FlightNumber,DepDel15"
DELIVERY = {
    "a.csv": [
        HEADER,
        "2019-01-01, aaa ,Air,1,0",
        "2019-01-01,AAA,Air,1,1",
        "",
        HEADER,
        "2019-01-01,ÅAA,Air,1,0",
    ],
    "Z.csv": [
        HEADER,
        "2019-01-01,AAA,Air,1,0",
        "2019-01-01,AAA,Air,01,0",
        *["2019-01-01,AAA,,1,0"] * 2,
    ],
    "unread.txt": [HEADER, "2019-01-01,BBB,Air,1,0"],
}


def test_cleaning_keeps_last_duplicate_and_quarantines_rejected_lines(
    spark, tmp_path, new_target, join_strategy
):
    target = new_target()
    work_dir = f"{tmp_path}/work"
    target.write(
        table(spark, "warehouse_stats", [make_warehouse_row("OLD", jan(1))]), "error"
    )
    lines_df = read_line_table(
        spark, write_files(tmp_path / "in", DELIVERY), everything=False
    )
    assert cleaning.clean_and_publish(
        lines_df, work_dir, target
    ) == cleaning.CleaningReport(8, 4, 4)
    assert_rows(target.read(), [("AAA", jan(1), 4, 1, 0, 0, Decimal(25), 0, 0)])
    expected_valid = [("a.csv", 3), ("Z.csv", 3), ("Z.csv", 4), ("Z.csv", 5)]
    assert_rows(
        spark.read.parquet(f"{work_dir}/flights").select("file_path", "line_no"),
        expected_valid,
    )
    reasons = [("Z.csv", 2, "superseded"), ("a.csv", 2, "superseded")]
    reasons += [("a.csv", 5, "bad_date"), ("a.csv", 6, "bad_airport")]
    expected_rejected = [
        (name, line_no, DELIVERY[name][line_no - 1], reason)
        for name, line_no, reason in reasons
    ]
    assert_rows(spark.read.parquet(f"{work_dir}/set_aside"), expected_rejected)


def test_cleaning_fails_reconciliation_when_target_is_missing_flights(
    spark, tmp_path, new_target, monkeypatch
):
    target = new_target()
    lines_df = read_line_table(
        spark, write_files(tmp_path / "in", DELIVERY), everything=False
    )
    monkeypatch.setattr(target, "write", lambda df, mode: None)
    with pytest.raises(RuntimeError, match="does not account"):
        cleaning.clean_and_publish(lines_df, f"{tmp_path}/work", target)


def test_ingest_infers_narrowest_column_type_across_all_files(
    spark, tmp_path, join_strategy
):
    header = "Int,Big,Real,Flag,Day,a.`b c,,INT"
    files = {
        "a.csv": [
            header,
            "2147483647,2147483648,1,TRUE,2020-02-29,1,x,x,extra",
            header,
            '-1,"1",1.00,false,,1.0',
        ],
        "_b.csv": ["real,A.`B C,Unused", "-0e0, 1", "0", str(2**63)],
    }
    output_dir = write_files(tmp_path / "out", {"earlier.txt": ["old"]})
    ingested_df = ingest.ingest_files(
        spark, write_files(tmp_path / "in", files), output_dir
    )
    assert_rows(
        ingest.describe_columns(ingested_df),
        [
            ("int", "int", 6, 4, 2),
            ("big", "bigint", 6, 4, 2),
            ("real", "double", 6, 1, 3),
            ("flag", "boolean", 6, 4, 2),
            ("day", "date", 6, 5, 1),
            ("a.`b c", "string", 6, 2, 4),
            ("unused", "string", 6, 6, 0),
        ],
    )


def test_control_totals_match_batch_output(spark, tmp_path, new_target):
    codes = ["AAA", "AAA", " ", "", "", "", None, "LONG"]
    flights_df = flights(spark, [{"origin": code} for code in codes])
    target = new_target()
    job = batch.RestartableBatch(lambda: flights_df, f"{tmp_path}/work", target)
    job.run()
    rejected_df = spark.read.parquet(job.rejects).select("reason", "total_flights")
    actual_df = (
        target.read().select(F.lit("loaded"), F.sum("total_flights")).union(rejected_df)
    )
    expected = [
        ("loaded", 3),
        ("empty_airport", 3),
        ("null_airport", 1),
        ("long_airport", 1),
    ]
    assert_rows(actual_df, expected)
    assert_rows(
        compute_control_totals(compute_daily_stats(flights_df)).select(
            "fate", "total_flights"
        ),
        expected,
    )
