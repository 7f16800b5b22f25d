"""End-to-end CLI tests, from argument parsing to output files."""

import json
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from airstats import cli
from airstats.catalog import QUERIES
from airstats.sources.snapshot import table_path
from airstats.warehouse.targets import open_warehouse
from tests.support import (
    FLIGHT_HEADER,
    STATS_HEADER,
    assert_rows,
    flight_rows,
    jan,
    read_data_file_lines,
    make_warehouse_row,
    make_staged_row,
    write_files,
    write_snapshot,
)

FLIGHTS = [
    FLIGHT_HEADER,
    "2019-01-01,AAA,False,False,0.0",
    "2019-01-01,LONG,False,False,0.0",
]
STATS = [
    STATS_HEADER,
    "AAA,2019-01-01,2,0,0,0,0.0,0.0,0.0",
    "LONG,2019-01-01,2,0,0,0,0.0,0.0,0.0",
]


@pytest.fixture
def airstats(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory with flight files under ``in``."""
    write_files(tmp_path / "in", {"a.csv": FLIGHTS, "b.csv": FLIGHTS})
    write_snapshot(
        tmp_path,
        flights=flight_rows([{"flight_number": 1}, {"flight_number": 1}]),
        staged_stats=[make_staged_row(1, "BBB", jan(1))],
    )

    def run_command(command):
        argv = [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
        return cli.run(spark, cli.build_parser().parse_args(argv))

    return run_command


def test_transform_then_load_into_database(spark, airstats, tmp_path, database):
    assert (
        airstats(
            "transform --files ~/in/a.csv ~/in/b.csv --output ~/stats --single-file"
        )
        == 0
    )
    assert read_data_file_lines(tmp_path / "stats") == [STATS]

    (tmp_path / "options.json").write_text(json.dumps(database))
    command = "load --input ~/stats --rejects ~/rejects --format jdbc --target loaded --options-file ~/options.json"
    assert [
        airstats(f"{command} --option numPartitions=2 --mode error") for _ in range(2)
    ] == [0, 1]
    assert_rows(
        open_warehouse(spark, "loaded", "jdbc", options=database).read(),
        [make_warehouse_row("AAA", jan(1), 2)],
    )


def test_deduplicate_upsert_and_export_after_repeated_batches(airstats, tmp_path):
    target_args = "--target ~/warehouse --divide-by month"
    for command in (
        "batch --input ~/in --work ~/first --restartable",
        "batch --input ~/in --work ~/second",
        "deduplicate",
        f"merge --strategy upsert --input {table_path('~', 'staged_stats')} --rejects ~/rejects",
        "export --output ~/export",
    ):
        assert airstats(f"{command} {target_args}") == 0
    rows = [
        "AAA,2019-01-01,2,0,0,0,0.00,0.00,0.00",
        "BBB,2019-01-01,1,0,0,0,0.00,0.00,0.00",
    ]
    assert read_data_file_lines(tmp_path / "export") == [[STATS_HEADER, *rows]]


def test_options_file_is_read_from_hadoop_filesystem_without_logging_secrets(
    spark, airstats, tmp_path, database, log
):
    # The password is a dummy value.
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.secrets.link./vault", tmp_path.as_uri()
    )
    options = json.dumps({**database, "password": "open sesame", "numPartitions": 2})
    write_files(tmp_path, {"whole.json": [options], "cut.json": [options[:-1]]})
    command = "clean --input ~/in --work ~/work --format jdbc --target cleaned --options-file viewfs://secrets/vault"
    assert [airstats(f"{command}/{name}.json") for name in ("cut", "whole")] == [1, 0]
    assert_rows(
        open_warehouse(spark, "cleaned", "jdbc", options=database).read(),
        [make_warehouse_row("AAA", jan(1), 2)],
    )
    assert "sesame" not in log.text


def test_publish_adds_one_file_to_existing_directory(airstats, tmp_path):
    assert airstats("publish --input ~/flights.parquet --output ~/in") == 0
    assert read_data_file_lines(tmp_path / "in") == [FLIGHTS, STATS[:2], FLIGHTS]


def test_check_writes_redeliveries_and_quarantined_lines(spark, airstats, tmp_path):
    assert airstats("check --input ~/in --output ~/found") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/found/redeliveries"), [("b.csv", "a.csv", 2)]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/found/lines/verdict=quarantined")
    assert_rows(
        quarantined_df.drop("line_text"),
        [(name, 3, "long_airport") for name in ("a.csv", "b.csv")],
    )


def test_score_uses_previously_trained_model(spark, airstats, tmp_path, log):
    assert (
        airstats("train departure-delay --input ~/flights.parquet --model ~/model") == 0
    )
    assert (
        airstats(
            "score departure-delay --input ~/flights.parquet --model ~/model --output ~/scored"
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/scored")
        .filter("delay_probability < 0.5")
        .count()
        == 2
    )
    assert "labelled=2" in log.text


@pytest.mark.parametrize(
    ("line", "result", "rows"),
    [
        ("refresh --input ~/flights.parquet", "", 1),
        ("correct --input ~/flights.parquet", "state=current", 1),
        ("archive --input ~/flights.parquet", "month=2019-01-01", 2),
        ("stream files-to-stats --input ~/in", "stats", 2),
        ("ingest --input ~/in", "", 4),
        ("query flight_flags --snapshot ~", "", 2),
    ],
)
def test_commands_write_plain_parquet_tables(
    spark, airstats, tmp_path, line, result, rows
):
    assert airstats(f"{line} --output ~/output") == 0
    assert spark.read.parquet(f"{tmp_path}/output/{result}").count() == rows


@pytest.mark.parametrize(
    "line",
    [
        "export --target ~/absent --output ~/export",
        "archive --input ~/flights.parquet --output ~",
        "clean --input ~ --work ~/in/work --target ~/in/warehouse",
        "ingest --input ~ --output ~/in/table",
    ],
)
def test_failure_is_logged_and_returns_exit_code_one(airstats, log, line):
    assert airstats(line) == 1
    assert log.messages[-1] == f"{line.split()[0]} failed"


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__[:16]}" in help_text
        for name, query in QUERIES.items()
    )


def test_process_exits_with_code_one_when_input_is_missing(tmp_path, monkeypatch):
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    path_args = ["--input", f"{tmp_path}/absent", "--output", f"{tmp_path}/out"]
    command = [sys.executable, "-m", "airstats", "transform", *path_args]
    result = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1 and "transform failed" in result.stderr
