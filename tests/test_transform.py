from pathlib import Path

import pytest

from airstats.plans import transform
from airstats.session import using_settings
from airstats.sinks.csv_files import write_csv_file
from airstats.warehouse import export
from tests.support import (
    FLIGHT_HEADER,
    STATS_HEADER,
    assert_rows,
    list_data_files,
    inject_task_failure,
    flights,
    jan,
    read_data_file_lines,
    make_warehouse_row,
    table,
    write_files,
)

MANY_FILES = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
AIRPORTS = ("", "AAA", "ØZV")
DAYS = (*(str(jan(day)) for day in range(28, 0, -1)), "")
SORTED_LINES = [
    f"{airport},{day},2,1,0,0,50.0,0.0,0.0" for day in DAYS for airport in AIRPORTS
]


@pytest.fixture
def folder(tmp_path):
    def make_csv_lines(delayed):
        return [FLIGHT_HEADER] + [
            f"{day},{airport},0,0,{delayed}"
            for airport in AIRPORTS
            for day in sorted(DAYS)
        ]

    return write_files(
        tmp_path / "in",
        {"delayed.csv": make_csv_lines(1), "punctual.csv": make_csv_lines(0)},
    )


def test_output_is_globally_sorted_with_header_in_each_file(spark, folder, tmp_path):
    with using_settings(spark, MANY_FILES):
        report = transform.transform_files(spark, folder, f"{tmp_path}/out")
    parts = read_data_file_lines(report.path)
    assert len(parts) > 1 and {part[0] for part in parts} == {STATS_HEADER}
    assert [line for part in parts for line in part[1:]] == SORTED_LINES
    assert report == transform.TransformReport(
        2 * len(SORTED_LINES), len(SORTED_LINES), f"{tmp_path}/out"
    )


def test_single_file_is_sorted_and_overwrites_only_its_previous_version(
    spark, folder, tmp_path, log
):
    unrelated_files = {"notes.csv": ["mine"], "sub/report.txt": ["mine"]}
    output_dir = write_files(
        tmp_path / "out", {transform.SINGLE_FILE_NAME: ["old"], **unrelated_files}
    )
    paths_before = sorted(Path(output_dir).rglob("*"))
    with using_settings(spark, MANY_FILES | {"spark.sql.files.maxRecordsPerFile": "5"}):
        report = transform.transform_to_single_file(spark, folder, output_dir)
    assert sorted(Path(output_dir).rglob("*")) == paths_before and paths_before[
        0
    ] == Path(report.path)
    assert read_data_file_lines(output_dir) == [
        [STATS_HEADER, *SORTED_LINES],
        ["mine"],
        ["mine"],
    ]
    assert "found 2 flight files" in log.text and f"{folder}/punctual.csv" in log.text


def test_single_file_overwrite_supports_other_filesystems(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.reports.link./out", tmp_path.as_uri()
    )
    for row_count, output_dir in enumerate(
        ["viewfs://reports/out", "viewfs://reports/out", str(tmp_path)]
    ):
        path = write_csv_file(spark.range(row_count), output_dir, "numbers.csv")
        assert spark.read.text(path).count() == row_count + 1


def test_failed_write_preserves_existing_single_file(spark, tmp_path):
    write_csv_file(spark.range(1), str(tmp_path), "numbers.csv")
    with pytest.raises(Exception, match="the executor is gone"):
        write_csv_file(
            inject_task_failure(spark.range(5)), str(tmp_path), "numbers.csv"
        )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "numbers.csv": "id\n0\n"
    }


def test_logs_five_input_rows_and_twenty_result_rows(spark, folder, tmp_path, log):
    transform.transform_files(spark, folder, f"{tmp_path}/out")
    previews = {
        message.splitlines()[0]: message.splitlines()[2:] for message in log.messages
    }
    assert len(previews["first input rows"]) == 5
    assert len(previews["newest airport-days"]) == 20
    assert previews["newest airport-days"][0].split()[:2] == ["NULL", "2019-01-28"]


@pytest.mark.parametrize("single_file", [False, True])
def test_empty_input_produces_header_only_output(spark, tmp_path, single_file):
    input_dir = write_files(tmp_path / "in", {"empty.csv": [FLIGHT_HEADER]})
    output_dir = write_files(tmp_path / "out", {transform.SINGLE_FILE_NAME: ["old"]})
    report = transform.transform_files(
        spark, input_dir, output_dir, single_file=single_file
    )
    assert (report.flights, report.airport_days, read_data_file_lines(output_dir)) == (
        0,
        0,
        [[STATS_HEADER]],
    )


def test_missing_input_preserves_existing_output(spark, tmp_path):
    output_dir = write_files(tmp_path / "out", {"earlier.csv": ["old"]})
    with pytest.raises(FileNotFoundError):
        transform.transform_to_single_file(
            spark, write_files(tmp_path / "in", {"a.txt": ["x"]}), output_dir
        )
    assert read_data_file_lines(output_dir) == [["old"]]


def test_rejects_output_path_overlapping_input(spark, folder, tmp_path):
    for output_dir in (folder, f"{folder}/", str(tmp_path), f"file://{tmp_path}"):
        with pytest.raises(ValueError, match="destroy"):
            transform.transform_files(spark, folder, output_dir)
    with pytest.raises(ValueError, match="next run"):
        transform.transform_to_single_file(spark, folder, folder)
    assert len(list_data_files(folder)) == 2


def test_airport_codes_round_trip_through_csv(spark, tmp_path):
    codes = [
        None,
        "",
        " ",
        " A ",
        "A,B",
        'A"B',
        '"',
        "A\\",
        "A\nB",
        "A\rB",
        "#",
        "null",
        "😀",
    ]
    report = transform.write_daily_stats(
        flights(spark, [{"origin": code} for code in codes]), f"{tmp_path}/out"
    )
    assert_rows(
        transform.read_output(spark, report.path).select("airport"),
        [(code,) for code in codes],
    )


def test_single_file_quotes_only_fields_with_commas_quotes_or_newlines(spark, tmp_path):
    fields = {
        "": "",
        " A ": " A ",
        "#": "#",
        "A\nB": '"A\nB"',
        'A"B': '"A""B"',
        "A,B": '"A,B"',
        "A\\": "A\\",
    }
    transform.write_daily_stats(
        flights(spark, [{"origin": code} for code in fields]),
        str(tmp_path),
        single_file=True,
    )
    expected_lines = [
        STATS_HEADER,
        *(f"{field},2019-01-01,1,0,0,0,0.0,0.0,0.0" for field in fields.values()),
        "",
    ]
    assert (tmp_path / transform.SINGLE_FILE_NAME).read_text() == "\n".join(
        expected_lines
    )


def test_export_is_globally_sorted_with_sequential_positions(spark, tmp_path):
    rows = [
        make_warehouse_row(airport, jan(day), n)
        for day in range(1, 9)
        for airport in "AB"
        for n in (None, 1, 1, 2)
    ]
    output_dir = write_files(tmp_path, {"earlier.csv": ["old"]})
    with using_settings(spark, MANY_FILES):
        export.export_sorted(table(spark, "warehouse_stats", rows[::-1]), output_dir)
    parts = read_data_file_lines(output_dir)
    assert len(parts) > 1 and {part[0] for part in parts} == {STATS_HEADER}
    assert parts[0][1] == "A,2019-01-01,,0,0,0,0.00,0.00,0.00"
    assert_rows(
        export.read_export(spark, output_dir),
        [(n, *row) for n, row in enumerate(rows, start=1)],
    )
