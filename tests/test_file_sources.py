"""Tests for reading flight files, stats files and line tables. All malformed files are synthetic."""

import gzip
import zlib
from pathlib import Path
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from airstats.quality.stats_files import (
    MalformedFilesError,
    read_strictly,
    validate_files,
)
from airstats.session import using_settings
from airstats.sources.flight_files import read_flight_files, read_with_inferred_types
from airstats.sources.line_tables import (
    restore_original_lines,
    read_line_table,
    unpack_lines,
)
from airstats.sources.stats_files import read_stats_files
from tests.support import (
    FLIGHT_HEADER,
    STATS_HEADER,
    assert_rows,
    jan,
    make_line_rows,
    table,
    write_files,
)

ONE_FLIGHT = [FLIGHT_HEADER, "2019-01-01,AAA,0,0,0"]
VALID_STATS_LINE = "AAA,2019-01-01,4,1,0,0,25.0,0.0,0.0"
TINY_SPLITS = {"spark.sql.files.maxPartitionBytes": "512"}


@pytest.fixture(params=["peeked", "scanned"])
def reachable(request, spark, tmp_path):
    """Return a function that keeps a path under ``tmp_path`` local or maps it to a Hadoop-only ViewFS URI."""
    mount_key = f"fs.viewfs.mounttable.{(name := uuid4().hex)}.link./in"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    return lambda path: (
        path
        if request.param == "peeked"
        else path.replace(str(tmp_path), f"viewfs://{name}/in")
    )


@pytest.fixture(params=["real folder", "line table"])
def folder_of(request, spark, tmp_path):
    """Return a function that writes files to a directory, either directly or by unpacking a line table."""
    if request.param == "real folder":
        return lambda files: write_files(tmp_path, files)
    return lambda files: unpack_lines(
        table(spark, "flight_file_lines", make_line_rows(files))
    ).path


def test_reads_first_line_as_header_and_other_non_blank_lines_as_flights(
    spark, folder_of
):
    files = {
        "_b.csv": [FLIGHT_HEADER, "2019-01-02,BBB,1,0,0", "\xa0", FLIGHT_HEADER],
        ".c.csv": ["\ufeffOrigin\r", "CCC\r"],
        "_d=1.csv": ["Origin", "DDD"],
        "blank first.csv": ["", FLIGHT_HEADER, "2019-01-01,AAA,1,1,1"],
        "spaces.csv": [FLIGHT_HEADER, "\xa0", "\u3000 ", "", "\x1a"],
        "wide.csv": [
            FLIGHT_HEADER,
            "2019-01-05,EEE,0,1,1" + ",x" * 21_000,
            '2019-01-06,"F,F",0,0,0' + ',""' * 21_000,
        ],
        "_SUCCESS": ["x", "y"],
        "_old/a.csv": ONE_FLIGHT,
    }
    empty_row = (None, None, False, False, None)
    assert_rows(
        read_flight_files(spark, folder_of(files)).drop("file"),
        [
            (jan(2), "BBB", True, False, 0.0),
            *(
                (None, origin, False, False, None)
                for origin in ("Origin", "CCC", "DDD")
            ),
            *[empty_row] * 3,
            (jan(5), "EEE", False, True, 1.0),
            (jan(6), "F,F", False, False, 0.0),
        ],
    )


def test_skips_first_line_and_blank_lines_of_each_stats_file(spark, folder_of):
    files = {
        "_b.csv": [STATS_HEADER, "BBB"],
        "blank first.csv": ["", "CCC", "\xa0"],
        "sub/.d.txt": ["x", "DDD" + ",1" * 21_000],
        "_sub/deep/e.csv": ["x", "EEE"],
        **dict.fromkeys(
            ["_SUCCESS", "_temporary/0/part-0.csv", ".gone.csv.crc"], ["x", "XXX"]
        ),
    }
    assert_rows(
        read_stats_files(spark, folder_of(files)).select("airport"),
        [(code * 3,) for code in "BCDE"],
    )


def test_reader_and_validator_agree_on_unparseable_values(spark, tmp_path):
    valid_values = {"12": 12.0, "-1.5e1": -15.0, ".5": 0.5, '"7."': 7.0}
    cells = [*valid_values, "12d", "1f", "0x1p3", "NaN", "Inf", "-Infinity", " 1"]
    files = {
        str(n): [STATS_HEADER, f"{n},2019-01-01,1,0,0,0,{cell},,"]
        for n, cell in enumerate(cells)
    }
    input_dir = write_files(tmp_path, files)
    loaded_df = read_stats_files(spark, input_dir).select("airport", "delay_percentage")
    assert_rows(
        loaded_df, [(str(n), valid_values.get(cell)) for n, cell in enumerate(cells)]
    )
    validation_df = validate_files(read_line_table(spark, input_dir)).select(
        "file_path", "accepted"
    )
    assert_rows(
        validation_df, [(str(n), cell in valid_values) for n, cell in enumerate(cells)]
    )


def test_each_file_is_parsed_with_its_own_header(
    spark, tmp_path, reachable, join_strategy
):
    files = {
        "usual.csv": [FLIGHT_HEADER, "2019-01-01,AAA,True,False,"],
        "reordered [1] 100%+.csv": [
            "Remark,DEPDEL15,origin,Diverted,FlightDate",
            '"a, ""b""",1.0,BBB,1,2019-01-02',
        ],
        "name twice.csv": ["Origin,ORIGIN,FlightDate", "CCC,XXX,2019-01-03"],
        "windows.csv": [f"﻿{FLIGHT_HEADER}\r", "2019-01-04,DDD,0.00,0.00,1\r"],
        "padded.csv": [
            FLIGHT_HEADER,
            "",
            " \t",
            "2019-01-05, E ,no,x,late,extra",
            "2019-02-30",
        ],
    }
    assert_rows(
        read_flight_files(
            spark, reachable(write_files(tmp_path / "in put", files))
        ).drop("file"),
        [
            (jan(1), "AAA", True, False, None),
            (jan(2), "BBB", False, True, 1.0),
            (jan(3), "CCC", False, False, None),
            (jan(4), "DDD", False, False, 1.0),
            (jan(5), " E ", False, False, None),
            (None, None, False, False, None),
        ],
    )


def test_header_applies_to_all_splits_of_a_file(
    spark, tmp_path, reachable, join_strategy
):
    files = {
        "long.csv": ["Origin,FlightDate"] + ["BBB,2019-01-02"] * 300,
        "short.csv": ONE_FLIGHT,
    }
    input_dir = reachable(write_files(tmp_path, files))
    with using_settings(spark, TINY_SPLITS):
        counts_df = (
            read_flight_files(spark, input_dir).groupBy("origin", "flightdate").count()
        )
        assert_rows(counts_df, [("AAA", jan(1), 1), ("BBB", jan(2), 300)])


@pytest.mark.parametrize(
    "others", ["file,place_0", "a b,`", "_metadata,x", "x,X", "cell_3,cell_1"]
)
def test_extra_columns_are_ignored_regardless_of_name(spark, tmp_path, others):
    input_dir = write_files(tmp_path, {"a.csv": [f"{others},Origin", "1,2,AAA"]})
    assert_rows(read_flight_files(spark, input_dir).select("origin"), [("AAA",)])


def test_blank_file_produces_no_flights(spark, tmp_path, reachable):
    assert_rows(
        read_flight_files(
            spark, reachable(write_files(tmp_path, {"a.csv": ["", " "]}))
        ),
        [],
    )


def test_reads_only_top_level_files_with_lowercase_csv_extension(spark, tmp_path):
    names = [
        "read.csv",
        "loud.CSV",
        "draft.csv.tmp",
        "note.txt",
        "archive/old.csv",
        "year=2019/a.csv",
        "dir.csv/b.csv",
    ]
    rows = read_flight_files(
        spark, write_files(tmp_path, dict.fromkeys(names, ONE_FLIGHT))
    ).collect()
    assert [row.file.rpartition("/")[2] for row in rows] == ["read.csv"]


def test_reads_explicit_paths_regardless_of_name_or_codec(spark, tmp_path):
    write_files(
        tmp_path,
        {"a/one.txt": ONE_FLIGHT, "_é": ONE_FLIGHT, "unlisted.csv": ONE_FLIGHT},
    )
    (tmp_path / "two.csv.gz").write_bytes(
        gzip.compress(b"Origin,FlightDate\nBBB,2019-01-02\n")
    )
    (tmp_path / "three.csv.deflate").write_bytes(
        zlib.compress(b"x,Origin,FlightDate\n,CCC,2019-01-03\n")
    )
    paths = [
        f"{tmp_path}/{name}"
        for name in ("a/one.txt", "_é", "two.csv.gz", "three.csv.deflate")
    ]
    expected = [("AAA", jan(1)), ("AAA", jan(1)), ("BBB", jan(2)), ("CCC", jan(3))]
    assert_rows(
        read_flight_files(spark, paths).select("origin", "flightdate"), expected
    )


def test_undecodable_file_raises(spark, tmp_path):
    write_files(
        tmp_path, {"plain.csv.deflate": ONE_FLIGHT, "_hidden.csv.gz": ONE_FLIGHT}
    )
    with pytest.raises(Py4JJavaError, match="plain.csv.deflate"):
        read_flight_files(spark, [f"{tmp_path}/plain.csv.deflate"])
    with pytest.raises(ValueError, match="_hidden.csv.gz"):
        read_flight_files(spark, [f"{tmp_path}/_hidden.csv.gz"])


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_flight_files(spark, write_files(tmp_path, {"note.txt": ONE_FLIGHT}))
    with pytest.raises(FileNotFoundError):
        read_flight_files(spark, [])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_flight_files(spark, f"{tmp_path}/absent")


def test_infers_schema_for_files_with_matching_headers(spark, tmp_path):
    files = {
        "a.csv": [FLIGHT_HEADER, "2019-01-01,AAA,True,0,1.0"],
        "b.csv": [FLIGHT_HEADER, "2019-01-02,BBB,False,1,"],
    }
    inferred_df = read_with_inferred_types(spark, write_files(tmp_path, files))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "date",
        "string",
        "boolean",
        "int",
        "double",
    ]
    assert_rows(
        inferred_df, [(jan(1), "AAA", True, 0, 1.0), (jan(2), "BBB", False, 1, None)]
    )


def test_schema_inference_rejects_mismatched_headers(spark, tmp_path):
    files = {"a.csv": ["Origin,Dest", "AAA,BBB"], "b.csv": ["Dest,Origin", "AAA,BBB"]}
    with pytest.raises(Py4JJavaError, match="header"):
        read_with_inferred_types(spark, write_files(tmp_path, files)).collect()


def test_line_numbers_are_consecutive_across_splits(spark, tmp_path, join_strategy):
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(400)],
        "sub folder/a+b%.txt": ["x", "x"],
    }
    files["_long.csv"] = files["long.csv"]
    with using_settings(spark, TINY_SPLITS):
        lines_df = read_line_table(spark, write_files(tmp_path, files))
    # With the settings restored, Spark would split the files differently, as it does when the cluster is resized.
    assert_rows(lines_df, make_line_rows(files))


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_unpack_preserves_file_names_and_lines(spark):
    files = {"_é* [1].csv": ["", "a", "\xa0", ""], "archive/old.CSV": ["b"]}
    with unpack_lines(
        table(spark, "flight_file_lines", make_line_rows(files)[::-1])
    ) as folder:
        assert read_folder_contents(folder) == {
            "_é* [1].csv": "\na\n\xa0\n\n",
            "archive/old.CSV": "b\n",
        }


def test_unpack_splits_long_files_into_chunks_with_header(spark):
    lines = ["Origin,FlightDate", *(f"A{n:02},2019-01-01" for n in range(25))]
    with unpack_lines(
        table(spark, "flight_file_lines", make_line_rows({"_é*.csv": lines})),
        lines_per_piece=10,
    ) as folder:
        assert [
            text.partition("\n")[0] for text in read_folder_contents(folder).values()
        ] == lines[:1] * 3
        assert read_flight_files(spark, folder).count() == 25
        restored = (
            restore_original_lines(read_line_table(spark, folder))
            .orderBy("line_no")
            .collect()
        )
        assert [(row.file_path, row.line_text) for row in restored] == [
            ("_é*.csv", line) for line in lines
        ]


def test_unpack_prevents_path_traversal_and_round_trips(spark):
    paths = [
        "../up.csv",
        "/rooted.csv",
        "a/../../b.csv",
        "a//b.csv",
        "file:/x.csv",
        "",
        "a",
        "a/b..",
        "%%2+.csv",
    ]
    rows = make_line_rows(dict.fromkeys(paths, ONE_FLIGHT))
    with unpack_lines(table(spark, "flight_file_lines", rows)) as folder:
        assert len(read_folder_contents(folder)) == len(paths)
        assert_rows(restore_original_lines(read_line_table(spark, folder)), rows)


def test_py4j_call_count_does_not_scale_with_file_count(spark, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command

    def count_py4j_calls(num_files):
        lines_df = table(
            spark,
            "flight_file_lines",
            make_line_rows({f"{n}.csv": ONE_FLIGHT for n in range(num_files)}),
        )
        calls.clear()
        with unpack_lines(lines_df) as folder:
            read_flight_files(spark, folder)
            assert len(read_folder_contents(folder)) == num_files
        return sum(command.startswith("c") for command in calls)

    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, *a, **kw: calls.append(cmd) or send(cmd, *a, **kw),
    )
    assert 0 < count_py4j_calls(2000) < 1.2 * count_py4j_calls(2)


def test_stats_fields_are_read_by_position_and_invalid_values_become_null(
    spark, tmp_path
):
    lines = [
        "any,header",
        f"{VALID_STATS_LINE},spare",
        'BBB,2019-02-30,4000000000,"1,204",,7,12%',
        "",
    ]
    assert_rows(
        read_stats_files(spark, write_files(tmp_path, {"part.csv": lines})),
        [
            ("AAA", jan(1), 4, 1, 0, 0, 25.0, 0.0, 0.0),
            ("BBB", None, None, None, None, 7, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "lines",
    [
        [STATS_HEADER.replace("airport,date", "date,airport")],
        [STATS_HEADER, f"{VALID_STATS_LINE},spare"],
        [STATS_HEADER, VALID_STATS_LINE.replace(",4,", ",3000000000,")],
        [STATS_HEADER, VALID_STATS_LINE.replace("25.0", "25%")],
    ],
    ids=["swapped columns", "too wide", "overflow", "no number"],
)
def test_strict_read_error_names_malformed_file(spark, tmp_path, lines):
    folder = write_files(
        tmp_path,
        {
            "bad.csv": lines,
            "good.csv": [STATS_HEADER.upper(), VALID_STATS_LINE, ",,,,,,,,"],
        },
    )
    with pytest.raises(MalformedFilesError, match="bad.csv"):
        read_strictly(spark, folder)
    assert read_strictly(spark, f"{folder}/good.csv").count() == 2
