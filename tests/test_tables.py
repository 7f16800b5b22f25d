"""Tests for save modes and failure-safe overwrites across all table types."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats import filesystem
from airstats.schemas import WAREHOUSE_SCHEMA
from airstats.sinks.connectors import ConnectorTable
from airstats.sinks.tables import FolderTable
from airstats.warehouse.targets import open_warehouse
from tests.support import (
    Stop,
    assert_rows,
    list_data_files,
    inject_task_failure,
    jan,
    make_warehouse_row,
    get_physical_plan,
    stop,
    table,
)

TABLE_KINDS = ["parquet", "orc", "month", "jdbc", "connector"]
FEBRUARY = date(2019, 2, 1)
OLD = [make_warehouse_row("OLD", jan(1)), make_warehouse_row("OLD", FEBRUARY)]
NEW = [make_warehouse_row("NEW", jan(1)), make_warehouse_row("NEW", jan(1))]


def stats(spark, rows):
    return table(spark, "warehouse_stats", rows)


def populate_table(target, rows):
    target.write(stats(target.spark, rows), "error")
    return target


@pytest.mark.parametrize("kind", TABLE_KINDS)
def test_write_supports_all_save_modes(spark, new_target, kind):
    target = new_target(kind)
    assert (target.exists(), target.count(), target.read().collect()) == (False, 0, [])
    assert target.read().schema == WAREHOUSE_SCHEMA

    target.write(stats(spark, OLD), "ignore")
    with pytest.raises((AnalysisException, FileExistsError)):
        target.write(stats(spark, NEW), "error")
    for mode, expected in (("ignore", OLD), ("append", OLD + NEW), ("overwrite", NEW)):
        target.write(stats(spark, NEW), mode)
        assert_rows(target.read(), expected)
        assert target.count() == len(expected)

    target.write(stats(spark, []), "overwrite")
    assert (target.exists(), target.read().collect()) == (True, [])
    with pytest.raises(ValueError, match="mode"):
        target.write(stats(spark, NEW), "upsert")


@pytest.mark.parametrize("kind", TABLE_KINDS)
def test_replace_accepts_dataframe_derived_from_same_table(new_target, kind):
    target = populate_table(new_target(kind), OLD)
    target.replace(
        target.read().withColumn("total_flights", F.col("total_flights") + 1)
    )
    assert_rows(target.read(), [make_warehouse_row(*row[:2], 2) for row in OLD])


@pytest.mark.parametrize("kind", TABLE_KINDS)
def test_overwrite_preserves_existing_rows_on_task_failure(spark, new_target, kind):
    target = populate_table(new_target(kind), OLD)
    with pytest.raises(Exception, match="the executor is gone"):
        target.write(inject_task_failure(stats(spark, NEW)), "overwrite")
    target.recover()
    assert_rows(target.read(), OLD)


def test_recover_completes_overwrite_interrupted_during_publish(
    spark, new_target, monkeypatch
):
    target = populate_table(new_target("month"), OLD)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(FolderTable, "_write_files", stop)
        target.write(stats(spark, NEW), "overwrite")
    target.recover()
    assert_rows(target.read(), NEW)


def test_merge_rewrites_only_affected_partitions(spark, new_target):
    target = populate_table(
        new_target("month"), OLD + [make_warehouse_row("NUL", None)]
    )
    february_files = list_data_files(f"{target.name}/month={FEBRUARY}")
    target.merge(
        stats(spark, NEW + [make_warehouse_row("NEW", None)]), DataFrame.unionByName
    )
    assert_rows(
        target.read(),
        OLD + NEW + [make_warehouse_row("NUL", None), make_warehouse_row("NEW", None)],
    )
    assert february_files and february_files == list_data_files(
        f"{target.name}/month={FEBRUARY}"
    )
    assert_rows(target.read_partitions([FEBRUARY]), OLD[1:])


@pytest.mark.parametrize("kind", ["parquet", "month"])
def test_merge_interrupted_after_deleting_files_is_applied_exactly_once(
    spark, new_target, monkeypatch, kind
):
    target = populate_table(new_target(kind), OLD[:1])

    def delete_files_and_fail(*_):
        for path in list_data_files(target.name):
            path.unlink()
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(FolderTable, "_write_files", delete_files_and_fail)
        target.merge_once(stats(spark, NEW), DataFrame.unionByName, "first")
    assert target.count() == 0

    for _ in range(2):
        target.merge_once(stats(spark, NEW), DataFrame.unionByName, "first")
        assert_rows(target.read(), OLD[:1] + NEW)
    target.write(stats(spark, OLD), "overwrite")
    target.recover()
    assert_rows(target.read(), OLD)


def test_incomplete_journal_entry_is_not_published(spark, new_target, monkeypatch):
    target = populate_table(new_target(), OLD)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(filesystem, "write_text", stop)
        target.replace(stats(spark, NEW))
    target.recover()
    assert_rows(target.read(), OLD)


def test_folder_table_rejects_mismatched_partitioning(spark, new_target):
    target = populate_table(new_target("month"), OLD)
    for divide_by in (None, "day"):
        mismatched_target = open_warehouse(spark, target.name, divide_by=divide_by)
        with pytest.raises(ValueError, match="divided by month"):
            mismatched_target.write(stats(spark, NEW), "append")
        with pytest.raises(ValueError, match="divided by month"):
            mismatched_target.replace(stats(spark, NEW))
    target.recover()
    assert_rows(target.read(), OLD)


def list_database_tables(spark, database, target):
    names_df = (
        spark.read.format("jdbc")
        .options(**database, dbtable="SYS.SYSTABLES")
        .load()
        .select("tablename")
    )
    return [
        name for (name,) in names_df.collect() if name.lower().startswith(target.name)
    ]


def test_jdbc_append_does_not_duplicate_rows_on_task_retry(
    spark, new_target, database, monkeypatch
):
    target = populate_table(new_target("jdbc"), OLD)
    original_send = ConnectorTable._send
    monkeypatch.setattr(
        ConnectorTable, "_send", lambda *args: [original_send(*args) for _ in range(2)]
    )
    target.write(stats(spark, NEW), "append")
    assert_rows(target.read(), OLD + NEW)
    assert list_database_tables(spark, database, target) == [target.name.upper()]


def test_failed_jdbc_overwrite_rolls_back(spark, new_target, database):
    target = new_target("jdbc")
    target.exists()
    measures_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in WAREHOUSE_SCHEMA[2:]
    )
    target._execute(
        f'CREATE TABLE {target.name} ("DATE" DATE, airport VARCHAR(3) PRIMARY KEY, {measures_ddl})'
    )
    target.write(stats(spark, OLD[:1]), "append")

    with pytest.raises(Py4JJavaError, match="duplicate key"):
        target.write(stats(spark, NEW), "overwrite")
    assert_rows(target.read(), OLD[:1])
    assert list_database_tables(spark, database, target) == [target.name.upper()]


def test_jdbc_read_is_partitioned_and_pushes_down_date_filter(spark, new_target):
    target = populate_table(
        new_target("jdbc"),
        [make_warehouse_row("AAA", jan(day)) for day in range(1, 32)],
    )
    assert target.read().select(F.spark_partition_id()).distinct().count() == 8
    filtered_df = target.read_near(stats(spark, NEW))
    assert "EqualTo(date,2019-01-01)" in get_physical_plan(filtered_df)
    assert_rows(filtered_df, [make_warehouse_row("AAA", jan(1))])


def test_exists_raises_when_database_is_unreachable(spark, database):
    with pytest.raises(Py4JJavaError):
        open_warehouse(
            spark, "stats", "jdbc", options={"url": "jdbc:derby:memory:nowhere"}
        ).exists()


@pytest.mark.parametrize(
    ("table_format", "settings"),
    [
        ("parquet", {"options": {"url": "x"}}),
        ("orc", {"journal": "j"}),
        ("jdbc", {"divide_by": "day"}),
    ],
)
def test_open_warehouse_rejects_settings_unsupported_by_format(
    spark, table_format, settings
):
    with pytest.raises(ValueError):
        open_warehouse(spark, "stats", table_format, **settings)
