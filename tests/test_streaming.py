"""Every streaming job must match its reference SQL despite out-of-order edge-case input and a mid-run crash."""

import json
import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from airstats.session import using_settings
from airstats.sinks import batch_log
from airstats.sinks.tables import FolderTable, by_id_range
from airstats.sources.line_tables import unpack_lines
from airstats.sources.snapshot import read_table, table_path
from airstats.streaming import disruptions, feed, live_stats, sql, stats
from airstats.streaming.replay import DEFAULT_REPLAY_BATCHES, replay_rows
from tests.support import (
    FLIGHT_HEADER,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    flight_rows,
    jan,
    make_warehouse_row,
    collect_sorted_rows,
    make_staged_row,
    stop,
    table,
    write_files,
)

JOBS = {
    stats.CorrectedDailyStats: ("flights", sql.STREAM_CORRECTED_DAILY_STATS_SQL),
    stats.StatsToWarehouse: ("staged_stats", sql.STREAM_STATS_TO_WAREHOUSE_SQL),
    live_stats.FeedToWarehouse: ("flight_messages", sql.STREAM_FEED_TO_WAREHOUSE_SQL),
    feed.MessageIngest: ("flight_messages", sql.STREAM_MESSAGE_INGEST_SQL),
    feed.FlightStatus: ("flight_messages", sql.STREAM_FLIGHT_STATUS_SQL),
    feed.DepartureLandingMatch: (
        "flight_messages",
        sql.STREAM_DEPARTURE_LANDING_MATCH_SQL,
    ),
    disruptions.DelayAlerts: ("flights", sql.STREAM_DELAY_ALERTS_SQL),
    disruptions.CancellationWaves: ("flights", sql.STREAM_CANCELLATION_WAVES_SQL),
}


@pytest.fixture(autouse=True)
def early_compaction(spark, monkeypatch):
    """Lower the log compaction threshold so a few batches trigger it, and use fewer shuffle partitions."""
    monkeypatch.setattr(batch_log, "MAX_WRITES", 2)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def killed_and_resumed(spark, tmp_path, monkeypatch):
    """Return a runner that crashes a job after its second batch's first write, then resumes it in a new instance."""

    def run(job_type, input_dir, files_per_batch):
        job = job_type(spark, f"{tmp_path}/output")
        original_write_files = FolderTable._write_files
        original_apply = job.apply

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):

            def apply_with_crash(batch_df, batch_id):
                if batch_id == 1:
                    patch.setattr(
                        FolderTable,
                        "_write_files",
                        lambda *args: stop(original_write_files(*args)),
                    )
                original_apply(batch_df, batch_id)

            patch.setattr(job, "apply", apply_with_crash)
            job.catch_up(job.watch(input_dir, files_per_batch))

        resumed_job = job_type(spark, job.output)
        resumed_job.catch_up(resumed_job.watch(input_dir, files_per_batch))
        return resumed_job.read()

    return run


@pytest.mark.parametrize("job_type", JOBS)
def test_job_recovers_from_crash_without_data_loss_or_duplicates(
    killed_and_resumed, awkward_snapshot, tmp_path, job_type
):
    table_name, reference_sql = JOBS[job_type]
    rows = pq.read_table(table_path(awkward_snapshot, table_name))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for part in range(3):
        pq.write_table(rows[part::3], input_dir / f"{part}.parquet")
    assert_matches_sql(
        killed_and_resumed(job_type, str(input_dir), 1), reference_sql, awkward_snapshot
    )


def test_file_stream_processes_each_file_exactly_once_after_crash(
    spark, killed_and_resumed, awkward_snapshot
):
    with unpack_lines(
        read_table(spark, awkward_snapshot, "flight_file_lines")
    ) as input_dir:
        result_df = killed_and_resumed(stats.FilesToDailyStats, input_dir, 7)
    assert_matches_sql(result_df, sql.STREAM_FILES_TO_DAILY_STATS_SQL, awkward_snapshot)


def test_file_stream_tolerates_empty_and_non_csv_files(spark, tmp_path):
    job = stats.FilesToDailyStats(spark, f"{tmp_path}/output")
    files = {
        "empty.csv": [],
        "note.txt": ["x"],
        "one.csv": [FLIGHT_HEADER, "2019-01-01,AAA,0,0,0"],
    }
    job.catch_up(job.watch(write_files(tmp_path / "inbox", files), files_per_batch=1))
    assert_rows(job.read().select("airport", "total_flights"), [("AAA", 1)])


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes snapshot table rows to the input directory and runs a job until it catches up."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job, table_name, rows):
        pq.write_table(
            make_arrow_table(table_name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        job.catch_up(job.watch(str(input_dir)))
        return job.read()

    return write_and_process


def at(hour_offset):
    return datetime(2019, 1, 31, 20) + timedelta(hours=hour_offset)


def test_late_arriving_cancellation_merges_two_waves(spark, tmp_path, deliver):
    job = disruptions.CancellationWaves(spark, f"{tmp_path}/output")
    rows = flight_rows(
        {"sched_dep": at(hour), "cancelled": "1"} for hour in (0, 1, 7, 8, 4)
    )
    assert_rows(
        deliver(job, "flights", rows[:4]),
        [("AAA", at(0), at(1), 2), ("AAA", at(7), at(8), 2)],
    )
    assert_rows(deliver(job, "flights", rows[3:]), [("AAA", at(0), at(8), 5)])


def test_late_records_of_on_time_flights_retract_alerts(spark, tmp_path, deliver):
    job = disruptions.DelayAlerts(spark, f"{tmp_path}/output")
    rows = flight_rows(
        [{"sched_dep": at(3), "depdel15": 1.0}] * 2 + [{"sched_dep": at(4)}] * 3
    )
    assert_rows(
        deliver(job, "flights", rows[:2]),
        [("AAA", at(hour), 2, 2) for hour in (1, 2, 3)],
    )
    assert_rows(deliver(job, "flights", rows[1:]), [("AAA", at(1), 2, 2)])


def message(message_id, flight_id, hour_offset, event_type="departed", **payload):
    payload_json = json.dumps({"FlightDate": "2019-01-01", "Origin": "AAA", **payload})
    return (
        message_id,
        flight_id,
        event_type,
        at(hour_offset),
        at(hour_offset),
        payload_json,
    )


def test_messages_are_deduplicated_regardless_of_age(spark, tmp_path, deliver):
    job = feed.FlightStatus(spark, f"{tmp_path}/output")
    first_message = message(-1, 1, 0)
    deliver(
        job,
        "flight_messages",
        [first_message, message(2**40, 2, 96), message(63, 2, 96, "Tied")],
    )
    status_df = deliver(
        job,
        "flight_messages",
        [first_message, message(0, 1, 0, "ARRIVED"), message(64, 2, 0, "older")],
    )
    assert_rows(status_df, [(1, "arrived", at(0), 2), (2, "departed", at(96), 3)])


def test_newer_state_moves_flight_and_removes_emptied_month(spark, tmp_path, deliver):
    job = live_stats.FeedToWarehouse(spark, f"{tmp_path}/output")
    invalid_messages = [
        message(3, 1, 9, Origin=123),
        message(4, None, 9),
        message(5, 1, 9, FlightDate="2019-02-30"),
    ]
    assert_rows(
        deliver(job, "flight_messages", [message(1, 1, 1), *invalid_messages]),
        [make_warehouse_row("AAA", jan(1))],
    )
    update = message(2, 1, 1, FlightDate="2019-02-01", Origin=" ")
    target_df = deliver(
        job,
        "flight_messages",
        [update, message(9, 1, 0, Cancelled=True), *invalid_messages],
    )
    assert_rows(target_df, [make_warehouse_row(" ", date(2019, 2, 1))])
    reasons = ["bad_airport", "no_flight_id", "bad_date"]
    assert_rows(
        job.unused.read(),
        [(row[0], row[-1], reason) for row, reason in zip(invalid_messages, reasons)],
    )


FEED_HISTORY = [message(300_000 * n, 5000 * n, 24 * n) for n in range(20)]
RECORD_HISTORY = flight_rows(
    {"flightdate": jan(1) + timedelta(days=10 * n)} for n in range(20)
)


@pytest.mark.parametrize(
    ("job_type", "name", "history", "news"),
    [
        (
            feed.FlightStatus,
            "flight_messages",
            FEED_HISTORY,
            message(1, 0, 1, "arrived"),
        ),
        (
            feed.DepartureLandingMatch,
            "flight_messages",
            FEED_HISTORY,
            message(1, 0, 1, "arrived"),
        ),
        (
            stats.CorrectedDailyStats,
            "flights",
            RECORD_HISTORY,
            RECORD_HISTORY[0] | {"record_id": 99, "depdel15": 1.0},
        ),
    ],
    ids=["status", "landings", "corrections"],
)
def test_small_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, deliver, job_type, name, history, news
):
    job = job_type(spark, f"{tmp_path}/output")
    rows_before = collect_sorted_rows(deliver(job, name, history))
    file_contents = {
        path: path.read_bytes()
        for path in list_data_files(job.output)
        if path.suffix == ".parquet"
    }
    unaffected_files = {
        path
        for path in file_contents
        if not re.fullmatch(
            r"\w+=(0|2019-01-01|2019-01-31|2019-02-01)", path.parent.name
        )
    }
    assert len(unaffected_files) > 0.8 * len(file_contents)

    # Temporarily corrupt the files in unaffected partitions so that reading any of them fails the batch.
    for path in unaffected_files:
        path.write_bytes(bytes(len(file_contents[path])))
    result_df = deliver(job, name, [news])
    for path in unaffected_files:
        assert not any(path.read_bytes())
        path.write_bytes(file_contents[path])
    assert len(set(collect_sorted_rows(result_df)) ^ set(rows_before)) == 2


def test_log_compaction_preserves_prior_state_for_replayed_batch(spark, tmp_path):
    df = spark.range(3).withColumn("value", F.lit(0))
    log = batch_log.KeyedLog(
        spark, f"{tmp_path}/log", df.schema, ["id"], by_id_range("id")
    )
    log.append(df, 0)
    for batch_id in (1, 2, 2, 3):
        prior_state_df = log.latest(
            log.versions_before(batch_id, batch_log.LogScope([0, 7]))
        )
        assert_rows(prior_state_df, [(0, batch_id - 1), (1, 0), (2, 0)])
        log.append(df.filter("id = 0").withColumn("value", F.lit(batch_id)), batch_id)
        assert len(list_data_files(tmp_path / "log")) == 2


def test_malformed_message_is_dead_lettered_with_raw_payload(spark, tmp_path, deliver):
    # The truncated payload is synthetic test data.
    messages = [
        {"message_id": 1, "payload": '{"Origin":'},
        {"message_id": 2, "payload": "{}"},
    ]
    job = feed.MessageIngest(spark, f"{tmp_path}/output")
    deliver(job, "flight_messages", messages * 2)
    assert_rows(job.dead_letters.read(), [(1, '{"Origin":')])
    assert_rows(job.records.read(), [(2, None, None, False, False, False)])


def test_stale_or_invalid_rows_do_not_overwrite_loaded_row(spark, tmp_path, deliver):
    job = stats.StatsToWarehouse(spark, f"{tmp_path}/output")
    deliver(job, "staged_stats", [make_staged_row(2, "AAA", jan(1), 5)])
    target_df = deliver(
        job,
        "staged_stats",
        [
            make_staged_row(1, "AAA", jan(1), 6),
            make_staged_row(3, "AAA", jan(1), 2**31),
        ],
    )
    assert_rows(target_df, [(*make_warehouse_row("AAA", jan(1), 5), 2)])
    assert_rows(
        spark.read.parquet(f"{job.output}/rejects").select("run_id", "reason"),
        [(3, "count_overflow")],
    )


def test_replay_uses_multiple_batches_when_all_rows_arrive_at_once(spark, tmp_path):
    staged_df = table(
        spark,
        "staged_stats",
        [make_staged_row(1, "AAA", jan(day)) for day in range(1, 31)],
    )
    assert (
        replay_rows(
            stats.StatsToWarehouse(spark, str(tmp_path)), staged_df, "run_id"
        ).count()
        == 30
    )
    assert len(list(tmp_path.glob("rejects/load=batch-*"))) == DEFAULT_REPLAY_BATCHES
