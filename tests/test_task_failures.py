"""Task retries after a partial failure, such as executor loss, must not affect output rows or counts."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from airstats.plans import load, transform
from airstats.workspace import materialize
from tests.support import flights, jan, make_staged_row, table

ROWS = 60_000


def fail_first_attempt(df, marker_dir):
    """Return ``ROWS`` copies of each row, failing each task's first attempt after it has emitted its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (marker_dir / f"failure-{TaskContext.get().taskAttemptId()}").touch()
            raise ConnectionError("the executor is gone")

    replicated_df = (
        df.coalesce(1)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(ROWS))))
        .drop("copy")
    )
    return replicated_df.mapInArrow(yield_then_fail_once, df.schema)


def test_materialize_writes_each_row_once_on_task_retry(spark, tmp_path):
    materialized = materialize(fail_first_attempt(spark.range(1), tmp_path))
    assert (materialized.rows, materialized.frame.count()) == (ROWS, ROWS)
    assert list(tmp_path.glob("failure-*"))


def test_transform_counts_each_flight_once_on_task_retry(spark, tmp_path):
    report = transform.write_daily_stats(
        fail_first_attempt(flights(spark, [{}]), tmp_path), f"{tmp_path}/out"
    )
    assert (report.flights, report.airport_days) == (ROWS, 1)
    assert list(tmp_path.glob("failure-*"))


def test_load_appends_or_rejects_each_row_once_on_task_retry(
    spark, tmp_path, new_target
):
    staged_df = table(
        spark,
        "staged_stats",
        [make_staged_row(1, "AAA", jan(1)), make_staged_row(1, "LONG", jan(1))],
    )
    report = load.load_rows(
        fail_first_attempt(staged_df, tmp_path), new_target(), f"{tmp_path}/rejects"
    )
    assert report == load.LoadReport("append", "loaded", ROWS, ROWS, 0, ROWS)
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == ROWS
    assert list(tmp_path.glob("failure-*"))
