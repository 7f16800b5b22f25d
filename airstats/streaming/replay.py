"""Replay historical data through a streaming job to test it or see what it would have reported.

The data is written to an input folder in several batches. The job stops after each batch and resumes from its
checkpoint for the next, as it does when run on a schedule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats import filesystem
from airstats.sources.line_tables import write_lines
from airstats.streaming.job import StreamJob
from airstats.workspace import create_scratch_folder

DEFAULT_REPLAY_BATCHES = 3


def _replay_batch_index(
    df: DataFrame, arrival_column: str, boundaries: Sequence[str]
) -> Column:
    """Return each row's batch index. Rows on a boundary, possibly most rows, are hashed across the adjacent batches."""
    num_below = sum(
        ((F.col(arrival_column) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    num_equal = sum(
        ((F.col(arrival_column) == boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    return num_below + F.pmod(F.hash(*df.columns), num_equal + 1)


def replay_rows(
    job: StreamJob,
    df: DataFrame,
    arrival_column: str,
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``df`` through ``job`` ordered by ``arrival_column``, one of its input columns, and return the result.

    Batches are split at quantiles of ``arrival_column`` to avoid the shuffle of a global sort.
    """
    spark = job.spark
    df = df.select(*job.input_schema.names)
    probabilities = [i / num_batches for i in range(num_batches)]
    quantiles = F.percentile_approx(arrival_column, probabilities, 100).cast(
        "array<string>"
    )
    (lower_bounds,) = df.select(quantiles).first()
    batch_index = _replay_batch_index(
        df, arrival_column, lower_bounds[1:] if lower_bounds else ()
    )

    with create_scratch_folder(spark, "history") as staging_dir, create_scratch_folder(
        spark, "inbox"
    ) as input_dir:
        df.withColumn("delivery", batch_index).write.partitionBy("delivery").mode(
            "append"
        ).parquet(staging_dir)
        for name in filesystem.names(spark, staging_dir):
            filesystem.move(spark, {f"{staging_dir}/{name}": f"{input_dir}/{name}"})
            job.catch_up(job.watch(input_dir))
    return job.read()


def replay_lines(
    job: StreamJob, lines: DataFrame, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Stream the files of a line table through ``job``, batched by file path hash, and return the result."""
    with create_scratch_folder(job.spark, "inbox") as input_dir:
        for batch_index in range(num_batches):
            write_lines(
                lines.filter(
                    F.pmod(F.hash("file_path"), F.lit(num_batches)) == batch_index
                ),
                input_dir,
            )
            job.catch_up(job.watch(input_dir))
    return job.read()
