"""Streaming directory readers. Spark's file source tracks processed files and reads each one only once."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from airstats import filesystem
from airstats.filesystem import escape_glob
from airstats.sources.file_sets import FileSet, file_uri, from_selected_file

DEFAULT_FILES_PER_BATCH = 1_000

# By default the source ignores files over a week older than the newest one, which could drop late-arriving copies.
_MAX_FILE_AGE = "36500d"
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files that arrive in ``folder`` or its subdirectories."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(escape_glob(folder))
    )


def write_hidden_file_markers(
    spark: SparkSession, folder: str, marker_dir: str
) -> None:
    """Write a marker to ``marker_dir`` for each hidden CSV file in ``folder``, since Spark's file source skips them."""
    for uri, length in FileSet(spark, folder).hidden.items():
        marker_path = f"{marker_dir}/{hashlib.sha256(uri.encode()).hexdigest()}"
        if length and not filesystem.exists(spark, marker_path):
            with filesystem.replacing(spark, marker_path) as temp_path:
                filesystem.write_text(spark, temp_path, uri)


def read_csv_file_stream(
    spark: SparkSession,
    folder: str,
    marker_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the ``file`` (URI) of each CSV file that arrives directly in ``folder`` or has a marker in ``marker_dir``.

    Reading the contents is left to the job, since each file must be parsed with its own header.
    """
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_LISTING_SCHEMA)
    )
    files = reader.load(escape_glob(folder)).filter(from_selected_file(spark, folder))
    filesystem.touch(spark, f"{marker_dir}/_notes")
    write_hidden_file_markers(spark, folder, marker_dir)
    return files.select(file_uri().alias("file")).union(
        _create_stream_reader(spark, files_per_batch).text(escape_glob(marker_dir))
    )
