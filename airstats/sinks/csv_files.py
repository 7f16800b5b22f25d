"""CSV writers for sorted rows: UTF-8, a header in every file, nulls as empty fields, dates as yyyy-MM-dd."""

from pyspark.sql import DataFrame

from airstats import filesystem
from airstats.sources.file_sets import CSV_DIALECT

# Stop Spark from quoting empty strings and first fields that start with the default comment character (#).
_MINIMAL_QUOTING_OPTIONS = {"emptyValue": "", "comment": "\r"}


def write_csv_folder(rows: DataFrame, output_dir: str, **options: str) -> str:
    """Overwrite ``output_dir`` with CSV part files that preserve row order when read in filename order."""
    rows.write.mode("overwrite").options(
        **CSV_DIALECT, **options, lineSep="\n", maxRecordsPerFile=0
    ).csv(output_dir)
    return output_dir


def write_csv_file(rows: DataFrame, output_dir: str, filename: str) -> str:
    """Write a single CSV file to ``output_dir`` and return its path. Other files there are left untouched.

    An existing file is replaced only once the new one is complete. A single task writes the file, so use this
    for aggregated results. Stages up to the last shuffle still run in parallel, and the write task streams the
    sorted range partitions in order. Only fields containing commas, quotes or line breaks are quoted.
    """
    spark = rows.sparkSession
    path = f"{output_dir.rstrip('/')}/{filename}"
    with filesystem.replacing(spark, path) as temp_path:
        parts_dir = write_csv_folder(
            rows.coalesce(1), f"{temp_path}-parts", **_MINIMAL_QUOTING_OPTIONS
        )
        (part_file,) = filesystem.names(spark, parts_dir)
        filesystem.move(spark, {f"{parts_dir}/{part_file}": temp_path})
    return path
