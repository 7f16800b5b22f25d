"""The archive: all flight records, typed and divided by month, for reruns and backfills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstats.functions.flags import is_cancelled, is_diverted
from airstats.functions.times import month_start
from airstats.sinks.tables import FolderTable, by_month


def write_archive(flights: DataFrame, path: str) -> FolderTable:
    """Overwrite the archive at ``path`` with ``flights``, converting the cancelled and diverted flags to booleans.

    Records with a null date get their own partition. To read only some months, call ``read_partitions`` on the
    returned table or filter on the ``month`` partition column. Records are stored roughly in arrival order,
    so each task writes to only a few months and no shuffle is needed.
    """
    typed = flights.withColumns(
        {"cancelled": is_cancelled(flights), "diverted": is_diverted(flights)}
    )
    archive = FolderTable(
        flights.sparkSession, path, typed.schema, by_month("flightdate"), gather=False
    )
    archive.write(typed, "overwrite")
    return archive


def manifest(archive: FolderTable) -> DataFrame:
    """Compute monthly control totals from the archive's files."""
    return (
        archive.read()
        .groupBy(month_start("flightdate").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if("cancelled").alias("cancelled_rows"),
            F.count_if("diverted").alias("diverted_rows"),
            F.coalesce(F.sum(F.length("remark")), F.lit(0)).alias("remark_chars"),
        )
    )
