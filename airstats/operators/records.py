"""Deduplication and versioning of flight records.

A duplicate is a copy of a record with the same record_id. A correction is a new record for the same flight.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The columns that together identify a flight.
FLIGHT_NATURAL_KEY = ("flightdate", "airline", "flight_number", "origin")
FLIGHT_DEDUP_KEY = (*FLIGHT_NATURAL_KEY, "lone_record")

# A flight's current version is the record with the greatest values in these columns.
VERSION_ORDER = ("reported_at", "record_id")


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def deduplicate_records(flights: DataFrame, *columns: Column | str) -> DataFrame:
    """Select record_id and ``columns``, and drop duplicate rows.

    Only these columns are shuffled, and duplicates within a task are dropped before the shuffle.
    """
    return flights.select("record_id", *columns).distinct()


def count_distinct_records(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the distinct record IDs for each combination of ``keys``, as ``records``.

    Each record sets one bit in a bitmap covering 64 consecutive IDs, so tasks shuffle bitmaps rather than
    records. The count is exact for any IDs, and is cheaper when the IDs are dense.
    """
    bit = F.expr("shiftleft(1L, int(record_id & 63))")
    bitmaps = flights.groupBy(*keys, F.shiftright("record_id", 6)).agg(
        F.bit_or(bit).alias("_bits")
    )
    return bitmaps.groupBy(*bitmaps.columns[: len(keys)]).agg(
        F.sum(F.bit_count("_bits")).alias("records")
    )


def with_flight_dedup_key(flights: DataFrame) -> DataFrame:
    """Add ``lone_record`` to complete ``FLIGHT_DEDUP_KEY``, the key shared by all versions of a flight.

    It holds the record_id if any natural key column is null, so that such a record is never merged with another.
    """
    return flights.withColumn(
        "lone_record", F.when(~all_not_null(*FLIGHT_NATURAL_KEY), F.col("record_id"))
    )
