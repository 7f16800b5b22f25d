"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_start(time: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` column to the Monday that starts its week."""
    return F.trunc(F.col(time).cast("date"), "week")


def in_year(date_col: str, year: int) -> Column:
    """Return whether a date column falls in ``year``, using a range to allow Parquet predicate pushdown."""
    return F.col(date_col).between(date(year, 1, 1), date(year, 12, 31))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal. ``F.lit`` would interpret it in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros(span: timedelta) -> int:
    """Convert ``span`` to microseconds."""
    return span // timedelta(microseconds=1)


def epoch_micros(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since 1970-01-01 00:00."""
    seconds = (time - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("long")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. The result is exact even beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")


def time_bucket_index(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``time``."""
    return floor_divide(epoch_micros(time), micros(width))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to a later ``end``."""
    return floor_divide((end - start).cast("long"), 60)
