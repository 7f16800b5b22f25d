"""The four counts and three percentages shared by every aggregation level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.functions.flags import is_cancelled, is_delayed, is_diverted
from airstats.schemas import PERCENTAGE_TO_COUNT, COUNTS


def outcome_conditions(flights: DataFrame) -> dict[str, Column]:
    """Map each count column to the predicate for the flights it counts."""
    return dict(
        zip(
            COUNTS,
            (
                F.lit(True),
                is_delayed(flights),
                is_cancelled(flights),
                is_diverted(flights),
            ),
        )
    )


def count_outcomes(flights: DataFrame) -> list[Column]:
    """Return aggregate expressions for the flight, delay, cancellation and diversion counts."""
    return [
        F.count_if(condition).alias(name)
        for name, condition in outcome_conditions(flights).items()
    ]


def count_delays(flights: DataFrame) -> list[Column]:
    """Return aggregates for total_flights and total_delays, which need no cancelled or diverted column."""
    return [
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(is_delayed(flights)).alias("total_delays"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def percentage_columns() -> dict[str, Column]:
    """Return the delay, cancellation and diversion percentages, rounded half up to two decimal places.

    Divide before multiplying: the reverse order occasionally produces doubles that round differently.
    """
    return {
        name: F.round(F.try_divide(count_col, "total_flights") * 100, 2)
        for name, count_col in PERCENTAGE_TO_COUNT.items()
    }
