"""Expressions for parsing delay, cancellation and diversion flags across data types and string formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from airstats.functions.cells import matches_any_word, strip, to_number

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y")
FALSE_VALUES = ("false", "f", "no", "n")

# Fast path: nearly all rows use these values, so checking them first avoids trimming and parsing.
_COMMON_ZERO_STRINGS = ("0.00", "0", "0.0")
_COMMON_ONE_STRINGS = ("1.00", "1", "1.0")


def parse_number(text: Column) -> Column:
    """Parse an indicator string as a double, ignoring surrounding whitespace. Return null if it is not numeric."""
    return (
        F.when(text.isin(*_COMMON_ZERO_STRINGS), 0.0)
        .when(text.isin(*_COMMON_ONE_STRINGS), 1.0)
        .otherwise(to_number(strip(text)))
    )


def _number_to_flag(number: Column) -> Column:
    return F.when(number == 1, True).when(number == 0, False)


def parse_text_flag(text: Column) -> Column:
    """Parse a string flag as a boolean. Return null for null or unrecognised values."""
    return (
        F.when(text.isin("False", "false", *_COMMON_ZERO_STRINGS), False)
        .when(
            text.isin("True", "true", *_COMMON_ONE_STRINGS)
            | matches_any_word(text, TRUE_VALUES),
            True,
        )
        .when(matches_any_word(text, FALSE_VALUES), False)
        .otherwise(_number_to_flag(to_number(strip(text))))
    )


def _get_column_type(df: DataFrame, col_name: str) -> DataType:
    return df.select(col_name).schema[0].dataType


def flag(df: DataFrame, col_name: str) -> Column:
    """Convert a boolean, numeric or string flag column to a nullable boolean. Raise if the column is missing."""
    data_type = _get_column_type(df, col_name)
    if isinstance(data_type, BooleanType):
        return F.col(col_name)
    if isinstance(data_type, NumericType):
        return _number_to_flag(F.col(col_name))
    return parse_text_flag(F.col(col_name).cast("string"))


def holds(condition: Column) -> Column:
    """Return ``condition`` with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def is_delayed(flights: DataFrame) -> Column:
    """Return whether a flight departed 15 or more minutes late (depdel15 equals 1). Never null."""
    indicator = F.col("depdel15")
    if not isinstance(_get_column_type(flights, "depdel15"), NumericType):
        indicator = parse_number(indicator.cast("string"))
    return indicator.eqNullSafe(1)


def is_cancelled(flights: DataFrame) -> Column:
    """Return whether a flight's cancelled flag is true. Never null."""
    return holds(flag(flights, "cancelled"))


def is_diverted(flights: DataFrame) -> Column:
    """Return whether a flight's diverted flag is true. Never null."""
    return holds(flag(flights, "diverted"))
