"""Expressions for splitting CSV lines and parsing fields. They never raise on malformed input."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted number and date formats.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Possessive quantifiers prevent a regex stack overflow on very long quoted fields.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"\G((?:{_QUOTED_PATTERN})?[^,]*+),"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or only whitespace. Checking for a comma first avoids trimming most lines."""
    return ~line.contains(",") & (strip(line) == "")


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_any_word(text: Column, words: Sequence[str]) -> Column:
    """Return whether ``text`` matches one of the ASCII ``words``, ignoring case and surrounding whitespace."""
    padding = r"\p{IsWhite_Space}*+"
    return matches(text, f"{padding}(?i:{'|'.join(words)}){padding}")


def to_number(text: Column) -> Column:
    """Parse a decimal number as a double. Return null for anything else, such as ``12%``, ``1f`` or ``NaN``."""
    return F.when(matches(text, NUMBER_PATTERN), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer. Return null for anything else, such as ``12.0`` or ``1,204``."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast("int"))


def to_day(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date. Return null for anything else, such as ``2019-02-30``."""
    return F.when(matches(text, ISO_DATE_PATTERN), text.try_cast("date"))


def split_csv_line(line: Column, num_fields: int | None = None) -> Column:
    """Split a CSV line into raw fields, preserving quotes. An empty line yields an empty array.

    Unlike ``from_csv``, this needs no schema and has no limit on the field count. If ``num_fields`` is set,
    anything after that many fields may be left unsplit.
    """
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(
            line.contains('"'),
            F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        )
        .otherwise(F.split(line, ",", -1 if num_fields is None else num_fields + 1))
    )


def unquote(cell: Column) -> Column:
    """Remove a raw field's enclosing quotes and unescape the doubled quotes inside them."""
    unquoted = F.replace(
        F.regexp_replace(cell, rf"\A{_QUOTED_PATTERN}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def get_field_at(fields: Column, position: Column | int) -> Column:
    """Return the unquoted field at the 1-based ``position``, or null if it is missing or empty."""
    field = F.get(fields, position - 1)
    return F.when(~field.isin("", '""', '"'), unquote(field))


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted field values."""
    return F.transform(split_csv_line(line), unquote)


def find_header_positions(header: Column, names: Sequence[str]) -> list[Column]:
    """Return the first 1-based header position of each ASCII name, ignoring case, or 0 if it is absent."""
    # Avoid ``lower``, which costs each JVM about a second to load the Unicode case tables.
    header_names = split_cells(
        F.translate(F.coalesce(header, F.lit("")), ascii_uppercase, ascii_lowercase)
    )
    return [F.array_position(header_names, name.lower()).cast("int") for name in names]
