"""Strict checks on hand-over files, so that swapped columns and bad cells can't become silent nulls."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.functions import cells
from airstats.functions.flags import holds
from airstats.schemas import HANDOVER_SCHEMA
from airstats.sources.line_tables import is_data_line, is_header, read_line_table
from airstats.sources.stats_files import parse_handover_cells, read_stats_files

_MAX_FILES_IN_ERROR = 10


class MalformedFilesError(ValueError):
    """Raised when a strict read finds handover files that don't match the declared schema."""


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate the header of each file in a line table, and count lines with the wrong number of fields
    or an unparseable value. Empty fields are allowed. Files with no errors are marked ``accepted``.
    """
    raw_values, parsed_values = zip(*parse_handover_cells(F.col("cells")).values())
    parse_failures = (
        raw.isNotNull() & parsed.isNull()
        for raw, parsed in zip(raw_values, parsed_values)
    )
    field_count_matches = F.size("cells") == len(HANDOVER_SCHEMA)
    names_match = F.array(*map(F.lower, raw_values)) == F.lit(HANDOVER_SCHEMA.names)
    is_data = F.col("is_data")
    return (
        lines.withColumns(
            {
                "cells": cells.split_csv_line(F.col("line_text")),
                "is_data": is_data_line(),
            }
        )
        .groupBy("file_path")
        .agg(
            F.bool_or(holds(is_header() & field_count_matches & names_match)).alias(
                "header_ok"
            ),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & ~field_count_matches).alias("wrong_width"),
            F.count_if(
                is_data & field_count_matches & reduce(or_, parse_failures)
            ).alias("bad_cell_lines"),
        )
        .withColumn(
            "accepted",
            F.col("header_ok") & (F.col("wrong_width") + F.col("bad_cell_lines") == 0),
        )
    )


def read_strictly(spark: SparkSession, path: str) -> DataFrame:
    """Read a handover directory or file with the declared schema, failing fast if any file is invalid.

    Spark's FAILFAST mode isn't enough here: it validates only the columns that a query references,
    so counting the rows of a file with swapped columns would succeed.
    """
    rejected_files = (
        validate_files(read_line_table(spark, path))
        .filter(~F.col("accepted"))
        .drop("accepted")
    )
    examples = rejected_files.orderBy("file_path").take(_MAX_FILES_IN_ERROR)
    if examples:
        raise MalformedFilesError(
            f"{path} has malformed files, such as " + "; ".join(map(str, examples))
        )
    return read_stats_files(spark, path)
