"""Readers for flight CSV files whose columns vary in number, order and case.

Spark's CSV reader applies one file's header to all files, which silently misaligns columns. This module reads
the files as text in a single scan and resolves each line's fields against its own file's header.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats import filesystem
from airstats.functions.cells import (
    get_field_at,
    find_header_positions,
    split_csv_line,
    to_day,
)
from airstats.functions.flags import holds, parse_text_flag, parse_number
from airstats.operators.joins import find_hot_keys, lookup_join
from airstats.schemas import FLIGHT_FILE_COLUMNS
from airstats.sources.file_sets import CSV_DIALECT, FileSet
from airstats.sources.headers import read_layouts
from airstats.workspace import Stored, materialize


def join_layouts(lines: DataFrame, files: FileSet, layouts: Stored) -> DataFrame:
    """Left join ``lines`` to ``layouts`` on ``file``, salting large files if the join requires a shuffle."""
    hot_keys = (
        None
        if layouts.small
        else find_hot_keys(files.listing, ["file"], F.col("length"))
    )
    return lookup_join(lines, layouts, ["file"], "left", hot_keys)


def _with_column_positions(
    lines: DataFrame, files: FileSet, layouts: Stored, defaults: Mapping[str, int]
) -> DataFrame:
    """Add the source file's column positions to each line.

    The lookup table holds only files whose positions differ from ``defaults``, so the lines are shuffled only
    if that subset is still too large to broadcast.
    """
    if layouts.metrics["alike"]:
        layouts.discard()
        return lines.withColumns(
            {name: F.lit(position) for name, position in defaults.items()}
        )
    overrides = layouts.frame.filter(
        F.array(*defaults) != F.lit(list(defaults.values()))
    ).select("file", *defaults)
    lookup = layouts.reduced_to(overrides) if layouts.small else materialize(overrides)
    return join_layouts(lines, files, lookup).fillna(dict(defaults))


def read_named_columns(files: FileSet, names: Sequence[str]) -> DataFrame:
    """Read ``file`` (URI) and the named columns as strings. Fields missing from a file or line are null."""
    pos_cols = [f"place_{index}" for index in range(len(names))]
    layout = F.struct(*pos_cols)
    layouts = read_layouts(
        files,
        dict(zip(pos_cols, find_header_positions(F.col("header"), names))),
        usual=F.mode(layout),
        alike=F.min(layout) == F.max(layout),
        needed=F.max(F.array_max(F.array(*pos_cols))),
    )
    lines = _with_column_positions(
        files.data_lines(),
        files,
        layouts,
        dict(zip(pos_cols, layouts.metrics["usual"])),
    )
    fields = (
        get_field_at(F.col("cells"), F.col(pos_col)).alias(name)
        for name, pos_col in zip(names, pos_cols)
    )
    return lines.withColumn(
        "cells", split_csv_line(F.col("line"), layouts.metrics["needed"])
    ).select("file", *fields)


def read_flight_files(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Read a directory or list of CSV files into one typed row per flight.

    The first line of each file is its header, and every other non-blank line is a flight. The output columns are
    ``file`` (URI), flightdate, origin, cancelled, diverted and depdel15. Missing, empty or malformed fields
    become null, or false for the two flags. Raises if there are no files.
    """
    return read_named_columns(FileSet(spark, source), FLIGHT_FILE_COLUMNS).select(
        "file",
        to_day(F.col("FlightDate")).alias("flightdate"),
        F.col("Origin").alias("origin"),
        holds(parse_text_flag(F.col("Cancelled"))).alias("cancelled"),
        holds(parse_text_flag(F.col("Diverted"))).alias("diverted"),
        parse_number(F.col("DepDel15")).alias("depdel15"),
    )


def read_with_inferred_types(
    spark: SparkSession, source: str | Sequence[str]
) -> DataFrame:
    """Read all columns from files with identical headers, using Spark's schema inference.

    Intended for exploring clean input: a mismatched header or a hidden file is an error.
    Use :func:`airstats.plans.ingest.ingest_files` for arbitrary input.
    """
    files = FileSet(spark, source)
    if files.hidden:
        raise ValueError(
            f"Spark's CSV reader would pass over {', '.join(files.hidden)}"
        )
    reader = spark.read.format("csv").options(
        **CSV_DIALECT, inferSchema="true", enforceSchema="false"
    )
    return filesystem.load(spark, reader, *files.paths())
