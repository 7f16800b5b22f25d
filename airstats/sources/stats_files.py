"""Readers for the handover CSV files that pass statistics from the transform step to the load step."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructType

from airstats import filesystem
from airstats.functions.cells import (
    get_field_at,
    split_csv_line,
    to_day,
    to_integer,
    to_number,
)
from airstats.schemas import HANDOVER_SCHEMA
from airstats.sources.file_sets import CSV_DIALECT, FileSet

_CELL_PARSERS = {
    StringType(): lambda text: text,
    DateType(): to_day,
    IntegerType(): to_integer,
    DoubleType(): to_number,
}


def parse_handover_cells(cells: Column) -> dict[str, tuple[Column, Column]]:
    """Map each schema column to its raw text in ``cells`` and its parsed value, which is null if malformed."""
    raw_cells = (
        get_field_at(cells, position) for position in range(1, len(HANDOVER_SCHEMA) + 1)
    )
    return {
        field.name: (text, _CELL_PARSERS[field.dataType](text))
        for field, text in zip(HANDOVER_SCHEMA, raw_cells)
    }


def read_stats_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a handover directory or file using the nine-column handover schema.

    Headers and blank lines are skipped, and fields are matched by position. Missing or malformed fields become
    null, and extra fields are ignored. :func:`airstats.quality.stats_files.read_strictly` rejects such files.
    """
    lines = FileSet(spark, path, everything=True).data_lines()
    cells_df = lines.select(
        split_csv_line(F.col("line"), len(HANDOVER_SCHEMA)).alias("cells")
    )
    parsed_cols = (
        value.alias(name)
        for name, (_, value) in parse_handover_cells(F.col("cells")).items()
    )
    # The inline generator blocks predicate pushdown, which would re-split the line for each downstream filter.
    return cells_df.select(F.inline(F.array(F.struct(*parsed_cols))))


def read_internal_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by this library, round-tripping values exactly.

    Quotes are known to be balanced, so multiline fields are allowed. Setting ``nullValue`` to a sentinel that
    never occurs distinguishes a quoted empty field (empty string) from an unquoted one (null).
    """
    options = {
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": uuid4().hex,
        "enableDateTimeParsingFallback": "false",
    }
    return filesystem.load(
        spark,
        spark.read.format("csv").options(**CSV_DIALECT, **options).schema(schema),
        path,
    )
