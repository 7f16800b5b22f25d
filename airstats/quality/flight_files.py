"""Data quality checks on flight files read as a line table: headers, column types and individual lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airstats.functions import cells
from airstats.functions.flags import holds
from airstats.operators.joins import lookup_join
from airstats.schemas import AIRPORT_WIDTH, FLIGHT_FILE_COLUMNS
from airstats.sinks.tables import FolderTable
from airstats.sources.file_sets import is_selected
from airstats.sources.line_tables import is_data_line, is_header
from airstats.workspace import materialize

log = logging.getLogger(__name__)

# One bit flag per candidate type, in order of precedence (narrowest first).
_TYPE_BITS = {"integer": 1, "double": 2, "boolean": 4, "date": 8}


def _select_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(is_header()).select(
        "file_path", F.col("line_text").alias("header")
    )


def audit_headers(lines: DataFrame) -> DataFrame:
    """Report whether the transform reads each file, its size, and how its header compares to the most common one."""
    headers_df = _select_headers(lines).withColumn("header", F.lower("header"))
    most_common_header_df = (
        headers_df.filter(is_selected(F.col("file_path")))
        .groupBy("header")
        .count()
        .orderBy(F.desc("count"), "header")
        .limit(1)
        .select("header")
    )
    header = F.col("header")
    positions = cells.find_header_positions(header, FLIGHT_FILE_COLUMNS)
    missing_columns = (
        F.when(position == 0, name)
        for name, position in zip(FLIGHT_FILE_COLUMNS, positions)
    )
    line_counts_df = lines.groupBy("file_path").agg(
        F.count_if(is_data_line()).alias("data_lines")
    )
    return line_counts_df.join(headers_df, "file_path", "left").select(
        "file_path",
        is_selected(F.col("file_path")).alias("selected"),
        "data_lines",
        F.size(cells.split_csv_line(F.coalesce(header, F.lit("")))).alias(
            "column_count"
        ),
        F.concat_ws(",", *missing_columns).alias("missing_columns"),
        holds(header == most_common_header_df.scalar()).alias("usual_header"),
    )


def _compatible_type_mask(value: Column) -> Column:
    numeric_mask = (
        F.when(value.contains("."), 0).otherwise(_TYPE_BITS["integer"])
        + _TYPE_BITS["double"]
    )
    return (
        F.when(cells.matches(value, cells.DECIMAL_PATTERN), numeric_mask)
        .when(F.lower(value).isin("true", "false"), _TYPE_BITS["boolean"])
        .when(cells.to_day(value).isNotNull(), _TYPE_BITS["date"])
        .otherwise(0)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values of each column in each selected file.

    ``files_disagree`` flags columns whose inferred type differs across files. Values are converted to
    bitmasks and aggregated map-side, so only one row per column and task is shuffled.
    """
    lines = lines.filter(is_selected(F.col("file_path")))
    type_masks_df = (
        lines.filter(is_data_line())
        .select(
            "file_path",
            F.posexplode_outer(cells.split_csv_line(F.col("line_text"))).alias(
                "index", "cell"
            ),
        )
        .withColumn("value", cells.unquote(F.col("cell")))
        .filter(F.col("value") != "")
        .groupBy("file_path", "index")
        .agg(
            F.count(F.lit(1)).alias("values"),
            F.bit_and(_compatible_type_mask(F.col("value"))).alias("types"),
        )
    )
    compatible_types = (
        F.when(F.col("types").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    column_types_df = materialize(
        _select_headers(lines)
        .select(
            "file_path",
            F.posexplode(cells.split_cells(F.col("header"))).alias(
                "index", "column_name"
            ),
        )
        .join(type_masks_df, ["file_path", "index"], "left")
        .select(
            "file_path",
            (F.col("index") + 1).alias("position"),
            "column_name",
            F.coalesce("values", F.lit(0)).alias("value_count"),
            F.coalesce(
                F.when(F.isnull("types"), "empty"), *compatible_types, F.lit("string")
            ).alias("inferred_type"),
            F.lower("column_name").alias("name"),
        )
    ).frame
    conflicts_df = (
        column_types_df.filter(F.col("inferred_type") != "empty")
        .groupBy("name")
        .agg((F.min("inferred_type") != F.max("inferred_type")).alias("files_disagree"))
    )
    return (
        lookup_join(column_types_df, materialize(conflicts_df), ["name"], "left")
        .drop("name")
        .fillna({"files_disagree": False})
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every data line of the selected files with its rejection ``reason``, which is null for valid lines."""
    lines = lines.filter(is_selected(F.col("file_path")))
    header = F.col("header")
    checked_columns = ("FlightDate", "Origin", "DepDel15")
    layouts_df = _select_headers(lines).withColumns(
        {
            "width": F.size(cells.split_csv_line(header)),
            **dict(
                zip(
                    checked_columns,
                    cells.find_header_positions(header, checked_columns),
                )
            ),
        }
    )
    parsed_df = lookup_join(
        lines.filter(is_data_line()), materialize(layouts_df), ["file_path"], "left"
    ).withColumn("cells", cells.split_csv_line(F.col("line_text")))
    flight_date, origin, delay_flag = (
        F.coalesce(cells.unquote(F.get("cells", F.col(name) - 1)), F.lit(""))
        for name in checked_columns
    )
    reason = (
        F.when(F.col("line_text") == header, "repeated_header")
        .when(~F.size("cells").eqNullSafe(F.col("width")), "cell_count")
        .when((flight_date == "") | (origin == ""), "missing_key")
        .when(cells.to_day(flight_date).isNull(), "bad_date")
        .when(F.length(origin) > AIRPORT_WIDTH, "long_airport")
        .when(
            (delay_flag != "") & ~cells.matches(delay_flag, cells.NUMBER_PATTERN),
            "bad_number",
        )
    )
    return parsed_df.select("file_path", "line_no", reason.alias("reason"), "line_text")


@dataclass(frozen=True)
class QuarantineResult:
    """The valid and quarantined lines, read back from the output of :func:`quarantine_lines`."""

    good: DataFrame
    bad: DataFrame


def quarantine_lines(lines: DataFrame, output_dir: str) -> QuarantineResult:
    """Write the good lines to ``output``/verdict=good and the bad ones to ``output``/verdict=quarantined.

    Both are written in one pass. The call fails unless together they hold every line that was checked.
    """
    observation = Observation()
    verdict = F.when(F.isnull("reason"), "good").otherwise("quarantined")
    validated_df = (
        validate_lines(lines)
        .withColumn("verdict", verdict)
        .observe(observation, F.count(F.lit(1)).alias("lines"))
    )
    table = FolderTable(
        lines.sparkSession, output_dir, validated_df.schema, split_by="verdict"
    )
    table.write(validated_df, "overwrite")

    written_df = table.read()
    counts = dict(written_df.groupBy("verdict").count().collect())
    if sum(counts.values()) != observation.get["lines"]:
        raise RuntimeError(
            f"checked {observation.get['lines']} lines, but {output_dir} holds {counts}"
        )
    log.info(
        "%s: %d good lines, %d quarantined",
        output_dir,
        counts.get("good", 0),
        counts.get("quarantined", 0),
    )
    return QuarantineResult(
        good=written_df.filter(F.col("verdict") == "good").drop("verdict", "reason"),
        bad=written_df.filter(F.col("verdict") == "quarantined").drop("verdict"),
    )


def find_redeliveries(lines: DataFrame) -> DataFrame:
    """Find selected files that duplicate the data lines, in any order, of a file whose path sorts earlier.

    The transform would double-count the flights in these files. Each file is fingerprinted by its line count and
    the sums of two segments of its lines' SHA-256 digests, which are partially aggregated map-side.
    """
    digest = F.sha2("line_text", 256)
    digest_parts = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(19,0)")
        for start in (1, 16)
    ]
    fingerprint_columns = ["data_lines", "first_sum", "second_sum"]
    fingerprints_df = materialize(
        lines.filter(is_selected(F.col("file_path")) & is_data_line())
        .select("file_path", digest.alias("digest"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)), *map(F.sum, digest_parts))
        .toDF("file_path", *fingerprint_columns)
    ).frame
    originals_df = fingerprints_df.groupBy(*fingerprint_columns).agg(
        F.min("file_path").alias("copy_of"), F.count(F.lit(1)).alias("files")
    )
    duplicates_df = lookup_join(
        fingerprints_df,
        materialize(originals_df.filter(F.col("files") > 1)),
        fingerprint_columns,
    )
    return duplicates_df.filter(F.col("file_path") != F.col("copy_of")).select(
        "file_path", "copy_of", "data_lines"
    )
