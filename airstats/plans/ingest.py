"""Ingest all columns of a set of flight files into one typed table, inferring the schema from the files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats import filesystem
from airstats.functions import cells
from airstats.schemas import quote_identifier
from airstats.sinks.tables import FolderTable
from airstats.sources.file_sets import FileSet
from airstats.sources.flight_files import join_layouts
from airstats.sources.headers import read_layouts
from airstats.workspace import scratch_scope, materialize

log = logging.getLogger(__name__)

# Candidate types in order of precedence, each with a parser that returns null for incompatible values.
_TYPE_PARSERS = {
    "int": cells.to_integer,
    "bigint": lambda text: F.when(
        cells.matches(text, cells.INTEGER_PATTERN), text.try_cast("bigint")
    ),
    "double": cells.to_number,
    "boolean": lambda text: F.when(
        cells.matches(text, "(?i)true|false"), text.try_cast("boolean")
    ),
    "date": cells.to_day,
}


def _parse_column_names(header: Column) -> Column:
    """Parse a header into lowercase column names, replacing empty names and later duplicates with null."""

    def null_invalid_names(names: Column) -> Column:
        return F.transform(
            names,
            lambda name, i: F.when(
                (name != "") & (F.array_position(names, name) == i + 1), name
            ),
        )

    return F.transform(F.array(cells.split_cells(F.lower(header))), null_invalid_names)[
        0
    ]


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that ``text`` can be parsed as. Most values need only one regex match."""
    type_bits = {dtype: 1 << i for i, dtype in enumerate(_TYPE_PARSERS)}
    int_mask = sum(
        F.when(text.try_cast(dtype).isNotNull(), type_bits[dtype]).otherwise(0)
        for dtype in ("int", "bigint")
    )
    mask = F.when(
        cells.matches(text, cells.INTEGER_PATTERN), int_mask + type_bits["double"]
    )
    for dtype in ("double", "boolean", "date"):
        mask = mask.when(_TYPE_PARSERS[dtype](text).isNotNull(), type_bits[dtype])
    return mask.otherwise(0)


def _infer_types(lines: DataFrame, layouts: DataFrame) -> dict[str, str]:
    """Infer the type of every named column, in header order. Each task shuffles one bitmask per column."""
    values = (
        lines.filter(F.col("line") != F.col("header"))
        .select(
            F.inline(F.arrays_zip("names", cells.split_csv_line(F.col("line")))).alias(
                "name", "cell"
            )
        )
        .select("name", cells.unquote(F.col("cell")).alias("text"))
        .filter(F.isnotnull("name") & (F.col("text") != ""))
    )
    type_masks = dict(
        values.groupBy("name")
        .agg(F.bit_and(_compatible_type_mask(F.col("text"))))
        .collect()
    )
    positions = layouts.select(F.posexplode("names").alias("place", "name")).filter(
        F.isnotnull("name")
    )
    columns = (
        positions.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .collect()
    )
    return {
        name: next(
            (
                dtype
                for i, dtype in enumerate(_TYPE_PARSERS)
                if type_masks.get(name, 0) >> i & 1
            ),
            "string",
        )
        for name, _ in columns
    }


def ingest_files(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Overwrite the Parquet table at ``output_path`` with all rows and columns of the flight files, and read it back.

    Column names are lowercased. Each column gets the first of int, bigint, double, boolean and date that fits all its
    values in all files, falling back to string. A repeated header is kept as a row but ignored for type inference.
    Missing, empty and unparseable fields become null. Fails if there are no files, or if no header names a column.
    """
    filesystem.validate_output_path(spark, output_path, input_dir)
    files = FileSet(spark, input_dir)
    with scratch_scope():
        layouts = read_layouts(files, {"names": _parse_column_names(F.col("header"))})
        types = _infer_types(
            join_layouts(files.data_lines(), files, layouts), layouts.frame
        )
        if not types:
            raise ValueError(f"no header in {input_dir} names a column")
        log.info("columns of %s: %s", input_dir, types)

        positions = F.transform(
            F.lit(list(types)), lambda name: F.array_position("names", name).cast("int")
        )
        lines = join_layouts(
            files.data_lines(),
            files,
            materialize(layouts.frame.select("file", positions.alias("places"))),
        )
        fields = (
            cells.get_field_at(F.col("cells"), F.col("places")[i])
            for i in range(len(types))
        )
        typed_cols = (
            text if dtype == "string" else _TYPE_PARSERS[dtype](text)
            for text, dtype in zip(fields, types.values())
        )
        df = (
            lines.withColumn("cells", cells.split_csv_line(F.col("line")))
            .select(*typed_cols)
            .toDF(*types)
        )
        FolderTable(spark, output_path, df.schema).write(df, "overwrite")
    return filesystem.load(spark, spark.read.format("parquet"), output_path)


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column's type, row count, null count and exact distinct count in a single scan."""

    def cast_to_string(name: str, dtype: str) -> Column:
        # Adding zero normalises -0.0 to 0.0, so they count as one value.
        return (
            F.col(quote_identifier(name)) + 0.0
            if dtype == "double"
            else F.col(quote_identifier(name))
        ).cast("string")

    values = df.select(
        F.posexplode(F.array(*(cast_to_string(*column) for column in df.dtypes))).alias(
            "place", "value"
        )
    )
    counts = (
        values.groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_values"),
        )
    )
    columns = df.sparkSession.tvf.posexplode(F.lit(list(map(list, df.dtypes)))).select(
        F.col("pos").alias("place"),
        F.col("col")[0].alias("column_name"),
        F.col("col")[1].alias("inferred_type"),
    )
    return columns.join(counts, "place", "left").drop("place").fillna(0)
