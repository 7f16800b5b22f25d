"""Line tables: a directory of text files represented as rows of ``file_path``, ``line_no`` and ``line_text``.

Snapshots store CSV directories in this format, and file validation uses it because it records each line's
location. The first line of each file is its header.
"""

import posixpath
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats import filesystem
from airstats.filesystem import ManagedDirectory
from airstats.functions.cells import is_blank
from airstats.sources.file_sets import (
    FileSet,
    number_rows,
    relative_path,
    percent_decode,
)
from airstats.task_files import publish_file
from airstats.workspace import create_scratch_folder

LINES_PER_CHUNK = 200_000

# Precedes the chunk number in a file name. Any % in the original name is escaped.
_CHUNK_MARKER = "%%"


def is_header() -> Column:
    """Check whether a line table row is its file's header."""
    return F.col("line_no") == 1


def is_data_line() -> Column:
    """Check whether a line table row is neither a header nor blank."""
    return ~is_header() & ~is_blank(F.col("line_text"))


def _with_line_numbers(lines: DataFrame, folder: str, output_col: str) -> DataFrame:
    file_path = relative_path(lines.sparkSession, folder, F.col("file")).alias(
        "file_path"
    )
    return number_rows(lines, output_col, per_file=True).select(
        file_path, output_col, F.col("line").alias("line_text")
    )


def read_line_table(
    spark: SparkSession, folder: str, *, everything: bool = True
) -> DataFrame:
    """Read ``folder`` recursively as a line table. With ``everything=False``, read only the transform's input files."""
    return _with_line_numbers(
        FileSet(spark, folder, everything).lines(), folder, "line_no"
    )


def nonblank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-blank lines of all files under ``folder``, numbered consecutively per file in ``position``."""
    return _with_line_numbers(
        FileSet(spark, folder, everything=True).nonblank_lines(), folder, "position"
    )


def _chunk_path(file_path: str, chunk: int) -> str:
    """Build a chunk's output path, escaping it where needed to prevent path traversal and let Hadoop open it."""

    def escape(segment: str, extra_chars: str = "") -> str:
        return re.sub(
            rf"[%:\\\x00-\x1f{extra_chars}]",
            lambda match: f"%{ord(match[0]):02X}",
            segment,
        )

    *folders, name = file_path.split("/")
    stem, dot, suffix = (
        escape(name).rpartition(".") if "." in name else (escape(name), "", "")
    )
    # Escape dots in directory names and mark extensionless data files, so file and directory paths can't collide.
    marker = (
        f"{_CHUNK_MARKER}{chunk + 1}"
        if chunk or not (suffix or name.startswith("_"))
        else ""
    )
    return posixpath.join(
        *(escape(folder, ".") or _CHUNK_MARKER for folder in folders),
        stem + marker + dot + suffix,
    )


def original_path(path: Column) -> Column:
    """Recover the original ``file_path`` from a relative ``path`` written by :func:`unpack_lines`."""
    return percent_decode(F.regexp_replace(path, f"{_CHUNK_MARKER}[0-9]*", ""))


def restore_original_lines(chunked_lines: DataFrame) -> DataFrame:
    """Reassemble the chunked files in an unpacked directory's line table, preserving line order."""
    chunk = F.coalesce(
        F.regexp_extract("file_path", f"{_CHUNK_MARKER}([0-9]+)", 1).try_cast("long")
        - 1,
        F.lit(0),
    )
    return chunked_lines.filter((chunk == 0) | ~is_header()).select(
        original_path(F.col("file_path")).alias("file_path"),
        (F.shiftleft(chunk, 32) + F.col("line_no")).alias("line_no"),
        "line_text",
    )


def _write_chunks(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(col.to_numpy(zero_copy_only=False) for col in batch.columns))
    )
    for (file_path, chunk), lines in groupby(rows, itemgetter(0, 1)):
        with publish_file(
            f"{folder_uri}/{quote(_chunk_path(file_path, chunk))}"
        ) as file:
            for *_, text in lines:
                file.write(text)
        yield pa.record_batch({"file_path": [file_path]})


def unpack_lines(
    lines: DataFrame, lines_per_piece: int | None = LINES_PER_CHUNK
) -> ManagedDirectory:
    """Write a line table as files in a new scratch directory and return that directory. See :func:`write_lines`."""
    folder = create_scratch_folder(lines.sparkSession, "files")
    write_lines(lines, folder.path, lines_per_piece)
    return folder


def write_lines(
    lines: DataFrame, folder: str, lines_per_piece: int | None = LINES_PER_CHUNK
) -> None:
    """Add the files in a line table to ``folder``, preserving file names and line content.

    Tasks write the files under their final names. Files longer than ``lines_per_piece`` are split into chunks that
    each repeat the header, so no single task has to write a large file. A missing header is written as an empty line.
    """
    chunk = (
        F.abs(F.floor(F.col("line_no") / lines_per_piece))
        if lines_per_piece
        else F.lit(0)
    )
    lines = lines.withColumn("piece", chunk)
    file_chunks = lines.groupBy("file_path").agg(
        F.collect_set("piece").alias("pieces"),
        F.max(F.when(is_header(), F.col("line_text"))).alias("header"),
    )
    headers = file_chunks.select(
        "file_path",
        F.explode("pieces").alias("piece"),
        F.col("header").alias("line_text"),
    )
    (
        headers.unionByName(lines.filter(~is_header()), allowMissingColumns=True)
        .repartition("file_path", "piece")
        .sortWithinPartitions("file_path", "piece", F.col("line_no").asc_nulls_first())
        .select(
            "file_path",
            "piece",
            F.concat_ws("", "line_text", F.lit("\n")).cast("binary").alias("text"),
        )
        .mapInArrow(
            partial(
                _write_chunks, folder_uri=filesystem.uri(lines.sparkSession, folder)
            ),
            "file_path string",
        )
        .write.format("noop")
        .mode("append")
        .save()
    )
