"""Read the header of each file in a file set and derive its column layout."""

import io
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.sources.file_sets import FileSet, is_first_line
from airstats.task_files import open_stream
from airstats.workspace import Stored, materialize

# File extensions for which Arrow and Hadoop are known to return identical bytes.
_DIRECT_READ_SUFFIXES = (".csv", ".txt", ".gz", ".bz2")


def _read_first_line(uri: str) -> str | None:
    """Return a file's first line, or None if its codec, file system or credentials are available only to Hadoop."""
    if not uri.endswith(_DIRECT_READ_SUFFIXES):
        return None
    try:
        with io.TextIOWrapper(
            open_stream(uri), encoding="utf-8-sig", errors="replace"
        ) as reader:
            return reader.readline().removesuffix("\n")
    except (pa.ArrowException, OSError):
        return None


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "header",
            pa.array(map(_read_first_line, batch["file"].to_pylist()), pa.string()),
        )


def read_layouts(
    files: FileSet, columns: Mapping[str, Column], **metrics: Column
) -> Stored:
    """Return one row per ``file`` (URI) with its ``header`` and the derived ``columns``. Raises if there are no files.

    The header is always the first line, even if blank. Tasks read only the start of each file, so the cost scales
    with file count rather than file size. Files that Arrow can't open fall back to a Spark scan, which fails if
    Spark can't open them either.
    """

    def build_layouts(headers: DataFrame) -> Stored:
        return materialize(
            headers.withColumns(dict(columns)),
            unread=F.count_if(F.isnull("header")),
            **metrics,
        )

    layouts = build_layouts(
        files.listing.select("file").mapInArrow(
            _read_headers, "file string, header string"
        )
    )
    if not layouts.rows:
        raise FileNotFoundError(f"no CSV file with any content in {files.source}")
    if not layouts.metrics["unread"]:
        return layouts
    with layouts:
        # Safe to collect: Spark's file index also lives on the driver and holds more data per file.
        unread_paths = [
            unquote(row.file)
            for row in layouts.frame.filter(F.isnull("header")).select("file").collect()
        ]
        fallback_headers = (
            FileSet(files.spark, unread_paths)
            .lines()
            .filter(is_first_line())
            .select("file", "line")
        )
        return build_layouts(
            layouts.frame.filter(F.isnotnull("header"))
            .select("file", "header")
            .union(fallback_headers)
        )
