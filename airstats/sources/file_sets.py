"""Input file selection, listing and line-level reading."""

import codecs
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import filterfalse
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from airstats import filesystem
from airstats.functions.cells import is_blank
from airstats.operators.joins import lookup_join
from airstats.schemas import DATE_FORMAT
from airstats.session import estimate_size_bytes, clone_session
from airstats.task_files import open_file
from airstats.workspace import materialize

CSV_SUFFIX = ".csv"

# CSV options shared by all files: header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# File extensions that Hadoop maps to a compression codec.
_COMPRESSED_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
_CHUNK_BYTES = 4 * 1024 * 1024


def file_uri() -> Column:
    """Return the URI of a scanned row's source file."""
    return F.col("_metadata.file_path")


def relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a file ``uri`` to a decoded path relative to ``folder``."""
    return percent_decode(F.substr(uri, F.lit(len(filesystem.uri(spark, folder)) + 2)))


def percent_decode(text: Column) -> Column:
    """Decode the %XX escapes in ``text``, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def is_selected(path: Column) -> Column:
    """Check whether a relative path is a transform input: a top-level file ending in .csv (case-sensitive)."""
    return ~path.contains("/") & path.endswith(CSV_SUFFIX)


def from_selected_file(spark: SparkSession, folder: str) -> Column:
    """Check whether a scanned row comes from a top-level .csv file in ``folder``.

    Spark prunes files with this predicate but also re-evaluates it per row, so it avoids slicing or decoding the URI.
    """
    top_level_uri = F.concat(
        F.lit(f"{filesystem.uri(spark, folder)}/"), "_metadata.file_name"
    )
    return (file_uri() == top_level_uri) & file_uri().endswith(CSV_SUFFIX)


def with_places(scan: DataFrame) -> DataFrame:
    """Add position columns: ``file`` (URI), ``_split`` (split offset) and ``_serial`` (row index within the task)."""
    index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    metadata = (
        file_uri().alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        index.alias("_serial"),
    )
    return scan.select(*metadata, "*")


def is_first_line() -> Column:
    """Check whether a row from :meth:`FileSet.lines` is the first line of its file."""
    return (F.col("_split") == 0) & (F.col("_serial") == 0)


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that start within each split, matching the behavior of Spark's text source."""
    for uri, start, end in (
        split.values() for batch in batches for split in batch.to_pylist()
    ):
        with open_file(uri) as file:
            if start:
                file.seek(start - 1)
                file.readline()
            elif file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
                file.seek(0)
            row_index = 0
            while file.tell() < end and (
                chunk := file.read(min(_CHUNK_BYTES, end - file.tell()))
            ):
                lines = (
                    chunk if chunk.endswith(b"\n") else chunk + file.readline()
                ).splitlines()
                row_indices = range(row_index, row_index := row_index + len(lines))
                metadata = {
                    "file": [uri] * len(lines),
                    "_split": [start] * len(lines),
                    "_serial": row_indices,
                }
                yield pa.record_batch({**metadata, "line": lines})


@dataclass(frozen=True)
class FileSet:
    """An explicit file list, a directory's top-level .csv files, or (with ``everything``) all files under a path.

    Spark's readers skip hidden files, whose names start with ``_`` or ``.``. The set includes them unless they
    are writer metadata, and reads them on the executors through Arrow.
    """

    spark: SparkSession
    source: str | Sequence[str]
    everything: bool = False

    @cached_property
    def hidden(self) -> dict[str, int]:
        """Mapping of URI to size in bytes for the hidden files that Spark's readers skip."""
        paths = (
            [self.source]
            if isinstance(self.source, str)
            else filter(filesystem.is_hidden, self.source)
        )
        sizes = reduce(
            dict.__or__,
            (
                filesystem.hidden_files(self.spark, p, below=self.everything)
                for p in paths
            ),
            {},
        )
        return {
            uri: length
            for uri, length in sizes.items()
            if not self._selects or uri.endswith(CSV_SUFFIX)
        }

    @property
    def _selects(self) -> bool:
        return isinstance(self.source, str) and not self.everything

    def _scans(self, reader: DataFrameReader) -> list[DataFrame]:
        """Return at most one scan, covering the non-hidden files. Unselected files are pruned at planning time."""
        paths = (
            [self.source]
            if isinstance(self.source, str)
            else list(filterfalse(filesystem.is_hidden, self.source))
        )
        if not paths:
            return []
        # Recursive lookup disables partition discovery on subdirectories such as year=2019.
        scan = filesystem.load(
            self.spark, reader.option("recursiveFileLookup", "true"), *paths
        )
        return [
            (
                scan.filter(from_selected_file(self.spark, self.source))
                if self._selects
                else scan
            )
        ]

    def _united(self, dfs: Sequence[DataFrame], **types: str) -> DataFrame:
        """Union zero or more DataFrames, binding the result to this file set's session."""
        empty = self.spark.sql(
            f"SELECT {', '.join(f'{dtype}(NULL) {name}' for name, dtype in types.items())} LIMIT 0"
        )
        return reduce(DataFrame.union, dfs, empty)

    @cached_property
    def listing(self) -> DataFrame:
        """The ``file`` (URI) and ``length`` of every non-empty file."""
        dfs = [
            scan.select(file_uri(), "length")
            for scan in self._scans(self.spark.read.format("binaryFile"))
        ]
        if nonempty_hidden_files := [item for item in self.hidden.items() if item[1]]:
            dfs.append(
                self.spark.createDataFrame(
                    nonempty_hidden_files, "file string, length long"
                )
            )
        return self._united(dfs, file="string", length="bigint")

    def paths(self) -> list[str]:
        """Return the sorted paths of all non-empty files."""
        return sorted(unquote(row.file) for row in self.listing.collect())

    def lines(self) -> DataFrame:
        """Read every ``line`` of every file, including blank lines, with the position columns of :func:`with_places`.

        The file open cost is set to the full split size so that each split gets its own task. ``_serial`` is
        then the line index within a split, which identifies the first line without a shuffle.
        """
        sql_conf = self.spark._jsparkSession.sessionState().conf()
        split_bytes = sql_conf.filesMaxPartitionBytes()
        conf = {
            "spark.sql.files.openCostInBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        }
        session = clone_session(self.spark, conf)
        scans = self._scans(session.read.format("text"))
        for scan in scans:
            # The high open cost also stops Spark from shrinking splits to use idle cores, so size them here.
            bytes_per_core = (
                estimate_size_bytes(scan) // self.spark.sparkContext.defaultParallelism
            )
            target_split_bytes = min(
                split_bytes, max(sql_conf.filesOpenCostInBytes(), bytes_per_core)
            )
            session.conf.set(
                "spark.sql.files.maxPartitionBytes", str(target_split_bytes)
            )
        dfs = list(map(with_places, scans))
        if any(self.hidden.values()):
            dfs.append(self._hidden_lines(split_bytes))
        return self._united(
            dfs, file="string", _split="bigint", _serial="bigint", line="string"
        )

    def data_lines(self) -> DataFrame:
        """Return ``file`` and ``line`` for all lines except headers and blank lines."""
        return (
            self.lines()
            .filter(~is_first_line() & ~is_blank(F.col("line")))
            .select("file", "line")
        )

    def nonblank_lines(self) -> DataFrame:
        """Like :meth:`lines`, but drop blank lines and renumber the rest."""
        return (
            self.lines()
            .filter(~is_blank(F.col("line")))
            .withColumn("_serial", F.monotonically_increasing_id())
        )

    def _hidden_lines(self, split_bytes: int) -> DataFrame:
        if paths := [
            unquote(uri) for uri in self.hidden if uri.endswith(_COMPRESSED_SUFFIXES)
        ]:
            raise ValueError(
                f"compressed files can't be read under names that start with _ or .: {', '.join(paths)}"
            )
        splits = [
            (uri, start, min(start + split_bytes, length))
            for uri, length in self.hidden.items()
            for start in range(0, length, split_bytes)
        ]
        return (
            self.spark.createDataFrame(splits, "file string, start long, end long")
            .repartition(len(splits), "file", "start")
            .mapInArrow(
                _read_splits, "file string, _split long, _serial long, line binary"
            )
            .withColumn("line", F.col("line").cast("string"))
        )


def number_rows(df: DataFrame, output_col: str, *, per_file: bool) -> DataFrame:
    """Convert :func:`with_places` positions to 1-based row numbers, per file or globally in file name order.

    The running total covers only per-split row counts, so no file has to go through a single task. The input is
    materialized first, because a second scan may split the files differently if executors were added or removed.
    """
    keys = ["file", "_split"]
    rows = materialize(df).frame
    splits = rows.groupBy(*keys).agg(
        F.max("_serial").alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    window = (
        Window.partitionBy("file").orderBy("_split")
        if per_file
        else Window.orderBy(*keys)
    )
    offsets = materialize(
        splits.select(
            *keys, (F.sum("_rows").over(window) - F.col("_last")).alias("_shift")
        )
    )
    row_number = (F.col("_serial") + F.col("_shift")).alias(output_col)
    return lookup_join(rows, offsets, keys).select(
        "file", row_number, *df.drop(*keys, "_serial").columns
    )
