"""Direct file I/O from Spark tasks, on storage shared by all executors.

Paths are absolute URIs, as returned by :func:`airstats.filesystem.uri`.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

from airstats import filesystem

_BUFFER_BYTES = 1024 * 1024


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Normalize the URI for Arrow: Hadoop leaves non-ASCII characters unescaped and also uses s3a/s3n for S3.
    try:
        return fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", quote(uri, safe="/:@%"))
        )
    except (ArrowException, OSError) as error:
        raise OSError(f"Arrow can't reach {uri}") from error


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise if it is not empty, since files are never overwritten."""
    if filesystem.names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = filesystem.uri(spark, folder)
    arrow_fs, path = _resolve_filesystem(uri)
    arrow_fs.create_dir(path)
    return uri


def open_file(uri: str) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    arrow_fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(arrow_fs.open_input_file(path), _BUFFER_BYTES)


def open_stream(uri: str) -> BinaryIO:
    """Open a file for sequential reads, decompressing it based on its extension."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_stream(path)


@contextmanager
def publish_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``uri`` once it is complete.

    A lost task leaves at most a hidden temporary file. All attempts of a task write the same bytes, so any may commit.
    """
    arrow_fs, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/{filesystem.DRAFT_SUFFIX}-{uuid4().hex}"
    arrow_fs.create_dir(folder)
    try:
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        if not arrow_fs.get_file_info(path).is_file:
            arrow_fs.move(temp_path, path)
    finally:
        if arrow_fs.get_file_info(temp_path).is_file:
            arrow_fs.delete_file(temp_path)
