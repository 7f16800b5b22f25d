"""File system utilities that use the session's Hadoop configuration to support any path Spark can read."""

import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from airstats.session import listing_settings, using_settings

# Name prefix for the library's uncommitted temporary files.
DRAFT_SUFFIX = ".draft"

# File names that Spark's readers skip, and the subset that holds writer metadata rather than data.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(?:started|committed)_[0-9]+"
    r"|\..*\.crc|\.DS_Store|\.(?:spark-staging|draft)-[0-9a-f-]+"
)


def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path_class(spark)(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def existing(spark: SparkSession, folder: str, entries: Iterable[str]) -> list[str]:
    """Return the paths of the ``entries`` that exist in ``folder``, without listing the directory."""
    path_cls, (fs, _) = _path_class(spark), _resolve(spark, folder)
    return [
        f"{folder}/{entry}"
        for entry in entries
        if fs.exists(path_cls(f"{folder}/{entry}"))
    ]


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as the absolute, percent-encoded URI that Spark reports in ``_metadata.file_path``."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        _path_class(spark)(fs.makeQualified(hadoop_path).toString())
        .toUri()
        .toString()
        .rstrip("/")
    )


def validate_output_path(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ``ValueError`` if ``output`` equals or contains an input path, which an overwrite would delete."""
    prefix = f"{uri(spark, output)}/"
    for path in inputs:
        if f"{uri(spark, path)}/".startswith(prefix):
            raise ValueError(
                f"replacing the output {output} would destroy the input {path}"
            )


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat paths as glob patterns."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def load(spark: SparkSession, reader: DataFrameReader, *paths: str) -> DataFrame:
    """Load files or directories with ``reader``, without glob expansion."""
    with using_settings(spark, listing_settings(spark)):
        return reader.load([escape_glob(path) for path in paths])


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in ``folder``."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entry_names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in entry_names if not is_hidden(name))


def find(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths under ``folder`` that match the glob ``pattern``."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip a file based on its name, even when given its path explicitly."""
    return bool(_HIDDEN_FILE_PATTERN.fullmatch(posixpath.basename(path)))


def hidden_files(spark: SparkSession, path: str, *, below: bool) -> dict[str, int]:
    """Return the URIs and sizes of the data files Spark skips at ``path``, recursing if ``below`` is true.

    Hadoop filters for hidden names in the JVM, so other files add no Python overhead.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.isFile(hadoop_path):
        entries = [fs.getFileStatus(hadoop_path)]
    else:
        entries = list(
            fs.listStatus(
                hadoop_path,
                spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter("[_.]*"),
            )
        )
        dir_glob = f"{escape_glob(path)}/[!_.]*"
        while below and fs.globStatus(_path_class(spark)(f"{dir_glob}/*")):
            entries += fs.globStatus(_path_class(spark)(f"{dir_glob}/[_.]*"))
            dir_glob += "/[!_.]*"
    entries, file_sizes = [
        entry for entry in entries if is_hidden(entry.getPath().getName())
    ], {}
    while entries:
        entry = entries.pop()
        if _METADATA_FILE_PATTERN.fullmatch(entry.getPath().getName()):
            continue
        if entry.isFile():
            file_sizes[uri(spark, entry.getPath().toString())] = entry.getLen()
        elif below:
            entries += fs.listStatus(entry.getPath())
    return file_sizes


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file or manifest."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories if they don't exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, destinations: Mapping[str, str]) -> None:
    """Move files or directories within one file system, failing if a destination already exists."""
    if not destinations:
        return
    path_cls, (fs, _) = _path_class(spark), _resolve(spark, next(iter(destinations)))
    for parent in set(map(posixpath.dirname, destinations.values())):
        fs.mkdirs(path_cls(parent))
    for source, destination in destinations.items():
        dst_path = path_cls(destination)
        if fs.exists(dst_path):
            raise FileExistsError(destination)
        if not fs.rename(path_cls(source), dst_path):
            raise OSError(f"could not move {source} to {destination}")


def _rename_with_overwrite(spark: SparkSession, source: str, destination: str) -> None:
    (fs, src_path), (_, dst_path) = _resolve(spark, source), _resolve(
        spark, destination
    )
    if fs.isDirectory(dst_path):
        raise IsADirectoryError(destination)
    if fs.getUri().getScheme() == "file":
        # Move the source's checksum file only to replace an existing one, so no new .crc sidecar is created.
        raw_fs = fs.getRawFileSystem()
        moved = raw_fs.rename(src_path, dst_path)
        if moved and raw_fs.exists(fs.getChecksumFile(dst_path)):
            moved = raw_fs.rename(
                fs.getChecksumFile(src_path), fs.getChecksumFile(dst_path)
            )
        if not moved:
            raise OSError(f"could not move {source} to {destination}")
    else:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            src_path, dst_path, rename_options
        )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary file path, then overwrite ``path`` with that file only if the block succeeds."""
    with ManagedDirectory(spark, posixpath.dirname(path), DRAFT_SUFFIX) as temp_dir:
        yield f"{temp_dir}/file"
        _rename_with_overwrite(spark, f"{temp_dir}/file", path)


class ManagedDirectory:
    """A new, uniquely named directory. The library never deletes anything other than these directories.

    As a context manager, it returns its path on entry and deletes the directory on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _resolve(spark, self.path)
        if not self._system.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Delete the directory and its contents when the application exits."""
        self._system.deleteOnExit(self._location)
