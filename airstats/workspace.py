"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are materialized there as Parquet. Unlike cached blocks, they survive executor loss.
Their size is estimated during the write and determines whether they can be broadcast.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from airstats.filesystem import ManagedDirectory
from airstats.schemas import quote_identifier

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES_SETTING = "spark.airstats.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Estimated in-memory size of one field, excluding variable-length data.
FIELD_BYTES = 16

# Stack of active scopes and their folders, innermost last.
_scopes: ContextVar[tuple[list[ManagedDirectory], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airstats-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they don't accumulate in long-running loops."""
    folders: list[ManagedDirectory] = []
    token = _scopes.set((*_scopes.get(), folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    """Create an empty subfolder of the shared folder. It is deleted when its scope or the application exits."""
    folder = ManagedDirectory(spark, get_shared_folder(spark), f"airstats-{label}")
    folder.remove_at_exit()
    if scopes := _scopes.get():
        scopes[-1].append(folder)
    return folder


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path ending in ``name`` inside a new scratch folder."""
    return f"{create_scratch_folder(spark, name).path}/{name}"


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether an uncompressed size is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized in scratch space, with the metrics collected during the write.

    When used as a context manager, its files are deleted on exit.
    """

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]
    folder: ManagedDirectory

    def __enter__(self) -> "Stored":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    @property
    def small(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return can_broadcast(self.frame.sparkSession, self.size)

    def reduced_to(self, frame: DataFrame) -> "Stored":
        """Wrap a derived ``frame``, reusing the size estimate. It must have no more rows and a similar row width."""
        return replace(self, frame=frame)

    def discard(self) -> None:
        """Delete the underlying files. ``frame`` can't be read afterwards."""
        self.folder.remove()


def promote_to_parent_scope(stored: Stored) -> Stored:
    """Detach a result from the current scope so that it outlives it. The parent scope, if any, takes ownership."""
    *outer_scopes, current_scope = _scopes.get()
    current_scope.remove(stored.folder)
    if outer_scopes:
        outer_scopes[-1].append(stored.folder)
    return stored


def _estimate_variable_bytes(field: StructField) -> Column:
    column = F.col(quote_identifier(field.name))
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(column)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.array_size(column).cast("long") * 8
    return F.octet_length(F.to_json(column))


def _estimate_row_bytes(frame: DataFrame) -> Column:
    variable_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    lengths = (
        _estimate_variable_bytes(field)
        for field in frame.schema
        if isinstance(field.dataType, variable_types)
    )
    fixed_bytes = F.lit(FIELD_BYTES * len(frame.columns)).cast("long")
    return sum((F.coalesce(length, F.lit(0)) for length in lengths), fixed_bytes)


def materialize(
    frame: DataFrame, session: SparkSession | None = None, **metrics: Column
) -> Stored:
    """Write ``frame`` to scratch space and read it back, truncating its lineage.

    ``metrics`` are aggregates to evaluate in the same pass. If given, ``session`` is used to read the result
    instead of the DataFrame's own session.
    """
    spark = session or frame.sparkSession
    folder = create_scratch_folder(spark, "stored")
    path = f"{folder.path}/rows"
    observation = Observation()
    metric_exprs = {
        "_rows": F.count(F.lit(1)),
        "_size": F.sum(_estimate_row_bytes(frame)),
        **metrics,
    }
    frame.observe(
        observation, *(column.alias(name) for name, column in metric_exprs.items())
    ).write.parquet(path)
    metric_values = dict(observation.get)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    return Stored(
        materialized_df,
        metric_values.pop("_rows"),
        metric_values.pop("_size") or 0,
        metric_values,
        folder,
    )
