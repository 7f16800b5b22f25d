"""Append-only streaming tables, where the cost of a micro-batch scales with batch size rather than table history."""

import posixpath
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from airstats.operators.ranking import max_row_per_key
from airstats.schemas import extend_schema
from airstats.sinks.tables import FolderTable, Partitioning

# A partition is compacted when this many writes have added files to it.
MAX_WRITES = 16

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID = re.compile(r"part-[0-9]+-([0-9a-f-]{36})[^/]*$")


@dataclass(frozen=True)
class LogScope:
    """The subset of a log that a batch reads: the rows in ``partitions`` that match ``condition``."""

    partitions: Sequence[object]
    condition: str = "true"


class BatchLog:
    """A table at ``path`` partitioned by micro-batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = FolderTable(
            spark, path, extend_schema(schema, batch=LongType()), split_by="batch"
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` to the partition for ``batch_id``, replacing any previous output."""
        self._table.overwrite_partitions(rows.withColumn("batch", F.lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        return self._table.read().drop("batch")


class KeyedLog:
    """A merge-on-read table that upserts by appending row versions. For each key, the latest batch wins.

    A batch lists and reads only the partitions it requests, and rewrites only those due for compaction.
    Replays are idempotent: a batch never sees its own output, so it recomputes the same rows, and duplicates
    are removed on read. A key must always map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partitioning: Partitioning,
    ):
        self.keys = keys
        self._table = FolderTable(
            spark, path, extend_schema(schema, batch=LongType()), partitioning
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.latest(self._table.read())

    def latest(self, versions: DataFrame) -> DataFrame:
        """Deduplicate row versions, such as those from :meth:`versions_before`, keeping the latest per key."""
        return max_row_per_key(versions, self.keys, ["batch"]).drop("batch")

    def versions_before(self, batch_id: int, extent: LogScope) -> DataFrame:
        """Return the rows in ``extent`` from earlier batches, with their ``batch`` column. Some may be superseded."""
        self._table.recover()
        is_prior_batch = F.col("batch") < batch_id
        versions = self._table.read_partitions(extent.partitions)
        if partitions_to_compact := self._crowded(versions.inputFiles()):
            committed_versions = self._table.read_partitions(
                partitions_to_compact
            ).filter(is_prior_batch)
            self._table.replace(
                max_row_per_key(committed_versions, self.keys, ["batch"])
            )
            versions = self._table.read_partitions(extent.partitions)
        return versions.filter(is_prior_batch).filter(extent.condition)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by appending them as new versions tagged with ``batch_id``."""
        self._table.write(rows.withColumn("batch", F.lit(batch_id)), "append")

    def _crowded(self, files: Sequence[str]) -> list[str | None]:
        partition_writes = {
            (posixpath.basename(posixpath.dirname(file)), _WRITE_ID.search(file)[1])
            for file in files
        }
        write_counts = Counter(partition_dir for partition_dir, _ in partition_writes)
        return [
            self._table.partitioning.value_of(partition_dir)
            for partition_dir, count in write_counts.items()
            if count >= MAX_WRITES
        ]
