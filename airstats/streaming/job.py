"""Checkpointing and exactly-once output shared by all streaming jobs.

Flights can be reported months late, so no job uses an event-time watermark, which would drop them.
All state is stored in externally readable tables, and each batch updates only the affected partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airstats.session import listing_settings, using_settings
from airstats.sinks.batch_log import LogScope
from airstats.sinks.tables import FolderTable, Partitioning
from airstats.sources.streams import DEFAULT_FILES_PER_BATCH, read_parquet_stream
from airstats.workspace import Stored, scratch_scope, materialize


@dataclass(frozen=True)
class MicroBatch(Stored):
    """A materialized micro-batch. ``extent`` holds the state partitions and key range that its rows cover."""

    extent: LogScope


def merge_aggregates(
    table: FolderTable,
    changes: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Merge a batch's ``changes`` into an aggregate table with one row per key. Replaying a batch is a no-op."""

    def reaggregate(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.select(*incoming.columns).unionByName(incoming)
        return (
            combined.groupBy(*keys)
            .agg(*aggregates)
            .withColumns(dict(derived_columns or {}))
        )

    table.merge_once(changes, reaggregate, f"batch-{batch_id}")


@dataclass
class StreamJob(ABC):
    """A streaming job whose checkpoint and tables share one ``output`` folder and must be kept together.

    Restarting with the same folder resumes from the checkpoint without losing or duplicating input.
    """

    # Input columns required by the job.
    input_schema: ClassVar[StructType]

    # Partitioning of the state that the job keeps for prepared rows, if any.
    partitioning: ClassVar[Partitioning | None] = None

    spark: SparkSession
    output: str

    def watch(
        self, folder: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
    ) -> DataFrame:
        """Return the job's input as a stream of the files that land in ``folder``."""
        return read_parquet_stream(
            self.spark, folder, self.input_schema, files_per_batch
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that select what the job needs from its input."""
        return stream

    @abstractmethod
    def apply(self, batch: MicroBatch, batch_id: int) -> None:
        """Write a batch of prepared rows to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def store_batch(
        self, df: DataFrame, partitioning: Partitioning | None = None
    ) -> MicroBatch:
        """Materialize ``df``, collecting its partitions and key range in the same pass.

        The result is read with the job's own session because the stream's session disables adaptive query
        execution, and therefore skew handling.
        """
        partitioning = partitioning or self.partitioning
        if partitioning is None:
            return MicroBatch(
                **vars(materialize(df, session=self.spark)), extent=LogScope([])
            )
        key = partitioning.sorted_by
        range_filter = (
            F.format_string(f"{key} BETWEEN %s AND %s", F.min(key), F.max(key))
            if key
            else F.lit("true")
        )
        # Wrap the value in an array so that collect_set keeps the null partition.
        materialized = materialize(
            df,
            self.spark,
            partitions=F.collect_set(F.array(partitioning.column())),
            condition=range_filter,
        )
        partitions = [value for (value,) in materialized.metrics["partitions"]]
        return MicroBatch(
            **vars(materialized),
            extent=LogScope(partitions, materialized.metrics["condition"]),
        )

    def take(self, df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of prepared rows, unless it is empty."""
        batch = self.store_batch(df)
        if batch.rows:
            self.apply(batch, batch_id)

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.take(df, batch_id)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``); if omitted, process available input and stop.

        ``stream`` comes from :meth:`watch`, or from any other replayable source with the same columns.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with using_settings(self.spark, listing_settings(self.spark)):
            return (
                self.prepare(stream)
                .writeStream.option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(self._on_batch)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream).awaitTermination()
