"""Streaming deduplication of records and messages, no matter how late a duplicate arrives."""

from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from airstats.schemas import schema_of
from airstats.sinks.batch_log import KeyedLog
from airstats.sinks.tables import by_id_range
from airstats.streaming.job import StreamJob

_BITMAP_PARTITIONING = by_id_range("_word", partitions=256)
_SEEN_SCHEMA = schema_of(_word=LongType(), _bits=LongType())


class DeduplicatingJob(StreamJob):
    """A job that processes each row once, in the first batch that contains it.

    ``output``/seen tracks every id in a bitmap with 64 consecutive ids per word. This state never expires, so there
    is no lateness limit. Ids are assigned sequentially, and each batch reads only the id ranges that it contains.
    """

    # Deduplication key in the prepared rows.
    id_column: ClassVar[str]

    @cached_property
    def seen(self) -> KeyedLog:
        return KeyedLog(
            self.spark,
            f"{self.output}/seen",
            _SEEN_SCHEMA,
            ["_word"],
            _BITMAP_PARTITIONING,
        )

    def take(self, df: DataFrame, batch_id: int) -> None:
        batch = self.store_batch(
            df.withColumn("_word", F.shiftright(self.id_column, 6)),
            _BITMAP_PARTITIONING,
        )
        bitmask = F.expr(f"shiftleft(1L, int({self.id_column} & 63))")
        seen_by_word = self.seen.versions_before(batch_id, batch.extent).groupBy(
            "_word"
        )
        joined = batch.frame.distinct().join(
            seen_by_word.agg(F.bit_or("_bits").alias("_bits")), "_word", "left"
        )
        unseen = self.store_batch(
            joined.fillna({"_bits": 0}).filter(bitmask.bitwiseAND(F.col("_bits")) == 0)
        )
        if unseen.rows:
            self.apply(unseen.reduced_to(unseen.frame.select(*df.columns)), batch_id)
            updated_words = unseen.frame.groupBy("_word").agg(
                F.bit_or(bitmask.bitwiseOR(F.col("_bits"))).alias("_bits")
            )
            self.seen.append(updated_words, batch_id)
