import pyarrow as pa
from pyspark.sql import functions as F

from airstats.llm.batches import slice_text_batches
from airstats.llm.corpus import deduplicate_by_id
from airstats.llm.numbering import with_offsets
from tests.llm.support import frame
from tests.support import assert_rows


def test_deduplicate_by_id_keeps_one_row_when_rows_differ(spark, join_strategy):
    rows = [("a", 1), ("b", 1), ("a", 1), ("c", 2), ("d", None)]
    docs = frame(spark, rows, text=pa.string(), doc_id=pa.int64()).withColumn(
        "map", F.create_map("key", "hash")
    )
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("text", "doc_id"), [("b", 1), ("c", 2)])


def test_offsets_are_contiguous_within_each_group(spark, join_strategy):
    df = spark.range(500).select(
        "id",
        (F.col("id") % 7 == 0).alias("group"),
        (F.col("id") % 5 + 1).alias("length"),
    )
    end_offsets = {True: 0, False: 0}
    for row in (
        with_offsets(df, "id", F.col("length"), "start", ["group"])
        .orderBy("start")
        .collect()
    ):
        assert row.start == end_offsets[row.group]
        end_offsets[row.group] += row.length
    assert sum(end_offsets.values()) == 1500


def test_slice_text_batches_does_not_split_texts():
    texts = ["", "a" * 25, "bb", "", "c" * 8, "d"]
    batches = [
        pa.record_batch({"text": texts}),
        pa.record_batch({"text": pa.array([], pa.string())}),
    ]
    slices = [
        batch["text"].to_pylist() for batch in slice_text_batches(batches, size=10)
    ]
    assert len(slices) > 1 and sum(slices, []) == texts
