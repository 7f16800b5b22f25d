"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last preserve
the columns of ``docs``. Each result is materialized as Parquet, so no stage is recomputed and losing an executor
only affects its running tasks.

The filtering and mixing stages drop rows with a null ``doc_id`` and deduplicate on ``doc_id``. Null text is treated
as empty, extra columns pass through regardless of their names, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airstats.llm import queries
from airstats.llm.corpus import materialise_and_clean_up
from airstats.llm.exact_dedup import drop_exact_duplicates
from airstats.llm.mixing import mix_sources, round_robin_weights
from airstats.llm.near_dedup import Likeness, drop_near_copies
from airstats.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``docs`` and the labels in ``sf_dir``."""
    return drop_toxic(docs, queries.toxicity_classifier(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per connected component of near-duplicates (five-word shingle similarity >= 0.8)."""
    return drop_near_copies(docs, Likeness(threshold=0.8, shingle_words=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice produces two rows."""
    return mix_sources(
        docs,
        round_robin_weights(queries.MIX_WEIGHTS),
        queries.MIX_SHARE,
        queries.MIX_MAX_COPIES,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences. Returns one row per document chunk."""
    return queries.packing_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus folder."""
    docs = queries.read_corpus_table(spark, sf_dir)
    previous_result = None
    for _, stage in STAGES:
        result = materialise_and_clean_up(partial(stage, spark, docs, sf_dir))
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.frame, result
    return docs
