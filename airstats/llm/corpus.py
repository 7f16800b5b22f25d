"""Shared helpers for the corpus operators: document and word definitions, and joins on document ID.

A corpus has an integer ``doc_id`` column and a string ``text`` column. Operators read only the columns they need
and return results keyed by ``doc_id``, so additional columns can have any name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.session import using_settings
from airstats.workspace import (
    Stored,
    promote_to_parent_scope,
    scratch_scope,
    materialize,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limit Arrow batches by byte size as well as row count. Shuffle files are no longer needed once a result is
# written, so delete them immediately instead of waiting for JVM garbage collection.
STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialise(frame: DataFrame, **metrics: Column) -> Stored:
    """Write ``frame`` to the shared scratch directory so that it survives executor loss."""
    with using_settings(frame.sparkSession, STEP_SETTINGS):
        return materialize(frame, **metrics)


def materialise_and_clean_up(build_frame: Callable[[], DataFrame]) -> Stored:
    """Materialise the result of ``build_frame`` and delete its intermediate scratch data."""
    with scratch_scope():
        return promote_to_parent_scope(materialise(build_frame()))


def _broadcast_if_small(table: Stored) -> DataFrame:
    return F.broadcast(table.frame) if table.small else table.frame


def attach(
    rows: DataFrame,
    table: Stored,
    keys: Sequence[str] = ("doc_id",),
    how: str = "inner",
) -> DataFrame:
    """Join on non-skewed keys, broadcasting ``table`` if its measured size allows and shuffling otherwise."""
    return rows.join(_broadcast_if_small(table), list(keys), how)


def semi_join_ids(rows: DataFrame, ids: Stored, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` is in ``ids``, with their columns unchanged."""
    return rows.join(_broadcast_if_small(ids), rows[key] == ids.frame[key], "left_semi")


def anti_join_ids(rows: DataFrame, ids: Stored, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` is not in ``ids``, with their columns unchanged."""
    return rows.join(_broadcast_if_small(ids), rows[key] == ids.frame[key], "left_anti")


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``key``.

    Rows with a null key are dropped, as no result could reference them. Among rows that share a key, the one whose
    JSON representation sorts last is kept. The check for duplicates reads only the key column.
    """
    non_null_rows = rows.filter(F.col(key).isNotNull())
    duplicate_keys = (
        non_null_rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(key)
    )
    if duplicate_keys.isEmpty():
        return non_null_rows
    stored_duplicate_keys = materialise(duplicate_keys)
    duplicate_rows = semi_join_ids(non_null_rows, stored_duplicate_keys, key).select(
        key, F.struct("*").alias("_row")
    )
    deduplicated = (
        duplicate_rows.groupBy(key)
        .agg(F.max_by("_row", F.to_json("_row")).alias("_row"))
        .select("_row.*")
    )
    return anti_join_ids(non_null_rows, stored_duplicate_keys, key).union(deduplicated)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated with :func:`deduplicate_by_id`."""
    return deduplicate_by_id(select_id_and_text(documents))


def replace_invalid_utf8(texts: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes, which crawled pages may contain, with the Unicode replacement character."""
    return texts.withColumn("text", F.make_valid_utf8("text"))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
