"""Remove boilerplate lines repeated across many documents.

Most lines are unique, and two Bloom filters avoid shuffling their text. A line's hash is added to the first
filter when it is new, and to the second when the first already contains it. Only lines that match the second
filter are grouped by text, which determines exactly whether they are duplicates and which document keeps them.

The filters are sized by line count and partitioned into segments built by separate tasks, so the false positive
rate is the same at any scale. All bits for a line fall in one 64-bit word. The second filter is therefore stored
as a sparse table of non-zero words and probed with a join.
"""

from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstats.llm.batches import Batches, find_run_starts, slice_text_batches
from airstats.llm.corpus import attach, materialise, get_document_texts
from airstats.operators.joins import lookup_join
from airstats.workspace import Stored

BITS_PER_LINE = 16

# The low 32 bits of a hash form its cell, which selects a word in the segment and three bits in that word.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18
_CELL_BITS = 32
_SEGMENT_WORDS = 1 << (_CELL_BITS - _WORD_SHIFT)
_BATCHES_PER_SUMMARY = 200
_CELLS_PER_STEP = 4096

_LINES_SCHEMA = "doc_id long, line int, key string"


def _line_keys(lines: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim_whitespace(lines))


def _split_lines(batches: Batches, min_chars: int) -> Batches:
    for batch in slice_text_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        keys = _line_keys(lines.flatten())
        row_indices = pc.list_parent_indices(lines).to_numpy()
        line_numbers = (
            np.arange(len(keys), dtype=np.int32) - lines.offsets.to_numpy()[row_indices]
        )
        line_batch = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "line": line_numbers,
                "key": keys,
            }
        )
        yield line_batch.filter(pc.greater_equal(pc.utf8_length(keys), min_chars))


def _extract_keyed_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id``, zero-based ``line``, ``key`` and ``hash`` for lines long enough to be removed."""
    lines = texts.mapInArrow(partial(_split_lines, min_chars=min_chars), _LINES_SCHEMA)
    return lines.withColumn("hash", F.xxhash64("key"))


def _bloom_address(num_segments: int) -> Column:
    """Map ``hash`` to a filter address, with the segment in the high bits and the cell in the low bits."""
    segment = F.shiftrightunsigned("hash", _CELL_BITS) % num_segments
    return F.shiftleft(segment, _CELL_BITS) + F.col("hash").bitwiseAND(
        (1 << _CELL_BITS) - 1
    )


def _cells_by_segment(batches: Batches) -> Batches:
    """Group a task's cells by segment, emitting each at most twice per chunk however frequent its line is."""
    while chunk := [
        batch["address"].to_numpy() for batch in islice(batches, _BATCHES_PER_SUMMARY)
    ]:
        addresses, counts = np.unique(np.concatenate(chunk), return_counts=True)
        addresses = np.repeat(addresses, np.minimum(counts, 2))
        segments = addresses >> _CELL_BITS
        starts = find_run_starts(segments)
        cells = pa.ListArray.from_arrays(
            np.append(starts, len(addresses)), addresses.astype(np.int32)
        )
        yield pa.record_batch({"segment": segments[starts], "cells": cells})


def _build_bloom_segment(key: tuple[pa.Scalar, ...], additions: pa.Table) -> pa.Table:
    """Build both Bloom filters for a segment and return the non-zero words of the second."""
    seen_once, seen_twice = np.zeros((2, _SEGMENT_WORDS), np.int64)
    # In a large corpus each task adds only a cell or two, so flatten the rows and process fixed-size batches.
    all_cells = pc.list_flatten(additions["cells"]).to_numpy().view(np.uint32)
    for start in range(0, len(all_cells), _CELLS_PER_STEP):
        cells, counts = np.unique(
            all_cells[start : start + _CELLS_PER_STEP], return_counts=True
        )
        word_indices = cells >> _WORD_SHIFT
        masks = reduce(
            np.bitwise_or,
            (np.int64(1) << ((cells >> shift) & 63) for shift in _BIT_SHIFTS),
        )
        is_repeated = (counts > 1) | ((seen_once[word_indices] & masks) == masks)
        np.bitwise_or.at(seen_twice, word_indices[is_repeated], masks[is_repeated])
        np.bitwise_or.at(seen_once, word_indices, masks)
    nonzero_indices = np.flatnonzero(seen_twice)
    return pa.table(
        {
            "word": key[0].as_py() * _SEGMENT_WORDS + nonzero_indices,
            "bits": seen_twice[nonzero_indices],
        }
    )


def _probe_bloom_filter(
    lines: DataFrame, seen_twice: Stored, num_segments: int
) -> DataFrame:
    """Return the ``lines`` whose bits are all set in the second Bloom filter."""
    matches = lookup_join(
        lines.withColumn(
            "word", F.shiftright(_bloom_address(num_segments), _WORD_SHIFT)
        ),
        seen_twice,
        ["word"],
    )
    for shift in _BIT_SHIFTS:
        matches = matches.filter(
            F.bit_get("bits", F.shiftright("hash", shift).bitwiseAND(63).cast("int"))
            == 1
        )
    return matches


def find_candidate_duplicates(texts: DataFrame, min_chars: int) -> Stored:
    """Return ``doc_id, line, key`` for every line with a repeated key, with a false positive rate below 1%."""
    with materialise(_extract_keyed_lines(texts, min_chars).drop("key")) as hashes:
        num_segments = 1 + hashes.rows * BITS_PER_LINE // (64 * _SEGMENT_WORDS)
        filter_words = (
            hashes.frame.select(_bloom_address(num_segments).alias("address"))
            .mapInArrow(_cells_by_segment, "segment long, cells array<int>")
            .groupBy("segment")
            .applyInArrow(_build_bloom_segment, "word long, bits long")
        )
        with materialise(filter_words) as seen_twice:
            if seen_twice.small:
                candidates = _probe_bloom_filter(
                    _extract_keyed_lines(texts, min_chars), seen_twice, num_segments
                )
            else:
                candidates = _fetch_lines(
                    texts, _probe_bloom_filter(hashes.frame, seen_twice, num_segments)
                )
            return materialise(candidates.select("doc_id", "line", "key"))


def _fetch_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the line keys at ``positions``. Needed when the filter is too large to broadcast."""
    line_numbers = positions.groupBy("doc_id").agg(
        F.collect_list("line").alias("numbers")
    )
    split_texts = texts.join(line_numbers, "doc_id").select(
        "doc_id", "numbers", F.split("text", "\n").alias("lines")
    )
    selected_lines = F.transform(
        "numbers",
        lambda line: F.struct(line.alias("line"), F.col("lines")[line].alias("key")),
    )

    def normalise_keys(batches: Batches) -> Batches:
        return (
            batch.set_column(2, "key", _line_keys(batch["key"])) for batch in batches
        )

    return split_texts.select("doc_id", F.inline(selected_lines)).mapInArrow(
        normalise_keys, _LINES_SCHEMA
    )


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    newest_first: bool = False,
) -> DataFrame:
    """Remove boilerplate lines and return ``doc_id, text, n_lines, n_dropped, dropped_lines`` per document.

    Full texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased.
    A key of at least ``min_chars`` code points that appears in at least ``min_documents`` documents is removed
    from all but the first, which keeps every occurrence. The first document is the one with the smallest
    ``doc_id``, or the largest if ``newest_first`` is set. Retained lines are unchanged.

    Null or empty text counts as one empty line, and a text with all lines removed becomes empty. Rows with a null
    ``doc_id`` are dropped and duplicate IDs count once. Other columns are ignored. Empty input produces empty output.
    """
    texts = get_document_texts(documents)
    keep_id_agg = F.max if newest_first else F.min
    with find_candidate_duplicates(texts, min_chars) as candidates:
        key_stats = candidates.frame.groupBy("key").agg(
            F.count_distinct("doc_id").alias("documents"),
            keep_id_agg("doc_id").alias("keeper"),
        )
        with materialise(
            key_stats.filter(F.col("documents") >= min_documents).drop("documents")
        ) as repeated_keys:
            duplicates = lookup_join(candidates.frame, repeated_keys, ["key"]).filter(
                F.col("doc_id") != F.col("keeper")
            )
            lines_to_drop = materialise(
                duplicates.groupBy("doc_id").agg(
                    F.sort_array(F.collect_list("line")).alias("dropped")
                )
            )

    split_texts = attach(texts, lines_to_drop, how="left").withColumn(
        "lines", F.split("text", "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line: F.col("lines")[line]), "\n"
    )
    dropped_indices = F.coalesce("dropped", F.array().cast("array<int>"))
    return split_texts.select(
        "doc_id",
        F.when(F.isnull("dropped"), F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(dropped_indices).cast("long").alias("n_dropped"),
        dropped_indices.alias("dropped_lines"),
    )
