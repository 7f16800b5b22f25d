"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Let N(g) be the number of open
sequences with a gap of g free tokens. Each chunk is placed to minimise the sum of N(g)^2, which keeps many gap
sizes available so that later chunks tend to fit exactly. Since all chunks are known up front, they are placed
longest first, and a new sequence is opened only when a chunk fits in no existing one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstats.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)
from airstats.llm.corpus import replace_invalid_utf8, select_id_and_text, materialise
from airstats.llm.tokens import TokenFormat, make_tokenize_fn

_MAX_INT32 = np.iinfo(np.int32).max


def _chunk_batch(
    batch: pa.RecordBatch, dtype: np.dtype, capacity: int
) -> pa.RecordBatch:
    data, byte_offsets = get_bytes_and_offsets(batch["ids"])
    token_counts = np.diff(byte_offsets) // dtype.itemsize
    chunk_counts = -(-token_counts // capacity)
    rows = np.repeat(np.arange(len(batch)), chunk_counts)
    chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = token_counts[rows] - (chunk_counts[rows] - 1 - chunk_index) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(data.view(dtype), lengths_to_offsets(end - start)),
        }
    )


def tokenize_into_chunks(
    documents: DataFrame, token_format: TokenFormat, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents into chunks of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split. The first chunk holds the remainder, so the end of the
    document keeps a full context. A null or empty text yields only the end-of-text token. All rows are processed,
    including duplicates and rows with a null ``doc_id``, because source mixing upsamples documents on purpose.
    Other columns are ignored. Empty input returns an empty result.
    """
    tokenize = make_tokenize_fn(documents.sparkSession, token_format)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        return (
            _chunk_batch(batch, token_format.dtype, capacity)
            for batch in tokenize(batches)
        )

    texts = replace_invalid_utf8(select_id_and_text(documents))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def find_best_gap(open_counts: np.ndarray, length: int) -> int | None:
    """Return the gap size that minimises the sum of squared counts after placing ``length`` tokens.

    Ties are broken by tightest fit. Return ``None`` if no gap is large enough.
    """
    candidate_counts = open_counts[length:]
    if not candidate_counts.any():
        return None
    # One sequence moves from gap g to gap g - length. Full sequences are excluded from the sum.
    cost_delta = 2 * (open_counts[: len(candidate_counts)] - candidate_counts) + 2
    cost_delta[0] -= 1
    return length + int(np.where(candidate_counts > 0, cost_delta, _MAX_INT32).argmin())


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence index and offset. All ``lengths`` must be between 1 and ``capacity``."""
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    open_counts = np.zeros(capacity, np.int32)
    open_sequences: list[list[int]] = [[] for _ in range(capacity)]
    num_sequences = 0
    for index in np.argsort(-lengths, kind="stable"):
        length = int(lengths[index])
        gap = find_best_gap(open_counts, length)
        if gap is None:
            gap = capacity
            sequence = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence = open_sequences[gap].pop()
            open_counts[gap] -= 1
        sequences[index], offsets[index] = sequence, capacity - gap
        if gap > length:
            open_sequences[gap - length].append(sequence)
            open_counts[gap - length] += 1
    return sequences, offsets


def _pack_group(key: tuple[pa.Scalar, ...], group: pa.Table, capacity: int) -> pa.Table:
    ordered = group.sort_by("draw")
    sequences, offsets = pack_by_sum_of_squares(ordered["length"].to_numpy(), capacity)
    return pa.table(
        {
            "piece": ordered["piece"],
            "sequence_id": (key[0].as_py() << 32) + sequences,
            "offset": offsets,
        }
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, group_pieces: int = 32_768
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from :func:`tokenize_into_chunks`.

    Chunks are hash-partitioned into groups of about ``group_pieces``, which are packed independently. Each group
    has a representative length distribution regardless of sources and duplicates, so partitioning costs about one
    extra sequence per group. Only ``doc_id``, ``piece`` and ``length`` are read; other columns pass through.
    """
    is_invalid_length = ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    stored = materialise(
        chunks.drop("sequence_id", "offset"), misfits=F.count_if(is_invalid_length)
    )
    if stored.metrics["misfits"]:
        raise ValueError(
            f"{stored.metrics['misfits']} pieces have no length between 1 and {capacity}"
        )
    # Salt the hash with the file row index, which spreads duplicate rows and is stable across task retries.
    row_hash = F.xxhash64(
        "doc_id", "piece", stored.frame.metadataColumn("_metadata")["row_index"]
    )
    hashed = stored.frame.select(
        F.struct(stored.frame["*"]).alias("piece"), "length", row_hash.alias("draw")
    )
    output_schema = (
        StructType([hashed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        hashed.groupBy(
            F.pmod("draw", F.lit(1 + stored.rows // group_pieces)).alias("group")
        )
        .applyInArrow(
            lambda key, group: _pack_group(key, group, capacity), output_schema
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``offsets`` for attention masking."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
