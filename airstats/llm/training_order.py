"""Store token ids in training order, so that a trainer can read sequentially and resume from any position.

Documents are concatenated into one token stream, which is split into fixed-length sequences. A keyed permutation
assigns each sequence a slot in the training order, and consecutive slots form a shard. A shard file contains only
raw token ids, so slot s can be located without an index: it is in file ``s // sequences_per_shard``, at an offset of
``s % sequences_per_shard`` strides.

An output folder contains the ``shard-NNNNNN.bin`` files, a ``documents`` table with each document's stream offset,
and ``manifest.json``. The manifest is written last, so a folder without one is incomplete.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats import filesystem
from airstats.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)
from airstats.llm.corpus import (
    attach,
    replace_invalid_utf8,
    materialise,
    get_document_texts,
)
from airstats.llm.feistel import FeistelPermutation
from airstats.llm.numbering import with_offsets
from airstats.llm.tokens import TokenFormat, make_tokenize_fn
from airstats.task_files import create_output_folder, open_file, publish_file
from airstats.workspace import scratch_scope

MANIFEST = "manifest.json"
_READ_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to locate and read any slot. The stream's last sequence is padded with ``pad_id``."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    pad_id: int
    seed: int

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a token id."""
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.seed)

    def slots_of(self, shard: int) -> range:
        """Return the range of slots in ``shard``."""
        return range(
            shard * self.sequences_per_shard,
            min((shard + 1) * self.sequences_per_shard, self.sequences),
        )


def _shard_file(folder_uri: str, shard: int) -> str:
    return f"{folder_uri}/shard-{shard:06d}.bin"


def _split_into_fragments(
    batches: Batches, manifest: Manifest, shards: range
) -> Batches:
    """Split documents at sequence boundaries and yield the fragments in ``shards`` with their output positions."""
    seq_len = manifest.sequence_length
    for batch in batches:
        data, byte_offsets = get_bytes_and_offsets(batch["ids"])
        doc_starts = batch["start"].to_numpy()
        doc_ends = doc_starts + np.diff(byte_offsets) // manifest.id_bytes
        fragment_counts = -(-doc_ends // seq_len) - doc_starts // seq_len
        sequence = concat_ranges(doc_starts // seq_len, fragment_counts)
        fragment_starts = np.maximum(
            np.repeat(doc_starts, fragment_counts), sequence * seq_len
        )
        fragment_ends = np.minimum(
            np.repeat(doc_ends, fragment_counts), (sequence + 1) * seq_len
        )
        slot = manifest.order.forward(sequence)
        shard = (slot // manifest.sequences_per_shard).astype(np.int32)
        ids = to_binary_array(
            data.view(manifest.dtype),
            lengths_to_offsets(fragment_ends - fragment_starts),
        )
        fragments = pa.record_batch(
            {
                "shard": shard,
                "place": slot * seq_len + fragment_starts % seq_len,
                "ids": ids,
            }
        )
        yield fragments.filter((shard >= shards.start) & (shard < shards.stop))


def _write_shard(batches: Batches, manifest: Manifest, folder_uri: str) -> Batches:
    first_batch = next(batches)
    shard = first_batch["shard"][0].as_py()
    with publish_file(_shard_file(folder_uri, shard)) as file:
        bytes_written = sum(
            file.write(get_bytes_and_offsets(batch["ids"])[0])
            for batch in chain([first_batch], batches)
        )
        if bytes_written != len(manifest.slots_of(shard)) * manifest.stride:
            raise RuntimeError(
                f"the {bytes_written} bytes of shard {shard} do not fill its slots"
            )
    yield first_batch.select(["shard"]).slice(0, 1)


def _write_shard_batch(
    stream: DataFrame, manifest: Manifest, shards: range, folder_uri: str
) -> None:
    fragments = stream.mapInArrow(
        partial(_split_into_fragments, manifest=manifest, shards=shards),
        "shard int, place long, ids binary",
    )
    # The slot ranges are known, so partition by id and avoid the sampling pass of range partitioning.
    partitioned = fragments.repartitionById(
        len(shards), F.col("shard") - shards.start
    ).sortWithinPartitions("place")
    materialise(
        partitioned.mapInArrow(
            partial(_write_shard, manifest=manifest, folder_uri=folder_uri), "shard int"
        )
    )


def _build_token_stream(
    documents: DataFrame, token_format: TokenFormat, index_path: str
) -> tuple[DataFrame, int]:
    """Write the document index, and return each document's ``start`` offset and ``ids`` plus the total token count."""
    tokenize = make_tokenize_fn(documents.sparkSession, token_format)
    encoded = replace_invalid_utf8(get_document_texts(documents)).mapInArrow(
        tokenize, "doc_id long, ids binary"
    )
    length = (F.octet_length("ids") / token_format.id_bytes).cast("long")
    tokens = materialise(encoded.withColumn("length", length), tokens=F.sum("length"))
    offsets = materialise(
        with_offsets(tokens.frame.drop("ids"), "doc_id", F.col("length"), "start")
    )
    offsets.frame.write.parquet(index_path)
    stream = attach(tokens.frame, offsets).select("start", "ids")
    if not offsets.small:
        # Every batch of shards rereads the stream, so materialise it to run the shuffle join only once.
        with tokens:
            stream = materialise(stream).frame
    return stream, tokens.metrics["tokens"] or 0


def write_training_shards(
    documents: DataFrame,
    folder: str,
    token_format: TokenFormat,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    seed: int = 0,
    waves: int = 4,
) -> Manifest:
    """Write all tokens of ``documents`` to a new ``folder``, in the training order determined by ``seed``.

    Documents are ordered in the stream by a hash of ``doc_id``, so the files are identical on any cluster.
    Shards are written in up to ``waves`` batches, which limits shuffle space to one batch's tokens at a time.

    A null or empty text is encoded as just the end id, and a long text spans multiple sequences. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``, so intentional repeats need distinct ids.
    Other columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = documents.sparkSession
    folder_uri = create_output_folder(spark, folder)
    with scratch_scope():
        stream, num_tokens = _build_token_stream(
            documents, token_format, f"{folder}/documents"
        )
        manifest = Manifest(
            num_tokens,
            sequence_length,
            sequences_per_shard,
            token_format.id_bytes,
            token_format.end_id,
            seed,
        )
        padding = np.full(
            -num_tokens % sequence_length, manifest.pad_id, manifest.dtype
        ).tobytes()
        padded = stream.union(
            spark.range(0, 1, 1, 1).select(
                F.lit(num_tokens).cast("long"), F.lit(padding)
            )
        )
        shards_per_batch = max(1, -(-manifest.shards // waves))
        for start in range(0, manifest.shards, shards_per_batch):
            _write_shard_batch(
                padded,
                manifest,
                range(start, min(start + shards_per_batch, manifest.shards)),
                folder_uri,
            )
    filesystem.write_text(
        spark, f"{folder}/{MANIFEST}", json.dumps(asdict(manifest), indent=2)
    )
    return manifest


def read_manifest(folder_uri: str) -> Manifest:
    """Read the manifest of a complete output folder."""
    with open_file(f"{folder_uri}/{MANIFEST}") as file:
        return Manifest(**json.loads(file.read(_READ_BYTES)))


def iterate_sequences(
    folder_uri: str, first_slot: int = 0, end_slot: int | None = None
) -> Iterator[np.ndarray]:
    """Yield sequences starting at ``first_slot``, as arrays with one row per slot. No Spark session is required."""
    manifest = read_manifest(folder_uri)
    slot = first_slot
    end = manifest.sequences if end_slot is None else min(end_slot, manifest.sequences)
    while slot < end:
        shard, row = divmod(slot, manifest.sequences_per_shard)
        with open_file(_shard_file(folder_uri, shard)) as file:
            file.seek(row * manifest.stride)
            while (
                count := min(
                    end,
                    manifest.slots_of(shard).stop,
                    slot + 1 + _READ_BYTES // manifest.stride,
                )
                - slot
            ):
                ids = np.frombuffer(file.read(count * manifest.stride), manifest.dtype)
                yield ids.reshape(count, manifest.sequence_length)
                slot += count


def read_training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row per ``slot`` with its ``shard``, ``sequence`` index, unpadded ``tokens`` count and ``ids``."""
    folder_uri = filesystem.uri(spark, folder)
    manifest = read_manifest(folder_uri)
    seq_len = manifest.sequence_length

    def read_shards(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            first_slot = manifest.slots_of(shard).start
            end_slot = manifest.slots_of(shard).stop
            for ids in iterate_sequences(folder_uri, first_slot, end_slot):
                slots = np.arange(first_slot, first_slot := first_slot + len(ids))
                sequence = manifest.order.inverse(slots)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": np.full(len(ids), shard, np.int32),
                        "sequence": sequence,
                        "tokens": np.minimum(
                            manifest.tokens - sequence * seq_len, seq_len
                        ),
                        "ids": to_binary_array(
                            ids.ravel(), np.arange(len(ids) + 1) * seq_len
                        ),
                    }
                )

    shards = spark.range(0, manifest.shards, 1, max(1, manifest.shards))
    return shards.mapInArrow(
        read_shards, "slot long, shard int, sequence long, tokens long, ids binary"
    )
