"""Encode full texts as token ids using a pretrained ``tokenizers`` file."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airstats.filesystem import read_text
from airstats.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_text_batches,
)

_CACHE_MAX_ENTRIES = 800_000
_CACHE_MAX_CHUNK_BYTES = 32
_CHUNKS_PER_ROW = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the local folder set in ``TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


@dataclass(frozen=True)
class TokenFormat:
    """Encoding settings: each document is encoded by the tokenizer at ``path`` and terminated with ``end_id``.

    Ids are unsigned little-endian integers of ``id_bytes`` bytes. With ``match_special``, a special token's literal
    text maps to that token's id. By default it is encoded as plain text, so it cannot inject a document boundary.
    """

    path: str
    end_id: int
    id_bytes: int = 4
    match_special: bool = False

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a token id."""
        return np.dtype(f"<u{self.id_bytes}")


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a byte-level tokenizer splits regardless of context.

    It splits before whitespace that follows non-whitespace, before a period or comma that follows a letter, and
    before a word's leading space.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Two-byte characters from U+00C0 on are never whitespace. Up to U+00FF, all but U+00D7 and U+00F7 are letters.
    is_two_byte_lead = data - np.uint8(0xC3) <= 0xDF - 0xC3
    is_visible_end = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_letter_end = is_letter.copy()
    is_visible_end[1:] |= is_two_byte_lead[:-1]
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)

    is_space = data == ord(" ")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_visible_end[:-1] & (is_space | (data == ord("\n")))[1:]) | (
        is_letter_end[:-1] & is_punct[1:]
    )
    is_split[:-2] |= is_space[:-1] & (is_letter | is_two_byte_lead)[1:]
    return is_split


def _has_byte_level_splitting(definition: dict) -> bool:
    """Return whether :func:`_find_safe_split_points` is valid for this tokenizer definition."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    added_token_bytes = (
        np.frombuffer(f" {token['content']}".encode(), np.uint8)
        for token in added_tokens
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and model["type"] == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            _find_safe_split_points(token_bytes).any()
            for token_bytes in added_token_bytes
        )
    )


class CachingEncoder:
    """A tokenizer wrapper that caches repeated words to produce identical ids several times faster."""

    def __init__(self, definition: str, form: TokenFormat):
        self._form = form
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = not form.match_special
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Use Arrow: the cache outlives the job on a worker, and Python objects would take several times the memory.
        self._memo = pa.record_batch(
            {"chunk": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )
        self._cuts_words = _has_byte_level_splitting(json.loads(definition))
        # A byte-level vocabulary represents each byte as one character; added tokens are stored verbatim.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` without the cache, returning the flattened ids and per-text offsets."""
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return (
            np.fromiter(chain.from_iterable(id_lists), self._form.dtype, offsets[-1]),
            offsets,
        )

    def _learn(self, chunks: pa.Array) -> pa.Array:
        """Encode uncached chunks, concatenating those that meet at a safe split point into one input row."""
        data, offsets = get_bytes_and_offsets(chunks)
        is_row_boundary = ~_find_safe_split_points(data)[offsets]
        # The split point before a single-space chunk would depend on the next chunk.
        is_row_boundary[:-1] |= np.diff(offsets) == 1
        is_row_boundary[::_CHUNKS_PER_ROW] = True
        ids, _ = self._ask(
            to_binary_array(data, offsets[is_row_boundary]).view(pa.string())
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, id_offsets)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the ids of distinct ``chunks``, caching short new chunks until the cache is full."""
        chunk_indices = pc.index_in(self._memo["chunk"], chunks)
        hit_indices = chunk_indices.drop_null().to_numpy()
        is_miss = np.ones(len(chunks), bool)
        is_miss[hit_indices] = False
        ids = self._memo["ids"].filter(chunk_indices.is_valid())
        if len(misses := chunks.filter(is_miss)):
            new_entries = pa.record_batch({"chunk": misses, "ids": self._learn(misses)})
            ids = pa.concat_arrays([ids, new_entries["ids"]])
            if len(self._memo) < _CACHE_MAX_ENTRIES:
                cacheable = new_entries.filter(
                    pc.less_equal(pc.binary_length(misses), _CACHE_MAX_CHUNK_BYTES)
                )
                self._memo = pa.concat_batches([self._memo, cacheable])
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _recall(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_ask`, but split the texts into chunks and encode each distinct chunk through the cache."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_split = _find_safe_split_points(data)
        is_split[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_split)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        id_data, id_offsets = get_bytes_and_offsets(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            id_data.view(self._form.dtype),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // self._form.id_bytes,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by the end id, packed as bytes."""
        ids, offsets = self._recall(texts) if self._cuts_words else self._ask(texts)
        return to_binary_array(
            np.insert(ids, offsets[1:], self._form.end_id),
            offsets + np.arange(len(offsets)),
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, form: TokenFormat) -> CachingEncoder:
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachingEncoder(definition, form)


def make_tokenize_fn(
    spark: SparkSession, form: TokenFormat
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that maps ``doc_id`` and non-null ``text`` to ``doc_id`` and ``ids``.

    The tokenizer file is read once and broadcast, so executors do not need a local copy.
    """
    definition = read_text(spark, form.path)
    parsed = json.loads(definition)
    ids = (
        form.end_id,
        len(parsed["model"]["vocab"]) - 1,
        *(token["id"] for token in parsed["added_tokens"]),
    )
    if max(ids) > np.iinfo(form.dtype).max:
        raise ValueError(
            f"the ids of {form.path} do not fit into {form.id_bytes} bytes"
        )
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def tokenize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids = _get_worker_encoder(broadcast_definition.value, form).encode(
                batch["text"]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        pa.default_memory_pool().release_unused()

    return tokenize
