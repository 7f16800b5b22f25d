"""Build sets of word shingles (n-grams) from full document texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from airstats.llm.batches import lengths_to_offsets, distinct, concat_ranges, mix64

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Sets:
    """One sorted set of integers per text, stored as a flat ``values`` array with offsets in ``ends``."""

    values: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, offsets: np.ndarray) -> "Sets":
        """Build sets by deduplicating ``values`` between consecutive ``offsets``."""
        sets = [distinct(values[start:end]) for start, end in zip(offsets, offsets[1:])]
        return cls(
            np.concatenate([values[:0], *sets]),
            lengths_to_offsets(np.fromiter(map(len, sets), np.int64)),
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.ends[row] : self.ends[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.ends)


def combine_hashes(columns: np.ndarray) -> np.ndarray:
    """Combine uint64 ``columns`` along the last axis into one order-sensitive hash per row."""
    hashes = np.zeros(columns.shape[:-1], np.uint64)
    for position in range(columns.shape[-1]):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _GOLDEN_RATIO + columns[
            ..., position
        ]
    return mix64(hashes)


def _build_word_ngrams(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the n-grams as rows of 1-based word ids, the row offsets for each text, and the vocabulary.

    A text with fewer than ``width`` words is zero-padded to one n-gram. A text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    offsets = lengths_to_offsets(padded_lengths)
    word_ids = np.zeros(offsets[-1] + width, np.int32)
    word_ids[concat_ranges(offsets[:-1], word_counts)] = words.indices.to_numpy() + 1
    ngram_counts = np.maximum(padded_lengths - width + 1, 0)
    ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, width)[
        concat_ranges(offsets[:-1], ngram_counts)
    ]
    return ngrams, lengths_to_offsets(ngram_counts), words.dictionary


def hashed_shingles(texts: pa.Array, width: int) -> Sets:
    """Return each text's shingles as 64-bit hashes that are stable across calls."""
    ngrams, offsets, vocab = _build_word_ngrams(texts, width)
    word_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.append(
        np.uint64(0),
        np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(vocab)),
    )
    return Sets.of(combine_hashes(word_hashes[ngrams]), offsets)


def numbered_shingles(texts: pa.Array, width: int) -> Sets:
    """Return each text's shingles as dictionary-encoded ids, collision-free but comparable only within one call."""
    ngrams, offsets, _ = _build_word_ngrams(texts, width)
    binary_type = pa.binary(width * ngrams.itemsize)
    ngram_bytes = pa.Array.from_buffers(
        binary_type, len(ngrams), [None, pa.py_buffer(ngrams.ravel())]
    )
    return Sets.of(ngram_bytes.dictionary_encode().indices.to_numpy(), offsets)
