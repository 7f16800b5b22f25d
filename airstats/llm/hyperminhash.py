"""HyperMinHash sketches: MinHash with 16 bits per bucket instead of 64.

See Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2020). The leading bits of a hash select a bucket. Each
register encodes its bucket's minimum hash like a small floating-point number: the count of leading zeros and the
ten bits after the first set bit. Different hashes can therefore collide on a register value, so the Jaccard
similarity estimate subtracts the expected number of collisions.
"""

import math

import numpy as np

from airstats.llm.batches import find_run_starts, mix64
from airstats.llm.shingles import Sets, combine_hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY = 0

_FRACTION_BITS = 52

# For each bucket, the fixed pseudorandom order in which other buckets are probed to fill it when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1
)


def compute_registers(hash_sets: Sets) -> np.ndarray:
    """Compute one row of registers for each set of hashes."""
    num_sets = len(hash_sets.sizes)
    buckets = (hash_sets.values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    register_indices = (
        np.repeat(np.arange(num_sets) * BUCKETS, hash_sets.sizes) + buckets
    )
    min_positions = find_run_starts(register_indices)
    fraction = (hash_sets.values[min_positions] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _FRACTION_BITS
    )
    significand, bit_length = np.frexp(np.maximum(fraction, 1).astype(np.float64))
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full(num_sets * BUCKETS, EMPTY, "<u2")
    registers[register_indices[min_positions]] = (
        _FRACTION_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(num_sets, BUCKETS)


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return, for each set size, the probability that a register has 0, 1, 2, ... leading zeros."""
    survival_probs = np.exp(
        np.outer(
            sizes, np.log1p(-(0.5 ** (BUCKET_BITS + np.arange(_FRACTION_BITS + 1))))
        )
    )
    return np.diff(survival_probs, axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    leading_zero_probs: np.ndarray,
    row: int,
    other_rows: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of sketch ``row`` to ``other_rows``, correcting for expected collisions."""
    sketch = registers[row]
    other_sketches = registers[other_rows]
    matches = np.count_nonzero((other_sketches == sketch) & (sketch != EMPTY), axis=1)
    non_empty_counts = np.count_nonzero(other_sketches | sketch, axis=1)
    expected_collisions = (
        leading_zero_probs[other_rows]
        @ leading_zero_probs[row]
        * 2.0 ** (BUCKET_BITS - MANTISSA_BITS)
    )
    return (matches - expected_collisions) / np.maximum(non_empty_counts, 1)


def jaccard_lower_bound(similarity: float, std_devs: float = 6.0) -> float:
    """Return a high-confidence lower bound on the Jaccard estimate for sets with this true similarity."""
    return (
        similarity
        - std_devs * math.sqrt(similarity * (1 - similarity) / BUCKETS)
        - 2 / BUCKETS
    )


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a signed 64-bit key for each LSH band of ``width`` registers.

    Short texts would all collide on bands of empty registers, so empty registers are first filled from other
    buckets, as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
    """
    dense = registers.astype(np.uint64)
    rows, buckets = np.nonzero(
        (registers == EMPTY) & registers.any(axis=1, keepdims=True)
    )
    for probe_buckets in _DENSIFICATION_ORDER.T:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = registers[rows, probe_buckets[buckets]]
        rows = rows[fill_values == EMPTY]
        buckets = buckets[fill_values == EMPTY]
    num_bands = BUCKETS // width
    indexed_registers = dense | np.arange(BUCKETS, dtype=np.uint64) << np.uint64(16)
    return combine_hashes(
        indexed_registers[:, : num_bands * width].reshape(
            len(registers), num_bands, width
        )
    ).view(np.int64)
