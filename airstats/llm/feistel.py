"""A keyed, invertible permutation of an integer range of any size, computed without a lookup table.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). A Feistel network permutes integers of an
even bit length. Cycle walking reapplies the network to each out-of-range result until it falls within the target
range, which takes fewer than four steps on average.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from airstats.llm.batches import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``0 .. size - 1`` determined by ``key``."""

    size: int
    key: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to ``indices``."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys())
        )

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to ``indices``."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys()[::-1])
        )

    def _round_keys(self) -> np.ndarray:
        return mix64(
            mix64(np.full(_ROUNDS, self.key % 2**64, np.uint64))
            + np.arange(1, _ROUNDS + 1, dtype="u8")
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> shift, values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        return (right << shift) | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"the permutation is defined for 0 to {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
