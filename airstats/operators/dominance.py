"""Weighted dominance counting over index ranges, computed within a task without enumerating pairs."""

import numpy as np


def sum_weights_below(
    values: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """For each (start, end, bound) query, sum the weights of the items in ``start:end`` with a value below the bound.

    Traverses a wavelet matrix (Claude et al., 2015). At each bit of the value ranks, the items are stably
    partitioned by that bit, and each query range is mapped to the side that matches the bit of its bound's rank.
    """
    unique_values, ranks = np.unique(values, return_inverse=True)
    bound_ranks = np.searchsorted(unique_values, bounds)
    totals = np.zeros(len(bounds), np.int64)
    for bit in reversed(range(len(unique_values).bit_length())):
        is_zero, bound_bit_set = (ranks >> bit & 1) == 0, (bound_ranks >> bit & 1) == 1
        zero_counts, zero_weights = (
            np.concatenate([[0], np.cumsum(x)]) for x in (is_zero, weights * is_zero)
        )
        totals += bound_bit_set * (zero_weights[ends] - zero_weights[starts])
        starts, ends = (
            np.where(
                bound_bit_set, zero_counts[-1] + i - zero_counts[i], zero_counts[i]
            )
            for i in (starts, ends)
        )
        order = np.argsort(~is_zero, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return totals
