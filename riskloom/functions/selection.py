"""Weighted medians over many prefixes of a sequence, computed within a single task."""

import numpy as np


def prefix_medians(
    values: np.ndarray, weights: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the weighted median of ``values[:end]`` for each end > 0. Weights are integer frequencies."""
    totals = np.cumsum(weights)[ends - 1]
    middle_values = _select_prefix_ranks(
        values,
        weights,
        np.tile(ends, 2),
        np.concatenate([(totals - 1) // 2, totals // 2]),
    )
    return middle_values.reshape(2, -1).mean(axis=0)


def _select_prefix_ranks(
    values: np.ndarray, weights: np.ndarray, ends: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the value of rank ``ranks[i]`` in ``values[:ends[i]]``, resolving all queries together bit by bit.

    Uses range selection on a wavelet matrix that is built level by level during the search.
    """
    unique_values, codes = np.unique(values, return_inverse=True)
    ranges = np.stack([np.zeros_like(ends), ends])
    result_codes = np.zeros_like(ends)
    for bit in reversed(range((len(unique_values) - 1).bit_length())):
        is_zero = (codes >> bit) & 1 == 0
        cum_zeros = np.concatenate([[0], np.cumsum(is_zero)])
        cum_zero_weight = np.concatenate([[0], np.cumsum(weights * is_zero)])
        zero_weight = cum_zero_weight[ranges[1]] - cum_zero_weight[ranges[0]]
        result_bit = ranks >= zero_weight
        result_codes += result_bit << bit
        ranks = ranks - result_bit * zero_weight
        ranges = np.where(
            result_bit, cum_zeros[-1] + ranges - cum_zeros[ranges], cum_zeros[ranges]
        )
        order = np.argsort(~is_zero, kind="stable")
        codes, weights = codes[order], weights[order]
    return unique_values[result_codes]
