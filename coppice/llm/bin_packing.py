"""Bin packing within a partition: best-fit decreasing, and a lower bound to certify its result."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

# The Fekete-Schepers functions round sizes to multiples of 1/k of a bin, for k from 1 to this value.
_FINEST_ROUNDING = 16


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits in. A bin's id is the index of its first item."""
    bin_ids = np.empty(len(lengths), np.int64)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = {}
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        fit_index = bisect_left(residuals, length)
        residual, bin_id = capacity, item_index
        if fit_index < len(residuals):
            residual = residuals[fit_index]
            bin_id = bins_by_residual[residuals[fit_index]].pop()
            if not bins_by_residual[residual]:
                del residuals[fit_index], bins_by_residual[residual]
        bin_ids[item_index] = bin_id
        if residual - length not in bins_by_residual:
            insort(residuals, residual - length)
        bins_by_residual.setdefault(residual - length, []).append(bin_id)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual-feasible function maps sizes so that any set of items that fits in a bin still fits; the mapped total,
    rounded up, is then a lower bound. The functions used here drop items below a threshold, count an item as a full
    bin if it leaves less residual capacity than that threshold, and keep or round the rest. Only integer arithmetic
    is used.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    size_mappings = [(sizes, capacity)]
    for k in range(1, _FINEST_ROUNDING + 1):
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        size_mappings.append(
            (np.where(remainder == 0, sizes * k, quotient * capacity), k * capacity)
        )
    best_bound = 0
    for mapped_sizes, mapped_capacity in size_mappings:
        prefix_sums = np.concatenate([[0], np.cumsum(mapped_sizes * counts)])
        totals = (
            n_full_bins * mapped_capacity
            + prefix_sums[capacity - thresholds + 1]
            - prefix_sums[thresholds]
        )
        best_bound = max(best_bound, -(-int(totals.max()) // mapped_capacity))
    return best_bound
