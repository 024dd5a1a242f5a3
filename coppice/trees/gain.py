"""Split gain calculations on NumPy arrays within a single task. Axis 0 of a count array indexes the classes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from coppice.functions.impurity import GAIN_SCALE, validate_criterion
from coppice.trees.arrays import run_starts

CATEGORY_SEARCHES = ("exact", "by_rate")


def round_gain(gain):
    """Round gains to the precision used for comparisons."""
    return np.floor(gain * GAIN_SCALE + 0.5) / GAIN_SCALE


def weighted_impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Return the impurity multiplied by the row count."""
    n_rows = counts.sum(axis=0)
    if criterion == "gini":
        return n_rows - np.einsum("k...,k...->...", counts, counts) / np.maximum(
            n_rows, 1
        )
    return np.einsum(
        "k...,k...->...", counts, np.log2(np.maximum(n_rows, 1) / np.maximum(counts, 1))
    )


@dataclass(frozen=True)
class SplitRule:
    """Scoring criterion and constraints for candidate splits.

    A split needs ``min_child_rows`` in each child and a gain above ``min_gain``. With a ``tolerance``, the
    search may return a threshold whose gain is within that tolerance of the optimum.
    """

    criterion: str = "gini"
    min_gain: float = -np.inf
    min_child_rows: int = 1
    tolerance: float = 0.0
    category_search: str = "exact"

    def __post_init__(self) -> None:
        validate_criterion(self.criterion)
        if self.category_search not in CATEGORY_SEARCHES:
            raise ValueError(
                f"category_search must be 'exact' or 'by_rate', not {self.category_search!r}"
            )
        if self.min_child_rows < 1 or self.tolerance < 0:
            raise ValueError(
                "a child needs at least one row, and the tolerance cannot be negative"
            )

    def decrease(
        self, left: np.ndarray, right: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        """Return the parent's impurity minus the size-weighted impurity of its two children."""
        child_impurity = weighted_impurity(left, self.criterion) + weighted_impurity(
            right, self.criterion
        )
        return np.maximum(
            weighted_impurity(total, self.criterion) - child_impurity, 0
        ) / np.maximum(total.sum(axis=0), 1)

    def gain(self, left: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return the impurity decrease (Gini) or gain ratio (entropy), or ``-inf`` if a child is too small."""
        n_left = left.sum(axis=0)
        return self._as_gain(
            self.decrease(left, total - left, total), n_left, n_left, total.sum(axis=0)
        )

    def gain_bound(
        self, left: np.ndarray, bin_counts: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the gain of any threshold within a bin.

        ``left`` holds the cumulative class counts up to and including ``bin_counts``. Impurity is concave, so
        adding rows to a child never lowers its weighted impurity. No split of the bin's rows can therefore
        score better than excluding them from both children.
        """
        preceding_counts = left - bin_counts
        decrease = self.decrease(preceding_counts, total - left, total) + 1e-13
        return self._as_gain(
            decrease,
            preceding_counts.sum(axis=0) + 1,
            left.sum(axis=0),
            total.sum(axis=0),
        )

    def _as_gain(self, decrease, min_left_rows, max_left_rows, n_rows):
        min_left_rows = np.maximum(min_left_rows, self.min_child_rows)
        max_left_rows = np.minimum(max_left_rows, n_rows - self.min_child_rows)
        is_valid = min_left_rows <= max_left_rows
        if self.criterion == "entropy":
            min_child_size = np.minimum(min_left_rows, n_rows - max_left_rows)
            weighted_split_info = weighted_impurity(
                np.stack([min_child_size, n_rows - min_child_size]), "entropy"
            )
            decrease = decrease * n_rows / np.where(is_valid, weighted_split_info, 1)
        return np.where(is_valid, decrease, -np.inf)


def running_counts(
    counts: np.ndarray, segment_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return cumulative class counts within each segment, starting from that segment's counts in ``offsets``."""
    starts = run_starts(segment_ids)
    cumulative = counts.cumsum(axis=1)
    adjustments = (
        offsets[:, segment_ids[starts]] + counts[:, starts] - cumulative[:, starts]
    )
    cumulative += np.repeat(
        adjustments, np.diff(starts, append=len(segment_ids)), axis=1
    )
    return cumulative


def argmax_per_group(gain: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of the highest valid gain in each run of equal ``group_ids``, taking the first on ties."""
    rounded = round_gain(gain)
    starts = run_starts(group_ids)
    group_max = np.repeat(
        np.maximum.reduceat(rounded, starts), np.diff(starts, append=len(gain))
    )
    max_indices = np.flatnonzero((rounded == group_max) & (rounded > -np.inf))
    return max_indices[run_starts(group_ids[max_indices])]


def enumerate_thresholds(
    segment_ids: np.ndarray,
    values: np.ndarray,
    class_nos: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment ID, value and cumulative class counts for each segment's sorted distinct values."""
    order = np.argsort(values)
    order = order[
        np.argsort(
            segment_ids[order].astype(np.min_scalar_type(offsets.shape[1])),
            kind="stable",
        )
    ]
    segment_ids = segment_ids[order]
    values = values[order]
    is_new = np.ones(len(order), dtype=bool)
    is_new[1:] = (segment_ids[1:] != segment_ids[:-1]) | (values[1:] != values[:-1])
    n_classes = len(offsets)
    n_distinct = int(is_new.sum())
    flat_indices = class_nos[order].astype(np.int64) * n_distinct + is_new.cumsum() - 1
    counts = np.bincount(flat_indices, weights[order], n_classes * n_distinct).reshape(
        n_classes, n_distinct
    )
    return (
        segment_ids[is_new],
        values[is_new],
        running_counts(counts.astype(float, copy=False), segment_ids[is_new], offsets),
    )
