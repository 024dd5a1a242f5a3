"""Find the best split of a categorical feature from a node's per-category class counts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from coppice.trees.gain import SplitRule, round_gain

# A single task evaluates all subsets of a node's categories, so each extra category doubles its run time.
MAX_EXACT_CATEGORIES = 24

_MAX_COUNTS_IN_MEMORY = 2**19


class CategorySplit(NamedTuple):
    """A categorical split: the left child's sorted category indices (``listed``) and class counts (``left``)."""

    listed: np.ndarray
    gain: float
    left: np.ndarray


def check_search_feasible(
    feature: str, n_categories: int, n_classes: int, rule: SplitRule
) -> None:
    """Raise if an exact search is intractable. The caller picks the method; cardinality never triggers a fallback."""
    if (
        rule.category_search == "exact"
        and n_classes > 2
        and n_categories > MAX_EXACT_CATEGORIES
    ):
        raise ValueError(
            f"{feature} has {n_categories:,} categories, too many to try all subsets (at most "
            f"{MAX_EXACT_CATEGORIES}); merge some or pass category_search='by_rate'"
        )


def best_category_split(
    feature: str, counts: np.ndarray, totals: np.ndarray, rule: SplitRule
) -> CategorySplit:
    """Return the best split, given counts by class and category and the node's class ``totals``, nulls included.

    With two classes, it is enough to sort categories by the second class's rate and evaluate each prefix (Breiman
    et al., 1984). With more, "exact" evaluates every subset, and "by_rate" evaluates prefixes in ascending and
    descending order of each class's rate. Ties go to the first candidate.
    """
    check_search_feasible(feature, counts.shape[1], len(counts), rule)
    observed_counts = counts[totals > 0], totals[totals > 0, None]
    rates = counts / counts.sum(axis=0)
    if len(counts) <= 2:
        candidates = [_best_prefix(*observed_counts, rates[-1], rule)]
    elif rule.category_search == "exact":
        candidates = _best_subsets(*observed_counts, rule)
    else:
        candidates = [
            _best_prefix(*observed_counts, sign * class_rates, rule)
            for class_rates in rates[totals > 0]
            for sign in (1, -1)
        ]
    left_indices, gain = max(candidates, key=lambda split: round_gain(split[1]))
    return CategorySplit(left_indices, gain, counts[:, left_indices].sum(axis=1))


def _best_prefix(
    counts: np.ndarray, totals: np.ndarray, rates: np.ndarray, rule: SplitRule
) -> tuple[np.ndarray, float]:
    order = np.argsort(rates, kind="stable")
    gains = rule.gain(counts[:, order].cumsum(axis=1), totals)
    best_idx = np.argmax(round_gain(gains))
    return np.sort(order[: best_idx + 1]), gains[best_idx]


def _best_subsets(
    counts: np.ndarray, totals: np.ndarray, rule: SplitRule
) -> list[tuple[np.ndarray, float]]:
    """Return the best subset from each chunk of bitmasks that share their high bits, in ascending mask order."""
    bits = np.arange(counts.shape[1])
    low_sums = np.zeros_like(totals)
    for bit in bits[: max(_MAX_COUNTS_IN_MEMORY // len(counts), 1).bit_length()]:
        low_sums = np.hstack([low_sums, low_sums + counts[:, [bit]]])
    candidates = []
    for high_mask in range(0, 2 ** len(bits), low_sums.shape[1]):
        gains = rule.gain(low_sums + counts @ (high_mask >> bits[:, None] & 1), totals)
        best_idx = np.argmax(round_gain(gains))
        candidates.append(
            (np.flatnonzero((high_mask + best_idx) >> bits & 1), gains[best_idx])
        )
    return candidates
