"""Blockwise suffix sorting with a difference cover, based on Karkkainen's algorithm.

For any two positions, some shift smaller than the period moves both into the difference cover sample. Only sampled
suffixes are ranked up front. The rest are sorted one bucket at a time by their first ``PERIOD`` bytes, and ties are
broken by comparing two ranks, however long the common prefix. Memory use is therefore the sample plus one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from coppice.llm.batches import offsets_to_segment_ids, run_offsets

# A minimum difference cover: every residue modulo PERIOD is the difference of two members of COVER.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 2**14

_RESIDUES = np.arange(PERIOD)
_SHIFT_IN_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, COVER)
_SHIFTS = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(COVER, _RESIDUES)


class SuffixSorter:
    """Sorts the suffixes of a zero-padded byte string by at least their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        n_periods = len(data) // PERIOD + 2
        self._depth = depth
        self._data = np.zeros((n_periods + 1) * PERIOD + depth, np.uint8)
        self._data[: len(data)] = data
        self._ranks = self._rank_sample(n_periods)

    def sorted_buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the given start positions in suffix order, one bucket at a time."""
        bucket_keys = self._views(">u8")[suffixes] >> 8 * max(8 - self._depth, 0)
        sample = np.sort(bucket_keys[::PERIOD])
        splitters = np.unique(sample[:: max(BUCKET_SUFFIXES // PERIOD, 1)][1:])
        buckets = splitters.searchsorted(bucket_keys)
        for bucket in range(len(splitters) + 1):
            bucket_suffixes = suffixes[buckets == bucket]
            prefixes = self._views(f"S{PERIOD}")[bucket_suffixes]
            order = np.argsort(prefixes, kind="stable")
            yield self._break_ties(
                bucket_suffixes[order],
                offsets_to_segment_ids(run_offsets(prefixes[order])),
            )

    def repeated(self, suffixes: np.ndarray) -> np.ndarray:
        """Flag the given suffixes that share their first ``depth`` bytes with another, by comparing sorted neighbours."""
        is_repeated = np.zeros(len(self._data), bool)
        for sorted_suffixes in self.sorted_buckets(suffixes):
            prefixes = self._views(f"V{self._depth}")[sorted_suffixes]
            matches_next = prefixes[1:] == prefixes[:-1]
            is_repeated[sorted_suffixes[1:][matches_next]] = is_repeated[
                sorted_suffixes[:-1][matches_next]
            ] = True
        return is_repeated[suffixes]

    def _views(self, dtype: str) -> np.ndarray:
        """Return a sliding-window view of the data with one ``dtype`` item starting at each byte offset."""
        return np.ndarray(
            len(self._data) - np.dtype(dtype).itemsize + 1,
            dtype,
            self._data,
            strides=(1,),
        )

    def _rank_sample(self, n_periods: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which works because the sample positions are periodic."""
        positions = (np.arange(n_periods)[:, None] * PERIOD + COVER).ravel()
        ranks = np.unique(self._views(f"S{PERIOD}")[positions], return_inverse=True)[1]
        span = 1
        while span * PERIOD < self._depth:
            next_ranks = np.append(ranks, np.zeros(span * len(COVER), np.int64))[
                span * len(COVER) :
            ]
            ranks = np.unique(ranks * len(ranks) + next_ranks, return_inverse=True)[1]
            span = 2 * span
        return ranks

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]
        ]

    def _break_ties(self, suffixes: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Sort all runs of equal ``ties`` with one vectorized quicksort. Each comparison takes two rank lookups."""
        rng = np.random.default_rng(0)
        tied_indices = np.flatnonzero(np.bincount(ties)[ties] > 1)
        ties = ties[tied_indices]
        while len(tied_indices):
            tied_suffixes = suffixes[tied_indices]
            bounds = run_offsets(ties)
            run_ids = offsets_to_segment_ids(bounds)
            pivots = tied_suffixes[rng.integers(bounds[:-1], bounds[1:])][run_ids]
            shifts = _SHIFTS[tied_suffixes % PERIOD, pivots % PERIOD]
            comparisons = np.sign(
                self._rank_at(tied_suffixes + shifts) - self._rank_at(pivots + shifts)
            )
            partition_ids = 3 * run_ids + comparisons + 1
            order = np.argsort(partition_ids, kind="stable")
            suffixes[tied_indices], partition_ids = (
                tied_suffixes[order],
                partition_ids[order],
            )
            is_unresolved = (comparisons[order] != 0) & (
                np.bincount(partition_ids)[partition_ids] > 1
            )
            tied_indices = tied_indices[is_unresolved]
            ties = partition_ids[is_unresolved]
        return suffixes
