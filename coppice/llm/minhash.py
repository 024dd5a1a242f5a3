"""Word shingling, b-bit MinHash signatures, and multi-index hashing over those signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from coppice.functions.draws import DEFAULT_SEED
from coppice.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    splitmix64,
)
from coppice.llm.words import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing over b-bit MinHash signatures.

    A signature has ``n_chunks`` chunks of ``chunk_symbols`` symbols, each the low ``bits`` bits of one MinHash. By
    the pigeonhole principle, two signatures within Hamming distance ``max_distance`` have a chunk in which at most
    ``chunk_errors`` symbols differ. Each chunk is indexed once for every way of omitting ``chunk_errors`` symbols, so
    the two signatures are guaranteed to share a key.
    """

    n_chunks: int = 16
    chunk_symbols: int = 4
    chunk_errors: int = 1
    bits: int = 16
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            self.n_chunks < 1
            or not 0 <= self.chunk_errors < self.chunk_symbols
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                "a signature needs a chunk, fewer errors than symbols in it, and 1 to 16 bits a symbol"
            )

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @property
    def key_positions(self) -> list[tuple[int, ...]]:
        """The signature positions that make up each index key."""
        chunks = (
            range(start, start + self.chunk_symbols)
            for start in range(0, self.n_symbols, self.chunk_symbols)
        )
        return [
            positions
            for chunk in chunks
            for positions in combinations(chunk, self.chunk_symbols - self.chunk_errors)
        ]

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that the Hamming distance exceeds ``max_distance`` at this Jaccard similarity."""
        n = self.n_symbols
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(self.max_distance + 1, n + 1)
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature row per shingle set. Empty sets get all zeros."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.n_symbols), dtype=np.uint32
        )
        hashes = (shingles >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.n_symbols), np.uint32)
        for symbol, (multiplier, increment) in enumerate(
            zip(multipliers | 1, increments)
        ):
            min_hashes[non_empty, symbol] = np.minimum.reduceat(
                hashes * multiplier + increment, offsets[non_empty]
            )
        return (min_hashes & (2**self.bits - 1)).astype(np.int16)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and the per-text offsets.

    Texts are ASCII-lowercased. A text shorter than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[ranges(starts, n_words)] = word_hashes[words.codes]
    rolling_hashes = padded[:-width]
    for step in range(1, width):
        rolling_hashes = rolling_hashes * _HASH_MULTIPLIER + padded[step : step - width]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = splitmix64(rolling_hashes[ranges(starts, n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_indices = run_offsets(shingles, offsets_to_segment_ids(offsets))[:-1]
    return shingles[distinct_indices], distinct_indices.searchsorted(offsets)
