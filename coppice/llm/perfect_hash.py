"""Minimal perfect hashing of 64-bit keys using the hash-and-displace algorithm.

Keys are hashed into buckets with an average size of two. Buckets are processed largest first, and each is assigned
a pilot: the first integer that, hashed with the bucket's keys, maps them all to free slots. Singleton buckets
encode a remaining slot directly as a negative pilot. As a result, n keys fill exactly n slots, and a lookup reads
a single pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from coppice.llm.batches import lengths_to_offsets, splitmix64

PILOT_TYPE = np.dtype("<i4")

_BUCKET_SALT = np.uint64(0x9E3779B97F4A7C15)
_FINGERPRINT_SALT = np.uint64(0xD1B54A32D192ED03)


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot table."""
    return (
        splitmix64(keys.view(np.uint64) + _BUCKET_SALT) % bucket_count(n_keys)
    ).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key collides with some key in the set."""
    hashed = (
        splitmix64(splitmix64(keys.view(np.uint64)) + pilots.astype(np.uint64)) % n_keys
    )
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return a collision-free fingerprint for each key, stored in its slot to verify lookups."""
    return splitmix64(keys.view(np.uint64) + _FINGERPRINT_SALT)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilot for each bucket. Keys must be distinct; their order does not affect the result."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count():
            if not len(pending):
                break
            slots = compute_slots(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                np.array([pilot]),
                n_keys,
            )
            _, slot_idx, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            placed = (~occupied[slots] & (slot_counts[slot_idx] == 1)).all(axis=1)
            pilots[pending[placed]], occupied[slots[placed]] = pilot, True
            pending = pending[~placed]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
