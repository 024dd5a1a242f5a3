"""Keeping all cores busy, without shuffling tables that are spread well enough already."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Files up to this size are usually a single Parquet row group, which only one task can read.
SMALL_INPUT_BYTES = 64 * 2**20

# How many times its even share of the rows a partition may hold.
MAX_IMBALANCE = 1.25


def has_small_input(rows: DataFrame) -> bool:
    """Whether all that a table is computed from is known to be small. This runs no job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(sources.apply(at).stats().sizeInBytes() for at in range(sources.size()))
        <= SMALL_INPUT_BYTES
    )


def spread(rows: DataFrame) -> DataFrame:
    """Deal a small input out over all cores before heavy per-row work. A large one arrives in many parts."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if has_small_input(rows)
        else rows
    )


def balanced_partition_count(sizes: Sequence[int], wanted: int) -> int:
    """``wanted``, or up to twice as many if partitions of these sizes then merge evenly and need no shuffle."""
    return next(
        (
            count
            for count in range(wanted, 2 * wanted + 1)
            if _can_coalesce_evenly(sizes, count)
        ),
        wanted,
    )


def rebalance_partitions(
    rows: DataFrame, sizes: Sequence[int], n_partitions: int
) -> DataFrame:
    """A table with partitions of these sizes in at most so many, shuffled only if one would far exceed its share."""
    return (
        rows.coalesce(n_partitions)
        if _can_coalesce_evenly(sizes, n_partitions)
        else rows.repartition(n_partitions)
    )


def _can_coalesce_evenly(sizes: Sequence[int], n_partitions: int) -> bool:
    """Whether ``coalesce`` stays even at its worst.

    It cannot split a partition and may put the largest together. To keep rows on their host, it may also give one
    task a tenth of all partitions more than another.
    """
    together = (
        math.ceil(len(sizes) / n_partitions) + len(sizes) // 10
        if len(sizes) > n_partitions
        else 1
    )
    return (
        sum(heapq.nlargest(together, sizes))
        <= MAX_IMBALANCE * sum(sizes) / n_partitions
    )
