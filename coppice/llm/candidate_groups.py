"""Turn the buckets of a similarity index into size-bounded tiles for pairwise comparison.

Similar rows share many buckets, so buckets are first merged into groups. A row's payload is then shuffled about
once instead of once per bucket. A group too large for a task is split into blocks, and a tile consists of one or
two blocks. Candidate pairs are only materialized within a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, greatest, least

from coppice.llm.batches import iter_group_aligned_batches, run_offsets
from coppice.plans.joins import lookup_join


def merge_buckets(
    entries: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map (``id``, ``bucket``) entries to (``id``, ``group``) so that rows sharing a bucket also share a group.

    A bucket's leader is its minimum id. Each bucket is assigned to the smallest leader among the buckets containing
    its own leader. Merging stops after this one hop, so groups do not chain transitively. Rows that appear only in
    singleton buckets are dropped.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets = persist(buckets.filter("leader < last").drop("last"))
    members = persist(
        lookup_join(entries, shared_buckets, "bucket", "inner")
        .select("id", "leader")
        .distinct()
    )
    groups = persist(
        members.groupBy("id")
        .agg(F.min("leader").alias("group"))
        .withColumnRenamed("id", "leader")
    )
    return (
        lookup_join(members, groups, "leader", "inner").select("id", "group").distinct()
    )


def assign_tiles(
    members: DataFrame,
    block_expr: str,
    partners_expr: str,
    group_keys: Sequence[str] = ("group",),
) -> DataFrame:
    """Replicate each row to one tile per block in the ``partners_expr`` array, then partition and sort by tile."""
    exploded = members.withColumn("block", expr(block_expr)).withColumn(
        "partner", explode(expr(partners_expr))
    )
    tiled = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return (
        tiled.drop("partner")
        .repartition(*group_keys, "low", "high")
        .sortWithinPartitions(*group_keys, "low", "high", "block")
    )


def read_tiles(
    batches: Iterator[pa.RecordBatch], group_keys: Sequence[str] = ("group",)
) -> Iterator[tuple[pa.RecordBatch, list[tuple[range, range]]]]:
    """Yield batches of complete tiles with the row ranges of each tile's two blocks (equal for a single-block tile)."""
    tile_keys = [*group_keys, "low", "high"]
    for batch in iter_group_aligned_batches(batches, tile_keys):
        blocks, tiles = batch["block"].to_numpy(), []
        low = batch["low"].to_numpy()
        high = batch["high"].to_numpy()
        for start, stop in pairwise(
            run_offsets(*(batch[key].to_numpy() for key in tile_keys)).tolist()
        ):
            n_low = (blocks[start:stop] == low[start]).sum()
            n_high = (blocks[start:stop] == high[start]).sum()
            if n_low and n_high:
                tiles.append((range(start, start + n_low), range(stop - n_high, stop)))
        yield batch, tiles
