"""Pack a standard forest's training rows into blocks, using one byte per feature bin and per bootstrap count."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode, spark_partition_id

from coppice.functions.columns import array_literal
from coppice.plans.lineage import cached
from coppice.session import preferring
from coppice.trees.arrays import to_matrix, run_starts
from coppice.trees.search import budgets
from coppice.trees.standard.draws import (
    bootstrap_bags,
    decode_bag_counts,
    sample_rows_for_binning,
)

ROWS_PER_BLOCK = 2**14

_MIN_ROWS_FOR_EDGES = 10_000
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


@contextmanager
def bagged_blocks(
    rows: DataFrame, n_trees: int, max_bins: int, seed: int
) -> Iterator[tuple[DataFrame, list[np.ndarray]]]:
    """Cache rows of ``label`` and ``features`` as blocks, and yield the blocks with each feature's thresholds.

    A block holds its rows' ``classes``, their ``bins`` in row-major order, and their bootstrap counts per tree
    in ``copies``. In a partial block, the counts extend past the last row.
    """
    spark = rows.sparkSession
    with preferring(spark, _ARROW_BATCH_SETTINGS), ExitStack() as caches:
        training_df = rows.select(
            col("label").cast("smallint"), vector_to_array("features").alias("features")
        )
        with cached(training_df, StorageLevel.DISK_ONLY):
            counts_by_partition = dict(
                training_df.groupBy(spark_partition_id()).count().collect()
            )
            if not counts_by_partition:
                raise ValueError("there are no labelled rows to train on")
            partition_sizes = [
                counts_by_partition.get(partition_id, 0)
                for partition_id in range(max(counts_by_partition) + 1)
            ]
            thresholds = _fit_thresholds(
                training_df, sum(partition_sizes), max_bins, seed
            )
            blocks = caches.enter_context(
                cached(
                    _pack_blocks(
                        training_df, partition_sizes, thresholds, n_trees, seed
                    )
                )
            )
            blocks.count()
        yield blocks, thresholds


def _pack_blocks(
    rows: DataFrame,
    partition_sizes: Sequence[int],
    thresholds: Sequence[np.ndarray],
    n_trees: int,
    seed: int,
) -> DataFrame:
    """Split partitions into blocks, draw bootstrap samples, and repartition evenly into tasks of bounded size."""
    spark = rows.sparkSession
    blocks_per_partition = math.ceil(max(partition_sizes) / ROWS_PER_BLOCK)
    block_size = math.ceil(max(partition_sizes) / blocks_per_partition)

    def add_block_no(df: DataFrame, rows_per_block: int) -> DataFrame:
        local_block_expr = (
            f"(monotonically_increasing_id() % {2**33}) div {rows_per_block}"
        )
        return df.selectExpr(
            "*",
            f"int(spark_partition_id() * {blocks_per_partition} + {local_block_expr}) as block_no",
        )

    binned = add_block_no(rows, block_size).mapInArrow(
        partial(_pack_bins, thresholds=thresholds),
        "block_no int, classes binary, bins binary",
    )
    block_ids = spark.range(
        0,
        blocks_per_partition * len(partition_sizes),
        numPartitions=len(partition_sizes),
    )
    nonempty_blocks = block_ids.filter(
        block_ids.id % blocks_per_partition * block_size
        < get(array_literal(partition_sizes, "long"), spark_partition_id())
    )
    bootstrap_counts = add_block_no(
        bootstrap_bags(nonempty_blocks, block_size * n_trees, seed), 1
    ).mapInArrow(
        partial(_pack_bootstrap_counts, n_rows=block_size, n_trees=n_trees),
        "block_no int, copies array<binary>",
    )
    n_tasks = budgets.block_task_count(
        spark, sum(partition_sizes) * max(len(thresholds), n_trees // 8)
    )
    n_tasks = min(n_tasks, math.ceil(4 * sum(partition_sizes) / ROWS_PER_BLOCK))
    binned, bootstrap_counts = (
        df.repartitionById(n_tasks, "block_no") for df in (binned, bootstrap_counts)
    )
    return binned.join(bootstrap_counts.hint("merge"), "block_no")


def _pack_bins(
    batches: Iterator[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    def split_by_block() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            block_nos = batch["block_no"].to_numpy()
            for start, end in pairwise([*run_starts(block_nos), len(batch)]):
                yield block_nos[start], batch[start:end]

    for _, chunks in groupby(split_by_block(), itemgetter(0)):
        rows = pa.concat_batches([chunk for _, chunk in chunks])
        values = to_matrix(rows["features"], len(thresholds))
        bins = np.column_stack(list(map(np.searchsorted, thresholds, values.T))).astype(
            np.int8
        )
        classes = rows["label"].to_numpy()
        yield pa.record_batch(
            {
                "block_no": rows["block_no"][:1],
                "classes": [classes.tobytes()],
                "bins": [bins.tobytes()],
            }
        )


def _pack_bootstrap_counts(
    batches: Iterator[pa.RecordBatch], n_rows: int, n_trees: int
) -> Iterator[pa.RecordBatch]:
    for bag, block_no in (block for batch in batches for block in zip(*batch.columns)):
        counts = (
            decode_bag_counts(bag.as_py(), n_rows * n_trees)
            .astype(np.uint8)
            .reshape(n_rows, n_trees)
        )
        counts_by_tree = [tree_counts.tobytes() for tree_counts in counts.T.copy()]
        yield pa.record_batch(
            {"block_no": np.int32([block_no.as_py()]), "copies": [counts_by_tree]}
        )


def _fit_thresholds(
    rows: DataFrame, n_rows: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's bin edges from the same bounded sample that MLlib uses."""
    n_bins = min(max_bins, n_rows)
    fraction = min(max(n_bins**2, _MIN_ROWS_FOR_EDGES) / n_rows, 1.0)

    def fit_feature_edges(values: pa.Table) -> pa.Table:
        edges = _equal_frequency_edges(
            values["col"].to_numpy(), fraction * n_rows, n_bins
        )
        return pa.table({"pos": values["pos"][:1], "edges": [edges]})

    sample = sample_rows_for_binning(rows.select("features"), fraction, seed).select(
        posexplode("features")
    )
    edges_by_feature = sample.groupBy("pos").applyInArrow(
        fit_feature_edges, "pos int, edges array<double>"
    )
    return [np.array(edges) for _, edges in sorted(edges_by_feature.collect())]


def _equal_frequency_edges(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into approximately equal-frequency bins.

    Any shortfall from ``expected_size`` is counted as zero values.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > np.finfo(
        float
    ).eps * counts.sum() * 100:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edges, target_count = [], expected_size / n_bins
    for midpoint, (current_count, next_count) in zip(
        midpoints, pairwise(counts.cumsum().tolist())
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += expected_size / n_bins
    return np.array(edges)
