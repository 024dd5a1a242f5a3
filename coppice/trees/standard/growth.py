"""Standard random forest training: tasks build class histograms, which are shuffled by node to select splits."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, transform

from coppice.functions.columns import array_literal
from coppice.trees.arrays import to_list_array, to_matrix, take_unchecked
from coppice.trees.routing import Router
from coppice.trees.standard.draws import scala_map_key_order, sample_feature_subsets

_COUNTERS_PER_BUNDLE = 2**17
_SPLIT_SCHEMA = "node bigint, feature_no bigint, last_bin bigint, gain double, `left` array<bigint>, `right` array<bigint>"


@dataclass(eq=False, slots=True)
class Node:
    """A node at index ``position`` in its tree's node list. As in ``Router``, a leaf is its own ``right`` child."""

    position: int
    right: int
    depth: int
    counts: np.ndarray | None = None
    feature_no: int = 0
    last_bin: int = -1
    gain: float = -1.0

    @property
    def is_leaf(self) -> bool:
        return self.right == self.position


def build_router(tree: Sequence[Node], threshold: np.ndarray, depth: int) -> Router:
    """Build a router that traverses a single tree down to ``depth``."""
    return Router(
        roots=np.zeros(1, dtype=np.int64),
        depths=np.array([depth]),
        feature_no=np.array([node.feature_no for node in tree]),
        threshold=threshold,
        right=np.array([node.right for node in tree]),
        category_base=np.empty(0),
        listed=np.empty(0),
    )


def gini(counts: np.ndarray) -> np.ndarray:
    """Compute Gini impurity from class counts (axis 0), matching MLlib's rounding so near ties resolve identically."""
    total = counts.sum(axis=0)
    impurity = (total > 0).astype(float)
    divisor = np.maximum(total, 1.0)
    for class_count in counts:
        impurity -= np.square(class_count / divisor)
    return impurity


def grow_forest(
    blocks_df: DataFrame,
    n_bins: np.ndarray,
    n_classes: int,
    n_trees: int,
    max_depth: int,
    max_task_bytes: int,
    seed: int,
) -> list[list[Node]]:
    """Train a forest and return the nodes of each tree.

    Each pass pops as many pending nodes off the stack as fit within ``max_task_bytes`` of histogram memory.
    """
    spark = blocks_df.sparkSession
    subset_size = math.ceil(math.sqrt(len(n_bins))) if n_trees > 1 else len(n_bins)
    subset_sampler = sample_feature_subsets(spark, len(n_bins), subset_size, seed)
    trees = [[Node(0, 0, 0)] for _ in range(n_trees)]
    node_stack = [(tree_no, tree[0]) for tree_no, tree in enumerate(trees)]
    while node_stack:
        feature_subsets, active_nodes, histogram_bytes = [], defaultdict(dict), 0
        while node_stack:
            subset = next(subset_sampler)
            histogram_bytes += 8 * n_classes * n_bins[subset].sum()
            if feature_subsets and histogram_bytes > max_task_bytes:
                break
            tree_no, node = node_stack.pop()
            active_nodes[tree_no][len(feature_subsets)] = node
            feature_subsets.append(subset)

        routes = {
            tree_no: _build_pass_router(trees[tree_no], nodes, len(feature_subsets))
            for tree_no, nodes in active_nodes.items()
        }
        splits = SplitPass(
            routes, np.array(feature_subsets), n_classes, int(n_bins.max())
        ).run(blocks_df)
        split_params = splits.select(["feature_no", "last_bin", "gain"]).to_pylist()
        child_counts = np.stack(
            [to_matrix(splits[side], n_classes) for side in ("left", "right")], axis=1
        )
        for tree_no in scala_map_key_order(spark, active_nodes):
            tree = trees[tree_no]
            for node_idx, node in active_nodes[tree_no].items():
                node.counts = child_counts[node_idx].sum(axis=0)
                if split_params[node_idx]["gain"] <= 0 or node.depth == max_depth:
                    continue
                node.feature_no, node.last_bin, node.gain = split_params[
                    node_idx
                ].values()
                node.right = len(tree) + 1
                for counts in child_counts[node_idx]:
                    tree.append(Node(len(tree), len(tree), node.depth + 1, counts))
                    if node.depth + 1 < max_depth and np.count_nonzero(counts) > 1:
                        node_stack.append((tree_no, tree[-1]))
    return trees


def _build_pass_router(
    tree: Sequence[Node], active_nodes: dict[int, Node], n_active: int
) -> tuple[Router, np.ndarray]:
    """Return a router over binned features and each node's index in the pass (``n_active`` for inactive nodes)."""
    router = build_router(
        tree,
        np.int8([node.last_bin for node in tree]),
        max(node.depth for node in active_nodes.values()),
    )
    node_indices = np.full(len(tree), n_active)
    node_indices[[node.position for node in active_nodes.values()]] = list(active_nodes)
    return router, node_indices


@dataclass(frozen=True, eq=False)
class SplitPass:
    """A single pass over the blocks that finds splits for the active nodes of the trees in ``routes``.

    ``drawn`` holds the feature subset sampled for each node.
    """

    routes: dict[int, tuple[Router, np.ndarray]]
    drawn: np.ndarray
    n_classes: int
    n_bins: int

    def run(self, blocks_df: DataFrame) -> pa.Table:
        """Return the best split for each active node, in node order.

        Sample weights are read from the cache only for the trees in this pass.
        """
        sample_weights = transform(
            array_literal(self.routes, "int"), lambda tree_no: get("copies", tree_no)
        )
        input_df = blocks_df.select("classes", "bins", sample_weights.alias("copies"))
        histograms_df = input_df.mapInArrow(
            self._count, "bundle int, slots binary, counts binary"
        )
        n_partitions = min(
            blocks_df.sparkSession.sparkContext.defaultParallelism, self._n_bundles
        )
        select_splits = SplitPass({}, self.drawn, self.n_classes, self.n_bins)._decide
        return (
            histograms_df.repartitionById(n_partitions, "bundle")
            .mapInArrow(select_splits, _SPLIT_SCHEMA)
            .toArrow()
            .sort_by("node")
        )

    @property
    def _node_size(self) -> int:
        return self.drawn.shape[1] * self.n_classes * self.n_bins

    @property
    def _bundle_nodes(self) -> int:
        return max(1, _COUNTERS_PER_BUNDLE // self._node_size)

    @property
    def _n_bundles(self) -> int:
        return math.ceil(len(self.drawn) / self._bundle_nodes)

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build a sparse histogram per node bundle, indexed by node, class, sampled feature and bin."""
        # Rows in inactive nodes go to a dummy histogram, which is cheaper than filtering them out.
        counts = np.zeros((len(self.drawn) + 1) * self._node_size, dtype=np.int32)
        lookups = [
            (
                router,
                node_indices * self._node_size,
                self.drawn.T.take(node_indices, axis=1, mode="clip"),
            )
            for router, node_indices in self.routes.values()
        ]
        for block in (block for batch in batches for block in zip(*batch.columns)):
            classes = np.frombuffer(block[0].as_buffer(), np.int16)
            bins = np.frombuffer(block[1].as_buffer(), np.int8).reshape(
                len(classes), -1
            )
            class_offsets = classes.astype(np.int64) * (
                self._node_size // self.n_classes
            )
            for (router, node_offsets, feature_nos), sample in zip(
                lookups, block[2].values
            ):
                sample_weights = np.frombuffer(
                    sample.as_buffer(), np.uint8, len(classes)
                )
                rows = np.flatnonzero(sample_weights > 0)
                node_positions = np.ascontiguousarray(router.descend(bins, rows, 0))
                offsets = take_unchecked(node_offsets, node_positions) + take_unchecked(
                    class_offsets, rows
                )
                row_offsets = rows * bins.shape[1]
                weights = take_unchecked(sample_weights, rows).astype(counts.dtype)
                for subset_idx, feature_no in enumerate(feature_nos):
                    feature_bins = take_unchecked(
                        bins.ravel(),
                        row_offsets + take_unchecked(feature_no, node_positions),
                    )
                    np.add.at(
                        counts[subset_idx * self.n_bins :],
                        offsets + feature_bins,
                        weights,
                    )

        bundle_size = self._bundle_nodes * self._node_size
        bundles = np.split(
            counts[: -self._node_size],
            range(bundle_size, bundle_size * self._n_bundles, bundle_size),
        )
        nonzero_indices = [
            np.flatnonzero(bundle > 0).astype(np.int32) for bundle in bundles
        ]
        yield pa.record_batch(
            {
                "bundle": np.arange(len(bundles), dtype=np.int32),
                "slots": [indices.tobytes() for indices in nonzero_indices],
                "counts": [
                    bundle[indices].tobytes()
                    for bundle, indices in zip(bundles, nonzero_indices)
                ],
            }
        )

    def _decide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge each bundle's partial histograms incrementally, then select its best splits."""
        merged = defaultdict(
            lambda: np.zeros(self._bundle_nodes * self._node_size, dtype=np.int64)
        )
        for bundle, indices, counts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            indices, counts = (
                np.frombuffer(field.as_buffer(), np.int32)
                for field in (indices, counts)
            )
            merged[bundle.as_py()][indices] += counts
        for bundle, counts in merged.items():
            nodes = np.arange(len(self.drawn))[bundle * self._bundle_nodes :][
                : self._bundle_nodes
            ]
            histograms = counts.reshape(
                self._bundle_nodes, self.n_classes, -1, self.n_bins
            )[: len(nodes)]
            yield self._best(nodes, histograms.swapaxes(0, 1))

    def _best(self, nodes: np.ndarray, histograms: np.ndarray) -> pa.RecordBatch:
        """Select the highest-gain split for each node.

        Ties are broken by feature sampling order, then by lowest bin. A split with an empty child has a gain of -1.
        """
        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        n_left = left.sum(axis=0)
        n_right = right.sum(axis=0)
        n_rows = np.maximum(n_left + n_right, 1)
        gain = (
            gini(parent) - n_left / n_rows * gini(left) - n_right / n_rows * gini(right)
        )
        gain[(n_left == 0) | (n_right == 0)] = -1
        subset_idx, last_bin = np.divmod(
            gain.reshape(len(nodes), -1).argmax(axis=1), self.n_bins
        )
        best_idx = (np.arange(len(nodes)), subset_idx, last_bin)
        child_counts = [to_list_array(side[:, *best_idx].T) for side in (left, right)]
        columns = [
            nodes,
            self.drawn[nodes, subset_idx],
            last_bin,
            gain[best_idx],
            *child_counts,
        ]
        return pa.record_batch(
            columns, ["node", "feature_no", "last_bin", "gain", "left", "right"]
        )
