"""Grow any number of trees together, one level at a time, as in PLANET (Panda et al., 2009).

The number of data passes scales with depth, not with the number of trees, nodes, features or thresholds. Rows
are never shuffled or rewritten: each pass finds a row's node by routing it through the partially grown trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.trees.arrays import to_matrix
from coppice.trees.gain import SplitRule, weighted_impurity
from coppice.trees.model import NODE_COLUMNS, NODE_ORDER
from coppice.trees.routing import Router
from coppice.trees.search.examples import BlockEncoder, Examples, TreePlan
from coppice.trees.search.frontier import Frontier
from coppice.trees.search.passes import best_splits, count_classes

# Node numbers double with each level and must fit in a bigint.
MAX_DEPTH = 62
MAX_GROWN_NODES = 2_000_000


@dataclass(frozen=True, kw_only=True)
class TreeLimits:
    """Stopping conditions and split criterion for tree training.

    A node is a leaf at ``max_depth`` (the root has depth 0), with at most ``min_instances_per_node`` rows, or
    if no split with ``min_child_instances`` rows in each child gains more than ``min_info_gain``. Gain is the
    Gini decrease under "gini" and the gain ratio under "entropy".

    With more than two classes, ``category_search`` controls categorical splits: "exact" evaluates all subsets and
    rejects high-cardinality features, while "by_rate" supports any cardinality but may miss the best split.
    """

    max_depth: int = 5
    min_instances_per_node: int = 10
    min_info_gain: float = 0.01
    min_child_instances: int = 1
    criterion: str = "gini"
    category_search: str = "exact"

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must lie between 0 and {MAX_DEPTH}, not {self.max_depth}"
            )
        self.split_rule()

    def split_rule(self) -> SplitRule:
        """Build the ``SplitRule``. Splits need a positive gain even if ``min_info_gain`` is negative."""
        min_gain = max(self.min_info_gain, 0.0)
        return SplitRule(
            self.criterion,
            min_gain,
            self.min_child_instances,
            category_search=self.category_search,
        )

    def may_split(self, depth: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes eligible for splitting, given their depths and class counts."""
        is_impure = np.count_nonzero(totals, axis=0) > 1
        return (
            is_impure
            & (totals.sum(axis=0) > self.min_instances_per_node)
            & (depth < self.max_depth)
        )


@dataclass
class Level:
    """Nodes searched together across one or more trees, stored as parallel arrays. A leaf has ``feature_no`` -1."""

    tree_no: np.ndarray
    node_no: np.ndarray
    totals: np.ndarray

    def __post_init__(self) -> None:
        self.feature_no = np.full(len(self.node_no), -1)
        self.threshold = np.full(len(self.node_no), np.nan)
        self.categories = np.full(len(self.node_no), None)
        self.left = np.zeros_like(self.totals)

    @classmethod
    def roots(cls, totals: np.ndarray) -> Level:
        """Create the root level from each tree's class counts."""
        return cls(
            np.arange(totals.shape[1]), np.ones(totals.shape[1], dtype=np.int64), totals
        )

    @property
    def depth(self) -> np.ndarray:
        return np.searchsorted(
            2 ** np.arange(1, MAX_DEPTH + 1), self.node_no, "right"
        ).astype(np.int32)

    def accept(
        self, active_nodes: np.ndarray, splits: pa.Table, encoding: BlockEncoder
    ) -> None:
        """Record the ``best_splits`` results for the nodes indexed by ``active_nodes``."""
        split_nodes = active_nodes[splits["node"].to_numpy()]
        self.feature_no[split_nodes] = splits["feature_no"]
        self.threshold[split_nodes] = splits["threshold"]
        self.left[:, split_nodes] = to_matrix(splits["left"], len(self.totals)).T
        for node, codes in zip(split_nodes, splits["codes"].to_pylist()):
            if codes is not None:
                self.categories[node] = (
                    encoding.features[self.feature_no[node]]
                    .categories.take(codes)
                    .to_pylist()
                )

    def children(self) -> Level:
        """Return the next level, with each split node's left child followed by its right child."""
        is_split = self.feature_no >= 0
        child_counts = np.stack(
            [self.left[:, is_split], (self.totals - self.left)[:, is_split]], axis=2
        )
        node_no = (2 * self.node_no[is_split, None] + [0, 1]).ravel()
        return Level(
            self.tree_no[is_split].repeat(2),
            node_no,
            child_counts.reshape(len(child_counts), len(node_no)),
        )

    def table(
        self, features: Sequence[str], classes: pa.Array, rule: SplitRule
    ) -> pa.Table:
        """Convert the level to a node table, including training statistics."""
        is_leaf = self.feature_no < 0
        n_rows = self.totals.sum(axis=0)
        majority_class = (
            self.totals.argmax(axis=0)
            if len(classes)
            else pa.nulls(len(is_leaf), pa.int64())
        )
        return pa.table(
            {
                "tree_no": self.tree_no.astype(np.int32),
                "node_no": self.node_no,
                "depth": self.depth,
                "feature": pa.array(features, pa.string()).take(
                    pa.array(self.feature_no, mask=is_leaf)
                ),
                "threshold": pa.array(self.threshold, mask=np.isnan(self.threshold)),
                "categories": pa.array(self.categories, pa.list_(pa.string())),
                "prediction": classes.take(majority_class),
                "n_rows": n_rows.astype(np.int64),
                "n_correct": self.totals.max(axis=0, initial=0).astype(np.int64),
                "n_left": pa.array(
                    self.left.sum(axis=0).astype(np.int64), mask=is_leaf
                ),
                "impurity": weighted_impurity(self.totals, rule.criterion)
                / np.maximum(n_rows, 1),
                "decrease": pa.array(
                    rule.decrease(self.left, self.totals - self.left, self.totals),
                    mask=is_leaf,
                ),
                "gain": pa.array(rule.gain(self.left, self.totals), mask=is_leaf),
            }
        )


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees on ``examples``, starting at the roots or at the leaves of the sorted node table ``stored``."""

    examples: Examples
    plans: Sequence[TreePlan]
    rule: SplitRule
    stored: pa.Table | None = None

    def first_level(self, n_groups: int = 1) -> Level:
        """Return the starting nodes with their class counts."""
        encoding = self.examples.encoding
        n_trees = n_groups * len(self.plans)
        if self.stored is None:
            level = Level.roots(
                np.tile(encoding.class_sizes[:, None].astype(float), n_trees)
            )
            if n_groups == 1 and not self.examples.is_sampled:
                return level
        else:
            leaves = self.stored.filter(self.stored["feature"].is_null())
            zero_counts = np.zeros((len(encoding.classes), leaves.num_rows))
            level = Level(
                leaves["tree_no"].to_numpy(), leaves["node_no"].to_numpy(), zero_counts
            )
        level.totals = count_classes(
            self.examples, self._frontier([level], np.arange(len(level.node_no)))
        )
        return level

    def split(self, levels: Sequence[Level], can_split: np.ndarray) -> None:
        """Find and record the best split for each node of the last level selected by ``can_split``."""
        level = levels[-1]
        active_nodes = np.flatnonzero(can_split)
        splits = best_splits(
            self.examples,
            self._frontier(levels, active_nodes),
            level.totals[:, active_nodes],
            self.rule,
        )
        level.accept(active_nodes, splits, self.examples.encoding)

    def grow(self, limits: TreeLimits, n_groups: int = 1) -> pa.Table:
        """Grow one tree per group and plan from the first level, and return their node table."""
        levels = [self.first_level(n_groups)]
        while (
            can_split := limits.may_split(levels[-1].depth, levels[-1].totals)
        ).any():
            if (
                sum(len(level.node_no) for level in levels) + 2 * can_split.sum()
                > MAX_GROWN_NODES
            ):
                raise ValueError(
                    f"the model could outgrow {MAX_GROWN_NODES:,} nodes; use fewer or flatter trees"
                )
            self.split(levels, can_split)
            levels.append(levels[-1].children())
        return self.table(levels)

    def table(self, levels: Sequence[Level]) -> pa.Table:
        """Return the sorted node table for ``levels``, excluding nodes with no training rows."""
        nodes = self._nodes(levels).sort_by(NODE_ORDER)
        return nodes.filter(nodes["n_rows"].to_numpy() > 0)

    def _nodes(self, levels: Sequence[Level]) -> pa.Table:
        encoding = self.examples.encoding
        feature_names = [feature.name for feature in encoding.features]
        return pa.concat_tables(
            level.table(feature_names, encoding.classes, self.rule) for level in levels
        )

    def _frontier(self, levels: Sequence[Level], active_nodes: np.ndarray) -> Frontier:
        encoding = self.examples.encoding
        nodes = self._nodes(levels).select(NODE_COLUMNS).drop_columns("prediction")
        if self.stored is not None:
            stored_splits = self.stored.filter(
                self.stored["feature"].is_valid()
            ).select(nodes.column_names)
            nodes = pa.concat_tables([stored_splits.cast(nodes.schema), nodes])
        order = pc.sort_indices(nodes, NODE_ORDER).to_numpy()
        positions = np.argsort(order)[nodes.num_rows - len(levels[-1].node_no) :]
        router = Router.from_nodes(nodes.take(order), encoding.features)
        return Frontier(
            encoding.without_categories(), router, self.plans, positions[active_nodes]
        )
