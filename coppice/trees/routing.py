"""Vectorized traversal of trees stored as flat arrays, routing a batch of rows one level at a time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.functions.columns import quote, string_literal_sql
from coppice.trees.arrays import take_unchecked


@dataclass(frozen=True, eq=False)
class Feature:
    """A feature column: either numeric, or text encoded as an index into ``categories``."""

    name: str
    categories: pa.Array | None = None

    @property
    def is_text(self) -> bool:
        return self.categories is not None

    @property
    def sql(self) -> str:
        return f"cast({quote(self.name)} as {'string' if self.is_text else 'double'})"

    def numbers(self, column: pa.Array) -> np.ndarray:
        """Encode the column as doubles. Null, NaN and unknown categories map to NaN, which always goes right."""
        if self.is_text:
            column = pc.index_in(column, self.categories).cast(pa.float64())
        return column.to_numpy(zero_copy_only=False) + 0.0


def goes_left_sql(numeric_features: Sequence[str], text_features: Sequence[str]) -> str:
    """Build the split predicate for a row joined to its node's ``_feature``, ``_threshold`` and ``_categories``."""

    def feature_value_sql(names: Sequence[str], sql_type: str) -> str:
        values = (
            f"if(_feature = {string_literal_sql(name)}, cast({quote(name)} as {sql_type}), null)"
            for name in names
        )
        return f"coalesce({', '.join([*values, f'cast(null as {sql_type})'])})"

    return (
        f"if(_threshold is null, array_contains(_categories, {feature_value_sql(text_features, 'string')}),"
        f" {feature_value_sql(numeric_features, 'double')} <= nanvl(_threshold, null))"
    )


def feature_matrix(
    features: Sequence[Feature], columns: Sequence[pa.Array]
) -> np.ndarray:
    """Encode the columns as a matrix of doubles with shape ``(n_rows, n_features)``."""
    return np.column_stack(
        [feature.numbers(column) for feature, column in zip(features, columns)]
    )


@dataclass(frozen=True, eq=False)
class Router:
    """The split conditions of a node table, stored as arrays indexed by node position.

    A node's left child is at index ``right - 1``. A leaf's condition is always false and it is its own right child,
    so rows that reach a leaf stay there while the rest of the batch continues.
    """

    roots: np.ndarray
    depths: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    right: np.ndarray
    category_base: np.ndarray
    listed: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table, features: Sequence[Feature]) -> Router:
        """Flatten a node table that is sorted by tree and node number."""
        node_no = nodes["node_no"].to_numpy()
        threshold = nodes["threshold"].to_numpy().copy()
        is_split = nodes["feature"].is_valid().to_numpy()
        is_categorical = (
            is_split
            & nodes["threshold"].is_null().to_numpy()
            & nodes["categories"].is_valid().to_numpy()
        )
        threshold[~is_split] = np.nan

        right = np.arange(len(node_no))
        right[is_split] = _right_children(
            nodes["tree_no"].to_numpy(), node_no, is_split
        )

        # All categorical splits share one sorted lookup array, keyed by the node's base offset plus the category code.
        stride = max(
            (len(feature.categories) for feature in features if feature.is_text),
            default=0,
        )
        category_base = np.where(
            is_categorical, np.arange(len(node_no)) * float(stride), np.nan
        )
        feature_no = np.zeros(len(node_no), dtype=np.int64)
        category_keys = [[np.inf]]
        for feature_index, feature in enumerate(features):
            uses_feature = (
                pc.equal(nodes["feature"], feature.name).fill_null(False).to_numpy()
            )
            node_indices = np.flatnonzero(
                uses_feature & (is_categorical == feature.is_text)
            )
            feature_no[node_indices] = feature_index
            if feature.is_text:
                category_lists = nodes["categories"].take(node_indices).combine_chunks()
                category_nodes = node_indices[
                    pc.list_parent_indices(category_lists).to_numpy()
                ]
                category_keys.append(
                    category_base[category_nodes]
                    + feature.numbers(category_lists.flatten())
                )

        roots = np.flatnonzero(node_no == 1)
        depths = np.array(
            [
                int(max_node_no).bit_length() - 1
                for max_node_no in np.maximum.reduceat(node_no, roots)
            ]
        )
        return cls(
            roots,
            depths,
            feature_no,
            threshold,
            right,
            category_base,
            np.sort(np.concatenate(category_keys)),
        )

    def descend(
        self,
        matrix: np.ndarray,
        row_indices: np.ndarray,
        tree_indices: np.ndarray | int,
    ) -> np.ndarray:
        """Return the leaf index for each selected matrix row, given either one tree per row or one tree for all rows."""
        values = matrix.ravel()
        row_offsets = row_indices * matrix.shape[1]
        node_indices = self.roots[tree_indices]
        for _ in range(np.max(self.depths[tree_indices], initial=0)):
            feature_values = take_unchecked(
                values, row_offsets + take_unchecked(self.feature_no, node_indices)
            )
            goes_left = feature_values <= take_unchecked(self.threshold, node_indices)
            if len(self.listed) > 1:
                keys = feature_values + take_unchecked(self.category_base, node_indices)
                valid = np.flatnonzero(~np.isnan(keys))
                goes_left[valid] = (
                    self.listed[np.searchsorted(self.listed, keys[valid])]
                    == keys[valid]
                )
            node_indices = take_unchecked(self.right, node_indices) - goes_left
        return np.broadcast_to(node_indices, row_indices.shape)


def _right_children(
    tree_no: np.ndarray, node_no: np.ndarray, is_split: np.ndarray
) -> np.ndarray:
    """Return the index of each split node's right child. Raise ``ValueError`` if a tree is malformed."""
    unique_tree_nos, tree_rank = np.unique(tree_no, return_inverse=True)
    unique_node_nos, node_rank = np.unique(node_no, return_inverse=True)
    right_no = 2 * node_no[is_split] + 1
    keys = tree_rank[is_split] * len(unique_node_nos) + np.searchsorted(
        unique_node_nos, right_no
    )
    right = np.searchsorted(tree_rank * len(unique_node_nos) + node_rank, keys).clip(
        max=len(node_no) - 1
    )
    has_children = (
        (tree_no[right] == tree_no[is_split])
        & (node_no[right] == right_no)
        & (node_no[right - 1] == right_no - 1)
    )
    if not has_children.all() or np.count_nonzero(node_no == 1) != len(unique_tree_nos):
        raise ValueError(
            "every tree needs one root, and every splitting node i the children 2i and 2i+1"
        )
    return right
