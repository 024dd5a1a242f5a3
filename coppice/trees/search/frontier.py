"""State sent to split search tasks: the active nodes and the value ranges still to be searched."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coppice.trees.arrays import to_list_array, to_matrix, take_unchecked
from coppice.trees.gain import argmax_per_group
from coppice.trees.routing import Router
from coppice.trees.search.examples import Block, BlockEncoder, TreePlan

# Candidate splits of active nodes, by threshold or category codes, with the left child's class counts.
CANDIDATE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "feature_no": pa.int64(),
        "threshold": pa.float64(),
        "codes": pa.list_(pa.int64()),
        "gain": pa.float64(),
        "left": pa.list_(pa.float64()),
    }
)


def threshold_candidates(
    node: np.ndarray,
    feature_no: np.ndarray,
    threshold: np.ndarray,
    gain: np.ndarray,
    left_counts: np.ndarray,
) -> pa.Table:
    """Return the best split per node as a ``CANDIDATE_SCHEMA`` table, keeping the first on ties.

    The input must be sorted by node, feature and threshold.
    """
    best = argmax_per_group(gain, node)
    null_codes = pa.nulls(len(best), CANDIDATE_SCHEMA.field("codes").type)
    columns = [
        node[best],
        feature_no[best],
        threshold[best],
        null_codes,
        gain[best],
        to_list_array(left_counts[:, best].T),
    ]
    return pa.table(columns, schema=CANDIDATE_SCHEMA)


class CandidateRanges(NamedTuple):
    """Cell ranges, from ``first`` to ``last`` inclusive, that may contain a node's best split.

    Ranges are sorted by node, feature and cell. ``before`` holds the class counts of the node's rows in lower
    cells, which is all the search needs from those rows.
    """

    node: np.ndarray
    feature_no: np.ndarray
    first: np.ndarray
    last: np.ndarray
    n_rows: np.ndarray
    before: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table, n_classes: int) -> CandidateRanges:
        """Build ranges from an Arrow table, which does not need to be sorted."""
        *columns, before = table.sort_by(
            [(name, "ascending") for name in ("node", "feature_no", "first")]
        ).columns
        return cls(
            *(column.to_numpy() for column in columns), to_matrix(before, n_classes).T
        )

    def table(self) -> pa.Table:
        """Return a ``RANGE_SCHEMA`` table with one row per range."""
        return pa.table([*self[:-1], to_list_array(self.before.T)], schema=RANGE_SCHEMA)

    def first_buckets(self, steps: np.ndarray) -> np.ndarray:
        """Return each range's first bucket index, then the total bucket count, for bucket widths ``steps``."""
        return np.append(0, ((self.last - self.first) // steps + 1).cumsum())


RANGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(CandidateRanges._fields, pa.int64()),
        "before": pa.list_(pa.float64()),
    }
)


class RoutedRows(NamedTuple):
    """The ``rows`` of a block that are in one plan's sample and are routed to an active ``node``."""

    block: Block
    plan_no: int
    rows: np.ndarray
    node: np.ndarray
    classes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True, eq=False)
class Frontier:
    """The active nodes of a set of trees, as ``positions`` in their router. Searches index them in that order.

    Each group of rows has one tree per plan: tree ``t`` follows plan ``t % len(plans)`` on the rows of group
    ``t // len(plans)``.
    """

    encoding: BlockEncoder
    router: Router
    plans: Sequence[TreePlan]
    positions: np.ndarray

    def plan_nos(self) -> np.ndarray:
        """Return the plan index of each active node."""
        return (np.searchsorted(self.router.roots, self.positions, "right") - 1) % len(
            self.plans
        )

    def whole_ranges(self, totals: np.ndarray) -> CandidateRanges:
        """Return one range covering all values for each active node and each feature it may split on."""
        features_by_node = [
            self.plans[plan_no].feature_nos for plan_no in self.plan_nos()
        ]
        node = np.repeat(
            np.arange(len(features_by_node)),
            [len(features) for features in features_by_node],
        )
        feature_no = np.concatenate(features_by_node)
        last = self.encoding.n_edges[feature_no] - 1
        node, feature_no, last = (
            array[last >= 0] for array in (node, feature_no, last)
        )
        before = np.zeros((len(totals), len(node)), dtype=np.int8)
        return CandidateRanges(
            node,
            feature_no,
            np.zeros_like(last),
            last,
            totals.sum(axis=0)[node],
            before,
        )

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedRows]:
        """Route each block's rows through the trees of every plan that has active nodes."""
        position_to_node = np.full(len(self.router.right), -1)
        position_to_node[self.positions] = np.arange(len(self.positions))
        plan_nos = np.unique(self.plan_nos())
        is_grouped = len(self.router.roots) > len(self.plans)
        for block in self.encoding.unpack(batches):
            for plan_no in plan_nos:
                weights = block.weights[self.plans[plan_no].sample_no]
                rows = np.flatnonzero(weights > 0)
                tree_nos = (
                    block.groups[rows] * len(self.plans) + plan_no
                    if is_grouped
                    else plan_no
                )
                node = take_unchecked(
                    position_to_node, self.router.descend(block.values, rows, tree_nos)
                )
                rows, node = rows[node >= 0], node[node >= 0]
                yield RoutedRows(
                    block,
                    plan_no,
                    rows,
                    node,
                    block.classes[rows],
                    weights[rows].astype(np.int64),
                )

    def place_in_buckets(
        self,
        batches: Iterator[pa.RecordBatch],
        ranges: CandidateRanges,
        steps: np.ndarray,
    ) -> Iterator[tuple[RoutedRows, int, np.ndarray]]:
        """Route rows with ``place`` and yield their bucket indices per feature, with -1 for values outside all ranges."""
        # A flat lookup table has one entry for every cell of every feature searched in each active node.
        plan_nos = self.plan_nos()
        widths = np.zeros((len(self.plans), len(self.encoding.edges)), dtype=np.int64)
        widths[plan_nos[ranges.node], ranges.feature_no] = (
            self.encoding.n_edges[ranges.feature_no] + 1
        )
        feature_start = _start_offsets(widths)
        node_start = _start_offsets(widths.sum(axis=1)[plan_nos])
        range_start = (
            node_start[ranges.node]
            + feature_start[plan_nos[ranges.node], ranges.feature_no]
            + ranges.first
        )

        sizes = ranges.last - ranges.first + 1
        offsets = np.arange(sizes.sum()) - _start_offsets(sizes).repeat(sizes)
        cell_to_bucket = np.full(widths[plan_nos].sum(), -1, dtype=np.int32)
        first_bucket = ranges.first_buckets(steps)[:-1]
        cell_to_bucket[range_start.repeat(sizes) + offsets] = first_bucket.repeat(
            sizes
        ) + offsets // steps.repeat(sizes)

        for routed in self.place(batches):
            start = take_unchecked(node_start, routed.node)
            for feature_no in np.flatnonzero(widths[routed.plan_no]):
                cells = start + take_unchecked(
                    routed.block.cells[feature_no], routed.rows
                )
                yield routed, feature_no, take_unchecked(
                    cell_to_bucket[feature_start[routed.plan_no, feature_no] :], cells
                )


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum(axis=-1) - sizes
