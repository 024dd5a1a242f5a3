"""The final pass of the split search, which evaluates every value in the remaining ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get
from pyspark.sql.pandas.types import from_arrow_schema

from coppice.functions.columns import array_literal
from coppice.operators.thresholds import best_candidates, score_thresholds
from coppice.plans.bounded import broadcast_if_small, from_arrow
from coppice.plans.lineage import materialize
from coppice.trees.arrays import flatten_lists, run_starts
from coppice.trees.gain import SplitRule, enumerate_thresholds
from coppice.trees.search import budgets
from coppice.trees.search.examples import Examples
from coppice.trees.search.frontier import (
    CANDIDATE_SCHEMA,
    Frontier,
    CandidateRanges,
    threshold_candidates,
)

_FIELDS = ("range_no", "value", "class_no", "weight")
_BUNDLE_SCHEMA = "bundle int, range_no array<int>, value array<double>, class_no array<smallint>, weight array<smallint>"
_VALUES_PER_BATCH = 2**18


class SweepPass:
    """Shuffles the values within the ranges and scores each distinct value as a threshold.

    Range sizes are known from the histograms, so ranges are grouped into balanced bundles that one task can
    sort. If a single range is too large for that, the pass falls back to a distributed sort.
    """

    def __init__(
        self,
        frontier: Frontier,
        ranges: CandidateRanges,
        totals: np.ndarray,
        rule: SplitRule,
        parallelism: int,
    ):
        self.frontier = frontier
        self.ranges = ranges
        self.totals = totals
        self.rule = rule
        self.cores = parallelism
        rows_per_bundle = min(
            budgets.max_rows_per_task(len(totals)),
            ranges.n_rows.sum() // parallelism + 1,
        )
        self.bundle = (
            (ranges.n_rows.cumsum() - ranges.n_rows) // rows_per_bundle
        ).astype(np.int32)

    def run(self, examples: Examples) -> pa.Table:
        """Return a ``CANDIDATE_SCHEMA`` table with a few splits per node, including the best in its ranges."""
        bundles = examples.blocks.mapInArrow(self._gather, _BUNDLE_SCHEMA)
        if self.ranges.n_rows.max() > budgets.max_rows_per_task(len(self.totals)):
            return self._sweep_across_tasks(
                bundles.selectExpr(f"inline(arrays_zip({', '.join(_FIELDS)}))")
            )
        n_tasks = budgets.bundle_task_count(int(self.bundle[-1]) + 1, self.cores)
        by_bundle = bundles.repartitionById(n_tasks, "bundle").groupBy("bundle")
        candidates = by_bundle.applyInArrow(
            lambda bundle: self._sweep(bundle), from_arrow_schema(CANDIDATE_SCHEMA)
        )
        return candidates.toArrow().cast(CANDIDATE_SCHEMA)

    def _gather(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        range_widths = self.ranges.last - self.ranges.first + 1
        for routed, feature_no, range_no in self.frontier.place_in_buckets(
            batches, self.ranges, range_widths
        ):
            in_range = np.flatnonzero(range_no >= 0)
            values = routed.block.values[routed.rows[in_range], feature_no]
            buffer.append(
                (
                    range_no[in_range],
                    values,
                    routed.classes[in_range],
                    routed.weights[in_range].astype(np.int16),
                )
            )
            n_buffered += len(in_range) + 1
            if n_buffered >= _VALUES_PER_BATCH:
                yield self._by_bundle(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield self._by_bundle(buffer)

    def _by_bundle(self, buffer: list[tuple]) -> pa.RecordBatch:
        """Group the buffered values into one row of arrays per bundle."""
        columns = [np.concatenate(chunks) for chunks in zip(*buffer)]
        bundle = self.bundle[columns[0]]
        order = np.argsort(
            bundle.astype(np.min_scalar_type(self.bundle[-1])), kind="stable"
        )
        starts = run_starts(bundle[order])
        list_arrays = (
            pa.ListArray.from_arrays(np.append(starts, len(order)), column[order])
            for column in columns
        )
        return pa.record_batch(
            [bundle[order[starts]], *list_arrays], ["bundle", *_FIELDS]
        )

    def _sweep(self, bundle: pa.Table) -> pa.Table:
        return self._candidates(
            *enumerate_thresholds(
                *(flatten_lists(bundle[name]) for name in _FIELDS), self.ranges.before
            )
        )

    def _candidates(
        self, range_no: np.ndarray, threshold: np.ndarray, left_counts: np.ndarray
    ) -> pa.Table:
        node = self.ranges.node[range_no]
        gain = self.rule.gain(left_counts, self.totals.take(node, axis=1))
        return threshold_candidates(
            node, self.ranges.feature_no[range_no], threshold, gain, left_counts
        )

    def _sweep_across_tasks(self, values: DataFrame) -> pa.Table:
        """Run the same search with DataFrame operations, which scale to ranges of any size.

        A node's rows below a range are counted under negative infinity, and those above it under null.
        """
        before = self.ranges.before.astype(np.int64)
        totals = self.totals[:, self.ranges.node].astype(np.int64)
        label, range_no = nonzero = np.nonzero(totals)
        range_counts = pa.table(
            {
                "range_no": range_no,
                "label": label,
                "before": before[nonzero],
                "total": totals[nonzero],
            }
        )
        out_of_range = from_arrow(values.sparkSession, range_counts).selectExpr(
            "range_no",
            "label",
            "stack(2, double('-inf'), before, double(null), total - before) as (value, n)",
        )
        in_range = values.selectExpr(
            "range_no", "class_no", "stack(2, value, weight, double(null), -weight)"
        )
        counts = materialize(
            out_of_range.union(in_range)
            .groupBy("range_no", "label", "value")
            .agg(expr("sum(n) as n"))
        )

        is_lowest_range = get(
            array_literal((~before.any(axis=0)).tolist(), "boolean"),
            col("range_no").cast("int"),
        )
        valid_splits = (
            score_thresholds(counts, ["range_no"], self.rule.criterion)
            .where(f"least(n_left, n_right) >= {self.rule.min_child_rows}")
            .where(is_lowest_range | (col("threshold") > -np.inf))
        )
        best_thresholds = best_candidates(
            valid_splits, ["range_no"], ["threshold"]
        ).select("range_no", "threshold")
        left_rows = counts.join(broadcast_if_small(best_thresholds), "range_no").where(
            "value <= threshold"
        )
        left_table = (
            left_rows.groupBy("range_no", "threshold", "label")
            .agg(expr("sum(n) as n"))
            .toArrow()
        )
        range_no, first_indices, inverse = np.unique(
            left_table["range_no"].to_numpy(), return_index=True, return_inverse=True
        )
        left_counts = np.zeros((len(totals), len(range_no)))
        left_counts[left_table["label"].to_numpy(), inverse] = left_table[
            "n"
        ].to_numpy()
        return self._candidates(
            range_no, left_table["threshold"].to_numpy()[first_indices], left_counts
        )
