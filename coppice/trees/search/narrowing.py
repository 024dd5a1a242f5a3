"""One histogram pass of the split search.

Each task counts classes per bucket of values, so shuffle size depends on the number of buckets rather than
rows. The merged counts give the exact gain at each bucket's upper edge and an upper bound on the gain inside
it. Buckets whose bound is below the best gain are pruned, as in BOAT (Gehrke et al., 1999).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from coppice.trees.arrays import flatten_lists, run_starts
from coppice.trees.categories import best_category_split
from coppice.trees.gain import SplitRule, round_gain, running_counts
from coppice.trees.search import budgets
from coppice.trees.search.examples import Examples
from coppice.trees.search.frontier import (
    CANDIDATE_SCHEMA,
    RANGE_SCHEMA,
    Frontier,
    CandidateRanges,
    threshold_candidates,
)

_HISTOGRAM_SCHEMA = "node int, slots array<int>, counts array<bigint>"
_PASS_RESULT_SCHEMA = pa.schema(
    {
        "settled": pa.list_(pa.struct(CANDIDATE_SCHEMA)),
        "remaining": pa.list_(pa.struct(RANGE_SCHEMA)),
    }
)


class HistogramPass:
    """Buckets numeric ranges by ``step`` cells and categorical ranges by category.

    ``totals`` holds each active node's class counts, and ``best_gains`` its best gain so far.
    """

    def __init__(
        self,
        frontier: Frontier,
        ranges: CandidateRanges,
        step: int,
        totals: np.ndarray,
        best_gains: np.ndarray,
        rule: SplitRule,
    ):
        self.frontier = frontier
        self.ranges = ranges
        self.totals = totals
        self.reached = best_gains
        self.rule = rule
        self.n_classes = len(totals)
        self.max_range_rows = budgets.max_rows_per_task(self.n_classes)
        self.is_text = frontier.encoding.is_text[ranges.feature_no]
        self.steps = np.where(self.is_text, 1, step)
        self.first_bucket = ranges.first_buckets(self.steps)

    def run(self, examples: Examples) -> tuple[pa.Table, CandidateRanges]:
        """Return the evaluated candidate splits and the ranges that may still contain a better one."""
        parallelism = examples.blocks.sparkSession.sparkContext.defaultParallelism
        histograms = examples.blocks.mapInArrow(self._count, _HISTOGRAM_SCHEMA)
        if (
            examples.n_partitions * self.first_bucket[-1] * self.n_classes
            <= budgets.COLLECTED_COUNTERS
        ):
            results = pa.Table.from_batches(
                self._decide(histograms.toArrow().to_batches())
            )
        else:
            if examples.n_partitions > budgets.MERGED_AT_ONCE:
                fan_in = math.isqrt(examples.n_partitions)
                salted = histograms.withColumn(
                    "salt", expr(f"spark_partition_id() div {fan_in}")
                )
                histograms = salted.repartition(
                    max(parallelism, fan_in), "node", "salt"
                ).mapInArrow(self._merge, _HISTOGRAM_SCHEMA)
            by_node = histograms.repartitionById(parallelism, "node")
            results = by_node.mapInArrow(
                self._decide, from_arrow_schema(_PASS_RESULT_SCHEMA)
            ).toArrow()

        candidates, remaining = (
            pa.Table.from_struct_array(column.combine_chunks().flatten())
            for column in results
        )
        return candidates, CandidateRanges.from_table(remaining, self.n_classes)

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build a partition's histograms. Out-of-range values go to an extra trailing bucket, which is dropped."""
        counts = np.zeros((self.first_bucket[-1] + 1) * self.n_classes, dtype=np.int64)
        for routed, _, bucket in self.frontier.place_in_buckets(
            batches, self.ranges, self.steps
        ):
            np.add.at(counts, bucket * self.n_classes + routed.classes, routed.weights)
        yield self._by_node(counts[: -self.n_classes])

    def _merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield self._by_node(self._add_up(batches))

    def _add_up(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(self.first_bucket[-1] * self.n_classes, dtype=np.int64)
        for batch in batches:
            np.add.at(
                counts, flatten_lists(batch["slots"]), flatten_lists(batch["counts"])
            )
        return counts

    def _by_node(self, counts: np.ndarray) -> pa.RecordBatch:
        """Encode the nonzero counts as one sparse histogram row per node."""
        slots = np.flatnonzero(counts > 0)
        first_range = run_starts(self.ranges.node)
        offsets = np.append(
            np.searchsorted(slots, self.first_bucket[first_range] * self.n_classes),
            len(slots),
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (slots.astype(np.int32), counts[slots])
        )
        batch = pa.record_batch(
            [self.ranges.node[first_range].astype(np.int32), *list_arrays],
            ["node", "slots", "counts"],
        )
        return batch.filter(np.diff(offsets) > 0)

    def _decide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate splits and remaining ranges of the nodes whose histograms this task receives."""
        counts = self._add_up(batches).reshape(-1, self.n_classes)
        buckets = np.flatnonzero(counts.any(axis=1))
        range_no = np.searchsorted(self.first_bucket, buckets, "right") - 1
        offset = buckets - self.first_bucket[range_no]
        bucket_counts = counts[buckets].T.astype(float, order="C")

        is_text = self.is_text[range_no]
        numeric_splits, remaining = self._weigh_thresholds(
            range_no[~is_text], offset[~is_text], bucket_counts[:, ~is_text]
        )
        categorical_splits = [
            self._best_subset(
                range_no[indices[0]], offset[indices], bucket_counts[:, indices]
            )
            for indices in np.split(
                np.flatnonzero(is_text), run_starts(range_no[is_text])
            )[1:]
        ]
        tables = (
            pa.concat_tables(
                [
                    numeric_splits,
                    pa.Table.from_pylist(categorical_splits, CANDIDATE_SCHEMA),
                ]
            ),
            remaining.table(),
        )
        yield pa.record_batch(
            [_to_single_list_array(table) for table in tables],
            schema=_PASS_RESULT_SCHEMA,
        )

    def _weigh_thresholds(
        self, range_no: np.ndarray, offset: np.ndarray, bucket_counts: np.ndarray
    ) -> tuple[pa.Table, CandidateRanges]:
        """Score and prune the non-empty buckets, given each one's range, offset in that range and class counts."""
        ranges, rule = self.ranges, self.rule
        node = ranges.node[range_no]
        feature_no = ranges.feature_no[range_no]
        first = ranges.first[range_no] + offset * self.steps[range_no]
        last = np.minimum(first + self.steps[range_no] - 1, ranges.last[range_no])
        left_counts = running_counts(bucket_counts, range_no, ranges.before)
        totals = self.totals.take(node, axis=1)
        threshold, has_single_threshold = self._ends(feature_no, first, last)

        # A multi-value bucket's upper edge gives a lower bound on the best gain, but may not be an observed value.
        gain = rule.gain(left_counts, totals)
        usable_gain = (
            gain if rule.tolerance else np.where(has_single_threshold, gain, -np.inf)
        )
        candidates = threshold_candidates(
            node, feature_no, threshold, usable_gain, left_counts
        )

        best_gains = self.reached.copy()
        np.maximum.at(best_gains, node, gain)
        multi_value = np.flatnonzero(~has_single_threshold)
        upper_bound = round_gain(
            rule.gain_bound(
                left_counts[:, multi_value],
                bucket_counts[:, multi_value],
                totals[:, multi_value],
            )
        )
        retained = multi_value[
            (upper_bound >= round_gain(best_gains[node[multi_value]]) + rule.tolerance)
            & (upper_bound > rule.min_gain)
        ]

        # Merge adjacent retained buckets, breaking at pruned buckets, range boundaries and every half of a task's row limit.
        n_rows = bucket_counts.sum(axis=0).astype(np.int64)
        n_skipped = retained - np.arange(len(retained))
        chunk_no = n_rows.cumsum() // max(self.max_range_rows // 2, 1)
        starts = run_starts(n_skipped + range_no[retained] + chunk_no[retained])
        start_buckets = retained[starts]
        end_buckets = np.maximum.reduceat(retained, starts)
        sizes = np.add.reduceat(n_rows[retained], starts)
        before = left_counts[:, start_buckets] - bucket_counts[:, start_buckets]
        return candidates, CandidateRanges(
            node[start_buckets],
            feature_no[start_buckets],
            first[start_buckets],
            last[end_buckets],
            sizes,
            before,
        )

    def _ends(
        self, feature_no: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bucket's upper edge and whether it is the bucket's only threshold."""
        encoding = self.frontier.encoding
        edges = np.concatenate(encoding.edges)
        feature_start = np.cumsum([0, *map(len, encoding.edges)])[feature_no]
        upper_edge = edges[feature_start + last]
        if encoding.binned:
            return upper_edge, first == last
        return upper_edge, (first > 0) & (
            np.nextafter(edges[feature_start + first - 1], np.inf) >= upper_edge
        )

    def _best_subset(
        self, range_no: int, codes: np.ndarray, category_counts: np.ndarray
    ) -> dict:
        node = self.ranges.node[range_no]
        feature_no = self.ranges.feature_no[range_no]
        name = self.frontier.encoding.features[feature_no].name
        selected, gain, left_counts = best_category_split(
            name, category_counts, self.totals[:, node], self.rule
        )
        return {
            "node": node,
            "feature_no": feature_no,
            "codes": codes[selected],
            "gain": gain,
            "left": left_counts,
        }


def _to_single_list_array(table: pa.Table) -> pa.Array:
    rows = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in table.columns], fields=table.schema
    )
    return pa.ListArray.from_arrays([0, len(rows)], rows)
