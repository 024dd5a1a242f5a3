"""The passes over the training data needed to grow one tree level."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import expr

from coppice.trees.categories import check_search_feasible
from coppice.trees.gain import SplitRule, round_gain, argmax_per_group
from coppice.trees.search import budgets
from coppice.trees.search.examples import Examples
from coppice.trees.search.frontier import CANDIDATE_SCHEMA, Frontier
from coppice.trees.search.narrowing import HistogramPass
from coppice.trees.search.sweeping import SweepPass


def count_classes(examples: Examples, frontier: Frontier) -> np.ndarray:
    """Count the sampled rows per class (first axis) and active node (second axis)."""
    shape = (len(frontier.encoding.classes), len(frontier.positions))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, dtype=np.int64)
        for routed in frontier.place(batches):
            np.add.at(
                counts.ravel(),
                routed.classes.astype(np.int64) * shape[1] + routed.node,
                routed.weights,
            )
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "n": counts.ravel()[slots]})

    partial_counts = examples.blocks.mapInArrow(
        count_partition, "slot bigint, n bigint"
    )
    merged_counts = partial_counts.groupBy("slot").agg(expr("sum(n) as n")).toArrow()
    totals = np.zeros(shape)
    totals.ravel()[merged_counts["slot"].to_numpy()] = merged_counts["n"].to_numpy()
    return totals


def best_splits(
    examples: Examples, frontier: Frontier, totals: np.ndarray, rule: SplitRule
) -> pa.Table:
    """Return the best valid split of each active node that has one, as a ``CANDIDATE_SCHEMA`` table.

    Ties are broken by the lower feature index, then by the lower threshold.
    """
    for feature in examples.encoding.features:
        if feature.is_text:
            check_search_feasible(
                feature.name, len(feature.categories), len(totals), rule
            )
    tables = [CANDIDATE_SCHEMA.empty_table()]
    batch_size = _nodes_per_pass(frontier)
    for start in range(0, len(frontier.positions), batch_size):
        frontier_batch = replace(
            frontier, positions=frontier.positions[start : start + batch_size]
        )
        for table in _search_splits(
            examples, frontier_batch, totals[:, start : start + batch_size], rule
        ):
            tables.append(table.set_column(0, "node", pc.add(table["node"], start)))
    candidates = pa.concat_tables(tables).sort_by(
        [(name, "ascending") for name in ("node", "feature_no", "threshold")]
    )
    gain = candidates["gain"].to_numpy()
    best = argmax_per_group(gain, candidates["node"].to_numpy())
    return candidates.take(best[round_gain(gain[best]) > rule.min_gain])


def _search_splits(
    examples: Examples, frontier: Frontier, totals: np.ndarray, rule: SplitRule
) -> Iterator[pa.Table]:
    """Prune ranges while a histogram pass is worthwhile and finer buckets fit in a task, then sweep the rest."""
    spark = examples.blocks.sparkSession
    encoding = frontier.encoding
    n_classes = len(totals)
    ranges = frontier.whole_ranges(totals)
    best_gains = np.full(len(frontier.positions), -np.inf)

    # Binning and tolerance are defined on individual cells, so they need per-cell counts regardless of the budgets.
    count_per_cell = encoding.binned or rule.tolerance > 0
    needs_histogram = count_per_cell or encoding.is_text.any()
    n_cells = encoding.n_edges[~encoding.is_text].max(initial=1)
    n_features = max(len(plan.feature_nos) for plan in frontier.plans)
    step = (
        1
        if count_per_cell
        else math.ceil(n_cells / budgets.first_buckets(n_features, n_classes))
    )
    while len(ranges.node):
        if not needs_histogram and budgets.can_sweep(
            spark, ranges.n_rows.sum(), ranges.n_rows.max(), n_classes
        ):
            break
        candidates, ranges = HistogramPass(
            frontier, ranges, step, totals, best_gains, rule
        ).run(examples)
        np.maximum.at(
            best_gains, candidates["node"].to_numpy(), candidates["gain"].to_numpy()
        )
        yield candidates
        # Another pass is only worthwhile if the remaining ranges fit the histogram budget at half the bucket width or less.
        next_step = math.ceil(
            (ranges.last - ranges.first + 1).sum()
            * n_classes
            / budgets.HISTOGRAM_COUNTERS
        )
        if 2 * next_step > step:
            break
        step, needs_histogram = next_step, False

    if len(ranges.node):
        yield SweepPass(
            frontier, ranges, totals, rule, spark.sparkContext.defaultParallelism
        ).run(examples)


def _nodes_per_pass(frontier: Frontier) -> int:
    """Return the number of nodes whose initial histograms and cell lookup table fit in one task."""
    encoding = frontier.encoding
    n_cells = encoding.n_edges + 1
    n_buckets = np.where(
        encoding.is_text | encoding.binned,
        n_cells,
        np.minimum(n_cells, budgets.FIRST_BUCKETS),
    )
    n_counters = np.maximum(n_buckets * len(encoding.classes), n_cells)
    return max(
        1,
        budgets.HISTOGRAM_COUNTERS
        // max(n_counters[plan.feature_nos].sum() for plan in frontier.plans),
    )
