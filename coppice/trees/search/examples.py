"""Training rows, encoded once as cached columnar blocks and reused across training passes.

Blocks give each task ready-to-use arrays, which avoids converting every value again on each pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from coppice.functions.columns import quote, require_columns, get_column_type
from coppice.functions.draws import Bootstrap, Folds, uniform_draw
from coppice.operators.binning import EqualFrequencyBins
from coppice.operators.classes import MAX_CLASSES, row_counts
from coppice.plans.balance import balanced_partition_count, rebalance_partitions
from coppice.plans.bounded import collect_or_raise
from coppice.plans.lineage import cached
from coppice.plans.long_form import melt
from coppice.session import preferring
from coppice.trees.arrays import take_unchecked
from coppice.trees.routing import Feature
from coppice.trees.search import budgets

MAX_CATEGORIES = 1_000_000

_VALUES_PER_BLOCK = 2**18

# Sending blocks to the Python worker one at a time is about 1.5x as fast as using Spark's default large batches.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_SAMPLED_ROWS_PER_CELL = 128
_SAMPLED_VALUES = 2**23
_MAX_PARTITIONS = 2**22


class TreePlan(NamedTuple):
    """The feature indices that a tree may split on, in ascending order, and the bootstrap sample it trains on."""

    feature_nos: Sequence[int]
    sample_no: int = 0


class Block(NamedTuple):
    """A batch of several thousand training rows, stored as arrays."""

    values: np.ndarray
    cells: np.ndarray
    classes: np.ndarray
    groups: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True, eq=False)
class BlockEncoder:
    """Encoder and decoder for blocks of training rows.

    Each feature is discretized into cells by its ascending ``edges``: cell ``c`` covers the interval
    ``(edges[c - 1], edges[c]]``, and an extra final cell holds missing values. Each category has its own cell.
    If ``binned`` is true, the edges are the only candidate thresholds and cell indices replace the raw values.
    Otherwise the edges only guide the search. ``class_sizes`` holds the row count of each class.
    """

    features: Sequence[Feature]
    classes: pa.Array
    class_sizes: np.ndarray
    edges: Sequence[np.ndarray]
    binned: bool

    def pack(
        self, batches: Iterator[pa.RecordBatch], cutoffs: Sequence[int] | None
    ) -> Iterator[pa.RecordBatch]:
        """Encode rows as blocks. Feature columns must come first. ``cutoffs`` map random draws to sample weights."""
        for batch in _coalesce_batches(
            batches, _VALUES_PER_BLOCK // len(self.features)
        ):
            columns = [
                feature.numbers(column)
                for feature, column in zip(self.features, batch.columns)
            ]
            if cutoffs is None:
                weights = np.ones((1, len(batch)))
            else:
                weights = (
                    np.searchsorted(cutoffs, batch["_draws"].flatten(), "right")
                    .reshape(len(batch), -1)
                    .T
                )
            block = Block(
                np.empty(0) if self.binned else np.column_stack(columns),
                np.array(
                    list(map(np.searchsorted, self.edges, columns)),
                    dtype=self._cell_type,
                ),
                pc.index_in(batch["_label"], self.classes).to_numpy().astype(np.int16),
                batch["_group_no"].to_numpy().astype(np.int32),
                weights.astype(np.uint8),
            )
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in block._asdict().items()}
            )

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """Decode blocks, with ``values`` indexed by row, ``cells`` by feature and ``weights`` by sample."""
        for batch in batches:
            for fields in zip(*batch.columns):
                values, cells, classes, groups, weights = (
                    field.as_buffer() for field in fields
                )
                classes = np.frombuffer(classes, np.int16)
                cells = np.frombuffer(cells, self._cell_type).reshape(-1, len(classes))
                yield Block(
                    (
                        self._cell_ends(cells)
                        if self.binned
                        else np.frombuffer(values).reshape(len(classes), -1)
                    ),
                    cells,
                    classes,
                    np.frombuffer(groups, np.int32),
                    np.frombuffer(weights, np.uint8).reshape(-1, len(classes)),
                )

    def without_categories(self) -> BlockEncoder:
        """Return a copy without the category strings, which can be large. Passes over blocks only need the codes."""
        stripped_features = [
            Feature(
                feature.name, pa.array([], pa.string()) if feature.is_text else None
            )
            for feature in self.features
        ]
        return replace(self, features=stripped_features)

    @property
    def n_edges(self) -> np.ndarray:
        """The number of cells per feature, excluding the missing-value cell."""
        return np.array([len(edges) for edges in self.edges])

    @property
    def is_text(self) -> np.ndarray:
        """A boolean mask of the categorical features."""
        return np.array([feature.is_text for feature in self.features])

    @property
    def _cell_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_edges.max())

    def _cell_ends(self, cells: np.ndarray) -> np.ndarray:
        """Map each cell to its upper edge, which falls on the same side of every threshold as the original value."""
        upper_edges = np.concatenate([np.append(edges, np.nan) for edges in self.edges])
        return take_unchecked(
            upper_edges,
            np.add(cells.T, np.cumsum(self.n_edges + 1) - self.n_edges - 1, order="C"),
        )


@dataclass(frozen=True, eq=False)
class Examples:
    """A cached DataFrame of blocks, in at most ``n_partitions`` partitions, and the encoder needed to decode them."""

    blocks: DataFrame
    n_partitions: int
    encoding: BlockEncoder
    is_sampled: bool


@contextmanager
def packed_examples(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    plans: Sequence[TreePlan],
    *,
    unordered: Sequence[str] = (),
    max_bins: int | None = None,
    n_cells: int | None = None,
    bootstrap: Bootstrap | Folds | None = None,
    group_no: Column | None = None,
    classes: pa.Array | None = None,
) -> Iterator[Examples]:
    """Cache the labelled rows as blocks for the duration of the context.

    String columns and those listed in ``unordered`` are treated as categorical. Without ``bootstrap``, every tree
    trains on every row once. ``group_no`` assigns each row to one of several sets of trees. ``n_cells`` sets the
    number of cells that guide the search, which by default depends on the row count. ``classes`` supplies the
    full list of labels when the rows are a subset of a larger table.
    """
    if not features:
        raise ValueError("training needs at least one feature")
    require_columns(rows, [*features, label], "training")
    text_features = [
        name
        for name in features
        if name in unordered or get_column_type(rows, name) == "string"
    ]
    labelled_df = rows.filter(f"{quote(label)} is not null").select(
        *(expr(quote(name)) for name in features),
        expr(f"{quote(label)} as _label"),
        (lit(0) if group_no is None else group_no).alias("_group_no"),
        expr(f"{bootstrap.row_hash_sql if bootstrap else '0L'} as _hash"),
    )
    sample_nos = range(max(plan.sample_no for plan in plans) + 1)
    draw_exprs = (
        [f"{bootstrap.draws_sql('_hash', sample_nos)} as _draws"] if bootstrap else []
    )
    with preferring(
        rows.sparkSession, _ARROW_BATCH_SETTINGS
    ), ExitStack() as cache_stack:
        with cached(labelled_df, StorageLevel.DISK_ONLY):
            label_counts, partition_sizes = _count_labels_and_partition_sizes(
                labelled_df, classes
            )
            encoder = _fit_block_encoder(
                labelled_df,
                label_counts,
                features,
                text_features,
                plans,
                max_bins,
                n_cells,
            )
            n_values = sum(partition_sizes) * len(features)
            n_tasks = balanced_partition_count(
                partition_sizes, budgets.block_task_count(rows.sparkSession, n_values)
            )
            typed_df = rebalance_partitions(
                labelled_df, partition_sizes, n_tasks
            ).selectExpr(
                *(feature.sql for feature in encoder.features),
                "_label",
                "_group_no",
                *draw_exprs,
            )
            pack = partial(
                encoder.pack, cutoffs=bootstrap.cutoffs if bootstrap else None
            )
            schema = ", ".join(f"`{name}` binary" for name in Block._fields)
            blocks = cache_stack.enter_context(
                cached(typed_df.mapInArrow(pack, schema))
            )
            blocks.count()
        yield Examples(blocks, n_tasks, encoder, is_sampled=bootstrap is not None)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def _count_labels_and_partition_sizes(
    labelled_df: DataFrame, classes: pa.Array | None
) -> tuple[pa.Table, list[int]]:
    """Count rows per ``_label`` (sorted by label) and per partition in a single pass."""
    label_partitions_df = labelled_df.selectExpr(
        "_label", "spark_partition_id() as part"
    )
    stacked_df = label_partitions_df.selectExpr(
        "stack(2, _label, null, null, part) as (_label, part)"
    )
    counts = collect_or_raise(
        row_counts(stacked_df, ["_label", "part"]),
        _MAX_PARTITIONS,
        "classes and partitions",
    )
    label_counts = counts.filter(counts["part"].is_null()).sort_by("_label")
    if label_counts.num_rows > MAX_CLASSES:
        raise ValueError(f"too many classes: at most {MAX_CLASSES:,} are supported")
    if classes is not None:
        n_rows = (
            label_counts["n_rows"]
            .take(pc.index_in(classes, label_counts["_label"].combine_chunks()))
            .fill_null(0)
        )
        label_counts = pa.table({"_label": classes, "n_rows": n_rows})
    return label_counts, counts["n_rows"].filter(counts["part"].is_valid()).to_pylist()


def _fit_block_encoder(
    labelled_df: DataFrame,
    label_counts: pa.Table,
    features: Sequence[str],
    text: Sequence[str],
    plans: Sequence[TreePlan],
    max_bins: int | None,
    n_cells: int | None,
) -> BlockEncoder:
    n_rows = sum(label_counts["n_rows"].to_pylist())
    n_values = n_rows * sum(len(plan.feature_nos) for plan in plans)
    categories = _collect_categories(labelled_df, text) if text else {}
    numeric = [name for name in features if name not in categories]

    edges = {name: np.array([np.inf]) for name in numeric}
    if numeric and max_bins is not None:
        bins = EqualFrequencyBins.fit(labelled_df, numeric, max_bins).bins
        edges = {
            name: np.unique([float(b.high) for b in bins[name] if b.high is not None])
            for name in numeric
        }
    elif numeric and (
        n_cells
        or not budgets.can_sweep(
            labelled_df.sparkSession, n_values, n_rows, len(label_counts)
        )
    ):
        edges |= _estimate_cell_edges(
            labelled_df,
            numeric,
            n_rows,
            n_cells or budgets.choose_cell_count(n_rows, len(numeric)),
        )
    edges |= {
        name: np.arange(len(values), dtype=float) for name, values in categories.items()
    }
    return BlockEncoder(
        [Feature(name, categories.get(name)) for name in features],
        label_counts["_label"].combine_chunks(),
        label_counts["n_rows"].to_numpy(),
        [edges[name] for name in features],
        binned=max_bins is not None,
    )


def _collect_categories(
    labelled_df: DataFrame, text: Sequence[str]
) -> dict[str, pa.Array]:
    """Collect each feature's distinct categories as strings, in the sort order of the original column type."""
    distinct_df = (
        melt(labelled_df, text, as_type="string").filter("value is not null").distinct()
    )
    sortable_df = distinct_df.selectExpr("*", "try_cast(value as double) as number")
    all_values = collect_or_raise(sortable_df, MAX_CATEGORIES, "categories")
    categories = {}
    for feature_no, name in enumerate(text):
        feature_values = all_values.filter(
            pc.field("feature_no") == feature_no
        ).sort_by("value")
        categories[name] = (
            feature_values
            if get_column_type(labelled_df, name) == "string"
            else feature_values.sort_by("number")
        )["value"]
    return {name: values.combine_chunks() for name, values in categories.items()}


def _estimate_cell_edges(
    labelled_df: DataFrame, numeric: Sequence[str], n_rows: int, n_cells: int
) -> dict[str, np.ndarray]:
    """Estimate equal-frequency cell edges. Rows are sampled by content, so partitioning does not affect the result."""
    sample_size = min(n_cells * _SAMPLED_ROWS_PER_CELL, _SAMPLED_VALUES // len(numeric))
    values_df = labelled_df.selectExpr(
        *(f"double({quote(name)}) as v{index}" for index, name in enumerate(numeric))
    )
    sample_df = values_df.filter(
        uniform_draw(values_df.columns, seed=0) * n_rows < sample_size
    )
    *columns, counts = (
        column.to_numpy()
        for column in row_counts(sample_df, values_df.columns).toArrow()
    )
    edges = {}
    for name, column in zip(numeric, columns):
        is_valid = ~np.isnan(column)
        if is_valid.any():
            probabilities = np.arange(1, n_cells) / n_cells
            quantiles = np.quantile(
                column[is_valid].clip(-1e300, 1e300),
                probabilities,
                weights=counts[is_valid],
                method="inverted_cdf",
            )
            # If a frequent value spans several cells, adjust the edges so the middle cell contains only that value.
            run_midpoints = (
                np.searchsorted(quantiles, quantiles, "left")
                + np.searchsorted(quantiles, quantiles, "right")
            ) // 2
            adjusted_edges = np.where(
                np.arange(len(quantiles)) < run_midpoints,
                np.nextafter(quantiles, -np.inf),
                quantiles,
            )
            edges[name] = np.append(adjusted_edges, np.inf)
    return edges
