"""Train one tree per group, for any number of groups and with skewed group sizes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from coppice.functions.columns import quote, require_columns, get_column_type
from coppice.operators.classes import MAX_CLASSES, row_counts
from coppice.plans.bounded import broadcast_if_small, collect_or_raise
from coppice.plans.joins import join_on_equal
from coppice.plans.lineage import materialize
from coppice.plans.running import with_row_index
from coppice.trees.arrays import run_starts
from coppice.trees.categories import best_category_split
from coppice.trees.gain import (
    SplitRule,
    round_gain,
    enumerate_thresholds,
    argmax_per_group,
)
from coppice.trees.growth import TreeGrower, Level, TreeLimits
from coppice.trees.joined_growth import grow_by_joins
from coppice.trees.routing import Feature
from coppice.trees.search import budgets
from coppice.trees.search.examples import TreePlan, packed_examples


def fit_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    limits: TreeLimits,
    root: Column | None = None,
) -> DataFrame:
    """Train one exact tree per group and return a node table with ``group_cols`` in place of ``tree_no``.

    Group sizes are computed first. Groups that fit in a task are shuffled once, and each task trains many of their
    trees together. Larger groups are trained together across tasks. String features are treated as categorical.
    ``root`` overrides each group's starting node number, which defaults to 1.
    """
    require_columns(df, [*group_cols, *feature_cols, label_col], "training")
    quoted_keys = [quote(c) for c in group_cols]
    string_cols = [c for c in feature_cols if get_column_type(df, c) == "string"]
    # Select group columns last: if one is derived from the features, each cast after it doubles the optimizer's work.
    labelled_df = df.where(f"{quote(label_col)} is not null").select(
        *(
            col(quote(c)).cast("string" if c in string_cols else "double").alias(c)
            for c in feature_cols
        ),
        col(quote(label_col)).alias("_label"),
        (lit(1) if root is None else root).cast("long").alias("node_no"),
        *quoted_keys,
    )
    counts_df = materialize(row_counts(labelled_df, [*group_cols, "_label"]))
    class_sizes = collect_or_raise(
        counts_df.groupBy("_label").agg(expr("sum(n_rows) as n")),
        MAX_CLASSES,
        "classes",
    )
    classes = class_sizes["_label"].sort().combine_chunks()
    n_rows = sum(class_sizes["n"].to_pylist())

    max_group_size = budgets.max_rows_per_group(
        df.sparkSession, n_rows, max(len(classes), len(feature_cols))
    )
    large_groups_df = (
        counts_df.groupBy(*quoted_keys)
        .agg(expr("sum(n_rows) as _n"))
        .where(f"_n > {max_group_size}")
    )
    n_large = large_groups_df.count()
    if n_large == 0:
        return _fit_small_groups(
            labelled_df, n_rows, group_cols, feature_cols, classes, limits
        )

    group_index_df = materialize(
        with_row_index(
            large_groups_df, [], [desc("_n"), *quoted_keys], "_group_no"
        ).drop("_n")
    )
    tagged_df = materialize(
        join_on_equal(
            labelled_df, broadcast_if_small(group_index_df), group_cols, "left"
        )
    )
    small_nodes_df = _fit_small_groups(
        tagged_df.where("_group_no is null"),
        n_rows,
        group_cols,
        feature_cols,
        classes,
        limits,
    )
    n_in_memory = (
        min(n_large, budgets.GROUPED_NODES >> (limits.max_depth + 1))
        if root is None
        else 0
    )
    large_node_dfs = _fit_large_groups(
        tagged_df.drop(*group_cols),
        n_in_memory,
        n_large,
        feature_cols,
        string_cols,
        classes,
        limits,
    )
    keyed_node_dfs = (
        group_index_df.join(nodes_df, "_group_no").drop("_group_no")
        for nodes_df in large_node_dfs
    )
    return reduce(DataFrame.unionByName, keyed_node_dfs, small_nodes_df)


def _fit_small_groups(
    df: DataFrame,
    n_rows: int,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    classes: pa.Array,
    limits: TreeLimits,
) -> DataFrame:
    """Train whole groups in hash buckets of about half a task's capacity to avoid the cost of a UDF call per group."""

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        return _fit_bundle(bucket, group_cols, feature_cols, classes, limits)

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        n_cores,
        2
        * math.ceil(
            n_rows / budgets.max_rows_per_task(max(len(classes), len(feature_cols)))
        ),
    )
    schema = from_arrow_schema(
        fit_bucket(to_arrow_schema(df.schema).empty_table()).schema
    )
    return (
        df.withColumn(
            "_bundle",
            expr(
                f"int(pmod(xxhash64({', '.join(map(quote, group_cols))}), {n_buckets}))"
            ),
        )
        .repartitionById(budgets.bundle_task_count(n_buckets, n_cores), "_bundle")
        .groupBy("_bundle")
        .applyInArrow(fit_bucket, schema)
    )


def _fit_large_groups(
    df: DataFrame,
    n_in_memory: int,
    n_groups: int,
    feature_cols: Sequence[str],
    string_cols: Sequence[str],
    classes: pa.Array,
    limits: TreeLimits,
) -> Iterator[DataFrame]:
    """Train the largest groups with histogram search, as many as fit in one in-memory model, and the rest by joins."""
    if n_in_memory:
        plans = [TreePlan(range(len(feature_cols)))]
        largest_df = df.where(f"_group_no < {n_in_memory}")
        with packed_examples(
            largest_df,
            feature_cols,
            "_label",
            plans,
            group_no=col("_group_no"),
            classes=classes,
        ) as examples:
            nodes = TreeGrower(examples, plans, limits.split_rule()).grow(
                limits, n_in_memory
            )
        yield df.sparkSession.createDataFrame(nodes).withColumnRenamed(
            "tree_no", "_group_no"
        )
    if n_groups > n_in_memory:
        yield grow_by_joins(
            df.where(f"_group_no >= {n_in_memory}"),
            feature_cols,
            string_cols,
            classes,
            limits,
        )


def _fit_bundle(
    bucket: pa.Table,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    classes: pa.Array,
    limits: TreeLimits,
) -> pa.Table:
    """Train a tree for every group in a hash bucket, one level at a time."""
    key_codes = [
        bucket[c].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for c in group_cols
    ]
    _, first_row, row_nodes = np.unique(
        np.column_stack(key_codes), axis=0, return_index=True, return_inverse=True
    )
    features = [
        Feature(
            c,
            (
                None
                if pa.types.is_floating(bucket[c].type)
                else bucket[c].unique().drop_null().sort()
            ),
        )
        for c in feature_cols
    ]
    values = np.array(
        [feature.numbers(bucket[feature.name].combine_chunks()) for feature in features]
    )
    class_no = pc.index_in(bucket["_label"], classes).to_numpy()
    totals = np.zeros((len(classes), len(first_row)))
    np.add.at(totals, (class_no, row_nodes), 1)

    levels = [
        Level(
            np.arange(len(first_row)), bucket["node_no"].to_numpy()[first_row], totals
        )
    ]
    rule = limits.split_rule()
    while (can_split := limits.may_split(levels[-1].depth, levels[-1].totals)).any():
        level = levels[-1]
        row_nodes, values, class_no = (
            row_nodes[can_split[row_nodes]],
            values[:, can_split[row_nodes]],
            class_no[can_split[row_nodes]],
        )
        goes_left = _choose_splits(level, features, row_nodes, values, class_no, rule)
        levels.append(level.children())

        # Drop rows that reached a leaf and remap the rest. Siblings are stored consecutively in the next level.
        is_split = level.feature_no >= 0
        values = values[:, is_split[row_nodes]]
        class_no = class_no[is_split[row_nodes]]
        row_nodes = (2 * is_split.cumsum()[row_nodes] - 1 - goes_left)[
            is_split[row_nodes]
        ]

    nodes = pa.concat_tables(
        level.table(feature_cols, classes, rule) for level in levels
    )
    group_keys = bucket.select(group_cols).take(first_row[nodes["tree_no"].to_numpy()])
    nodes = nodes.drop_columns("tree_no")
    return pa.table(
        [*group_keys.columns, *nodes.columns], names=[*group_cols, *nodes.column_names]
    )


def _choose_splits(
    level: Level,
    features: Sequence[Feature],
    row_nodes: np.ndarray,
    values: np.ndarray,
    class_no: np.ndarray,
    rule: SplitRule,
) -> np.ndarray:
    """Record each node's best split in ``level`` and return a mask of the rows routed left.

    Ties go to the earlier feature.
    """
    best_gain = np.full(len(level.node_no), rule.min_gain, dtype=float)
    goes_left = np.zeros(len(row_nodes), dtype=bool)
    for feature_no, (feature, column) in enumerate(zip(features, values)):
        not_null = ~np.isnan(column)
        candidate_nodes, candidates, left = enumerate_thresholds(
            row_nodes[not_null],
            column[not_null],
            class_no[not_null],
            np.ones(not_null.sum()),
            np.zeros_like(level.totals),
        )
        if feature.is_text:
            is_left_category = np.zeros(len(candidate_nodes), dtype=bool)
            for indices in np.split(
                np.arange(len(candidate_nodes)), run_starts(candidate_nodes)
            )[1:]:
                node = candidate_nodes[indices[0]]
                split = best_category_split(
                    feature.name,
                    np.diff(left[:, indices], prepend=0),
                    level.totals[:, node],
                    rule,
                )
                if round_gain(split.gain) > best_gain[node]:
                    best_gain[node], level.feature_no[node], level.left[:, node] = (
                        round_gain(split.gain),
                        feature_no,
                        split.left,
                    )
                    level.categories[node] = feature.categories.take(
                        candidates[indices[split.listed]].astype(int)
                    ).to_pylist()
                    level.threshold[node], is_left_category[indices[split.listed]] = (
                        np.nan,
                        True,
                    )
            left_mask = np.isin(
                row_nodes + column * len(best_gain),
                (candidate_nodes + candidates * len(best_gain))[is_left_category],
            )
        else:
            gain = round_gain(
                rule.gain(left, level.totals.take(candidate_nodes, axis=1))
            )
            best_idx = argmax_per_group(gain, candidate_nodes)
            best_idx = best_idx[gain[best_idx] > best_gain[candidate_nodes[best_idx]]]
            nodes = candidate_nodes[best_idx]
            best_gain[nodes], level.feature_no[nodes], level.left[:, nodes] = (
                gain[best_idx],
                feature_no,
                left[:, best_idx],
            )
            level.threshold[nodes], level.categories[nodes] = candidates[best_idx], None
            left_mask = column <= level.threshold[row_nodes]
        goes_left = np.where(
            level.feature_no[row_nodes] == feature_no, left_mask, goes_left
        )
    return goes_left
