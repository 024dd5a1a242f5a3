"""Standalone split search: find the best split per feature, per group of rows, or per leaf of a model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from coppice.functions.columns import quote
from coppice.plans.bounded import from_arrow
from coppice.trees.gain import SplitRule
from coppice.trees.grouped import fit_by_group
from coppice.trees.growth import MAX_DEPTH, TreeGrower, TreeLimits
from coppice.trees.model import NODE_KEY, TreeModel
from coppice.trees.resuming import LEAF_KEY, can_search_in_place, route_to_leaves
from coppice.trees.search.examples import TreePlan, packed_examples

# A search with a tolerance evaluates the edges of this many cells, and only searches inside a cell
# if it may improve the gain by at least the tolerance.
TOLERANT_CELLS = 256

_SPLIT_COLUMNS = (
    "n_rows",
    "feature",
    "threshold",
    "categories",
    "n_left",
    "decrease",
    "gain",
)


def best_split_per_feature(
    df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Return each feature's best valid split, if any, with ``n_left``, ``n_right``, ``decrease`` and ``gain``."""
    stumps = [TreePlan([feature_no]) for feature_no in range(len(features))]
    with packed_examples(
        df, features, label, stumps, n_cells=TOLERANT_CELLS if rule.tolerance else None
    ) as examples:
        grower = TreeGrower(examples, stumps, rule)
        roots = grower.first_level()
        grower.split([roots], roots.totals.any(axis=0))
    splits = from_arrow(df.sparkSession, grower.table([roots]).select(_SPLIT_COLUMNS))
    return (
        splits.filter("feature is not null")
        .selectExpr("*", "n_rows - n_left as n_right")
        .drop("n_rows")
    )


def best_split_per_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    limits: TreeLimits,
) -> DataFrame:
    """Return ``n_rows`` and the best split for each group. The split is null if the limits allow none."""
    stumps = fit_by_group(df, by, features, label, replace(limits, max_depth=1))
    return stumps.filter("node_no = 1").select(*map(quote, by), *_SPLIT_COLUMNS)


def best_split_per_leaf(
    df: DataFrame,
    model: TreeModel,
    features: Sequence[str],
    label: str,
    limits: TreeLimits,
) -> DataFrame:
    """Return ``n_rows`` and the best next split for each leaf of the model that receives rows."""
    if not can_search_in_place(df, model, features):
        splits = best_split_per_group(
            route_to_leaves(df, model), LEAF_KEY, features, label, limits
        )
        return splits.toDF(*NODE_KEY, *_SPLIT_COLUMNS)
    plans = [TreePlan(range(len(features)))] * len(model.tree_nos)
    with packed_examples(df, features, label, plans) as examples:
        grower = TreeGrower(examples, plans, limits.split_rule(), model.held)
        leaves = grower.first_level()
        grower.split(
            [leaves],
            replace(limits, max_depth=MAX_DEPTH).may_split(leaves.depth, leaves.totals),
        )
    return from_arrow(
        df.sparkSession, grower.table([leaves]).select([*NODE_KEY, *_SPLIT_COLUMNS])
    )
