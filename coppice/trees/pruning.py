"""Tree pruning by minimum impurity decrease.

Pruning is top-down: a split whose impurity decrease is below the threshold becomes a leaf, and all its
descendants are removed regardless of their own decrease. The root is never pruned. Node tables must have the
``decrease`` column added by training or ``node_statistics``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from coppice.functions.columns import array_literal
from coppice.functions.impurity import rounded_gain_sql
from coppice.plans.lineage import materialize
from coppice.trees.model import DEPTH_SQL, NODE_KEY

_SPLIT_ONLY_COLUMNS = (
    "feature",
    "threshold",
    "categories",
    "n_left",
    "decrease",
    "gain",
)


def prune(nodes: DataFrame, min_decrease: float) -> DataFrame:
    """Return the node table pruned at a single ``min_decrease`` threshold."""
    return _prune_at_thresholds(nodes, [min_decrease]).drop("min_decrease")


def pruning_sweep(nodes: DataFrame, min_decreases: Sequence[float]) -> DataFrame:
    """Compute ``n_nodes``, ``n_leaves``, ``depth`` and ``accuracy`` for each tree pruned at each ``min_decrease``."""
    leaf_filter = "filter (where feature is null)"
    return (
        _prune_at_thresholds(nodes, min_decreases)
        .groupBy("tree_no", "min_decrease")
        .agg(
            expr("int(count(*)) as n_nodes"),
            expr(f"int(count(*) {leaf_filter}) as n_leaves"),
            expr(f"max({DEPTH_SQL}) as depth"),
            expr(
                f"try_divide(sum(n_correct) {leaf_filter}, sum(n_rows) {leaf_filter}) as accuracy"
            ),
        )
    )


def drop_unreachable_nodes(nodes: DataFrame) -> DataFrame:
    """Remove any nodes stored below a leaf."""
    return prune(nodes.withColumn("decrease", lit(0.0)), 0.0).drop("decrease")


def truncate(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Truncate the trees as if they had been trained with the given ``max_depth``."""
    return _convert_to_leaves(
        nodes.filter(f"{DEPTH_SQL} <= {max_depth}"), f"{DEPTH_SQL} = {max_depth}"
    )


def _prune_at_thresholds(nodes: DataFrame, min_decreases: Sequence[float]) -> DataFrame:
    """Prune at each threshold, keeping the nodes whose ancestors all meet it."""
    nodes = materialize(nodes)
    strength_sql = (
        "case when feature is null then double('-inf') when node_no = 1 then double('inf')"
        f" else {rounded_gain_sql('decrease')} end"
    )
    ancestor_strengths = nodes.selectExpr(
        "tree_no", "node_no as ancestor", f"{strength_sql} as strength"
    )
    ancestors_sql = f"explode(transform(sequence(0, {DEPTH_SQL}), steps -> shiftright(node_no, steps + 1))) as ancestor"
    min_ancestor_strengths = (
        nodes.selectExpr(*NODE_KEY, ancestors_sql)
        .join(ancestor_strengths, ["tree_no", "ancestor"])
        .groupBy(*NODE_KEY)
        .agg(expr("min(strength) as weakest"))
    )
    retained_nodes = (
        nodes.join(min_ancestor_strengths, NODE_KEY, "left")
        .withColumn("min_decrease", explode(array_literal(min_decreases, "double")))
        .filter("weakest is null or weakest >= min_decrease")
    )
    return _convert_to_leaves(
        retained_nodes.drop("weakest"), f"{strength_sql} < min_decrease"
    )


def _convert_to_leaves(nodes: DataFrame, condition: str) -> DataFrame:
    split_columns = (name for name in _SPLIT_ONLY_COLUMNS if name in nodes.columns)
    return nodes.withColumns(
        {name: expr(f"if({condition}, null, {name})") for name in split_columns}
    )
