"""Per-feature contributions to a forest's votes.

Every node votes for its own prediction. Along a decision path, each change in vote is attributed to the split
feature, so a row's contributions sum to the difference between its leaf votes and the root votes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from coppice.functions.columns import array_literal, feature_name, quote
from coppice.plans.bounded import broadcast_if_small
from coppice.trees.model import DEPTH_SQL, NODE_KEY, TreeModel
from coppice.trees.scoring import route


def explain_votes(
    df: DataFrame,
    key_cols: Sequence[str],
    model: TreeModel,
    target_class: object,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Return the non-zero ``contribution`` of each ``feature`` to each row's vote for ``target_class``.

    ``key_cols`` must uniquely identify a row. ``reason_rank`` is the one-based rank by descending contribution,
    with ties broken by ``feature_cols`` order, and ``probability`` is the row's vote share for the class.
    Contributions are computed once per leaf and then joined to the rows.
    """
    quoted_keys = [quote(name) for name in key_cols]
    n_trees = len(model.tree_nos)
    joined_df = route(df, model).join(
        broadcast_if_small(_leaf_contributions(model, target_class, feature_cols)),
        NODE_KEY,
    )
    sums_sql = ", ".join(
        f"struct(-sum(_credits[{i}]) as loss, {i} as feature_no)"
        for i in range(len(feature_cols))
    )
    return (
        joined_df.groupBy(*quoted_keys)
        .agg(
            expr(f"array({sums_sql}) as reasons"),
            expr(f"sum(_vote) / {n_trees} as probability"),
        )
        .selectExpr(
            "*",
            "posexplode(sort_array(filter(reasons, reason -> reason.loss != 0))) as (place, reason)",
        )
        .selectExpr(
            "*",
            "reason.feature_no",
            f"-reason.loss / {n_trees} as contribution",
            "place + 1 as reason_rank",
        )
        .select(
            *quoted_keys,
            feature_name(feature_cols),
            "contribution",
            "reason_rank",
            "probability",
        )
    )


def _leaf_contributions(
    model: TreeModel, target_class: object, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each leaf's ``_vote`` and the per-feature contributions (``_credits``) along its decision path."""
    nodes_df = model.nodes.withColumn(
        "vote", (col("prediction") == lit(target_class)).cast("int")
    )
    feature_no = (
        array_position(array_literal(feature_cols, "string"), col("feature")) - 1
    )
    parents_df = nodes_df.select(
        "tree_no",
        expr("node_no as parent"),
        expr("vote as earlier"),
        feature_no.alias("tested"),
    )
    edges_df = nodes_df.selectExpr(
        "tree_no", "node_no as step", "node_no div 2 as parent", "vote"
    )
    path_sql = f"transform(sequence(0, {DEPTH_SQL}), up -> shiftright(node_no, up))"
    paths_df = nodes_df.filter("feature is null").selectExpr(
        *NODE_KEY, "vote as _vote", f"explode({path_sql}) as step"
    )
    contributions_sql = ", ".join(
        f"sum(if(tested = {i}, vote - earlier, 0))" for i in range(len(feature_cols))
    )
    return (
        paths_df.join(
            edges_df.join(parents_df, ["tree_no", "parent"]),
            ["tree_no", "step"],
            "left",
        )
        .groupBy(*NODE_KEY, "_vote")
        .agg(expr(f"array({contributions_sql}) as _credits"))
    )
