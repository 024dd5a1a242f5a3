"""Tree summaries, node statistics and feature importances, computed from node tables and labelled data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coppice.functions.columns import quote
from coppice.functions.impurity import class_term_sql
from coppice.operators.classes import row_counts
from coppice.plans.bounded import create_local_dataframe
from coppice.trees.model import DEPTH_SQL, NODE_COLUMNS, NODE_KEY, TreeModel
from coppice.trees.scoring import explode_leaves, with_leaves


def summarize_trees(nodes_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each tree's ``n_nodes``, ``n_leaves``, ``depth``, ``n_features`` and sorted split ``features``."""
    return nodes_df.groupBy(*map(quote, group_cols), "tree_no").agg(
        expr("int(count(*)) as n_nodes"),
        expr("int(count_if(feature is null)) as n_leaves"),
        expr(f"max({DEPTH_SQL}) as depth"),
        expr("size(collect_set(feature)) as n_features"),
        expr("sort_array(collect_set(feature)) as features"),
    )


def node_statistics(
    df: DataFrame, model: TreeModel, label_col: str = "label"
) -> DataFrame:
    """Return the model's node table with statistics for the labelled rows that reach each node.

    Adds ``n_rows``, the Gini ``impurity``, the ``majority`` class, ``n_correct`` for the stored prediction and,
    for split nodes, the Gini ``decrease``.
    """
    return statistics_from_leaves(with_leaves(df, model), model, label_col)


def statistics_from_leaves(
    df: DataFrame, model: TreeModel, label_col: str = "label"
) -> DataFrame:
    """Compute ``node_statistics`` from an existing ``leaves`` column. Feature columns are not required.

    Rows are counted only at their leaves, and those counts are then rolled up to the ancestor nodes.
    """
    labelled_df = df.selectExpr("leaves", f"{quote(label_col)} as _label").filter(
        "_label is not null"
    )
    node_window_sql = "over (partition by tree_no, node_no)"
    class_counts_df = (
        row_counts(explode_leaves(labelled_df, model), [*NODE_KEY, "_label"])
        .selectExpr("*", f"explode(sequence(0, {DEPTH_SQL})) as steps_up")
        .selectExpr(
            "tree_no",
            "shiftright(node_no, steps_up) as node_no",
            "_label",
            "n_rows as n",
            "if(steps_up > 0 and shiftright(node_no, steps_up - 1) % 2 = 0, n_rows, 0) as n_left",
        )
        .groupBy(*NODE_KEY, "_label")
        .agg(expr("sum(n) as n"), expr("sum(n_left) as n_left"))
        .selectExpr(
            "*",
            f"sum(n) {node_window_sql} as all_rows",
            f"sum(n_left) {node_window_sql} as left_rows",
        )
    )
    # This form of the Gini decrease is exactly 0 (no rounding error) when the children's class distributions match.
    share_diff_sql = "n_left / greatest(left_rows, 1) - (n - n_left) / greatest(all_rows - left_rows, 1)"
    stats_df = class_counts_df.groupBy(*NODE_KEY).agg(
        expr("sum(n) as n_rows"),
        expr(f"sum({class_term_sql('n / all_rows', 'gini')}) as impurity"),
        expr("min_by(_label, struct(-n, _label)) as majority"),
        expr("map_from_entries(collect_list(struct(_label, n))) as class_counts"),
        expr(
            f"sum(left_rows / all_rows * (1 - left_rows / all_rows) * pow({share_diff_sql}, 2)) as decrease"
        ),
    )
    return (
        model.nodes.select(*NODE_COLUMNS)
        .join(stats_df, NODE_KEY, "left")
        .selectExpr(
            *NODE_COLUMNS,
            "coalesce(n_rows, 0) as n_rows",
            "coalesce(impurity, 0D) as impurity",
            "majority",
            "coalesce(try_element_at(class_counts, prediction), 0) as n_correct",
            "if(feature is null, null, coalesce(decrease, 0D)) as decrease",
        )
    )


def feature_importances(nodes_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return the impurity decrease per ``feature``, normalized within each tree and averaged across trees.

    ``nodes_df`` comes from training or from ``node_statistics``. Trees with no impurity decrease are excluded.
    """
    shares_df = (
        nodes_df.filter("decrease > 0")
        .groupBy("tree_no", "feature")
        .agg(expr("sum(n_rows * decrease) as removed"))
        .selectExpr(
            "feature", "removed / sum(removed) over (partition by tree_no) as share"
        )
    )
    share_by_feature = dict(shares_df.groupBy("feature").sum("share").collect())
    n_trees = sum(share_by_feature.values()) or 1.0
    importances = [
        (name, share_by_feature.get(name, 0.0) / n_trees) for name in feature_cols
    ]
    return create_local_dataframe(
        nodes_df.sparkSession, importances, "feature string, importance double"
    )
