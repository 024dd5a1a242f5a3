"""Resume training a saved model on new data, preserving its splits and growing subtrees from its leaves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.functions.columns import require_columns, get_column_type
from coppice.plans.bounded import from_arrow
from coppice.plans.lineage import materialize
from coppice.trees.grouped import fit_by_group
from coppice.trees.growth import TreeGrower, TreeLimits
from coppice.trees.model import NODE_COLUMNS, NODE_KEY, TreeModel
from coppice.trees.pruning import drop_unreachable_nodes
from coppice.trees.scoring import route
from coppice.trees.search.examples import TreePlan, packed_examples

LEAF_KEY = ["leaf_tree_no", "leaf_node_no"]


def resume_growth(
    df: DataFrame,
    model: TreeModel,
    features: Sequence[str],
    label: str,
    limits: TreeLimits,
) -> DataFrame:
    """Grow every leaf reached by labelled rows as far as ``limits`` allow, and return the updated node table.

    Those leaves and their descendants get their statistics and majority class from the new rows, as in a new tree.
    All other nodes are unchanged and have a null ``n_rows``.
    """
    model = TreeModel.from_nodes(
        materialize(drop_unreachable_nodes(model.nodes.select(*NODE_COLUMNS)))
    )
    if can_search_in_place(df, model, features):
        plans = [TreePlan(range(len(features)))] * len(model.tree_nos)
        with packed_examples(df, features, label, plans) as examples:
            new_nodes = from_arrow(
                df.sparkSession,
                TreeGrower(examples, plans, limits.split_rule(), model.held).grow(
                    limits
                ),
            )
    else:
        subtrees = fit_by_group(
            route_to_leaves(df, model),
            LEAF_KEY,
            features,
            label,
            limits,
            root=col("leaf_node_no"),
        )
        new_nodes = materialize(
            subtrees.withColumnRenamed("leaf_tree_no", "tree_no").drop("leaf_node_no")
        )
    new_nodes = new_nodes.withColumn(
        "prediction", col("prediction").cast(get_column_type(model.nodes, "prediction"))
    )
    return new_nodes.unionByName(
        model.nodes.join(new_nodes, NODE_KEY, "left_anti"), allowMissingColumns=True
    )


def can_search_in_place(
    df: DataFrame, model: TreeModel, features: Sequence[str]
) -> bool:
    """Return whether tasks can route training rows through the model locally, which avoids shuffling them per tree."""
    require_columns(df, features, "training")
    text_features = {name for name in features if get_column_type(df, name) == "string"}
    has_model_features = (
        set(model.numeric_features) <= set(features) - text_features
        and set(model.text_features) <= text_features
    )
    return has_model_features and bool(model.held)


def route_to_leaves(df: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per input row and tree, with the ``LEAF_KEY`` columns identifying the leaf it reaches."""
    return route(df, model).withColumnsRenamed(dict(zip(NODE_KEY, LEAF_KEY)))
