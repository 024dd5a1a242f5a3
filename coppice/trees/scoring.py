"""Batch and streaming classification with a tree model.

An in-memory model is sent to the executors, so rows are scored without a shuffle. A single tree is compiled to one
SQL expression. A forest is scored in Arrow batches, where vectorized traversal of each tree is several times
faster than an expression. A model too large for memory stays distributed and is traversed with one join per level.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from coppice.functions.columns import (
    array_literal,
    branching_sql,
    number_literal_sql,
    quote,
    require_columns,
    string_literal_sql,
)
from coppice.plans.bounded import broadcast_if_small
from coppice.plans.lineage import materialize
from coppice.trees.arrays import to_list_array, take_unchecked
from coppice.trees.model import DEPTH_SQL, NODE_KEY, TreeModel
from coppice.trees.routing import Feature, Router, feature_matrix, goes_left_sql
from coppice.trees.voting import with_vote_counts

# Above this size, query planning time outweighs the benefit of using a SQL expression.
MAX_EXPRESSION_NODES = 1023


def predict(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Add the majority-vote ``prediction``, its number of ``votes``, and ``tally``, a map from class to vote count.

    Ties go to the class predicted by the earliest tree. All rows are preserved, including those with missing values.
    """
    return with_majority_vote(*with_tree_votes(rows, model), model)


def class_probability(model: TreeModel, label: object) -> Column:
    """Return the fraction of trees that vote for ``label``, as a column over the output of ``predict``."""
    return zeroifnull(try_element_at("tally", lit(label))) / len(model.tree_nos)


def compute_vote_shares(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per input row and ``class`` with nonzero ``votes``, including its vote ``share``."""
    scored_df = predict(rows, model).drop("prediction", "votes")
    votes_df = scored_df.select("*", explode("tally").alias("class", "votes")).drop(
        "tally"
    )
    return votes_df.filter("votes > 0").selectExpr(
        "*", f"votes / {len(model.tree_nos)} as share"
    )


def with_leaves(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``leaves``: the ``node_no`` that the row reaches in each tree, in tree order."""
    _validate_input(rows, model)
    if model.held is None:
        return _with_joined_leaf_values(rows, model, col("node_no"), "leaves")
    return rows.withColumn(
        "leaves", _leaf_values(model, model.held["node_no"].to_numpy(), "bigint")
    )


def explode_leaves(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Explode ``leaves`` into one row per tree, with its ``tree_no`` and the leaf's ``node_no``."""
    exploded_df = rows.selectExpr(
        "*", "posexplode_outer(leaves) as (tree_no, node_no)"
    ).drop("leaves")
    return exploded_df.withColumn(
        "tree_no", get(array_literal(model.tree_nos, "int"), "tree_no")
    )


def route(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per input row and ``tree_no``, with the ``node_no`` of the leaf it reaches."""
    _validate_input(rows, model)
    return (
        _route_by_joins(rows, model)
        if model.held is None
        else explode_leaves(with_leaves(rows, model), model)
    )


def leaf_predictions(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Return the output of ``route`` joined with each leaf's ``prediction``."""
    return route(rows, model).join(
        model.joinable_nodes().select(*NODE_KEY, "prediction"), NODE_KEY, "left"
    )


def with_tree_votes(rows: DataFrame, model: TreeModel) -> tuple[DataFrame, Column]:
    """Return the rows and an array column over them with each tree's vote as an index into ``model.classes``."""
    _validate_input(rows, model)
    if model.held is None:
        class_no = (array_position(model.class_array(), col("prediction")) - 1).cast(
            "int"
        )
        return _with_joined_leaf_values(rows, model, class_no, "_ballots"), col(
            "_ballots"
        )
    predictions = model.held["prediction"]
    class_nos = pc.index_in(
        predictions, pa.array(model.classes, predictions.type)
    ).to_numpy()
    return rows, _leaf_values(model, class_nos, "int")


def with_majority_vote(
    rows: DataFrame, tree_votes: Column, model: TreeModel
) -> DataFrame:
    """Aggregate tree votes into the output columns of ``predict``. If all are ``ABSTAIN``, the prediction is null."""
    counts_df = with_vote_counts(
        rows, tree_votes, len(model.tree_nos), len(model.classes)
    )
    columns = {
        "prediction": get(model.class_array(), "_count.class_no"),
        "votes": col("_count.votes"),
        "tally": map_from_arrays(model.class_array(), "_count.tally"),
    }
    return counts_df.withColumns(columns).drop("_count", "_ballots")


def _validate_input(rows: DataFrame, model: TreeModel) -> None:
    if not model.tree_nos:
        raise ValueError("the model has no trees")
    require_columns(rows, model.numeric_features + model.text_features, "the model")


def _leaf_values(model: TreeModel, node_values: np.ndarray, sql_type: str) -> Column:
    """Build an array column with the ``node_values`` entry for the leaf that the row reaches in each tree."""
    features = [Feature(name) for name in model.numeric_features]
    for name in model.text_features:
        category_lists = model.held["categories"].filter(
            pc.equal(model.held["feature"], name)
        )
        features.append(
            Feature(name, pc.list_flatten(category_lists).unique().drop_null())
        )
    router = Router.from_nodes(model.held, features)
    if not features or (
        len(router.roots) == 1 and len(node_values) <= MAX_EXPRESSION_NODES
    ):
        return expr(
            f"cast({_leaf_values_sql(model, router, node_values)} as array<{sql_type}>)"
        )

    def score_batch(*columns: pa.Array) -> pa.Array:
        matrix = feature_matrix(features, columns)
        row_indices = np.arange(len(columns[0]))
        leaf_values = [
            take_unchecked(node_values, router.descend(matrix, row_indices, tree))
            for tree in range(len(router.roots))
        ]
        return to_list_array(np.column_stack(leaf_values))

    return arrow_udf(score_batch, f"array<{sql_type}>")(
        *(expr(feature.sql) for feature in features)
    )


def _leaf_values_sql(model: TreeModel, router: Router, node_values: np.ndarray) -> str:
    """Build ``_leaf_values`` as nested SQL conditionals. An always-false split is replaced by its right subtree."""
    nodes = model.held.select(["feature", "threshold", "categories"]).to_pylist()

    def subtree_sql(node_index: int) -> str:
        feature, threshold, categories = nodes[node_index].values()
        if feature is None:
            return str(node_values[node_index])
        right = router.right[node_index]
        literals = [
            string_literal_sql(category)
            for category in categories or ()
            if category is not None
        ]
        if threshold is not None and not math.isnan(threshold):
            return f"if(double({quote(feature)}) <= {number_literal_sql(threshold)}, {subtree_sql(right - 1)}, {subtree_sql(right)})"
        if threshold is None and literals:
            return f"if(string({quote(feature)}) in ({', '.join(literals)}), {subtree_sql(right - 1)}, {subtree_sql(right)})"
        return subtree_sql(right)

    return f"array({', '.join(branching_sql(subtree_sql(root), len(nodes) // 2) for root in router.roots)})"


def _with_joined_leaf_values(
    rows: DataFrame, model: TreeModel, value: Column, output_column: str
) -> DataFrame:
    """Add an array with ``value`` evaluated at the row's leaf in each tree, for a model that is not in memory."""
    # Generated IDs can change when a partition is recomputed, so materialize them before both join sides use them.
    indexed_df = materialize(
        rows.drop(output_column).withColumn("_row", monotonically_increasing_id())
    )
    features_df = indexed_df.select(
        "_row", *map(quote, {*model.numeric_features, *model.text_features})
    )
    sorted_by_tree = sort_array(collect_list(struct("tree_no", value.alias("value"))))
    values_df = (
        leaf_predictions(features_df, model)
        .groupBy("_row")
        .agg(sorted_by_tree["value"].alias(output_column))
    )
    return indexed_df.join(values_df, "_row").drop("_row")


def _route_by_joins(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Route rows to their leaves with one join per tree level.

    The top levels, where all rows share a few join keys, are small enough to broadcast. Only deep levels shuffle.
    """
    goes_left = goes_left_sql(model.numeric_features, model.text_features)
    next_node_sql = (
        f"if(_feature is null, node_no, 2 * node_no + if({goes_left}, 0, 1)) as node_no"
    )
    splits = model.nodes.filter("feature is not null").selectExpr(
        *NODE_KEY,
        "feature as _feature",
        "threshold as _threshold",
        "categories as _categories",
    )
    n_levels = splits.agg(expr(f"max({DEPTH_SQL}) + 1")).first()[0] or 0
    routed_df = rows.withColumns(
        {
            "tree_no": explode(array_literal(model.tree_nos, "int")),
            "node_no": expr("1L"),
        }
    )
    for depth in range(n_levels):
        level_splits = broadcast_if_small(splits.filter(f"{DEPTH_SQL} = {depth}"))
        routed_df = routed_df.join(level_splits, NODE_KEY, "left").selectExpr(
            *map(quote, rows.columns), "tree_no", next_node_sql
        )
    return routed_df
