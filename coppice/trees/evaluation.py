"""Tree model evaluation: holdout metrics, cross-validation, out-of-bag prediction, forest size and grid search."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, transform

from coppice.functions.columns import quote, string_literal_sql
from coppice.functions.draws import Folds
from coppice.operators.metrics import confusion, weighted_metrics
from coppice.plans.bounded import create_local_dataframe
from coppice.plans.lineage import materialize
from coppice.trees.learners import DecisionTree, RandomForest
from coppice.trees.model import TreeModel
from coppice.trees.pruning import truncate
from coppice.trees.scoring import (
    leaf_predictions,
    predict,
    with_tree_votes,
    with_majority_vote,
)
from coppice.trees.search.examples import TreePlan
from coppice.trees.voting import ABSTAIN, prefix_predictions

MODELS_PER_PASS = 8


def evaluate_models(
    df: DataFrame, models: Mapping[str, TreeModel], label_col: str = "label"
) -> DataFrame:
    """Return ``n_rows`` and weighted metrics per ``model_name``, scoring several models in each pass over the data."""
    labelled_df = df.withColumn("_label", col(quote(label_col))).filter(
        "_label is not null"
    )

    def compute_confusion(model_names: Sequence[str]) -> DataFrame:
        scored_df = labelled_df
        for i, name in enumerate(model_names):
            scored_df = predict(scored_df, models[name]).withColumnRenamed(
                "prediction", f"_prediction_{i}"
            )
        stack_args = ", ".join(
            f"{string_literal_sql(name)}, _prediction_{i}"
            for i, name in enumerate(model_names)
        )
        long_df = scored_df.selectExpr(
            "_label",
            f"stack({len(model_names)}, {stack_args}) as (model_name, prediction)",
        )
        return confusion(long_df, "_label", by=["model_name"])

    empty_df = labelled_df.limit(0).selectExpr(
        "'' as model_name", "_label as label", "_label as prediction", "0L as n_rows"
    )
    confusion_dfs = map(compute_confusion, batched(models, MODELS_PER_PASS))
    return weighted_metrics(
        reduce(DataFrame.unionByName, confusion_dfs, empty_df), ["model_name"]
    )


def evaluate_stored(
    df: DataFrame, nodes_df: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Run ``evaluate_models`` on every model in a node table, loading them in batches to bound memory use."""
    batches = TreeModel.in_batches(nodes_df, MODELS_PER_PASS)
    metrics_dfs = (
        materialize(evaluate_models(df, models, label_col)) for models in batches
    )
    return reduce(
        DataFrame.unionByName, metrics_dfs, evaluate_models(df, {}, label_col)
    )


def cross_validate(
    df: DataFrame,
    learner: DecisionTree,
    feature_cols: Sequence[str],
    label_col: str,
    fold_col: str,
    n_folds: int,
) -> DataFrame:
    """Run k-fold cross-validation and return ``n_train``, ``n_nodes`` and the holdout metrics per ``fold_no``.

    ``fold_col`` holds the zero-based fold index. Folds with an empty training or test set are omitted. All trees
    share the same training passes and are evaluated in one additional pass.
    """
    plans = [
        TreePlan(range(len(feature_cols)), sample_no) for sample_no in range(n_folds)
    ]
    model = learner.fit_plans(
        df, feature_cols, label_col, plans, bootstrap=Folds(fold_col)
    )
    sizes_df = model.nodes.groupBy("tree_no").agg(
        expr("max(n_rows) as n_train"), expr("int(count(*)) as n_nodes")
    )
    if model.tree_nos:
        predictions_df = leaf_predictions(df, model).filter(
            f"tree_no = {quote(fold_col)}"
        )
    else:
        predictions_df = model.nodes.withColumn(label_col, col("prediction"))
    metrics_df = weighted_metrics(
        confusion(predictions_df, label_col, by=["tree_no"]), ["tree_no"]
    )
    return sizes_df.join(metrics_df, "tree_no").withColumnRenamed("tree_no", "fold_no")


def predict_out_of_bag(
    df: DataFrame, model: TreeModel, forest: RandomForest, key_cols: Sequence[str]
) -> DataFrame:
    """Predict each training row using only the ``n_trees`` trees whose bootstrap sample excluded it.

    ``forest`` and ``key_cols`` must match those used in training, because the samples are recomputed, not stored.
    """
    df, votes = with_tree_votes(df, model)
    bootstrap = forest.bootstrap(key_cols)
    oob_sql = f"zip_with(_ballots, _draws, (_vote, _draw) -> if(_draw < {bootstrap.cutoffs[0]}L, _vote, {ABSTAIN}))"
    oob_votes_df = (
        df.withColumns({"_ballots": votes, "_hash": expr(bootstrap.row_hash_sql)})
        .withColumn("_draws", expr(bootstrap.draws_sql("_hash", model.tree_nos)))
        .withColumn("_ballots", expr(oob_sql))
        .drop("_hash", "_draws")
    )
    with_counts_df = oob_votes_df.selectExpr(
        "*", f"size(array_remove(_ballots, {ABSTAIN})) as n_trees"
    )
    return with_majority_vote(with_counts_df, col("_ballots"), model)


def accuracy_by_forest_size(
    df: DataFrame, model: TreeModel, sizes: Sequence[int], label_col: str = "label"
) -> DataFrame:
    """Compute accuracy on labelled rows for each ``n_trees`` in ``sizes``, in a single pass.

    Each forest size uses the trees with ``tree_no < n_trees``.
    """
    labelled_df, votes = with_tree_votes(
        df.filter(f"{quote(label_col)} is not null"), model
    )
    prefix_lengths = [bisect_left(model.tree_nos, size) for size in sizes]
    class_nos = prefix_predictions(
        votes, len(model.tree_nos), len(model.classes), prefix_lengths
    )
    predictions = transform(
        class_nos, lambda class_no: get(model.class_array(), class_no)
    )
    counts_sql = ", ".join(
        f"struct({size} as n_trees, count(*) as n_rows, count_if(_winners[{i}] = {quote(label_col)}) as n_correct)"
        for i, size in enumerate(sizes)
    )
    return (
        labelled_df.withColumn("_winners", predictions)
        .agg(expr(f"array({counts_sql}) as points"))
        .selectExpr("inline(points)")
        .selectExpr("*", "try_divide(n_correct, n_rows) as accuracy")
    )


def parameter_sweep(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    key_cols: Sequence[str],
    strategies: Sequence[str | int],
    depths: Sequence[int],
    forest: RandomForest = RandomForest(),
) -> DataFrame:
    """Return ``n_nodes`` and the metrics on ``test_df`` for each feature-subset ``strategy`` and ``max_depth``.

    The grid search needs only one training run: the trees for all strategies are trained together to the maximum
    depth, and truncating a greedy tree is equivalent to training a shallower one.
    """
    spark = train_df.sparkSession
    n_trees = forest.num_trees
    variants = (
        replace(forest, feature_subset_strategy=strategy) for strategy in strategies
    )
    plans = [
        plan
        for variant in variants
        for plan in variant.tree_plans(spark, len(feature_cols))
    ]
    learner = replace(forest, max_depth=max(depths))
    nodes_df = learner.fit_plans(
        train_df, feature_cols, label_col, plans, bootstrap=forest.bootstrap(key_cols)
    ).nodes

    models, grid_rows = {}, []
    for i, strategy in enumerate(strategies):
        for depth in depths:
            name = f"{strategy} at depth {depth}"
            truncated_df = truncate(
                nodes_df.filter(f"tree_no div {n_trees} = {i}"), depth
            )
            models[name] = TreeModel.from_table(spark, truncated_df.toArrow())
            grid_rows.append((name, str(strategy), depth, models[name].held.num_rows))
    grid_df = create_local_dataframe(
        spark,
        grid_rows,
        "model_name string, strategy string, max_depth int, n_nodes int",
    )
    results_df = grid_df.join(
        evaluate_models(test_df, models, label_col), "model_name", "left"
    )
    return results_df.drop("model_name").fillna(0, ["n_rows", "n_correct"])
