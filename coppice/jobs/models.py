"""Scoring, inspection, pruning and evaluation jobs for stored models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coppice.jobs.common import (
    load_distinct_scans,
    load_known_labels,
    load_labelled_scans,
    resolve_output_folder,
    load_stored_model,
)
from coppice.operators.labelling import attach_labels
from coppice.operators.metrics import WEIGHTED_METRICS
from coppice.plans.balance import spread
from coppice.sources.folders import publish_table
from coppice.sources.tables import ACCOUNT_FEATURES, MEASURES, read_table
from coppice.trees import evaluation, explanation, inspection, pruning, scoring

PRUNING_THRESHOLDS = (0.0, 0.001, 0.01, 0.05, 0.1, 0.2)
FOREST_SIZES = (1, 2, 5, 10, 20, 50, 100)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, depth and features of each stored tree."""
    return inspection.summarize_trees(
        read_table(spark, data_dir, "tree_nodes"), ["model_name"]
    )


def score_tree(
    spark: SparkSession, data_dir: str, model: str = "bean_tree"
) -> DataFrame:
    """Score each scan with a stored tree and return its leaf node and prediction."""
    leaves = scoring.leaf_predictions(
        read_table(spark, data_dir, "bean_scans"),
        load_stored_model(spark, data_dir, model),
    )
    return leaves.select("scan_id", "node_no", "prediction")


def score_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "bean_forest",
) -> DataFrame:
    """Classify each scan by a stored forest's majority vote and write the ``scores`` table."""
    scored = scoring.predict(
        read_table(spark, data_dir, "bean_scans"),
        load_stored_model(spark, data_dir, model),
    )
    output_dir = resolve_output_folder(spark, data_dir, "score_forest", output)
    return publish_table(
        scored.select("scan_id", "prediction", "votes"), f"{output_dir}/scores"
    )


def score_large_forest_shares(
    spark: SparkSession, data_dir: str, model: str = "bean_forest_large"
) -> DataFrame:
    """Estimate variety probabilities for each distinct scan from a large forest's vote shares."""
    vote_shares = scoring.compute_vote_shares(
        load_distinct_scans(spark, data_dir), load_stored_model(spark, data_dir, model)
    )
    return vote_shares.selectExpr("scan_id", "class as variety", "votes", "share")


def score_default_probability(
    spark: SparkSession, data_dir: str, model: str = "credit_forest"
) -> DataFrame:
    """Estimate each account's default probability as the fraction of a stored forest's trees predicting default."""
    forest = load_stored_model(spark, data_dir, model)
    scored = scoring.predict(read_table(spark, data_dir, "credit_accounts"), forest)
    probability = scoring.class_probability(forest, "1").alias("default_probability")
    return scored.select("account_id", probability, "prediction")


def explain_forest_votes(
    spark: SparkSession, data_dir: str, model: str = "credit_forest"
) -> DataFrame:
    """Compute feature contributions to the default probability that a stored forest predicts for each account."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    forest = load_stored_model(spark, data_dir, model)
    contributions = explanation.explain_votes(
        accounts, ["account_id"], forest, "1", ACCOUNT_FEATURES
    )
    return contributions.withColumnRenamed("probability", "default_probability")


def node_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-node statistics for the bean tree and forest on the current scans.

    Includes the row count, impurity, majority class and number of correct predictions.
    """
    tree_stats, forest_stats = (
        _compute_node_stats(spark, data_dir, name).withColumn("model_name", lit(name))
        for name in ("bean_tree", "bean_forest")
    )
    node_stats = tree_stats.unionByName(forest_stats)
    return node_stats.select(
        "model_name",
        "tree_no",
        "node_no",
        "n_rows",
        "impurity",
        "majority",
        "n_correct",
    )


def prune_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_decrease: float = 0.01,
) -> DataFrame:
    """Prune bean tree splits with low impurity decrease on the current scans and write the result to ``model``."""
    pruned_nodes = pruning.prune(
        _compute_node_stats(spark, data_dir, "bean_tree"), min_decrease
    )
    published_nodes = publish_table(
        pruned_nodes,
        f"{resolve_output_folder(spark, data_dir, 'prune_tree', output)}/model",
    )
    return published_nodes.select(
        "node_no", "feature", "threshold", "decrease", "n_rows", "prediction"
    )


def pruning_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bean tree's size and accuracy at each pruning threshold in a single pass over the scans."""
    return pruning.pruning_sweep(
        _compute_node_stats(spark, data_dir, "bean_tree"), PRUNING_THRESHOLDS
    ).drop("tree_no")


def feature_importances(
    spark: SparkSession, data_dir: str, model: str = "bean_forest"
) -> DataFrame:
    """Compute a stored forest's normalized impurity-based feature importances on the current scans."""
    return inspection.feature_importances(
        _compute_node_stats(spark, data_dir, model), MEASURES
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored model on the current dataset that matches its name prefix."""
    nodes = read_table(spark, data_dir, "tree_nodes")
    datasets_by_prefix = {
        "bean_": load_labelled_scans(spark, data_dir),
        "credit_": read_table(spark, data_dir, "credit_accounts").selectExpr(
            "*", "string(defaulted) as label"
        ),
    }
    results = (
        evaluation.evaluate_stored(
            spread(df), nodes.filter(col("model_name").startswith(prefix))
        )
        for prefix, df in datasets_by_prefix.items()
    )
    return reduce(DataFrame.unionByName, results).select(
        "model_name", "n_rows", *WEIGHTED_METRICS
    )


def forest_size_curve(
    spark: SparkSession, data_dir: str, model: str = "bean_forest_large"
) -> DataFrame:
    """Compute a stored forest's accuracy using only its first N trees, to help choose a forest size for scoring."""
    scans = spread(load_labelled_scans(spark, data_dir))
    return evaluation.accuracy_by_forest_size(
        scans, load_stored_model(spark, data_dir, model), FOREST_SIZES
    )


def _compute_node_stats(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compute a stored model's node statistics on the labelled scans.

    Scans are routed to leaves before the label join, so it shuffles leaf IDs instead of measures.
    """
    model = load_stored_model(spark, data_dir, name)
    leaves = scoring.with_leaves(
        read_table(spark, data_dir, "bean_scans"), model
    ).select("scan_id", "leaves")
    labelled = attach_labels(
        leaves, load_known_labels(spark, data_dir), "scan_id", "label", "inner"
    )
    return inspection.statistics_from_leaves(labelled, model)
