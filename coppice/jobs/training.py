"""Jobs that train the exact-threshold tree and the hard-voting forest."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from coppice.jobs.common import (
    SCAN_KEY,
    load_distinct_scans,
    load_known_labels,
    load_labelled_accounts,
    load_labelled_scans,
    load_numbered_scans,
    resolve_output_folder,
    load_stored_model,
)
from coppice.operators.metrics import WEIGHTED_METRICS
from coppice.operators.sampling import split_train_test, with_subset
from coppice.plans.balance import spread
from coppice.plans.lineage import materialize
from coppice.sources.folders import publish_table
from coppice.sources.records import records_table
from coppice.sources.tables import (
    ACCOUNT_CONTINUOUS,
    ACCOUNT_FEATURES,
    ACCOUNT_ORDERED,
    ACCOUNT_TEXT,
    MEASURES,
    PLOT_NUMERIC,
    PLOT_TEXT,
    read_table,
)
from coppice.streaming.scoring import score_requests
from coppice.trees.binned_model import BinnedModel
from coppice.trees.evaluation import (
    cross_validate,
    evaluate_models,
    parameter_sweep,
    predict_out_of_bag,
)
from coppice.trees.grouped import fit_by_group
from coppice.trees.growth import TreeLimits
from coppice.trees.learners import DecisionTree, RandomForest
from coppice.trees.model import TreeModel
from coppice.trees.pruning import prune
from coppice.trees.resuming import resume_growth
from coppice.trees.scoring import class_probability, leaf_predictions, predict

# Exclude branch: with hundreds of small branches, a tree overfits and generalizes worse to new accounts.
GENERAL_TEXT = tuple(name for name in ACCOUNT_TEXT if name != "branch")
GENERAL_FEATURES = ACCOUNT_CONTINUOUS + ACCOUNT_ORDERED + GENERAL_TEXT

_NODE_COLUMNS = ("node_no", "feature", "threshold", "gain", "n_rows", "prediction")
_MIXED_NODE_COLUMNS = (
    "node_no",
    "feature",
    "threshold",
    "categories",
    "gain",
    "n_rows",
    "prediction",
)
_DETAILED_NODE_COLUMNS = (
    "node_no",
    "depth",
    "feature",
    "threshold",
    "gain",
    "n_rows",
    "impurity",
    "prediction",
)


def train_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a Gini tree with exact thresholds on the scans, save it as ``model`` and return its nodes."""
    tree = DecisionTree().fit(spread(load_labelled_scans(spark, data_dir)), MEASURES)
    return tree.save(
        f"{resolve_output_folder(spark, data_dir, 'train_tree', output)}/model"
    ).select(*_DETAILED_NODE_COLUMNS)


def train_tree_gain_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on the scans with gain ratio as the split criterion and return its nodes."""
    tree = DecisionTree(criterion="entropy").fit(
        spread(load_labelled_scans(spark, data_dir)), MEASURES
    )
    return tree.nodes.select(*_NODE_COLUMNS)


def train_tree_binned(
    spark: SparkSession, data_dir: str, max_depth: int = 10, max_bins: int = 32
) -> DataFrame:
    """Train a deep tree on the scans with equal-frequency bin edges as thresholds and return its nodes."""
    tree = DecisionTree(max_depth=max_depth, max_bins=max_bins).fit(
        spread(load_labelled_scans(spark, data_dir)), MEASURES
    )
    return tree.nodes.select(*_NODE_COLUMNS)


def train_tree_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a credit default tree on numeric and categorical features and return its nodes."""
    tree = DecisionTree().fit(
        spread(load_labelled_accounts(spark, data_dir)), ACCOUNT_FEATURES, "defaulted"
    )
    return tree.nodes.select(*_MIXED_NODE_COLUMNS)


def train_tree_category_subsets(
    spark: SparkSession, data_dir: str, category_search: str = "exact"
) -> DataFrame:
    """Train a tree to diagnose bean plots and return its nodes. By default, all category subsets are searched."""
    surveys = spread(read_table(spark, data_dir, "plot_surveys"))
    tree = DecisionTree(category_search=category_search).fit(
        surveys, PLOT_NUMERIC + PLOT_TEXT, "diagnosis"
    )
    return tree.nodes.select(*_MIXED_NODE_COLUMNS)


def train_tree_per_scanner(
    spark: SparkSession, data_dir: str, max_depth: int = 3
) -> DataFrame:
    """Train a shallow tree per scanner, since each camera line has its own size bias, and return the nodes."""
    scans = load_labelled_scans(spark, data_dir, ["scanner", *MEASURES])
    trees = fit_by_group(
        scans, ["scanner"], MEASURES, "label", TreeLimits(max_depth=max_depth)
    )
    return trees.select("scanner", *_NODE_COLUMNS)


def train_mixed_trees_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a credit default tree per branch on all other numeric and categorical features and return the nodes."""
    trees = fit_by_group(
        load_labelled_accounts(spark, data_dir),
        ["branch"],
        GENERAL_FEATURES,
        "defaulted",
        TreeLimits(),
    )
    return trees.select("branch", *_MIXED_NODE_COLUMNS)


def grow_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None, max_depth: int = 8
) -> DataFrame:
    """Grow the stored credit tree and forest deeper on the current accounts, and save each under its name.

    Returns the existing leaves reached by any account and the new nodes below them.
    """
    folder = resolve_output_folder(spark, data_dir, "grow_stored_models", output)
    accounts = load_labelled_accounts(spark, data_dir)

    def grow_and_publish(name: str) -> DataFrame:
        model = load_stored_model(spark, data_dir, name)
        limits = TreeLimits(max_depth=max_depth)
        nodes = resume_growth(
            spread(accounts), model, ACCOUNT_FEATURES, "defaulted", limits
        )
        return publish_table(nodes, f"{folder}/{name}").select(
            lit(name).alias("model_name"), "tree_no", *_MIXED_NODE_COLUMNS
        )

    return (
        grow_and_publish("credit_tree")
        .union(grow_and_publish("credit_forest"))
        .filter("n_rows is not null")
    )


def train_on_bins_score_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a tree on binned accounts, save it with its bins as ``model``, reload it and score all raw accounts."""
    folder = f"{resolve_output_folder(spark, data_dir, 'train_on_bins_score_raw', output)}/model"
    train = spread(load_labelled_accounts(spark, data_dir))
    BinnedModel.fit(
        train,
        DecisionTree(),
        "defaulted",
        ACCOUNT_CONTINUOUS,
        ACCOUNT_ORDERED,
        ACCOUNT_TEXT,
    ).save(folder)
    model = BinnedModel.load(spark, folder)
    leaves = leaf_predictions(
        model.prepare(read_table(spark, data_dir, "credit_accounts")), model.trees
    )
    return leaves.select("account_id", "node_no", "prediction")


def cross_validate_tree(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation of the tree, assigning folds by scan id, and return per-fold metrics."""
    scans = spread(load_labelled_scans(spark, data_dir)).withColumn(
        "fold", pmod("scan_id", lit(n_folds))
    )
    fold_metrics = cross_validate(
        scans, DecisionTree(), MEASURES, "label", "fold", n_folds
    )
    return fold_metrics.selectExpr(
        "fold_no", "n_train", "n_rows as n_test", "n_nodes", *WEIGHTED_METRICS
    )


def train_tree_on_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on labelled embeddings, with one feature per dimension, and return its nodes."""
    tree = DecisionTree(min_info_gain=0).fit_vectors(
        spread(read_table(spark, data_dir, "embeddings")), "embedding"
    )
    return tree.nodes.selectExpr(
        "node_no",
        "int(feature) as feature_no",
        "threshold",
        "gain",
        "n_rows",
        "prediction",
    )


def train_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a forest with default parameters on the scans, save it as ``model`` and return its nodes."""
    forest = RandomForest().fit(
        load_numbered_scans(spark, data_dir), MEASURES, key=SCAN_KEY
    )
    saved_nodes = forest.save(
        f"{resolve_output_folder(spark, data_dir, 'train_forest', output)}/model"
    )
    return saved_nodes.select("tree_no", *_DETAILED_NODE_COLUMNS)


def forest_train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the scans and score each request, rejecting those with a missing measure."""
    forest = RandomForest(min_instances_per_node=2).fit(
        load_numbered_scans(spark, data_dir), MEASURES, key=SCAN_KEY
    )
    requests = spread(
        read_table(spark, data_dir, "score_requests").select("request_id", "payload")
    )
    scored = score_requests(requests, forest, MEASURES)
    status_expr = "if(status = 'ok', 'scored', 'rejected') as status"
    return scored.selectExpr(
        "request_id", status_expr, "prediction", "votes"
    ).distinct()


def classify_records(
    spark: SparkSession, data_dir: str, records: Iterable[Mapping[str, float]]
) -> DataFrame:
    """Classify in-memory records with a forest trained only on the measures they contain."""
    records_df = records_table(spark, records)
    features = [name for name in MEASURES if name in records_df.columns]
    scans = load_numbered_scans(spark, data_dir, features)
    return predict(
        records_df,
        RandomForest(min_instances_per_node=2).fit(scans, features, key=SCAN_KEY),
    ).drop("tally")


def train_forest_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on numeric and categorical features of 70% of the accounts and score the rest by vote share."""
    train, test = split_train_test(
        with_subset(load_labelled_accounts(spark, data_dir), ["account_id"])
    )
    learner = RandomForest(feature_subset_strategy=13)
    forest = learner.fit(
        spread(train), GENERAL_FEATURES, "defaulted", key=["account_id"]
    )
    vote_share = class_probability(forest, 1).alias("vote_share")
    return predict(test, forest).select(
        "account_id", "defaulted", vote_share, "prediction"
    )


def forest_out_of_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-bag prediction for each labelled scan, to estimate error without a hold-out set."""
    scans = load_distinct_scans(spark, data_dir).join(
        load_known_labels(spark, data_dir), "scan_id"
    )
    learner = RandomForest()
    scored = predict_out_of_bag(
        scans, learner.fit(scans, MEASURES, key=["scan_id"]), learner, ["scan_id"]
    )
    return scored.selectExpr("scan_id", "label as variety", "n_trees", "prediction")


def forest_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search feature subset strategy and maximum depth, returning each forest's size and hold-out accuracy."""
    train, test = split_train_test(
        with_subset(load_numbered_scans(spark, data_dir), SCAN_KEY)
    )
    results = parameter_sweep(
        train, test, MEASURES, "label", SCAN_KEY, ["2", "sqrt", "all"], [2, 5]
    )
    return results.selectExpr(
        "strategy", "max_depth", "n_nodes", "n_rows as n_test", "n_correct", "accuracy"
    )


def preprocess_train_prune_evaluate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_decrease: float = 0.005,
) -> DataFrame:
    """Bin account features by type, train a tree on the bins, prune it, and compare both on held-out accounts.

    Returns one row each for the ``grown`` and the ``pruned`` tree, with its size and metrics. Saves the pruned
    ``model`` with its bins, and its ``predictions``. The bins are fitted on the training accounts only.
    """
    folder = resolve_output_folder(
        spark, data_dir, "preprocess_train_prune_evaluate", output
    )
    train, test = split_train_test(
        with_subset(load_labelled_accounts(spark, data_dir), ["account_id"])
    )
    learner = DecisionTree(max_depth=6, min_info_gain=0.001, min_child_instances=10)
    model = BinnedModel.fit(
        spread(train),
        learner,
        "defaulted",
        ACCOUNT_CONTINUOUS,
        ACCOUNT_ORDERED,
        GENERAL_TEXT,
    )
    unpruned = model.trees
    pruned = TreeModel.from_nodes(materialize(prune(model.trees.nodes, min_decrease)))
    BinnedModel(model.binner, pruned).save(f"{folder}/model")

    test = materialize(model.prepare(test).drop(*ACCOUNT_FEATURES))
    publish_table(
        predict(test, pruned).select("account_id", "defaulted", "prediction"),
        f"{folder}/predictions",
    )

    return evaluate_models(
        test, {"grown": unpruned, "pruned": pruned}, "defaulted"
    ).selectExpr(
        "model_name as tree",
        f"if(model_name = 'grown', {unpruned.held.num_rows}, {pruned.held.num_rows}) as n_nodes",
        f"{unpruned.held['n_rows'][0].as_py()}L as n_train",
        "n_rows as n_test",
        *WEIGHTED_METRICS,
    )
