"""Jobs that run MLlib's decision tree and random forest as baselines and compare all learners."""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from coppice.functions.columns import feature_vector
from coppice.jobs.common import (
    RECORD_KEY,
    SCAN_KEY,
    load_aligned_scans,
    load_distinct_scans,
    load_known_labels,
    load_labelled_accounts,
    load_numbered_scans,
    resolve_output_folder,
    publish_report,
    split_exports,
)
from coppice.operators.labelling import assemble_vectors, project_features
from coppice.operators.metrics import (
    WEIGHTED_METRICS,
    confusion,
    roc_auc,
    weighted_metrics,
)
from coppice.operators.missing import fill_missing
from coppice.operators.sampling import split_train_test, with_subset
from coppice.plans.balance import spread
from coppice.plans.bounded import (
    MAX_SMALL_ROWS,
    collect_or_raise,
    create_local_dataframe,
)
from coppice.plans.copies import number_copies
from coppice.plans.lineage import cached
from coppice.sources.csv_files import read_csv, write_csv
from coppice.sources.folders import publish_version, publish_table
from coppice.sources.tables import ACCOUNT_NUMERIC, MEASURES
from coppice.trees.baseline import BaselineModel, standard_forest, standard_tree
from coppice.trees.learners import DecisionTree, RandomForest
from coppice.trees.scoring import predict


def baseline_forest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the baseline forest on the CSV exports.

    Returns the holdout confusion matrix with the metrics on every row. The ``report`` also includes
    the training time, feature importances and test set label counts.
    """
    output_dir = resolve_output_folder(spark, data_dir, "baseline_forest_job", output)
    with cached(split_exports(spark, data_dir, output_dir)) as records_df:
        train_df, test_df = split_train_test(records_df)
        return _build_holdout_report(
            BaselineModel.fit(train_df, standard_forest(), RECORD_KEY),
            test_df,
            output_dir,
        )


def baseline_tree_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the baseline tree on the CSV exports.

    Returns the holdout confusion matrix with the tree size and metrics on every row.
    """
    output_dir = resolve_output_folder(spark, data_dir, "baseline_tree_job", output)
    with cached(split_exports(spark, data_dir, output_dir)) as records_df:
        train_df, test_df = split_train_test(records_df)
        model = BaselineModel.fit(train_df, standard_tree(), RECORD_KEY)
        return _build_holdout_report(
            model,
            test_df,
            output_dir,
            depth=model.classifier.depth,
            n_nodes=model.classifier.numNodes,
        )


def baseline_from_staged_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Train and evaluate the baseline tree on the given ``csv`` files, or on the scans staged as CSV.

    The schema is inferred, the last column is used as the label, and unlabelled rows are dropped.
    """
    output_dir = resolve_output_folder(
        spark, data_dir, "baseline_from_staged_csv", output
    )
    path = csv or publish_version(
        spark,
        f"{output_dir}/csv",
        partial(write_csv, load_aligned_scans(spark, data_dir)),
    )
    input_df = project_features(read_csv(spark, path, multi_line=csv is None))
    features = input_df.columns[:-1]
    key_cols = ["row_hash", "copy_no"]
    numbered_df = number_copies(input_df).withColumn(
        "row_hash", xxhash64(*input_df.columns)
    )
    with cached(
        with_subset(assemble_vectors(numbered_df, features), key_cols)
    ) as records_df:
        train_df, test_df = split_train_test(records_df)
        return _build_holdout_report(
            BaselineModel.fit(train_df, standard_tree(), key_cols),
            test_df,
            output_dir,
            features,
        )


def baseline_credit_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each holdout account's default probability with the baseline forest.

    Every row includes the overall ROC AUC. Also writes the ``scores`` table and a ``report`` with
    the remaining metrics and the feature importances.
    """
    output_dir = resolve_output_folder(spark, data_dir, "baseline_credit_job", output)
    accounts_df = load_labelled_accounts(spark, data_dir).select(
        "account_id", "defaulted", *ACCOUNT_NUMERIC
    )
    train_df, test_df = split_train_test(
        with_subset(assemble_vectors(accounts_df, ACCOUNT_NUMERIC), ["account_id"])
    )
    model = BaselineModel.fit(train_df, standard_forest(), ["account_id"], "defaulted")
    probability_expr = (
        "coalesce(try_element_at(probabilities, 1), 0D) as default_probability"
    )
    predictions_df = model.predict(spread(test_df)).selectExpr(
        "account_id", "defaulted", probability_expr, "prediction"
    )
    scores_df = publish_table(predictions_df, f"{output_dir}/scores")

    auc = roc_auc(scores_df, "defaulted", "default_probability").first().auc
    metrics = weighted_metrics(confusion(scores_df, "defaulted")).first().asDict()
    importances = model.feature_importances(ACCOUNT_NUMERIC)
    publish_report(
        spark,
        output_dir,
        **metrics,
        auc=auc,
        train_seconds=model.train_seconds,
        feature_importances=importances,
    )
    return scores_df.withColumn("auc", lit(auc).cast("double"))


def baseline_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by feature importance in a baseline forest trained on all labelled scans."""
    importances = _fit_scan_forest(spark, data_dir).feature_importances(MEASURES)
    ranked_features = enumerate(
        sorted(MEASURES, key=lambda name: -importances[name]), start=1
    )
    records = [(name, importances[name], rank) for rank, name in ranked_features]
    return create_local_dataframe(
        spark, records, "feature string, importance double, feature_rank int"
    )


def baseline_score_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the variety of every scan, labelled or not, with a baseline forest trained on the labelled scans."""
    scans_df = load_distinct_scans(spark, data_dir).join(
        load_known_labels(spark, data_dir), "scan_id", "left"
    )
    predictions_df = _fit_scan_forest(spark, data_dir).predict(
        assemble_vectors(scans_df, MEASURES)
    )
    return predictions_df.selectExpr(
        "scan_id", "label as variety", "prediction", "probability"
    )


def compare_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics and training time of the coppice and MLlib trees and forests on the same split."""
    return _compare_learners(spark, data_dir, DecisionTree(), RandomForest())


def compare_at_equal_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare learners as in ``compare_learners``, using the MLlib model sizes, 32 bins and no early stopping."""
    shared_params = {"max_bins": 32, "min_instances_per_node": 1, "min_info_gain": 0.0}
    forest = RandomForest(
        num_trees=100, max_depth=10, subsample_size=1.0, **shared_params
    )
    return _compare_learners(spark, data_dir, DecisionTree(**shared_params), forest)


def _compare_learners(
    spark: SparkSession, data_dir: str, tree: DecisionTree, forest: RandomForest
) -> DataFrame:
    scans_df = fill_missing(load_numbered_scans(spark, data_dir), MEASURES)
    results = []
    with cached(with_subset(scans_df, SCAN_KEY)) as split_df:
        train_df, test_df = split_train_test(
            split_df.withColumn("features", feature_vector(MEASURES))
        )
        n_train = train_df.count()
        learners = {
            "tree": lambda: partial(predict, model=tree.fit(train_df, MEASURES)),
            "forest": lambda: partial(
                predict, model=forest.fit(train_df, MEASURES, key=SCAN_KEY)
            ),
            "baseline_tree": lambda: BaselineModel.fit(
                train_df, standard_tree(), SCAN_KEY
            ).predict,
            "baseline_forest": lambda: BaselineModel.fit(
                train_df, standard_forest(), SCAN_KEY
            ).predict,
        }
        for name, fit_fn in learners.items():
            start_time = time.perf_counter()
            predict_fn = fit_fn()
            train_seconds = time.perf_counter() - start_time
            metrics = weighted_metrics(confusion(predict_fn(test_df))).first()
            results.append(
                (
                    name,
                    n_train,
                    metrics.n_rows,
                    *(metrics[key] for key in WEIGHTED_METRICS),
                    train_seconds,
                )
            )
    metrics_schema = ", ".join(
        f"{name} double" for name in (*WEIGHTED_METRICS, "train_seconds")
    )
    return create_local_dataframe(
        spark,
        results,
        f"learner string, n_train bigint, n_test bigint, {metrics_schema}",
    )


def _fit_scan_forest(spark: SparkSession, data_dir: str) -> BaselineModel:
    return BaselineModel.fit(
        assemble_vectors(load_numbered_scans(spark, data_dir), MEASURES),
        standard_forest(),
        SCAN_KEY,
    )


def _build_holdout_report(
    model: BaselineModel,
    test_df: DataFrame,
    output_dir: str,
    features: Sequence[str] = MEASURES,
    **tree_stats: int,
) -> DataFrame:
    confusion_df = publish_table(
        confusion(model.predict(test_df)), f"{output_dir}/confusion"
    )
    metrics = weighted_metrics(confusion_df).first()
    label_counts = collect_or_raise(
        confusion_df.groupBy("label").sum("n_rows"), MAX_SMALL_ROWS, "classes"
    )
    publish_report(
        test_df.sparkSession,
        output_dir,
        **metrics.asDict(),
        **tree_stats,
        n_train=model.n_train,
        test_labels=dict(zip(*label_counts.to_pydict().values())),
        train_seconds=model.train_seconds,
        n_features=model.classifier.numFeatures,
        feature_importances=model.feature_importances(features),
    )
    summary_cols = {
        "n_train": lit(model.n_train).cast("bigint"),
        "n_test": lit(metrics.n_rows).cast("bigint"),
    }
    summary_cols |= {name: lit(value) for name, value in tree_stats.items()}
    summary_cols |= {
        name: lit(metrics[name]).cast("double") for name in WEIGHTED_METRICS
    }
    return confusion_df.withColumnRenamed("label", "variety").withColumns(summary_cols)
