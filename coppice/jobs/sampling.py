"""Sampling jobs for training: train/test splits, bootstrap samples and feature subspaces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, lit

from coppice.functions.columns import feature_name
from coppice.functions.draws import Bootstrap
from coppice.jobs.common import load_labelled_scans
from coppice.operators import sampling
from coppice.operators.classes import class_distribution
from coppice.operators.thresholds import distinct_value_counts
from coppice.sources.tables import ACCOUNT_FEATURES, read_table

STRATEGIES = ("auto", "sqrt", "log2", "13", "all")


def train_test_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.7
) -> DataFrame:
    """Assign each scan to the train or test subset, keeping duplicates together to prevent data leakage."""
    return sampling.with_subset(
        read_table(spark, data_dir, "bean_scans").select("scan_id"),
        ["scan_id"],
        train_share,
    )


def holdout_class_balance(
    spark: SparkSession, data_dir: str, train_share: float = 0.7
) -> DataFrame:
    """Compute each variety's row count and share per subset to compare the train and test class distributions."""
    scans_with_subset = sampling.with_subset(
        load_labelled_scans(spark, data_dir), ["scan_id"], train_share
    )
    return class_distribution(scans_with_subset, "label", ["subset"]).withColumnRenamed(
        "label", "variety"
    )


def bootstrap_samples(
    spark: SparkSession, data_dir: str, num_trees: int = 10, fraction: float = 0.8
) -> DataFrame:
    """Sample accounts with replacement for each tree and return how many times each was sampled."""
    accounts = read_table(spark, data_dir, "credit_accounts").select("account_id")
    samples = sampling.bootstrap_samples(
        accounts, Bootstrap(["account_id"], fraction), num_trees
    )
    return samples.select("tree_no", "account_id", "copies")


def feature_subspaces(
    spark: SparkSession, data_dir: str, num_trees: int = 100
) -> DataFrame:
    """Sample account features per tree and strategy, with the number of distinct values to search for splits."""

    def sample_features(strategy: str) -> DataFrame:
        subspaces = sampling.sample_subspaces(
            spark, len(ACCOUNT_FEATURES), num_trees, strategy
        )
        return subspaces.withColumns(
            {"strategy": lit(strategy), "feature_no": explode("feature_nos")}
        )

    sampled_features = reduce(DataFrame.unionByName, map(sample_features, STRATEGIES))
    cardinalities = distinct_value_counts(
        read_table(spark, data_dir, "credit_accounts"), ACCOUNT_FEATURES
    )
    return (
        sampled_features.select("strategy", "tree_no", feature_name(ACCOUNT_FEATURES))
        .join(broadcast(cardinalities), "feature", "left")
        .selectExpr(
            "strategy", "tree_no", "feature", "coalesce(n_values, 0) as n_values"
        )
    )
