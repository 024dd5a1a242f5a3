"""Jobs that summarize the class distribution of lots, bins and categories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coppice.jobs.common import load_labelled_scans
from coppice.operators import centroids, classes
from coppice.operators.binning import EqualFrequencyBins
from coppice.operators.centroids import rank_by_centroid
from coppice.operators.labelling import attach_labels
from coppice.operators.partition import filter_by_values
from coppice.plans.balance import spread
from coppice.plans.lineage import cached
from coppice.sources.tables import ACCOUNT_TEXT, MEASURES, read_table


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and proportion of each variety per lot. Null labels count as a separate class."""
    return classes.class_distribution(
        _load_scan_varieties(spark, data_dir), "variety", ["lot_id"]
    )


def lot_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini impurity and entropy of each lot. Null labels count as a separate class."""
    return classes.impurity(
        _load_scan_varieties(spark, data_dir), "variety", ["lot_id"]
    )


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent variety in each lot, which a leaf containing that lot would predict."""
    return classes.majority_label(
        _load_scan_varieties(spark, data_dir), "variety", ["lot_id"]
    )


def order_bins_multiclass(
    spark: SparkSession, data_dir: str, num_bins: int = 10
) -> DataFrame:
    """Rank each measure's equal-frequency bins by ascending label impurity."""
    with cached(
        spread(load_labelled_scans(spark, data_dir).drop("scan_id"))
    ) as scans_df:
        binned_df = EqualFrequencyBins.fit(scans_df, MEASURES, num_bins).transform(
            scans_df
        )
        bin_indices_df = binned_df.selectExpr(
            "label", *(f"{name}_bin as {name}" for name in MEASURES)
        )
        return rank_by_centroid(
            bin_indices_df, MEASURES, "label", "multi_class"
        ).withColumnRenamed("value", "bin_no")


def order_bins_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each categorical feature's values by the number of defaulted accounts."""
    accounts_df = read_table(spark, data_dir, "credit_accounts")
    return rank_by_centroid(
        accounts_df, ACCOUNT_TEXT, "defaulted", "binary_class"
    ).withColumnRenamed("value", "category")


def order_bins_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each categorical feature's values by mean next payment."""
    accounts_df = read_table(spark, data_dir, "credit_accounts")
    ranked_df = rank_by_centroid(
        accounts_df, ACCOUNT_TEXT, "next_payment", "regression"
    )
    return ranked_df.withColumnsRenamed({"value": "category", "n_rows": "n_known"})


def order_listed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories in each candidate split by each centroid type, including categories with no rows."""
    accounts_df = read_table(spark, data_dir, "credit_accounts")
    rules_df = read_table(spark, data_dir, "split_rules").filter("threshold is null")
    target_cols = {
        "multi_class": "education",
        "binary_class": "defaulted",
        "regression": "next_payment",
    }

    def rank_bins(kind: str) -> DataFrame:
        ranked_df = centroids.rank_custom_bins(
            accounts_df, rules_df, "rule_id", ACCOUNT_TEXT, target_cols[kind], kind
        )
        return ranked_df.select(
            "rule_id", lit(kind).alias("kind"), *ranked_df.columns[1:]
        )

    return reduce(DataFrame.union, map(rank_bins, target_cols))


def positive_class_rows(
    spark: SparkSession, data_dir: str, months_overdue: int = 2
) -> DataFrame:
    """Return the defaulted accounts in one bin of the latest payment delay. Their count is the bin's centroid."""
    accounts_df = read_table(spark, data_dir, "credit_accounts")
    defaulted_df = filter_by_values(
        accounts_df, {"delay_1": months_overdue, "defaulted": 1}
    )
    return defaulted_df.select(
        "account_id", "credit_limit", "bill_1", "paid_1", "occupation"
    )


def _load_scan_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lot and variety of each scan with a matching label row, even if the label is null."""
    scans_df = read_table(spark, data_dir, "bean_scans").select("scan_id", "lot_id")
    labelled_df = attach_labels(
        scans_df,
        read_table(spark, data_dir, "bean_labels"),
        "scan_id",
        "variety",
        "inner",
    )
    return labelled_df.selectExpr("lot_id", "label as variety")
