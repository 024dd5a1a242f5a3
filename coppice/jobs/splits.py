"""Jobs that apply splits, score candidate splits and search for the best split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, expr, row_number

from coppice.functions.columns import array_literal
from coppice.functions.impurity import rounded_gain_sql
from coppice.jobs.common import (
    OUTCOMES,
    load_labelled_accounts,
    load_labelled_scans,
    resolve_output_folder,
    load_stored_model,
)
from coppice.operators import subsets, thresholds
from coppice.operators.partition import Split, with_split_side
from coppice.operators.rules import SplitRules
from coppice.plans.balance import spread
from coppice.sources.folders import publish_table
from coppice.sources.tables import (
    ACCOUNT_FEATURES,
    ACCOUNT_NUMERIC,
    ACCOUNT_TEXT,
    MEASURES,
    read_table,
)
from coppice.trees import splits
from coppice.trees.gain import SplitRule
from coppice.trees.growth import TreeLimits

ROUNDNESS_SPLIT = Split("roundness", threshold=0.88)
OCCUPATION_SPLIT = Split("occupation", categories=("trader", "student", "café owner"))

_BEST_THRESHOLD_COLUMNS = ("feature", "threshold", "n_left", "n_right", "gain")


def threshold_partition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition scans on a roundness threshold, write them to ``sides`` and return each scan's side."""
    output_dir = resolve_output_folder(spark, data_dir, "threshold_partition", output)
    partitioned_scans = publish_table(
        with_split_side(read_table(spark, data_dir, "bean_scans"), ROUNDNESS_SPLIT),
        f"{output_dir}/sides",
        ["side"],
    )
    return partitioned_scans.select("scan_id", ROUNDNESS_SPLIT.feature, "side")


def membership_partition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition accounts on a set of occupations, write them to ``sides`` and return each account's side."""
    output_dir = resolve_output_folder(spark, data_dir, "membership_partition", output)
    accounts = with_split_side(
        read_table(spark, data_dir, "credit_accounts"), OCCUPATION_SPLIT
    )
    return publish_table(accounts, f"{output_dir}/sides", ["side"]).select(
        "account_id", OCCUPATION_SPLIT.feature, "side"
    )


def apply_stored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate split is applicable and count its left, right and unassigned accounts."""
    return _load_split_rules(spark, data_dir).side_sizes(
        read_table(spark, data_dir, "credit_accounts")
    )


def gini_split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute child row counts, child Gini impurities and gain for each candidate split."""
    scores = _load_split_rules(spark, data_dir).scores(
        load_labelled_accounts(spark, data_dir), "defaulted", "gini", OUTCOMES
    )
    return scores.select(
        "rule_id", "n_left", "n_right", "left_impurity", "right_impurity", "gain"
    )


def entropy_split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute child entropies, information gain and gain ratio for each candidate split."""
    accounts = load_labelled_accounts(spark, data_dir)
    scores = _load_split_rules(spark, data_dir).scores(
        accounts, "defaulted", "entropy", OUTCOMES
    )
    return scores.selectExpr(
        "rule_id",
        "left_impurity",
        "right_impurity",
        "decrease as info_gain",
        "split_info",
        "gain as gain_ratio",
    )


def valid_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate splits that meet their own minimum child size and gain, for each criterion."""
    valid_rules = _load_split_rules(spark, data_dir).valid(
        load_labelled_accounts(spark, data_dir), "defaulted", classes=OUTCOMES
    )
    return valid_rules.select("rule_id", "criterion", "n_left", "n_right", "gain")


def best_proposed_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate split with the highest Gini gain for each account feature."""
    best_splits = _load_split_rules(spark, data_dir).best(
        load_labelled_accounts(spark, data_dir), "defaulted", classes=OUTCOMES
    )
    return best_splits.select("feature", "rule_id", "n_left", "n_right", "gain")


def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's distinct values as candidate thresholds, with their scan counts."""
    return thresholds.split_candidates(
        spread(read_table(spark, data_dir, "bean_scans").select(*MEASURES)), MEASURES
    )


def information_gain_curve(
    spark: SparkSession, data_dir: str, feature: str = "major_axis"
) -> DataFrame:
    """Compute the information gain for the variety label at each threshold of one measure."""
    curve = thresholds.gain_curve(
        load_labelled_scans(spark, data_dir, [feature]), [feature], "label", "entropy"
    )
    return curve.selectExpr("threshold", "n_left", "n_right", "decrease as info_gain")


def best_threshold_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the observed value of each measure that maximizes Gini gain for the variety label."""
    return splits.best_split_per_feature(
        spread(load_labelled_scans(spark, data_dir)), MEASURES
    ).select(*_BEST_THRESHOLD_COLUMNS)


def best_threshold_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Find a threshold for each measure whose gain is guaranteed to be within ``tolerance`` of the optimum."""
    scans = spread(load_labelled_scans(spark, data_dir))
    rule = SplitRule(tolerance=tolerance)
    return splits.best_split_per_feature(scans, MEASURES, rule=rule).select(
        *_BEST_THRESHOLD_COLUMNS
    )


def rank_features_by_gain_ratio(
    spark: SparkSession, data_dir: str, min_side: int = 10
) -> DataFrame:
    """Rank the numeric account features by the gain ratio of their best threshold."""
    accounts = spread(load_labelled_accounts(spark, data_dir))
    rule = SplitRule("entropy", min_child_rows=min_side)
    best_splits = splits.best_split_per_feature(
        accounts, ACCOUNT_NUMERIC, "defaulted", rule
    )
    feature_position = array_position(
        array_literal(ACCOUNT_NUMERIC, "string"), col("feature")
    )
    rank = row_number().over(
        Window.orderBy(expr(rounded_gain_sql("gain")).desc(), feature_position)
    )
    score_exprs = ("decrease as info_gain", "gain as gain_ratio")
    return best_splits.withColumn("feature_rank", rank).selectExpr(
        "feature", "threshold", "n_left", *score_exprs, "feature_rank"
    )


def category_subsets(
    spark: SparkSession, data_dir: str, max_categories: int = 20
) -> DataFrame:
    """Enumerate the non-empty category subsets of low-cardinality features, with bitmasks and account counts."""
    return subsets.category_subsets(
        read_table(spark, data_dir, "credit_accounts"), ACCOUNT_TEXT, max_categories
    )


def best_category_subset(
    spark: SparkSession, data_dir: str, max_categories: int = 20
) -> DataFrame:
    """Find the category subsets of marital status, card tier and occupation that best separate defaulters."""
    accounts = load_labelled_accounts(spark, data_dir)
    features = ["marital_status", "card_tier", "occupation"]
    return subsets.best_subset(
        accounts, features, "defaulted", classes=OUTCOMES, skip_above=max_categories
    )


def best_scanner_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scanner subset with the highest gain ratio for the variety label.

    The gain ratio is near 0 if all scanners have the same class distribution.
    """
    return subsets.best_subset(
        load_labelled_scans(spark, data_dir, ["scanner"]),
        ["scanner"],
        "label",
        "entropy",
    )


def best_subset_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best district and branch splits by ordering their categories by default rate.

    These features have too many categories for an exhaustive subset search.
    """
    accounts = load_labelled_accounts(spark, data_dir)
    return subsets.best_subset_by_centroid(
        accounts, ["district", "branch"], "defaulted", classes=OUTCOMES
    )


def best_split_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's best split across all measures, or null if no gain exceeds 0.01."""
    scans = load_labelled_scans(spark, data_dir, ["lot_id", *MEASURES])
    limits = TreeLimits(min_instances_per_node=0)
    best_splits = splits.best_split_per_group(
        scans, ["lot_id"], MEASURES, "label", limits
    )
    return best_splits.select(
        "lot_id", "n_rows", "feature", "threshold", "n_left", "gain"
    )


def best_split_per_leaf(
    spark: SparkSession, data_dir: str, model: str = "bean_forest"
) -> DataFrame:
    """Find the best split for each leaf of a stored forest on the current scans."""
    scans = spread(load_labelled_scans(spark, data_dir))
    forest = load_stored_model(spark, data_dir, model)
    best_splits = splits.best_split_per_leaf(
        scans, forest, MEASURES, "label", TreeLimits()
    )
    return best_splits.select(
        "tree_no", "node_no", "n_rows", "feature", "threshold", "gain"
    )


def best_mixed_split_per_leaf(
    spark: SparkSession, data_dir: str, model: str = "credit_forest"
) -> DataFrame:
    """Find the best numeric or categorical split for each leaf of a stored credit model."""
    accounts = spread(load_labelled_accounts(spark, data_dir))
    forest = load_stored_model(spark, data_dir, model)
    best_splits = splits.best_split_per_leaf(
        accounts, forest, ACCOUNT_FEATURES, "defaulted", TreeLimits()
    )
    return best_splits.select(
        "tree_no", "node_no", "n_rows", "feature", "threshold", "categories", "gain"
    )


def _load_split_rules(spark: SparkSession, data_dir: str) -> SplitRules:
    return SplitRules(
        read_table(spark, data_dir, "split_rules"), ACCOUNT_NUMERIC, ACCOUNT_TEXT
    )
