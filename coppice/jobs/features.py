"""Feature engineering jobs: imputation, ranking, binning, encoding and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coppice.functions.columns import feature_name
from coppice.jobs.common import resolve_output_folder
from coppice.operators import encoding, missing
from coppice.operators.binning import (
    EqualFrequencyBins,
    approximate_edges,
    with_percent_rank,
)
from coppice.operators.preprocessing import FeatureBinner
from coppice.operators.scaling import Scaler
from coppice.plans.balance import spread
from coppice.plans.long_form import melt
from coppice.sources.folders import publish_table
from coppice.sources.tables import (
    ACCOUNT_CONTINUOUS,
    ACCOUNT_FEATURES,
    ACCOUNT_ORDERED,
    ACCOUNT_TEXT,
    MEASURES,
    read_table,
)

CARD_TIERS = ("basic", "silver", "gold", "onyx")

# Exclude branch because its cardinality far exceeds the bitmask width.
MASKED_FEATURES = tuple(name for name in ACCOUNT_TEXT if name != "branch")


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per measure and scanner to assess the impact of imputation."""
    return missing.missing_counts(
        read_table(spark, data_dir, "bean_scans"), MEASURES, ["scanner"]
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing account features with 0 or "0", preserving nulls in the target columns."""
    return missing.fill_missing(
        read_table(spark, data_dir, "credit_accounts"), ACCOUNT_FEATURES
    )


def percent_ranks(
    spark: SparkSession, data_dir: str, feature: str = "major_axis"
) -> DataFrame:
    """Compute each scan's exact global percent rank for one measure."""
    return with_percent_rank(
        read_table(spark, data_dir, "bean_scans").select("scan_id", feature), feature
    )


def equal_frequency_bins(
    spark: SparkSession, data_dir: str, feature: str = "perimeter", num_bins: int = 10
) -> DataFrame:
    """Assign each scan to an equal-frequency bin for one measure."""
    scans = read_table(spark, data_dir, "bean_scans").select("scan_id", feature)
    return EqualFrequencyBins.fit(scans, [feature], num_bins).transform(scans)


def bin_edges(spark: SparkSession, data_dir: str, num_bins: int = 32) -> DataFrame:
    """Compute exact equal-frequency bins for each measure, with row counts and value ranges."""
    scans = spread(read_table(spark, data_dir, "bean_scans").select(*MEASURES))
    return EqualFrequencyBins.fit(scans, MEASURES, num_bins).table(spark)


def bin_edges_approx(
    spark: SparkSession, data_dir: str, num_bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each measure in a single pass."""
    return approximate_edges(
        spread(read_table(spark, data_dir, "bean_scans").select(*MEASURES)),
        MEASURES,
        num_bins,
    )


def bin_new_records(
    spark: SparkSession, data_dir: str, num_bins: int = 10
) -> DataFrame:
    """Bin unlabelled accounts using edges fitted on labelled accounts."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    bins = EqualFrequencyBins.fit(
        accounts.filter("defaulted is not null"), ACCOUNT_CONTINUOUS, num_bins
    )
    binned = bins.transform(accounts.filter("defaulted is null"))
    unpivoted = melt(
        binned, [f"{name}_bin" for name in ACCOUNT_CONTINUOUS], ["account_id"]
    )
    return unpivoted.select(
        "account_id", feature_name(ACCOUNT_CONTINUOUS), expr("value as bin_no")
    )


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all continuous, ordinal and nominal account features except ``branch``."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    binned = FeatureBinner.fit(
        accounts, ACCOUNT_CONTINUOUS, ACCOUNT_ORDERED, MASKED_FEATURES
    ).transform(accounts)
    feature_cols = ACCOUNT_CONTINUOUS + ACCOUNT_ORDERED + MASKED_FEATURES
    return binned.select("account_id", *(f"{name}_bin" for name in feature_cols))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, single-bit mask and account count for each category of each categorical feature."""
    entries = encoding.DictionaryEncoder.fit(
        read_table(spark, data_dir, "credit_accounts"), ACCOUNT_TEXT
    ).table()
    entries_with_mask = entries.withColumn("mask", encoding.one_bit_mask("code"))
    return entries_with_mask.selectExpr(
        "feature", "value as category", "int(code) as code", "mask", "n_rows"
    )


def ordered_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each account's latest bill by dense rank and its card tier by ``CARD_TIERS`` order."""
    accounts = read_table(spark, data_dir, "credit_accounts").select(
        "account_id", "bill_1", "card_tier"
    )
    binned = encoding.with_ordered_bin(
        encoding.with_ordered_bin(accounts, "bill_1"), "card_tier", CARD_TIERS
    )
    return binned.select("account_id", "bill_1_bin", "card_tier_bin")


def index_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index labels by descending frequency and write the ``mapping`` table for decoding predictions."""
    labels = read_table(spark, data_dir, "bean_labels").select("scan_id", "variety")
    output_dir = resolve_output_folder(spark, data_dir, "index_labels", output)
    mapping = publish_table(
        encoding.fit_label_index(labels, "variety"), f"{output_dir}/mapping"
    )
    return encoding.with_label_index(labels, "variety", mapping)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categorical features into one sparse vector per account, fitting on labelled accounts."""
    accounts = read_table(spark, data_dir, "credit_accounts").select(
        "account_id", "defaulted", *ACCOUNT_TEXT
    )
    encoded = encoding.one_hot(
        accounts, accounts.filter("defaulted is not null"), ACCOUNT_TEXT
    )
    return encoded.select("account_id", "n_slots", "hot_slots")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's measures as z-scores and min-max scaled values in [0, 1]."""
    scans = read_table(spark, data_dir, "bean_scans").select("scan_id", *MEASURES)
    return Scaler.fit(scans, MEASURES).transform(scans).drop(*MEASURES)
