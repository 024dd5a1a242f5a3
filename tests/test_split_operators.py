"""Tests for impurity, centroids, candidate split rules and subset search, using hand-computed examples."""

import math

import pyarrow as pa
import pytest

from coppice.operators import subsets
from coppice.operators.centroids import rank_by_centroid
from coppice.operators.classes import impurity, majority_label
from coppice.operators.partition import Split, partition
from coppice.operators.rules import SplitRules
from coppice.operators.thresholds import gain_curve
from coppice.plans import bounded
from coppice.plans.bounded import create_local_dataframe
from coppice.sources.tables import SCHEMAS
from tests.support import add_file, assert_same_rows


@pytest.fixture
def alternating(spark):
    return create_local_dataframe(
        spark, zip([10.0, 20.0, 30.0, 40.0, 50.0], "ABABA"), "x double, label string"
    )


@pytest.fixture
def categories(spark):
    """Categories that rank a, b, c by positive count, while the best split isolates b."""
    return create_local_dataframe(
        spark,
        [("a", 1)] * 2 + [("b", 1)] * 3 + [("b", 0)] * 6 + [("c", 1)] * 4,
        "c string, label int",
    )


@pytest.fixture
def gaps(spark):
    rows = [
        (-1.0, "", "A"),
        (0.0, "a", "A"),
        (1.0, "A", "B"),
        (None, None, "B"),
        (math.nan, "b", "B"),
    ]
    return create_local_dataframe(spark, rows, "x double, c string, label string")


def test_impurity_and_majority_label(alternating):
    assert_same_rows(impurity(alternating, "label"), [(5, 2, 0.48, 0.970951)], 1e-6)
    assert_same_rows(impurity(alternating.filter("false"), "label"), [(0, 0, 0.0, 0.0)])
    assert_same_rows(
        majority_label(alternating.filter("x > 10"), "label"), [("A", 2, 4)]
    )


def test_gain_at_every_threshold(alternating, many_slices):
    gini_df = gain_curve(alternating, ["x"], "label").select(
        "threshold", "n_left", "gain"
    )
    assert_same_rows(
        gini_df,
        [(10.0, 1, 0.08), (20.0, 2, 0.013333), (30.0, 3, 0.013333), (40.0, 4, 0.08)],
        1e-6,
    )
    entropy_df = (
        gain_curve(alternating, ["x"], "label", "entropy")
        .filter("threshold <= 20")
        .select("decrease", "gain")
    )
    assert_same_rows(entropy_df, [(0.170951, 0.236797), (0.019973, 0.020571)], 1e-6)


@pytest.mark.parametrize(
    "split, sizes",
    [
        (Split("x", threshold=0, categories=["ignored"]), [2, 2]),
        (Split("c", categories=["a", "", None]), [2, 2]),
        (Split("c", categories=[]), [0, 4]),
    ],
)
def test_partition_excludes_nulls_from_both_sides(gaps, split, sizes):
    assert [side.count() for side in partition(gaps, split)] == sizes


def test_nan_goes_right_when_omitted_from_parquet_statistics(spark, tmp_path):
    add_file(tmp_path, "low", pa.table({"x": [0.1, math.nan]}))
    sides = partition(
        spark.read.parquet(f"{tmp_path}/low.parquet"), Split("x", threshold=0.5)
    )
    assert [side.count() for side in sides] == [1, 1]


@pytest.mark.parametrize(
    "small", [100, 0], ids=["few rules", "too many rules to collect"]
)
def test_split_rule_sizes_and_validation(spark, monkeypatch, many_slices, gaps, small):
    monkeypatch.setattr(bounded, "MAX_SMALL_ROWS", small)
    candidate_rules = [
        (1, "x", 0.0, ["ignored"], 2, 0.48),
        (2, "x", 0.0, None, 3, 0.0),
        (3, "x", math.inf, None, 1, 0.4),
        (4, "c", None, ["a", "", "a", None, "unseen"], 1, 1.0),
        (5, "c", None, [], 0, 0.0),
        (6, "c", 1.0, ["a"], 1, 0.0),
        (7, "x", None, ["1.0"], 1, 0.0),
        (8, "X", 0.0, None, 1, 0.0),
    ]
    rules = SplitRules(
        create_local_dataframe(spark, candidate_rules, SCHEMAS["split_rules"]),
        ["x"],
        ["c"],
    )
    expected_usable = [
        (1, True, 2, 2, 1),
        (2, True, 2, 2, 1),
        (3, True, 3, 1, 1),
        (4, True, 2, 2, 1),
        (5, True, 0, 4, 1),
    ]
    assert_same_rows(
        rules.side_sizes(gaps),
        expected_usable + [(rule_id, False, None, None, None) for rule_id in (6, 7, 8)],
    )
    expected_valid = [
        (1, "gini", 0.48),
        (1, "entropy", 1.0),
        (3, "entropy", 0.432538),
        (4, "entropy", 1.0),
    ]
    assert_same_rows(
        rules.valid(gaps, "label").select("rule_id", "criterion", "gain"),
        expected_valid,
        1e-6,
    )
    with pytest.raises(ValueError, match="gini"):
        rules.valid(gaps, "label", ["variance"])


def test_in_memory_splits_are_scored_with_ties_broken_by_input_order(
    spark, alternating
):
    rules = SplitRules.from_splits(
        spark,
        [Split("x", threshold) for threshold in (30, 40, 10, 50)],
        min_instances=2,
    )
    assert_same_rows(
        rules.best(alternating, "label").select("feature", "rule_id", "gain"),
        [("x", 1, 0.08)],
    )
    valid_df = rules.valid(alternating, "label", ["gini"]).select(
        "rule_id", "left_impurity", "right_impurity"
    )
    assert_same_rows(valid_df, [(0, 4 / 9, 0.5)])


def test_subsets_are_enumerated_for_low_cardinality_features(spark, categories):
    subsets_df = subsets.category_subsets(categories, ["c"]).selectExpr(
        "mask", "concat_ws('', categories)", "n_rows"
    )
    expected = [
        (1, "a", 2),
        (2, "b", 9),
        (3, "ab", 11),
        (4, "c", 4),
        (5, "ac", 6),
        (6, "bc", 13),
        (7, "abc", 15),
    ]
    assert_same_rows(subsets_df, expected)
    mixed_cardinality_df = spark.range(21).selectExpr(
        "string(id) as refused", "string(id % 14) as listed"
    )
    enumerated_df = subsets.category_subsets(
        mixed_cardinality_df, mixed_cardinality_df.columns, skip_above=20
    )
    assert_same_rows(enumerated_df.groupBy("feature").count(), [("listed", 2**14 - 1)])


def test_high_cardinality_subset_search_finds_split_or_raises(spark):
    df = spark.range(84).selectExpr(
        "string(id % 21) as some", "string(id) as many", "id % 21 % 3 as label"
    )
    for search in (subsets.best_subset, subsets.best_subset_by_centroid):
        assert search(df, ["some"], "label").first().gain == pytest.approx(1 / 3)
    with pytest.raises(ValueError, match="many has 84 categories"):
        subsets.best_subset(df, ["some", "many"], "label")


def test_rate_ordering_finds_subset_missed_by_count_ordering(categories, many_slices):
    ranked_df = rank_by_centroid(categories, ["c"], "label", "binary_class")
    assert_same_rows(
        ranked_df.select("value", "centroid", "bin_rank"),
        [("a", 2, 1), ("b", 3, 2), ("c", 4, 3)],
    )
    assert_same_rows(
        subsets.best_subset(categories, ["c"], "label"),
        [("c", 2, ["b"], 9, 6, 0.213333)],
        1e-6,
    )
    assert_same_rows(
        subsets.best_subset_by_centroid(categories, ["c"], "label"),
        [("c", ["b"], 9, 6, 0.213333)],
        1e-6,
    )


def test_all_categories_can_be_split_from_null(spark):
    df = create_local_dataframe(
        spark,
        [("a", "x"), ("b", "x"), (None, "y"), (None, "z")],
        "c string, label string",
    )
    for search in (subsets.best_subset, subsets.best_subset_by_centroid):
        assert search(df, ["c"], "label").first().categories == ["a", "b"]


def test_regression_centroids_ignore_missing_targets_and_sort_nulls_last(gaps):
    ranked_df = rank_by_centroid(gaps, ["c"], "x", "regression").drop("feature")
    assert_same_rows(
        ranked_df,
        [("", 1, -1.0, 1), ("a", 1, 0.0, 2), ("A", 1, 1.0, 3), ("b", 0, None, 4)],
    )
    with pytest.raises(ValueError, match="kind"):
        rank_by_centroid(gaps, ["c"], "x", "median")
