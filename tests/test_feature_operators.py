"""Tests for binning, encoding, scaling, imputation and sampling on small edge-case tables."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from coppice.functions.draws import Bootstrap
from coppice.operators import binning, encoding
from coppice.operators.binning import (
    EqualFrequencyBins,
    approximate_edges,
    with_percent_rank,
)
from coppice.operators.labelling import project_features
from coppice.operators.missing import fill_missing
from coppice.operators.preprocessing import FeatureBinner
from coppice.operators.sampling import (
    bootstrap_samples,
    sample_subspaces,
    subspace_size,
    with_subset,
)
from coppice.operators.scaling import Scaler
from coppice.plans import bounded
from coppice.plans.bounded import create_local_dataframe
from tests.support import assert_same_rows


def column(spark, values, sql_type="double"):
    return create_local_dataframe(spark, enumerate(values), f"id int, v {sql_type}")


def collect_column_by_id(df, column_name):
    return [row[column_name] for row in sorted(df.collect(), key=lambda row: row.id)]


def count_smaller_values(values):
    keys = [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in values
    ]
    return [sum(other < key for other in keys) for key in keys]


@pytest.mark.parametrize("clamp, top", [(True, 3), (False, 4)])
def test_ties_share_a_bin_and_the_maximum_is_clamped(spark, clamp, top):
    df = column(spark, [None, 1, 1, 1, 2, 3, 3, 4, 5])
    binned_df = EqualFrequencyBins.fit(df, ["v"], 4, clamp).transform(df)
    assert collect_column_by_id(binned_df, "v_bin") == [0, 0, 0, 0, 2, 2, 2, 3, top]


@pytest.mark.parametrize(
    "values, sql_type",
    [
        ([3.5], "double"),
        ([None] * 5, "double"),
        (
            random.Random(2).choices(
                [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.5, -7.0], k=60
            ),
            "double",
        ),
        ([2**62 + n for n in range(31)], "bigint"),
    ],
    ids=["one row", "only nulls", "special values", "beyond doubles"],
)
@pytest.mark.parametrize(
    "margin_rows", [binning.MAX_MARGIN_ROWS, 0], ids=["as sketched", "narrowed"]
)
def test_percent_ranks_and_bins_match_brute_force(
    spark, monkeypatch, many_slices, values, sql_type, margin_rows
):
    monkeypatch.setattr(binning, "MAX_MARGIN_ROWS", margin_rows)
    df = column(spark, values, sql_type)
    denominator = max(len(values) - 1, 1)
    assert collect_column_by_id(with_percent_rank(df, "v"), "pct_rank") == [
        rank / denominator for rank in count_smaller_values(values)
    ]
    binned_df = EqualFrequencyBins.fit(df, ["v"], 10).transform(df)
    assert collect_column_by_id(binned_df, "v_bin") == [
        min(9, 10 * rank // denominator) for rank in count_smaller_values(values)
    ]


@pytest.mark.parametrize("misled", [False, True])
def test_bins_are_exact_when_quantile_sketch_is_inaccurate(spark, monkeypatch, misled):
    if misled:
        monkeypatch.setattr(binning, "BOUNDARY_MARGIN", -0.05)
    df = spark.range(100_001).selectExpr("double(id * 7919 % 100001) as v")
    expected = [
        ("v", n, 25_000 + (n == 3), 25_000.0 * n, 25_000.0 * (n + 1) - (n < 3))
        for n in range(4)
    ]
    assert_same_rows(EqualFrequencyBins.fit(df, ["v"], 4).table(spark), expected)


def test_narrowing_large_margins_preserves_bin_boundaries(spark, monkeypatch):
    def count_bins_spy(intervals_df, *args):
        margin_row_counts.append(intervals_df.filter("interval_no % 2 = 1").count())
        return original_count_bins(intervals_df, *args)

    df = spark.range(200_000).selectExpr("sin(id) as v")
    margin_row_counts = []
    original_count_bins = binning._count_bins
    monkeypatch.setattr(binning, "_count_bins", count_bins_spy)
    baseline_bins = EqualFrequencyBins.fit(df, ["v"], 8)
    monkeypatch.setattr(binning, "MAX_MARGIN_ROWS", 0)
    assert EqualFrequencyBins.fit(df, ["v"], 8) == baseline_bins
    assert (
        len(margin_row_counts) == 2 and margin_row_counts[1] < margin_row_counts[0] / 20
    )


def test_approximate_edges_are_observed_values_near_target_quantiles(spark):
    df = spark.range(300_007).selectExpr(
        "if(id < 7, double('nan'), id * 7919 % 300000) as v", "double(null) as void"
    )
    edges = sorted(approximate_edges(df, ["v", "void"], 32).collect())
    assert [(row.feature, row.edge_no, row.n_values) for row in edges] == [
        ("v", n, 300_000) for n in range(1, 32)
    ]
    assert all(
        row.edge.is_integer() and abs(row.edge / 300_000 - row.edge_no / 32) <= 0.001
        for row in edges
    )


@pytest.mark.parametrize(
    "scanned, small",
    [(100, 100), (1, 100), (1, 2)],
    ids=["array", "broadcast", "shuffle"],
)
def test_one_hot_slots_match_across_lookup_strategies(
    spark, monkeypatch, many_slices, scanned, small
):
    monkeypatch.setattr(encoding, "MAX_SCANNED_VALUES", scanned)
    monkeypatch.setattr(bounded, "MAX_SMALL_ROWS", small)
    values = [
        ("b", "x"),
        ("", None),
        ("B", "x"),
        ("😀", "b"),
        ("ﬁ", None),
        ("new", "new"),
        (None, "b"),
    ]
    df = create_local_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(values)],
        "id int, value string, code string",
    )
    encoded_df = encoding.one_hot(df, df.filter("id < 5"), ["value", "code"])
    assert collect_column_by_id(encoded_df, "hot_slots") == [
        [2, 6],
        [0],
        [1, 6],
        [4, 5],
        [3],
        [],
        [5],
    ]
    assert encoded_df.first().n_slots == 7


def test_binner_preserves_other_columns_and_encodes_first_63_categories_as_bitmasks(
    spark,
):
    records = [(n, "mine", n % 2, f"c{n:02d}") for n in range(65)]
    df = create_local_dataframe(spark, records, "id int, bin string, o int, u string")
    binner = FeatureBinner.fit(df, ordered=["o"], unordered=["u"])
    expected = [(n, "mine", n % 2, 2**n if n < 63 else None) for n in range(65)]
    assert_same_rows(
        binner.transform(df).select("id", "bin", "o_bin", "u_bin"), expected
    )
    assert collect_column_by_id(binner.transform(df, masks=False), "u_bin") == list(
        range(65)
    )


def test_label_indexes_are_ordered_by_frequency_and_map_back_to_names(spark):
    df = column(spark, ["b", "c", "c", "a", None, "unseen"], "string")
    mapping = encoding.fit_label_index(df.filter("id < 5"), "v")
    indexed_df = encoding.with_label_index(df, "v", mapping)
    assert collect_column_by_id(indexed_df, "label_index") == [2, 0, 0, 1, None, None]
    decoded_df = encoding.with_label_name(indexed_df, "label_index", mapping, "name")
    assert collect_column_by_id(decoded_df, "name") == ["b", "c", "c", "a", None, None]


def test_scaler_skips_non_finite_values_and_centres_constant_columns(spark):
    df = column(spark, [1.0, 2.0, 3.0, None, math.nan, -math.inf])
    df = df.selectExpr("*", "5 as same", "double(null) as void")
    scaled_df = (
        Scaler.fit(df, ["v", "same", "void"]).transform(df).drop("v", "same", "void")
    )
    expected_scaled = [(-1.0, 0.0), (0.0, 0.5), (1.0, 1.0), *[(None, None)] * 3]
    assert_same_rows(
        scaled_df,
        [(i, *pair, 0.0, 0.5, None, None) for i, pair in enumerate(expected_scaled)],
    )


def test_fill_missing_imputes_numeric_and_string_features_but_not_target(spark):
    df = create_local_dataframe(
        spark,
        [(None, None, None), (math.nan, " ", 1)],
        "`a.b` double, t string, outcome int",
    )
    filled_df = project_features(fill_missing(df, ["a.b", "t"]))
    assert filled_df.columns == ["a.b", "t", "label"]
    assert_same_rows(filled_df, [(0.0, "0", None), (0.0, " ", 1)])


def test_holdout_split_depends_only_on_key_and_seed(spark):
    df = spark.range(10_000)
    subsets = dict(with_subset(df, ["id"]).collect())
    assert abs(Counter(subsets.values())["train"] - 7000) < 200
    assert set(with_subset(df.union(df).repartition(5), ["id"]).collect()) == set(
        subsets.items()
    )
    assert dict(with_subset(df, ["id"], seed=8).collect()) != subsets


@pytest.mark.parametrize("fraction", [0.8, 3.0])
def test_bootstrap_copies_are_independent_poisson_draws(spark, fraction):
    n_rows = 10_000
    sampled_rows = bootstrap_samples(
        spark.range(n_rows), Bootstrap(["id"], fraction), 4
    ).collect()
    samples = [
        {row.id: row.copies for row in sampled_rows if row.tree_no == tree_no}
        for tree_no in range(4)
    ]
    for sample in samples:
        assert abs(sum(sample.values()) - fraction * n_rows) < 4 * math.sqrt(
            fraction * n_rows
        )
        for copies, count in Counter(sample.values()).items():
            assert (
                abs(
                    count
                    - n_rows
                    * math.exp(-fraction)
                    * fraction**copies
                    / math.factorial(copies)
                )
                < 200
            )
    for sample_a, sample_b in combinations(samples, 2):
        assert (
            abs(
                len(sample_a.keys() & sample_b.keys())
                - n_rows * (1 - math.exp(-fraction)) ** 2
            )
            < 200
        )


def test_subspace_sizes(spark):
    expected_sizes = {
        "auto": 5,
        "sqrt": 5,
        "log2": 4,
        "13": 13,
        2: 2,
        "all": 26,
        "anything else": 26,
    }
    assert {
        strategy: subspace_size(strategy, 26) for strategy in expected_sizes
    } == expected_sizes
    assert subspace_size("log2", 1) == 1
    for strategy in (0, 27, "27"):
        with pytest.raises(ValueError):
            sample_subspaces(spark, 26, 10, strategy)
