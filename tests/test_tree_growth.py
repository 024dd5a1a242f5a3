"""Tests comparing the tree learners with a brute-force reference under every split search strategy."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coppice.operators.sampling import bootstrap_samples
from coppice.operators.thresholds import gain_curve
from coppice.plans.bounded import create_local_dataframe
from coppice.trees import growth, splits
from coppice.trees.gain import SplitRule
from coppice.trees.grouped import fit_by_group
from coppice.trees.growth import TreeLimits
from coppice.trees.learners import DecisionTree, RandomForest
from coppice.trees.model import TreeModel
from coppice.trees.search import budgets, passes
from coppice.trees.splits import best_split_per_feature, best_split_per_leaf
from tests import brute_force
from tests.brute_force import NODE_FIELDS, NUMERIC_FEATURES, SCHEMA, make_edge_case_rows
from tests.support import assert_same_rows, settings

ROWS = make_edge_case_rows(300)
ALTERNATING_LABEL_ROWS = [
    (10.0, "A"),
    (20.0, "B"),
    (30.0, "A"),
    (40.0, "B"),
    (50.0, "A"),
]

NARROWING_BUDGETS = {
    "SWEPT_VALUES_PER_CORE": 0,
    "FIRST_BUCKETS": 16,
    "COLLECTED_COUNTERS": 0,
}
BUDGETS_BY_METHOD = {
    "sweep at once": {},
    "narrow, then sweep": NARROWING_BUDGETS,
    "narrow twice, merging in two steps": NARROWING_BUDGETS
    | {"FIRST_BUCKETS": 4, "ROWS_PER_CELL": 2, "MERGED_AT_ONCE": 1},
    "one node per pass": NARROWING_BUDGETS | {"HISTOGRAM_COUNTERS": 100},
    "sort across tasks": NARROWING_BUDGETS | {"SWEEP_COUNTERS": 16},
}


def table(spark, rows):
    return create_local_dataframe(spark, [row.values() for row in rows], SCHEMA)


def override_budgets(monkeypatch, overrides):
    for name, value in overrides.items():
        monkeypatch.setattr(budgets, name, value)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
@pytest.mark.parametrize("method", BUDGETS_BY_METHOD)
def test_tree_matches_brute_force(spark, monkeypatch, many_slices, method, criterion):
    override_budgets(monkeypatch, BUDGETS_BY_METHOD[method])
    learner = DecisionTree(max_depth=3, criterion=criterion, min_child_instances=4)
    features = [*NUMERIC_FEATURES, "colour"]
    model = learner.fit(table(spark, ROWS), features)
    assert_same_rows(
        model.held.select(NODE_FIELDS), brute_force.tree(ROWS, features, learner)
    )


def test_binary_classification_splits_categories_by_class_rate(spark):
    rows = make_edge_case_rows(200, classes="ny")
    learner = DecisionTree(max_depth=3, min_info_gain=0)
    model = learner.fit(table(spark, rows), ["colour", "spiky"])
    assert "colour" in model.text_features
    assert_same_rows(
        model.held.select(NODE_FIELDS),
        brute_force.tree(rows, ["colour", "spiky"], learner),
    )


@pytest.mark.parametrize("search", ["exact", "by_rate"])
def test_multiclass_split_on_high_cardinality_feature(spark, search):
    def fit_root_node(rows):
        learner = DecisionTree(max_depth=1, category_search=search)
        return learner.fit(
            create_local_dataframe(spark, rows, "x int, label string"),
            ["x"],
            unordered=["x"],
        ).held.to_pylist()[0]

    root = fit_root_node(
        [(code, "a" if code % 2 else label) for code in range(20) for label in "abc"]
    )
    assert sorted(map(int, root["categories"])) in (
        list(range(0, 20, 2)),
        list(range(1, 20, 2)),
    )
    assert fit_root_node([(code, "ABAC"[code % 4]) for code in range(13)] * 5)[
        "gain"
    ] == pytest.approx(63 / 169)


def test_intractable_exact_search_raises_with_feature_name(spark):
    df = create_local_dataframe(
        spark,
        [(f"town {n}", "ABAC"[n % 4]) for n in range(400)],
        "town string, label string",
    )
    with pytest.raises(ValueError, match="town has 400 categories"):
        DecisionTree().fit(df, ["town"])
    assert DecisionTree(category_search="by_rate").fit(df, ["town"]).held["gain"][
        0
    ].as_py() == pytest.approx(0.375)


def test_ties_are_broken_by_lowest_threshold_and_smallest_label(spark):
    model = DecisionTree(min_instances_per_node=2).fit(
        create_local_dataframe(spark, ALTERNATING_LABEL_ROWS, "x double, label string"),
        ["x"],
    )
    expected = [
        (1, 10.0, 5, "A"),
        (2, None, 1, "A"),
        (3, 20.0, 4, "A"),
        (6, None, 1, "B"),
        (7, 30.0, 3, "A"),
    ]
    expected += [(14, None, 1, "A"), (15, None, 2, "A")]
    assert_same_rows(
        model.held.select(["node_no", "threshold", "n_rows", "prediction"]), expected
    )


@pytest.mark.parametrize(
    "rows", [[(1.0, "A")], [(1.0, "A"), (2.0, "A")] * 9, [(1.0, "B"), (1.0, "A")] * 9]
)
def test_unsplittable_data_produces_single_leaf(spark, rows):
    model = DecisionTree().fit(
        create_local_dataframe(spark, rows, "x double, label string"), ["x"]
    )
    assert_same_rows(
        model.held.select(["node_no", "feature", "prediction"]), [(1, None, "A")]
    )


def test_each_forest_tree_is_fit_on_its_bootstrap_sample_and_feature_subset(
    spark, monkeypatch
):
    override_budgets(monkeypatch, NARROWING_BUDGETS)
    forest = RandomForest(num_trees=3, max_depth=2, feature_subset_strategy=3)
    df = table(spark, ROWS)
    nodes_df = forest.fit(df, NUMERIC_FEATURES, key=["id"]).nodes
    bootstrap_rows = bootstrap_samples(
        df.select("id"), forest.bootstrap(["id"]), 3
    ).collect()
    for tree_no, plan in enumerate(forest.tree_plans(spark, len(NUMERIC_FEATURES))):
        sample = [
            ROWS[row.id]
            for row in bootstrap_rows
            if row.tree_no == tree_no
            for _ in range(row.copies)
        ]
        expected = brute_force.tree(
            sample,
            [NUMERIC_FEATURES[feature_no] for feature_no in plan.feature_nos],
            forest,
        )
        assert_same_rows(
            nodes_df.filter(f"tree_no = {tree_no}").select(NODE_FIELDS), expected
        )


def test_forest_without_key_samples_duplicates_independently_and_ignores_order_and_partitioning(
    spark,
):
    rows = ROWS + [ROWS[0]] * 700
    forest = RandomForest(num_trees=4, max_depth=1)
    baseline_nodes = forest.fit(table(spark, rows), NUMERIC_FEATURES).held
    assert_same_rows(
        forest.fit(table(spark, rows[::-1]).repartition(3), NUMERIC_FEATURES).held,
        baseline_nodes,
    )
    assert all(
        680 < node["n_rows"] < 920
        for node in baseline_nodes.to_pylist()
        if node["node_no"] == 1
    )


def test_training_recovers_from_cache_eviction(spark, monkeypatch):
    def evict_cache_and_find_splits(*args):
        block_manager_master = spark._jsc.sc().env().blockManager().master()
        for rdd_id in spark._jsc.getPersistentRDDs().keySet():
            block_manager_master.removeRdd(rdd_id, True)
        return passes.best_splits(*args)

    forest = RandomForest(num_trees=3, max_depth=2)
    df = table(spark, ROWS).repartition(5)
    baseline_model = forest.fit(df, NUMERIC_FEATURES, key=["id"])
    monkeypatch.setattr(growth, "best_splits", evict_cache_and_find_splits)
    assert_same_rows(
        forest.fit(df, NUMERIC_FEATURES, key=["id"]).held, baseline_model.held
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_missing_elements_in_ragged_vectors_go_right(spark):
    rows = (
        [([1.0, 5.0], 0)] * 6
        + [([1.0], 1)] * 3
        + [([], 1), ([1.0, None], 1), (None, 0), ([1.0, 9.0], None)]
    )
    model = DecisionTree().fit_vectors(
        create_local_dataframe(spark, rows, "v array<float>, label int"), "v"
    )
    expected = [(1, "1", 5.0, 11), (2, None, None, 6), (3, None, None, 5)]
    assert_same_rows(
        model.held.select(["node_no", "feature", "threshold", "n_rows"]), expected
    )


@pytest.mark.parametrize("classes, criterion", [("abc", "gini"), ("ny", "entropy")])
@pytest.mark.parametrize(
    "method",
    [{}, {"SWEEP_COUNTERS": 8 * 50}, {"SWEEP_COUNTERS": 8 * 50, "GROUPED_NODES": 1}],
)
def test_fit_by_group_handles_skewed_groups(
    spark, monkeypatch, method, classes, criterion
):
    override_budgets(monkeypatch, method)
    rows = [
        row | {"id": [None, 2**40, row["id"] % 17][row["id"] % 3]}
        for row in make_edge_case_rows(300, classes=classes)
    ]
    limits = TreeLimits(max_depth=2, min_instances_per_node=3, criterion=criterion)
    features = ["colour", *NUMERIC_FEATURES]
    expected = [
        (group, *node)
        for group in {row["id"] for row in rows}
        for node in brute_force.tree(
            [row for row in rows if row["id"] == group], features, limits, classes
        )
    ]
    trees_df = fit_by_group(table(spark, rows), ["id"], features, "label", limits)
    assert_same_rows(trees_df.select("id", *NODE_FIELDS), expected)


def test_job_count_does_not_grow_with_number_of_large_groups(spark, monkeypatch):
    def count_jobs(n_groups):
        df = spark.range(60 * n_groups).selectExpr(
            "id div 60 as lot", "double(id % 60) as x", "x < 20 as label"
        )
        first_job_id = spark._jsc.sc().dagScheduler().nextJobId()
        assert (
            fit_by_group(df, ["lot"], ["x"], "label", TreeLimits(max_depth=1)).count()
            == 3 * n_groups
        )
        return spark._jsc.sc().dagScheduler().nextJobId() - first_job_id

    override_budgets(monkeypatch, {"SWEEP_COUNTERS": 8, "GROUPED_NODES": 8})
    # Disable AQE, which can change the job count by one depending on which stage finishes first.
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 1},
    ):
        assert count_jobs(40) <= count_jobs(4)


def test_thousands_of_singleton_labels_are_treated_as_distinct_classes(spark):
    rows = [
        {"x": float(n % 23), "label": "ab"[n % 23 < 9] if n % 2 else f"typo {n}"}
        for n in range(4000)
    ]
    labelled_df = create_local_dataframe(
        spark, [row.values() for row in rows], "x double, label string"
    )
    tree = DecisionTree().fit(labelled_df, ["x"])
    assert_same_rows(
        tree.held.select(NODE_FIELDS), brute_force.tree(rows, ["x"], TreeLimits())
    )
    sides_by_threshold = {
        x: [
            [row["label"] for row in rows if (row["x"] > x) == is_right]
            for is_right in (0, 1)
        ]
        for x in range(22)
    }
    expected = [
        (float(x), brute_force.gain(*labels, "entropy"))
        for x, labels in sides_by_threshold.items()
    ]
    assert_same_rows(
        gain_curve(labelled_df, ["x"], "label", "entropy").select("threshold", "gain"),
        expected,
    )


def test_approximate_search_stays_within_tolerance(spark, monkeypatch):
    monkeypatch.setattr(splits, "TOLERANT_CELLS", 32)
    approx_splits = best_split_per_feature(
        table(spark, ROWS), NUMERIC_FEATURES, rule=SplitRule(tolerance=0.02)
    ).collect()
    labelled_rows = [row for row in ROWS if row["label"]]
    assert {split.feature for split in approx_splits} == set(NUMERIC_FEATURES) - {
        "void"
    }
    for split in approx_splits:
        sides = [], []
        for row in labelled_rows:
            sides[
                not brute_force.goes_left(row[split.feature], split.threshold, None)
            ].append(row["label"])
        assert (split.n_left, split.n_right) == tuple(map(len, sides))
        assert split.gain == pytest.approx(brute_force.gain(*sides, "gini"))
        assert (
            split.gain
            >= brute_force.best_split(
                labelled_rows, [split.feature], TreeLimits(min_info_gain=0)
            )[3]
            - 0.02
        )


@pytest.mark.parametrize("held", [True, False])
def test_best_split_per_leaf_matches_next_tree_level(spark, held):
    df = table(spark, ROWS)
    learner = DecisionTree(max_depth=1)
    stump = learner.fit(df, NUMERIC_FEATURES)
    leaf_splits = best_split_per_leaf(
        df,
        stump if held else TreeModel(stump.nodes, None),
        NUMERIC_FEATURES,
        "label",
        learner,
    )
    deeper_tree = brute_force.tree(
        ROWS, NUMERIC_FEATURES, replace(learner, max_depth=2)
    )
    assert_same_rows(
        leaf_splits.select(NODE_FIELDS[:-1]),
        [node[:-1] for node in deeper_tree if node[0] in (2, 3)],
    )


class_counts = st.lists(st.integers(0, 40), min_size=3, max_size=3).map(
    lambda counts: np.array(counts, dtype=float)
)


@given(
    class_counts,
    class_counts,
    class_counts,
    class_counts,
    st.sampled_from(["gini", "entropy"]),
    st.integers(1, 9),
)
def test_split_gain_never_exceeds_bucket_upper_bound(
    counts_before, left_counts, right_counts, counts_after, criterion, min_child_rows
):
    rule = SplitRule(criterion, min_child_rows=min_child_rows)
    left_counts = left_counts + [1, 0, 0]
    bucket_counts = left_counts + right_counts
    total_counts = counts_before + bucket_counts + counts_after
    assert rule.gain(counts_before + left_counts, total_counts) <= rule.gain_bound(
        counts_before + bucket_counts, bucket_counts, total_counts
    )


@pytest.mark.parametrize(
    "options", [{"criterion": "variance"}, {"max_depth": -1}, {"num_trees": 0}]
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        RandomForest(**options)


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="width, outcome"):
        DecisionTree().fit(table(spark, ROWS), ["smooth", "width"], "outcome")
