"""Tests for model scoring (in-memory and join-based), inspection and pruning."""

import math
import subprocess
import sys

import pandas as pd
import pytest
from pyspark import cloudpickle

from coppice.operators.sampling import bootstrap_samples
from coppice.plans.bounded import create_local_dataframe
from coppice.sources.records import records_table
from coppice.trees import model as model_module
from coppice.trees.evaluation import predict_out_of_bag, accuracy_by_forest_size
from coppice.trees.inspection import feature_importances, node_statistics
from coppice.trees.learners import DecisionTree, RandomForest
from coppice.trees.model import NODE_COLUMNS, TreeModel
from coppice.trees.pruning import prune, truncate
from coppice.trees.routing import Router
from coppice.trees.scoring import class_probability, predict, route
from coppice.trees.search.examples import BlockEncoder
from coppice.trees.search.narrowing import HistogramPass
from coppice.trees.search.sweeping import SweepPass
from tests import brute_force
from tests.brute_force import NUMERIC_FEATURES, SCHEMA, make_edge_case_rows
from tests.support import assert_same_rows, physical_plan

ROWS = make_edge_case_rows(200)
NODE_SCHEMA = "tree_no int, node_no bigint, feature string, threshold double, categories array<string>, prediction string"
NODES = [
    (0, 1, "smooth", 0.0, None, "a"),
    (0, 2, None, None, None, "b"),
    (0, 3, "colour", None, ["", "it's", "grün", "unseen", None], "a"),
    (0, 6, None, None, None, "a"),
    (0, 7, None, None, None, "c"),
    (3, 1, None, None, None, "a"),
    (4, 1, "coarse value", 3.0, None, "a"),
    (4, 2, None, 1.0, None, "a"),
    (4, 3, "spiky", None, None, "a"),
    (4, 4, None, None, None, "never"),
    (4, 5, None, None, None, "never"),
    (4, 6, None, None, None, "never"),
    (4, 7, None, None, None, "c"),
    (9, 1, "spiky", math.inf, None, "a"),
    (9, 2, "colour", None, [], "a"),
    (9, 3, None, None, None, "c"),
    (9, 4, None, None, None, "never"),
    (9, 5, None, None, None, "b"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_dataframe(spark, [row.values() for row in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def deep_tree(rows):
    return DecisionTree(max_depth=4, min_info_gain=0).fit(
        rows, [*NUMERIC_FEATURES, "colour"]
    )


def reference_tree_predictions(row, nodes):
    return [
        leaf["prediction"]
        for leaf in brute_force.leaves(
            row, [dict(zip(NODE_COLUMNS, node)) for node in nodes]
        )
    ]


@pytest.mark.parametrize(
    "trees, held",
    [((0, 3, 4, 9), True), ((0, 3, 4, 9), False), ((0,), True), ((3,), True)],
)
def test_votes_match_reference_tree_traversal(spark, monkeypatch, rows, trees, held):
    if not held:
        monkeypatch.setattr(model_module, "MAX_HELD_BYTES", 100)
    nodes = [node for node in NODES if node[0] in trees]
    model = TreeModel.from_nodes(
        create_local_dataframe(spark, nodes[::-1], NODE_SCHEMA)
    )
    assert (model.held is not None) == held

    scored = predict(rows, model)
    assert scored.columns == [*rows.columns, "prediction", "votes", "tally"]
    votes_by_id = {row["id"]: reference_tree_predictions(row, nodes) for row in ROWS}
    expected = [
        (key, *brute_force.plurality_vote(votes), votes.count("c") / len(votes))
        for key, votes in votes_by_id.items()
    ]
    assert_same_rows(
        scored.select("id", "prediction", "votes", class_probability(model, "c")),
        expected,
    )

    node_dicts = [dict(zip(NODE_COLUMNS, node)) for node in nodes]
    leaves = [
        (row["id"], leaf["tree_no"], leaf["node_no"])
        for row in ROWS
        for leaf in brute_force.leaves(row, node_dicts)
    ]
    assert_same_rows(route(rows, model).select("id", "tree_no", "node_no"), leaves)


def test_forest_scoring_avoids_shuffle_and_single_tree_avoids_python_udf(
    spark, rows, deep_tree
):
    forest = TreeModel.from_nodes(create_local_dataframe(spark, NODES, NODE_SCHEMA))
    plan = physical_plan(predict(rows, forest))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "Python" not in physical_plan(predict(rows, deep_tree))


def test_executor_code_unpickles_without_importing_package(tmp_path):
    pickled = cloudpickle.dumps([HistogramPass, SweepPass, Router, BlockEncoder])
    script = "import pickle, sys; pickle.loads(sys.stdin.buffer.read()); assert 'coppice' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_accuracy_by_forest_size_uses_only_first_trees(spark, rows):
    forest = TreeModel.from_nodes(create_local_dataframe(spark, NODES, NODE_SCHEMA))
    labelled = [row for row in ROWS if row["label"]]

    def count_correct(size):
        nodes = [node for node in NODES if node[0] < size]
        return sum(
            brute_force.plurality_vote(reference_tree_predictions(row, nodes))[0]
            == row["label"]
            for row in labelled
        )

    expected = [(size, len(labelled), count_correct(size)) for size in (0, 1, 5, 50)]
    assert_same_rows(
        accuracy_by_forest_size(rows, forest, [0, 1, 5, 50]).drop("accuracy"), expected
    )


def test_out_of_bag_votes_exclude_trees_trained_on_row(rows):
    forest = RandomForest(num_trees=4, max_depth=2)
    model = forest.fit(rows, NUMERIC_FEATURES, key=["id"])
    in_bag = {
        (row.id, row.tree_no)
        for row in bootstrap_samples(rows, forest.bootstrap(["id"]), 4).collect()
    }
    expected = []
    for row in ROWS:
        leaves = brute_force.leaves(row, model.held.to_pylist())
        votes = [
            leaf["prediction"]
            for leaf in leaves
            if (row["id"], leaf["tree_no"]) not in in_bag
        ]
        expected.append((row["id"], len(votes), *brute_force.plurality_vote(votes)))
    scored = predict_out_of_bag(rows, model, forest, ["id"])
    assert_same_rows(scored.select("id", "n_trees", "prediction", "votes"), expected)


def test_fit_and_predict_on_in_memory_records(spark):
    train_df = records_table(
        spark, pd.DataFrame({"x": [10.0, 20.0, 30.0], "label": ["A", "B", "B"]})
    )
    model = DecisionTree(min_instances_per_node=1).fit(train_df, ["x"])
    for test_df in (
        records_table(spark, [{"x": 10}, {}]),
        records_table(spark, [(10,), (None,)], ["x"]),
    ):
        assert_same_rows(
            predict(test_df, model).select("x", "prediction"), [(10, "A"), (None, "B")]
        )


def test_predict_error_names_missing_feature_column(rows, deep_tree):
    with pytest.raises(ValueError, match="smooth"):
        predict(rows.drop("smooth"), deep_tree)


@pytest.mark.parametrize("lost", [(0, 1), (0, 6), (0, 7), (9, 5)])
def test_rejects_trees_with_missing_nodes(spark, rows, lost):
    nodes = create_local_dataframe(
        spark, [node for node in NODES if node[:2] != lost], NODE_SCHEMA
    )
    with pytest.raises(ValueError, match="every tree needs"):
        predict(rows, TreeModel.from_nodes(nodes))


def test_save_load_round_trip_preserves_predictions(spark, tmp_path, rows, deep_tree):
    deep_tree.save(str(tmp_path))
    loaded = TreeModel.load(spark, str(tmp_path))
    assert_same_rows(
        *(
            predict(rows, model).select("id", "prediction")
            for model in (loaded, deep_tree)
        )
    )


def test_node_statistics_on_training_data_match_fitted_model(rows, deep_tree):
    columns = ["node_no", "n_rows", "n_correct", "impurity", "decrease"]
    assert_same_rows(
        node_statistics(rows, deep_tree).select(columns), deep_tree.held.select(columns)
    )


def test_pruning_is_top_down_and_idempotent(deep_tree):
    decreases = dict(
        zip(*deep_tree.held.select(["node_no", "decrease"]).to_pydict().values())
    )
    min_decrease = (
        sorted(
            value for node_no, value in decreases.items() if value and 1 < node_no < 8
        )[1]
        + 1e-6
    )
    weak_splits = {
        node_no
        for node_no, value in decreases.items()
        if node_no > 1 and value and value < min_decrease
    }
    retained = [
        node_no
        for node_no in decreases
        if not any(node_no >> shift in weak_splits for shift in range(1, 5))
    ]
    pruned = prune(deep_tree.nodes, min_decrease)
    assert len(retained) < len(decreases)
    assert_same_rows(
        pruned.select("node_no", "decrease"),
        [(n, None if n in weak_splits else decreases[n]) for n in retained],
    )
    assert_same_rows(prune(pruned, min_decrease), pruned)
    assert_same_rows(prune(deep_tree.nodes, 1.0).select("node_no"), [(1,), (2,), (3,)])


def test_truncated_deep_tree_matches_shallow_tree(rows, deep_tree):
    shallow_tree = DecisionTree(max_depth=2, min_info_gain=0).fit(
        rows, [*NUMERIC_FEATURES, "colour"]
    )
    assert_same_rows(truncate(deep_tree.nodes, 2), shallow_tree.held)


def test_importances_sum_to_one_and_are_zero_for_unused_features(deep_tree):
    importances = dict(
        feature_importances(deep_tree.nodes, [*NUMERIC_FEATURES, "colour"]).collect()
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["void"] == importances["twin"] == 0 < importances["smooth"]
