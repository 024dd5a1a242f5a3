"""Compare categorical-split tree jobs that have no reference SQL with a brute-force implementation."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow as pa
import pytest

from coppice.jobs import splits, training
from coppice.sources.tables import (
    ACCOUNT_CONTINUOUS,
    ACCOUNT_FEATURES,
    PLOT_NUMERIC,
    PLOT_TEXT,
)
from coppice.trees import model
from coppice.trees.growth import TreeLimits
from coppice.trees.model import TreeModel
from tests import brute_force
from tests.support import add_file, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def accounts(rough_data):
    return run_sql(
        rough_data, "select *, defaulted::varchar as label from credit_accounts"
    ).to_pylist()


def read_tree_nodes(data_dir, model_name):
    return run_sql(
        data_dir, f"from tree_nodes where model_name = '{model_name}'"
    ).to_pylist()


def group_by_leaf(accounts, nodes):
    accounts_by_leaf = defaultdict(list)
    for account in accounts:
        for leaf in brute_force.leaves(account, nodes) if account["label"] else ():
            accounts_by_leaf[leaf["tree_no"], leaf["node_no"]].append(account)
    return accounts_by_leaf


def test_category_subset_tree_matches_exhaustive_search(spark, rough_data, tmp_path):
    bucket_exprs = ", ".join(
        f"if({name} is null, null, 'kind ' || hash({name}) % 9) as {name}"
        for name in PLOT_TEXT
    )
    plots = run_sql(
        rough_data,
        f"select * replace ({bucket_exprs}), diagnosis as label from plot_surveys",
    )
    add_file(tmp_path, "plot_surveys", plots)
    expected = brute_force.tree(
        plots.to_pylist(), PLOT_NUMERIC + PLOT_TEXT, TreeLimits()
    )
    assert sum(node[1] in PLOT_TEXT for node in expected) > 3
    assert_same_rows(
        training.train_tree_category_subsets(spark, str(tmp_path)), expected
    )


@pytest.mark.parametrize(
    "held_bytes", [model.MAX_HELD_BYTES, 0], ids=["held", "joined"]
)
def test_best_mixed_split_per_leaf_matches_brute_force(
    spark, monkeypatch, rough_data, accounts, held_bytes
):
    monkeypatch.setattr(model, "MAX_HELD_BYTES", held_bytes)
    expected = []
    for leaf, leaf_rows in group_by_leaf(
        accounts, read_tree_nodes(rough_data, "credit_forest")
    ).items():
        split = len(leaf_rows) > 10 and brute_force.best_split(
            leaf_rows, ACCOUNT_FEATURES, TreeLimits(), "01"
        )
        expected.append((*leaf, len(leaf_rows), *(split or [None] * 4)))
    assert_same_rows(splits.best_mixed_split_per_leaf(spark, rough_data), expected)


@pytest.mark.parametrize(
    "held_bytes", [model.MAX_HELD_BYTES, 0], ids=["held", "joined"]
)
def test_grow_stored_models_expands_leaves(
    spark, monkeypatch, rough_data, accounts, tmp_path, held_bytes
):
    monkeypatch.setattr(model, "MAX_HELD_BYTES", held_bytes)
    subtree_nodes = training.grow_stored_models(spark, rough_data, str(tmp_path))
    for name in ("credit_tree", "credit_forest"):
        expected = [
            (name, tree_no, *node)
            for (tree_no, root), leaf_rows in group_by_leaf(
                accounts, read_tree_nodes(rough_data, name)
            ).items()
            for node in brute_force.tree(
                leaf_rows, ACCOUNT_FEATURES, TreeLimits(max_depth=8), "01", root
            )
        ]
        assert_same_rows(subtree_nodes.filter(f"model_name = '{name}'"), expected)
        saved_nodes = (
            TreeModel.load(spark, f"{tmp_path}/{name}").nodes.toArrow().to_pylist()
        )
        leaf_sizes = {
            leaf: len(leaf_rows)
            for leaf, leaf_rows in group_by_leaf(accounts, saved_nodes).items()
        }
        assert leaf_sizes == {
            node[1:3]: node[7] for node in expected if node[3] is None
        }


def test_loaded_binned_tree_scores_raw_accounts(spark, rough_data, accounts):
    binned = [dict(account) for account in accounts]
    for name in ACCOUNT_FEATURES:
        values = [account[name] for account in accounts if account["label"]]
        non_null = sorted(value for value in values if value is not None)
        for account in binned:
            if name not in ACCOUNT_CONTINUOUS:
                account[name] = account[name] if account[name] in non_null else None
            elif account[name] is None or account[name] < non_null[0]:
                account[name] = 0
            else:
                rank = values.count(None) + bisect_left(
                    non_null, non_null[bisect_right(non_null, account[name]) - 1]
                )
                account[name] = min(9, 10 * rank // (len(values) - 1))
    tree = brute_force.tree(binned, ACCOUNT_FEATURES, TreeLimits())
    nodes = [dict(zip(brute_force.NODE_FIELDS, node), tree_no=0) for node in tree]
    leaves = (
        (account["account_id"], *brute_force.leaves(account, nodes))
        for account in binned
    )
    expected = [
        (account_id, leaf["node_no"], int(leaf["prediction"]))
        for account_id, leaf in leaves
    ]
    assert_same_rows(training.train_on_bins_score_raw(spark, rough_data), expected)


def test_best_scanner_subset_handles_21_categories(spark, tmp_path):
    ids = range(210)
    add_file(
        tmp_path,
        "bean_scans",
        pa.table({"scan_id": ids, "scanner": [f"line {n % 21:02d}" for n in ids]}),
    )
    add_file(
        tmp_path,
        "bean_labels",
        pa.table({"scan_id": ids, "variety": ["ab"[n % 21 == 4] for n in ids]}),
    )
    assert splits.best_scanner_subset(spark, str(tmp_path)).first().categories == [
        "line 04"
    ]
