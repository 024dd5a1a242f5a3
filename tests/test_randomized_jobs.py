"""Check that randomized jobs report consistent counts and produce models that meet quality thresholds."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest

from coppice.jobs import (
    baselines,
    features,
    loading,
    loading_sql,
    metrics,
    metrics_sql,
    sampling,
    splits,
    splits_sql,
    training,
)
from coppice.jobs.common import (
    load_labelled_accounts,
    load_labelled_scans,
    load_stored_model,
)
from coppice.sources.folders import current_version_path
from coppice.sources.tables import MEASURES, load_table, read_table
from coppice.streaming.scoring import score_requests
from coppice.trees.binned_model import BinnedModel
from coppice.trees.evaluation import evaluate_models
from coppice.trees.model import TreeModel
from coppice.trees.scoring import predict
from coppice.trees.search import budgets
from tests.support import assert_same_rows, data_folder, read_sample, run_sql

SMALL = data_folder("sf0.001")
MEDIUM = data_folder("sf0.01")


def assert_holdout_size(n_test, n_rows):
    assert abs(n_test - 0.3 * n_rows) <= 2 * math.sqrt(n_rows)


def fraction_true(values):
    values = list(values)
    return sum(values) / len(values)


def compute_auc(rows, score_col):
    positives, negatives = (
        [row[score_col] for row in rows if row.defaulted == label] for label in (1, 0)
    )
    return fraction_true(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def read_report(spark, output_dir):
    return json.loads(
        Path(
            current_version_path(spark, f"{output_dir}/report"), "report.json"
        ).read_text()
    )


def test_train_test_split_keeps_duplicate_scans_in_same_subset(spark, rough_data):
    subsets = set(sampling.train_test_split(spark, rough_data).collect())
    assert len(subsets) == len(dict(subsets))
    assert_holdout_size(sum(subset == "test" for _, subset in subsets), len(subsets))


def test_class_balance_counts_scans_per_subset(spark, rough_data):
    subsets = dict(sampling.train_test_split(spark, rough_data).collect())
    counts = Counter(
        (subsets[scan.scan_id], scan.label)
        for scan in load_labelled_scans(spark, rough_data).collect()
    )
    subset_sizes = Counter(subset for subset, _ in counts.elements())
    expected = [
        (*key, n_rows, n_rows / subset_sizes[key[0]]) for key, n_rows in counts.items()
    ]
    assert_same_rows(sampling.holdout_class_balance(spark, rough_data), expected)


def test_bootstrap_sample_size_is_about_80_percent_per_tree(spark):
    sizes = dict(
        sampling.bootstrap_samples(spark, MEDIUM)
        .groupBy("tree_no")
        .sum("copies")
        .collect()
    )
    assert sorted(sizes) == list(range(10)) and all(
        abs(size - 3200) < 5 * math.sqrt(4000) for size in sizes.values()
    )


def test_feature_subsets_have_expected_size_and_vary_across_trees(spark):
    sampled = sampling.feature_subspaces(spark, SMALL).collect()
    accounts = read_sample("credit_accounts")
    assert all(
        n == len(accounts[name].drop_null().unique())
        for name, n in {row[2:] for row in sampled}
    )
    for strategy, size in {
        "auto": 5,
        "sqrt": 5,
        "log2": 4,
        "13": 13,
        "all": 26,
    }.items():
        strategy_rows = [row for row in sampled if row.strategy == strategy]
        subsets = {
            frozenset(row.feature for row in strategy_rows if row.tree_no == tree_no)
            for tree_no in range(100)
        }
        assert len(strategy_rows) == 100 * size and {
            len(subset) for subset in subsets
        } == {size}
        assert len(frozenset.union(*subsets)) == 26 and len(subsets) >= (
            1 if strategy == "all" else 90
        )


def test_approximate_jobs_match_exact_results_within_tolerance(spark, rough_data):
    assert_same_rows(
        metrics.roc_auc_approx(spark, rough_data),
        run_sql(rough_data, metrics_sql.AUC_PER_RUN),
        0.002,
    )
    exact_gains = run_sql(rough_data, splits_sql.BEST_MEASURE_THRESHOLDS).select(
        ["feature", "gain"]
    )
    assert_same_rows(
        splits.best_threshold_approx(spark, rough_data).select("feature", "gain"),
        exact_gains,
        0.005,
    )
    assert features.bin_edges_approx(spark, rough_data).count() == 31 * len(MEASURES)


def test_approximate_thresholds_use_histogram_regardless_of_budget(spark, monkeypatch):
    exact = run_sql(MEDIUM, splits_sql.BEST_MEASURE_THRESHOLDS)
    approx = splits.best_threshold_approx(spark, MEDIUM)
    assert_same_rows(
        approx.select("feature", "gain"), exact.select(["feature", "gain"]), 0.005
    )
    assert (
        len(
            {row.threshold for row in approx.collect()}
            - set(exact["threshold"].to_pylist())
        )
        > 8
    )
    for name in (
        "SWEPT_VALUES_PER_CORE",
        "COLLECTED_COUNTERS",
        "FIRST_BUCKETS",
        "ROWS_PER_CELL",
    ):
        monkeypatch.setattr(budgets, name, 2)
    assert_same_rows(splits.best_threshold_approx(spark, MEDIUM), approx)


def test_training_sets_contain_each_record_once(spark, tmp_path):
    prepared = loading.prepare_training_sets(spark, SMALL, str(tmp_path))
    records = (
        run_sql(SMALL, loading_sql.CSV_RECORDS)
        .to_pandas()
        .fillna({"variety": "0"})
        .fillna(0)
    )
    assert_same_rows(
        prepared.select("label", "features"),
        zip(records.variety, records[list(MEASURES)].values.tolist()),
    )

    rows = prepared.collect()
    counts = Counter(row.label for row in rows if row.subset == "train")
    indexes = {
        label: i
        for i, label in enumerate(
            sorted(counts, key=lambda label: (-counts[label], label))
        )
    }
    assert all(row.label_index == indexes.get(row.label) for row in rows)
    assert read_report(spark, tmp_path) == {
        "n_train": counts.total(),
        "n_test": len(rows) - counts.total(),
    }
    assert_holdout_size(len(rows) - counts.total(), len(rows))
    assert_same_rows(
        loading.prepare_training_sets(spark, SMALL, str(tmp_path)), prepared
    )


def test_saved_forest_respects_hyperparameters_and_fits_training_data(spark, tmp_path):
    nodes = {
        (row.tree_no, row.node_no): row
        for row in training.train_forest(spark, SMALL, str(tmp_path)).collect()
    }
    scans = load_labelled_scans(spark, SMALL)
    train_metrics = evaluate_models(
        scans, {"forest": TreeModel.load(spark, f"{tmp_path}/model")}
    ).first()
    assert train_metrics.accuracy >= 0.8
    for tree_no in range(10):
        assert abs(
            nodes[tree_no, 1].n_rows - 0.8 * train_metrics.n_rows
        ) <= 5 * math.sqrt(train_metrics.n_rows)
        assert (
            len(
                {node.feature for node in nodes.values() if node.tree_no == tree_no}
                - {None}
            )
            <= 4
        )
    for node in (node for node in nodes.values() if node.feature):
        children = [nodes[node.tree_no, 2 * node.node_no + side] for side in (0, 1)]
        assert (
            node.depth < 5
            and node.gain > 0.01
            and 10 < node.n_rows == sum(child.n_rows for child in children)
        )
        assert node.gain == pytest.approx(
            node.impurity - sum(c.n_rows * c.impurity for c in children) / node.n_rows
        )


def test_new_forest_rejects_invalid_requests_and_agrees_with_large_stored_forest(spark):
    responses = {
        row.request_id: row
        for row in training.forest_train_and_predict(spark, SMALL).collect()
    }
    requests = read_table(spark, SMALL, "score_requests")
    large_forest = load_stored_model(spark, SMALL, "bean_forest_large")
    expected = dict(
        score_requests(requests, large_forest, MEASURES)
        .select("request_id", "prediction")
        .collect()
    )
    assert responses.keys() == expected.keys()
    assert all(
        responses[key][1:] == ("rejected", None, None)
        for key, variety in expected.items()
        if variety is None
    )
    assert (
        fraction_true(
            responses[key].prediction == variety
            for key, variety in expected.items()
            if variety
        )
        >= 0.8
    )


def test_area_only_accuracy_is_at_least_50_percent(spark):
    scans = load_labelled_scans(spark, SMALL).where("area is not null").collect()
    scored = training.classify_records(
        spark, SMALL, [{"area": scan.area, "truth": scan.label} for scan in scans]
    )
    assert fraction_true(row.prediction == row.truth for row in scored.collect()) >= 0.5


def test_vote_share_holdout_auc_is_in_expected_range(spark):
    scored = training.train_forest_mixed(spark, MEDIUM).collect()
    assert_holdout_size(len(scored), load_labelled_accounts(spark, MEDIUM).count())
    assert all(
        row.prediction == (row.vote_share > 0.5)
        for row in scored
        if row.vote_share != 0.5
    )
    assert 0.7 < compute_auc(scored, "vote_share") < 0.95


def test_out_of_bag_accuracy_is_in_expected_range(spark):
    scored = training.forest_out_of_bag(spark, SMALL).collect()
    assert (
        len(scored)
        == load_labelled_scans(spark, SMALL).select("scan_id").distinct().count()
    )
    assert abs(
        fraction_true(row.n_trees for row in scored) - 10 * math.exp(-0.8)
    ) <= 8 / math.sqrt(len(scored))
    assert (
        0.75
        <= fraction_true(row.prediction == row.variety for row in scored if row.n_trees)
        <= 0.95
    )


def test_forest_parameter_sweep_meets_size_and_accuracy_bounds(spark):
    grid = {
        (row.strategy, row.max_depth): row
        for row in training.forest_parameter_sweep(spark, SMALL).collect()
    }
    assert_holdout_size(
        grid["all", 5].n_test, load_labelled_scans(spark, SMALL).count()
    )
    for strategy, min_accuracy in {"2": 0.65, "sqrt": 0.78, "all": 0.78}.items():
        shallow = grid[strategy, 2]
        deep = grid[strategy, 5]
        assert shallow.n_nodes <= 70 < deep.n_nodes <= 630
        assert (
            shallow.accuracy >= 0.35
            and min_accuracy <= deep.accuracy == deep.n_correct / deep.n_test
        )


def test_pruned_binned_tree_is_smaller_and_beats_majority_baseline(spark, tmp_path):
    trees = {
        row.tree: row
        for row in training.preprocess_train_prune_evaluate(
            spark, MEDIUM, str(tmp_path)
        ).collect()
    }
    pruned = trees["pruned"]
    predictions = load_table(spark, f"{tmp_path}/predictions").collect()
    saved_model = BinnedModel.load(spark, f"{tmp_path}/model")
    assert (
        1 < pruned.n_nodes == saved_model.trees.nodes.count() < trees["grown"].n_nodes
    )
    rescored = predict(
        saved_model.prepare(load_labelled_accounts(spark, MEDIUM)), saved_model.trees
    )
    assert set(predictions) < set(
        rescored.select("account_id", "defaulted", "prediction").collect()
    )
    assert (
        pruned.n_train + pruned.n_test == load_labelled_accounts(spark, MEDIUM).count()
    )
    assert pruned.accuracy == fraction_true(
        row.prediction == row.defaulted for row in predictions
    )
    assert pruned.accuracy > fraction_true(row.defaulted == 0 for row in predictions)


@pytest.mark.parametrize(
    "job, least",
    [(baselines.baseline_forest_job, 0.85), (baselines.baseline_tree_job, 0.8)],
)
def test_holdout_report_matches_confusion_matrix(spark, tmp_path, job, least):
    cells = job(spark, MEDIUM, str(tmp_path)).collect()
    first = cells[0]
    n_records = len(run_sql(MEDIUM, loading_sql.CSV_RECORDS))
    report = read_report(spark, tmp_path)
    assert (
        sum(cell.n_rows for cell in cells) == first.n_test == n_records - first.n_train
    )
    assert_holdout_size(first.n_test, n_records)
    assert (
        least
        <= first.accuracy
        == sum(c.n_rows for c in cells if c.variety == c.prediction) / first.n_test
    )
    assert (
        report["train_seconds"] > 0
        and report["n_features"] == len(report["feature_importances"]) == 16
    )
    assert sum(report["test_labels"].values()) == first.n_test


def test_baseline_credit_job_reports_correct_auc_and_is_reproducible(spark, tmp_path):
    scores = baselines.baseline_credit_job(spark, MEDIUM, str(tmp_path))
    rows = scores.collect()
    assert all(row.prediction == (row.default_probability > 0.5) for row in rows)
    assert 0.75 < rows[0].auc < 0.95 and rows[0].auc == pytest.approx(
        compute_auc(rows, "default_probability")
    )
    assert read_report(spark, tmp_path)["accuracy"] == fraction_true(
        row.prediction == row.defaulted for row in rows
    )
    assert_same_rows(
        baselines.baseline_credit_job(spark, MEDIUM, str(tmp_path)), scores
    )


def test_baseline_forest_gives_high_importance_to_size_and_shape_features(spark):
    ranked = sorted(
        baselines.baseline_feature_importances(spark, MEDIUM).collect(),
        key=lambda row: row.feature_rank,
    )
    importances = {row.feature: row.importance for row in ranked}
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert (
        sum(importances.values()) == pytest.approx(1) and importances["extent"] < 0.03
    )
    size_features = (
        "area",
        "perimeter",
        "major_axis",
        "minor_axis",
        "convex_area",
        "equiv_diameter",
    )
    shape_features = ("aspect_ratio", "eccentricity", "compactness", "shape_factor_3")
    assert (
        sum(map(importances.get, size_features)) > 0.25
        and sum(map(importances.get, shape_features)) > 0.15
    )


def test_baseline_forest_has_higher_confidence_on_correct_predictions(spark):
    scored = baselines.baseline_score_scans(spark, SMALL).collect()
    assert len(scored) == len(read_sample("bean_scans")["scan_id"].unique())
    assert all(
        row.prediction is not None and 0 < row.probability <= 1 for row in scored
    )
    correct = [row.probability for row in scored if row.variety == row.prediction]
    incorrect = [
        row.probability for row in scored if row.variety not in (None, row.prediction)
    ]
    assert len(correct) / len(correct + incorrect) >= 0.85 and fraction_true(
        correct
    ) > fraction_true(incorrect)


@pytest.mark.parametrize(
    "job", [baselines.compare_learners, baselines.compare_at_equal_settings]
)
def test_all_learners_meet_metric_thresholds_on_same_split(spark, job):
    results = job(spark, SMALL).collect()
    assert [row.learner for row in results] == [
        "tree",
        "forest",
        "baseline_tree",
        "baseline_forest",
    ]
    assert {row.n_train + row.n_test for row in results} == {
        load_labelled_scans(spark, SMALL).count()
    }
    assert all(min(row[3:7]) >= 0.75 and row.train_seconds > 0 for row in results)


def test_baseline_trains_from_staged_csv_with_inferred_schema(spark, tmp_path):
    default_result = baselines.baseline_from_staged_csv(spark, SMALL, str(tmp_path))
    loading.stage_labelled_csv(spark, SMALL, str(tmp_path))
    explicit_path_result = baselines.baseline_from_staged_csv(
        spark, SMALL, str(tmp_path), csv=f"{tmp_path}/csv"
    )
    assert_same_rows(explicit_path_result, default_result)
    first = explicit_path_result.first()
    varieties = run_sql(SMALL, loading_sql.ALIGNED_SCANS_AND_LABELS)["variety"]
    assert first.n_train + first.n_test == len(varieties.drop_null())
    assert first.accuracy >= 0.75 and list(
        read_report(spark, tmp_path)["feature_importances"]
    ) == list(MEASURES)
