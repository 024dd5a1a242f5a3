"""Compare each deterministic job with its DuckDB reference query on data with nulls and duplicates."""

from pathlib import Path

import pytest

from coppice.jobs import (
    classes,
    classes_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    metrics,
    metrics_sql,
    models,
    models_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from coppice.jobs.common import BEAN_CSV, load_labelled_scans
from coppice.sources.folders import current_version_path
from coppice.sources.tables import load_table
from coppice.trees.model import TreeModel
from coppice.trees.scoring import predict
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    physical_plan,
    read_sample,
)

SMALL_DATA_DIR = data_folder("sf0.001")

REFERENCE_SQL_BY_JOB = {
    loading.attach_labels: loading_sql.SCANS_WITH_LABELS,
    loading.label_coverage_by_lot: loading_sql.LABEL_COVERAGE,
    loading.preview_labelled_vectors: loading_sql.FIRST_LABELLED_VECTORS,
    loading.stage_labelled_csv: loading_sql.ALIGNED_SCANS_AND_LABELS,
    loading.load_labelled_csv: loading_sql.CSV_RECORDS,
    loading.infer_csv_types: loading_sql.CSV_COLUMN_TYPES,
    loading.validate_requests: loading_sql.REQUEST_VALIDITY,
    features.missing_value_counts: features_sql.MISSING_VALUE_COUNTS,
    features.fill_missing: features_sql.FILLED_ACCOUNTS,
    features.percent_ranks: features_sql.MAJOR_AXIS_PERCENT_RANKS,
    features.equal_frequency_bins: features_sql.PERIMETER_DECILES,
    features.bin_edges: features_sql.MEASURE_BINS,
    features.bin_new_records: features_sql.NEW_ACCOUNT_BINS,
    features.preprocess_features: features_sql.ACCOUNT_BINS,
    features.category_dictionary: features_sql.CATEGORY_DICTIONARY,
    features.ordered_bins: features_sql.ORDERED_BINS,
    features.index_labels: features_sql.LABEL_INDEXES,
    features.one_hot_encode: features_sql.ONE_HOT_SLOTS,
    features.scale_features: features_sql.SCALED_MEASURES,
    classes.class_distribution: classes_sql.VARIETIES_PER_LOT,
    classes.lot_impurity: classes_sql.LOT_IMPURITY,
    classes.majority_label: classes_sql.LOT_MAJORITY,
    classes.order_bins_multiclass: classes_sql.BINS_BY_ENTROPY,
    classes.order_bins_binary: classes_sql.CATEGORIES_BY_DEFAULTS,
    classes.order_bins_regression: classes_sql.CATEGORIES_BY_NEXT_PAYMENT,
    classes.order_listed_bins: classes_sql.LISTED_BINS_BY_CENTROID,
    classes.positive_class_rows: classes_sql.DEFAULTERS_TWO_MONTHS_OVERDUE,
    splits.threshold_partition: splits_sql.ROUNDNESS_SIDES,
    splits.membership_partition: splits_sql.OCCUPATION_SIDES,
    splits.apply_stored_splits: splits_sql.RULE_SIDE_SIZES,
    splits.gini_split_stats: splits_sql.RULE_GINI_SCORES,
    splits.entropy_split_stats: splits_sql.RULE_ENTROPY_SCORES,
    splits.valid_splits: splits_sql.VALID_RULES,
    splits.best_proposed_splits: splits_sql.BEST_RULES,
    splits.split_candidates: splits_sql.CANDIDATE_THRESHOLDS,
    splits.information_gain_curve: splits_sql.MAJOR_AXIS_GAIN_CURVE,
    splits.best_threshold_per_feature: splits_sql.BEST_MEASURE_THRESHOLDS,
    splits.rank_features_by_gain_ratio: splits_sql.FEATURES_BY_GAIN_RATIO,
    splits.category_subsets: splits_sql.CATEGORY_SUBSETS,
    splits.best_category_subset: splits_sql.BEST_CATEGORY_SUBSETS,
    splits.best_scanner_subset: splits_sql.BEST_SCANNER_SUBSET,
    splits.best_subset_by_centroid: splits_sql.BEST_CENTROID_PREFIXES,
    splits.best_split_per_lot: splits_sql.BEST_LOT_SPLITS,
    splits.best_split_per_leaf: splits_sql.BEST_LEAF_SPLITS,
    training.train_tree: training_sql.GINI_TREE,
    training.train_tree_gain_ratio: training_sql.GAIN_RATIO_TREE,
    training.train_tree_binned: training_sql.BINNED_TREE,
    training.train_tree_mixed: training_sql.MIXED_TREE,
    training.train_tree_per_scanner: training_sql.SCANNER_TREES,
    training.train_mixed_trees_per_branch: training_sql.BRANCH_TREES,
    training.cross_validate_tree: training_sql.FOLD_METRICS,
    training.train_tree_on_vectors: training_sql.VECTOR_TREE,
    models.model_summary: models_sql.TREE_SUMMARIES,
    models.score_tree: models_sql.TREE_LEAVES,
    models.score_forest: models_sql.FOREST_VOTES,
    models.score_large_forest_shares: models_sql.LARGE_FOREST_SHARES,
    models.score_default_probability: models_sql.DEFAULT_PROBABILITIES,
    models.explain_forest_votes: models_sql.DEFAULT_REASONS,
    models.node_statistics: models_sql.NODE_STATISTICS,
    models.prune_tree: models_sql.PRUNED_TREE,
    models.pruning_sweep: models_sql.PRUNED_TREE_SIZES,
    models.feature_importances: models_sql.FOREST_IMPORTANCES,
    models.evaluate_stored_models: models_sql.STORED_MODEL_METRICS,
    models.forest_size_curve: models_sql.ACCURACY_BY_FOREST_SIZE,
    metrics.confusion_matrix: metrics_sql.CONFUSION_PER_RUN,
    metrics.per_class_metrics: metrics_sql.CLASS_METRICS_PER_RUN,
    metrics.weighted_metrics: metrics_sql.WEIGHTED_METRICS_PER_RUN,
    metrics.roc_auc: metrics_sql.AUC_PER_RUN,
    streams.stream_score_requests: streams_sql.REQUEST_PREDICTIONS,
    streams.stream_prediction_counts: streams_sql.DAILY_PREDICTION_COUNTS,
    streams.stream_attach_labels: streams_sql.PAIRED_SCANS,
    streams.stream_running_metrics: streams_sql.WEEKLY_METRICS,
    streams.stream_best_thresholds: streams_sql.BEST_ORDERED_THRESHOLDS,
}

EMPTY_INPUT_JOBS = [
    loading.load_labelled_csv,
    features.preprocess_features,
    features.scale_features,
    splits.apply_stored_splits,
    splits.information_gain_curve,
    splits.best_threshold_per_feature,
    splits.best_split_per_lot,
    splits.best_split_per_leaf,
    training.train_tree,
    training.train_tree_binned,
    training.train_tree_mixed,
    training.train_mixed_trees_per_branch,
    training.cross_validate_tree,
    models.pruning_sweep,
    models.feature_importances,
    models.forest_size_curve,
    metrics.roc_auc,
    streams.stream_score_requests,
    streams.stream_running_metrics,
]


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, rough_data, job):
    result = job(spark, rough_data)
    assert_matches_sql(result, rough_data, REFERENCE_SQL_BY_JOB[job])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan(result)


@pytest.mark.parametrize("job", EMPTY_INPUT_JOBS)
def test_empty_tables(spark, empty_data, job):
    assert_matches_sql(job(spark, empty_data), empty_data, REFERENCE_SQL_BY_JOB[job])


def test_score_forest_raises_on_missing_feature_column(spark, tmp_path):
    add_file(tmp_path, "tree_nodes", read_sample("tree_nodes"))
    add_file(tmp_path, "bean_scans", read_sample("bean_scans").drop_columns("solidity"))
    with pytest.raises(ValueError, match="lacks: solidity"):
        models.score_forest(spark, str(tmp_path))


def test_csv_staging_is_idempotent_and_writes_header_per_file(spark, tmp_path):
    first, second = (
        loading.stage_labelled_csv(spark, SMALL_DATA_DIR, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second, first)
    assert_same_rows(load_table(spark, f"{tmp_path}/csv"), first)
    files = Path(current_version_path(spark, f"{tmp_path}/csv")).glob("*.csv")
    assert {file.read_text(encoding="utf-8").partition("\n")[0] for file in files} == {
        BEAN_CSV.header
    }


def test_loaded_skipped_and_quarantined_counts_sum_to_input_count(spark, tmp_path):
    n_records = loading.load_labelled_csv(spark, SMALL_DATA_DIR, str(tmp_path)).count()
    lines = read_sample("bean_csv_lines")["line_text"].to_pylist()
    n_skipped = lines.count("") + lines.count(BEAN_CSV.header)
    assert (
        0
        < load_table(spark, f"{tmp_path}/quarantine").count()
        == len(lines) - n_skipped - n_records
    )


def test_threshold_partition_writes_all_columns_to_each_partition(spark, tmp_path):
    sizes = dict(
        splits.threshold_partition(spark, SMALL_DATA_DIR, str(tmp_path))
        .groupBy("side")
        .count()
        .collect()
    )
    for side in ("left", "right"):
        partition_df = spark.read.parquet(
            f"{current_version_path(spark, f'{tmp_path}/sides')}/side={side}"
        )
        assert (partition_df.columns, partition_df.count()) == (
            read_sample("bean_scans").column_names,
            sizes[side],
        )


@pytest.mark.parametrize("job", [training.train_tree, models.prune_tree])
def test_saved_tree_can_be_loaded_for_scoring(spark, tmp_path, job):
    leaves = job(spark, SMALL_DATA_DIR, str(tmp_path)).filter("feature is null")
    scored = predict(
        load_labelled_scans(spark, SMALL_DATA_DIR),
        TreeModel.load(spark, f"{tmp_path}/model"),
    )
    assert_same_rows(
        scored.groupBy("prediction").count(), leaves.groupBy("prediction").sum("n_rows")
    )
