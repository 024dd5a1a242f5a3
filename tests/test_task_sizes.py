"""Tests that bean scan jobs stay within per-task size limits regardless of input partitioning."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from coppice.jobs import baselines, loading, splits, training
from coppice.operators.labelling import attach_labels
from coppice.plans import balance, joins
from coppice.sources.tables import MEASURES
from coppice.trees.search import budgets, examples
from tests.support import assert_same_rows, physical_plan, settings

N_SCANS = 2000


@pytest.fixture(scope="module")
def scans(spark, tmp_path_factory) -> str:
    """Create a data directory with a label for every scan and an equal number of unmatched labels."""
    data_dir = tmp_path_factory.mktemp("scans")
    measure_exprs = (
        f"double(id % {i + 2}) as {name}" for i, name in enumerate(MEASURES)
    )
    spark.range(N_SCANS).selectExpr("id as scan_id", *measure_exprs).write.parquet(
        f"{data_dir}/bean_scans.parquet"
    )
    labels_df = spark.range(2 * N_SCANS).selectExpr(
        "id as scan_id", "if(id % 2 = 0, 'round', 'long') as variety"
    )
    labels_df.write.parquet(f"{data_dir}/bean_labels.parquet")
    return str(data_dir)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(balance, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 400, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_full_outer_join_preserves_null_and_duplicate_keys(spark):
    df = spark.range(900).selectExpr("if(id % 7 = 0, null, id % 300) as key", "id")
    labels_df = spark.range(100, 500).selectExpr(
        "nullif(int(id), 250) as key", "id % 2 as label"
    )
    assert_same_rows(
        attach_labels(df, labels_df, "key", "label", "full"),
        df.join(labels_df, "key", "full"),
    )


@pytest.mark.parametrize(
    "job", [loading.stage_labelled_csv, baselines.baseline_from_staged_csv]
)
def test_unmatched_labels_are_distributed_across_tasks(spark, scans, tmp_path, job):
    job(spark, scans, str(tmp_path))
    lines_per_file = [
        path.read_text().splitlines() for path in tmp_path.glob("csv/**/part-*.csv")
    ]
    unmatched_counts = [
        sum(line.startswith(",") for line in lines) for lines in lines_per_file
    ]
    assert (
        sum(unmatched_counts) == N_SCANS
        and max(unmatched_counts) <= joins.KEYS_PER_TASK
    )


class TrainingRowsCached(Exception):
    """Raised to abort a job once its training rows are cached. The args are the per-partition row counts."""


@pytest.mark.parametrize(
    "job",
    [
        training.forest_train_and_predict,
        training.train_tree_gain_ratio,
        training.train_tree,
        training.cross_validate_tree,
        splits.best_threshold_approx,
    ],
)
def test_large_input_partitions_are_split_for_training(spark, scans, monkeypatch, job):
    def abort_with_partition_sizes(blocks_df, *_, **__):
        sizes_df = blocks_df.groupBy(spark_partition_id()).agg(
            expr("sum(length(classes) div 2) as n_rows")
        )
        raise TrainingRowsCached(*(row.n_rows for row in sizes_df.collect()))

    monkeypatch.setattr(budgets, "VALUES_PER_TASK", 200 * len(MEASURES))
    monkeypatch.setattr(examples, "Examples", abort_with_partition_sizes)
    with pytest.raises(TrainingRowsCached) as exc_info:
        job(spark, scans)
    assert sum(exc_info.value.args) == N_SCANS and max(exc_info.value.args) <= 200


@pytest.mark.parametrize(
    "n_parts, is_shuffled", [(3, True), (5, False), (8, False), (200, True)]
)
def test_partitions_are_coalesced_only_if_they_stay_balanced(
    spark, n_parts, is_shuffled
):
    sizes = [120] * n_parts
    df = spark.range(0, sum(sizes), 1, n_parts)
    balanced_df = balance.rebalance_partitions(
        df, sizes, balance.balanced_partition_count(sizes, 4)
    )
    assert ("Exchange" in physical_plan(balanced_df)) == is_shuffled
    balanced_sizes = [
        row["count"]
        for row in balanced_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(balanced_sizes) == sum(sizes)
        and max(balanced_sizes) <= 1.25 * sum(sizes) / 4
    )
