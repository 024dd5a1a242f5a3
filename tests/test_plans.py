"""Tests for shared query plan helpers: running totals, duplicate rows, size checks, checkpoints and skew."""

import math
import random
from bisect import bisect_left
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from coppice.jobs import classes, features
from coppice.jobs.common import load_numbered_scans
from coppice.operators.binning import with_percent_rank
from coppice.operators.encoding import with_ordered_bin
from coppice.operators.labelling import attach_labels
from coppice.plans import balance, bounded, copies, joins
from coppice.plans.bounded import create_local_dataframe
from coppice.plans.lineage import cached, get_checkpoint_dir
from coppice.plans.long_form import with_interval
from coppice.plans.running import running_totals, with_row_index
from tests.support import assert_same_rows, data_folder, physical_plan, settings


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def test_running_totals_span_partitions_and_split_skewed_group(spark, many_slices):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, None, "hot", "hot", "hot", f"g{n % 9}"]),
            n,
            rng.randrange(5),
        )
        for n in range(400)
    ]
    totals = running_totals(
        create_local_dataframe(spark, rows[::-1], "g string, at int, n bigint"),
        ["g"],
        ["at"],
        ["n"],
    )
    expected = [
        (
            *row,
            sum(n for g, i, n in rows if g == row[0] and i <= row[1]),
            sum(n for g, _, n in rows if g == row[0]),
        )
        for row in rows
    ]
    assert_same_rows(totals, expected)
    assert max_partition_size(totals) < 100


def test_row_index_follows_descending_order_with_nulls_last(spark, many_slices):
    values = [*range(50, 0, -1), None]
    indexed = with_row_index(
        create_local_dataframe(spark, [(v,) for v in values], "v int"),
        [],
        [desc_nulls_last("v")],
        "at",
    )
    assert_same_rows(indexed, [(value, i) for i, value in enumerate(values)])


def test_duplicates_are_numbered_consecutively_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_RUN", 10)
    counts = {1: 1, 2: 10, 3: 11, 4: 95}
    df = create_local_dataframe(
        spark,
        [(key, None) for key, count in counts.items() for _ in range(count)],
        "id int, x double",
    )
    numbered = copies.expand_copies(copies.count_copies(df, ["id"]))
    assert_same_rows(
        numbered,
        [
            (key, None, copy_no)
            for key, count in counts.items()
            for copy_no in range(count)
        ],
    )
    assert (
        numbered.select("id", spark_partition_id()).filter("id = 4").distinct().count()
        > 1
    )


def test_with_interval_matches_binary_search(spark):
    edges = [
        [],
        [0.0],
        [-math.inf, -1.5, 2.0, 2.0, 3.0, 7.0, 8.0],
        [float(n) for n in range(8)],
    ]
    rows = [
        (feature_no, value)
        for feature_no in range(4)
        for value in (-math.inf, -2.0, 0.0, 2.0, 2.5, 8.0, 9.0, math.inf)
    ]
    binned = with_interval(
        create_local_dataframe(spark, rows, "feature_no int, value double"), edges
    )
    expected_indexes = [
        bisect_left(edges[feature_no], value) for feature_no, value in rows
    ]
    assert_same_rows(
        binned,
        [
            (*row, i, [*edges[row[0]], math.inf][i])
            for row, i in zip(rows, expected_indexes)
        ],
    )


def test_only_small_tables_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_SMALL_ROWS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lookup_dfs = [
            bounded.broadcast_if_small(spark.range(n_rows)) for n_rows in (10, 11)
        ]
        plans = [
            physical_plan(spark.range(99).join(lookup_df, "id"))
            for lookup_df in lookup_dfs
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
    with pytest.raises(ValueError, match="too many classes"):
        bounded.collect_or_raise(spark.range(11), 10, "classes")


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, labels: attach_labels(df, labels, "key", "target", "full"),
        lambda df, labels: with_percent_rank(df, "key"),
        lambda df, labels: with_ordered_bin(df, "key"),
    ],
    ids=["labels", "ranks", "dictionary"],
)
@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_salted_joins_split_hot_key_and_preserve_rows(
    spark, monkeypatch, many_slices, operator, hot_key
):
    df = spark.range(0, 9000, 1, 16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) as key", "id"
    )
    labels = spark.range(9000).selectExpr("id as key", "id % 2 as target")
    unsalted = operator(df, labels)
    monkeypatch.setattr(bounded, "MAX_SMALL_ROWS", 10)
    monkeypatch.setattr(balance, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
        },
    ):
        salted = operator(df, labels)
        assert_same_rows(salted, unsalted)
        assert max_partition_size(salted) < 1500


def test_detects_all_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(balance, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    df = spark.range(200_000).selectExpr("if(id < 150000, id % 2500, id) as key")
    assert len(joins.hot_keys(df, ["key"])) == 2500


def test_collect_if_small_enforces_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_SMALL_BYTES", 1000)
    small_df, large_df = (
        spark.range(3).selectExpr(f"array(repeat('x', {length})) as words")
        for length in (100, 400)
    )
    assert bounded.collect_if_small(small_df)["words"].to_pylist() == [["x" * 100]] * 3
    assert bounded.collect_if_small(large_df) is None


def test_load_numbered_scans_uses_single_join(spark):
    plan = physical_plan(load_numbered_scans(spark, data_folder("sf0.001")))
    assert (plan.count("Join "), plan.count("FileScan")) == (1, 2)


def test_rebalance_partitions_shuffles_only_skewed_input(spark):
    balanced_df = spark.range(0, 800, 1, 8)
    assert "Exchange" not in physical_plan(
        balance.rebalance_partitions(balanced_df, [100] * 8, 4)
    )
    skewed_df = balanced_df.filter("id < 100 or id % 100 = 0")
    assert (
        max_partition_size(balance.rebalance_partitions(skewed_df, [100] + [1] * 7, 4))
        < 40
    )


def test_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(classes.positive_class_rows(spark, data_folder("sf0.001")))
    assert (
        "EqualTo(delay_1,2)" in plan
        and "EqualTo(defaulted,1)" in plan
        and "bill_2" not in plan
    )
    plan = physical_plan(features.equal_frequency_bins(spark, data_folder("sf0.001")))
    assert "struct<scan_id:bigint,perimeter:double>" in plan and "Exchange" not in plan


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_nested_cached_unpersists_only_on_outermost_exit(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
