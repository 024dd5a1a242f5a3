"""Tests that streaming results match batch results across micro-batches, out-of-order input and restarts."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from coppice.jobs import loading_sql, streams, streams_sql
from coppice.plans.bounded import create_local_dataframe
from coppice.sources.tables import load_table, stream_table
from coppice.streaming import sinks
from coppice.streaming.pairing import join_with_labels, start_training_table
from coppice.trees import model
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    read_sample,
    run_sql,
    settings,
)

STREAMS = {
    streams.stream_score_requests: (
        ["score_requests"],
        streams_sql.REQUEST_PREDICTIONS,
    ),
    streams.stream_prediction_counts: (
        ["score_requests"],
        streams_sql.DAILY_PREDICTION_COUNTS,
    ),
    streams.stream_attach_labels: (
        ["bean_scans", "bean_labels"],
        streams_sql.PAIRED_SCANS,
    ),
    streams.stream_running_metrics: (["holdout_scores"], streams_sql.WEEKLY_METRICS),
    streams.stream_best_thresholds: (
        ["credit_accounts"],
        streams_sql.BEST_ORDERED_THRESHOLDS,
    ),
}


def deliver_batch(data_dir, table_name, batch_index):
    """Write half of a shuffled sample table. Where duplicates are allowed, batch 1 repeats some rows of batch 0."""
    table = read_sample(table_name)
    shuffled_indices = random.Random(table_name).sample(range(len(table)), len(table))
    duplicate_indices = (
        shuffled_indices[:40:2]
        if batch_index and table_name not in ("bean_labels", "credit_accounts")
        else []
    )
    add_file(
        data_dir,
        table_name,
        table.take(shuffled_indices[batch_index::2] + duplicate_indices),
    )


@pytest.mark.parametrize(
    "job, held",
    [*((job, True) for job in STREAMS), *((job, False) for job in list(STREAMS)[:2])],
)
def test_restart_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, job, held
):
    if not held:
        monkeypatch.setattr(model, "MAX_HELD_BYTES", 0)
    data_dir, output_dir, (table_names, reference_sql) = (
        tmp_path / "data",
        str(tmp_path / "output"),
        STREAMS[job],
    )
    add_file(data_dir, "tree_nodes", read_sample("tree_nodes"))
    for batch_index in (0, 1):
        for table_name in table_names:
            deliver_batch(data_dir, table_name, batch_index)
        assert_matches_sql(
            job(spark, str(data_dir), output_dir), str(data_dir), reference_sql
        )

    if job is streams.stream_score_requests:
        quarantined_df = spark.read.parquet(f"{output_dir}/answers").where(
            "outcome = 'quarantined'"
        )
        invalid_requests = run_sql(
            str(data_dir), f"from ({loading_sql.REQUEST_VALIDITY}) where status != 'ok'"
        )
        assert_same_rows(
            quarantined_df.select("request_id", "status", "missing_features"),
            invalid_requests,
        )


def test_batch_is_replayed_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def fail_on_metrics(table, df, key):
        if table.folder.endswith("metrics"):
            raise OSError("lost the cluster")
        return original_upsert(table, df, key)

    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    original_upsert = sinks.SnapshotTable.upsert
    deliver_batch(data_dir, "holdout_scores", 0)
    streams.stream_running_metrics(spark, str(data_dir), output_dir)
    deliver_batch(data_dir, "holdout_scores", 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks.SnapshotTable, "upsert", fail_on_metrics)
        streams.stream_running_metrics(spark, str(data_dir), output_dir)
    assert_matches_sql(
        streams.stream_running_metrics(spark, str(data_dir), output_dir),
        str(data_dir),
        streams_sql.WEEKLY_METRICS,
    )


@pytest.mark.parametrize("max_lateness", [timedelta(days=3), None])
def test_join_window_is_exact_and_state_is_evicted(spark, tmp_path, max_lateness):
    def write_input(table_name, **columns):
        add_file(tmp_path, table_name, pa.table(columns))

    # This week spans a daylight saving time transition in the session time zone.
    start = datetime(2025, 3, 5, tzinfo=UTC)
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    label_offsets = [week, week + microsecond, -week, -week - microsecond, 20 * week]
    write_input(
        "bean_scans",
        scan_id=[0, 0, 1, 2, 3, 4],
        scanned_at=[start] * 5 + [start + 20 * week],
    )
    write_input(
        "bean_labels",
        scan_id=range(5),
        labelled_at=[start + offset for offset in label_offsets],
    )
    scans_df, labels_df = (
        stream_table(spark, str(tmp_path), name)
        for name in ("bean_scans", "bean_labels")
    )
    joined_df = join_with_labels(
        scans_df, labels_df, "scan_id", "scanned_at", "labelled_at", week, max_lateness
    )
    query = start_training_table(joined_df, f"{tmp_path}/output")
    query.awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output/pairs").select("scan_id"),
        [(0,), (2,), (4,)],
    )
    if max_lateness:
        assert all(
            operator.numRowsRemoved > 0
            for operator in query.lastProgress.stateOperators
        )
    else:
        with settings(spark, sinks.STATE_SETTINGS):
            (state_row,) = (
                spark.read.format("statestore")
                .load(f"{tmp_path}/output/checkpoint")
                .collect()
            )
        paired_bitmap, pending_rows = state_row.value.groupState
        assert (
            int.from_bytes(paired_bitmap).bit_count() == 5
            and pa.ipc.deserialize_pandas(pending_rows).empty
        )


def test_upserts_keep_one_row_per_key_and_expire_only_own_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "KEPT_SNAPSHOTS", 1)
    sinks.SnapshotTable(str(tmp_path)).upsert(
        create_local_dataframe(spark, [("a", 1), (None, 1)], "k string, n int"), ["k"]
    )
    table = sinks.SnapshotTable(str(tmp_path))
    for updates in ([(None, 2)], [("b", 1)], [("b", 1)]):
        table.upsert(create_local_dataframe(spark, updates, "k string, n int"), ["k"])
    assert_same_rows(load_table(spark, str(tmp_path)), [("a", 1), (None, 2), ("b", 1)])
    assert sorted(int(version.name[1:11]) for version in tmp_path.iterdir()) == [1, 4]
