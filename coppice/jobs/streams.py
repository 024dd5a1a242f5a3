"""Structured Streaming jobs.

Each job processes the available data, updates its output tables and returns the main one. When rerun with the same
``output`` folder, it resumes from its checkpoint and reads only new files. Given a trigger ``interval`` such as
"1 minute", it keeps running instead.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coppice.functions.dates import utc_week_start
from coppice.jobs.common import OUTCOMES, load_stored_model, resolve_stream_folder
from coppice.operators.labelling import assemble_vectors
from coppice.plans.bounded import create_local_dataframe
from coppice.sources.folders import current_version_path
from coppice.sources.tables import ACCOUNT_ORDERED, MEASURES, stream_table
from coppice.streaming.monitoring import start_best_thresholds, start_running_metrics
from coppice.streaming.pairing import join_with_labels, start_training_table
from coppice.streaming.scoring import start_prediction_counts, start_scoring


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each incoming request once with the stored bean forest, and quarantine invalid requests."""
    folder = resolve_stream_folder(spark, "stream_score_requests", output)
    requests = stream_table(spark, data_dir, "score_requests")
    forest = load_stored_model(spark, data_dir, "bean_forest")
    start_scoring(requests, forest, MEASURES, folder, interval).awaitTermination()
    reader = spark.read.schema(
        "request_id bigint, prediction string, votes int, outcome string"
    )
    return (
        reader.parquet(f"{folder}/answers")
        .filter("outcome = 'scored'")
        .select("request_id", "prediction", "votes")
    )


def stream_prediction_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the bean tree's predictions per day and scanner as requests arrive, to monitor the class distribution."""
    folder = resolve_stream_folder(spark, "stream_prediction_counts", output)
    requests = stream_table(spark, data_dir, "score_requests")
    tree = load_stored_model(spark, data_dir, "bean_tree")
    start_prediction_counts(
        requests, tree, MEASURES, ["scanner"], folder, interval
    ).awaitTermination()
    return _read_snapshot(
        spark,
        f"{folder}/counts",
        "sent_day date, scanner string, prediction string, n_requests bigint",
    )


def stream_attach_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    hours: int = 168,
    max_lateness_hours: float = math.inf,
) -> DataFrame:
    """Join scans to labels timestamped within ``hours`` of the scan, and append the matches to a training table.

    If no row arrives more than ``max_lateness_hours`` late, older state can be evicted. By default all state is kept.
    """
    folder = resolve_stream_folder(spark, "stream_attach_labels", output)
    scans = stream_table(spark, data_dir, "bean_scans").select(
        "scan_id", "scanned_at", *MEASURES
    )
    labels = stream_table(spark, data_dir, "bean_labels").selectExpr(
        "scan_id", "labelled_at", "variety as label"
    )
    known_labels = labels.filter("label is not null")
    lateness = (
        timedelta(hours=max_lateness_hours)
        if math.isfinite(max_lateness_hours)
        else None
    )
    joined = join_with_labels(
        scans,
        known_labels,
        "scan_id",
        "scanned_at",
        "labelled_at",
        timedelta(hours=hours),
        lateness,
    )
    training_rows = assemble_vectors(joined, MEASURES)
    start_training_table(training_rows, folder, interval).awaitTermination()
    return spark.read.schema(training_rows.schema).parquet(f"{folder}/pairs")


def stream_running_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each run's weekly accuracy, precision and F1 as its predictions are logged."""
    folder = resolve_stream_folder(spark, "stream_running_metrics", output)
    scores = stream_table(spark, data_dir, "holdout_scores").withColumn(
        "week_start", utc_week_start("scored_at")
    )
    start_running_metrics(
        scores, "score_id", ["run_id", "week_start"], folder, interval
    ).awaitTermination()
    metrics_schema = (
        "n_rows bigint, accuracy double, weighted_precision double, weighted_f1 double"
    )
    return _read_snapshot(
        spark, f"{folder}/metrics", f"run_id bigint, week_start date, {metrics_schema}"
    )


def stream_best_thresholds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the best split threshold of each ordinal account feature as labelled accounts arrive."""
    folder = resolve_stream_folder(spark, "stream_best_thresholds", output)
    accounts = stream_table(spark, data_dir, "credit_accounts")
    query = start_best_thresholds(
        accounts, ACCOUNT_ORDERED, "defaulted", OUTCOMES, folder, interval=interval
    )
    query.awaitTermination()
    columns = (
        "feature string, threshold double, n_left bigint, n_right bigint, gain double"
    )
    return _read_snapshot(spark, f"{folder}/thresholds", columns)


def _read_snapshot(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """Read ``columns`` (a DDL schema) from a stream's latest snapshot, or return an empty DataFrame if none exists."""
    version_path = current_version_path(spark, folder)
    return (
        create_local_dataframe(spark, [], columns)
        if version_path is None
        else spark.read.schema(columns).parquet(version_path)
    )
