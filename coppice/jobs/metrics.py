"""Jobs that compute per-run evaluation metrics from the logged predictions of external classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import metrics
from coppice.sources.tables import read_table

_BY_RUN = ["run_id"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, including each cell's share of its true class."""
    return metrics.with_label_share(_compute_confusion_matrix(spark, data_dir), _BY_RUN)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class."""
    return metrics.per_class_metrics(
        _compute_confusion_matrix(spark, data_dir), _BY_RUN
    ).withColumnRenamed("class", "class_no")


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and support-weighted precision, recall and F1."""
    return metrics.weighted_metrics(
        _compute_confusion_matrix(spark, data_dir), _BY_RUN
    ).drop("n_correct")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact one-vs-rest ROC AUC for class 1."""
    return metrics.roc_auc(
        _load_positive_class_scores(spark, data_dir), "label", "score", _BY_RUN
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, max_error: float = 0.002
) -> DataFrame:
    """Approximate each run's ROC AUC for class 1 within ``max_error``, using a histogram to avoid a sort."""
    scores = _load_positive_class_scores(spark, data_dir)
    return metrics.approximate_roc_auc(
        scores, "label", "score", _BY_RUN, max_error=max_error
    )


def _load_deduplicated_scores(
    spark: SparkSession, data_dir: str, outcome: str
) -> DataFrame:
    """Load and deduplicate the logged predictions, pruning unused columns before the shuffle."""
    return (
        read_table(spark, data_dir, "holdout_scores")
        .selectExpr("score_id", "run_id", "label", outcome)
        .distinct()
    )


def _compute_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion(
        _load_deduplicated_scores(spark, data_dir, "prediction"), by=_BY_RUN
    )


def _load_positive_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_deduplicated_scores(spark, data_dir, "get(probability, 1) as score")
