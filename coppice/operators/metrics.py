"""Classification metrics, for a whole table or for each of many evaluation runs at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from coppice.functions.columns import quote
from coppice.operators.classes import row_counts
from coppice.plans.bounded import broadcast_if_small
from coppice.plans.joins import join_on_equal
from coppice.plans.lineage import materialize
from coppice.plans.running import running_totals

WEIGHTED_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")

_PAIR_COUNT_SQL = "(double(sum(positives)) * sum(negatives))"


def confusion(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix: ``n_rows`` per group, ``label`` and ``prediction``, skipping nulls in either.

    All other metrics except ROC AUC are derived from this table. Supports batch and streaming DataFrames.
    """
    pairs = scored.selectExpr(
        *map(quote, by),
        f"{quote(label)} as label",
        f"{quote(prediction)} as prediction",
    )
    return row_counts(
        pairs.filter("label is not null and prediction is not null"),
        [*by, "label", "prediction"],
    )


def with_label_share(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``label_share`` to a ``confusion`` table: each cell's count normalized by the total for its true class."""
    label_total = F.sum("n_rows").over(Window.partitionBy(*map(quote, by), "label"))
    return confusion_df.withColumn("label_share", col("n_rows") / label_total)


def per_class_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 per ``class`` from a ``confusion`` table, treating 0/0 as 0."""
    group_cols = [quote(name) for name in by]
    unpivot_expr = (
        "stack(2, label, n_rows, 0L, if(label = prediction, n_rows, 0L), prediction, 0L, n_rows, 0L)"
        " as (class, n_true, n_predicted, n_correct)"
    )
    return (
        confusion_df.selectExpr(*group_cols, unpivot_expr)
        .groupBy(*group_cols, "class")
        .agg(
            *(
                expr(f"sum({name}) as {name}")
                for name in ("n_true", "n_predicted", "n_correct")
            )
        )
        .selectExpr(
            "*",
            "n_correct / greatest(n_predicted, 1) as class_precision",
            "n_correct / greatest(n_true, 1) as class_recall",
            "2 * n_correct / (n_true + n_predicted) as class_f1",
        )
    )


def weighted_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and the ``WEIGHTED_METRICS`` from a ``confusion`` table.

    Classes are weighted by support, so weighted recall equals accuracy.
    """
    group_cols = [quote(name) for name in by]
    return (
        per_class_metrics(confusion_df, by)
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(n_true), 0) as n_rows"),
            expr("coalesce(sum(n_correct), 0) as n_correct"),
            expr("sum(n_correct) / sum(n_true) as accuracy"),
            expr("sum(n_true * class_precision) / sum(n_true) as weighted_precision"),
            expr("sum(n_correct) / sum(n_true) as weighted_recall"),
            expr("sum(n_true * class_f1) / sum(n_true) as weighted_f1"),
        )
    )


def roc_auc(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    positive: object = 1,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` (null unless both classes occur) per group.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting
    as half. Pairs are never materialized: a running total gives the number of negatives below each distinct score.
    """
    return _exact_auc(_binary_outcomes(scored, label, score, by, positive), by)


def approximate_roc_auc(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    positive: object = 1,
    max_error: float = 0.002,
) -> DataFrame:
    """Approximate ``roc_auc`` for probability scores to within ``max_error``, using a histogram per group.

    Only pairs that share a bucket with several distinct scores contribute error, so the histogram also gives
    an error bound. Groups whose scores are too tightly clustered to meet ``max_error`` fall back to the exact AUC.
    """
    if max_error <= 0:
        raise ValueError(f"max_error must be positive, not {max_error}")
    group_cols = [quote(name) for name in by]
    outcomes = _binary_outcomes(scored, label, score, by, positive)
    bucket = expr(f"width_bucket(score, 0D, 1D, {round(4 / max_error)}) as bucket")
    histogram = outcomes.groupBy(*group_cols, bucket).agg(
        *_outcome_count_exprs(), expr("min(score) < max(score) as mixed")
    )
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    exceeds_tolerance = expr(
        f"sum(if(mixed, double(positives) * negatives / 2, 0)) > {max_error}D * {_PAIR_COUNT_SQL} as in_doubt"
    )
    estimates = materialize(
        histogram.withColumn(
            "running_negatives", F.sum("negatives").over(running_window)
        )
        .groupBy(*group_cols)
        .agg(*_auc_exprs(), exceeds_tolerance)
    )
    fallback_groups = estimates.filter("in_doubt")
    if fallback_groups.isEmpty():
        return estimates.drop("in_doubt")
    if by:
        outcomes = join_on_equal(
            outcomes,
            broadcast_if_small(fallback_groups.select(*group_cols)),
            by,
            "left_semi",
        )
    return (
        estimates.filter("not in_doubt")
        .drop("in_doubt")
        .unionByName(_exact_auc(outcomes, by))
    )


def _binary_outcomes(
    scored: DataFrame, label: str, score: str, by: Sequence[str], positive: object
) -> DataFrame:
    is_positive = (col(quote(label)) == positive).alias("is_positive")
    outcomes = scored.select(
        *map(quote, by), is_positive, expr(f"double({quote(score)}) as score")
    )
    return outcomes.filter(
        "is_positive is not null and score is not null and not isnan(score)"
    )


def _outcome_count_exprs() -> list:
    return [
        expr("count_if(is_positive) as positives"),
        expr("count_if(not is_positive) as negatives"),
    ]


def _auc_exprs() -> list:
    return [
        expr("sum(positives) as n_positive"),
        expr("sum(negatives) as n_negative"),
        expr(
            f"try_divide(sum(positives * (running_negatives - negatives / 2)), {_PAIR_COUNT_SQL}) as auc"
        ),
    ]


def _exact_auc(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = outcomes.groupBy(*map(quote, by), "score").agg(*_outcome_count_exprs())
    return (
        running_totals(counts, by, ["score"], ["negatives"])
        .groupBy(*map(quote, by))
        .agg(*_auc_exprs())
    )
