"""Candidate thresholds and their gains, as DataFrames with one row per distinct value.

Values at or below a threshold go left and all others, including null and NaN, go right. If only the best
threshold is needed, ``coppice.trees.splits`` finds it without shuffling every value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from coppice.functions.columns import feature_name, group_columns_by_type, quote
from coppice.functions.impurity import (
    validate_criterion,
    rounded_gain_sql,
    impurity_sql,
)
from coppice.plans.lineage import materialize
from coppice.plans.long_form import melt
from coppice.plans.running import running_totals

# A side's weighted impurity (row count * impurity) is derived from its row count and a sum of per-class terms.
# The terms are zero-scale decimals, so adding and later subtracting one in a running total cancels exactly.
_CLASS_TERM = {
    "gini": "cast({n} as decimal(18, 0)) * cast({n} as decimal(18, 0))",
    "entropy": "cast({n} * log2(greatest({n}, 1)) * 1e18 as decimal(38, 0))",
}
_WEIGHTED_IMPURITY = {
    "gini": "({n} - double({terms}) / {n})",
    "entropy": "({n} * log2({n}) - double({terms}) / 1e18)",
}


def split_candidates(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each distinct non-null, non-NaN value per ``feature`` as a ``threshold``, with its ``n_rows``."""
    return (
        melt(df, features, as_type="double")
        .filter("value is not null and not isnan(value)")
        .groupBy("feature_no", expr("value as threshold"))
        .agg(expr("count(*) as n_rows"))
        .select(feature_name(features), "threshold", "n_rows")
    )


def distinct_value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n_values``, the exact count of distinct non-null values, for each ``feature`` of any type."""

    def count_distinct(cols: Sequence[str]) -> DataFrame:
        counts = (
            melt(df, cols)
            .groupBy("feature_no")
            .agg(expr("count(distinct value) as n_values"))
        )
        return counts.select(feature_name(cols), "n_values")

    return reduce(
        DataFrame.unionByName, map(count_distinct, group_columns_by_type(df, features))
    )


def value_counts(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count labelled rows as ``n`` per group, ``feature_no``, ``value`` and ``label``, in batch or streaming mode.

    These counts are sufficient statistics for a threshold search.
    """
    melted = melt(
        df.filter(f"{quote(label)} is not null"),
        features,
        [*by, label],
        as_type="double",
    )
    return melted.groupBy(
        *by, "feature_no", "value", expr(f"{quote(label)} as label")
    ).agg(expr("count(*) as n"))


def score_thresholds(
    counts: DataFrame, by: Sequence[str], criterion: str, small: bool = False
) -> DataFrame:
    """Score every ``threshold`` with two non-empty sides in each group, given the output of ``value_counts``.

    Moving the threshold past a value updates only the terms of the classes with that value, so the cost does not
    depend on the number of classes. ``small`` is passed to ``running_totals``.
    """
    validate_criterion(criterion)
    term = _CLASS_TERM[criterion].format
    weighted = _WEIGHTED_IMPURITY[criterion].format
    order = [asc_nulls_last("value")]
    deltas = (
        running_totals(counts, [*by, "label"], order, ["n"], small)
        .selectExpr(
            "*",
            "running_n - n as below",
            "total_n - running_n as above",
            "above + n as onwards",
        )
        .groupBy(*by, "value")
        .agg(
            expr("sum(n) as n"),
            expr(f"sum({term(n='running_n')} - {term(n='below')}) as gained"),
            expr(f"sum({term(n='onwards')} - {term(n='above')}) as lost"),
        )
    )
    child_impurity = f"{weighted(n='n_left', terms='running_gained')} + {weighted(n='n_right', terms='total_lost - running_lost')}"
    split_info = (
        "1"
        if criterion == "gini"
        else impurity_sql(["n_left", "n_right"], "total_n", "entropy")
    )
    return (
        running_totals(deltas, by, order, ["n", "gained", "lost"], small)
        .selectExpr(
            "*",
            "value as threshold",
            "running_n as n_left",
            "total_n - running_n as n_right",
        )
        .filter("value is not null and not isnan(value) and n_left > 0 and n_right > 0")
        .selectExpr(
            "*",
            f"greatest({weighted(n='total_n', terms='total_gained')} - ({child_impurity}), 0D) / total_n as decrease",
        )
        .selectExpr(
            *by,
            "threshold",
            "n_left",
            "n_right",
            "decrease",
            f"decrease / {split_info} as gain",
        )
    )


def gain_curve(
    df: DataFrame, features: Sequence[str], label: str, criterion: str = "gini"
) -> DataFrame:
    """Compute ``n_left``, ``n_right``, ``decrease`` and ``gain`` at every ``threshold`` of every ``feature``."""
    return score_feature_thresholds(
        materialize(value_counts(df, features, label)), features, criterion
    )


def score_feature_thresholds(
    counts: DataFrame, features: Sequence[str], criterion: str, small: bool = False
) -> DataFrame:
    """Run ``score_thresholds`` grouped by ``feature``."""
    scored = score_thresholds(counts, ["feature_no"], criterion, small)
    return scored.select(feature_name(features), *scored.columns[1:])


def best_candidates(
    scored: DataFrame, by: Sequence[str], tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``gain`` in each group, breaking ties by ascending ``tiebreak_cols``."""
    fields_sql = ", ".join(name for name in scored.columns if name not in by)
    best_sql = f"min_by(struct({fields_sql}), struct(-{rounded_gain_sql('gain')}, {', '.join(tiebreak_cols)})) as best"
    return scored.groupBy(*by).agg(expr(best_sql)).select(*by, "best.*")
