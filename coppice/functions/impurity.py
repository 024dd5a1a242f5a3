"""SQL expressions for impurity and gain, computed from per-class count columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coppice.functions.columns import sum_sql

CRITERIA = ("gini", "entropy")

# Compare gains at nine decimal places so floating-point noise does not affect split selection.
GAIN_SCALE = 1e9


def validate_criterion(criterion: str) -> None:
    """Raise a ``ValueError`` if the impurity criterion is not supported."""
    if criterion not in CRITERIA:
        raise ValueError(f"criterion must be 'gini' or 'entropy', not {criterion!r}")


def rounded_gain_sql(gain: str) -> str:
    """Return SQL that rounds a gain to the precision used for comparisons."""
    return f"(floor({gain} * {GAIN_SCALE}D + 0.5D) / {GAIN_SCALE}D)"


def class_term_sql(proportion: str, criterion: str) -> str:
    """Return SQL for a class's contribution to Gini impurity or entropy (in bits), given its proportion of rows."""
    validate_criterion(criterion)
    if criterion == "gini":
        return f"({proportion}) * (1 - {proportion})"
    return f"coalesce(0D - ({proportion}) * log2({proportion}), 0D)"


def impurity_sql(class_counts: Sequence[str], total: str, criterion: str) -> str:
    """Return SQL that computes impurity from class counts and their total, or 0 if there are no rows."""
    return sum_sql(
        [
            class_term_sql(f"({count}) / greatest({total}, 1)", criterion)
            for count in class_counts
        ]
    )


def with_split_scores(
    candidates_df: DataFrame,
    left_counts: Sequence[str],
    total_counts: Sequence[str],
    criterion: str,
) -> DataFrame:
    """Score binary splits from the class counts of the left child and the parent.

    Splits with an empty child are dropped. Adds ``n_left``, ``n_right``, ``left_impurity``,
    ``right_impurity``, ``decrease`` (the impurity decrease; information gain for entropy), ``split_info``
    (the entropy of the child sizes) and ``gain`` (the decrease for Gini, the gain ratio for entropy).
    """
    right_counts = [
        f"{total} - {left}"
        for left, total in zip(left_counts, total_counts, strict=True)
    ]
    weighted_impurity = "(n_left * left_impurity + n_right * right_impurity) / n_both"
    return (
        candidates_df.selectExpr(
            "*",
            f"{sum_sql(left_counts)} as n_left",
            f"{sum_sql(right_counts)} as n_right",
        )
        .filter("n_left > 0 and n_right > 0")
        .selectExpr(
            "*",
            "n_left + n_right as n_both",
            f"{impurity_sql(left_counts, 'n_left', criterion)} as left_impurity",
            f"{impurity_sql(right_counts, 'n_right', criterion)} as right_impurity",
        )
        .selectExpr(
            "*",
            f"greatest({impurity_sql(total_counts, 'n_both', criterion)} - {weighted_impurity}, 0D) as decrease",
            f"{impurity_sql(['n_left', 'n_right'], 'n_both', 'entropy')} as split_info",
        )
        .selectExpr(
            "*",
            (
                "decrease as gain"
                if criterion == "gini"
                else "decrease / split_info as gain"
            ),
        )
        .drop("n_both")
    )
