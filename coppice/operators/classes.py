"""Class counts, impurity and majority class per group.

Rows are first aggregated by group and class, so window functions process only one row per class, regardless
of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr

from coppice.functions.columns import array_literal, quote, get_column_type
from coppice.functions.impurity import class_term_sql
from coppice.plans.bounded import collect_or_raise

# Training rows store their class as a 16-bit integer.
MAX_CLASSES = 2**15 - 1


def row_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``n_rows``, per group or for the whole table."""
    return df.groupBy(*map(quote, by)).agg(expr("count(*) as n_rows"))


def class_distribution(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` per group and class, and its ``share`` of the group. A null label counts as a class."""
    group_total = F.sum("n_rows").over(Window.partitionBy(*map(quote, by)))
    return row_counts(df, [*by, label]).withColumn("share", col("n_rows") / group_total)


def impurity(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_classes``, ``gini`` and ``entropy`` (in bits) per group. Null counts as a class."""
    return (
        class_distribution(df, label, by)
        .groupBy(*map(quote, by))
        .agg(
            expr("coalesce(sum(n_rows), 0) as n_rows"),
            expr("int(count(*)) as n_classes"),
            expr(f"coalesce(sum({class_term_sql('share', 'gini')}), 0D) as gini"),
            expr(f"coalesce(sum({class_term_sql('share', 'entropy')}), 0D) as entropy"),
        )
    )


def majority_label(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``majority`` class, ``n_majority`` and ``n_rows`` per group.

    Rows with a null label are ignored, and ties go to the smallest class.
    """
    label_col = quote(label)
    return (
        row_counts(df.filter(f"{label_col} is not null"), [*by, label])
        .groupBy(*map(quote, by))
        .agg(
            expr(f"min_by({label_col}, struct(-n_rows, {label_col})) as majority"),
            expr("max(n_rows) as n_majority"),
            expr("sum(n_rows) as n_rows"),
        )
    )


def distinct_classes(df: DataFrame, label: str) -> list:
    """Collect the distinct non-null labels in ascending order."""
    labels = df.select(quote(label)).dropna().distinct()
    return sorted(
        collect_or_raise(labels, MAX_CLASSES, "classes").column(0).to_pylist()
    )


def with_class_no(df: DataFrame, label: str, classes: Sequence) -> DataFrame:
    """Filter to rows whose label is in ``classes`` and add its zero-based index as ``class_no``."""
    position = array_position(
        array_literal(classes, get_column_type(df, label)), col(quote(label))
    )
    return df.filter(col(quote(label)).isin(list(classes))).withColumn(
        "class_no", position - 1
    )


def count_column_names(n_classes: int) -> list[str]:
    """Return one count column name per class, or a single name if there are no classes."""
    return [f"n_{class_no}" for class_no in range(max(n_classes, 1))]


def class_count_exprs(n_classes: int, weight: str = "1") -> list[Column]:
    """Build aggregates that pivot the weighted row count of each ``class_no`` into the ``count_column_names`` columns."""
    return [
        expr(f"sum(if(class_no = {class_no}, {weight}, 0)) as {name}")
        for class_no, name in enumerate(count_column_names(n_classes))
    ]
