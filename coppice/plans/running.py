"""Running totals and row numbers over groups of any size.

A window sends each group to one task, or the whole table if it has no partition key. Instead, rows are
range-partitioned evenly, regardless of group boundaries, and the window runs within each partition. When a
group spans partitions, two offset rows in each one carry its sums from the preceding and following partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coppice.functions.columns import quote
from coppice.plans.lineage import materialize


def running_column_names(sum_cols: Sequence[str]) -> list[str]:
    """Return the names of the inclusive cumulative sum columns added by ``running_totals``."""
    return [f"running_{name}" for name in sum_cols]


def total_column_names(sum_cols: Sequence[str]) -> list[str]:
    """Return the names of the group total columns added by ``running_totals``."""
    return [f"total_{name}" for name in sum_cols]


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
    small: bool = False,
) -> DataFrame:
    """Add ``running_<col>`` and ``total_<col>`` for each of ``sum_cols``, within the groups defined by ``by``.

    ``order_by`` must be unique within a group, as it is for per-value counts. Set ``small`` to use a plain
    window when the groups are known to be small.
    """
    group_cols = [quote(name) for name in by]
    if small:
        return df.withColumns(
            _window_sums(sum_cols, Window.partitionBy(*group_cols).orderBy(*order_by))
        )
    # Spark picks range boundaries by sampling, so checkpoint to give both downstream branches the same partitions.
    ranged_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).selectExpr(
            "*", "spark_partition_id() as _slice"
        )
    )
    n_partitions = ranged_df.rdd.getNumPartitions()

    padded_df = ranged_df.selectExpr("*", "0 as _place")
    if n_partitions > 1:
        padded_df = padded_df.unionByName(
            _slice_offset_rows(ranged_df, group_cols, sum_cols),
            allowMissingColumns=True,
        )
        padded_df = padded_df.repartitionById(n_partitions, "_slice")
    window = Window.partitionBy("_slice", *group_cols).orderBy("_place", *order_by)
    return (
        padded_df.withColumns(_window_sums(sum_cols, window))
        .filter("_place = 0")
        .drop("_slice", "_place")
    )


def with_row_index(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], index_col: str
) -> DataFrame:
    """Add a zero-based row index within each group. ``order_by`` must be unique within a group."""
    numbered_df = running_totals(df.selectExpr("*", "1 as one"), by, order_by, ["one"])
    return numbered_df.selectExpr(
        *map(quote, df.columns), f"running_one - 1 as {quote(index_col)}"
    )


def _window_sums(sum_cols: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = [F.sum(name) for name in sum_cols]
    return {
        **{
            name: expr.over(running_window)
            for name, expr in zip(running_column_names(sum_cols), sum_exprs)
        },
        **{
            name: expr.over(total_window)
            for name, expr in zip(total_column_names(sum_cols), sum_exprs)
        },
    }


def _slice_offset_rows(
    df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Build a leading and a trailing offset row per partition for each group that spans multiple partitions."""
    partial_sums = df.groupBy("_slice", *group_cols).agg(
        *(F.expr(f"sum({name}) as {name}") for name in sum_cols)
    )
    preceding = ", ".join(f"running_{name} - {name}" for name in sum_cols)
    following = ", ".join(f"total_{name} - running_{name}" for name in sum_cols)
    return (
        partial_sums.selectExpr("*", "1 as parts")
        .withColumns(
            _window_sums(
                [*sum_cols, "parts"], Window.partitionBy(*group_cols).orderBy("_slice")
            )
        )
        .filter("total_parts > 1")
        .selectExpr(
            "_slice",
            *group_cols,
            f"stack(2, -1, {preceding}, 1, {following}) as (_place, {', '.join(sum_cols)})",
        )
    )
