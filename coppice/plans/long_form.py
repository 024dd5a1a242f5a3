"""Helpers for long-format data (one row per feature value), where a single aggregation covers all features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coppice.functions.columns import array_literal, quote

# KLL quantile sketch size. Gives a rank error below 0.0002 with 99% confidence.
SKETCH_SIZE = 16_384

# Number of input partitions whose sketches one task merges before the final merge.
_KLL_SKETCHES_PER_MERGE = 512


def melt(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``id_cols``, ``feature_no`` and ``value``.

    Values are cast to ``as_type`` if given, and otherwise widened to the features' common type.
    """
    value_exprs = [
        quote(name) if as_type is None else f"cast({quote(name)} as {as_type})"
        for name in features
    ]
    array_sql = (
        f"array({', '.join(value_exprs)})"
        if value_exprs
        else f"cast(array() as array<{as_type or 'double'}>)"
    )
    return df.selectExpr(
        *map(quote, id_cols), f"posexplode({array_sql}) as (feature_no, value)"
    )


def with_interval(
    long_df: DataFrame, edges_by_feature: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each value to a bin, using its feature's ascending bin edges.

    Adds ``interval_no``, the number of edges below the value, and ``upper_edge``, the first edge at or
    above it (infinity if there is none). Both are undefined for null and NaN. The binary search uses
    one projection per step, so it stays inside whole-stage code generation.
    """
    n_steps = max((len(edges) for edges in edges_by_feature), default=0).bit_length()
    stride = 2**n_steps
    padded_edges = [
        edge
        for edges in edges_by_feature
        for edge in [*edges, *[math.inf] * (stride - len(edges))]
    ]
    columns = [quote(name) for name in long_df.columns]
    search_df = long_df.withColumns(
        {
            "_edges": array_literal(padded_edges, "double"),
            "_at": expr(f"feature_no * {stride}"),
        }
    )
    for step in (2**power for power in reversed(range(n_steps))):
        step_sql = (
            f"_at + if(double(value) > _edges[_at + {step - 1}], {step}, 0) as _at"
        )
        search_df = search_df.selectExpr(*columns, "_edges", step_sql)
    return search_df.selectExpr(
        *columns, f"_at & {stride - 1} as interval_no", "_edges[_at] as upper_edge"
    )


def approximate_quantiles(long_df: DataFrame, ranks: Sequence[float]) -> DataFrame:
    """Compute ``n_values`` and approximate ``quantiles`` per ``feature_no``, ignoring null and NaN.

    Each quantile is an observed value near the requested rank. Sketches are merged in two stages, so no single
    task has to read a sketch from every input partition.
    """
    sketches = (
        long_df.filter("value is not null and not isnan(value)")
        .selectExpr(
            "*", f"spark_partition_id() div {_KLL_SKETCHES_PER_MERGE} as merge_no"
        )
        .groupBy("feature_no", "merge_no")
        .agg(
            expr(f"kll_sketch_agg_double(value, {SKETCH_SIZE}) as sketch"),
            expr("count(*) as n"),
        )
    )
    merged = sketches.groupBy("feature_no").agg(
        expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE}) as sketch"),
        expr("sum(n) as n_values"),
    )
    ranks_sql = ", ".join(f"{float(rank)!r}D" for rank in ranks)
    return merged.selectExpr(
        "feature_no",
        "n_values",
        f"kll_sketch_get_quantile_double(sketch, array({ranks_sql})) as quantiles",
    )
