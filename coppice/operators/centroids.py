"""Centroids: a target statistic per bin or category, used to order the bins of a feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    row_number,
)

from coppice.functions.columns import feature_name, finite_or_null_sql, quote
from coppice.operators.classes import impurity
from coppice.plans.long_form import melt
from coppice.plans.running import with_row_index

# Decimal places used to compare each kind of centroid, so that summation order does not affect the ranking.
_DECIMALS = {"multi_class": 9, "binary_class": 0, "regression": 6}


def compute_centroids(
    df: DataFrame, features: Sequence[str], target: str, kind: str
) -> DataFrame:
    """Compute the ``centroid`` per ``feature`` and distinct non-null ``value``, using ``n_rows`` of its ``n_all`` rows.

    - ``multi_class``: the entropy of the target in bits.
    - ``binary_class``: the count (not the rate) of rows whose target is 1.
    - ``regression``: the mean of the finite targets; ``n_rows`` counts only those rows.
    """
    if kind not in _DECIMALS:
        raise ValueError(f"kind must be one of {', '.join(_DECIMALS)}, not {kind!r}")
    long_df = melt(
        df.withColumn("target", col(quote(target))), features, ["target"]
    ).filter("value is not null")
    group_cols = ["feature_no", "value"]
    if kind == "multi_class":
        centroids = impurity(long_df, "target", group_cols).withColumnRenamed(
            "entropy", "centroid"
        )
    elif kind == "binary_class":
        centroids = long_df.groupBy(*group_cols).agg(
            expr("count(*) as n_rows"), expr("count_if(target = 1) as centroid")
        )
    else:
        finite_target = finite_or_null_sql("target")
        agg_exprs = (
            f"count({finite_target}) as n_rows",
            f"avg({finite_target}) as centroid",
            "count(*) as n_all",
        )
        centroids = long_df.groupBy(*group_cols).agg(*map(expr, agg_exprs))
    n_all = col("n_all" if kind == "regression" else "n_rows").alias("n_all")
    return centroids.select(
        feature_name(features), "value", "n_rows", "centroid", n_all
    )


def rank_by_centroid(
    df: DataFrame, features: Sequence[str], target: str, kind: str
) -> DataFrame:
    """Return centroids with a one-based ``bin_rank`` per feature: ascending, nulls last, ties to the smaller value."""
    centroids = compute_centroids(df, features, target, kind).withColumn(
        "key", F.round("centroid", _DECIMALS[kind])
    )
    ranked_df = with_row_index(
        centroids, ["feature"], [asc_nulls_last("key"), "value"], "position"
    )
    return ranked_df.selectExpr(
        "feature", "value", "n_rows", "centroid", "int(position + 1) as bin_rank"
    )


def rank_custom_bins(
    df: DataFrame,
    custom_bins: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    kind: str,
) -> DataFrame:
    """Rank user-defined bins, given per ``key`` as a ``feature`` and a list of its ``categories``.

    Returns one row per list entry, with a one-based ``entry_no``, ``category``, total ``n_rows``, ``centroid`` and
    ``bin_rank``. An empty bin has centroid 0, or null for regression. Nulls rank last, and ties keep the list order.
    """
    centroids = compute_centroids(df, features, target, kind).selectExpr(
        "feature", "value as category", "n_all", "centroid"
    )
    entries = custom_bins.filter(col("feature").isin(list(features))).select(
        quote(key), "feature", posexplode("categories").alias("position", "category")
    )
    centroid = coalesce(
        col("centroid").cast("double"), lit(None if kind == "regression" else 0.0)
    )
    rank_window = Window.partitionBy(quote(key)).orderBy(
        F.round(centroid, 6).asc_nulls_last(), "position"
    )
    return entries.join(centroids, ["feature", "category"], "left").select(
        quote(key),
        expr("position + 1 as entry_no"),
        "category",
        expr("nvl(n_all, 0) as n_rows"),
        centroid.alias("centroid"),
        row_number().over(rank_window).alias("bin_rank"),
    )
