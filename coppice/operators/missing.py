"""Count and fill missing feature values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coppice.functions.columns import quote, string_literal_sql, get_column_type


def missing_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_rows``), nulls (``n_null``) and NaNs (``n_nan``) per group and ``feature``.

    The table is aggregated in wide format; only the counts are unpivoted to one row per feature.
    """

    def counts_sql(feature: str) -> str:
        n_nan = (
            f"count_if(isnan({quote(feature)}))"
            if get_column_type(df, feature) in ("float", "double")
            else "0L"
        )
        return (
            f"struct({string_literal_sql(feature)} as feature, count(*) as n_rows,"
            f" count(*) - count({quote(feature)}) as n_null, {n_nan} as n_nan)"
        )

    group_cols = [quote(name) for name in by]
    group_counts = df.groupBy(*group_cols).agg(
        expr(f"array({', '.join(map(counts_sql, features))}) as counts")
    )
    return group_counts.selectExpr(*group_cols, "inline(counts)")


def fill_missing(
    df: DataFrame,
    columns: Sequence[str],
    numeric_fill: float = 0,
    string_fill: str = "0",
) -> DataFrame:
    """Fill null and NaN in numeric columns with ``numeric_fill``, and null in string columns with ``string_fill``."""
    return df.fillna(
        {
            quote(name): (
                string_fill if get_column_type(df, name) == "string" else numeric_fill
            )
            for name in columns
        }
    )
