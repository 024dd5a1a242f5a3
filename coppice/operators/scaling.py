"""Z-score standardization and min-max scaling for continuous features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from coppice.functions.columns import finite_or_null_sql, number_literal_sql
from coppice.plans.long_form import melt


@dataclass(frozen=True)
class Scaler:
    """Mean, sample standard deviation, min and max of each feature's finite values, or None if it has none."""

    statistics: dict[str, Row | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute statistics for all features in a single pass."""
        summary = (
            melt(df, features, as_type="double")
            .filter("abs(value) < double('inf')")
            .groupBy("feature_no")
            .agg(
                expr("avg(value) as mean"),
                expr("stddev_samp(value) as deviation"),
                expr("min(value) as low"),
                expr("max(value) as high"),
            )
        )
        return cls(
            dict.fromkeys(features)
            | {features[row.feature_no]: row for row in summary.collect()}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_z`` and ``<feature>_unit`` columns, which are null for null, NaN or infinite values.

        A constant feature scales to 0 and 0.5 respectively. Values outside the fitted range are not clipped.
        """
        scaled_cols = {}
        for name, stats in self.statistics.items():
            value = finite_or_null_sql(name)
            if stats is None:
                zscore = minmax = "double(null)"
            elif stats.low == stats.high:
                zscore, minmax = (
                    f"if({value} is null, null, {midpoint}D)" for midpoint in (0.0, 0.5)
                )
            else:
                zscore = f"try_divide({value} - {number_literal_sql(stats.mean)}, {number_literal_sql(stats.deviation)})"
                minmax = f"({value} - {number_literal_sql(stats.low)}) / {number_literal_sql(stats.high - stats.low)}"
            scaled_cols |= {f"{name}_z": expr(zscore), f"{name}_unit": expr(minmax)}
        return df.withColumns(scaled_cols)
