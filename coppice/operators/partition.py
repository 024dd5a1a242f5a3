"""Partition a DataFrame into left and right subsets by a split condition."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when

from coppice.functions.columns import quote, get_column_type


@dataclass(frozen=True)
class Split:
    """A binary split. Values go left if they are at most ``threshold`` or, with no threshold, in ``categories``.

    Other values, including NaN, go right. Nulls belong to neither side.
    """

    feature: str
    threshold: float | None = None
    categories: Collection | None = None

    def __post_init__(self) -> None:
        if self.threshold is None and self.categories is None:
            raise ValueError(
                f"the split of {self.feature} needs a threshold or categories"
            )

    def goes_left(self) -> Column:
        """Return a predicate that is true for the left side, false for the right and null for neither."""
        value = col(quote(self.feature))
        if self.threshold is not None:
            return value <= self.threshold
        left_categories = [
            category for category in self.categories if category is not None
        ]
        return (
            value.isin(left_categories)
            if left_categories
            else when(value.isNotNull(), False)
        )


def partition(df: DataFrame, split: Split) -> tuple[DataFrame, DataFrame]:
    """Return the left and right sides of the split as two filtered DataFrames."""
    goes_right = ~split.goes_left()
    if split.threshold is not None and get_column_type(df, split.feature) in (
        "float",
        "double",
    ):
        # Parquet statistics may omit NaN, so pushing down the comparison alone could skip files containing NaN.
        goes_right |= isnan(quote(split.feature))
    return df.filter(split.goes_left()), df.filter(goes_right)


def with_split_side(df: DataFrame, split: Split) -> DataFrame:
    """Add ``side``: "left", "right" or null. Partitioning the output by it writes both subsets in one pass."""
    goes_left = split.goes_left()
    return df.withColumn("side", when(goes_left, "left").when(~goes_left, "right"))


def filter_by_values(df: DataFrame, column_values: Mapping[str, object]) -> DataFrame:
    """Filter to rows that match all the given column values, such as the positive class within one bin."""
    for name, value in column_values.items():
        df = df.filter(col(quote(name)) == value)
    return df
