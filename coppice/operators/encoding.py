"""Numeric encoding of categorical features and class labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_position, broadcast, col, desc, expr, nullifzero

from coppice.functions.columns import (
    array_literal,
    feature_name,
    quote,
    get_column_type,
)
from coppice.plans.bounded import broadcast_if_small, from_arrow, is_broadcastable
from coppice.plans.joins import lookup_join
from coppice.plans.long_form import melt
from coppice.plans.running import with_row_index

# Up to this many values, scanning an array literal is faster than a join.
MAX_SCANNED_VALUES = 128

# Highest bit position in a bigint, excluding the sign bit.
MAX_MASK_CODE = 62


@dataclass(frozen=True)
class DictionaryEncoder:
    """Maps the distinct values of features to ascending zero-based codes, at any cardinality.

    ``entries`` has the columns ``feature_no``, ``value``, ``n_rows`` and ``code``. Strings are compared exactly
    and ordered by code point. Null has no code.
    """

    features: Sequence[str]
    entries: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], shared_codes: bool = False
    ) -> DictionaryEncoder:
        """Fit the encoder in one pass. The features must be all numeric or all strings.

        With ``shared_codes``, codes run consecutively across features instead of restarting at 0 for each.
        """
        long_df = melt(df, features).filter("value is not null")
        counts = long_df.groupBy("feature_no", "value").agg(expr("count(*) as n_rows"))
        partition_cols, order_cols = (
            ([], ["feature_no", "value"])
            if shared_codes
            else (["feature_no"], ["value"])
        )
        return cls(features, with_row_index(counts, partition_cols, order_cols, "code"))

    def table(self) -> DataFrame:
        """Return the dictionary entries with their feature names."""
        return self.entries.select(
            feature_name(self.features), "value", "code", "n_rows"
        )

    def size(self) -> int:
        """Return the number of dictionary entries."""
        return sum(size.n_values for size in self._sizes)

    def encode(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add each feature's code as the matching column in ``names``. Null and unseen values encode to null.

        Depending on dictionary size, each lookup uses an array literal, a broadcast join or a shuffle join.
        """
        df = df.drop(*names)
        output_cols = [*df.columns, *names]
        array_lookups = {}
        value_type = get_column_type(self.entries, "value")
        for feature_no, (feature, name) in enumerate(
            zip(self.features, names, strict=True)
        ):
            feature_entries = self._held.filter(pc.field("feature_no") == feature_no)
            if feature_no in self._too_large:
                lookup_df = (
                    self.entries.filter(f"feature_no = {feature_no}")
                    .select("value", "code")
                    .toDF(feature, name)
                )
                df = lookup_join(df, lookup_df, feature)
            elif feature_entries.num_rows > MAX_SCANNED_VALUES:
                lookup_df = from_arrow(
                    df.sparkSession, feature_entries.select(["value", "code"])
                ).toDF(feature, name)
                df = df.join(broadcast(lookup_df), feature, "left")
            else:
                first_code = min(feature_entries["code"].to_pylist(), default=0)
                array_lookups[name] = _value_index(
                    array_literal(feature_entries["value"].to_pylist(), value_type),
                    feature,
                    first_code,
                )
        return df.withColumns(array_lookups).selectExpr(*map(quote, output_cols))

    @cached_property
    def _sizes(self) -> list[Row]:
        agg_exprs = expr("count(*) as n_values"), expr(
            "sum(octet_length(string(value))) as n_bytes"
        )
        return self.entries.groupBy("feature_no").agg(*agg_exprs).collect()

    @cached_property
    def _too_large(self) -> list[int]:
        return [
            size.feature_no
            for size in self._sizes
            if not is_broadcastable(size.n_values, size.n_bytes)
        ]

    @cached_property
    def _held(self) -> pa.Table:
        broadcastable = [
            feature_no
            for feature_no in range(len(self.features))
            if feature_no not in self._too_large
        ]
        return (
            self.entries.filter(col("feature_no").isin(broadcastable))
            .toArrow()
            .sort_by("code")
        )


def one_bit_mask(code_col: str) -> Column:
    """Return the bitmask ``1 << code`` for a code column, or null if it would overflow a bigint."""
    return expr(
        f"if({quote(code_col)} <= {MAX_MASK_CODE}, shiftleft(1L, int({quote(code_col)})), null)"
    )


def with_ordered_bin(
    df: DataFrame, feature: str, order: Sequence | None = None
) -> DataFrame:
    """Add ``<feature>_bin``: the value's index in ``order``, or by default in the feature's sorted distinct values."""
    bin_col = f"{feature}_bin"
    if order is None:
        return DictionaryEncoder.fit(df, [feature]).encode(df, [bin_col])
    return df.withColumn(
        bin_col,
        _value_index(
            array_literal(order, get_column_type(df, feature)), feature, 0
        ).cast("int"),
    )


def one_hot(df: DataFrame, train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One-hot encode features as a single sparse vector, with a slot for each value seen in ``train_df``.

    Adds ``n_slots``, the vector length, and ``hot_slots``, the non-zero indices in ascending order. Null and
    unseen values set no slot.
    """
    encoder = DictionaryEncoder.fit(train_df, features, shared_codes=True)
    slot_cols = [f"_slot_{feature_no}" for feature_no in range(len(features))]
    return encoder.encode(df, slot_cols).selectExpr(
        *map(quote, df.columns),
        f"{encoder.size()} as n_slots",
        f"array_compact(cast(array({', '.join(slot_cols)}) as array<int>)) as hot_slots",
    )


def fit_label_index(df: DataFrame, label: str) -> DataFrame:
    """Map each ``label`` to a zero-based ``label_index`` by descending frequency, breaking ties by ascending label."""
    labels = df.selectExpr(f"{quote(label)} as label").filter("label is not null")
    counts = labels.groupBy("label").agg(expr("count(*) as n_rows"))
    indexed_df = with_row_index(counts, [], [desc("n_rows"), "label"], "position")
    return indexed_df.selectExpr("label", "int(position) as label_index", "n_rows")


def with_label_index(df: DataFrame, label: str, mapping: DataFrame) -> DataFrame:
    """Add ``label_index``, which is null if the label is null or missing from the mapping."""
    lookup_df = broadcast_if_small(mapping.selectExpr("label as _label", "label_index"))
    return df.join(lookup_df, expr(f"{quote(label)} = _label"), "left").drop("_label")


def with_label_name(
    df: DataFrame, index_col: str, mapping: DataFrame, output_col: str
) -> DataFrame:
    """Decode an index column, such as a prediction, back to its class label."""
    lookup_df = broadcast_if_small(
        mapping.selectExpr("label_index as _index", f"label as {quote(output_col)}")
    )
    return df.join(lookup_df, expr(f"{quote(index_col)} = _index"), "left").drop(
        "_index"
    )


def _value_index(values: Column, feature: str, first: int) -> Column:
    return nullifzero(array_position(values, expr(quote(feature)))) + (first - 1)
