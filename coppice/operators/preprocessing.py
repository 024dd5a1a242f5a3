"""Bin the continuous, ordered and unordered features of a table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coppice.functions.columns import group_columns_by_type, quote
from coppice.operators.binning import Bin, EqualFrequencyBins
from coppice.operators.encoding import DictionaryEncoder, one_bit_mask
from coppice.sources.folders import write_text


@dataclass(frozen=True)
class FeatureBinner:
    """Adds a ``<feature>_bin`` column for every feature. Fit it on training data, then apply it to any data.

    - A continuous feature gets its equal-frequency bin.
    - An ordered feature gets the index of its value among the sorted distinct values.
    - An unordered feature gets a one-bit mask, so that a set of categories is the sum of their masks.
    """

    bins: EqualFrequencyBins
    dictionaries: Sequence[DictionaryEncoder]
    ordered: Sequence[str]
    unordered: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        continuous: Sequence[str] = (),
        ordered: Sequence[str] = (),
        unordered: Sequence[str] = (),
        num_bins: int = 10,
    ) -> FeatureBinner:
        """Fit all continuous features together, and all categorical features of the same type together."""
        bins = (
            EqualFrequencyBins.fit(df, continuous, num_bins)
            if continuous
            else EqualFrequencyBins({})
        )
        encoders = [
            DictionaryEncoder.fit(df, names)
            for names in group_columns_by_type(df, [*ordered, *unordered])
        ]
        return cls(bins, encoders, ordered, unordered)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> FeatureBinner:
        """Load a binner that ``write`` saved to ``path``."""
        metadata = json.loads(spark.read.text(f"{path}/binner.json").first().value)
        bins = {
            name: [Bin(**fields) for fields in feature_bins]
            for name, feature_bins in metadata["bins"].items()
        }
        encoders = [
            DictionaryEncoder(features, spark.read.parquet(f"{path}/dictionary-{i}"))
            for i, features in enumerate(metadata["dictionaries"])
        ]
        return cls(
            EqualFrequencyBins(bins),
            encoders,
            metadata["ordered"],
            metadata["unordered"],
        )

    def write(self, path: str) -> None:
        """Save the binner to a new directory, with the bins as JSON and each dictionary as Parquet."""
        for i, encoder in enumerate(self.dictionaries):
            encoder.entries.write.parquet(f"{path}/dictionary-{i}")
        features_by_kind = {"ordered": self.ordered, "unordered": self.unordered}
        metadata = (
            asdict(self.bins)
            | features_by_kind
            | {"dictionaries": [encoder.features for encoder in self.dictionaries]}
        )
        write_text(
            SparkSession.active(),
            f"{path}/binner.json",
            json.dumps(metadata, default=float),
        )

    def transform(self, df: DataFrame, masks: bool = True) -> DataFrame:
        """Add the bin columns. Null and unseen categorical values get a null bin.

        Only a feature's first 63 categories have a mask. With ``masks=False``, unordered features get their
        dictionary code instead, which has no cardinality limit.
        """
        binned_df = self.bins.transform(df)
        for encoder in self.dictionaries:
            binned_df = encoder.encode(
                binned_df, [f"{name}_bin" for name in encoder.features]
            )
        ordinal_exprs = {
            f"{name}_bin": expr(f"int({quote(f'{name}_bin')})") for name in self.ordered
        }
        mask_exprs = {
            f"{name}_bin": one_bit_mask(f"{name}_bin")
            for name in self.unordered
            if masks
        }
        return binned_df.withColumns(ordinal_exprs | mask_exprs)
