"""A model trained on binned features, bundled with its binner so that it can score raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.preprocessing import FeatureBinner
from coppice.sources.folders import current_version_path, publish_version
from coppice.trees.learners import Learner
from coppice.trees.model import TreeModel


@dataclass(frozen=True)
class BinnedModel:
    """A fitted ``binner`` and the ``trees`` that split on its ``<feature>_bin`` columns."""

    binner: FeatureBinner
    trees: TreeModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        learner: Learner,
        label: str,
        continuous: Sequence[str] = (),
        ordered: Sequence[str] = (),
        unordered: Sequence[str] = (),
        num_bins: int = 10,
    ) -> BinnedModel:
        """Fit bins for each feature type, then train on the binned features."""
        binner = FeatureBinner.fit(df, continuous, ordered, unordered, num_bins)
        bin_cols, unordered_cols = (
            [f"{name}_bin" for name in names]
            for names in ([*continuous, *ordered, *unordered], unordered)
        )
        return cls(
            binner,
            learner.fit(
                binner.transform(df, masks=False),
                bin_cols,
                label,
                unordered=unordered_cols,
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BinnedModel:
        """Load the latest published model from a folder."""
        version_path = current_version_path(spark, folder)
        if version_path is None:
            raise FileNotFoundError(f"no model has been published in {folder}")
        trees = TreeModel.from_nodes(spark.read.parquet(f"{version_path}/nodes"))
        return cls(FeatureBinner.read(spark, f"{version_path}/bins"), trees)

    def save(self, folder: str) -> None:
        """Publish the bins and trees as one version, so readers always load both from the same run."""

        def write_model(version_path: str) -> None:
            self.trees.nodes.write.parquet(f"{version_path}/nodes")
            self.binner.write(f"{version_path}/bins")

        publish_version(self.trees.nodes.sparkSession, folder, write_model)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the bin columns that ``trees`` split on, so raw rows can be scored with ``coppice.trees.scoring``."""
        return self.binner.transform(df, masks=False)
