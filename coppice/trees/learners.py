"""Decision tree and hard-voting random forest classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coppice.functions.columns import quote, require_columns
from coppice.functions.draws import DEFAULT_SEED, Bootstrap, Folds
from coppice.operators.sampling import sample_subspaces
from coppice.plans.copies import number_copies
from coppice.trees.growth import TreeGrower, TreeLimits
from coppice.trees.model import MAX_FEATURES, MAX_TREES, TreeModel
from coppice.trees.search.examples import TreePlan, packed_examples


@dataclass(frozen=True, kw_only=True)
class Learner(TreeLimits, ABC):
    """Base class for tree and forest learners.

    By default, every observed value is a candidate threshold. Setting ``max_bins`` restricts candidates to the
    maximum of each equal-frequency bin, which takes one pass over the data per level instead of two.
    """

    max_bins: int | None = None

    @abstractmethod
    def fit(
        self,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str = "label",
        *,
        unordered: Sequence[str] = (),
    ) -> TreeModel:
        """Train on the rows with a non-null label.

        String features and those listed in ``unordered`` are treated as categorical; all others split on thresholds.
        """

    def fit_vectors(
        self, df: DataFrame, vector_col: str, label_col: str = "label"
    ) -> TreeModel:
        """Train on an array column. Features are named by their array index, as in ``expand_vector``."""
        labelled_df = df.filter(
            f"{quote(vector_col)} is not null and {quote(label_col)} is not null"
        )
        n_features = (
            labelled_df.agg(expr(f"max(size({quote(vector_col)}))")).first()[0] or 1
        )
        if n_features > MAX_FEATURES:
            raise ValueError(
                f"vectors may have up to {MAX_FEATURES:,} positions, not {n_features:,}"
            )
        return self.fit(
            expand_vector(labelled_df, vector_col, n_features),
            [str(i) for i in range(n_features)],
            label_col,
        )

    def fit_plans(
        self,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        plans: Sequence[TreePlan],
        unordered: Sequence[str] = (),
        bootstrap: Bootstrap | Folds | None = None,
    ) -> TreeModel:
        """Train one tree per plan, sharing the same passes over the data."""
        with packed_examples(
            df,
            feature_cols,
            label_col,
            plans,
            unordered=unordered,
            max_bins=self.max_bins,
            bootstrap=bootstrap,
        ) as examples:
            return TreeModel.from_table(
                df.sparkSession,
                TreeGrower(examples, plans, self.split_rule()).grow(self),
            )


@dataclass(frozen=True, kw_only=True)
class DecisionTree(Learner):
    """A greedy classification tree with binary splits, trained on all rows and features."""

    def fit(
        self,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str = "label",
        *,
        unordered: Sequence[str] = (),
    ) -> TreeModel:
        return self.fit_plans(
            df, feature_cols, label_col, [TreePlan(range(len(feature_cols)))], unordered
        )


@dataclass(frozen=True, kw_only=True)
class RandomForest(Learner):
    """An ensemble of trees, each trained on its own bootstrap sample and feature subset.

    Unlike in MLlib, the subset is sampled once per tree, and the forest predicts by a plurality of hard votes.
    """

    num_trees: int = 10
    subsample_size: float = 0.8
    feature_subset_strategy: str | int = "auto"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 1 <= self.num_trees <= MAX_TREES:
            raise ValueError(
                f"num_trees must lie between 1 and {MAX_TREES:,}, not {self.num_trees}"
            )

    def fit(
        self,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str = "label",
        *,
        unordered: Sequence[str] = (),
        key: Sequence[str] | None = None,
    ) -> TreeModel:
        """Train on the rows with a non-null label. The result is deterministic for any row order or partitioning.

        Sampling is based on ``key``, which should uniquely identify each row. Without one, a row is identified by
        its values and its index among duplicate rows, which requires a shuffle.
        """
        if key is None:
            training_cols = [*feature_cols, label_col]
            require_columns(df, training_cols, "training")
            df = number_copies(df.select(*map(quote, training_cols)))
            key = [*training_cols, "copy_no"]
        plans = self.tree_plans(df.sparkSession, len(feature_cols))
        return self.fit_plans(
            df, feature_cols, label_col, plans, unordered, self.bootstrap(key)
        )

    def bootstrap(self, key: Sequence[str]) -> Bootstrap:
        """Return the bootstrap sampler for rows identified by ``key``. Tree ``t`` trains on sample ``t``."""
        return Bootstrap(key, self.subsample_size, self.seed)

    def tree_plans(self, spark: SparkSession, n_features: int) -> list[TreePlan]:
        """Return one plan per tree, with its feature subset and bootstrap sample number."""
        subspaces_df = sample_subspaces(
            spark, n_features, self.num_trees, self.feature_subset_strategy, self.seed
        )
        return [
            TreePlan(feature_nos, tree_no)
            for tree_no, feature_nos in sorted(subspaces_df.collect())
        ]


def expand_vector(df: DataFrame, vector_col: str, n_features: int) -> DataFrame:
    """Add the first ``n_features`` array elements as columns "0", "1" and so on, padding short arrays with nulls."""
    return df.selectExpr(
        "*", *(f"get({quote(vector_col)}, {i}) as `{i}`" for i in range(n_features))
    )
