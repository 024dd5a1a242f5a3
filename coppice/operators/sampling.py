"""Seeded, shuffle-free train/test splits, bootstrap samples and feature subsets.

Rows with the same key get the same random draw. To sample duplicate rows independently, number them with
``coppice.plans.copies`` and add that number to the key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from coppice.functions.columns import quote
from coppice.functions.draws import DEFAULT_SEED, Bootstrap, uniform_draw


def with_subset(
    df: DataFrame,
    key_cols: Sequence[str],
    train_share: float = 0.7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``subset`` column that is "train" with probability ``train_share`` and "test" otherwise."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    return df.withColumn(
        "subset",
        when(uniform_draw(key_cols, seed) < train_share, "train").otherwise("test"),
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into train and test sets by its ``subset`` column."""
    return df.filter("subset = 'train'").drop("subset"), df.filter(
        "subset = 'test'"
    ).drop("subset")


def bootstrap_samples(df: DataFrame, bootstrap: Bootstrap, num_trees: int) -> DataFrame:
    """Sample with replacement, returning each sampled row once per ``tree_no`` with its count in ``copies``.

    The samples match those used to train a forest with the same key, fraction and seed.
    """
    return (
        df.selectExpr("*", f"{bootstrap.row_hash_sql} as _hash")
        .selectExpr(
            "*",
            f"posexplode({bootstrap.draws_sql('_hash', range(num_trees))}) as (tree_no, _draw)",
        )
        .selectExpr(
            *map(quote, df.columns),
            "tree_no",
            f"{bootstrap.copies_sql('_draw')} as copies",
        )
        .filter("copies > 0")
    )


def subspace_size(strategy: str | int, n_features: int) -> int:
    """Return the feature count per tree for "auto"/"sqrt", "log2" or an integer. Other names select all features."""
    if isinstance(strategy, int) or strategy.isdecimal():
        if not 1 <= int(strategy) <= n_features:
            raise ValueError(
                f"a tree can get 1 to {n_features} features, not {strategy}"
            )
        return int(strategy)
    sizes = {
        "auto": math.isqrt(n_features),
        "sqrt": math.isqrt(n_features),
        "log2": n_features.bit_length() - 1,
    }
    return max(1, sizes.get(strategy, n_features))


def sample_subspaces(
    spark: SparkSession,
    n_features: int,
    num_trees: int,
    strategy: str | int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample candidate features without replacement, returning ascending ``feature_nos`` per ``tree_no``."""
    size = subspace_size(strategy, n_features)
    permutation_sql = (
        f"sort_array(transform(sequence(0, {n_features - 1}),"
        f" number -> struct(xxhash64({int(seed)}L, id, number) as draw, number as feature_no)))"
    )
    return spark.range(
        num_trees, numPartitions=1 + num_trees * n_features // 1_000_000
    ).selectExpr(
        "int(id) as tree_no",
        f"sort_array(slice({permutation_sql}.feature_no, 1, {size})) as feature_nos",
    )
