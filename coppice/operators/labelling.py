"""Join features and labels into one labelled table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coppice.functions.columns import feature_vector, quote
from coppice.plans.copies import count_copies
from coppice.plans.joins import lookup_join, find_unmatched_entries


def project_features(df: DataFrame, target: str | None = None) -> DataFrame:
    """Move the target column to the end and rename it ``label``. The target defaults to the last column."""
    target = target or df.columns[-1]
    return df.selectExpr(
        *(quote(name) for name in df.columns if name != target),
        f"{quote(target)} as label",
    )


def attach_labels(
    features_df: DataFrame,
    labels_df: DataFrame,
    join_key: str,
    target: str,
    how: str = "left",
) -> DataFrame:
    """Join ``target`` onto each feature row as ``label``. ``labels_df`` must have at most one row per key.

    ``inner`` keeps the feature rows with a matching label row, ``left`` keeps all feature rows, and ``full`` also
    keeps unmatched labels. A skewed key can be split in a left join but not in a full outer join, so ``full`` is
    implemented as the union of a left join and the unmatched labels.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"how must be 'inner', 'left' or 'full', not {how!r}")
    targets_df = project_features(labels_df.select(quote(join_key), quote(target)))
    if how != "full":
        return lookup_join(features_df, targets_df, join_key, how)
    unmatched_df = find_unmatched_entries(targets_df, features_df, join_key)
    return lookup_join(features_df, targets_df, join_key).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def label_coverage(
    features_df: DataFrame,
    labels_df: DataFrame,
    join_key: str,
    target: str,
    by: Sequence[str],
) -> DataFrame:
    """Report label coverage for each group of feature rows.

    ``n_rows`` counts feature rows. ``n_labelled``, ``n_blank`` and ``n_unlabelled`` count distinct keys with
    a label, a null label and no label row, respectively. ``n_orphans`` counts labels with no matching feature
    row, which are reported in the null group.
    """
    key_counts = count_copies(
        features_df.select(quote(join_key), *map(quote, by)), [join_key, *by]
    )
    label_flags = labels_df.selectExpr(
        quote(join_key), f"{quote(target)} is not null as known"
    )
    return (
        key_counts.join(label_flags, join_key, "full")
        .groupBy(*map(quote, by))
        .agg(
            expr("coalesce(sum(copies), 0) as n_rows"),
            expr("count_if(copies is not null and known) as n_labelled"),
            expr("count_if(copies is not null and not known) as n_blank"),
            expr("count_if(known is null) as n_unlabelled"),
            expr("count_if(copies is null) as n_orphans"),
        )
    )


def assemble_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace numeric feature columns with a ``features`` array, filling null and NaN with 0."""
    passthrough_cols = [quote(name) for name in df.columns if name not in features]
    return df.select(*passthrough_cols, feature_vector(features).alias("features"))


def take_ordered(df: DataFrame, order_cols: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order. Each task keeps only its top rows, avoiding a global sort."""
    return df.orderBy(*map(quote, order_cols)).limit(limit)
