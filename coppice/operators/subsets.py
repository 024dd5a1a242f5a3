"""Subset splits for unordered categorical features.

A feature's categories are indexed from 0 in code point order, and a subset is encoded as a bitmask of those
indices. Categories in the subset go left and all others, including null, go right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr

from coppice.functions.columns import feature_name, sum_sql
from coppice.functions.impurity import with_split_scores
from coppice.operators.classes import (
    class_count_exprs,
    count_column_names,
    distinct_classes,
    with_class_no,
)
from coppice.operators.thresholds import best_candidates
from coppice.plans.bounded import from_arrow
from coppice.plans.lineage import materialize
from coppice.plans.long_form import melt
from coppice.plans.running import (
    running_column_names,
    running_totals,
    total_column_names,
)

# Each additional category doubles the number of subsets. Above this limit, use ``best_subset_by_centroid``.
MAX_ENUMERATED_CATEGORIES = 30

_MASKS_PER_CHUNK = 256


def category_subsets(
    rows: DataFrame, features: Sequence[str], skip_above: int | None = None
) -> DataFrame:
    """Enumerate every non-empty category subset of each feature, with its ``mask`` and ``n_rows``.

    Features with more than ``skip_above`` categories are skipped. Raises a ValueError naming the feature if
    a remaining one exceeds ``MAX_ENUMERATED_CATEGORIES``.
    """
    counts = (
        melt(rows, features, as_type="string")
        .groupBy("feature_no", "value")
        .agg(expr("count(*) as n"))
    )
    return _enumerate_subset_masks(
        _group_counts_by_feature(counts, features, ["n"], skip_above), ["n"]
    ).select(feature_name(features), "mask", "categories", expr("left_n as n_rows"))


def best_subset(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    criterion: str = "gini",
    classes: Sequence | None = None,
    skip_above: int | None = None,
) -> DataFrame:
    """Return each feature's highest-gain subset among its ``category_subsets``, breaking ties by lowest mask."""
    counts, cols = _category_counts(rows, features, label, classes)
    subsets = _enumerate_subset_masks(
        _group_counts_by_feature(counts, features, cols, skip_above), cols
    )
    scored = with_split_scores(
        subsets, [f"left_{name}" for name in cols], total_column_names(cols), criterion
    )
    candidates = scored.select(
        "feature_no", "mask", "categories", "n_left", "n_right", "gain"
    )
    return best_candidates(candidates, ["feature_no"], ["mask"]).select(
        feature_name(features), "mask", "categories", "n_left", "n_right", "gain"
    )


def best_subset_by_centroid(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    criterion: str = "gini",
    classes: Sequence | None = None,
) -> DataFrame:
    """Find the best split of each feature's categories sorted by centroid, with no cardinality limit.

    With two classes, categories are sorted by the rate of the second class, which yields the optimal subset
    (Breiman et al., 1984). With more classes, a heuristic sorts by each class's rate and takes the best split
    across all orderings. Ties are broken by the earlier class, then by the shorter category list.
    """
    counts, count_cols = _category_counts(rows, features, label, classes)
    ordering_sql = ", ".join(count_cols if len(count_cols) > 2 else count_cols[-1:])
    centroids = counts.selectExpr(
        "*", f"posexplode(array({ordering_sql})) as (order_no, n_ordering)"
    ).selectExpr(
        "*", f"if(value is null, null, n_ordering / {sum_sql(count_cols)}) as centroid"
    )
    group_cols = ["feature_no", "order_no"]
    prefix_sums = running_totals(
        centroids, group_cols, [asc_nulls_last("centroid"), "value"], count_cols
    )

    scored = with_split_scores(
        prefix_sums,
        running_column_names(count_cols),
        total_column_names(count_cols),
        criterion,
    )
    candidates = scored.selectExpr(
        *group_cols,
        "struct(centroid, value) as last_listed",
        "n_left",
        "n_right",
        "gain",
    )
    best_per_feature = broadcast(
        best_candidates(candidates, ["feature_no"], ["order_no", "last_listed"])
    )
    return (
        prefix_sums.select(*group_cols, "centroid", "value")
        .join(best_per_feature, group_cols)
        .filter("value is not null and struct(centroid, value) <= last_listed")
        .groupBy("feature_no", "n_left", "n_right", "gain")
        .agg(expr("sort_array(collect_list(value)) as categories"))
        .select(feature_name(features), "categories", "n_left", "n_right", "gain")
    )


def _category_counts(
    rows: DataFrame, features: Sequence[str], label: str, classes: Sequence | None
) -> tuple[DataFrame, list[str]]:
    classes = distinct_classes(rows, label) if classes is None else classes
    melted = melt(
        with_class_no(rows, label, classes), features, ["class_no"], as_type="string"
    )
    return melted.groupBy("feature_no", "value").agg(
        *class_count_exprs(len(classes))
    ), count_column_names(len(classes))


def _group_counts_by_feature(
    counts: DataFrame,
    features: Sequence[str],
    count_cols: Sequence[str],
    skip_above: int | None,
) -> DataFrame:
    """Aggregate to one row per feature, with its totals and an ``entries`` array of counts sorted by category."""
    counts = materialize(counts)
    stats = counts.groupBy("feature_no").agg(
        expr("count(value) as n_categories"),
        *(expr(f"sum({name}) as total_{name}") for name in count_cols),
    )
    stats = (
        stats if skip_above is None else stats.filter(col("n_categories") <= skip_above)
    ).toArrow()
    for row in stats.to_pylist():
        if row["n_categories"] > MAX_ENUMERATED_CATEGORIES:
            raise ValueError(
                f"{features[row['feature_no']]} has {row['n_categories']:,} categories, too many to try all "
                f"subsets (at most {MAX_ENUMERATED_CATEGORIES}); use best_subset_by_centroid"
            )
    feature_totals = broadcast(from_arrow(counts.sparkSession, stats))
    entry_sql = f"if(value is null, null, struct(value, {', '.join(count_cols)}))"
    return (
        counts.join(feature_totals, "feature_no")
        .groupBy("feature_no", *total_column_names(count_cols))
        .agg(expr(f"sort_array(collect_list({entry_sql})) as entries"))
    )


def _enumerate_subset_masks(
    feature_counts: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per feature and non-empty ``mask``, with its ``categories`` and their ``left_<col>`` sums.

    Masks with the same high bits form a chunk, and chunks are distributed across tasks. A mask's sums are its
    high-bit sums, computed once per chunk, plus its low-bit sums, computed once per feature.
    """

    def masked_sums_sql(mask: str) -> str:
        masked_counts = (
            f"transform(entries.{name}, (n, bit) -> n * getbit({mask}, bit))"
            for name in count_cols
        )
        return f"array({', '.join(f'aggregate({counts}, 0L, (a, b) -> a + b)' for counts in masked_counts)})"

    max_mask = "shiftleft(1L, size(entries)) - 1"
    low_masks = f"sequence(0L, least({max_mask}, {_MASKS_PER_CHUNK - 1}))"
    return (
        feature_counts.selectExpr(
            "*",
            f"transform({low_masks}, low -> {masked_sums_sql('low')}) as all_low_sums",
        )
        .selectExpr(
            "*", f"explode(sequence(0L, {max_mask}, {_MASKS_PER_CHUNK}L)) as high"
        )
        .repartition(
            feature_counts.sparkSession.sparkContext.defaultParallelism,
            "feature_no",
            "high",
        )
        .selectExpr(
            "*", "entries.value as known", f"{masked_sums_sql('high')} as high_sums"
        )
        .selectExpr("*", "posexplode(all_low_sums) as (low, low_sums)")
        .filter("high + low > 0")
        .selectExpr(
            "feature_no",
            "high + low as mask",
            "filter(known, (category, bit) -> getbit(high + low, bit) = 1) as categories",
            *(
                f"high_sums[{i}] + low_sums[{i}] as left_{name}"
                for i, name in enumerate(count_cols)
            ),
            *total_column_names(count_cols),
        )
    )
