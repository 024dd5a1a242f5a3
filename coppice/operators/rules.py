"""Apply and score a table of candidate split rules.

A rule has a ``rule_id``, a ``feature``, and a ``threshold`` or a list of ``categories``. Rows are pre-aggregated
by feature value before the rules are applied, so the cost scales with rows plus rules, not their product.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lit,
)

from coppice.functions.columns import array_literal
from coppice.functions.impurity import (
    CRITERIA,
    validate_criterion,
    rounded_gain_sql,
    with_split_scores,
)
from coppice.operators.classes import (
    class_count_exprs,
    count_column_names,
    distinct_classes,
    with_class_no,
)
from coppice.operators.partition import Split
from coppice.operators.thresholds import best_candidates
from coppice.plans.bounded import collect_if_small, create_local_dataframe
from coppice.plans.lineage import materialize
from coppice.plans.long_form import melt, with_interval
from coppice.plans.running import running_totals, total_column_names

_SCORE_COLUMNS = (
    "n_left",
    "n_right",
    "left_impurity",
    "right_impurity",
    "decrease",
    "split_info",
    "gain",
)


@dataclass(frozen=True)
class SplitRules:
    """Candidate splits for a DataFrame with the given numeric and text features.

    A rule is usable if it has a threshold and references a numeric feature, or has only categories and
    references a text feature.
    """

    rules: DataFrame
    numeric: Sequence[str]
    text: Sequence[str]

    @classmethod
    def from_splits(
        cls,
        spark: SparkSession,
        splits: Sequence[Split],
        min_instances: int = 1,
        min_gain: float = 0.0,
    ) -> SplitRules:
        """Build rules from in-memory splits, using each split's index as its ``rule_id``."""
        records = [
            (
                rule_id,
                split.feature,
                split.threshold,
                None if split.threshold is not None else list(split.categories),
            )
            for rule_id, split in enumerate(splits)
        ]
        rules = create_local_dataframe(
            spark,
            records,
            "rule_id int, feature string, threshold double, categories array<string>",
        )
        return cls(
            rules.withColumns(
                {"min_instances": lit(min_instances), "min_gain": lit(min_gain)}
            ),
            numeric=sorted(
                {split.feature for split in splits if split.threshold is not None}
            ),
            text=sorted({split.feature for split in splits if split.threshold is None}),
        )

    def side_sizes(self, df: DataFrame) -> DataFrame:
        """Return each rule's ``usable`` flag and, if usable, ``n_left``, ``n_right`` and ``n_neither`` (nulls)."""
        agg_exprs = [expr("count(value) as known"), expr("count(*) as n")]
        sizes = self._left_and_total(df, [], agg_exprs).selectExpr(
            "rule_id",
            "left_known as n_left",
            "total_known - left_known as n_right",
            "total_n - total_known as n_neither",
        )
        return self.rules.join(sizes, "rule_id", "left").selectExpr(
            "rule_id", "n_left is not null as usable", "n_left", "n_right", "n_neither"
        )

    def scores(
        self,
        df: DataFrame,
        label: str,
        criterion: str = "gini",
        classes: Sequence | None = None,
    ) -> DataFrame:
        """Compute impurities and gain for each usable rule with two non-empty sides. Null values go right."""
        validate_criterion(criterion)
        split_counts, count_cols = self._class_sides(df, label, classes)
        return _score_rules(split_counts, count_cols, criterion)

    def valid(
        self,
        df: DataFrame,
        label: str,
        criteria: Sequence[str] = CRITERIA,
        classes: Sequence | None = None,
    ) -> DataFrame:
        """Return ``scores`` per ``criterion`` for the rules that meet their ``min_instances`` and ``min_gain``."""
        for criterion in criteria:
            validate_criterion(criterion)
        counts, count_cols = self._class_sides(df, label, classes)
        counts = materialize(counts)
        scored = (
            _score_rules(counts, count_cols, name).withColumn("criterion", lit(name))
            for name in criteria
        )
        return (
            reduce(DataFrame.unionByName, scored)
            .join(self.rules, "rule_id")
            .filter(
                f"least(n_left, n_right) >= min_instances and {rounded_gain_sql('gain')} >= min_gain"
            )
            .select("rule_id", "criterion", *_SCORE_COLUMNS)
        )

    def best(
        self,
        df: DataFrame,
        label: str,
        criterion: str = "gini",
        classes: Sequence | None = None,
    ) -> DataFrame:
        """Return the ``scores`` of the highest-gain rule per ``feature``, breaking ties by lowest ``rule_id``."""
        scored = self.rules.select("rule_id", "feature").join(
            self.scores(df, label, criterion, classes), "rule_id"
        )
        return best_candidates(scored, ["feature"], ["rule_id"])

    def _class_sides(
        self, df: DataFrame, label: str, classes: Sequence | None
    ) -> tuple[DataFrame, list[str]]:
        classes = distinct_classes(df, label) if classes is None else classes
        counts = self._left_and_total(
            with_class_no(df, label, classes),
            ["class_no"],
            class_count_exprs(len(classes)),
        )
        return counts, count_column_names(len(classes))

    def _left_and_total(
        self, df: DataFrame, id_cols: Sequence[str], aggs: Sequence
    ) -> DataFrame:
        """Compute each aggregate per usable rule, over its left side (``left_<name>``) and over all rows."""
        numeric_rules = self._naming(self.numeric).filter("threshold is not null")
        text_rules = self._naming(self.text).filter(
            "threshold is null and categories is not null"
        )
        binned_df = _round_up_to_thresholds(
            melt(df, self.numeric, id_cols, "double"), numeric_rules, len(self.numeric)
        )
        text_df = melt(df, self.text, id_cols, "string")
        return _threshold_split_counts(
            binned_df.groupBy("feature_no", "value").agg(*aggs), numeric_rules
        ).unionByName(
            _category_split_counts(
                text_df.groupBy("feature_no", "value").agg(*aggs), text_rules
            )
        )

    def _naming(self, features: Sequence[str]) -> DataFrame:
        position = array_position(array_literal(features, "string"), col("feature"))
        return self.rules.withColumn("feature_no", (position - 1).cast("int")).filter(
            "feature_no >= 0"
        )


def _score_rules(df: DataFrame, count_cols: Sequence[str], criterion: str) -> DataFrame:
    left = [f"left_{name}" for name in count_cols]
    return with_split_scores(
        df, left, total_column_names(count_cols), criterion
    ).select("rule_id", *_SCORE_COLUMNS)


def _round_up_to_thresholds(
    long_df: DataFrame, rules: DataFrame, n_features: int
) -> DataFrame:
    """Round values up to the next threshold, reducing shuffle cardinality without changing any rule's result."""
    thresholds = collect_if_small(
        rules.filter("not isnan(threshold)").select("feature_no", "threshold")
    )
    if thresholds is None:
        return long_df
    edges = [set() for _ in range(n_features)]
    for rule in thresholds.to_pylist():
        edges[rule["feature_no"]].add(rule["threshold"])
    binned_df = with_interval(
        long_df, [sorted(feature_edges) for feature_edges in edges]
    )
    return binned_df.withColumn(
        "value", expr("if(value is null or isnan(value), value, upper_edge)")
    )


def _threshold_split_counts(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute left-side counts as running totals, sorting each rule just after the values up to its threshold."""
    cols = counts.columns[2:]
    markers = rules.selectExpr(
        "feature_no",
        "threshold as value",
        "rule_id",
        *(f"0L as {name}" for name in cols),
    )
    combined_df = counts.unionByName(markers, allowMissingColumns=True)
    return (
        running_totals(
            combined_df, ["feature_no"], [asc_nulls_last("value"), "rule_id"], cols
        )
        .filter("rule_id is not null")
        .selectExpr(
            "rule_id",
            *(f"running_{name} as left_{name}" for name in cols),
            *total_column_names(cols),
        )
    )


def _category_split_counts(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each rule's categories to their counts and sum them per rule."""
    count_cols = counts.columns[2:]
    rule_categories = rules.selectExpr(
        "rule_id", "feature_no", "explode_outer(array_distinct(categories)) as value"
    )
    feature_totals = counts.groupBy("feature_no").agg(
        *(expr(f"sum({name}) as total_{name}") for name in count_cols)
    )
    return (
        rule_categories.join(counts, ["feature_no", "value"], "left")
        .groupBy("rule_id", "feature_no")
        .agg(*(expr(f"sum({name}) as left_{name}") for name in count_cols))
        .join(broadcast(feature_totals), "feature_no", "left")
        .drop("feature_no")
        .fillna(0)
    )
