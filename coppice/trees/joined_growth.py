"""Grow any number of trees by storing nodes in a DataFrame and routing rows with one join per level.

No model is held in memory, and the number of jobs depends only on the depth. The trade-off is that every level
shuffles the counts of all feature values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.functions.columns import array_literal, feature_name
from coppice.functions.impurity import class_term_sql, rounded_gain_sql
from coppice.operators.classes import class_distribution, row_counts
from coppice.operators.thresholds import best_candidates, score_thresholds, value_counts
from coppice.plans.bounded import broadcast_if_small
from coppice.plans.lineage import materialize, scratch_tables
from coppice.plans.long_form import melt
from coppice.trees.categories import best_category_split
from coppice.trees.gain import SplitRule
from coppice.trees.growth import TreeLimits
from coppice.trees.model import DEPTH_SQL
from coppice.trees.routing import goes_left_sql

_GROUP_NODE_KEY = ["_group_no", "node_no"]
_SPLIT_COLUMN_ALIASES = {
    name: f"_{name}" for name in ("feature", "threshold", "categories")
}
_CATEGORY_SPLIT_SCHEMA = (
    "_group_no long, node_no long, feature string, categories array<string>, n_left long, n_right long, "
    "decrease double, gain double"
)


def grow_by_joins(
    df: DataFrame,
    feature_cols: Sequence[str],
    string_cols: Sequence[str],
    classes: pa.Array,
    limits: TreeLimits,
) -> DataFrame:
    """Train one tree per ``_group_no`` and return the node table. Rows need a ``_label`` and a root ``node_no``."""
    numeric_cols = [name for name in feature_cols if name not in string_cols]
    rule = limits.split_rule()
    level_dfs = []
    can_split_sql = f"n_correct < n_rows and n_rows > {limits.min_instances_per_node} and depth < {limits.max_depth}"
    with scratch_tables(df.sparkSession) as checkpoint:
        while not df.isEmpty():
            nodes_df = checkpoint(_describe_nodes(df, rule.criterion))
            df = df.join(
                broadcast_if_small(
                    nodes_df.where(can_split_sql).select(_GROUP_NODE_KEY)
                ),
                _GROUP_NODE_KEY,
            )
            counts_df = checkpoint(
                value_counts(df, numeric_cols, "_label", _GROUP_NODE_KEY)
            )
            candidates_df = (
                score_thresholds(
                    counts_df, [*_GROUP_NODE_KEY, "feature_no"], rule.criterion
                )
                .select("*", feature_name(numeric_cols))
                .unionByName(
                    _category_splits(df, string_cols, classes, rule),
                    allowMissingColumns=True,
                )
                .where(f"least(n_left, n_right) >= {rule.min_child_rows}")
                .where(expr(rounded_gain_sql("gain")) > rule.min_gain)
                .withColumn(
                    "feature_no",
                    array_position(
                        array_literal(feature_cols, "string"), col("feature")
                    ),
                )
            )
            splits_df = checkpoint(
                best_candidates(
                    candidates_df, _GROUP_NODE_KEY, ["feature_no", "threshold"]
                ).drop("feature_no", "n_right")
            )
            level_dfs.append(nodes_df.join(splits_df, _GROUP_NODE_KEY, "left"))

            conditions_df = broadcast_if_small(
                splits_df.select(
                    *_GROUP_NODE_KEY, *_SPLIT_COLUMN_ALIASES
                ).withColumnsRenamed(_SPLIT_COLUMN_ALIASES)
            )
            child_no = expr(
                f"2 * node_no + if({goes_left_sql(numeric_cols, string_cols)}, 0, 1)"
            )
            df = checkpoint(
                df.join(conditions_df, _GROUP_NODE_KEY)
                .withColumn("node_no", child_no)
                .drop(*_SPLIT_COLUMN_ALIASES.values())
            )
        return materialize(reduce(DataFrame.unionByName, level_dfs))


def _describe_nodes(df: DataFrame, criterion: str) -> DataFrame:
    return (
        class_distribution(df, "_label", _GROUP_NODE_KEY)
        .groupBy(*_GROUP_NODE_KEY, expr(f"{DEPTH_SQL} as depth"))
        .agg(
            expr("min_by(_label, struct(-n_rows, _label)) as prediction"),
            expr("sum(n_rows) as n_rows"),
            expr("max(n_rows) as n_correct"),
            expr(f"sum({class_term_sql('share', criterion)}) as impurity"),
        )
    )


def _category_splits(
    df: DataFrame, string_cols: Sequence[str], classes: pa.Array, rule: SplitRule
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_CATEGORY_SPLIT_SCHEMA))

    def find_best_split(table: pa.Table) -> pa.Table:
        categories = table["value"].unique().drop_null().sort()
        if not len(categories):
            return schema.empty_table()
        # The last column holds the counts for null values.
        counts = np.zeros((len(classes), len(categories) + 1))
        codes = pc.index_in(table["value"], categories).fill_null(-1)
        counts[pc.index_in(table["_label"], classes).to_numpy(), codes.to_numpy()] = (
            table["n_rows"].to_numpy()
        )
        node_key = [table[key][0].as_py() for key in _GROUP_NODE_KEY]
        feature_col = string_cols[table["feature_no"][0].as_py()]
        total = counts.sum(axis=1)
        left_codes, gain, left = best_category_split(
            feature_col, counts[:, :-1], total, rule
        )
        child_sizes = (int(left.sum()), int((total - left).sum()))
        decrease = rule.decrease(left, total - left, total)
        split = (
            *node_key,
            feature_col,
            categories.take(left_codes).to_pylist(),
            *child_sizes,
            decrease,
            gain,
        )
        return pa.Table.from_pylist([dict(zip(schema.names, split))], schema)

    long_df = melt(df, string_cols, [*_GROUP_NODE_KEY, "_label"], as_type="string")
    return (
        row_counts(long_df, long_df.columns)
        .groupBy(*_GROUP_NODE_KEY, "feature_no")
        .applyInArrow(find_best_split, _CATEGORY_SPLIT_SCHEMA)
    )
