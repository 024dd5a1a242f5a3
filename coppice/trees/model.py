"""Decision trees and forests represented as node tables.

A node table has one row per node: ``tree_no``, ``node_no``, ``feature``, ``threshold``, ``categories`` and
``prediction``. The root is node 1 and the children of node ``i`` are ``2i`` and ``2i + 1``. A row goes left if
its value is at most the threshold or, when the threshold is null, is one of the categories. All other values,
including null and NaN, go right. A null feature marks a leaf. A single tree is stored as a one-tree forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from coppice.functions.columns import array_literal, get_column_type
from coppice.operators.classes import MAX_CLASSES
from coppice.plans.bounded import collect_or_raise, from_arrow
from coppice.sources.folders import publish_table
from coppice.sources.tables import load_table

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "feature",
    "threshold",
    "categories",
    "prediction",
)
NODE_KEY = ["tree_no", "node_no"]
NODE_ORDER = [(key, "ascending") for key in NODE_KEY]
DEPTH_SQL = "(length(bin(node_no)) - 1)"

# Models up to this size are sent to every task. Larger models stay distributed and are applied with joins.
MAX_HELD_BYTES = 128 * 2**20
MAX_TREES = 100_000
MAX_FEATURES = 10_000

_MODEL_SIZE_SQL = "sum(64 + octet_length(concat_ws('....', feature, string(prediction), categories))) as n_bytes"


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A node table, with a sorted in-memory copy in ``held`` if the model is small enough."""

    nodes: DataFrame
    held: pa.Table | None

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> TreeModel:
        """Build a model from a node table, checking its estimated size before collecting it to the driver."""
        n_bytes = nodes.agg(expr(_MODEL_SIZE_SQL)).first()[0] or 0
        return cls(
            nodes,
            (
                nodes.select(*NODE_COLUMNS).toArrow().sort_by(NODE_ORDER)
                if n_bytes <= MAX_HELD_BYTES
                else None
            ),
        )

    @classmethod
    def in_batches(cls, nodes: DataFrame, size: int) -> Iterator[dict[str, TreeModel]]:
        """Yield batches of models keyed by ``model_name``, collecting as many per batch as fit the memory limit."""
        model_sizes = (
            nodes.groupBy("model_name")
            .agg(expr(_MODEL_SIZE_SQL))
            .orderBy("n_bytes", "model_name")
        )
        for batch in batched(model_sizes.toLocalIterator(), size):
            names, n_bytes = zip(*batch)
            names_to_collect = [
                name
                for name, total_bytes in zip(names, accumulate(n_bytes))
                if total_bytes <= MAX_HELD_BYTES
            ]
            collected = (
                nodes.filter(col("model_name").isin(names_to_collect))
                .select("model_name", *NODE_COLUMNS)
                .toArrow()
            )
            yield {
                name: cls(
                    nodes.filter(col("model_name") == name).drop("model_name"),
                    collected.filter(pc.field("model_name") == name)
                    .select(NODE_COLUMNS)
                    .sort_by(NODE_ORDER)
                    or None,
                )
                for name in names
            }

    @classmethod
    def from_table(cls, spark: SparkSession, nodes: pa.Table) -> TreeModel:
        """Build a model from an Arrow node table that is already sorted."""
        return cls(from_arrow(spark, nodes), nodes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        """Load the latest model saved in ``folder``."""
        return cls.from_nodes(load_table(spark, folder))

    def save(self, folder: str) -> DataFrame:
        """Publish the node table to ``folder`` and return the stored table."""
        return publish_table(
            self.nodes if self.held is None else self.nodes.coalesce(1), folder
        )

    def joinable_nodes(self) -> DataFrame:
        """Return the node table for use in joins, with a broadcast hint if the model fits in memory."""
        nodes = self.nodes.select(*NODE_COLUMNS)
        return nodes if self.held is None else broadcast(nodes)

    def class_array(self) -> Column:
        """Return ``classes`` as an array literal of the label's type."""
        return array_literal(self.classes, get_column_type(self.nodes, "prediction"))

    @cached_property
    def tree_nos(self) -> list[int]:
        """The tree numbers, in voting order."""
        return self._distinct("tree_no", MAX_TREES, "trees")

    @cached_property
    def classes(self) -> list:
        """The labels that the model can predict, in ascending order."""
        return self._distinct("prediction", MAX_CLASSES, "classes")

    @cached_property
    def numeric_features(self) -> list[str]:
        """The feature columns used in threshold splits."""
        return self._distinct("feature", MAX_FEATURES, "features", having="threshold")

    @cached_property
    def text_features(self) -> list[str]:
        """The feature columns used in categorical splits."""
        return self._distinct("feature", MAX_FEATURES, "features", having="categories")

    def _distinct(
        self, column: str, limit: int, description: str, having: str = "node_no"
    ) -> list:
        """Return the sorted distinct non-null values of ``column`` for nodes whose ``having`` column is not null."""
        if self.held is None:
            distinct_df = (
                self.nodes.dropna(subset=[column, having]).select(column).distinct()
            )
            values = collect_or_raise(distinct_df, limit, description)[column]
        else:
            values = (
                self.held[column]
                .filter(self.held[having].is_valid())
                .unique()
                .drop_null()
            )
        return sorted(values.to_pylist())
