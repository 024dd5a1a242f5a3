"""Connected components of a graph given as an edge list.

Alternating the large-star and small-star steps of Kiveris et al. turns each component into a star rooted at its
minimum id, in roughly log(diameter) iterations. Large-star connects each node's larger neighbours to the minimum
of its neighbourhood. For small-star, edges are partitioned by their larger endpoint and each task merges its local
components. Adjacency lists are never collected, so there is no limit on node degree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from coppice.plans.lineage import materialize

_MAX_BUFFERED_BATCHES = 64


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``id`` to the minimum id of its component as ``component_id``, omitting the roots themselves."""
    edges = _merge_local_components(edge_list.toDF("id", "component_id"))
    while True:
        neighbours = edges.selectExpr(
            "stack(2, id, component_id, component_id, id) as (node, other)"
        )
        # Materializing both sides of the join below lets Spark split partitions skewed by a high-degree node.
        nodes = materialize(
            neighbours.groupBy("node").agg(
                count("*").alias("degree"), F.min("other").alias("least")
            )
        )
        if nodes.filter("least < node and degree > 1").isEmpty():
            return edges
        joined = edges.join(
            nodes.withColumnRenamed("node", "component_id"), "component_id"
        )
        edges = _merge_local_components(
            joined.selectExpr("id", "least(component_id, least) as component_id")
        )


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _merge_local_components(edges: DataFrame) -> DataFrame:
    def link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in batched(batches, _MAX_BUFFERED_BATCHES):
            ids, endpoints = np.unique(
                [column.to_numpy() for column in pa.concat_batches(buffered)],
                return_inverse=True,
            )
            root_ids = ids[find_component_roots(len(ids), *endpoints)]
            yield pa.record_batch(
                {"id": ids[ids != root_ids], "component_id": root_ids[ids != root_ids]}
            )

    return materialize(
        edges.hint("rebalance", "id").mapInArrow(
            link_to_roots, "id long, component_id long"
        )
    )
