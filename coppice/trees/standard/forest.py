"""The random forest estimator and its model, which extends the MLlib model with batch scoring."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from coppice.plans.bounded import from_arrow, create_local_dataframe
from coppice.plans.lineage import new_scratch_path
from coppice.sources.folders import hadoop_path, write_text
from coppice.trees.arrays import to_list_array, to_matrix
from coppice.trees.routing import Router
from coppice.trees.standard.blocks import bagged_blocks
from coppice.trees.standard.growth import Node, gini, grow_forest, build_router

_SUPPORTED_PARAMS = {"numTrees", "maxDepth", "maxBins", "seed", "maxMemoryInMB"}

# Bins are stored in one signed byte, and classes in two.
_MAX_BINS = 127
_MAX_CLASSES = 2**15

_MLLIB_SPLIT_TYPE = pa.struct(
    {
        "featureIndex": pa.int32(),
        "leftCategoriesOrThreshold": pa.list_(pa.float64()),
        "numCategories": pa.int32(),
    }
)


class PackedForestClassifier(RandomForestClassifier):
    """A ``RandomForestClassifier`` that fits an identical model while caching a fifth of the bytes.

    MLlib caches four objects per row. Once they spill to disk, each of its many passes has to deserialize them.
    Packed training supports Gini forests on continuous features with the number of classes in the label metadata,
    and any number of trees, depth, seed and task memory. Other settings fall back to MLlib's training.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        n_classes = self._packed_classes(dataset)
        if n_classes is None:
            return super()._fit(dataset)
        n_trees = self.getNumTrees()
        seed = self.getSeed()
        max_memory_bytes = self.getMaxMemoryInMB() * 2**20
        with bagged_blocks(dataset, n_trees, self.getMaxBins(), seed) as (
            blocks,
            thresholds,
        ):
            n_bins = np.array([len(edges) + 1 for edges in thresholds])
            unpruned_trees = grow_forest(
                blocks,
                n_bins,
                n_classes,
                n_trees,
                self.getMaxDepth(),
                max_memory_bytes,
                seed,
            )
        trees = [_prune_redundant_splits(tree) for tree in unpruned_trees]
        mllib_model = self._as_model(dataset.sparkSession, trees, thresholds)
        model = PackedForestModel(
            mllib_model._java_obj.copy(self._empty_java_param_map())
        )
        model.voters = [_build_tree_predictor(tree, thresholds) for tree in trees]
        return self._copyValues(model)

    def _packed_classes(self, dataset: DataFrame) -> int | None:
        """Return the number of classes, or None if packed training is unsupported. MLlib validates params either way."""
        self._transfer_params_to_java()
        non_default_params = {
            param.name
            for param, value in self._paramMap.items()
            if value != self._defaultParamMap.get(param)
        }
        if (
            non_default_params - _SUPPORTED_PARAMS
            or self.getMaxBins() > _MAX_BINS
            or dataset.schema["features"].metadata
        ):
            return None
        n_classes = (
            dataset.schema["label"].metadata.get("ml_attr", {}).get("num_vals", 0)
        )
        return n_classes if 2 <= n_classes <= _MAX_CLASSES else None

    def _as_model(
        self,
        spark: SparkSession,
        trees: Sequence[Sequence[Node]],
        thresholds: Sequence[np.ndarray],
    ) -> RandomForestClassificationModel:
        """Build an MLlib model via a scratch directory, since MLlib only accepts prebuilt trees as a saved model."""

        def build_metadata(class_name: str, uid: str, **param_map: int) -> str:
            base_metadata = {
                "uid": uid,
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
            }
            dimensions = {
                "numFeatures": len(thresholds),
                "numClasses": len(trees[0][0].counts),
                "numTrees": len(trees),
            }
            param_map |= {
                "maxDepth": self.getMaxDepth(),
                "maxBins": self.getMaxBins(),
                "seed": self.getSeed(),
            }
            params = {
                "paramMap": param_map,
                "defaultParamMap": {"impurity": self.getImpurity()},
            }
            return json.dumps(
                {
                    "class": f"org.apache.spark.ml.classification.{class_name}",
                    **base_metadata,
                    **dimensions,
                    **params,
                }
            )

        nodes = pa.concat_tables(
            _to_mllib_nodes(tree_no, tree, thresholds)
            for tree_no, tree in enumerate(trees)
        )
        tree_metadata = [
            (
                tree_no,
                build_metadata("DecisionTreeClassificationModel", f"dtc_{tree_no}"),
                1.0,
            )
            for tree_no in range(len(trees))
        ]
        tables = {
            "data": from_arrow(spark, nodes.combine_chunks()),
            "treesMetadata": create_local_dataframe(
                spark, tree_metadata, "treeID int, metadata string, weights double"
            ).coalesce(1),
        }
        model_dir = new_scratch_path(spark, "forest")
        try:
            forest_metadata = build_metadata(
                "RandomForestClassificationModel", self.uid, numTrees=len(trees)
            )
            write_text(
                spark, f"{model_dir}/metadata/part-00000", forest_metadata + "\n"
            )
            for name, df in tables.items():
                df.write.parquet(f"{model_dir}/{name}")
            return RandomForestClassificationModel.load(model_dir)
        finally:
            path, fs = hadoop_path(spark, model_dir)
            fs.delete(path, True)


class PackedForestModel(RandomForestClassificationModel):
    """A forest model whose ``voters`` hold each tree's router and per-node class probabilities.

    When only probabilities are requested, each batch is scored one tree at a time, which keeps that tree in the
    CPU cache. Probabilities are summed in the same order as in MLlib, so the results are bitwise identical.
    """

    voters: Sequence[tuple[Router, np.ndarray]] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        other_output_col = (
            self.getPredictionCol() or self.getRawPredictionCol() or self.getLeafCol()
        )
        if other_output_col or not self.getProbabilityCol() or not self.voters:
            return super()._transform(dataset)
        predictors = self.voters
        n_features = self.numFeatures
        n_classes = self.numClasses

        def predict_probabilities(features: pa.Array) -> pa.Array:
            matrix = to_matrix(pc.list_slice(features, 0, n_features), n_features)
            rows = np.arange(len(matrix))
            votes = np.zeros((len(matrix), n_classes))
            for router, node_probabilities in predictors:
                votes += node_probabilities.take(
                    router.descend(matrix, rows, 0), axis=0
                )
            if not votes.any(axis=1).all():
                raise ValueError("no tree of the forest was given a training row")
            return to_list_array(votes / votes.cumsum(axis=1)[:, -1:])

        probabilities = arrow_udf(predict_probabilities, "array<double>")(
            vector_to_array(self.getFeaturesCol())
        )
        return dataset.withColumn(
            self.getProbabilityCol(), array_to_vector(probabilities)
        )


def _prune_redundant_splits(tree: Sequence[Node]) -> list[Node]:
    """Collapse each subtree whose leaves all predict the same class into a single leaf."""
    subtree_class = np.array([node.counts for node in tree]).argmax(axis=1).tolist()
    for node in reversed(tree):
        if not node.is_leaf:
            subtree_class[node.position] = (
                subtree_class[node.right]
                if subtree_class[node.right] == subtree_class[node.right - 1]
                else None
            )

    queue, pruned_tree = [tree[0]], []
    for position, node in enumerate(queue):
        if subtree_class[node.position] is None:
            queue += tree[node.right - 1 : node.right + 1]
            pruned_tree.append(replace(node, position=position, right=len(queue) - 1))
        else:
            pruned_tree.append(Node(position, position, node.depth, node.counts))
    return pruned_tree


def _build_tree_predictor(
    tree: Sequence[Node], thresholds: Sequence[np.ndarray]
) -> tuple[Router, np.ndarray]:
    """Return a tree's router over raw feature values and its per-node class probabilities."""
    node_thresholds = [
        np.nan if node.is_leaf else thresholds[node.feature_no][node.last_bin]
        for node in tree
    ]
    counts = np.array([node.counts for node in tree])
    return build_router(
        tree, np.array(node_thresholds), tree[-1].depth
    ), counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _to_mllib_nodes(
    tree_no: int, tree: Sequence[Node], thresholds: Sequence[np.ndarray]
) -> pa.Table:
    """Convert a tree to a node table in MLlib's saved model format."""
    counts = np.array([node.counts for node in tree])
    splits = [
        (
            (-1, [], -1)
            if node.is_leaf
            else (node.feature_no, [thresholds[node.feature_no][node.last_bin]], -1)
        )
        for node in tree
    ]
    fields = {
        "id": np.arange(len(tree), dtype=np.int32),
        "prediction": counts.argmax(axis=1).astype(float),
        "impurity": gini(counts.T),
        "impurityStats": to_list_array(counts.astype(float)),
        "rawCount": counts.sum(axis=1),
        "gain": [node.gain for node in tree],
        "leftChild": np.int32(
            [-1 if node.is_leaf else node.right - 1 for node in tree]
        ),
        "rightChild": np.int32([-1 if node.is_leaf else node.right for node in tree]),
        "split": pa.array(splits, _MLLIB_SPLIT_TYPE),
    }
    return pa.table(
        {
            "treeID": np.int32([tree_no] * len(tree)),
            "nodeData": pa.table(fields).to_struct_array(),
        }
    )
