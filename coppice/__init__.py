"""Decision trees, random forests and supporting data preparation for Spark DataFrames."""

import sys

from pyspark import cloudpickle

from coppice.sources.records import records_table
from coppice.trees.learners import DecisionTree, RandomForest
from coppice.trees.model import TreeModel
from coppice.trees.scoring import predict

__all__ = ["DecisionTree", "RandomForest", "TreeModel", "predict", "records_table"]
__version__ = "0.1.0"

# Pickle the few executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
