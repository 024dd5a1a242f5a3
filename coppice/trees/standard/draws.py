"""Random sampling for a standard forest. Uses Spark's samplers so that a seed gives the same results as in MLlib."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

_SUBSETS_PER_QUERY = 2048

# Java serialization header for an int array. The array's length and elements follow it.
_JAVA_INT_ARRAY_HEADER = bytes.fromhex("757200025b494dba602676eab2a50200007870")
_MAX_BAG_HEADER = 2**16


def sample_rows_for_binning(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows used to compute a forest's bin edges."""
    if fraction >= 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, df._jdf.schema()), spark
    )


def bootstrap_bags(df: DataFrame, n_counts: int, seed: int) -> DataFrame:
    """Replace each row with a ``bag`` of its partition's next bootstrap counts, read by ``decode_bag_counts``."""
    spark = df.sparkSession
    bagged_point_class = spark._jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    default_weight_fn = getattr(bagged_point_class, "convertToBaggedRDD$default$5")()
    bagged_rdd = bagged_point_class.convertToBaggedRDD(
        df._jdf.rdd(), 1.0, n_counts, True, default_weight_fn, seed
    )
    # BaggedPoint has no SQL type, so serialize it and trim most of the buffer padding.
    encoder = spark._jvm.org.apache.spark.sql.Encoders.javaSerialization(
        bagged_point_class._java_lang_class
    )
    serialized_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
    )
    return serialized_df.selectExpr(
        f"substring(value, 1, {_MAX_BAG_HEADER + 4 * n_counts}) as bag"
    )


def decode_bag_counts(bag: bytes, n_counts: int) -> np.ndarray:
    """Decode the counts in a bag from ``bootstrap_bags``. Raise ``ValueError`` if no array has length ``n_counts``."""
    header = _JAVA_INT_ARRAY_HEADER + n_counts.to_bytes(4)
    return np.frombuffer(bag, ">i4", n_counts, bag.index(header) + len(header))


def sample_feature_subsets(
    spark: SparkSession, n_features: int, subset_size: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield a feature subset for each successive node, using reservoir sampling."""
    while subset_size == n_features:
        yield np.arange(subset_size)
    rng = spark._jvm.java.util.Random(seed)
    remaining_features = range(subset_size, n_features)
    while True:
        seeds = spark._jvm.java.util.Arrays.toString(
            rng.longs(_SUBSETS_PER_QUERY).toArray()
        )[1:-1].split(", ")
        # Literal rows form a single partition, so each seed's random sequence continues across rows.
        rand_exprs = ", ".join(f"rand({node_seed}L)" for node_seed in seeds)
        random_rows = spark.sql(
            f"select array({rand_exprs}) from values {', '.join(map(str, remaining_features))}"
        ).collect()
        subsets = np.tile(np.arange(subset_size), (len(seeds), 1))
        for feature_no, (random_values,) in zip(remaining_features, random_rows):
            slot = (np.array(random_values) * (feature_no + 1)).astype(np.int64)
            subsets[slot < subset_size, slot[slot < subset_size]] = feature_no
        yield from subsets


def scala_map_key_order(spark: SparkSession, tree_nos: Iterable[int]) -> list[int]:
    """Return a pass's tree indices in Scala map key order, the order in which their new nodes get feature subsets."""
    keys = spark._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(sorted(tree_nos), 0)
    ).keysIterator()
    return [int(key) for key in keys.mkString(" ").split()]
