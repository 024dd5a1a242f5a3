"""Per-task memory limits for the split search. They affect the execution strategy, never the result."""

from pyspark.sql import SparkSession

# Target number of feature values per cached partition of training rows.
VALUES_PER_TASK = 2**24

# Maximum number of histogram class counters per task in one pass.
HISTOGRAM_COUNTERS = 2**24

# Maximum size (values times classes) of the data that one task sorts.
SWEEP_COUNTERS = 2**21

# Up to this many values per core, shuffling them all is cheaper than running a pass to prune most of them.
SWEPT_VALUES_PER_CORE = 400_000

# Number of buckets per feature and node in the initial histogram.
FIRST_BUCKETS = 256

# Above this many input partitions, histograms are merged in two stages.
MERGED_AT_ONCE = 256

# Maximum total number of nodes across the trees of large groups that are trained in the same passes.
GROUPED_NODES = 2**14

# Up to this many counters across all tasks are merged on the driver, which avoids a shuffle.
COLLECTED_COUNTERS = 2**21

# Target number of rows per cell, the finest bucket that later histograms can narrow a search to.
ROWS_PER_CELL = 2**14

_MAX_CELLS = 2**13
_MAX_EDGES = 2**21


def block_task_count(spark: SparkSession, n_values: int) -> int:
    """Return the number of tasks for the training rows. Each emits its own histograms, so fewer are better."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (1 + n_values // (VALUES_PER_TASK * cores))


def max_rows_per_task(width: int) -> int:
    """Return the maximum number of rows that one task sorts at a time, given ``width`` values per row."""
    return max(1, SWEEP_COUNTERS // max(width, 8))


def max_rows_per_group(spark: SparkSession, n_rows: int, width: int) -> int:
    """Return the maximum size of a group whose tree is trained in a single task.

    The limit exceeds ``max_rows_per_task`` only if the task would not become a straggler.
    """
    straggler_threshold = n_rows // (4 * spark.sparkContext.defaultParallelism)
    return min(
        max(straggler_threshold, max_rows_per_task(width)), 4 * max_rows_per_task(width)
    )


def can_sweep(
    spark: SparkSession, n_values: int, largest_range: int, n_classes: int
) -> bool:
    """Return whether the search is small enough to stop narrowing and evaluate every remaining value."""
    fits_shuffle_budget = (
        n_values <= SWEPT_VALUES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return fits_shuffle_budget and largest_range <= max_rows_per_task(n_classes)


def first_buckets(n_features: int, n_classes: int) -> int:
    """Return the initial bucket count: ``FIRST_BUCKETS``, or fewer if one node's histograms would exceed the budget."""
    return min(
        FIRST_BUCKETS,
        max(HISTOGRAM_COUNTERS // (8 * n_features * max(n_classes, 1)), 4),
    )


def choose_cell_count(n_rows: int, n_features: int) -> int:
    """Return the number of cells per feature, a power of two that grows with the row count."""
    target_cells = min(n_rows // ROWS_PER_CELL, _MAX_CELLS, _MAX_EDGES // n_features)
    return 2 ** (max(target_cells, FIRST_BUCKETS).bit_length() - 1)


def bundle_task_count(n_bundles: int, cores: int) -> int:
    """Return the number of tasks for the bundles: a multiple of ``cores``, with up to about 32 bundles per task."""
    return cores * (1 + n_bundles // (32 * cores))
