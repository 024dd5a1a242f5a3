"""Mix data sources to target weights using systematic sampling.

Each document's expected number of copies is ``target / source_size``. These values are accumulated into a running
total per source and shifted by a single random offset, and a document is emitted once for each integer that its
interval crosses. Every document therefore gets its expected count rounded up or down. Because documents are sorted by
size, the rounding errors cancel, and a source deviates from its target by less than its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
)

from coppice.functions.columns import array_literal
from coppice.functions.draws import DEFAULT_SEED, uniform_draw
from coppice.llm.documents import WORD_PATTERN, deduplicate_by_id, sanitized_text
from coppice.plans.bounded import broadcast_if_small, create_local_dataframe
from coppice.plans.joins import join_on_equal, lookup_join
from coppice.plans.lineage import materialize
from coppice.plans.running import running_totals, with_row_index

Weights = Mapping[str | None, float] | Sequence[float]

# Fixed-point scale for expected copies, which makes sums independent of the order of addition.
_UNITS_PER_COPY = 10**15


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    total_share: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``total_share`` times the total word count is allocated to the sources by weight. ``weights`` is either
    a mapping from source to weight (missing sources get 0) or a list that is cycled over the sources in code-point
    order, nulls last. Each target is capped at ``max_copies`` times the source size, and the excess is redistributed
    to the other sources by weight.

    Returns ``doc_id``, ``size`` (in words), ``source_size``, the source's ``target``, ``taken`` (words sampled),
    ``source`` and ``copies``. Null is treated as a separate source. A null or empty text has size 0, and a source
    with only such texts is not sampled. Texts are never truncated. Ties in size are broken by a seeded hash of the id,
    so results are deterministic regardless of partitioning. Rows with a null id are dropped, the rest are
    deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or max_copies < 1 or total_share < 0:
        raise ValueError(
            "a mix needs weights and a total share of at least 0, and max_copies of at least 1"
        )
    word_count = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        deduplicate_by_id(docs).select("doc_id", "source", word_count.alias("size"))
    )
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    source_rates = _with_targets(
        materialize(sources), max_copies, total_share
    ).withColumns(
        {
            "expected": (sampling_rate * _UNITS_PER_COPY).cast("decimal(25, 0)"),
            "shift": floor(uniform_draw(["source"], seed) * _UNITS_PER_COPY),
        }
    )
    with_rates = lookup_join(
        doc_sizes, broadcast_if_small(source_rates), "source", "inner", match_null=True
    )
    with_tiebreaker = with_rates.withColumn("draw", uniform_draw(["doc_id"], seed))
    cumulative = running_totals(
        with_tiebreaker, ["source"], ["size", "draw", "doc_id"], ["expected"]
    )
    interval_end = "shift + running_expected"
    copies_expr = f"(({interval_end}) div {_UNITS_PER_COPY}) - (({interval_end} - expected) div {_UNITS_PER_COPY})"
    return cumulative.withColumn("copies", expr(copies_expr)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, repeating each document as specified by ``plan_mix`` and preserving all columns."""
    packed_docs = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    sampled = packed_docs.join(
        plan.filter("copies > 0").select("doc_id", "copies"), "doc_id"
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = create_local_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_on_equal(sources, weight_lookup, ["source"], "left").fillna(
            0, ["weight"]
        )
    indexed = with_row_index(sources, [], [col("source").asc_nulls_last()], "position")
    weight = get(
        array_literal(weights, "double"), (col("position") % len(weights)).cast("int")
    )
    return indexed.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, max_copies: int, total_share: float) -> DataFrame:
    """Allocate the word budget by closed-form water-filling instead of iteratively redistributing the excess.

    Sources saturate in order of ``capacity / weight``. Assuming that only the sources before a given one are
    saturated never overestimates the words per unit of weight and is correct for one source, so the maximum is exact.
    """
    with_capacity = sources.withColumn("capacity", col("source_size") * max_copies)
    word_budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = with_capacity.filter("weight > 0").withColumn(
        "full_at", expr("capacity / weight")
    )
    cumulative = running_totals(
        weighted, [], ["full_at", "source"], ["capacity", "weight"]
    )
    remaining_budget = lit(float(word_budget)) - expr("running_capacity - capacity")
    words_per_weight = (
        cumulative.agg(
            F.max(remaining_budget / expr("total_weight - running_weight + weight"))
        ).first()[0]
        or 0.0
    )
    return with_capacity.select(
        "source",
        "source_size",
        least("capacity", col("weight") * words_per_weight).alias("target"),
    )
