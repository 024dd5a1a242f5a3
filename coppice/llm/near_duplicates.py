"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are deduplicated first. Every remaining pair within the index's Hamming distance
is a candidate, and is linked if the exact Jaccard similarity of its shingle sets meets the threshold. A pair is skipped
only when other links already connect it, so the connected components are the same as with all links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    first,
    greatest,
    lit,
    nvl,
    posexplode,
    struct,
)

from coppice.functions.columns import array_literal
from coppice.llm.batches import (
    iter_chunks,
    matrix_to_list_array,
    lengths_to_offsets,
    ranges,
    sum_segments,
)
from coppice.llm.candidate_groups import assign_tiles, merge_buckets, read_tiles
from coppice.llm.components import connected_components
from coppice.llm.documents import deduplicate_by_id, sanitized_text
from coppice.llm.minhash import MultiIndex, shingle_sets
from coppice.llm.words import factorize
from coppice.plans.balance import spread
from coppice.plans.joins import lookup_join
from coppice.plans.lineage import materialize, scratch_tables

# Each text counts as at least this many bytes toward the block size, which bounds the number of pairs in a tile.
_MIN_WEIGHT = 2048
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, n_bytes long, digest binary, signature array<short>"
)


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    index: MultiIndex = MultiIndex(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Link near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent. With
    the defaults, the false negative rate is below 1 in 60,000 at the threshold and below 1 in 12 million at 80% (see
    ``MultiIndex.miss_chance``). ``block_bytes`` bounds the text held in memory per task and does not affect the result.

    A text that is null or has no words has no shingles and is never linked. Texts are never truncated. Among identical
    texts, the one with the smallest id is kept. Rows with a null id are dropped, the rest are deduplicated by id,
    other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle needs a word, and min_percent must be above 0 and at most 100"
        )
    comparator = _TextComparator(min_percent, shingle_words, index)
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), sanitized_text()))
    with scratch_tables(docs.sparkSession) as persist:
        signatures = persist(
            spread(texts).mapInArrow(comparator.sign, _SIGNATURE_SCHEMA)
        )
        distinct_sets = persist(
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("id"),
                first("signature").alias("signature"),
                greatest(F.max("n_bytes"), lit(_MIN_WEIGHT)).alias("weight"),
            )
        )
        members = persist(
            merge_buckets(_build_index_entries(distinct_sets, index), persist).join(
                distinct_sets.drop("digest"), "id"
            )
        )
        block_counts = persist(
            members.groupBy("group").agg(
                ceil(F.sum("weight") / block_bytes).alias("n_blocks")
            )
        )
        members = persist(
            lookup_join(members, block_counts, "group", "inner").join(
                texts.withColumnRenamed("doc_id", "id"), "id"
            )
        )

        components = connected_components(
            comparator.links(_build_overlapping_blocks(members))
        )
        if not block_counts.filter("n_blocks > 1").isEmpty():
            links = comparator.links(
                _build_remaining_tiles(
                    members.filter("n_blocks > 1"), components, block_bytes, persist
                )
            )
            components = connected_components(links.union(components))

        component_lookup = distinct_sets.join(components, "id", "left").selectExpr(
            "digest", "nvl(component_id, id) as component_id"
        )
        results = lookup_join(signatures, component_lookup, "digest").withColumn(
            "component_id", nvl("component_id", "doc_id")
        )
        return materialize(
            results.selectExpr(
                "doc_id", "n_shingles", "component_id", "doc_id = component_id as kept"
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one document per component found by ``find_near_duplicates``, preserving all columns."""
    deduplicated = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicates(deduplicated, **options)
        .filter("not kept")
        .select("doc_id")
    )
    return (
        deduplicated.select("doc_id", struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _build_index_entries(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    keys = posexplode(array_literal(index.key_positions, "array<int>")).alias(
        "key_no", "positions"
    )
    symbols = ", ".join(
        f"signature[positions[{i}]]"
        for i in range(index.chunk_symbols - index.chunk_errors)
    )
    return signatures.select("id", "signature", keys).selectExpr(
        "id", f"xxhash64(key_no, {symbols}) as bucket"
    )


def _build_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Build the first-pass tiles, one per block.

    A small group forms a single tile. In a large group, each row is hashed to up to two blocks, and the overlap
    connects large clusters of near-duplicates.
    """
    block_assignments = members.selectExpr(
        "group",
        "id as label",
        "signature",
        "text",
        "explode(array_distinct(array(pmod(xxhash64(id), n_blocks), pmod(xxhash64(id, id), n_blocks)))) as block",
    )
    return assign_tiles(block_assignments, "block", "array(block)")


def _build_remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    block_bytes: int,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build tiles covering all pairs in each group, except pairs within its largest component so far."""
    labelled = members.join(components, "id", "left").withColumn(
        "label", nvl("component_id", "id")
    )
    block_counts = persist(
        labelled.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            expr("max_by(label, struct(weight, label)) as core"),
            expr(f"ceil(max(weight) / {block_bytes}) as n_inner"),
            expr(f"ceil((sum(weight) - max(weight)) / {block_bytes}) as n_outer"),
        )
        .filter("n_outer > 0")
    )
    block_expr = "if(label = core, n_outer + pmod(xxhash64(id), n_inner), pmod(xxhash64(id), n_outer))"
    paired_blocks_expr = "sequence(0L, n_outer + if(label = core, 0, n_inner) - 1)"
    return assign_tiles(
        lookup_join(labelled, block_counts, "group", "inner"),
        block_expr,
        paired_blocks_expr,
    )


@dataclass(frozen=True)
class _TextComparator:
    """Computes MinHash signatures and verifies candidate pairs on the executors."""

    min_percent: int
    shingle_words: int
    index: MultiIndex

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            shingles, offsets = shingle_sets(chunk["text"], self.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:stop])
                        for start, stop in pairwise(offsets)
                    ],
                    "signature": matrix_to_list_array(
                        self.index.sign(shingles, offsets)
                    ),
                }
            )

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return label pairs that form a spanning forest of the links in each tile."""
        return tiles.mapInArrow(self._link_tiles, "label long, leader long")

    def _link_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, tiles in read_tiles(batches):
            find_matches, labels, links = (
                self._matcher(rows),
                rows["label"].to_numpy().copy(),
                [],
            )
            for left, right in tiles:
                tile_labels = labels[left.start : right.stop]
                for row in left:
                    other_rows = np.arange(max(row + 1, right.start), right.stop)
                    matched_labels = np.unique(
                        labels[
                            find_matches(
                                row, other_rows[labels[other_rows] != labels[row]]
                            )
                        ]
                    )
                    if len(matched_labels):
                        links += [(label, labels[row]) for label in matched_labels]
                        tile_labels[np.isin(tile_labels, matched_labels)] = labels[row]
            yield pa.record_batch(
                list(np.array(links, np.int64).reshape(-1, 2).T), ["label", "leader"]
            )

    def _matcher(self, rows: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that finds a row's near-duplicates among the given row indices."""
        signatures = rows["signature"].flatten().to_numpy().reshape(rows.num_rows, -1)
        shingles, offsets = shingle_sets(rows["text"], self.shingle_words)
        codes = factorize(shingles)
        sizes = np.diff(offsets)
        in_row = np.zeros(len(shingles), bool)

        def find_matches(row: int, other_rows: np.ndarray) -> np.ndarray:
            candidates = other_rows[
                (signatures[other_rows] != signatures[row]).sum(axis=1)
                <= self.index.max_distance
            ]
            if not len(candidates):
                return candidates
            row_codes = codes[offsets[row] : offsets[row + 1]]
            in_row[row_codes] = True
            intersection = sum_segments(
                in_row[codes[ranges(offsets[candidates], sizes[candidates])]],
                lengths_to_offsets(sizes[candidates]),
            )
            in_row[row_codes] = False
            return candidates[
                100 * intersection
                >= self.min_percent * (sizes[row] + sizes[candidates] - intersection)
            ]

        return find_matches
