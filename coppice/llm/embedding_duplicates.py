"""Near-duplicate embedding detection using random-hyperplane LSH and exact cosine similarity.

Each hash table buckets a vector by the signs of its projections onto random hyperplanes. Vectors that share a bucket
are compared in double precision, so there are no false positives. The number of hyperplanes per table grows
logarithmically with the number of vectors, which keeps random collisions rare, and the number of tables is derived
from the allowed false negative rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    posexplode,
    size,
    struct,
    xxhash64,
)

from coppice.functions.draws import DEFAULT_SEED
from coppice.llm.batches import chunk_bounds, matrix_to_list_array
from coppice.llm.candidate_groups import assign_tiles, merge_buckets, read_tiles
from coppice.llm.components import connected_components, find_component_roots
from coppice.llm.documents import deduplicate_by_id
from coppice.llm.words import factorize
from coppice.plans.balance import spread
from coppice.plans.joins import lookup_join
from coppice.plans.lineage import materialize, scratch_tables

_SPARE_BITS = 8
_MAX_BUFFERED_VALUES = 2**21
_TILE_KEY = ("group", "kind")
_VALID_VECTOR_FILTER = (
    "label is not null and exists(embedding, value -> value != 0) "
    "and forall(embedding, value -> value is not null and abs(value) < double('inf'))"
)


@dataclass(frozen=True)
class HyperplaneLSH:
    """Locality-sensitive hashing with ``n_tables`` hash tables of ``n_bits`` random hyperplanes each."""

    n_tables: int
    n_bits: int
    seed: int = DEFAULT_SEED

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        min_cosine: float,
        miss_chance: float,
        seed: int = DEFAULT_SEED,
    ) -> HyperplaneLSH:
        """Size the tables so that a pair at ``min_cosine`` is missed with probability at most ``miss_chance``."""
        bit_match_prob = 1 - math.acos(min_cosine) / math.pi
        # Cap the number of bits so that each table has at least 2% recall for pairs at the threshold.
        n_bits = min(
            n_vectors.bit_length() + _SPARE_BITS,
            int(math.log(0.02, bit_match_prob)),
            62,
        )
        return cls(
            math.ceil(math.log(miss_chance, 1 - bit_match_prob**n_bits)), n_bits, seed
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash codes, with one row per vector and one column per table."""
        planes = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.n_tables * self.n_bits)
        )
        sign_bits = (vectors @ planes > 0).reshape(
            len(vectors), self.n_tables, self.n_bits
        )
        return sign_bits @ (1 << np.arange(self.n_bits))


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    miss_chance: float = 1e-5,
    seed: int = DEFAULT_SEED,
    block_rows: int = 512,
) -> DataFrame:
    """Link vectors with a cosine similarity of at least ``min_cosine`` into connected components.

    Expects the columns ``vec_id``, ``embedding`` and ``label``. Returns one row per vector with ``vec_id``,
    ``n_links`` (its number of direct links), ``component_id`` (the smallest id in its component) and ``kept``. Only
    vectors with the same label and dimension are compared. ``block_rows`` bounds the memory used per task and does
    not affect the result.

    A vector is never linked if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Identical vectors are all linked to each other but processed only once. Rows with a null id are dropped,
    the rest are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_cosine < 1 or not 0 < miss_chance < 1:
        raise ValueError("min_cosine and miss_chance must be between 0 and 1")
    deduplicated = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), "label", "embedding"), "vec_id"
    )
    with scratch_tables(vectors.sparkSession) as persist:
        distinct_vectors = persist(
            deduplicated.filter(_VALID_VECTOR_FILTER)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
            .withColumn("kind", xxhash64("label", size("embedding")))
        )
        tables = HyperplaneLSH.sized_for(
            distinct_vectors.count(), min_cosine, miss_chance, seed
        )
        hash_vectors = partial(_hash_vectors, tables)
        hashed = persist(
            spread(distinct_vectors).mapInArrow(
                hash_vectors, "id long, kind long, codes array<long>"
            )
        )
        index_entries = hashed.select("*", posexplode("codes")).selectExpr(
            "id", "xxhash64(kind, pos, col) as bucket"
        )

        members = persist(merge_buckets(index_entries, persist))
        block_counts = persist(
            members.groupBy("group").agg(
                ceil(count("*") / block_rows).alias("n_blocks")
            )
        )
        candidates = (
            lookup_join(members, block_counts, "group", "inner")
            .groupBy("id")
            .agg(expr("sort_array(collect_list(struct(group, n_blocks))) as groups"))
            .join(distinct_vectors, "id")
            .select("*", posexplode("groups").alias("n_earlier", "own"))
            .selectExpr(
                "own.*",
                "kind",
                "id",
                "copies",
                "embedding",
                "slice(groups.group, 1, n_earlier) as earlier",
            )
        )
        tiles = assign_tiles(
            candidates,
            "pmod(xxhash64(id), n_blocks)",
            "sequence(0L, n_blocks - 1)",
            _TILE_KEY,
        )
        links = persist(
            tiles.mapInArrow(
                partial(_link_tiles, min_cosine), "id long, leader long, n_links long"
            )
        )

        components = connected_components(links.select("id", "leader"))
        degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        join_key = struct("label", "embedding").alias("vector")
        results = (
            distinct_vectors.select("id", "copies", join_key)
            .join(degrees, "id", "left")
            .join(components, "id", "left")
        )
        results_by_id = lookup_join(
            deduplicated.filter(_VALID_VECTOR_FILTER).select("vec_id", join_key),
            results,
            "vector",
            "inner",
        )
        return materialize(
            deduplicated.select("vec_id")
            .join(results_by_id, "vec_id", "left")
            .selectExpr(
                "vec_id",
                "nvl(n_links, 0) + nvl(copies - 1, 0) as n_links",
                "coalesce(component_id, id, vec_id) as component_id",
            )
            .withColumn("kept", col("vec_id") == col("component_id"))
        )


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize the vectors. Prescaling by a power of two is exact and avoids overflow and underflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_vectors(
    tables: HyperplaneLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            values_per_row = np.full(
                dim_batch.num_rows, dim + tables.n_tables * tables.n_bits
            )
            for start, stop in chunk_bounds(values_per_row, _MAX_BUFFERED_VALUES):
                codes = matrix_to_list_array(
                    tables.codes(_normalize_vectors(dim_batch["embedding"][start:stop]))
                )
                yield dim_batch[start:stop].select(["id", "kind"]).append_column(
                    "codes", codes
                )


def _link_tiles(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the id, tile-local component root and link count of every linked row in each tile."""
    for rows, tiles in read_tiles(batches, _TILE_KEY):
        results = [np.empty((3, 0), np.int64)]
        for left, right in tiles:
            tile = rows[left.start : right.stop]
            n_left = len(left)
            n_right = len(right)
            vectors = _normalize_vectors(tile["embedding"])
            is_match = vectors[:n_left] @ vectors[-n_right:].T >= min_cosine
            is_match = np.triu(is_match, 1) if left == right else is_match
            if not is_match.any():
                continue
            src, dst = np.nonzero(
                is_match & ~_shares_earlier_group(tile["earlier"], n_left, n_right)
            )
            dst = dst + tile.num_rows - n_right
            ids = tile["id"].to_numpy()
            copies = tile["copies"].to_numpy()
            n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
                dst, copies[src], len(ids)
            )
            root_ids = ids[find_component_roots(len(ids), src, dst)]
            results.append(
                np.stack([ids, root_ids, n_links.astype(np.int64)])[:, n_links > 0]
            )
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["id", "leader", "n_links"]
        )


def _shares_earlier_group(
    earlier_groups: pa.Array, n_left: int, n_right: int
) -> np.ndarray:
    """Return a mask of the tile's pairs that also share a group with a lower id and are counted there instead."""
    group_codes = factorize(earlier_groups.flatten())
    is_member = np.zeros(
        (len(earlier_groups), group_codes.max(initial=0) + 1), np.float32
    )
    is_member[
        np.repeat(
            np.arange(len(earlier_groups)), earlier_groups.value_lengths().to_numpy()
        ),
        group_codes,
    ] = 1
    return is_member[:n_left] @ is_member[-n_right:].T > 0
