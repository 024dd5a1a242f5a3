"""Best-fit packing of documents into training sequences, with an optimality certificate per partition.

Pieces are sorted by length and partitioned round-robin, which gives every partition the same length distribution
and separates duplicates. Each partition is packed with best-fit decreasing and compared with a lower bound. A
partition that meets its bound is optimal. Partitions with an optimality gap keep their full sequences and pool
the remaining pieces for another round. Packing uses lengths only; the token ids are written once and joined to
their placements at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from coppice.llm.batches import (
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)
from coppice.llm.bin_packing import best_fit_decreasing, lower_bound
from coppice.llm.documents import sanitized_text
from coppice.llm.vocabularies import DocumentEncoder
from coppice.plans.balance import spread
from coppice.plans.lineage import materialize, materialize_as_parquet
from coppice.plans.running import with_row_index

PARTITIONS_PER_POOL = 4

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "row long, position long, length long, sequence_id long, offset long, partition long, "
    "partition_sequences long, lower_bound long, released boolean"
)


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 4096,
    pieces_per_partition: int = 20_000,
    exchanges: int = 2,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces plus a remainder. Returns one row per piece:
    ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, ``length``, ``ids`` (little-endian
    uint32), ``sequence_id`` and its ``offset`` in that sequence. The optimality certificate columns follow: the
    ``exchange`` round and ``partition`` of the final placement, and that partition's ``partition_sequences`` and
    ``lower_bound``. A task packs at most ``pieces_per_partition * PARTITIONS_PER_POOL ** exchanges`` pieces.

    Null or empty text encodes to just the end token. Every row is packed, including duplicates and rows with a null
    id, so upsampled documents in a mix are preserved. Ties in length are broken by content, so the result is
    deterministic regardless of input partitioning. Other columns are ignored, and empty input returns no rows.
    """
    if min(capacity, pieces_per_partition) < 1 or exchanges < 0:
        raise ValueError(
            "capacity and partition_pieces must be at least 1, and exchanges at least 0"
        )
    texts = spread(docs.select(col("doc_id").cast("long"), sanitized_text()))
    pieces = texts.mapInArrow(
        partial(_encode_and_split, encoder, capacity), _PIECE_SCHEMA
    )
    pieces = materialize_as_parquet(
        pieces.selectExpr(
            "*",
            "xxhash64(doc_id, piece, ids) as tie",
            "monotonically_increasing_id() as row",
        )
    )
    n_partitions = max(1, -(-pieces.count() // pieces_per_partition))
    ranked = with_row_index(
        pieces.select("row", "length", "tie"), [], ["length", "tie", "row"], "position"
    )
    pending = ranked.selectExpr(
        "*", "position as sequence_id", f"position % {n_partitions} as partition"
    )

    finalized = []
    for exchange in range(exchanges + 1):
        allow_repack = (
            exchange < exchanges and n_partitions > PARTITIONS_PER_POOL**exchange
        )
        packed = materialize(_pack_partitions(pending, capacity, allow_repack))
        finalized.append(
            packed.filter("not released").withColumn("exchange", lit(exchange))
        )
        pending = packed.filter("released").withColumn(
            "partition", expr(f"partition div {PARTITIONS_PER_POOL}")
        )
        if not allow_repack:
            break
    certificate_cols = ("exchange", "partition", "partition_sequences", "lower_bound")
    placements = reduce(DataFrame.unionByName, finalized).select(
        "row", "sequence_id", "offset", *certificate_cols
    )
    return pieces.join(placements, "row").drop("row", "tie")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group packed pieces by ``sequence_id`` into ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) as parts"),
    )
    return grouped.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.doc_id as doc_ids",
        "parts.offset as offsets",
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) as ids",
    )


def _encode_and_split(
    encoder: DocumentEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = None
    for chunk in iter_chunks(batches, "text"):
        encode = encode or encoder.start()
        ids, offsets = encode(chunk["text"])
        n_pieces = -(-np.diff(offsets) // capacity)
        doc_idx = offsets_to_segment_ids(lengths_to_offsets(n_pieces))
        piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
        piece_offsets = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(ids, piece_offsets),
            }
        )


def _pack_partitions(pieces: DataFrame, capacity: int, allow_repack: bool) -> DataFrame:
    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("position")
        lengths = partition["length"].to_numpy()
        previous_ids = partition["sequence_id"].to_numpy()
        repacked_ids = partition["position"].to_numpy()[
            best_fit_decreasing(lengths, capacity)
        ]
        sequence_ids = min(
            repacked_ids, previous_ids, key=lambda ids: len(np.unique(ids))
        )
        offsets, sequence_lengths = _compute_sequence_layout(sequence_ids, lengths)

        has_gap = len(np.unique(sequence_ids)) > lower_bound(lengths, capacity)
        released = (sequence_lengths < capacity) & (has_gap and allow_repack)
        columns = {
            name: partition[name] for name in ("row", "position", "length", "partition")
        }
        certificate = {
            "partition_sequences": np.full(
                len(lengths), len(np.unique(sequence_ids[~released]))
            ),
            "lower_bound": np.full(
                len(lengths), lower_bound(lengths[~released], capacity)
            ),
        }
        return pa.table(
            {
                **columns,
                "sequence_id": sequence_ids,
                "offset": offsets,
                **certificate,
                "released": released,
            }
        )

    piece_metadata = pieces.select(
        "row", "position", "length", "sequence_id", "partition"
    )
    return piece_metadata.groupBy("partition").applyInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )


def _compute_sequence_layout(
    sequence_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's offset in its sequence (longest piece first) and that sequence's total length."""
    order = np.lexsort((-lengths, sequence_ids))
    bounds = run_offsets(sequence_ids[order])
    cum_lengths = lengths_to_offsets(lengths[order])
    seq_idx = offsets_to_segment_ids(bounds)
    offsets = np.empty_like(lengths)
    sequence_lengths = np.empty_like(lengths)
    offsets[order], sequence_lengths[order] = (
        cum_lengths[:-1] - cum_lengths[bounds][seq_idx],
        np.diff(cum_lengths[bounds])[seq_idx],
    )
    return offsets, sequence_lengths
