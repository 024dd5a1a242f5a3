"""Bucket suffixes by content, co-locating those with a common prefix and keeping adjacent suffixes together.

A suffix's window is its first ``length`` bytes. Its anchor (minimizer) is the fixed-size substring of that window
with the smallest hash, and determines its bucket. Adjacent suffixes usually share an anchor, so a single row
represents a whole segment of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from coppice.llm.batches import (
    to_binary_array,
    get_byte_buffers,
    iter_chunks,
    run_offsets,
)

_SEGMENT_SCHEMA = "doc_id long, first long, n_suffixes int, lead int, copies long, n_covered long, bucket long, content binary"
_MAX_BUFFERED_WINDOWS = 2**16
_HASH_MULTIPLIER = 0x9E3779B1


def build_suffix_segments(texts: DataFrame, length: int) -> DataFrame:
    """Group all suffixes of the binary ``text`` column that have a full window into segments sharing an anchor.

    A segment has ``n_suffixes`` suffixes starting at byte ``first``, and its anchor starts ``lead`` bytes later.
    Segments with identical bytes have the same ``content``. Consecutive repeats of a segment, as in periodic text,
    collapse into one row that records the number of ``copies`` and represents ``n_covered`` suffixes.
    """
    return texts.mapInArrow(partial(_find_segments, length), _SEGMENT_SCHEMA)


def split_segments(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments that include a ``bytes`` column into finer-grained buckets.

    Identical windows have the same anchor offset, so segments are split wherever that offset crosses a multiple
    of ``width``. Each subsegment is bucketed by the bytes common to all windows in its offset range.
    """
    cells = segments.selectExpr(
        "*",
        f"explode(sequence(int((lead - n_suffixes + 1) div {width}) * {width}, lead, {width})) as cell",
    )
    subsegments = cells.selectExpr(
        "*",
        f"least(lead, cell + {width - 1}) as own_lead",
        "own_lead - greatest(lead - n_suffixes + 1, cell) + 1 as n_own",
    )
    return subsegments.selectExpr(
        "doc_id",
        "first + lead - own_lead as first",
        "n_own as n_suffixes",
        "own_lead as lead",
        "copies",
        "bigint(n_own) as n_covered",
        f"xxhash64(cell, substring(bytes, lead - cell + 1, {length - width + 1})) as bucket",
        f"substring(bytes, lead - own_lead + 1, n_own + {length - 1}) as content",
    )


def _find_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = 1 << max(length // 3, 1).bit_length() - 1
    for chunk in iter_chunks(batches, "text"):
        data, offsets = get_byte_buffers(chunk["text"])
        if np.diff(offsets).max() < length:
            continue
        anchors = np.concatenate(
            [
                start
                + _find_anchors(
                    data[start : start + _MAX_BUFFERED_WINDOWS + length - 1],
                    length,
                    anchor_bytes,
                )
                for start in range(0, len(data) - length + 1, _MAX_BUFFERED_WINDOWS)
            ]
        )
        bounds = np.union1d(
            run_offsets(anchors),
            np.clip([offsets, offsets - length + 1], 0, len(anchors)),
        )
        doc_indices = offsets.searchsorted(bounds[:-1], "right") - 1
        fits_in_doc = bounds[:-1] + length <= offsets[doc_indices + 1]
        doc_indices, starts, sizes = (
            doc_indices[fits_in_doc],
            bounds[:-1][fits_in_doc],
            np.diff(bounds)[fits_in_doc],
        )

        raw = data.tobytes()
        spans = zip(starts.tolist(), (starts + sizes + length - 1).tolist())
        digests = np.frombuffer(
            b"".join([xxhash.xxh3_128_digest(raw[start:end]) for start, end in spans]),
            "V16",
        )
        run_bounds = run_offsets(digests, doc_indices)
        doc_indices, starts, sizes, digests = (
            values[run_bounds[:-1]] for values in (doc_indices, starts, sizes, digests)
        )
        buckets = (
            xxhash.xxh3_64_intdigest(raw[pos : pos + anchor_bytes])
            for pos in anchors[starts].tolist()
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "first": starts - offsets[doc_indices],
                "n_suffixes": sizes.astype(np.int32),
                "lead": (anchors[starts] - starts).astype(np.int32),
                "copies": np.diff(run_bounds),
                "n_covered": np.diff(run_bounds) * sizes,
                "bucket": np.fromiter(buckets, np.uint64, len(starts)).view(np.int64),
                "content": to_binary_array(digests, np.arange(len(digests) + 1)),
            }
        )


def _find_anchors(data: np.ndarray, length: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's anchor position, leftmost on ties. Hashes and sliding minima are computed by doubling."""
    hashes, span = data.astype(np.uint32), 1
    while span < anchor_bytes:
        hashes = (
            hashes[:-span] * np.uint32(pow(_HASH_MULTIPLIER, span, 2**32))
            + hashes[span:]
        )
        span = 2 * span
    minima = (hashes * np.uint32(_HASH_MULTIPLIER)).astype(np.int64) << 31 | np.arange(
        len(hashes)
    )
    n_candidates, span = length - anchor_bytes + 1, 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & 2**31 - 1).astype(np.int32)
