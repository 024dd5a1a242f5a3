"""Exact substring deduplication across a corpus using bucketed suffix sorting.

Suffixes that share a long prefix are adjacent in a suffix array, so the full array is never materialized:

1. Assign each suffix to a bucket by content. This shuffles segment metadata rather than text.
2. Skip sorting buckets whose segments are all identical: a single segment is unique, and several are duplicates.
3. For every other bucket, fetch the bytes of its distinct segments and sort the suffixes with a difference cover.
4. Split buckets that are too large for one task and repeat these steps on the sub-buckets.

Repeated word passages are found the same way, after replacing each word with a fixed-width code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    octet_length,
    sort_array,
    struct,
)

from coppice.llm.batches import (
    to_binary_array,
    get_byte_buffers,
    iter_chunks,
    iter_group_aligned_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)
from coppice.llm.documents import deduplicate_by_id, sanitized_text
from coppice.llm.row_sql import let, prefix_scan_sql
from coppice.llm.suffix_buckets import split_segments, build_suffix_segments
from coppice.llm.suffix_sort import SuffixSorter
from coppice.llm.words import split_words
from coppice.plans.balance import spread
from coppice.plans.lineage import materialize_as_parquet, scratch_tables

_SPLIT_FACTOR = 4
_SORT_BATCH_BYTES = 2**18
_WORD_CODE_DTYPE = np.dtype("<u4")

# Spans grow with the corpus but are far smaller than the texts, so hash the spans and stream the texts unsorted.
_SHUFFLE_HASH_HINT = "shuffle_hash"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 2**21
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that is repeated within or across documents.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``removed`` (the ``start`` and ``end`` of each maximal span)
    and the ``kept`` bytes, which may end inside a UTF-8 character. Matches are found in the original input, may
    overlap, and never cross document boundaries. ``bucket_bytes`` limits how much a task sorts and does not affect
    the result.

    All occurrences are removed, so identical texts of at least ``min_bytes`` all become empty. Null text is treated
    as empty, and long texts are not truncated. Rows with a null id are dropped, and the rest are deduplicated by id.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = _texts_as_bytes(docs)
    with scratch_tables(docs.sparkSession) as checkpoint:
        suffixes = reduce(
            DataFrame.union,
            _find_repeated_suffixes(texts, min_bytes, bucket_bytes, checkpoint),
        )
        spans = suffixes.selectExpr(
            "doc_id", "first as start", f"first + n_covered + {min_bytes - 1} as end"
        )
        removed = _collect_merged_spans(spans, "removed")
    return texts.join(removed.hint(_SHUFFLE_HASH_HINT), "doc_id", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        expr(
            f"if(removed is null, text, {_remove_spans_sql('text', 'removed')})"
        ).alias("kept"),
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, bucket_bytes: int = 2**21
) -> DataFrame:
    """Find every passage of at least ``min_words`` words that is repeated within or across documents.

    This catches duplicates that a byte threshold misses because their words are short or their whitespace differs.
    Returns ``doc_id`` and ``passages`` (the ``start`` and ``end`` word offsets of each maximal span) for documents
    with at least one match. Words are split on ASCII whitespace and compared by 32-bit hash. Otherwise the semantics
    match ``remove_repeated_spans``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    code_size = _WORD_CODE_DTYPE.itemsize
    encoded = (
        _texts_as_bytes(docs)
        .select("doc_id", sanitized_text())
        .mapInArrow(_encode_words, "doc_id long, text binary")
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        suffixes = reduce(
            DataFrame.union,
            _find_repeated_suffixes(
                encoded, code_size * min_words, bucket_bytes, checkpoint
            ),
        )
        # Only suffixes aligned to a code boundary correspond to word sequences.
        spans = suffixes.selectExpr(
            "doc_id",
            f"(first + {code_size - 1}) div {code_size} as start",
            f"(first + n_covered - 1) div {code_size} + {min_words} as end",
        )
        return _collect_merged_spans(
            spans.filter(f"end - start >= {min_words}"), "passages"
        )


def _texts_as_bytes(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        docs.selectExpr(
            "bigint(doc_id) as doc_id", "binary(coalesce(string(text), '')) as text"
        )
    )


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = split_words(chunk["text"])
        distinct = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        codes = np.fromiter(
            map(xxhash.xxh32_intdigest, distinct), _WORD_CODE_DTYPE, len(distinct)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": to_binary_array(codes[words.codes], words.offsets),
            }
        )


def _collect_merged_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge each document's (``start``, ``end``) spans into one array and materialize the result."""
    grouped = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return materialize_as_parquet(
        grouped.select("doc_id", expr(_merge_spans_sql("spans")).alias(output_col))
    )


def _find_repeated_suffixes(
    texts: DataFrame,
    length: int,
    bucket_bytes: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield DataFrames of suffix runs (``doc_id``, ``first``, ``n_covered``) whose first ``length`` bytes repeat."""
    segments = checkpoint(build_suffix_segments(spread(texts), length))
    candidate_buckets = checkpoint(
        segments.groupBy("bucket")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("bucket")
    )
    segments = checkpoint(segments.join(candidate_buckets, "bucket", "left_semi"))
    width = length
    has_bytes = False
    while True:
        distinct = checkpoint(
            segments.groupBy("bucket", "content", "n_suffixes", "lead")
            .agg(
                F.sum("copies").alias("copies"),
                F.min(struct("doc_id", "first")).alias("place"),
            )
            .select("*", "place.*")
            .drop("place")
        )
        duplicates = segments.join(
            distinct.filter("copies > 1"), ["bucket", "content"], "left_semi"
        )
        yield checkpoint(duplicates.select("doc_id", "first", "n_covered"))

        sizes = distinct.groupBy("bucket").agg(
            expr("count(*) as n"), expr(f"sum(n_suffixes + {length}) as size")
        )
        buckets_to_sort = checkpoint(
            sizes.filter("n > 1").selectExpr(
                "bucket", f"size > {bucket_bytes} and {width > 1} as too_large"
            )
        )
        unsorted = distinct.join(buckets_to_sort, "bucket")
        unsorted = checkpoint(
            unsorted.withColumnRenamed("content", "bytes")
            if has_bytes
            else _with_bytes(unsorted, texts, length)
        )
        buckets = (
            unsorted.filter("not too_large")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        yield buckets.mapInArrow(
            partial(_sort_buckets, length), "doc_id long, first long, n_covered long"
        )

        if buckets_to_sort.filter("too_large").isEmpty():
            return
        width = max(width // _SPLIT_FACTOR, 1)
        has_bytes = True
        segments = split_segments(unsorted.filter("too_large"), length, width)


def _with_bytes(segments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add the ``bytes`` covered by each segment's windows. Each text is joined once, regardless of segment count."""
    fields = [name for name in segments.columns if name not in ("doc_id", "content")]
    segments_by_doc = segments.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("wanted")
    )
    segment_bytes = (
        f"substring(_bytes, int(_own.first) + 1, _own.n_suffixes + {length - 1})"
    )
    slices = let(
        f"transform(wanted, _own -> named_struct('stretch', _own, 'bytes', {segment_bytes}))",
        _bytes="text",
    )
    joined = texts.join(segments_by_doc.hint(_SHUFFLE_HASH_HINT), "doc_id")
    return joined.selectExpr("doc_id", f"inline({slices})").select(
        "doc_id", "stretch.*", "bytes"
    )


def _sort_buckets(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_group_aligned_batches(batches, ["bucket"], _SORT_BATCH_BYTES):
        (data, offsets), n_suffixes = (
            get_byte_buffers(batch["bytes"]),
            batch["n_suffixes"].to_numpy(),
        )
        is_repeated = SuffixSorter(data, length).repeated(
            ranges(offsets[:-1], n_suffixes)
        )
        segment_offsets = lengths_to_offsets(n_suffixes)
        segment_ids = offsets_to_segment_ids(segment_offsets)
        run_bounds = run_offsets(is_repeated, segment_ids)
        is_repeated_run = is_repeated[run_bounds[:-1]]
        run_starts = run_bounds[:-1][is_repeated_run]
        row_idx = segment_ids[run_bounds[:-1][is_repeated_run]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "first": batch["first"].to_numpy()[row_idx]
                + run_starts
                - segment_offsets[row_idx],
                "n_covered": np.diff(run_bounds)[is_repeated_run],
            }
        )


def _merge_spans_sql(spans: str) -> str:
    """Build SQL that merges overlapping or adjacent spans in a sorted array."""
    return let(
        "zip_with(_starts, _ends, (_start, _end) -> named_struct('start', _start, 'end', _end))",
        _spans=spans,
        _reach=prefix_scan_sql("_spans.end", "greatest({}, {})"),
        _starts="filter(_spans.start, (_start, _no) -> _no = 0 or _start > _reach[_no - 1])",
        _ends="filter(_reach, (_end, _no) -> _no = size(_spans) - 1 or _end < _spans[_no + 1].start)",
    )


def _remove_spans_sql(text: str, spans: str) -> str:
    """Build SQL that concatenates the bytes outside the merged spans. The intermediate string cast is lossless."""
    gap = "string(substring(_bytes, int(_from) + 1, int(_to - _from)))"
    gaps = f"zip_with(array(0L) || {spans}.end, {spans}.start || array(length(_bytes)), (_from, _to) -> {gap})"
    return let(f"binary(array_join({gaps}, ''))", _bytes=text)
