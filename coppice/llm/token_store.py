"""Store token ids in raw binary shards, with a minimal perfect hash index from document id to location.

A store is a versioned folder containing:

- ``shard-NNNNNN.bin``: raw little-endian token ids, in ascending order of document id;
- ``index-NNNNNN.bin``: for the document ids that hash to this partition, an 8-byte key count, the perfect hash
  pilots, and one record per slot: fingerprint, shard, offset and length;
- ``manifest.json``: the token id dtype, the number of index partitions, and each shard's global token offset.

Fetching a document takes four small reads, regardless of store size.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, pmod, xxhash64

from coppice.llm import perfect_hash
from coppice.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    get_byte_buffers,
    chunk_bounds,
    iter_chunks,
    lengths_to_offsets,
    run_offsets,
)
from coppice.llm.documents import deduplicate_by_id, sanitized_text
from coppice.llm.vocabularies import ID_TYPE, DocumentEncoder
from coppice.plans.balance import spread
from coppice.plans.lineage import materialize, scratch_tables
from coppice.plans.running import running_totals
from coppice.sources.folders import current_version_path, publish_version, write_text

# Caps the shard count to bound the manifest size. Shards exceed their target size if needed to stay within it.
MAX_SHARDS = 100_000

_COUNT_DTYPE = np.dtype("<u8")
_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
_LOCATION_FIELDS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"

# The seed used by Spark SQL's xxhash64, which assigns document ids to index partitions.
_PART_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for one complete version of a token store."""

    folder: str
    id_type: str
    n_index_parts: int
    shard_starts: Sequence[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open the current version of a store written by ``write_token_store``."""
        version = current_version_path(spark, folder)
        if version is None:
            raise FileNotFoundError(f"no token store has been published in {folder}")
        return cls.from_version(version)

    @classmethod
    def from_version(cls, version: str) -> TokenStore:
        """Open a specific version. Like ``get``, this needs no Spark session, so it works in a training data loader."""
        with _open_input_file(f"{version}/manifest.json") as manifest:
            return cls(version, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        key = np.array([doc_id], "<i8")
        partition_id = (
            np.uint64(xxhash.xxh64_intdigest(key.tobytes(), _PART_SEED)).astype(
                np.int64
            )
            % self.n_index_parts
        )
        with _open_input_file(_index_path(self.folder, partition_id)) as index:
            found, records = _lookup_keys(index, key)
        if not found[0]:
            return None
        with _open_input_file(_shard_path(self.folder, records["shard"][0])) as shard:
            return self._read_ids(
                shard,
                records["offset"].astype(np.int64),
                records["n_tokens"].astype(np.int64),
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up documents by the ``doc_id`` column, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
        Duplicate keys return one row per occurrence. Null keys and keys missing from the store are dropped.
        """
        lookup_keys = (
            keys.select(col("doc_id").cast("long"))
            .dropna()
            .withColumn("part", _index_partition_id(self.n_index_parts))
        )
        locations = (
            lookup_keys.hint("rebalance", "part")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate, _LOCATION_SCHEMA)
        )
        sorted_locations = locations.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "offset"
        )
        return sorted_locations.mapInArrow(
            self._load, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in _group_batches_by(batches, "part"):
            with _open_input_file(_index_path(self.folder, partition_id)) as index:
                for batch in partition_batches:
                    found, records = _lookup_keys(index, batch["doc_id"].to_numpy())
                    locations = {
                        name: records[name][found].astype(np.int64)
                        for name in _LOCATION_FIELDS
                    }
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"].filter(found), **locations}
                    )

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in _group_batches_by(batches, "shard"):
            with _open_input_file(_shard_path(self.folder, shard_id)) as shard:
                for batch in shard_batches:
                    for start, stop in chunk_bounds(
                        batch["n_tokens"].to_numpy(), CHUNK_BYTES
                    ):
                        doc_ids, _, offsets, lengths = (
                            column[start:stop].to_numpy() for column in batch.columns
                        )
                        ids = to_binary_array(
                            self._read_ids(shard, offsets, lengths),
                            lengths_to_offsets(lengths),
                        )
                        global_offsets = self.shard_starts[shard_id] + offsets
                        yield pa.record_batch(
                            {
                                "doc_id": doc_ids,
                                "start": global_offsets,
                                "n_tokens": lengths,
                                "ids": ids,
                            }
                        )

    def _read_ids(
        self, shard: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read token ids from a shard, coalescing contiguous documents into a single read."""
        id_type = np.dtype(self.id_type)
        output_offsets = lengths_to_offsets(lengths)
        segments = [
            _read_array(
                shard,
                id_type,
                offsets[start] * id_type.itemsize,
                output_offsets[stop] - output_offsets[start],
            )
            for start, stop in pairwise(run_offsets(offsets - output_offsets[:-1]))
        ]
        return np.concatenate(segments).astype(ID_TYPE)


def write_token_store(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    shard_bytes: int = 2**25,
    keys_per_part: int = 2**15,
) -> TokenStore:
    """Encode all documents and publish them as a new version of the store in ``folder``.

    Each shard holds the token ids for about ``shard_bytes`` of text, at two bytes per id if the vocabulary allows.
    Files are renamed into place only once complete and their content is deterministic, so tasks are safe to retry.

    Null or empty text is stored as just the end token, and a document is never split across shards. Rows are
    deduplicated by id, not by text. Rows without an id are dropped and other columns are ignored. Empty input
    produces an empty store.
    """
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), sanitized_text()))
    first_ids, n_docs = _plan_shards(texts, shard_bytes)
    id_type = "<u2" if encoder.n_ids <= 2**16 else ID_TYPE
    n_partitions = n_docs // keys_per_part + 1

    def write_version(version: str) -> None:
        encode = partial(_encode, encoder, id_type, first_ids)
        encoded_docs = spread(texts).mapInArrow(
            encode, "shard int, doc_id long, ids binary"
        )
        sorted_docs = encoded_docs.repartitionById(
            max(len(first_ids), 1), "shard"
        ).sortWithinPartitions("doc_id")
        with scratch_tables(docs.sparkSession) as materialize_scratch:
            locations = materialize_scratch(
                sorted_docs.mapInArrow(
                    partial(_write_token_shards, version, id_type), _LOCATION_SCHEMA
                )
            )
            partitions = (
                docs.sparkSession.range(n_partitions).toDF("part").groupBy("part")
            )
            entries = partitions.cogroup(
                locations.withColumn("part", _index_partition_id(n_partitions)).groupBy(
                    "part"
                )
            )
            entries.applyInArrow(
                lambda partition, rows: _write_index(version, partition, rows),
                "part long",
            ).count()
            sizes = (
                locations.groupBy("shard")
                .agg(F.sum("n_tokens").alias("n"))
                .toArrow()
                .sort_by("shard")["n"]
            )
        manifest = {
            "id_type": id_type,
            "n_index_parts": n_partitions,
            "shard_starts": lengths_to_offsets(sizes.to_numpy()).tolist(),
        }
        write_text(docs.sparkSession, f"{version}/manifest.json", json.dumps(manifest))

    return TokenStore.from_version(
        publish_version(docs.sparkSession, folder, write_version)
    )


def _plan_shards(texts: DataFrame, shard_bytes: int) -> tuple[np.ndarray, int]:
    """Return the first document id of each shard and the total document count."""
    doc_sizes = materialize(
        texts.select(
            "doc_id", (octet_length("text") + _RECORD_DTYPE.itemsize).alias("bytes")
        )
    )
    shard_key = expr(
        f"(running_bytes - bytes) div greatest({int(shard_bytes)}, total_bytes div {MAX_SHARDS} + 1)"
    )
    shards = running_totals(doc_sizes, [], ["doc_id"], ["bytes"]).groupBy(shard_key)
    plan = shards.agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_docs")
    ).toArrow()
    return np.sort(plan["first_id"].to_numpy()), int(plan["n_docs"].to_numpy().sum())


def _encode(
    encoder: DocumentEncoder,
    id_type: str,
    first_ids: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = None
    for chunk in iter_chunks(batches, "text"):
        encode = encode or encoder.start(id_type)
        shard_ids = (
            np.searchsorted(first_ids, chunk["doc_id"].to_numpy(), "right").astype(
                np.int32
            )
            - 1
        )
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "doc_id": chunk["doc_id"],
                "ids": to_binary_array(*encode(chunk["text"])),
            }
        )


def _write_token_shards(
    version: str, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard_batches in _group_batches_by(batches, "shard"):
        with _atomic_write(_shard_path(version, shard_id)) as shard:
            for batch in shard_batches:
                data, offsets = get_byte_buffers(batch["ids"])
                offsets = (shard.tell() + offsets) // np.dtype(id_type).itemsize
                shard.write(data)
                locations = (
                    np.full(batch.num_rows, shard_id),
                    offsets[:-1],
                    np.diff(offsets),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **dict(zip(_LOCATION_FIELDS, locations)),
                    }
                )


def _write_index(version: str, partition: pa.Table, locations: pa.Table) -> pa.Table:
    keys = locations["doc_id"].to_numpy()
    pilots = perfect_hash.find_pilots(keys)
    records = np.zeros(len(keys), _RECORD_DTYPE)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, len(keys))], len(keys)
    )
    records["fingerprint"][slots] = perfect_hash.compute_fingerprints(keys)
    for name in _LOCATION_FIELDS:
        records[name][slots] = locations[name].to_numpy()
    with _atomic_write(_index_path(version, partition["part"][0].as_py())) as index:
        index.write(
            np.array(len(keys), _COUNT_DTYPE).tobytes()
            + pilots.tobytes()
            + records.tobytes()
        )
    return partition


def _lookup_keys(
    index: pa.NativeFile, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys present in an index partition, and the record in each key's slot."""
    n_keys = int(_read_array(index, _COUNT_DTYPE, 0, 1)[0])
    if not n_keys:
        return np.zeros(len(keys), bool), np.zeros(len(keys), _RECORD_DTYPE)
    pilots = _gather(
        index,
        perfect_hash.PILOT_TYPE,
        _COUNT_DTYPE.itemsize,
        perfect_hash.compute_buckets(keys, n_keys),
    )
    records_offset = (
        _COUNT_DTYPE.itemsize
        + perfect_hash.bucket_count(n_keys) * perfect_hash.PILOT_TYPE.itemsize
    )
    records = _gather(
        index,
        _RECORD_DTYPE,
        records_offset,
        perfect_hash.compute_slots(keys, pilots, n_keys),
    )
    return records["fingerprint"] == perfect_hash.compute_fingerprints(keys), records


def _gather(
    file: pa.NativeFile, dtype: np.dtype, table_offset: int, positions: np.ndarray
) -> np.ndarray:
    """Fetch the entries at ``positions`` from an on-disk table with a single range read spanning all of them."""
    start = positions.min()
    return _read_array(
        file, dtype, table_offset + start * dtype.itemsize, positions.max() + 1 - start
    )[positions - start]


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, n_items: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(n_items * dtype.itemsize, byte_offset), dtype, n_items
    )


def _group_batches_by(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches already sorted by ``column``, yielding each value with an iterator over its batch slices."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch[column].to_numpy()))
    )
    return groupby(slices, lambda batch_slice: batch_slice[column][0].as_py())


def _index_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(n_partitions))


def _shard_path(version: str, shard_id: int) -> str:
    return f"{version}/shard-{shard_id:06d}.bin"


def _index_path(version: str, partition_id: int) -> str:
    return f"{version}/index-{partition_id:06d}.bin"


def _resolve_filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(
        path if urlparse(path).scheme else os.path.abspath(path)
    )


def _open_input_file(path: str) -> pa.NativeFile:
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def _atomic_write(path: str) -> Iterator[pa.NativeFile]:
    filesystem, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path}.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(resolved_path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)
