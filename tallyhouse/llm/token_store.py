"""Token ids as raw binary shards, with a minimal perfect hash index for lookup by ``doc_id``.

A store is a directory with a Parquet ``manifest`` and two files per shard, all little-endian::

    <shard>.ids     concatenated token ids, in ascending doc_id order, 2 or 4 bytes each
    <shard>.index   pilots    int32 per key       the minimal perfect hash function
                    slots     16 bytes per key    fingerprint, first row and row count
                    offsets   int64 per row + 1   start offset of each row, in tokens
                    doc_ids   int64 per key       the keys in ascending order

A lookup reads one pilot, one slot, its offsets and its token ids, regardless of shard size. The
fingerprint is a bijective hash of the key, so lookups never return false positives.

Each task attempt writes uniquely named files, which become part of the store only when Spark
commits the manifest. A lost executor can leave orphaned files but never a corrupt shard.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain
from math import ceil
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.files import Folder
from tallyhouse.llm.batches import to_list_array, splitmix64, slice_by_size, slice_texts
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.scratch import ScratchDir
from tallyhouse.session import get_shuffle_partitions

_SLOT_DTYPE = np.dtype([("fingerprint", "<u8"), ("first_row", "<u4"), ("rows", "<u4")])
_MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string()}
    | dict.fromkeys(
        "shard id_bytes rows unkeyed keys tokens lowest highest".split(), pa.int64()
    )
)
_IDS_PER_BATCH = 1 << 20


def write_store(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    eos_token_id: int,
    shards: int | None = None,
    rows_per_shard: int = 1 << 18,
) -> None:
    """Tokenize each row's text, append ``eos_token_id`` and write a store to a new shared directory.

    ``tokenizer_path`` is a tokenizers library file. No special tokens are added, and any that
    appear in the input are encoded as plain text. Null text is stored as just the EOS token. Rows
    with the same ``doc_id`` are contiguous and ordered by text hash; null ids sort first.

    Each task holds its shard's index in memory, so ``shards`` defaults to enough for about
    ``rows_per_shard`` rows each, with at least one shard per shuffle partition. Empty shards are
    not written.
    """
    spark = documents.sparkSession
    folder = Folder(spark, location)
    location = folder.location
    if folder.has("manifest"):
        raise FileExistsError(f"{location} already holds a store")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            entry = _write_shard(
                chain([first], batches), location, tokenizer_json.value, eos_token_id
            )
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    df = documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    shards = shards or max(
        get_shuffle_partitions(spark), ceil(df.count() / rows_per_shard)
    )
    sort_keys = (col("doc_id"), xxhash64("text"))
    # Break ties by input partition id so that even exact duplicates can span several shards.
    salted = df.withColumn("origin", spark_partition_id())
    partitioned = salted.repartitionByRange(shards, *sort_keys, "origin")
    entries = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    with ScratchDir(spark, "shards") as scratch:
        manifest = scratch.keep(entries)
        start_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
        manifest.withColumn("start", start_offset).write.parquet(f"{location}/manifest")


def read_store(spark: SparkSession, location: str, packed: bool = False) -> DataFrame:
    """Read all rows as ``doc_id``, ``start`` (the global token offset) and ``token_ids``.

    Token ids are an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary
    value. Rows are looked up through the index, so a full read verifies that every key resolves.
    """
    location = Folder(spark, location).location

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from Shard(location, entry).scan(packed)

    manifest = spark.read.parquet(f"{location}/manifest")
    partitioned = manifest.repartition(max(1, manifest.count()))
    ids_type = "binary" if packed else "array<int>"
    return partitioned.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, token_ids {ids_type}"
    )


class TokenStore:
    """Random-access reader for training processes. Does not require a Spark session."""

    def __init__(self, location: str):
        fs, root = _resolve_filesystem(location)
        entries = (
            pq.read_table(f"{root}/manifest", filesystem=fs)
            .sort_by("shard")
            .to_pylist()
        )
        self._shards = [Shard(location, entry) for entry in entries if entry["keys"]]

    def get(self, doc_id: int) -> list[np.ndarray]:
        """Return the token ids of each row with this ``doc_id``, or an empty list if none match."""
        start = bisect_left(
            self._shards, doc_id, key=lambda shard: shard.entry["highest"]
        )
        end = bisect_right(
            self._shards, doc_id, key=lambda shard: shard.entry["lowest"]
        )
        return [ids for shard in self._shards[start:end] for ids in shard.get(doc_id)]


class Shard:
    """Reader for the data and index files of one manifest entry."""

    def __init__(self, location: str, entry: dict[str, Any]):
        self.entry = entry
        self._location = location
        self._id_type = np.dtype(f"<u{entry['id_bytes']}")
        self._slots_at = 4 * entry["keys"]
        self._offsets_at = self._slots_at + _SLOT_DTYPE.itemsize * entry["keys"]
        self._keys_at = self._offsets_at + 8 * (entry["rows"] + 1)

    def get(self, doc_id: int) -> list[np.ndarray]:
        num_keys = self.entry["keys"]
        fingerprint = _fingerprints(np.array([doc_id], np.int64))
        with self._open("index") as index_file, self._open("ids") as ids_file:
            pilot = _read_array(
                index_file, "<i4", 1, 4 * bucket_indices(fingerprint, num_keys)[0]
            )
            slot_offset = (
                self._slots_at
                + _SLOT_DTYPE.itemsize * slot_indices(fingerprint, pilot, num_keys)[0]
            )
            stored_fingerprint, first_row, num_rows = _read_array(
                index_file, _SLOT_DTYPE, 1, slot_offset
            ).item()
            if stored_fingerprint != fingerprint.item():
                return []
            offsets = _read_array(
                index_file, "<i8", num_rows + 1, self._offsets_at + 8 * first_row
            )
            return np.split(self._ids(ids_file, offsets), offsets[1:-1] - offsets[0])

    def scan(self, packed: bool = False) -> Iterator[pa.RecordBatch]:
        num_keys = self.entry["keys"]
        num_rows = self.entry["rows"]
        with self._open("index") as index_file:
            pilots = _read_array(index_file, "<i4", num_keys, 0)
            slots = _read_array(index_file, _SLOT_DTYPE, num_keys, self._slots_at)
            offsets = _read_array(index_file, "<i8", num_rows + 1, self._offsets_at)
            keys = _read_array(index_file, "<i8", num_keys, self._keys_at)
        fingerprints = _fingerprints(keys)
        key_slots = slots[
            slot_indices(
                fingerprints, pilots[bucket_indices(fingerprints, num_keys)], num_keys
            )
        ]
        first_rows = (
            self.entry["unkeyed"] + np.cumsum(key_slots["rows"]) - key_slots["rows"]
        )
        if (key_slots["fingerprint"] != fingerprints).any() or (
            key_slots["first_row"] != first_rows
        ).any():
            raise OSError(f"the index of {self.entry['name']} is damaged")
        non_null_doc_ids = pa.array(np.repeat(keys, key_slots["rows"]))
        doc_ids = pa.concat_arrays(
            [pa.nulls(self.entry["unkeyed"], pa.int64()), non_null_doc_ids]
        )
        with self._open("ids") as ids_file:
            for batch_doc_ids in slice_by_size(
                doc_ids, pa.array(np.diff(offsets)), _IDS_PER_BATCH
            ):
                batch_offsets, offsets = (
                    offsets[: len(batch_doc_ids) + 1],
                    offsets[len(batch_doc_ids) :],
                )
                ids = _to_token_array(
                    batch_offsets - batch_offsets[0],
                    self._ids(ids_file, batch_offsets).astype("<i4"),
                    packed,
                )
                start_offsets = self.entry["start"] + batch_offsets[:-1]
                yield pa.record_batch(
                    {"doc_id": batch_doc_ids, "start": start_offsets, "token_ids": ids}
                )

    def _open(self, extension: str) -> pa.NativeFile:
        fs, root = _resolve_filesystem(self._location)
        return fs.open_input_file(f"{root}/{self.entry['name']}.{extension}")

    def _ids(self, ids_file: pa.NativeFile, offsets: np.ndarray) -> np.ndarray:
        byte_offset = offsets[0] * self._id_type.itemsize
        return _read_array(
            ids_file, self._id_type, offsets[-1] - offsets[0], byte_offset
        )


def _to_token_array(offsets: np.ndarray, ids: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return to_list_array(offsets, ids)
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to an Arrow filesystem and path."""
    location = str(location).removeprefix("file:").replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(
        location if "://" in location else os.path.abspath(location)
    )


def _read_array(
    file: pa.NativeFile, dtype: np.dtype | str, count: int, byte_offset: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(count * np.dtype(dtype).itemsize, byte_offset), dtype, count
    )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys.view(np.uint64))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    location: str,
    tokenizer_json: str,
    eos_token_id: int,
) -> dict[str, Any]:
    """Stream one sorted partition into a shard and return its manifest entry."""
    encoder = Encoder(tokenizer_json)
    id_dtype = np.dtype(
        "<u2" if max(encoder.id_count - 1, eos_token_id) < 1 << 16 else "<u4"
    )
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:06d}-{uuid4().hex}"
    fs, root = _resolve_filesystem(location)
    fs.create_dir(root)
    doc_ids, lengths = [], [[0]]
    with fs.open_output_stream(f"{root}/{name}.ids") as ids_file:
        for batch in batches:
            # Copy, because a zero-copy view would also keep the batch's texts in memory.
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            for ids in map(encoder.encode, slice_texts(batch["text"])):
                row_offsets = ids.offsets.to_numpy()
                ids_file.write(
                    np.insert(
                        ids.values.to_numpy().astype(id_dtype),
                        row_offsets[1:],
                        eos_token_id,
                    )
                )
                lengths.append(np.diff(row_offsets) + 1)

    offsets = np.cumsum(np.concatenate(lengths), dtype="<i8")
    keys, first_rows, counts = np.unique(
        np.concatenate(doc_ids), return_index=True, return_counts=True
    )
    null_key_count = len(offsets) - 1 - counts.sum()
    fingerprints = _fingerprints(keys)
    pilots = find_pilots(fingerprints)
    slots = np.empty(len(keys), _SLOT_DTYPE)
    positions = slot_indices(
        fingerprints, pilots[bucket_indices(fingerprints, len(keys))], len(keys)
    )
    slots[positions] = np.rec.fromarrays(
        [fingerprints, first_rows + null_key_count, counts], _SLOT_DTYPE
    )
    with fs.open_output_stream(f"{root}/{name}.index") as index_file:
        for section in (pilots.astype("<i4"), slots, offsets, keys.astype("<i8")):
            index_file.write(section.tobytes())
    min_key, max_key = keys[[0, -1]] if len(keys) else (None, None)
    stats = (
        id_dtype.itemsize,
        len(offsets) - 1,
        null_key_count,
        len(keys),
        offsets[-1],
    )
    return dict(
        zip(_MANIFEST_SCHEMA.names, (name, partition_id, *stats, min_key, max_key))
    )
