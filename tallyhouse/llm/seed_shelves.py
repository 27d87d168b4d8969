"""Packed storage for shared seeds that supports regrouping by document or by seed.

Shared seeds far outnumber documents, and a search scans them several times. Documents are
therefore hash-partitioned, and one row holds all seeds for a given bucket and partition. Grouping
by ``shelf`` (the document partition ID) collects all seeds of a document, while grouping by
``bucket`` collects the occurrences of a seed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, lit, pmod, struct

from tallyhouse.llm.batches import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    splitmix64,
)

# Packed row kinds: occurrences in the document where the seed first appears, or in a later one.
FIRST, LATER = "first", "later"
# The less common kinds are stored as plain lists of structs.
DIFFERING = "differing"
HEAD = "head"
SURPLUS = "surplus"
DOCUMENT_KEY = ["doc_id", "text_hash"]
FIRST_DOCUMENT_KEY = [f"first_{name}" for name in DOCUMENT_KEY]

_MAX_SEEDS_PER_ROW = 1024
_ID_COLUMNS = ("doc_id", "first_doc_id")
_NUMERIC_DTYPES = {
    "text_hash": "<i8",
    "position": "<i4",
    "first_text_hash": "<i8",
    "first_position": "<i4",
    "seed": "<i8",
}


@dataclass(frozen=True)
class SharedSeeds:
    """All occurrences of repeated seeds, each matched to the first occurrence by key and position.

    ``bucketed`` holds the occurrences matched within their seed's bucket. The rest are stored twice:
    one row per occurrence in ``surplus``, and packed by document partition in ``shelved_surplus``.
    ``buckets`` and ``shelves`` are the numbers of seed buckets and document partitions.
    """

    bucketed: DataFrame
    surplus: DataFrame
    shelved_surplus: DataFrame
    buckets: int
    shelves: int

    def later(self) -> DataFrame:
        """Return packed rows of the occurrences whose seed first appears in another document."""
        return self._of_kind(LATER).select(
            *_ID_COLUMNS, *_NUMERIC_DTYPES, "agrees", "shelf"
        )

    def differing(self) -> DataFrame:
        """Return one row per occurrence with passage hashes that the first occurrence lacks.

        Only the differing hashes are populated.
        """
        rows = self._of_kind(DIFFERING).select(inline("listed"))
        return rows.withColumn("key", struct(*DOCUMENT_KEY)).drop(*DOCUMENT_KEY)

    def holders(self, wanted: DataFrame) -> DataFrame:
        """Return one row per occurrence of the seeds in ``wanted``, which must be distinct."""
        surplus = self.surplus.join(wanted, "seed").select(
            *_ID_COLUMNS, *_NUMERIC_DTYPES
        )
        packed = self.bucketed.where(col("kind").isin(FIRST, LATER))
        lookup_seeds = wanted.withColumn(
            "bucket", pmod("seed", lit(self.buckets)).cast("int")
        )
        by_bucket = packed.select(*surplus.columns, "bucket").groupBy("bucket")
        matched = by_bucket.cogroup(lookup_seeds.groupBy("bucket")).applyInArrow(
            _filter_by_seeds, surplus.schema
        )
        return matched.unionByName(surplus)

    def _of_kind(self, kind: str) -> DataFrame:
        rows = self.bucketed.drop("bucket").unionByName(self.shelved_surplus)
        return rows.where(col("kind") == kind)


def document_partition_id(num_partitions: int) -> Column:
    """Return the partition ID computed from a row's document key columns."""

    @arrow_udf("int")
    def compute_partition_ids(doc_ids: pa.Array, text_hashes: pa.Array) -> pa.Array:
        return pa.array(_partition_ids(doc_ids, text_hashes, num_partitions))

    return compute_partition_ids(*DOCUMENT_KEY)


def _partition_ids(
    doc_ids: pa.Array, text_hashes: pa.Array, num_partitions: int
) -> np.ndarray:
    """Hash document keys to partitions, including the ID so duplicate texts don't cause skew."""
    if pa.types.is_integer(doc_ids.type):
        numeric_ids = doc_ids.fill_null(0).to_numpy().astype(np.uint64)
    else:
        encoded_ids = doc_ids.dictionary_encode("encode")
        serialized_ids = (
            repr(value).encode() for value in encoded_ids.dictionary.to_pylist()
        )
        id_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, serialized_ids), np.uint64
        )
        numeric_ids = id_hashes[encoded_ids.indices.to_numpy()]
    return (
        splitmix64(numeric_ids + text_hashes.to_numpy().view(np.uint64))
        % num_partitions
    ).astype(np.int32)


def packed_schema(id_type: str, hash_columns: list[str]) -> str:
    """Return the output schema of ``pack_by_partition`` as a DDL string."""
    fields = [f"doc_id {id_type}", "text_hash bigint", "position int", "seed bigint"]
    fields += [f"{name} int" for name in hash_columns]
    columns = [f"{name} array<{id_type}>" for name in _ID_COLUMNS]
    columns += [f"{name} binary" for name in (*_NUMERIC_DTYPES, "agrees")]
    columns += [
        "shelf int",
        f"listed array<struct<{', '.join(fields)}>>",
        "kind string",
    ]
    return ", ".join(columns)


def pack_by_partition(
    rows: pa.Table, hash_columns: list[str], num_partitions: int
) -> pa.Table:
    """Pack occurrences that are already matched to their seed's first occurrence.

    ``agrees`` is a bitmap of the passage hashes (``hash_columns``) shared with the first occurrence.
    """
    comparisons = (
        pc.equal(rows[name], rows[f"first_{name}"]).fill_null(False)
        for name in hash_columns
    )
    match_flags = np.column_stack([column.to_numpy() for column in comparisons])
    doc_ids, text_hashes = (rows[name].combine_chunks() for name in DOCUMENT_KEY)
    id_differs = pc.coalesce(
        pc.not_equal(doc_ids, rows["first_doc_id"]), doc_ids.is_valid()
    )
    is_later = pc.or_(
        id_differs, pc.not_equal(text_hashes, rows["first_text_hash"])
    ).to_numpy()

    def pack_columns(
        indices: np.ndarray, offsets: np.ndarray, exclude: list[str]
    ) -> dict[str, pa.Array]:
        selected = (
            rows.select([*_ID_COLUMNS, *_NUMERIC_DTYPES])
            .drop_columns(exclude)
            .take(indices)
        )
        return {
            name: (
                to_list_array(offsets, values.combine_chunks())
                if name in _ID_COLUMNS
                else to_binary_array(
                    values.to_numpy().astype(_NUMERIC_DTYPES[name]), offsets
                )
            )
            for name, values in zip(selected.column_names, selected.columns)
        }

    indices = np.flatnonzero(~is_later)
    packed_first = pack_columns(
        indices, _chunk_offsets(len(indices)), FIRST_DOCUMENT_KEY
    )

    partition_ids, indices = _partition_ids(
        doc_ids, text_hashes, num_partitions
    ), np.flatnonzero(is_later)
    indices = indices[
        np.argsort(
            partition_ids[indices].astype(np.min_scalar_type(num_partitions)),
            kind="stable",
        )
    ]
    offsets = np.append(
        np.flatnonzero(np.diff(partition_ids[indices], prepend=-1)), len(indices)
    )
    packed_later = pack_columns(indices, offsets, [])
    match_bits = np.packbits(match_flags.take(indices, axis=0), axis=1)
    packed_later["agrees"] = to_binary_array(
        match_bits.ravel(), offsets * match_bits.shape[1]
    )
    packed_later["shelf"] = pa.array(partition_ids[indices[offsets[:-1]]])

    hash_differs = ~match_flags & np.column_stack(
        [rows[name].is_valid().to_numpy() for name in hash_columns]
    )
    indices = np.flatnonzero(hash_differs.any(axis=1))
    differing = rows.select([*DOCUMENT_KEY, "position", "seed"]).take(indices)
    for i, name in enumerate(hash_columns):
        differing = differing.append_column(
            name, rows[name].take(pa.array(indices, mask=~hash_differs[indices, i]))
        )
    return union_tables(
        _tag_with_kind(packed_first, FIRST),
        _tag_with_kind(packed_later, LATER),
        pack_unmatched(differing, hash_columns, DIFFERING),
    )


def pack_unmatched(rows: pa.Table, hash_columns: list[str], kind: str) -> pa.Table:
    """Pack occurrences into bounded-length lists of structs, without first-occurrence columns."""
    names = [*DOCUMENT_KEY, "position", "seed", *hash_columns]
    structs = pa.StructArray.from_arrays(
        [rows[name].combine_chunks() for name in names], names
    )
    return _tag_with_kind(
        {"listed": to_list_array(_chunk_offsets(len(rows)), structs)}, kind
    )


def union_tables(*tables: pa.Table) -> pa.Table:
    """Union tables by column name, filling missing columns with nulls."""
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _tag_with_kind(columns: dict[str, pa.Array], kind: str) -> pa.Table:
    rows = pa.table(columns)
    return rows.append_column("kind", pa.repeat(kind, len(rows)))


def _chunk_offsets(num_seeds: int) -> np.ndarray:
    return np.append(np.arange(0, num_seeds, _MAX_SEEDS_PER_ROW), num_seeds)


def unpack_occurrences(packed: pa.Table) -> pa.Table:
    """Unpack to one row per occurrence. A missing first-occurrence key defaults to the row's key."""
    columns = {
        name: packed[name]
        for name in (*_ID_COLUMNS, *_NUMERIC_DTYPES)
        if name in packed.column_names
    }
    for first_key_column, key_column in zip(FIRST_DOCUMENT_KEY, DOCUMENT_KEY):
        columns[first_key_column] = pc.coalesce(
            packed[first_key_column], packed[key_column]
        )
    return pa.table(
        {
            name: (
                pc.list_flatten(values)
                if name in _ID_COLUMNS
                else from_binary_array(values, _NUMERIC_DTYPES[name])
            )
            for name, values in columns.items()
        }
    )


def unpack_match_flags(packed: pa.Table, num_hashes: int) -> np.ndarray:
    """Return a boolean matrix of the passage hashes each later occurrence shares with the first."""
    match_bits = from_binary_array(packed["agrees"], "u1").reshape(
        -1, -(-num_hashes // 8)
    )
    return np.unpackbits(match_bits, axis=1, count=num_hashes).view(bool)


def _filter_by_seeds(packed: pa.Table, wanted: pa.Table) -> pa.Table:
    rows = unpack_occurrences(packed)
    return rows.filter(pc.is_in(rows["seed"], wanted["seed"].combine_chunks()))
