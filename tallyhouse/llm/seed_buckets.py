"""Find the first occurrence of every seed that occurs more than once.

Most seeds are unique, and shuffling one row per seed would dominate the cost. Seeds are therefore
packed into one row per seed bucket and document batch, and each bucket is sorted as a whole.
To avoid skew from frequent phrases, a batch sends only the first few occurrences of a seed to its
bucket. The surplus occurrences are spread evenly and joined to their first occurrence afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct

from tallyhouse.llm.batches import (
    Kernel,
    to_binary_array,
    from_binary_array,
    to_list_array,
    slice_texts,
)
from tallyhouse.llm.seed_shelves import (
    HEAD,
    DOCUMENT_KEY,
    SURPLUS,
    SharedSeeds,
    pack_unmatched,
    document_partition_id,
    pack_by_partition,
    packed_schema,
    union_tables,
)
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.scratch import ScratchDir

_MAX_BUCKET_OCCURRENCES = 64
_RARE, _FREQUENT, _SURPLUS = range(3)
_BATCH_SEEDS = 1 << 19


def find_shared_seeds(
    texts: DataFrame,
    sample: Kernel,
    wholes: list[str],
    buckets: int,
    num_partitions: int,
    num_passes: int,
    scratch: ScratchDir,
) -> SharedSeeds:
    """Match every occurrence of a repeated ``seed`` to its first occurrence by key and position.

    ``sample`` returns each text's seeds as ``position``, ``seed`` and the columns named in
    ``wholes``, which hold hashes of the surrounding passages. A passage hash that no other
    occurrence of the seed shares may be returned as null. Buckets are shuffled in ``num_passes``
    sequential passes, so only one pass's shuffle data is on disk at a time.
    """
    key_type = texts.schema["key"].dataType
    key_schema = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in key_type
    )
    bucket_schema = (
        f"{key_schema}, counts binary, seeds binary, wholes binary, bucket int"
    )
    output_schema = packed_schema(key_type["doc_id"].dataType.simpleString(), wholes)
    occurrence_columns = [*DOCUMENT_KEY, "position", *wholes]

    def match_bucket(bucket: pa.Table) -> pa.Table:
        rows = _partition_bucket(
            _match_first_occurrences(bucket, wholes), wholes, num_partitions
        )
        return rows.append_column("bucket", pa.repeat(bucket["bucket"][0], len(rows)))

    def pack_partition(rows: pa.Table) -> pa.Table:
        return pack_by_partition(rows, wholes, num_partitions)

    packed_seeds = texts.mapInArrow(
        partial(_bucket_seeds, sample, wholes, buckets), bucket_schema
    )
    with ScratchDir(texts.sparkSession, "seeds") as shuffle_scratch:
        matched_parts = (
            part.groupBy("bucket").applyInArrow(
                match_bucket, f"bucket int, {output_schema}"
            )
            for part in shuffle_scratch.in_turns(
                packed_seeds, col("bucket") % num_passes
            )
        )
        bucketed = scratch.keep_by(matched_parts, "kind")
    first_candidates, unmatched = (
        bucketed.where(col("kind") == kind).select(inline("listed"))
        for kind in (HEAD, SURPLUS)
    )
    first_occurrences = build_lookup_table(
        first_candidates, ["seed"], F.min(struct(*occurrence_columns)).alias("first")
    )
    first_columns = (
        col("first")[name].alias(f"first_{name}") for name in occurrence_columns
    )
    surplus = scratch.keep(
        unmatched.join(first_occurrences.select("seed", *first_columns), "seed")
    )
    by_partition = surplus.withColumn(
        "shelf", document_partition_id(num_partitions)
    ).groupBy("shelf")
    packed_surplus = scratch.keep(
        by_partition.applyInArrow(pack_partition, output_schema)
    )
    return SharedSeeds(bucketed, surplus, packed_surplus, buckets, num_partitions)


def _bucket_seeds(
    sample: Kernel, wholes: list[str], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        keys = batch["key"]
        for texts in slice_texts(batch["text"]):
            seeds = sample(texts)
            struct_arrays = keys.take(pc.list_parent_indices(seeds)), seeds.flatten()
            buffer.append(
                pa.table(
                    {f.name: s.field(f.name) for s in struct_arrays for f in s.type}
                )
            )
            keys = keys[len(texts) :]
            if sum(map(len, buffer)) >= _BATCH_SEEDS:
                yield _pack_buckets(pa.concat_tables(buffer), wholes, buckets)
                buffer = []
    if sum(map(len, buffer)):
        yield _pack_buckets(pa.concat_tables(buffer), wholes, buckets)


def _packed_seed_dtype(wholes: list[str]) -> np.dtype:
    """Return the structured dtype of a packed seed.

    ``has`` is a validity bitmap for its passage hashes. The non-null hashes are stored separately.
    """
    validity_field = ("has", "u1", (-(-len(wholes) // 8),))
    return np.dtype(
        [("seed", "<i8"), ("position", "<i4"), ("role", "i1"), validity_field]
    )


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the frequency of each element's value, in input order."""
    order = np.argsort(values)
    frequencies = np.empty(len(values), np.int32)
    _, counts = _find_runs(values[order])
    frequencies[order] = np.repeat(counts, counts)
    return frequencies


def _argsort_by_seed(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices by seed, key and position, and the start of each sorted row's seed run."""
    order = pc.sort_indices(
        rows,
        [(name, "ascending") for name in (*DOCUMENT_KEY, "position")],
        null_placement="at_start",
    ).to_numpy()
    seeds = rows["seed"].to_numpy()
    order = order[np.argsort(seeds[order], kind="stable")]
    return order, np.repeat(*_find_runs(seeds[order]))


def _pack_buckets(rows: pa.Table, wholes: list[str], buckets: int) -> pa.RecordBatch:
    """Pack seeds into one row per bucket, run-length encoding the document keys with ``counts``."""
    seeds = np.zeros(len(rows), _packed_seed_dtype(wholes))
    seed_hashes = rows["seed"].to_numpy()
    seeds["seed"], seeds["position"] = seed_hashes, rows["position"].to_numpy()
    is_valid = np.column_stack([rows[name].is_valid().to_numpy() for name in wholes])
    passage_hashes = np.column_stack(
        [rows[name].fill_null(0).to_numpy() for name in wholes]
    )
    seeds["has"] = np.packbits(is_valid, axis=1)

    frequent_indices = np.flatnonzero(
        _count_occurrences(seed_hashes) > _MAX_BUCKET_OCCURRENCES
    )
    order, run_starts = _argsort_by_seed(rows.take(frequent_indices))
    surplus_indices = frequent_indices[
        order[np.arange(len(order)) - run_starts >= _MAX_BUCKET_OCCURRENCES]
    ]
    seeds["role"][frequent_indices], seeds["role"][surplus_indices] = (
        _FREQUENT,
        _SURPLUS,
    )
    bucket_ids = seed_hashes % buckets
    bucket_ids[surplus_indices] = (
        bucket_ids[0] + surplus_indices * buckets // len(seeds)
    ) % buckets

    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket_ids = bucket_ids[order]
    is_valid = is_valid.take(order, axis=0)
    passage_hashes = passage_hashes.take(order, axis=0)
    key_codes = (
        rows[name].combine_chunks().dictionary_encode("encode").indices
        for name in DOCUMENT_KEY
    )
    key_starts, counts = _find_runs(
        bucket_ids, *(codes.to_numpy()[order] for codes in key_codes)
    )
    seed_offsets = np.append(_find_runs(bucket_ids)[0], len(seeds))
    key_offsets = np.searchsorted(key_starts, seed_offsets)
    valid_indices = np.flatnonzero(is_valid)
    hash_offsets = np.searchsorted(valid_indices, seed_offsets * len(wholes))
    return pa.record_batch(
        {
            **{
                n: to_list_array(
                    key_offsets, rows[n].take(order[key_starts]).combine_chunks()
                )
                for n in DOCUMENT_KEY
            },
            "counts": to_binary_array(counts.astype("<i4"), key_offsets),
            "seeds": to_binary_array(seeds.take(order), seed_offsets),
            "wholes": to_binary_array(
                passage_hashes.ravel()[valid_indices].astype("<i4"), hash_offsets
            ),
            "bucket": bucket_ids[seed_offsets[:-1]].astype(np.int32),
        }
    )


def _match_first_occurrences(bucket: pa.Table, wholes: list[str]) -> pa.Table:
    """Match each occurrence of a shared seed to that seed's first occurrence in the bucket.

    The ``first_*`` columns are not meaningful for surplus rows.
    """
    seeds = from_binary_array(bucket["seeds"], _packed_seed_dtype(wholes))
    counts = from_binary_array(bucket["counts"], "<i4")
    is_valid = np.unpackbits(seeds["has"], axis=1, count=len(wholes)).view(bool)
    passage_hashes = np.zeros(is_valid.shape, np.int32)
    passage_hashes[is_valid] = from_binary_array(bucket["wholes"], "<i4")

    shared_indices = np.flatnonzero(
        (_count_occurrences(seeds["seed"].copy()) > 1) | (seeds["role"] != _RARE)
    )
    # Store the few frequent seeds contiguously so reads can skip the pages of all other seeds.
    shared_indices = shared_indices[
        np.argsort(seeds["role"][shared_indices], kind="stable")
    ]
    seeds, is_valid, passage_hashes = (
        array.take(shared_indices, axis=0)
        for array in (seeds, is_valid, passage_hashes)
    )
    key_indices = np.repeat(np.arange(len(counts)), counts)[shared_indices]
    key_columns = {
        name: pc.list_flatten(bucket[name]).combine_chunks().take(key_indices)
        for name in DOCUMENT_KEY
    }
    seed_hashes, position, role = (
        seeds[name].copy() for name in ("seed", "position", "role")
    )

    # Keep all passage hashes of a frequent seed, since it also has occurrences in other buckets.
    keep_mask = is_valid & np.isin(seed_hashes, seed_hashes[role != _RARE])[:, None]
    keep_mask[is_valid] |= (
        _count_occurrences((seed_hashes[:, None] + passage_hashes)[is_valid]) > 1
    )
    occurrence_columns = key_columns | {"position": pa.array(position)}
    occurrence_columns |= {
        name: pa.array(passage_hashes[:, i], mask=~keep_mask[:, i])
        for i, name in enumerate(wholes)
    }

    order, run_starts = _argsort_by_seed(
        pa.table(key_columns | {"position": position, "seed": seed_hashes})
    )
    first_indices = np.empty_like(order)
    first_indices[order] = order[run_starts]
    first_columns = {
        f"first_{name}": column.take(first_indices)
        for name, column in occurrence_columns.items()
    }
    return pa.table(
        occurrence_columns | first_columns | {"seed": seed_hashes, "role": role}
    )


def _partition_bucket(
    rows: pa.Table, wholes: list[str], num_partitions: int
) -> pa.Table:
    """Pack a matched bucket by document partition.

    Surplus rows and the first occurrence of each frequent seed are emitted as separate lists.
    """
    frequent_start, surplus_start = np.searchsorted(
        rows["role"].to_numpy(), [_FREQUENT, _SURPLUS]
    )
    _, unique_indices = np.unique(
        rows["seed"].to_numpy()[frequent_start:surplus_start], return_index=True
    )
    frequent_seeds = rows.take(frequent_start + unique_indices)
    first_columns = {
        name: frequent_seeds[f"first_{name}"]
        for name in (*DOCUMENT_KEY, "position", *wholes)
    }
    return union_tables(
        pack_by_partition(rows[:surplus_start], wholes, num_partitions),
        pack_unmatched(
            pa.table(first_columns | {"seed": frequent_seeds["seed"]}), wholes, HEAD
        ),
        pack_unmatched(rows[surplus_start:], wholes, SURPLUS),
    )
