"""Near-duplicate clustering with SimHash, using an exact, tiled comparison of fingerprints.

Distinct fingerprints are packed into tiles of equal popcount. Fingerprints within the Hamming
radius also have popcounts within the radius, so only those tiles are paired. Each task compares a
tile pair using XOR and bit counts. No match is missed, but matching pairs are never materialized
in full: a tile pair emits only the edges of a spanning forest, however dense the cluster is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import apply_text_kernel
from tallyhouse.llm.corpus import document_key, temp_column_name
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.operators.graph import connected_components
from tallyhouse.scratch import ScratchDir, materialize

_HASH_SEED = 42
_VOTES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text_bytes, shingle_words) for text_bytes in encoded],
            pa.int64(),
        )

    return apply_text_kernel(text, "bigint", lambda: fingerprint_batch)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Assign each input row to a near-duplicate group.

    Returns only ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``leads``.
    Fingerprints that differ in at most ``radius`` bits are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. ``leads`` flags the group's representative: the
    document with that ID, with ties broken by the smallest text hash. Null IDs sort last.
    Empty and null texts have fingerprint zero, so they are grouped together.
    """
    fingerprint_column = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_key().alias("key"), fingerprint_column),
        "fingerprints",
    )
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own")), "own"
    )
    roots = cluster_fingerprints(distinct_fingerprints.select("fingerprint"), radius)
    clustered = distinct_fingerprints.join(roots, "fingerprint", "left")
    clustered = materialize(
        clustered.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
    representatives = build_lookup_table(
        clustered, ["root"], F.min("own")["key"].alias("leader")
    )
    representative_lookup = clustered.join(representatives, "root").select(
        "fingerprint", "leader"
    )
    return fingerprints.join(representative_lookup, "fingerprint").select(
        "key.*",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row for each group's representative, with all columns, even if it is duplicated."""
    key_column = temp_column_name()
    groups = near_duplicate_groups(documents, shingle_words, radius)
    representatives = (
        groups.where("leads")
        .select(struct("doc_id", "text_hash").alias(key_column))
        .distinct()
    )
    deduplicated = documents.withColumn(key_column, document_key()).dropDuplicates(
        [key_column]
    )
    return deduplicated.join(representatives, key_column, "left_semi").drop(key_column)


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int = 1 << 14
) -> DataFrame:
    """Return each ``fingerprint`` that is connected to a smaller one, with its component's ``root``.

    Input fingerprints must be distinct. ``tile_size`` bounds per-task memory and does not affect
    the result.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63")
    with ScratchDir(fingerprints.sparkSession, "tiles") as scratch:
        tiles = scratch.keep(
            _build_tiles(_assign_shards(fingerprints, radius, tile_size), tile_size)
        )
        find_edges = partial(_spanning_edges, radius=radius)
        edges = _tile_pairs(tiles, radius).mapInArrow(
            find_edges, "node bigint, root bigint"
        )
        return connected_components(edges).withColumnRenamed("node", "fingerprint")


def shard_masks(radius: int, num_tiles: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    Such fingerprints match in at least n of ``radius + n`` bit bands, so each combination of n bands
    is a mask (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). A larger n gives
    finer shards but replicates each fingerprint more, so n is chosen to minimize the estimated
    cost for ``num_tiles`` tiles.
    """
    target_bits = max(2, num_tiles.bit_length())

    def get_band_width(matching_bands: int) -> int:
        return min(64 // (radius + matching_bands), ceil(target_bits / matching_bands))

    def estimate_cost(matching_bands: int) -> float:
        return comb(radius + matching_bands, matching_bands) * (
            1 + num_tiles / 2 ** (matching_bands * get_band_width(matching_bands))
        )

    matching_bands = min(range(1, 65 - radius), key=estimate_cost)
    band_width = get_band_width(matching_bands)
    band_masks = [
        ((1 << band_width) - 1) << (band * band_width)
        for band in range(radius + matching_bands)
    ]
    return list(map(sum, combinations(band_masks, matching_bands)))


def _assign_shards(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Assign fingerprints to shards of about ``tile_size`` so every matching pair shares a shard."""
    masks = np.array(
        shard_masks(radius, fingerprints.count() // tile_size), np.uint64
    ).view(np.int64)
    shards = (
        xxhash64(lit(mask_index), col("fingerprint").bitwiseAND(mask))
        for mask_index, mask in enumerate(masks.tolist())
    )
    popcount = bit_count("fingerprint").alias("ones")
    return fingerprints.select(
        "fingerprint", popcount, explode(array(*shards)).alias("shard")
    )


def _build_tiles(sharded: DataFrame, tile_size: int) -> DataFrame:
    """Group fingerprints by shard and popcount, then split into tiles of about ``tile_size``."""
    tile_counts = build_lookup_table(
        sharded, ["shard", "ones"], F.ceil(count("*") / tile_size).alias("tiles")
    )
    tile_index = pmod(xxhash64("fingerprint"), "tiles").alias("number")
    by_tile = sharded.join(tile_counts, ["shard", "ones"]).groupBy(
        struct("shard", "ones", tile_index).alias("tile")
    )
    return by_tile.agg(collect_list("fingerprint").alias("prints"))


def _tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each unordered pair of same-shard tiles whose popcounts are within the radius."""
    candidate_popcounts = explode(sequence(col("tile.ones"), col("tile.ones") + radius))
    lower = tiles.select(
        col("tile").alias("lower"), "tile.shard", candidate_popcounts.alias("ones")
    )
    upper = tiles.select(col("tile").alias("upper"), "tile.shard", "tile.ones")
    pairs = lower.join(upper, ["shard", "ones"]).where(col("lower") <= col("upper"))
    pairs_with_left = pairs.join(tiles.toDF("lower", "left"), "lower")
    return pairs_with_left.join(tiles.toDF("upper", "right"), "upper").select(
        "left", "right"
    )


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
            for left, right in zip(batch["left"], batch["right"])
        ]
        yield pa.record_batch(list(np.hstack(forests)), ["node", "root"])


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a 2 x N array of two tiles' non-root fingerprints and each one's component minimum."""
    nodes = np.union1d(left, right)
    parents = np.arange(len(nodes))
    left_nodes = np.searchsorted(nodes, left)
    right_nodes = np.searchsorted(nodes, right)
    batch_size = max(1, _PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        differing_bits = (left[start : start + batch_size, None] ^ right).view(
            np.uint64
        )
        rows, columns = divmod(
            np.flatnonzero(np.bitwise_count(differing_bits) <= radius), len(right)
        )
        _union_components(parents, left_nodes[start + rows], right_nodes[columns])
    roots = nodes[parents]
    return np.stack([nodes, roots])[:, nodes != roots]


def _union_components(
    parents: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> None:
    """Union the paired nodes in place, compressing every path to its component's smallest node."""
    while (is_unmerged := parents[left_nodes] != parents[right_nodes]).any():
        left_nodes = parents[left_nodes[is_unmerged]]
        right_nodes = parents[right_nodes[is_unmerged]]
        np.minimum.at(
            parents,
            np.maximum(left_nodes, right_nodes),
            np.minimum(left_nodes, right_nodes),
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents
