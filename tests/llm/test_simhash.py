"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm.corpus import read
from tallyhouse.llm.queries import simhash_groups
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    shard_masks,
)
from tests.llm.support import to_multiset, stored


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[pos : pos + 3] for pos in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = (str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes))
    return int("".join(bits) or "0", 2)


def group_within_radius(values, radius):
    groups = {value: {value} for value in values}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return groups


def test_groups_match_brute_force_reference(spark, corpus):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in stored(corpus)]
    groups = group_within_radius([bits for _, bits in rows], 3)

    def get_component_id(fingerprint):
        return min(
            (n for n, bits in rows if bits in groups[fingerprint] and n is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{bits:016x}", get_component_id(bits)) for doc_id, bits in rows
    ]
    assert to_multiset(simhash_groups(spark, corpus)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(3, 8), (3, 1 << 14), (6, 50), (0, 50)]
)
def test_links_chains_and_dense_clusters_regardless_of_tile_size(
    spark, radius, tile_size
):
    rng, values = random.Random(radius), {0, 2**64 - 1, 2**63, 2**63 - 1}

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = chain_end = rng.getrandbits(64)
    for _ in range(400):
        chain_end = flip_random_bits(chain_end, rng.choice((1, 2, 3, 3, 4, 6, 7)))
        values |= {
            chain_end,
            flip_random_bits(centre, rng.randint(1, 3)),
            rng.getrandbits(64),
        }
    signed = [value - (value >> 63 << 64) for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )
    roots = (
        (value, min(group))
        for value, group in group_within_radius(signed, radius).items()
    )
    assert to_multiset(
        cluster_fingerprints(fingerprints_df, radius, tile_size)
    ) == to_multiset((value, root) for value, root in roots if value != root)


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("tiles", [0, 300, 10**5, 10**6, 10**9])
def test_shard_masks_bound_shard_size_and_preserve_recall_at_any_scale(radius, tiles):
    masks = shard_masks(radius, tiles)
    assert len(masks) <= 20 and max(masks) < 2**64
    assert all(tiles < 2 << mask.bit_count() for mask in masks)
    for difference in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert any(not difference & mask for mask in masks)


def test_large_radius_uses_all_bits_including_sign_bit(spark):
    bits = sum(1 << bit for bit in range(0, 60, 4))
    values = [
        -(2**63),
        -(2**63) + bits,
        *(random.Random(n).getrandbits(63) for n in range(14)),
    ]
    assert max(shard_masks(15, len(values))) >= 2**63
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    assert cluster_fingerprints(fingerprints_df, 15, tile_size=1).collect() == [
        (values[1], values[0])
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, odd_corpus):
    docs_df = read(spark, odd_corpus)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = deduped_df.collect()
    assert set(rows) <= set(docs_df.collect())
    expected_ids = (-(2**63), 1, 4, 5, 6, 6, 8, 9, 2**63 - 1, None)
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        (doc_id,) for doc_id in expected_ids
    )
