"""Exact set membership as a column expression, using a Bloom filter cascade.

Based on Larisch et al., "CRLite" (2017). The first level stores the member keys. The second stores
the first level's false positives among the other keys of the universe, the third stores the second
level's false positives among the members, and so on until a level has none. Lookups are exact for
keys in the universe, cost a few bytes per member key and need no join.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bitmap_construct_agg,
    col,
    conv,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from tallyhouse.scratch import ScratchDir

# Each level costs a few Spark jobs, so use a rate below the space-optimal one to get fewer levels.
_FALSE_POSITIVE_RATE = 1 / 64
_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter salted with ``depth``, so false positives are independent across levels."""

    depth: int
    hashes: int
    bits: bytes

    def may_hold(self, key: Column) -> Column:
        def is_set(position: Column) -> Column:
            byte = substring(
                lit(self.bits), (shiftright(position, 3) + 1).cast("int"), 1
            )
            return getbit(conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

        return forall(
            _bit_positions(key, self.depth, self.hashes, len(self.bits)), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        """Test a key in the universe for membership: members match an odd number of leading levels."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return is_member


def build_cascade(
    member_keys: DataFrame, universe: DataFrame, max_bytes: int = 64 << 20
) -> BloomCascade:
    """Build a cascade from two single-column DataFrames of keys, ignoring duplicates and nulls.

    The universe is scanned twice and never shuffled. The cascade is embedded in the query plan,
    so a ValueError is raised before collecting a level that would take it over ``max_bytes``.
    The default fits about 20 million member keys.
    """
    universe = universe.toDF("key").dropna()
    levels: list[BloomFilter] = []
    with ScratchDir(member_keys.sparkSession, "cascade") as scratch:
        members = scratch.keep(member_keys.toDF("key").dropna().distinct())
        probe_keys, num_probes = (
            universe,
            universe.agg(approx_count_distinct("key")).first()[0],
        )
        while count := members.count():
            # Size the first level for fewer false positives than members, whatever the universe size.
            num_hashes = ceil(
                -log2(min(_FALSE_POSITIVE_RATE, count / (2 * num_probes + 1)))
            )
            num_bytes = max(64, ceil(count * num_hashes / log(2) / 8))
            if num_bytes + sum(len(level.bits) for level in levels) > max_bytes:
                raise ValueError(
                    f"the cascade needs over {max_bytes} bytes; split the list"
                )
            levels.append(
                _build_bloom_filter(members, len(levels), num_hashes, num_bytes)
            )
            matches = probe_keys.where(levels[-1].may_hold(col("key")))
            members, probe_keys, num_probes = (
                scratch.keep(_subtract_keys(matches, members)),
                members,
                0,
            )
    return BloomCascade(tuple(levels))


def _bit_positions(key: Column, depth: int, num_hashes: int, num_bytes: int) -> Column:
    salts = sequence(lit(depth << 8), lit((depth << 8) + num_hashes - 1))
    return transform(salts, lambda salt: pmod(xxhash64(salt, key), lit(8 * num_bytes)))


def _build_bloom_filter(
    members: DataFrame, depth: int, num_hashes: int, num_bytes: int
) -> BloomFilter:
    positions = members.select(
        explode(_bit_positions(col("key"), depth, num_hashes, num_bytes)).alias("place")
    )
    chunks = positions.groupBy(expr(f"place DIV {8 * _CHUNK_BYTES}")).agg(
        bitmap_construct_agg(col("place") % (8 * _CHUNK_BYTES))
    )
    bitmaps = dict(chunks.collect())
    empty_bitmap = bytes(_CHUNK_BYTES)
    bits = b"".join(
        bitmaps.get(i, empty_bitmap) for i in range(ceil(num_bytes / _CHUNK_BYTES))
    )
    return BloomFilter(depth, num_hashes, bits[:num_bytes])


def _subtract_keys(keys: DataFrame, members: DataFrame) -> DataFrame:
    flagged = keys.withColumn("member", lit(False)).union(
        members.select("key", lit(True))
    )
    return (
        flagged.groupBy("key")
        .agg(F.max("member").alias("any"))
        .where("NOT any")
        .select("key")
    )
