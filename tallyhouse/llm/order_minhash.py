"""Order MinHash fingerprints, with built-in functions only.

After Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Equal k-mers are
numbered by occurrence, so repeats count. Each component picks the numbered k-mers of least hash,
puts them back in text order and hashes that tuple. Two texts agree in a component only if they
share those k-mers in the same order: unlike plain MinHash, moving passages around changes it.

One sort serves several components. As in one-permutation hashing, a permutation's range is cut
into bins, and each bin picks its own least k-mers. One that has too few for a tuple goes on to the
next ranked ones, so the components of a short text hold order too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_remove,
    concat,
    flatten,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import let, text_or_empty, shingle_hashes, split_words

# A k-mer is one long, its hash above its position, since longs sort much faster than structs.
_LOW_32_MASK = (1 << 32) - 1
_HEX_DIGITS = 8
_EMPTY_COMPONENT = "0" * _HEX_DIGITS


@dataclass(frozen=True)
class FingerprintConfig:
    """A fingerprint has ``permutations`` x 2^``bin_bits`` components of ``tuple_size`` k-mers."""

    kmer_words: int = 3
    tuple_size: int = 2
    permutations: int = 2
    bin_bits: int = 5


def with_fingerprints(
    documents: DataFrame, shape: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Add ``fingerprint`` to every row; see ``fingerprint``."""
    return documents.withColumn(
        "fingerprint", fingerprint(split_words(text_or_empty()), shape)
    )


def fingerprint(
    tokens: Column, shape: FingerprintConfig = FingerprintConfig()
) -> Column:
    """Eight hex digits per component of an array of words; zeros for a bin without a k-mer.

    Fewer words than a k-mer has, or none, count as a single k-mer, so null, empty and blank texts
    share one fingerprint. The cost is n log n for n words, however repetitive they are.
    """

    def components(hashes: Column, kmers: Column) -> Column:
        def under(seed: Column) -> Column:
            return let(
                _permute_kmers(kmers, seed),
                lambda ranked: _tuple_hashes(hashes, ranked, shape),
            )

        seeds = sequence(lit(1), lit(shape.permutations))
        return array_join(flatten(transform(seeds, under)), "")

    def of_kmers(hashes: Column) -> Column:
        packed = transform(hashes, lambda own, at: shiftleft(own, 32).bitwiseOR(at))
        return let(
            let(sort_array(packed), _hash_with_occurrence_index),
            lambda kmers: components(hashes, kmers),
        )

    filled = let(
        tokens, lambda own: when(F.size(own) > 0, own).otherwise(array(lit("")))
    )
    return let(shingle_hashes(filled, shape.kmer_words), of_kmers)


def estimate_similarity(
    one: Column, other: Column, shape: FingerprintConfig = FingerprintConfig()
) -> Column:
    """From 0 to 1: about the share of k-mers that two fingerprints' texts have in the same order.

    A tuple agrees if all of its k-mers do, hence the root of the share of agreeing components.
    """
    ones, others = (
        regexp_extract_all(x, lit(f".{{{_HEX_DIGITS}}}"), 0) for x in (one, other)
    )
    votes = zip_with(
        ones,
        others,
        lambda a, b: when((a != _EMPTY_COMPONENT) | (b != _EMPTY_COMPONENT), a == b),
    )
    share = let(
        array_compact(votes),
        lambda cast: F.size(array_remove(cast, False)) / F.size(cast),
    )
    return F.pow(share, 1 / shape.tuple_size)


def _hash_with_occurrence_index(kmers: Column) -> Column:
    """Fold into the hash of each sorted k-mer how many equal ones precede it in the text."""

    def begins_run(at: Column) -> Column:
        return shiftright(kmers[at].bitwiseXOR(kmers[at - 1]), 32) != 0

    def earlier(edges: Column) -> Column:
        def of_run(end: Column, run: Column) -> Column:
            more = end - edges[run] - 1
            return when(more == 0, lit([0])).otherwise(sequence(lit(0), more))

        return flatten(transform(F.slice(edges, 2, F.size(edges)), of_run))

    size = F.size(kmers)
    inner = F.filter(F.slice(sequence(lit(1), size), 1, size - 1), begins_run)
    counts = let(concat(lit([0]), inner, array(size)), earlier).cast("array<bigint>")
    return zip_with(
        kmers, counts, lambda kmer, count: kmer.bitwiseXOR(shiftleft(count, 32))
    )


def _permute_kmers(kmers: Column, seed: Column) -> Column:
    """The k-mers in the order of a seeded permutation of their hashes; positions are untouched."""

    def permuted(kmer: Column) -> Column:
        return kmer.bitwiseXOR(shiftleft(xxhash64(seed, shiftright(kmer, 32)), 32))

    return sort_array(transform(kmers, permuted))


def _bin_index(kmer: Column, shape: FingerprintConfig) -> Column:
    return shiftrightunsigned(kmer, 64 - shape.bin_bits) if shape.bin_bits else lit(0)


def _tuple_hashes(hashes: Column, ranked: Column, shape: FingerprintConfig) -> Column:
    """Per bin, the hash of a few ranked k-mers from its first on, put back into text order.

    The ranking wraps round, so a tuple is short only if the whole text has too few k-mers.
    """
    size = F.size(ranked)

    def component(first: Column) -> Column:
        places = sequence(first - 1, first + least(size, lit(shape.tuple_size)) - 2)
        own = transform(places, lambda place: ranked[pmod(place, size)])
        positions = sort_array(
            transform(own, lambda kmer: kmer.bitwiseAND(_LOW_32_MASK))
        )
        hashed = xxhash64(transform(positions, lambda at: hashes[at])).bitwiseAND(
            _LOW_32_MASK
        )
        return when(first > 0, lpad(lower(F.hex(hashed)), _HEX_DIGITS, "0")).otherwise(
            _EMPTY_COMPONENT
        )

    def of_bins(bins: Column) -> Column:
        numbers = sequence(lit(0).cast("bigint"), lit((1 << shape.bin_bits) - 1))
        firsts = transform(numbers, lambda number: array_position(bins, number))
        return transform(firsts, component)

    return let(transform(ranked, lambda kmer: _bin_index(kmer, shape)), of_bins)
