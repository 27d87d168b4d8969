"""Remove passages that also appear in an earlier document, verbatim or with a few edits.

1. Seeds: every document is sampled at the minimizers of its word k-mers.
2. Anchors: each seed is joined to its first occurrence in the corpus. This yields one row per seed,
   whereas pairing all occurrences of a frequent passage would be quadratic.
3. Chains: the anchors between two documents are chained collinearly, with gap costs.
4. Passages: only the words around each chain are fetched and aligned.

The first occurrence of a seed may be in a document that contains only a fragment of a passage. For
words not yet covered by a passage, steps 2 to 4 are therefore repeated with join keys that no
fragment contains. One is the hash of a full passage-length window at every position, which finds
every verbatim duplicate. The other is every pair of seeds up to a passage length apart, which spans
edits and fragment boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from tallyhouse.llm.batches import to_list_array, splitmix64, word_hashes
from tallyhouse.llm.chaining import (
    Anchor,
    Match,
    align,
    find_collinear_chains,
    drop_redundant_anchors,
)
from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    document_key,
    let,
    temp_column_name,
    replace_text,
    split_words,
)
from tallyhouse.llm.seed_buckets import find_shared_seeds
from tallyhouse.llm.seed_pairs import build_seed_pairs
from tallyhouse.llm.seed_shelves import (
    FIRST_DOCUMENT_KEY,
    DOCUMENT_KEY,
    SharedSeeds,
    unpack_match_flags,
    document_partition_id,
    unpack_occurrences,
)
from tallyhouse.operators.frames import build_lookup_table, union_by_name
from tallyhouse.scratch import ScratchDir, materialize
from tallyhouse.session import (
    estimated_bytes,
    releasing_shuffles,
    get_shuffle_partitions,
)

# Words are fetched for alignment in pages, so a long source isn't copied for each match.
_PAGE_WORDS = 64
# Passages are indexed by section, so a seed is checked only against nearby passages.
_SECTION_WORDS = 1024
# Seeds are shuffled in up to _PARTS sequential parts, so only one is on disk at a time.
_PARTS, _PART_BYTES = 8, 1 << 26
# Bytes of input text per seed bucket, anchor bucket and document partition.
_BUCKET_BYTES = 1 << 22
_MATCH_TYPE = pa.struct(dict.fromkeys(Match._fields, pa.int32()))


@dataclass(frozen=True)
class SearchConfig:
    """Passage matching thresholds and seed sampling density.

    ``min_words``, ``identity``: a passage's minimum length and minimum fraction of unedited words.
    ``seed_words``, ``window``: the k-mer length, and the number of consecutive k-mers per minimizer.
    A run of ``seed_words + window - 1`` unedited words always contains a seed; a shorter run may.
    ``min_chain_words``: the minimum number of words a chain must span to be aligned.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int = 5
    window: int = 3
    min_chain_words: int = 16

    def __post_init__(self) -> None:
        if self.min_words - self.window + 1 < max(
            self.seed_words, self.min_chain_words
        ):
            raise ValueError("min_words is too small for these seeds and this window")

    @property
    def wholes(self) -> list[str]:
        """Column names for hashes of ``min_words`` words starting 0, 1, 2 ... words before a seed."""
        return [f"whole{lookback}" for lookback in range(self.window)]

    @property
    def margin(self) -> int:
        """How far a chain is extended beyond its anchors; more distant anchors start a new chain."""
        return 2 * self.min_words


def deduplicate(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove duplicate passages from each row's ``text``, keeping the first occurrence of each.

    Adds ``passages`` (see ``find_passages``), ``n_removed_words``, and ``shares_passage``, which
    is also true for source documents. Other texts, including null and empty ones, are unchanged,
    and duplicate rows all get the same result.
    """
    found = find_passages(documents, search)
    passage = struct(
        "start", "end", "source_doc_id", "source_start", "source_end", "edits"
    )
    matched_docs = found.select("key", passage.alias("passage")).unionByName(
        found.select(col("source").alias("key")).distinct(), allowMissingColumns=True
    )
    key_col = temp_column_name()
    passages_col = temp_column_name()
    cleaned_col = temp_column_name()
    passages_by_key = build_lookup_table(
        matched_docs, ["key"], sort_array(collect_list("passage")).alias("all")
    )
    df = documents.withColumn(key_col, document_key()).join(
        passages_by_key.toDF(key_col, passages_col), key_col, "left"
    )
    affected_text = when(size(passages_col) > 0, col("text"))
    remove_ranges_udf = udf(
        _remove_word_ranges, "text string, words bigint", useArrow=True
    )
    df = df.withColumn(
        cleaned_col,
        remove_ranges_udf(
            affected_text, col(passages_col)["start"], col(passages_col)["end"]
        ),
    )
    output_columns = {
        "passages": coalesce(passages_col, array()),
        "n_removed_words": col(cleaned_col)["words"],
        "shares_passage": isnotnull(passages_col),
    }
    df = replace_text(df, coalesce(col(cleaned_col)["text"], "text")).withColumns(
        output_columns
    )
    return df.drop(key_col, passages_col, cleaned_col)


def find_passages(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with an earlier source document.

    The columns are ``doc_id``, ``source_doc_id``, the two documents' keys ``key`` and ``source``,
    the word ranges ``start``, ``end``, ``source_start`` and ``source_end``, and ``edits``.
    Documents are ordered by ``doc_id``, nulls first, then by text hash. Passages may overlap;
    text repeated only within a single document is ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(document_key().alias("key"), "text")
    text_bytes = (
        texts.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )
    with ScratchDir(spark, "passages") as scratch, releasing_shuffles(spark):

        def extract_passages(raw_chains: DataFrame) -> DataFrame:
            with ScratchDir(spark, "chains") as temp_dir:
                chains = temp_dir.keep(_add_chain_ids(raw_chains))
                pages = temp_dir.keep(
                    _hash_pages(texts, _required_pages(chains, search))
                )
                return scratch.keep(_align_chains(chains, pages, search))

        seeds = _build_seed_index(texts, text_bytes, search, scratch)
        first_pass = extract_passages(_seed_chains(seeds, search))
        covered = scratch.keep(_covered_ranges(first_pass, search))
        candidates = scratch.keep(_find_uncovered_candidates(seeds, first_pass, search))
        verbatim_anchors = _full_window_anchors(
            seeds, candidates, covered, search, scratch
        )
        pair_anchors = _pair_anchors(seeds, candidates, covered, search, scratch)
        second_pass = extract_passages(
            _build_chains(
                union_by_name([verbatim_anchors, pair_anchors]), seeds.shelves, search
            )
        )
        return materialize(
            union_by_name([first_pass, second_pass]).distinct(), "passages"
        )


def _build_seed_index(
    texts: DataFrame, text_bytes: int, search: SearchConfig, scratch: ScratchDir
) -> SharedSeeds:
    texts = texts.withColumn("text", col("text").cast("string"))
    n_parts = min(_PARTS, 1 + text_bytes // _PART_BYTES)
    n_buckets = n_parts + text_bytes // _BUCKET_BYTES
    sample_seeds = partial(_minimizers, search=search)
    n_partitions = max(
        4 * get_shuffle_partitions(texts.sparkSession), text_bytes // _BUCKET_BYTES
    )
    return find_shared_seeds(
        texts, sample_seeds, search.wholes, n_buckets, n_partitions, n_parts, scratch
    )


def _minimizers(texts: pa.Array, search: SearchConfig) -> pa.Array:
    words, bounds = word_hashes(texts)
    doc_index = np.repeat(np.arange(len(texts)), np.diff(bounds))
    position = np.arange(len(words)) - bounds[doc_index]
    remaining = np.diff(bounds)[doc_index] - position
    padded = np.concatenate(
        [words, np.zeros(search.min_words + search.window, np.uint64)]
    )

    kmers = splitmix64(
        _rolling_hashes(padded, search.seed_words)[: len(words) + search.window]
    )
    min_hashes = kmers[: len(words)].copy()
    min_offsets = np.zeros(len(words), np.int16)
    for shift in range(1, search.window):
        shifted = kmers[shift : shift + len(words)]
        min_offsets[shifted < min_hashes] = shift
        np.minimum(min_hashes, shifted, out=min_hashes)
    window_starts = np.flatnonzero(remaining >= search.window + search.seed_words - 1)
    seed_indices = window_starts + min_offsets[window_starts]
    seed_indices = seed_indices[np.diff(seed_indices, prepend=-1) > 0]

    seeds = {
        "position": position[seed_indices].astype(np.int32),
        "seed": kmers[seed_indices].view(np.int64),
    }
    full_window_hashes = splitmix64(
        _rolling_hashes(padded, search.min_words)[: len(words)]
    )
    context_hashes = np.zeros(len(seed_indices), np.uint64)
    for lookback, name in enumerate(search.wholes):
        # Assign each start to the minimizer of its own window, which is the same in every copy.
        starts = np.maximum(seed_indices - lookback, 0)
        is_valid = (position[seed_indices] >= lookback) & (
            min_offsets[starts] == lookback
        )
        is_valid &= remaining[starts] >= search.min_words
        seeds[name] = pa.array(
            full_window_hashes[starts].astype(np.int32), mask=~is_valid
        )
        context_hashes = splitmix64(
            context_hashes + full_window_hashes[starts] * is_valid
        )
    block_starts = seed_indices - position[seed_indices] % search.min_words
    keep_mask = ~_repeated_seed_mask(seeds["seed"], context_hashes, block_starts)
    rows = pa.StructArray.from_arrays(seeds.values(), seeds).filter(keep_mask)
    return to_list_array(np.searchsorted(seed_indices[keep_mask], bounds), rows)


def _rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of each run of ``length`` words recursively from its halves."""
    if length == 1:
        return words
    suffix_len = 1 if length % 2 else length // 2
    prefixes = _rolling_hashes(words, length - suffix_len)
    suffixes = words if suffix_len == 1 else prefixes
    return (
        prefixes[:-suffix_len] * np.uint64(pow(0x9E3779B97F4A7C15, suffix_len, 2**64))
        + suffixes[length - suffix_len :]
    )


def _repeated_seed_mask(
    seeds: np.ndarray, context_hashes: np.ndarray, block_starts: np.ndarray
) -> np.ndarray:
    """Flag seeds that duplicate their neighbours, as in a text that repeats a single phrase.

    Each would start a separate chain, yet the first and last in a passage-length block cover the
    same words. A seed whose full-window hashes differ from a neighbour's is not flagged.
    """
    order = np.argsort(seeds, kind="stable")
    same_group = (np.diff(seeds[order]) == 0) & (np.diff(block_starts[order]) == 0)
    is_repeat = same_group & (np.diff(context_hashes[order]) == 0)
    is_redundant = np.zeros(len(seeds), bool)
    is_redundant[order[1:-1]] = is_repeat[:-1] & is_repeat[1:]
    return is_redundant


def _split_by_column(df: DataFrame, column: str) -> list[DataFrame]:
    """Hash-partition a materialized DataFrame on ``column`` into a list of DataFrames."""
    n_parts = min(_PARTS, 1 + estimated_bytes(df) // _PART_BYTES)
    return [
        df.where(pmod(xxhash64(column), lit(n_parts)) == part)
        for part in range(n_parts)
    ]


def _repeats(df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Join each occurrence of a ``seed`` seen in an earlier document to its ``first`` occurrence."""
    first = F.min(struct("key", "position")).alias("first")
    with ScratchDir(df.sparkSession, "seeds") as temp_dir:
        parts = _split_by_column(temp_dir.keep(df), "seed")
        joined_parts = (
            part.join(build_lookup_table(part, ["seed"], first), "seed")
            for part in parts
        )
        return union_by_name(
            scratch.keep(_filter_cross_document_seeds(part).drop("seed", "source"))
            for part in joined_parts
        )


def _filter_cross_document_seeds(seeds: DataFrame) -> DataFrame:
    """Keep seeds that first occur in another document, adding its key as ``source``."""
    return seeds.withColumn("source", col("first.key")).where("key != source")


def _anchor(length: int, position_col: str = "position") -> Column:
    return array(position_col, f"first.{position_col}", lit(length))


def _key(columns: list[str]) -> Column:
    return struct(
        *(col(column).alias(name) for column, name in zip(columns, DOCUMENT_KEY))
    )


def _seed_chains(seeds: SharedSeeds, search: SearchConfig) -> DataFrame:
    """Chain seeds against their first occurrences, using a full window if shared, else a k-mer."""

    def chain_partition(packed: pa.Table) -> pa.Table:
        occurrences = unpack_occurrences(packed)
        match_flags = unpack_match_flags(packed, search.window)
        lookback = match_flags.argmax(axis=1)
        starts = (
            occurrences[name].to_numpy() - lookback
            for name in ("position", "first_position")
        )
        length = np.where(
            match_flags[:, 0] | (lookback > 0), search.min_words, search.seed_words
        )
        triples = np.column_stack([*starts, length]).astype(np.int32)
        documents = occurrences.select([*DOCUMENT_KEY, *FIRST_DOCUMENT_KEY])
        return _chain_anchors(documents, _group_ids(documents), triples, search)

    schema = _chain_schema(seeds.surplus.schema["doc_id"].dataType)
    return (
        seeds.later()
        .drop("seed")
        .groupBy("shelf")
        .applyInArrow(chain_partition, schema)
    )


def _covered_ranges(found: DataFrame, search: SearchConfig) -> DataFrame:
    """Collect, per document ``section``, the sorted passage ``ranges`` its anchors can overlap."""
    bounds = (greatest(col("start") - search.margin, lit(0)), col("end"))
    section = explode(sequence(*(floor(bound / _SECTION_WORDS) for bound in bounds)))
    ranges = sort_array(collect_set(struct("start", "end"))).alias("ranges")
    return found.withColumn("section", section).groupBy("key", "section").agg(ranges)


def _flag_uncovered(df: DataFrame, covered: DataFrame, length: int) -> DataFrame:
    """Add ``open``: whether any of the ``length`` words from ``position`` is still uncovered."""
    is_uncovered = col("reach") < col("position") + length
    return _add_next_uncovered_position(df, covered).select(
        *df.columns, is_uncovered.alias("open")
    )


def _add_next_uncovered_position(df: DataFrame, covered: DataFrame) -> DataFrame:
    """Add ``reach``: the first word position at or after ``position`` not covered by a passage."""

    def skip_covered(acc: Column, passage: Column) -> Column:
        return greatest(acc, when(passage["start"] <= acc, passage["end"]))

    start = col("position")
    with_section = df.withColumn("section", floor(start / _SECTION_WORDS))
    next_uncovered = coalesce(aggregate("ranges", start, skip_covered), start)
    # Each section has hundreds of seeds; a shuffle hash join avoids sorting them.
    joined = with_section.join(covered.hint("shuffle_hash"), ["key", "section"], "left")
    return joined.select(*df.columns, next_uncovered.alias("reach"))


def _find_uncovered_candidates(
    seeds: SharedSeeds, found: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find second-pass candidates among later seed occurrences near words that no passage covers.

    A non-null ``seed`` lies within a passage length of an uncovered seed. Any other row is a window
    of ``min_words`` words that is not fully covered and also appears at its seed's first occurrence.
    """

    def find_candidates(packed: pa.Table, passages: pa.Table) -> pa.Table:
        return _find_partition_candidates(packed, passages, search)

    schema = seeds.surplus.select(
        *DOCUMENT_KEY, "position", *FIRST_DOCUMENT_KEY, "first_position", "seed"
    ).schema
    ranges = found.select("key.*", "start", "end").withColumn(
        "shelf", document_partition_id(seeds.shelves)
    )
    cogrouped = seeds.later().groupBy("shelf").cogroup(ranges.groupBy("shelf"))
    return cogrouped.applyInArrow(find_candidates, schema)


def _find_partition_candidates(
    packed: pa.Table, passages: pa.Table, search: SearchConfig
) -> pa.Table:
    occurrences = unpack_occurrences(packed)
    # Map all documents onto one axis, spaced widely enough that no range spans two documents.
    doc_offsets = (
        _group_ids(
            pa.concat_tables(
                [occurrences.select(DOCUMENT_KEY), passages.select(DOCUMENT_KEY)]
            )
        )
        << 32
    )
    positions = doc_offsets[: len(occurrences)] + occurrences["position"].to_numpy()
    starts, ends = (
        np.sort(
            np.append(doc_offsets[len(occurrences) :] + passages[name].to_numpy(), -1)
        )
        for name in ("start", "end")
    )
    gaps = starts[1:] > ends[:-1]
    starts, ends = starts[np.append(True, gaps)], ends[np.append(gaps, True)]

    def is_uncovered(pos: np.ndarray, length: int) -> np.ndarray:
        return ends[np.searchsorted(starts, pos, "right") - 1] < pos + length

    indices, lookbacks = np.nonzero(unpack_match_flags(packed, search.window))
    keep_mask = is_uncovered(positions[indices] - lookbacks, search.min_words)
    indices = indices[keep_mask]
    lookbacks = lookbacks[keep_mask].astype(np.int32)
    windows = occurrences.select([*DOCUMENT_KEY, *FIRST_DOCUMENT_KEY]).take(indices)
    for name in ("position", "first_position"):
        windows = windows.append_column(
            name, pa.array(occurrences[name].to_numpy()[indices] - lookbacks)
        )

    uncovered = np.append(
        np.sort(positions[is_uncovered(positions, search.seed_words)]), 2**63 - 1
    )
    is_nearby = (
        uncovered[np.searchsorted(uncovered, positions - search.min_words)]
        <= positions + search.min_words
    )
    candidate_seeds = pa.table({"seed": occurrences["seed"].filter(is_nearby).unique()})
    return pa.concat_tables([windows, candidate_seeds], promote_options="default")


def _full_window_anchors(
    seeds: SharedSeeds,
    candidates: DataFrame,
    covered: DataFrame,
    search: SearchConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Anchor each uncovered window of ``min_words`` words, at any offset, to its first occurrence.

    A window is looked up only if it does not appear at the first occurrence of its seed.
    """

    def build_window(lookback: int, name: str) -> Column:
        seed = when(isnotnull(name), xxhash64("seed", name))
        return struct(
            (col("position") - lookback).alias("position"), seed.alias("seed")
        )

    windows = inline(array(*starmap(build_window, enumerate(search.wholes))))
    duplicates = _repeats(
        seeds.differing().select("key", windows).where(isnotnull("seed")), scratch
    )
    lookup_matches = (
        _flag_uncovered(duplicates, covered, search.min_words)
        .where("open")
        .drop("open")
    )
    first = struct(
        _key(FIRST_DOCUMENT_KEY).alias("key"), col("first_position").alias("position")
    )
    known_matches = candidates.where(isnull("seed")).withColumns(
        {"key": _key(DOCUMENT_KEY), "first": first}
    )
    matches = _filter_cross_document_seeds(
        union_by_name([lookup_matches, known_matches.select(lookup_matches.columns)])
    )
    anchor = _anchor(search.min_words).alias("anchor")
    return scratch.keep(
        matches.select("key", "source", anchor, lit(True).alias("verbatim"))
    )


def _pair_anchors(
    seeds: SharedSeeds,
    candidates: DataFrame,
    covered: DataFrame,
    search: SearchConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Anchor each chainable seed pair near an uncovered seed to the pair's first occurrence."""
    candidate_seeds = scratch.keep(candidates.select("seed").dropna().distinct())
    first_doc_hash = xxhash64(*FIRST_DOCUMENT_KEY).alias("home")
    first_position = col("first_position").alias("there")
    occurrences = seeds.holders(candidate_seeds).select(
        _key(DOCUMENT_KEY).alias("key"),
        "position",
        "seed",
        first_doc_hash,
        first_position,
    )
    distance_range = (
        max(1, search.min_chain_words - search.seed_words),
        search.min_words,
    )
    anchor = explode(
        array(_anchor(search.seed_words), _anchor(search.seed_words, "far"))
    )

    def build_anchors(pairs: DataFrame) -> DataFrame:
        first = F.min(struct("key", "position", "far")).alias("first")
        first_occurrences = build_lookup_table(
            pairs.where(col("leading")), ["seed"], first
        )
        duplicates = _filter_cross_document_seeds(
            pairs.where("open").join(first_occurrences, "seed")
        )
        return scratch.keep(
            duplicates.select("key", "source", anchor.alias("anchor")).distinct()
        )

    with ScratchDir(candidates.sparkSession, "pairs") as temp_dir:
        with_coverage = temp_dir.keep(
            _add_next_uncovered_position(occurrences, covered)
        )
        pairs = temp_dir.keep(
            build_seed_pairs(with_coverage, distance_range, search.seed_words)
        )
        return union_by_name(
            map(build_anchors, _split_by_column(pairs, "seed"))
        ).withColumn("verbatim", lit(False))


def _build_chains(
    anchors: DataFrame, n_buckets: int, search: SearchConfig
) -> DataFrame:
    """Return one row per chain, with its ``anchors`` as a flat list of triples.

    ``verbatim`` anchors chain only along their diagonal, so others cannot shift the alignment.
    Most document pairs have a single anchor, so pairs are processed in hash buckets.
    """
    key_names = [*DOCUMENT_KEY, *FIRST_DOCUMENT_KEY]

    def chain_bucket(bucket: pa.Table) -> pa.Table:
        pair_ids = _group_ids(bucket.select([*key_names, "diagonal"]))
        triples = np.column_stack([bucket[name].to_numpy() for name in Anchor._fields])
        return _chain_anchors(bucket.select(key_names), pair_ids, triples, search)

    key_cols = dict(
        zip(
            key_names,
            (col(side)[name] for side in ("key", "source") for name in DOCUMENT_KEY),
        )
    )
    anchor_cols = {name: col("anchor")[i] for i, name in enumerate(Anchor._fields)}
    diagonal = when(col("verbatim"), col("here") - col("there")).alias("diagonal")
    bucket = pmod(F.hash(*key_cols), lit(n_buckets)).alias("bucket")
    flattened = anchors.withColumns(key_cols | anchor_cols).select(
        *key_cols, diagonal, *anchor_cols, bucket
    )
    schema = _chain_schema(flattened.schema["doc_id"].dataType)
    return flattened.groupBy("bucket").applyInArrow(chain_bucket, schema)


def _chain_schema(id_type: DataType) -> str:
    key_fields = (
        f"{id_col} {id_type.simpleString()}, {hash_col} bigint"
        for id_col, hash_col in (DOCUMENT_KEY, FIRST_DOCUMENT_KEY)
    )
    return f"{', '.join(key_fields)}, anchors array<int>"


def _add_chain_ids(chains: DataFrame) -> DataFrame:
    with_ids = chains.select(
        _key(DOCUMENT_KEY),
        _key(FIRST_DOCUMENT_KEY),
        "anchors",
        monotonically_increasing_id(),
    )
    return with_ids.toDF("key", "source", "anchors", "chain")


def _group_ids(table: pa.Table) -> np.ndarray:
    """Return a zero-based group id for each row; equal rows share an id."""
    group_ids = np.zeros(len(table), np.int64)
    for column in table.columns:
        codes = column.combine_chunks().dictionary_encode("encode").indices.to_numpy()
        group_ids, _ = pd.factorize(group_ids * len(table) + codes)
    return group_ids


def _chain_anchors(
    documents: pa.Table, pair_ids: np.ndarray, triples: np.ndarray, search: SearchConfig
) -> pa.Table:
    """Return the chains spanning at least ``min_chain_words``, with both documents' key columns."""
    starts = np.full(len(pair_ids), 2**31 - 1, np.int32)
    ends = np.zeros(len(pair_ids), np.int32)
    np.minimum.at(starts, pair_ids, triples[:, 0])
    np.maximum.at(ends, pair_ids, triples[:, 0] + triples[:, 2])
    indices = np.flatnonzero((ends - starts)[pair_ids] >= search.min_chain_words)
    indices = indices[drop_redundant_anchors(triples[indices], pair_ids[indices])]

    anchors = list(map(Anchor._make, triples[indices].tolist()))
    group_starts = []
    chains = []
    for start, end in pairwise(
        np.flatnonzero(np.diff(pair_ids[indices], prepend=-1, append=-1))
    ):
        for chain in find_collinear_chains(anchors[start:end], search.min_words):
            if (
                max(pos + length for pos, _, length in chain) - chain[0].here
                >= search.min_chain_words
            ):
                group_starts.append(start)
                chains.append([value for anchor in chain for value in anchor])
    chain_array = pa.array(chains, pa.list_(pa.int32()))
    return documents.take(indices[group_starts]).append_column("anchors", chain_array)


def _shift_anchors(triples: pa.ListScalar, offsets: tuple[int, int]) -> list[Anchor]:
    shifted = triples.values.to_numpy().reshape(-1, 3) - (*offsets, 0)
    return list(map(Anchor._make, shifted.tolist()))


def _page_range(side: int, search: SearchConfig) -> tuple[Column, Column]:
    """Return the first and last page around a chain in its document (side 0) or source (side 1)."""
    first_word = greatest(col("anchors")[side] - search.margin, lit(0))
    last_word = element_at("anchors", side - 3) + search.margin
    return (first_word / _PAGE_WORDS).cast("int"), (last_word / _PAGE_WORDS).cast("int")


def _required_pages(chains: DataFrame, search: SearchConfig) -> DataFrame:
    def explode_pages(side: int, key_col: str) -> DataFrame:
        page = explode(sequence(*_page_range(side, search))).alias("page")
        return chains.select(
            "chain", lit(side).alias("side"), col(key_col).alias("key"), page
        )

    return explode_pages(0, "key").union(explode_pages(1, "source"))


def _hash_pages(texts: DataFrame, required_pages: DataFrame) -> DataFrame:
    """Return the word hashes of each distinct required page."""
    pages_by_key = build_lookup_table(
        required_pages, ["key"], collect_set("page").alias("pages")
    )

    def slice_pages(words: Column) -> Column:
        def hash_page(page_index: Column) -> Column:
            page_words = F.slice(words, page_index * _PAGE_WORDS + 1, _PAGE_WORDS)
            hashes = transform(page_words, lambda word: F.hash(word))
            return struct(page_index.alias("page"), hashes.alias("words"))

        return transform("pages", hash_page)

    pages = inline_outer(let(split_words(col("text")), slice_pages))
    return texts.join(pages_by_key, "key").select("key", pages).distinct()


def _align_chains(
    chains: DataFrame, pages: DataFrame, search: SearchConfig
) -> DataFrame:
    max_edits = round((1 - search.identity) * search.min_words)

    def align_chain(triples, words, source_words, offsets) -> Iterator[tuple[int, ...]]:
        offset, source_offset = offsets.as_py()
        words, source_words = (
            side.values.to_numpy().tolist() for side in (words, source_words)
        )
        chain = _shift_anchors(triples, (offset, source_offset))
        for match in align(words, source_words, chain, search.identity, max_edits):
            if match.end - match.start >= search.min_words:
                yield tuple(
                    map(
                        sum,
                        zip(match, (offset, offset, source_offset, source_offset, 0)),
                    )
                )

    @arrow_udf(f"array<struct<{', '.join(f'{name}: int' for name in Match._fields)}>>")
    def align_udf(
        anchors: pa.Array, words: pa.Array, source_words: pa.Array, offsets: pa.Array
    ) -> pa.Array:
        matches = [
            list(align_chain(*row))
            for row in zip(anchors, words, source_words, offsets)
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def collect_words(side: int) -> Column:
        side_pages = collect_list(when(col("side") == side, struct("page", "words")))
        return flatten(sort_array(side_pages)["words"])

    pages_by_chain = (
        _required_pages(chains, search).join(pages, ["key", "page"]).groupBy("chain")
    )
    with_words = chains.join(
        pages_by_chain.agg(
            collect_words(0).alias("own"), collect_words(1).alias("other")
        ),
        "chain",
    )
    offsets = array(*(_page_range(side, search)[0] * _PAGE_WORDS for side in (0, 1)))
    matches = align_udf.asNondeterministic()("anchors", "own", "other", offsets).alias(
        "matches"
    )
    id_cols = (
        "key.doc_id",
        col("source.doc_id").alias("source_doc_id"),
        "key",
        "source",
    )
    return (
        with_words.select("key", "source", matches)
        .select(*id_cols, inline("matches"))
        .distinct()
    )


def _remove_word_ranges(
    text: str | None, starts: list[int], ends: list[int]
) -> tuple[str | None, int]:
    """Remove word ranges and their trailing whitespace; return the text and removed word count."""
    if text is None:
        return None, 0
    offsets = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [len(text)]
    segments = [text[: offsets[0]]]
    cursor = 0
    n_removed = 0
    for start, end in zip(starts, ends):
        segments.append(text[offsets[cursor] : offsets[start]])
        n_removed += max(0, end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join([*segments, text[offsets[cursor] :]]), n_removed
