"""Pair each seed with the seeds that follow it in the same document within a distance range.

Pairs far outnumber seeds and most are redundant. They are therefore generated in bounded batches
of seeds, and only pairs that can lead to a passage match are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tallyhouse.llm.batches import splitmix64

_BATCH_SEEDS = 1 << 14
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def build_seed_pairs(
    seeds: DataFrame, distances: tuple[int, int], seed_words: int
) -> DataFrame:
    """Return seed pairs within ``distances``, at ``position`` and ``far``, hashed into one ``seed``.

    The input columns ``home`` and ``there`` hold the document and position of a seed's first
    occurrence. A pair is skipped if its seeds' first occurrences also form such a pair, since it
    has already been checked at that location. A remaining pair is flagged ``open`` if it ends
    beyond ``reach``, the end of the passages at its start, and ``leading`` if it may be the first
    occurrence of its hash. Pairs with neither flag are dropped too.
    """
    flattened = seeds.select("key.*", "position", "seed", "home", "there", "reach")
    flags = (lit(True).alias(name) for name in ("open", "leading"))
    schema = flattened.select(
        *_DOCUMENT_KEY, "position", col("position").alias("far"), "seed", *flags
    ).schema
    sorted_seeds = flattened.repartition(*_DOCUMENT_KEY).sortWithinPartitions(
        *_DOCUMENT_KEY, "position"
    )
    pairs = sorted_seeds.mapInArrow(
        partial(_generate_pair_batches, distances, seed_words), schema
    )
    return pairs.select(struct(*_DOCUMENT_KEY).alias("key"), "*").drop(*_DOCUMENT_KEY)


def _generate_pair_batches(
    distances: tuple[int, int], seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BATCH_SEEDS:
            rows = _deduplicate_seeds(buffer)
            # Keep the trailing seeds buffered, as they may pair with seeds in a later batch.
            num_ready = max(0, len(rows) - distances[1])
            yield _build_pair_batch(rows, num_ready, distances, seed_words)
            buffer = [rows[num_ready:]]
    if buffer:
        rows = _deduplicate_seeds(buffer)
        yield _build_pair_batch(rows, len(rows), distances, seed_words)


def _global_positions(rows: pa.RecordBatch) -> np.ndarray:
    """Map sorted seeds to global positions, offset per document so no pair spans two documents."""
    codes = [
        rows[name].dictionary_encode("encode").indices.to_numpy()
        for name in _DOCUMENT_KEY
    ]
    document_indices = np.cumsum(np.diff(codes, prepend=-1).any(axis=0))
    return (document_indices << 32) + rows["position"].to_numpy()


def _deduplicate_seeds(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    return rows.filter(np.diff(_global_positions(rows), prepend=-1) != 0)


def _build_pair_batch(
    rows: pa.RecordBatch, count: int, distances: tuple[int, int], seed_words: int
) -> pa.RecordBatch:
    """Build the pairs that start at one of the first ``count`` seeds."""
    (min_distance, max_distance), global_positions = distances, _global_positions(rows)
    column_names = ("position", "seed", "home", "there", "reach")
    position, seed, first_document, first_position, passage_end = (
        rows[name].to_numpy() for name in column_names
    )
    window_starts = np.searchsorted(
        global_positions, global_positions[:count] + min_distance
    )
    window_sizes = (
        np.searchsorted(
            global_positions, global_positions[:count] + max_distance, "right"
        )
        - window_starts
    )
    left = np.repeat(np.arange(count), window_sizes)
    right = np.arange(len(left)) + np.repeat(
        window_starts + window_sizes - np.cumsum(window_sizes), window_sizes
    )

    first_distance = first_position[right] - first_position[left]
    is_unchecked = (
        (first_document[left] != first_document[right])
        | (first_distance < min_distance)
        | (first_distance > max_distance)
    )
    left, right = left[is_unchecked], right[is_unchecked]
    pair_hashes = splitmix64(seed.view(np.uint64)).view(np.int64)[left] + seed[right]
    is_open = position[right] + seed_words > passage_end[left]
    is_leading = ~pd.Index(pair_hashes).duplicated()
    keep_indices = np.flatnonzero(is_open | is_leading)
    left_columns = {
        name: rows[name].take(left[keep_indices])
        for name in (*_DOCUMENT_KEY, "position")
    }
    pair_columns = {
        "far": position[right],
        "seed": pair_hashes,
        "open": is_open,
        "leading": is_leading,
    }
    return pa.record_batch(
        left_columns
        | {name: values[keep_indices] for name, values in pair_columns.items()}
    )
