"""Byte-level BPE implemented in SQL, run by an in-process DuckDB inside each task.

Each word is stored as token-position rows. Each iteration of a recursive query joins adjacent
tokens to the merge table and merges each word's leftmost lowest-rank pair; words with no mergeable
pair are finished. Decoding joins ids to the vocabulary and concatenates the bytes in order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyhouse.llm.batches import (
    Kernel,
    to_list_array,
    apply_text_kernel,
    slice_by_size,
)
from tallyhouse.llm.corpus import expand_struct
from tallyhouse.llm.word_cache import SPLIT_PATTERN, WordCache

# The query runs one iteration per merge, so its cost is quadratic in word length. Words longer
# than this many bytes use an equivalent heap-based implementation.
MAX_SQL_WORD_LENGTH = 256
_IDS_PER_BATCH = 1 << 18

# Each row is a token covering bytes [position, stop) of its word; `following` is the next token.
# Rank and position are packed into one integer so min() selects the leftmost lowest-rank pair.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, position, stop, token, following, finished) AS (
    SELECT word, position, position + 1, token, following, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) + (position << 16) + stop) AS pair
            FROM state JOIN merges USING (token, following)
            WHERE NOT finished
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INT AS merged,
                   ((pair >> 16) & 65535)::INT AS head, (pair & 65535)::INT AS tail
            FROM best
        )
        SELECT word,
               CASE WHEN position = tail THEN head ELSE position END,
               stop,
               CASE WHEN position = tail THEN merged ELSE token END,
               CASE WHEN stop = head THEN merged ELSE following END,
               merged IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM head
    )
)
SELECT word, token FROM state WHERE finished ORDER BY word, position
"""

# DuckDB's string_agg only accepts text, so the bytes are hex-encoded.
CONCAT_BYTES_SQL = """
SELECT document, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS known
FROM token_rows JOIN spellings USING (token)
GROUP BY document
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64 token and its rank, which is also its token id."""
    with open(path, "rb") as lines:
        entries = filter(None, map(bytes.split, lines))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} doesn't rank all 256 single bytes")
    return ranks


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``token_ids`` to every row. There are no special tokens; a null text has no ids."""
    vocab_broadcast = _broadcast_vocabulary(documents, ranks)
    ids = apply_text_kernel(
        col("text"), "array<int>", lambda: BpeCodec(*vocab_broadcast.value).encode
    )
    return documents.withColumn("token_ids", ids)


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` to bytes in ``decoded``: empty for a null list, null for an unknown id."""
    vocab_broadcast = _broadcast_vocabulary(encoded_df, ranks)

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(BpeCodec(*vocab_broadcast.value).decode, batches)

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    vocab_broadcast = _broadcast_vocabulary(documents, ranks)

    def create_kernel() -> Kernel:
        codec = BpeCodec(*vocab_broadcast.value)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    return_type = "struct<token_ids: array<int>, decoded: binary>"
    return expand_struct(
        documents, apply_text_kernel(col("text"), return_type, create_kernel)
    )


def _broadcast_vocabulary(df: DataFrame, ranks: dict[bytes, int]) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(build_vocabulary_tables(ranks))


def build_vocabulary_tables(ranks: dict[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the token table and the merge table of all token pairs that concatenate to a token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    tokens = pa.table(
        {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
    )
    return tokens, pa.table(list(columns), ["token", "following", "merged"])


class BpeCodec:
    """Per-task BPE encoder and decoder backed by a DuckDB database holding the vocabulary."""

    def __init__(self, tokens: pa.Table, merges: pa.Table):
        self._ranks = dict(
            zip(tokens["bytes"].to_numpy(), tokens["token"].to_numpy().tolist())
        )
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(tokens).select("token, hex(bytes) AS hex").create(
            "spellings"
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts, self._encode_unknown)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded: list[bytes | None] = []
        for chunk in slice_by_size(ids, pc.list_value_length(ids), _IDS_PER_BATCH):
            lengths = pc.list_value_length(chunk).fill_null(0).to_numpy()
            token_rows = {
                "document": np.repeat(np.arange(len(chunk), dtype=np.int32), lengths),
                "position": np.arange(lengths.sum(), dtype=np.int32),
                "token": chunk.flatten(),
            }
            texts = [None if length else b"" for length in lengths]
            for row in self._query(CONCAT_BYTES_SQL, token_rows=token_rows).to_pylist():
                if row["known"] == lengths[row["document"]]:
                    texts[row["document"]] = row["bytes"]
            decoded += texts
        return pa.array(decoded, pa.binary())

    def _encode_unknown(self, segments: pa.Array) -> pa.ListArray:
        matches = list(map(self._split, segments.to_numpy(zero_copy_only=False)))
        words = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.cumsum([0, *map(len, matches)])], ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary words as a single token and apply BPE merges to the rest."""
        word_bytes = words.to_numpy(zero_copy_only=False)
        vocab_ids = np.array(
            [self._ranks.get(word, -1) for word in word_bytes], np.int32
        )
        is_short = pc.binary_length(words).to_numpy() <= MAX_SQL_WORD_LENGTH
        sql_indices = np.flatnonzero((vocab_ids < 0) & is_short)
        merged = self._query(
            MERGE_PAIRS_SQL, word_bytes=self._byte_rows(word_bytes[sql_indices])
        )
        word_indices = [
            np.flatnonzero(vocab_ids >= 0),
            sql_indices[merged["word"].to_numpy()],
        ]
        tokens = [vocab_ids[vocab_ids >= 0], merged["token"].to_numpy()]
        for idx in np.flatnonzero((vocab_ids < 0) & ~is_short):
            tokens.append(
                np.array(merge_by_heap(word_bytes[idx], self._ranks), np.int32)
            )
            word_indices.append(np.full(len(tokens[-1]), idx))
        word_indices = np.concatenate(word_indices)
        order = np.argsort(word_indices, kind="stable")
        offsets = np.searchsorted(word_indices[order], np.arange(len(words) + 1))
        return to_list_array(offsets, np.concatenate(tokens)[order])

    def _byte_rows(self, words: np.ndarray) -> dict[str, np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        ends = np.cumsum(lengths, dtype=np.int32)
        tokens = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[ends - 1] = -1
        return {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "position": np.arange(len(tokens), dtype=np.int32)
            - np.repeat(ends - lengths, lengths),
            "token": tokens,
            "following": next_tokens,
        }

    def _query(self, statement: str, **tables: dict) -> pa.Table:
        for name, columns in tables.items():
            self._database.register(name, pa.table(columns))
        return self._database.sql(statement).to_arrow_table()


def merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until no merges remain, in O(n log n) steps."""
    stops = {start: start + 1 for start in range(len(word))}
    starts = {start + 1: start for start in range(len(word))}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in starts and boundary in stops:
            start, stop = starts[boundary], stops[boundary]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, boundary, stop))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stops.get(start) == boundary and stops.get(boundary) == stop:
            del starts[boundary], stops[boundary]
            stops[start], starts[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stops.items()]
