"""Per-task cache of tokenized words, for byte-level BPE with the default split pattern."""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    Kernel,
    split_texts,
    is_alphanumeric,
    is_punctuation,
    is_space,
    to_list_array,
)

# Pre-tokenization regex: each match is tokenized independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:])
    for space in filter(str.isspace, map(chr, range(0x80, sys.maxunicode + 1)))
]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class WordCache:
    """Cache of token ids for the words a task has already encoded.

    A "word" is a span between two positions where ``SPLIT_PATTERN`` is guaranteed to split, so the
    result is the same as encoding whole texts. The cache is cleared when it exceeds ``max_bytes``.
    """

    def __init__(self, max_bytes: int = 32 << 20):
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, encode_words: Kernel) -> pa.ListArray:
        """Return the token ids of each text, calling ``encode_words`` for cache misses."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        segments = split_texts(texts, _safe_split_mask)
        # The hash table is rebuilt on every call, so build it on the smaller side.
        batch_indices = (
            pc.index_in(self._words, segments.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(segments.distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = segments.distinct.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, encode_words(new_words.cast(pa.string()))]
            )
        ids = self._ids.take(cache_indices[segments.codes])
        return to_list_array(ids.offsets.to_numpy()[segments.bounds], ids.values)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark positions where whitespace starts or punctuation follows an ASCII letter or digit."""
    space_mask = is_space(data)
    split_mask = space_mask[1:] & ~space_mask[:-1]
    non_ascii = np.flatnonzero(split_mask & (data[:-1] >= 0x80))
    split_mask[non_ascii] = ~np.isin(
        data[non_ascii - 1].astype(np.int32) << 8 | data[non_ascii],
        _UNICODE_SPACE_SUFFIXES,
    )
    return split_mask | (is_alphanumeric(data[:-1]) & is_punctuation(data[1:]))
