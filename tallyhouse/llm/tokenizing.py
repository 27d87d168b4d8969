"""Encoding batches of texts with the tokenizers library, inside a task."""

from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import to_list_array
from tallyhouse.llm.word_cache import WordCache

_TEXTS_PER_BATCH = 1024
# A space and Latin or Cyrillic letters, which the byte-level pattern never splits.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# Byte-level vocabularies spell the bytes that aren't visible in Latin-1 from U+0100 on.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))


class Encoder:
    """A tokenizer that never truncates, pads or emits a special token."""

    def __init__(self, definition: str):
        # A task has one core; the library would otherwise start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_count = tokenizer.get_vocab_size()
        self._cache = WordCache() if _uses_default_byte_level_split(tokenizer) else None
        self._model_alone = Tokenizer(tokenizer.model)
        tokens = map(tokenizer.id_to_token, range(self.id_count))
        self._token_lengths = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return self._in_full(texts)
        return self._cache.encode(texts, self._encode_words)

    def _in_full(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            some = (
                texts[start : start + _TEXTS_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Splitting costs the library more than merging does, and most words need none."""
        unsplit = pc.match_substring_regex(words, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        both = [
            self._merged(words.filter(unsplit)),
            self._in_full(words.filter(~unsplit)),
        ]
        return pa.concat_arrays(both).take(
            np.argsort(np.argsort(~unsplit, kind="stable"))
        )

    def _merged(self, words: pa.Array) -> pa.ListArray:
        """Hand the model many words as one sequence, and part their ids again by length."""
        encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ids = []
        data = np.frombuffer(b"".join(encoded), np.uint8)
        spelled = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        edges = np.cumsum([0, *map(len, encoded)])
        for start in range(0, len(words), _TEXTS_PER_BATCH):
            own = pairwise(edges[start : start + _TEXTS_PER_BATCH + 1].tolist())
            sequence = [spelled[begin:end] for begin, end in own]
            (encoding,) = self._model_alone.encode_batch_fast(
                [sequence], is_pretokenized=True
            )
            ids += encoding.ids
        ids = np.array(ids, np.int32)
        return to_list_array(
            np.searchsorted(np.cumsum(self._token_lengths[ids]), edges, "right"), ids
        )


def _uses_default_byte_level_split(tokenizer: Tokenizer) -> bool:
    """Whether nothing but the usual byte-level split comes before the model, as the cache needs."""
    splitter = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and getattr(splitter, "use_regex", False)
        and not splitter.add_prefix_space
        and None not in map(tokenizer.token_to_id, splitter.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
