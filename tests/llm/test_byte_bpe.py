"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
import sys
import unicodedata
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from tallyhouse.llm import byte_bpe
from tallyhouse.llm.corpus import read
from tallyhouse.llm.queries import RANKS_FILE, bpe_round_trip
from tallyhouse.llm.word_cache import SPLIT_PATTERN, WordCache, resolve_tokenizer_path
from tests.llm.support import to_multiset, stored

FRAGMENTS = [
    *"ab1'. \n\t\r\0\x1c\x85\xa0\u2028\u3000é中\U0001f381!",
    "'s",
    "'ll",
    "  ",
    "aaa",
]


def tricky_texts(count):
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def reference_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def assert_matches_tiktoken(ranks, texts):
    codec = byte_bpe.BpeCodec(*byte_bpe.build_vocabulary_tables(ranks))
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(reference_encoder(ranks), texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))


def test_round_trip_hashes_match_tiktoken_ids_and_original_bytes(spark, corpus, ranks):
    encode = reference_encoder(ranks)

    def build_expected_row(doc_id, text):
        token_ids = encode(text or "")
        digests = (
            sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, token_ids)), text or "")
        )
        return doc_id, len(token_ids), *digests

    assert to_multiset(bpe_round_trip(spark, corpus)) == to_multiset(
        build_expected_row(*row) for row in stored(corpus)
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_matches_tiktoken_on_whitespace_quotes_and_long_words(name):
    long_texts = [
        part * size
        for part in ("a", " ", "=-", "ening")
        for size in (51, 255, 257, 3000)
    ]
    assert_matches_tiktoken(
        byte_bpe.read_ranks(resolve_tokenizer_path(name)),
        tricky_texts(5000) + long_texts,
    )


def test_matches_tiktoken_on_assigned_unicode_characters(ranks):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co", "Lo")
    ]
    assert_matches_tiktoken(ranks, [f"a{c} {c}'s\n\n{c}" for c in assigned])


def test_matches_tiktoken_when_ranks_are_not_in_merge_order():
    rng = random.Random(1)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + tokens)
    }
    words = [
        "".join(rng.choices("ab", k=rng.choice((3, 5, 30, 300)))) for _ in range(300)
    ]
    assert_matches_tiktoken(ranks, words)


def test_cache_eviction_does_not_change_token_ids(ranks):
    encode = reference_encoder(ranks)
    cache = WordCache(max_bytes=9000)

    def encode_words(words):
        return pa.array(map(encode, words.to_pylist()), pa.list_(pa.int32()))

    for texts in map(tricky_texts, range(40, 50)):
        assert cache.encode(pa.array(texts), encode_words).to_pylist() == list(
            map(encode, texts)
        )


def test_encode_then_decode_overwrites_only_output_columns(spark, odd_corpus, ranks):
    input_df = read(spark, odd_corpus)
    decoded_df = byte_bpe.decode(byte_bpe.encode(input_df, ranks), ranks)
    assert decoded_df.columns == input_df.columns
    assert all(row.decoded == (row.text or "").encode() for row in decoded_df.collect())


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    rows = [([ranks[b"a"], ranks[b"\xff"]],), (None,), ([],), ([1, 10**6],), ([None],)]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a\xff",
        b"",
        b"",
        None,
        None,
    ]
