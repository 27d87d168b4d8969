"""Test token store round trips, key lookups and the underlying minimal perfect hash."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.batches import splitmix64
from tallyhouse.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from tallyhouse.llm.queries import TOKENIZER_FILE, stored_tokens
from tallyhouse.llm.token_store import TokenStore, read_store, write_store
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.llm.word_cache import resolve_tokenizer_path
from tests.llm.support import to_multiset, make_documents, stored, text
from tests.llm.test_byte_bpe import tricky_texts


def reference_encoder(name=TOKENIZER_FILE, end_id=2):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda doc_text: [
        *tokenizer.encode(doc_text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 200_000])
def test_hash_is_minimal_and_perfect(size):
    hashes = splitmix64(np.arange(size, dtype=np.uint64) << 20)
    slots = slot_indices(
        hashes, find_pilots(hashes)[bucket_indices(hashes, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_cached_encoder_matches_reference_across_unicode_scripts():
    encoder = Encoder(Path(resolve_tokenizer_path(TOKENIZER_FILE)).read_text("utf-8"))
    texts = [f"a{c}b {c}{c}'s, {c}1" for c in map(chr, range(0x3100))] + tricky_texts(
        3000
    )
    actual = encoder.encode(pa.array(texts)).to_pylist()
    assert [[*ids, 2] for ids in actual] == list(map(reference_encoder(), texts))


def test_query_returns_reference_token_ids_in_doc_id_order(spark, corpus):
    encode = reference_encoder()
    expected = [
        (doc_id, np.array(encode(doc_text), "<u4"))
        for doc_id, doc_text in stored(corpus)
    ]
    rows = stored_tokens(spark, corpus).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == to_multiset(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert rows == sorted(rows, key=lambda row: (row.doc_id is not None, row.doc_id))


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_lookup_returns_tokens_only_for_stored_keys(spark, tmp_path, name, end_id):
    rows = [(3 * n - 99, doc_text) for n, doc_text in enumerate(tricky_texts(400))]
    write_store(
        make_documents(spark, rows),
        tmp_path,
        resolve_tokenizer_path(name),
        end_id,
        shards=5,
    )
    store = TokenStore(tmp_path)
    encode = reference_encoder(name, end_id)
    for doc_id, doc_text in rows:
        assert [ids.tolist() for ids in store.get(doc_id)] == [encode(doc_text)]
        assert store.get(doc_id - 1) == store.get(doc_id + 1) == []

    payload = b"".join(file.read_bytes() for file in sorted(tmp_path.glob("*.ids")))
    raw = np.frombuffer(payload, "<u2" if end_id == 2 else "<u4")
    assert raw.tolist() == [token for _, doc_text in rows for token in encode(doc_text)]


def test_skewed_key_is_spread_across_shards(spark, tmp_path):
    rows = [(n if n % 3 else 450, text(n, 3)) for n in range(900)]
    write_store(
        make_documents(spark, rows),
        tmp_path,
        resolve_tokenizer_path(TOKENIZER_FILE),
        2,
        shards=9,
    )
    assert (
        max(row.rows for row in spark.read.parquet(f"{tmp_path}/manifest").collect())
        < 150
    )
    assert len(TokenStore(tmp_path).get(450)) == 300


def test_shard_count_scales_with_row_count(spark, tmp_path):
    docs_df = make_documents(spark, [(n, text(n, 3)) for n in range(1200)])
    write_store(
        docs_df, tmp_path, resolve_tokenizer_path(TOKENIZER_FILE), 2, rows_per_shard=100
    )
    sizes = [row.rows for row in spark.read.parquet(f"{tmp_path}/manifest").collect()]
    assert len(sizes) == 12 and sum(sizes) == 1200 and max(sizes) < 130


def test_store_ignores_orphan_files_detects_corruption_and_rejects_overwrite(
    spark, tmp_path
):
    def write():
        write_store(
            make_documents(spark, [(5, "text")]),
            tmp_path,
            resolve_tokenizer_path(TOKENIZER_FILE),
            2,
        )

    (tmp_path / "shard-000000-of-a-lost-attempt.ids").write_bytes(b"half")
    write()
    assert read_store(spark, tmp_path).collect() == [
        (5, 0, reference_encoder()("text"))
    ]
    with pytest.raises(FileExistsError):
        write()
    (index_path,) = tmp_path.glob("*.index")
    index_path.write_bytes(index_path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(Exception, match="is damaged"):
        read_store(spark, tmp_path).collect()
