"""Test Order MinHash against a window-function reference and check its sensitivity to edits."""

import random
from collections import defaultdict
from math import comb

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.corpus import read, shingle_hashes
from tallyhouse.llm.order_minhash import (
    FingerprintConfig,
    estimate_similarity,
    with_fingerprints,
)
from tests.llm.support import assert_native, make_documents, generate_text


def compute_similarities(spark, original, *others, shape=FingerprintConfig()):
    df = with_fingerprints(
        make_documents(spark, enumerate(map(" ".join, [original, *others]))), shape
    )
    baseline = lit(df.where("doc_id = 0").first().fingerprint)
    similarity_df = df.orderBy("doc_id").select(
        estimate_similarity(baseline, col("fingerprint"), shape)
    )
    return [row[0] for row in similarity_df.collect()[1:]]


@pytest.mark.parametrize("shape", [FingerprintConfig(), FingerprintConfig(2, 3, 6, 0)])
def test_fingerprints_match_reference_implementation(spark, shape):
    texts = [
        generate_text(1, 400),
        generate_text(2, 7) * 40,
        ["echo"] * 90,
        generate_text(3, 9),
        ["one"],
    ]
    k = shape.kmer_words
    rows = [
        (doc_id, pos, tokens[pos : pos + k])
        for doc_id, tokens in enumerate(texts)
        for pos in range(max(1, len(tokens) - k + 1))
    ]
    kmers_df = spark.createDataFrame(rows, "doc_id int, at int, kmer array<string>")
    occurrence = row_number().over(Window.partitionBy("doc_id", "kmer").orderBy("at"))
    hashed_df = (
        kmers_df.withColumn("kmer", shingle_hashes(col("kmer"), k)[0])
        .withColumn(
            "id", shiftright(shiftleft("kmer", 32), 32).bitwiseXOR(occurrence - 1)
        )
        .withColumn("seed", explode(lit(list(range(1, shape.permutations + 1)))))
        .withColumn(
            "rank", expr("shiftright(shiftleft(id ^ xxhash64(seed, id), 32), 32)")
        )
        .withColumn("bin", shiftright(pmod("rank", lit(2**32)), 32 - shape.bin_bits))
    )
    bin_keys = ["doc_id", "seed", "bin"]
    window = Window.partitionBy("doc_id", "seed")
    ranked_df = hashed_df.withColumn("place", row_number().over(window.orderBy("rank")))
    bin_starts_df = ranked_df.groupBy(bin_keys).agg(F.min("place").alias("first"))
    candidates_df = (
        ranked_df.drop("bin")
        .withColumn("n", count("*").over(window))
        .join(bin_starts_df, bin_keys[:2])
    )
    selected_df = candidates_df.where(expr("pmod(place - first, n)") < shape.tuple_size)
    in_text_order = sort_array(collect_list(struct("at", "kmer")))["kmer"]
    expected = defaultdict(lambda: ["0" * 8] * (shape.permutations << shape.bin_bits))
    for doc_id, seed, bin_index, value in (
        selected_df.groupBy(bin_keys).agg(xxhash64(in_text_order)).collect()
    ):
        expected[doc_id][
            (seed - 1 << shape.bin_bits) + bin_index
        ] = f"{value % 2**32:08x}"

    actual = with_fingerprints(
        make_documents(spark, enumerate(map(" ".join, texts))), shape
    ).collect()
    assert [row.fingerprint for row in actual] == [
        "".join(expected[row.doc_id]) for row in actual
    ]


def test_similarity_decreases_with_edit_rate(spark):
    original = generate_text(1, 3000)
    rng = random.Random(2)
    edited = (
        ["changed" if rng.random() < rate else word for word in original]
        for rate in (0.02, 0.15)
    )
    same, light, heavy, unrelated = compute_similarities(
        spark, original, original, *edited, generate_text(2, 3000)
    )
    assert same == 1 > light > heavy > unrelated == 0


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    original = [f"word{number}" for number in range(2000)]
    variants = (original[::-1], original[1000:] + original[:1000], original * 4)
    reverse, swapped, repeated = compute_similarities(
        spark, original, *variants, shape=FingerprintConfig(1, 2, 8)
    )
    assert reverse == 0
    assert swapped**2 == pytest.approx(0.5, abs=0.1) and repeated == pytest.approx(
        0.25, abs=0.1
    )


def test_similarity_is_sensitive_to_word_order_in_short_texts(spark):
    original = [f"word{number}" for number in range(20)]
    assert compute_similarities(
        spark, original, original[::-1], shape=FingerprintConfig(kmer_words=1)
    ) == [0]
    # Swapping the halves gives a union of 20 k-mers, in which two runs of 8 keep their order.
    shape = FingerprintConfig(permutations=16)
    (swapped,) = compute_similarities(
        spark, original, original[10:] + original[:10], shape=shape
    )
    assert swapped**2 == pytest.approx(2 * comb(8, 2) / comb(20, 2), abs=0.1)


def test_every_row_gets_a_fingerprint_determined_only_by_its_words(spark, corpus):
    docs_df = read(spark, corpus)
    fingerprints_df = with_fingerprints(docs_df)
    assert "Exchange" not in assert_native(fingerprints_df)
    rows = fingerprints_df.collect()
    pairs = {
        (b" ".join((row.text or "").encode().split()), row.fingerprint) for row in rows
    }
    assert len(rows) == docs_df.count() and len(dict(pairs)) == len(pairs)
    assert all(
        len(fingerprint) == 512 and int(fingerprint, 16) for _, fingerprint in pairs
    )
