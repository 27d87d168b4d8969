"""Queries that run the operators with standard parameters on the corpus tables in a directory.

Each query takes ``(spark, data_dir)`` and returns one row per input row. Large results are returned
as digests, so that two runs or two implementations can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    explode,
    expr,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from tallyhouse.llm import (
    byte_bpe,
    importance,
    line_rules,
    mixing,
    passages,
    secret_scan,
    simhash,
    token_store,
    url_filter,
)
from tallyhouse.llm.corpus import read
from tallyhouse.llm.word_cache import resolve_tokenizer_path
from tallyhouse.scratch import new_scratch_location

# Each rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Hostname keywords that identify adult, gambling and advertising sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "poker",
    "porn",
    "xxx",
)

SOURCE_WEIGHTS = (1, 2, 3)
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, and all spans as a string."""
    documents = read(spark, data_dir)
    model = secret_scan.train(secret_scan.generate_labelled_samples(documents))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.scan(documents.select("doc_id", "text"), model).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return each text and its removed passages."""
    return passages.deduplicate(read(spark, data_dir).select("doc_id", "text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and best-matching rule, and whether it is allowed."""
    fields = ("host", "path", "verdict")
    rules = (
        struct(*(lit(value).alias(name) for value, name in zip(rule, fields)))
        for rule in URL_RULES
    )
    one_row = spark.range(1, numPartitions=1)
    verdicts = url_filter.apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"),
        one_row.select(inline(array(*rules))),
        one_row.select(explode(lit(list(BLOCKED_HOST_WORDS)))),
    )
    return verdicts.drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = simhash.near_duplicate_groups(
        read(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is included in the sample."""
    documents = read(spark, data_dir).select("doc_id", "text")
    return importance.classify(documents, read(spark, data_dir, "labels")).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return with_token_digests(read(spark, data_dir), tokenizer_dir).drop("token_ids")


def with_token_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute the ``bpe_round_trip`` columns plus ``token_ids`` for the given documents."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return byte_bpe.round_trip(documents.select("doc_id", "text"), ranks).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its word count in the mix."""
    usage = plan_weighted_mix(read(spark, data_dir)).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def plan_weighted_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix the same size as the corpus, assigning ``SOURCE_WEIGHTS`` to sources cyclically."""
    sizes = mixing.compute_document_sizes(documents)
    return mixing.plan(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, counts of removed source boilerplate, and verdict."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return line_rules.apply_rules(read(spark, data_dir)).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, length and checksum."""
    store_path = new_scratch_location(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_store.write_store(
        read(spark, data_dir), store_path, tokenizer_path, EOS_TOKEN_ID
    )
    return token_store.read_store(spark, store_path, packed=True).select(
        "doc_id",
        "start",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )
