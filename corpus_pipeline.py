"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last preserve the input schema. ``run_pipeline`` writes each result to the cluster's
shared checkpoint directory, so losing an executor requires recomputing at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.llm import importance, mixing, queries, secret_scan, simhash
from tallyhouse.llm.corpus import read
from tallyhouse.scratch import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling."""
    nested_docs = docs.select("doc_id", "text", struct("*").alias("document"))
    classified = importance.classify(nested_docs, read(spark, sf_dir, "labels"))
    return classified.where("kept").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace detected secrets with a placeholder without dropping any documents."""
    return secret_scan.redact(
        docs, secret_scan.train(secret_scan.generate_labelled_samples(docs))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target share of the word count."""
    return mixing.apply_mix(docs, queries.plan_weighted_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add digests of the token ids and their decoded bytes."""
    return queries.with_token_digests(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
