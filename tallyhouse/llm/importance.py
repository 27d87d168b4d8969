"""Select documents similar to high-quality examples using importance resampling (DSIR).

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Target
and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight is its
likelihood ratio under the two models. Taking the top k log weights after adding Gumbel noise gives
a weighted sample without replacement. The text column is scanned but never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.llm.batches import (
    apply_text_kernel,
    splitmix64,
    slice_texts,
    word_hashes,
)
from tallyhouse.llm.corpus import document_key
from tallyhouse.operators.numbering import with_global_row_number
from tallyhouse.scratch import ScratchDir

_REPEAT_MARKER = 1
_TEXT_START = 2
# Log weights above this are not meaningful evidence of low quality; very short texts stay near 0.
_MIN_TRUSTED_LOG_WEIGHT = -5.0


def classify(
    documents: DataFrame,
    labels: DataFrame,
    fraction: float | None = None,
    max_examples: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, ``gumbel_key`` and ``kept``, given labels of ``doc_id`` and ``quality``.

    The target model is fitted on at most ``max_examples`` documents of quality 1, and the raw model
    on all documents. ``fraction`` is the sampling fraction. By default it is the positive label
    rate, or the fraction of rows scoring at least ``_MIN_TRUSTED_LOG_WEIGHT`` if that is higher.

    Labels with a null field or no matching document are ignored, and conflicting labels resolve to
    the minimum. Without labels every weight is 1. Null or empty text always has weight 1.
    """
    size_threshold = _MIN_TRUSTED_LOG_WEIGHT if fraction is None else inf
    grouped_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = grouped_labels.agg((F.min("quality") == 1).alias("good"))
    with ScratchDir(documents.sparkSession, "labels") as scratch:
        doc_ids = documents.select("doc_id").distinct()
        doc_labels = scratch.keep(doc_labels.join(doc_ids, "doc_id", "left_semi"))
        if fraction is None:
            fraction = doc_labels.agg(
                coalesce(avg(col("good").cast("int")), lit(1))
            ).first()[0]
        positives = doc_labels.where("good").orderBy(xxhash64(lit(seed), "doc_id"))
        examples = broadcast(positives.limit(max_examples))
        training_df = documents.select("doc_id", "text").join(
            examples, "doc_id", "left"
        )
        log_ratios = fit(training_df.select("text", col("good").alias("is_target")))
    return resample(
        add_importance_weights(documents, log_ratios), fraction, seed, size_threshold
    )


def fit(training_df: DataFrame, n_buckets: int = 10_000) -> np.ndarray:
    """Return log(target probability / raw probability) for each feature bucket.

    The raw model uses every ``text``; the target model uses rows with ``is_target``. The target
    model is smoothed towards the raw model, so buckets with few observations have a ratio near 1.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            is_target = (
                batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            for chunk in slice_texts(batch["text"]):
                features, offsets = _hash_ngram_features(chunk, n_buckets)
                target_mask = np.repeat(is_target[: len(chunk)], np.diff(offsets))
                raw_counts += np.bincount(features.ravel(), minlength=n_buckets)
                target_counts += np.bincount(
                    features[:, target_mask].ravel(), minlength=n_buckets
                )
                is_target = is_target[len(chunk) :]
        buckets = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "raw": raw_counts[buckets],
                "target": target_counts[buckets],
            }
        )

    input_df = training_df.select(col("text").cast("string"), "is_target")
    partial_counts = input_df.mapInArrow(
        count_features, "bucket bigint, raw bigint, target bigint"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    raw_probs = raw_counts / raw_counts.sum()
    target_probs = (target_counts + n_buckets * raw_probs) / (
        target_counts.sum() + n_buckets
    )
    log_ratios = np.zeros(n_buckets)
    log_ratios[buckets] = np.log(target_probs / raw_probs)
    return log_ratios


def _hash_ngram_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram buckets, and each text's token offsets.

    Tokens are words and runs of punctuation. A token equal to its predecessor is replaced with a
    special marker; otherwise repetition would be spread over ordinary buckets and go undetected.
    """
    hashes, offsets = word_hashes(texts, split_punctuation=True)
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[offsets] = True
    tokens = np.where(
        (hashes == np.roll(hashes, 1)) & ~is_first[:-1], _REPEAT_MARKER, hashes
    )
    prev_tokens = np.where(is_first[:-1], _TEXT_START, np.roll(tokens, 1))
    ngrams = np.stack([tokens, splitmix64(prev_tokens) ^ tokens])
    return (ngrams % n_buckets).view(np.int64), offsets


def add_importance_weights(documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the sum of the log ratios of a text's features; 0 if it has none."""
    # Use fixed-point integers so the sums don't depend on how rows are batched.
    scale = 1 << 20
    scaled_ratios = np.rint(log_ratios * scale).astype(np.int64)

    def score_texts(texts: pa.Array) -> pa.Array:
        features, offsets = _hash_ngram_features(texts, len(scaled_ratios))
        prefix_sums = np.concatenate(
            [[0], np.cumsum(scaled_ratios[features].sum(axis=0))]
        )
        return pa.array(np.diff(prefix_sums[offsets]) / scale)

    return documents.withColumn(
        "log_weight", apply_text_kernel(col("text"), "double", lambda: score_texts)
    )


def resample(
    weighted_df: DataFrame, fraction: float, seed: int = 0, size_threshold: float = inf
) -> DataFrame:
    """Add ``gumbel_key`` and flag the top ``fraction`` of rows by that key as ``kept``.

    The sample size is at least the number of rows with ``log_weight >= size_threshold``. The noise
    is derived from a document hash, so reruns are deterministic. Duplicate rows get the same key,
    and all rows tied at the cutoff are kept.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must be between 0 and 1")
    uniform = (shiftrightunsigned(xxhash64(lit(seed), document_key()), 12) + 0.5) / (
        1 << 52
    )
    keyed_df = weighted_df.withColumn(
        "gumbel_key", col("log_weight") - log(-log(uniform))
    )
    with ScratchDir(weighted_df.sparkSession, "keys") as scratch:
        keys = scratch.keep(keyed_df.select("gumbel_key", "log_weight"))
        n_rows, min_size = keys.agg(
            count("*"), count_if(col("log_weight") >= size_threshold)
        ).first()
        ranked_df = with_global_row_number(keys, [desc("gumbel_key")], "place")
        cutoff = ranked_df.where(
            col("place") == max(min_size, round(fraction * n_rows))
        ).collect()
    return keyed_df.withColumn(
        "kept", col("gumbel_key") >= (cutoff[0].gumbel_key if cutoff else inf)
    )
