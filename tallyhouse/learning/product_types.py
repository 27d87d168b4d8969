"""Classify product types from names and descriptions with naive Bayes.

A missing type can get a customer's month rejected from the report. Predictions can impute missing
types and flag likely data entry errors when they disagree with a recent product's type.

Words and types are free text, so their cardinality grows with the catalogue. The model is therefore
a sparse table of observed (word, type) pairs, applied with a join. Rare words are not pruned.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    struct,
)

from tallyhouse.defaults import TRAINING_CUTOFF
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.text import normalize_text
from tallyhouse.learning.saved import get_latest_model_path, saving
from tallyhouse.model import PRODUCTS, LOAD_TIMESTAMP_COLUMN, TEXT
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.scratch import ScratchDir, write_and_read
from tallyhouse.sources.parquet import read_table

MODEL_NAME = "product-types"
# Additive smoothing applied to every (word, type) count.
_SMOOTHING = 0.5


def _words() -> Column:
    """Extract distinct words from the name and description, ignoring numbers (sizes, SKUs) as noise."""
    text = lower(concat_ws(" ", "product_name", "product_description"))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0))


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm as an integer scaled by 1e6, so that sums are order-independent."""
    return F.round(log(value) * 1e6).cast("bigint")


def train(products: DataFrame, model_path: str) -> None:
    """Fit the model on word counts of products with a ``known_type`` and save it to a new folder.

    A type's score is its ``prior``, plus ``per_word`` for each in-vocabulary word, plus the
    ``weight`` of each word that was seen with that type.
    """
    spark = products.sparkSession
    examples = products.select("known_type", _words().alias("words")).dropna()
    type_stats = examples.groupBy("known_type").agg(
        _fixed_point_log(count("*")).alias("prior"),
        F.sum(size("words")).alias("length"),
    )
    types = write_and_read(spark, type_stats, f"{model_path}/types")
    pairs = examples.select("known_type", explode("words").alias("word"))
    with ScratchDir(spark, MODEL_NAME) as scratch:
        counts = scratch.keep(pairs.groupBy("word", "known_type").count())
        vocab = scratch.keep(
            counts.groupBy("word").agg(F.min("known_type").alias("first_type"))
        )
        unseen_word_prob = _SMOOTHING / (col("length") + _SMOOTHING * vocab.count())
        counts.join(vocab, "word").join(types, "known_type").select(
            "word",
            "known_type",
            "prior",
            _fixed_point_log(unseen_word_prob).alias("per_word"),
            _fixed_point_log(1 + col("count") / _SMOOTHING).alias("weight"),
            (col("known_type") == col("first_type")).alias("counts_word"),
        ).write.parquet(f"{model_path}/words")


def predict(products: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``predicted_type`` from the name and description, using the latest model by default.

    Only types that share a word with the product are scored. The fallback is the most frequent type.
    """
    spark = products.sparkSession
    model_path = model_path or get_latest_model_path(spark, MODEL_NAME)
    types, words = (
        spark.read.parquet(f"{model_path}/{name}") for name in ("types", "words")
    )

    def argmax_type(score_col: str) -> Column:
        return F.min(struct(-col(score_col), "known_type"))["known_type"].alias(
            "predicted_type"
        )

    candidates = (
        products.select("product_id", explode(_words()).alias("word"))
        .join(words, "word")
        .groupBy("product_id", "known_type", "prior", "per_word")
        .agg(F.sum("weight").alias("weight"), count_if("counts_word").alias("words"))
    )
    known_word_count = F.sum("words").over(Window.partitionBy("product_id"))
    score = col("prior") + known_word_count * col("per_word") + col("weight")
    top_types = build_lookup_table(
        candidates.withColumn("score", score), ["product_id"], argmax_type("score")
    )
    fallback_type = lit(types.agg(argmax_type("prior")).first()[0]).cast(TEXT)
    predicted = coalesce("predicted_type", fallback_type).alias("predicted_type")
    return products.join(top_types, "product_id", "left").select(
        *products.columns, predicted
    )


def product_type_prediction(
    spark: SparkSession,
    folder: str,
    cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on labelled products loaded before the cutoff and predict the type of all others."""
    products = read_table(spark, folder, PRODUCTS).withColumn(
        "known_type", normalize_text("product_type")
    )
    is_training = isnotnull("known_type") & (
        col(LOAD_TIMESTAMP_COLUMN) < timestamp_ntz_literal(cutoff)
    )
    with saving(spark, MODEL_NAME, model_path) as path:
        train(products.where(is_training), path)
    predictions = predict(products.where(~is_training), path)
    return predictions.select("product_id", "known_type", "predicted_type")
