"""Similarity join for strings within edit distance 1, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

_CHUNK_ROWS = 256


def pairs_within_one_edit(
    df: DataFrame, id_column: str, blocking_key: str, text_column: str
) -> DataFrame:
    """Find all pairs of rows with the same ``blocking_key`` and text within edit distance 1.

    Returns ``id``, ``other_id`` (the greater id) and ``edits``. Identical strings are deduplicated
    before matching and expanded back to rows at the end, so duplicates only add the cost of their
    output pairs. That join is salted by chunk to spread a frequent spelling across many tasks.
    """
    df = df.select(col(id_column).alias("id"), blocking_key, text_column).dropna()
    spellings = df.groupBy(blocking_key, text_column).agg(
        F.min("id").alias("spelling"), ceil(count("*") / _CHUNK_ROWS).alias("chunks")
    )
    spellings = materialize(spellings, "spellings")
    row_spellings = df.join(spellings, [blocking_key, text_column])
    salted = row_spellings.select("id", "spelling", pmod(xxhash64("id"), "chunks"))
    salted = salted.toDF("other_id", "other_spelling", "chunk")

    exact_matches = spellings.select(
        "spelling", col("spelling").alias("other_spelling"), "chunks"
    )
    matches = exact_matches.unionByName(
        _find_one_edit_spellings(spellings, blocking_key, text_column)
    )
    spellings_differ = col("spelling") != col("other_spelling")
    return (
        matches.join(row_spellings.select("id", "spelling"), "spelling")
        .withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
        .repartition(get_shuffle_partitions(df.sparkSession), "other_spelling", "chunk")
        .join(salted, ["other_spelling", "chunk"])
        .where(spellings_differ | (col("id") < col("other_id")))
        .select(
            least("id", "other_id").alias("id"),
            greatest("id", "other_id").alias("other_id"),
            spellings_differ.cast("int").alias("edits"),
        )
    )


def _find_one_edit_spellings(
    spellings: DataFrame, blocking_key: str, text_column: str
) -> DataFrame:
    """Return pairs of spellings exactly one edit apart, with the ``chunks`` of the second.

    Two such strings become equal when at most one character is deleted from each (Bocek et al.,
    "Fast Similarity Search in Large Dictionaries", 2007). The join key is the hash of each
    deletion variant, so large blocks don't require an all-pairs comparison.
    """
    delete_position = explode(sequence(lit(1), length(text_column) + 1))
    # Within a run of equal characters, every deletion gives the same string.
    is_run_end = substring(text_column, col("gap"), 1) != substring(
        text_column, col("gap") + 1, 1
    )
    deletions = spellings.withColumn("gap", delete_position).where(
        is_run_end | (col("gap") > length(text_column))
    )
    signatures = deletions.select(
        xxhash64(blocking_key, overlay(text_column, lit(""), "gap", 1)).alias(
            "signature"
        ),
        "spelling",
    )
    # Force a sort-merge join: Spark underestimates the exploded size and would broadcast it.
    candidates = (
        signatures.hint("merge")
        .join(signatures.toDF("signature", "other_spelling"), "signature")
        .where("spelling < other_spelling")
        .select("spelling", "other_spelling")
        .distinct()
    )
    text_pairs = candidates.join(spellings.drop("chunks"), "spelling").join(
        spellings.toDF("other_block", "other_text", "other_spelling", "chunks"),
        "other_spelling",
    )
    is_match = (col(blocking_key) == col("other_block")) & (
        levenshtein(text_column, "other_text", 1) == 1
    )
    return text_pairs.where(is_match).select("spelling", "other_spelling", "chunks")
