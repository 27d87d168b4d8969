"""Corpus reader and column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_path: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{table}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return the document join key. Using a struct makes joins null-safe on ``doc_id``."""
    return F.struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline a column into a lambda and re-evaluate it for each element.
    """
    return transform(array(value), lambda x: body(x))[0]


def shingle_hashes(words: Column, shingle_size: int) -> Column:
    """Return a 64-bit hash of each shingle of ``shingle_size`` words.

    Shorter inputs produce one shingle, and empty inputs produce none. Hashing two shingles together
    doubles their width, which is far cheaper than slicing out each shingle.
    """

    def extend_by(shift: int) -> Callable[[Column], Column]:
        def hash_pairs(shingles: Column) -> Column:
            count = greatest(size(shingles) - shift, lit(1))
            left = F.slice(shingles, 1, count)
            right = F.slice(shingles, shift + 1, count)
            return zip_with(left, right, lambda x, y: xxhash64(x, y))

        return hash_pairs

    hashes = transform(words, lambda word: xxhash64(word))
    width = 1
    while shift := min(width, shingle_size - width):
        hashes = let(hashes, extend_by(shift))
        width = width + shift
    return hashes


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def replace_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if that column exists."""
    documents = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return documents
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return documents.withColumn("n_chars", coalesce(length, "n_chars"))


def repeated(df: DataFrame, n_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``n_copies`` times, indexed from 0. A two-stage explode keeps arrays small."""
    step, start_col = 4096, temp_column_name()
    starts = when(n_copies > 0, sequence(lit(0), n_copies - 1, lit(step)))
    indices = sequence(col(start_col), least(col(start_col) + step, n_copies) - 1)
    return (
        df.withColumn(start_col, explode(starts))
        .withColumn(index_col, explode(indices))
        .drop(start_col)
    )
