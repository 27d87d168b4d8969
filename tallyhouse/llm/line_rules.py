"""Quality rules: measures of each text, and removal of the lines that a host keeps repeating.

Everything is built-in functions. Only line hashes are shuffled to find the repeated lines; the
texts are shuffled only if the caller reads the cleaned ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    let,
    temp_column_name,
    text_or_empty,
    shingle_hashes,
    expand_struct,
    split_words,
)
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.scratch import materialize

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """When a line or a document goes.

    ``max_documents``: a line goes if more documents of its host have it.
    ``min_words``: a document needs so many words, before and after its lines go.
    ``max_repeat_percent``: at most this share of its words may lie in repeated windows.
    ``min_left_percent``: at least this share of its words must be left after its lines go.
    """

    max_documents: int = 10
    min_words: int = 20
    max_repeat_percent: int = 30
    min_left_percent: int = 30


def apply_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add to every row the columns of ``measure``, its cleaned text and its verdict.

    Those are ``n_removed_lines``, ``n_removed_words``, ``clean_text``, ``base_failed`` (too short
    or too repetitive in itself) and ``kept`` (neither that nor depleted by the removal).

    Lines are equal if they differ only in case, digits and white space. Rows with equal texts
    count as one document, so that copies don't wipe out their original; removing those is the
    job of deduplication. A null host is a host like any other, and a null text fails as empty.
    """
    key = temp_column_name()
    removal = temp_column_name()
    identity = struct(
        col(host).alias("host"), xxhash64(text_or_empty()).alias("text_hash")
    )
    removals = _find_lines_to_remove(
        documents.select(identity.alias("key"), "text"), limits
    ).toDF(key, removal)
    rows = add_text_metrics(documents.withColumn(key, identity)).join(
        removals, key, "left"
    )

    n_words = col("n_words")
    gone = coalesce(col(removal)["lines"], array())
    removed_words = coalesce(col(removal)["words"], lit(0))
    left = n_words - removed_words
    repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | repetitive
    depleted = (left < limits.min_words) | (
        100 * left < limits.min_left_percent * n_words
    )
    verdict = {
        "n_removed_lines": size(gone).cast("bigint"),
        "n_removed_words": removed_words,
        "clean_text": when(size(gone) > 0, _remove_lines(gone)).otherwise(col("text")),
        "base_failed": base_failed,
        "kept": ~base_failed & ~depleted,
    }
    return rows.withColumns(verdict).drop(key, removal)


def add_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the measures of each text by itself, all 0 for a null text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
    an 8-word window that occurs more than once).
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measures(words: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                shingle_hashes(words, _WINDOW_WORDS), _count_repeated_ngram_words
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    return expand_struct(documents, let(split_words(text), measures))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Sorting puts equal windows side by side; each covers the words up to the next such start."""

    def repeated_starts(order: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                get(order, at - 1)["hash"], get(order, at + 1)["hash"]
            )

        return sort_array(F.filter(order, has_twin)["start"])

    def covered(starts: Column) -> Column:
        reach = transform(
            starts,
            lambda start, at: least(get(starts, at + 1) - start, lit(_WINDOW_WORDS)),
        )
        return aggregate(reach, lit(0), lambda total, words: total + words)

    numbered = transform(
        windows, lambda h, at: struct(h.alias("hash"), at.alias("start"))
    )
    count = let(let(sort_array(numbered), repeated_starts), covered)
    return when(_count_duplicates(windows) > 0, count).otherwise(0)


def _find_lines_to_remove(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Per ``key`` that has any: the numbers of its lines that go, and how many words they hold."""
    split = texts.select(
        "key", posexplode(F.split(text_or_empty(), "\n")).alias("number", "line")
    )
    spaced = trim(regexp_replace("line", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    # A generator keeps the optimizer from computing the normal form once more for the filter.
    normal = explode(array(regexp_replace(lower(spaced), "[0-9]+", "0"))).alias(
        "normal"
    )
    spaces = octet_length("normal") - octet_length(replace("normal", lit(" ")))
    lines = split.select("key", "number", normal).where("normal != ''")
    lines = lines.select(
        "key",
        "number",
        xxhash64("key.host", "normal").alias("line"),
        (spaces + 1).alias("words"),
    )
    lines = materialize(lines, "lines")
    holders = build_lookup_table(
        lines, ["line"], count_distinct("key.text_hash").alias("documents")
    )
    frequent = holders.where(col("documents") > limits.max_documents)
    doomed = (
        lines.join(frequent, "line", "left_semi")
        .select("key", "number", "words")
        .distinct()
    )
    return doomed.groupBy("key").agg(
        struct(collect_list("number").alias("lines"), F.sum("words").alias("words"))
    )


def _remove_lines(numbers: Column) -> Column:
    def others(lines: Column) -> Column:
        left = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(left, lambda number: lines[number]), "\n")

    return let(F.split("text", "\n"), others)
