"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix is a sequence of slots (``seat``), each holding one fixed-size block of words. Each slot is
assigned to the source with the highest quotient, target / (2 x slots assigned so far + 1).
Consecutive slots form a shard, so every shard has an integer quota per source and is itself
proportional. A source's documents are shuffled with a seed and split into blocks, which are read
cyclically from a seeded starting block, so no data repeats until the whole source has been used.

Block size grows with the mix. A source whose target is small relative to the block size gets an
exact word quota instead: its slots are guaranteed, and the last holds only the remaining words.

Sources, slots and documents all stay in DataFrames; only totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    document_key,
    repeated,
    temp_column_name,
    text_or_empty,
)
from tallyhouse.operators.frames import build_lookup_table, union_by_name
from tallyhouse.operators.numbering import with_global_row_number
from tallyhouse.scratch import materialize

# Hash buckets at each of two levels (`band`, `lane`), keeping a large source's window partitions small.
_FAN_OUT = 128
# Blocks only need to be small enough for the smallest target to span this many.
_BLOCKS_PER_TARGET = 200


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the size and layout of a mix.

    ``share``: total word count of the mix, as a multiple of the corpus word count.
    ``max_epochs``: maximum passes over a source; any shortfall is redistributed to the others.
    ``block_words``: words per block. Each source meets its target to within about one block, so a
    target far below an explicit block size may get nothing. By default blocks are small relative to
    every target, but no smaller than 1 / ``resolution`` of the mix; a target for which that is too
    coarse is met to the nearest word, using a shorter final block.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int | None = None
    blocks_per_shard: int = 1024
    seed: int = 0
    resolution: int = 1 << 22


@dataclass(frozen=True)
class MixPlan:
    """Block allocation and document usage for a mix.

    ``quotas``: the number of ``blocks`` per ``shard`` and ``source``.
    ``pieces``: document spans per ``seat`` and ``shard``, with offset ``first_word`` and length ``words``.
    ``usage``: ``size``, ``source_size``, ``target`` and sampled word count (``taken``) per input row.
    """

    block_words: int
    quotas: DataFrame
    pieces: DataFrame
    usage: DataFrame


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Build the narrow table used to plan a mix: each row's key and its ``size`` in words.

    Null text has size 0, and null sources form their own group. Duplicate rows are each counted.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    grouped = documents.select(_row_key().alias("identity"), size).groupBy(
        "identity", "size"
    )
    return materialize(
        repeated(grouped.count(), col("count"), "twin").drop("count"), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, ordered by source name with nulls last."""
    sources = sizes.select("identity.origin.source").distinct()
    indexed_df = with_global_row_number(
        sources, [asc_nulls_last("source")], "place", after=-1
    )
    weight = lit([float(w) for w in weights])[col("place") % len(weights)]
    return indexed_df.select("source", weight.alias("weight"))


def plan(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix from document sizes and a table of ``source`` and ``weight``.

    A source with no positive weight or no words has target 0, and multiple weights for one source
    are summed. Quotient ties are broken by ascending source name. The plan depends only on the rows
    and the config, not on partitioning.
    """
    sources = _compute_source_targets(sizes, weights, config)
    positive_target = when(col("target") > 0, col("target"))
    total_target, min_target = (
        x or 0 for x in sources.agg(F.sum("target"), F.min(positive_target)).first()
    )
    block_size = config.block_words or max(
        1,
        int(min_target / _BLOCKS_PER_TARGET),
        ceil(round(total_target) / config.resolution),
    )
    quota_threshold = (
        0 if config.block_words or block_size == 1 else block_size * _BLOCKS_PER_TARGET
    )
    word_quota = when(col("target") < quota_threshold, F.round("target").cast("bigint"))
    sources = sources.withColumn("due", word_quota)
    slots = _allocate_blocks(sources, block_size, config.blocks_per_shard)
    layout_df = materialize(
        _add_shuffled_offsets(sizes, config.seed).join(sources, "origin"), "layout"
    )
    spans = _split_at_block_boundaries(layout_df, block_size, config).join(
        slots, ["origin", "turn"]
    )
    sampled_words = spans.groupBy("identity", "twin").agg(F.sum("words").alias("taken"))
    usage = layout_df.join(sampled_words, ["identity", "twin"], "left").fillna(
        {"taken": 0}
    )
    id_cols = ("identity", "identity.key.doc_id", "origin.source")
    return MixPlan(
        block_size,
        slots.groupBy("shard", "origin.source").agg(count("*").alias("blocks")),
        spans.select("shard", "seat", *id_cols, "first_word", "words"),
        usage.select(*id_cols, "size", "source_size", "target", "taken"),
    )


def apply_mix(documents: DataFrame, mix_plan: MixPlan) -> DataFrame:
    """Repeat each document as many times as the plan samples it, preserving all columns.

    Texts are never split: copy counts are rounded for the two documents per source that may be
    partially sampled at a block boundary.
    """
    key_col = temp_column_name()
    copies_col = temp_column_name()
    index_col = temp_column_name()
    n_copies = F.round(F.sum(try_divide("taken", "size"))).cast("bigint")
    copy_counts = (
        mix_plan.usage.groupBy("identity").agg(n_copies).toDF(key_col, copies_col)
    )
    deduped_df = (
        documents.withColumn(key_col, _row_key())
        .dropDuplicates([key_col])
        .join(copy_counts, key_col)
    )
    return repeated(deduped_df, col(copies_col), index_col).drop(
        key_col, copies_col, index_col
    )


def _row_key() -> Column:
    """Return the row join key. The source is wrapped in an ``origin`` struct for null-safe joins."""
    return struct(struct("source").alias("origin"), document_key().alias("key"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Words per unit of weight are increased until uncapped sources cover the shortfall of capped ones.
    """
    totals = sizes.groupBy("identity.origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(totals.join(source_weights, "origin", "left"), "sources")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_words = col("source_size") * config.max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        sum_exprs = (
            col("source_size"),
            when(is_capped, max_words),
            when(~is_capped, weight),
        )
        corpus_words, capped_words, uncapped_weight = (
            x or 0 for x in sources.agg(*map(F.sum, sum_exprs)).first()
        )
        next_scale = (
            (config.share * corpus_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = least(weight * scale, max_words).alias("target")
            return sources.select("origin", "source_size", target)
        scale = next_scale


def _allocate_blocks(
    sources: DataFrame, block_size: int, blocks_per_shard: int
) -> DataFrame:
    """Assign source blocks (``origin``, ``turn``) to a ``seat`` and ``shard`` by descending quotient.

    Sources with an exact word quota (``due``) are guaranteed enough slots to hold it; the remaining
    slots are apportioned among the other sources.
    """
    apportioned_sources = sources.where("target > 0 AND due IS NULL").select(
        "origin", "target"
    )
    total_target, n_sources = apportioned_sources.agg(
        F.sum("target"), count("*")
    ).first()
    n_blocks = round(round(total_target or 0) / block_size)
    # Rounding costs a source at most half a slot, which bounds the number of candidate blocks.
    slack = 1 + (n_sources + 1) / max(n_blocks, 1)
    candidates = repeated(
        apportioned_sources, F.ceil(col("target") / block_size * slack) + 1, "turn"
    )
    order_by = [(col("target") / (2 * col("turn") + 1)).desc(), "origin"]
    selected_df = with_global_row_number(candidates, order_by, "rank").where(
        col("rank") <= n_blocks
    )
    reserved_df = repeated(sources, F.ceil(col("due") / block_size), "turn")
    blocks = union_by_name(
        df.select("origin", "target", "turn") for df in (selected_df, reserved_df)
    )
    shard = expr(f"seat DIV {blocks_per_shard}").alias("shard")
    return with_global_row_number(blocks, order_by, "seat", after=-1).select(
        "seat", shard, "origin", "turn"
    )


def _add_shuffled_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, each row's word offset within a seeded shuffle of its source."""
    row_hash = xxhash64(lit(seed), "identity", "twin")
    bucket, sub_bucket = (
        pmod(shiftright(row_hash, shift), lit(_FAN_OUT)) for shift in (32, 0)
    )
    bucketed_df = sizes.select(
        "*", "identity.origin", bucket.alias("band"), sub_bucket.alias("lane")
    )
    offsets_df = _add_word_offsets(
        bucketed_df, ["origin", "band", "lane"], [row_hash, "identity", "twin"]
    )
    return offsets_df.drop("band", "lane")


def _add_word_offsets(
    df: DataFrame, group_cols: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Add ``before``, a hierarchical prefix sum: the offset within a group plus that group's offset."""
    window = (
        Window.partitionBy(group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offset = F.sum("size").over(window) - col("size")
    if len(group_cols) == 1:
        return df.withColumn("before", local_offset)
    totals = build_lookup_table(df, group_cols, F.sum("size").alias("size"))
    group_offsets = _add_word_offsets(totals, group_cols[:-1], group_cols[-1:]).drop(
        "size"
    )
    return df.join(group_offsets, group_cols).withColumn(
        "before", col("before") + local_offset
    )


def _split_at_block_boundaries(
    layout_df: DataFrame, block_size: int, config: MixConfig
) -> DataFrame:
    """Split each row at block boundaries in every epoch; ``turn`` is the per-source block index."""
    size = col("size")
    source_size = col("source_size")
    first_block = pmod(
        xxhash64(lit(config.seed), "origin"), F.ceil(source_size / block_size)
    )
    # Rows before the starting block need one extra pass to complete their last epoch.
    pass_index = explode(sequence(lit(0), lit(config.max_epochs)))
    start = col("before") - first_block * block_size + col("lap") * source_size
    bounds = {
        "start": start,
        "low": greatest(start, lit(0)),
        "high": least(start + size, source_size * config.max_epochs, "due"),
    }
    ranges = (
        layout_df.where(size > 0)
        .withColumn("lap", pass_index)
        .withColumns(bounds)
        .where("low < high")
    )
    block_index = expr(
        f"explode(sequence(low DIV {block_size}, (high - 1) DIV {block_size}))"
    )
    block_start = col("turn") * block_size
    span_start = greatest("low", block_start)
    span_end = least("high", block_start + block_size)
    span_columns = {
        "first_word": span_start - col("start"),
        "words": span_end - span_start,
    }
    spans = ranges.withColumn("turn", block_index).withColumns(span_columns)
    return spans.select("identity", "twin", "origin", "turn", *span_columns)
