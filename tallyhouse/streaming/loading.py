"""Load the warehouse continuously from a stream of staged order rows.

Merging each batch independently would let a late, stale row overwrite newer attributes. A
streaming aggregation therefore tracks each key's top-ranked candidate across the whole stream,
using the batch load's precedence rules, and passes the current candidates for a batch's keys to
the same merges. The state holds one row per key, and orders reference their dimensions only by
natural key hashes. Partial aggregation before the shuffle keeps hot keys from causing skew. Each
batch appends its new rows, and rewrites only the dimension folders that contain a match and the
affected month partitions of the fact table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.keys import all_not_null, row_hash
from tallyhouse.functions.status import most_advanced_status
from tallyhouse.model import DIMENSIONS, ORDERS, STAR_TABLES, MergedTable
from tallyhouse.plans.candidates import recency_struct
from tallyhouse.plans.load import TableMerger
from tallyhouse.scratch import TableScratchDir
from tallyhouse.session import run_concurrently, map_concurrently
from tallyhouse.streaming.batches import publish_batches, state_store
from tallyhouse.warehouse.lookups import min_id_per_key
from tallyhouse.warehouse.releases import Draft, Warehouse


def start_load(
    rows: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[MergedTable] = STAR_TABLES,
    *,
    clock: Callable[[], datetime] = datetime.now,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming load of all four tables, or of a subset of the dimensions.

    A row is skipped if its key is incomplete for any of the tables; the fact table's key includes
    the created date. ``clock`` supplies each batch's load timestamp. ``state_partitions`` is fixed
    on the first start and defaults to the session's shuffle partitions.
    """
    if ORDERS in tables and not set(DIMENSIONS) <= set(tables):
        raise ValueError(
            "the fact can only be loaded together with all three dimensions"
        )
    spark = warehouse.spark

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        draft.ensure(*tables)
        with TableScratchDir(spark, "batch") as scratch:
            all_candidates, merger = run_concurrently(
                spark, lambda: scratch.keep(batch), lambda: TableMerger(draft, clock())
            )

            def merge_dimension(dimension: MergedTable) -> DataFrame:
                candidates = _select_table_candidates(all_candidates, dimension)
                parts = draft.parts_holding(
                    dimension, candidates.select(*dimension.key)
                )
                return merger.merge(dimension, candidates, parts)

            merged = map_concurrently(
                spark, merge_dimension, (t for t in tables if t in DIMENSIONS)
            )
            if ORDERS in tables:
                merger.merge(
                    ORDERS,
                    scratch.keep(
                        _resolve_order_ids(
                            _select_table_candidates(all_candidates, ORDERS), merged
                        )
                    ),
                )

    name = "-".join(["load", *(table.name for table in tables)])
    with state_store(spark, state_partitions):
        return publish_batches(
            _aggregate_candidates(rows, tables), warehouse, name, merge_batch, interval
        )


def _natural_key(table: MergedTable) -> Sequence[str]:
    """Return the key columns. Orders use one hash column per dimension, named after its entity."""
    hash_columns = [dimension.entity for dimension in DIMENSIONS]
    return [*hash_columns, "order_created_date"] if table is ORDERS else table.key


def _resolve_order_ids(
    orders: DataFrame, dimensions: Mapping[MergedTable, DataFrame]
) -> DataFrame:
    for dimension, dimension_df in dimensions.items():
        key_hash = row_hash(dimension.key).alias(dimension.entity)
        id_lookup = min_id_per_key(dimension_df, dimension).select(
            key_hash, dimension.id_column
        )
        orders = orders.join(id_lookup, dimension.entity)
    return orders.select(*ORDERS.key, *ORDERS.attributes)


def _aggregate_candidates(df: DataFrame, tables: Sequence[MergedTable]) -> DataFrame:
    """Select the top-ranked candidate per table and key in a single aggregation.

    Each row is exploded into one candidate per table, with other tables' columns set to null.
    """
    keys = list(dict.fromkeys(name for table in tables for name in _natural_key(table)))
    attributes = [name for table in tables for name in table.attributes]

    def build_candidate(table: MergedTable) -> Column:
        def column_or_null(name: str) -> Column:
            is_table_column = name in (*_natural_key(table), *table.attributes)
            return when(lit(is_table_column), col(name)).alias(name)

        return struct(
            lit(table.name).alias("table"),
            struct(*map(column_or_null, keys)).alias("key"),
            "order_created_date",
            *map(column_or_null, attributes),
        )

    def select_top_candidate(table: MergedTable) -> Column:
        return (
            most_advanced_status() if table is ORDERS else F.max(recency_struct(table))
        ).alias(table.name)

    df = df.withColumns({t.entity: row_hash(t.key) for t in tables if t in DIMENSIONS})
    candidates = df.where(all_not_null(keys)).select(
        inline(array(*map(build_candidate, tables)))
    )
    return candidates.groupBy("table", "key").agg(*map(select_top_candidate, tables))


def _select_table_candidates(
    all_candidates: DataFrame, table: MergedTable
) -> DataFrame:
    return all_candidates.where(col("table") == table.name).select(
        *(f"key.{name}" for name in _natural_key(table)),
        *(f"{table.name}.{name}" for name in table.attributes),
    )
