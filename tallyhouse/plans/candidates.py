"""Deduplicate delivered order rows into one merge candidate per key for each warehouse table.

Records can conflict within and across sources, so one must be selected for each key. Selection
depends only on column values, so duplicate rows and input order don't affect the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when

from tallyhouse.functions.keys import all_not_null, row_hash, short_row_hash
from tallyhouse.functions.status import most_advanced_status
from tallyhouse.model import ORDER_NATURAL_KEY, ORDERS, STAGED, MergedTable, Table
from tallyhouse.warehouse.lookups import resolve_ids


def recency_struct(dimension: MergedTable) -> Column:
    """Build a sortable struct whose maximum is the latest record for a key.

    Records are compared by order date, then by each attribute in turn. Nulls sort lowest.
    """
    return struct("order_created_date", *dimension.attributes)


def dimension_candidates(df: DataFrame, dimension: MergedTable) -> DataFrame:
    """Return the latest record per key, or every distinct variant if the key contains a null.

    Aggregating structs requires a sort, so a hash aggregate first reduces the orders to distinct
    variants.
    """
    max_order_date = F.max("order_created_date").alias("order_created_date")
    variants = df.groupBy(*dimension.key, *dimension.attributes).agg(max_order_date)
    variant_key = when(~all_not_null(dimension.key), struct(*dimension.attributes))
    latest = variants.groupBy(*dimension.key, variant_key).agg(
        F.max(recency_struct(dimension)).alias("winner")
    )
    return latest.select(
        *dimension.key, *(f"winner.{name}" for name in dimension.attributes)
    )


def order_candidates(df: DataFrame, dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the record with the most advanced status for each order.

    Undated orders have an incomplete key, so each distinct staged row counts as a separate order.
    """
    variant_key = when(isnull("order_created_date"), row_hash(STAGED.columns))
    resolved = resolve_ids(df.withColumn("variant", variant_key), dimensions)
    deduplicated = resolved.groupBy(*ORDERS.key, "variant").agg(
        most_advanced_status().alias("winner")
    )
    return deduplicated.select(
        *ORDERS.key, *(f"winner.{name}" for name in ORDERS.attributes), "variant"
    )


def find_conflicting_keys(df: DataFrame, table: MergedTable) -> DataFrame:
    """Return the hash of each complete key with conflicting records, ignoring exact duplicates.

    Dimension records conflict when their attributes differ. In the fact table, any two distinct
    rows with the same key conflict, since they may be separate orders even if their states match.
    """
    if table is ORDERS:
        key = ORDER_NATURAL_KEY
        compare_columns = STAGED.columns
    else:
        key, compare_columns = table.key, table.attributes
    hashed = df.where(all_not_null(key)).select(
        short_row_hash(key).alias("key"), short_row_hash(compare_columns).alias("rival")
    )
    conflict_flags = hashed.groupBy("key").agg(
        (F.min("rival") != F.max("rival")).alias("contested")
    )
    return conflict_flags.where("contested").select("key")
