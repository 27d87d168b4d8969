"""Dimension lookups by merge key. Matching is byte-exact, and null keys never match."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import all_not_null, short_row_hash
from tallyhouse.model import CRAFTSMEN, CUSTOMERS, PRODUCTS, MergedTable, Table
from tallyhouse.operators.frames import build_lookup_table


def min_id_per_key(dimension_df: DataFrame, dimension: MergedTable) -> DataFrame:
    """Return the minimum id per non-null merge key, so duplicate keys don't fan out orders."""
    id_column = dimension.id_column
    non_null_df = dimension_df.where(all_not_null(dimension.key))
    return build_lookup_table(
        non_null_df, dimension.key, F.min(id_column).alias(id_column)
    )


def with_survivor_ids(dimension_df: DataFrame, dimension: MergedTable) -> DataFrame:
    """Add each merge key's minimum id as ``survivor``, dropping rows with a null key column."""
    survivor_ids_df = min_id_per_key(dimension_df, dimension).withColumnRenamed(
        dimension.id_column, "survivor"
    )
    return dimension_df.join(survivor_ids_df, list(dimension.key))


def resolve_ids(
    orders_df: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Replace the orders' source product, craftsman and customer ids with surrogate keys.

    The joins use hashes of the merge keys, so no text is shuffled unless the caller reads it.
    """
    hash_columns = {
        dim: f"{dim.entity}_digest" for dim in (PRODUCTS, CRAFTSMEN, CUSTOMERS)
    }

    def add_key_hash(df: DataFrame, dimension: MergedTable) -> DataFrame:
        key = dimension.key
        return df.where(all_not_null(key)).withColumn(
            hash_columns[dimension], short_row_hash(key)
        )

    orders_df = reduce(add_key_hash, hash_columns, orders_df)
    for dimension, hash_column in hash_columns.items():
        id_column = dimension.id_column
        dimension_df = add_key_hash(dimensions[dimension], dimension)
        lookup_df = build_lookup_table(
            dimension_df, [hash_column], F.min(id_column).alias(id_column)
        )
        orders_df = (
            orders_df.drop(id_column).join(lookup_df, hash_column).drop(hash_column)
        )
    return orders_df
