"""Helpers for unioning, aggregating and comparing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_columns).where("false")


def build_lookup_table(
    df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to data whose join key may be skewed.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A plain ``groupBy`` on the key would share a stage with the join and prevent that.
    Grouping by a struct instead forces the join to reshuffle this smaller side.
    """
    key_struct = struct(*key_columns).alias("_key")
    grouped = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return grouped.select("_key.*", *grouped.columns[1:])


def filter_new_keys(
    df: DataFrame, existing: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, which may be much larger.

    A plain anti join would shuffle every existing key. A semi join first reduces the keys to
    those in ``df``, which needs no shuffle when Spark estimates that ``df`` is small enough to
    broadcast. ``df`` is read twice, so it should be materialized.
    """
    key_columns = list(key_columns)
    matched_keys = (
        existing.select(key_columns).distinct().join(df, key_columns, "left_semi")
    )
    return df.join(matched_keys, key_columns, "left_anti").select(df.columns)
