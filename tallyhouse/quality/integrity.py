"""Checks for constraints that files don't enforce: unique ids, valid keys, referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.keys import all_not_null
from tallyhouse.model import DIMENSIONS, ORDERS, STAR_TABLES, MergedTable
from tallyhouse.operators.frames import union_by_name
from tallyhouse.warehouse.star import Star


def run_integrity_checks(star: Star) -> DataFrame:
    """Return the number of violating rows per table and check, including checks that pass."""
    order_id_counts = star[ORDERS].groupBy(ORDERS.id_column).count()
    return union_by_name(
        [
            *(_key_checks(star, table) for table in STAR_TABLES),
            *(_id_checks(star, dimension) for dimension in DIMENSIONS),
            _aggregate_checks(
                order_id_counts,
                _build_check(ORDERS, "repeated_id", col("count") - 1, "count"),
            ),
        ]
    )


def _key_checks(star: Star, table: MergedTable) -> DataFrame:
    has_key = all_not_null(table.key)
    row_count = col("count")
    return _aggregate_checks(
        star[table].groupBy(*table.key).count(),
        _build_check(table, "null_key", when(~has_key, row_count), "count"),
        _build_check(table, "repeated_key", when(has_key, row_count - 1), "count"),
    )


def _id_checks(star: Star, dimension: MergedTable) -> DataFrame:
    """Check for duplicate, unreferenced and missing dimension ids with one aggregation by id."""
    id_column = dimension.id_column
    all_ids = union_by_name(
        star[table].select(id_column, lit(table is dimension).alias("is_own"))
        for table in (dimension, ORDERS)
    )
    id_counts = all_ids.groupBy(id_column).agg(
        count_if("is_own").alias("held"), count_if(~col("is_own")).alias("referred")
    )
    dim_count = col("held")
    fact_count = col("referred")
    return _aggregate_checks(
        id_counts,
        _build_check(
            dimension, "repeated_id", when(dim_count > 1, dim_count - 1), "held"
        ),
        _build_check(
            dimension, "unreferenced", when(fact_count == 0, dim_count), "held"
        ),
        _build_check(
            ORDERS,
            f"missing_{dimension.entity}",
            when(dim_count == 0, fact_count),
            "referred",
        ),
    )


def _build_check(
    table: MergedTable, name: str, violations: Column, count_column: str
) -> Column:
    return struct(
        lit(table.name).alias("table_name"),
        lit(name).alias("check_name"),
        zeroifnull(F.sum(violations)).alias("violations"),
        zeroifnull(F.sum(count_column)).alias("row_count"),
    )


def _aggregate_checks(counts: DataFrame, *checks: Column) -> DataFrame:
    return counts.agg(array(*checks).alias("checks")).select(inline("checks"))


def warehouse_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run all integrity checks on the warehouse tables in a folder."""
    return run_integrity_checks(Star.read(spark, folder))
