"""Change detection relative to a load date.

An order counts as changed if its fact row or any of its three dimension rows was loaded after
midnight on that date. Rows loaded later that same day are therefore reprocessed by the next
refresh, which is safe because recomputation is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    LOAD_TIMESTAMP_COLUMN,
    STAR_TABLES,
    MergedTable,
)
from tallyhouse.operators.id_sets import IdBitmap, RowFilter
from tallyhouse.scratch import materialize
from tallyhouse.session import map_concurrently
from tallyhouse.warehouse.star import Star, stamp_of


def is_changed(since: date, tables: Sequence[MergedTable] = STAR_TABLES) -> Column:
    """Return a predicate for joined orders with a row in any of ``tables`` loaded after ``since``."""
    return reduce(
        or_, (col(stamp_of(table)) > timestamp_ntz_literal(since) for table in tables)
    )


def collapse_old_timestamps(star: Star, since: date) -> Star:
    """Clamp older order load timestamps to ``since`` so they compress well in a shuffle.

    The set of affected owners is unchanged, and each one's latest timestamp is after ``since``
    regardless.
    """
    return star.with_orders(
        star[ORDERS].withColumn(
            LOAD_TIMESTAMP_COLUMN,
            greatest(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(since)),
        )
    )


def filter_changed_orders(
    star: Star,
    since: date,
    materialize_fn: RowFilter = partial(materialize, label="changed"),
) -> Star:
    """Filter the fact table to changed orders before joining any dimension attributes.

    The predicate spans four tables, so Spark can't push it down. The changed dimension ids are
    materialized first so that Spark can pick each join strategy from their actual size.
    """
    orders, predicate = star[ORDERS], col(
        LOAD_TIMESTAMP_COLUMN
    ) > timestamp_ntz_literal(since)

    def get_changed_ids(dimension: MergedTable) -> IdBitmap:
        return IdBitmap.of(
            star[dimension].where(predicate), dimension.id_column, materialize_fn
        )

    for dimension, ids in map_concurrently(
        orders.sparkSession, get_changed_ids, DIMENSIONS
    ).items():
        flag_column = f"changed_{dimension.entity}"
        orders = ids.flagged(orders, flag_column)
        predicate |= col(flag_column)
    return star.with_orders(orders.where(predicate).select(ORDERS.columns))


def changed_orders(star: Star, since: date) -> DataFrame:
    """Return the changed orders joined to their dimensions, with all four load timestamps."""
    return filter_changed_orders(star, since).flat_orders().where(is_changed(since))


def _changes_by_owner(star: Star, owner_column: str, since: date) -> DataFrame:
    """Return order counts and latest load timestamps per customer or craftsman with changed orders.

    A change to an owner's dimension row affects all of that owner's orders, so that dimension is
    joined after aggregation, which avoids shuffling the orders by owner.
    """
    (owner_dimension,) = (dim for dim in DIMENSIONS if dim.id_column == owner_column)
    other_dimensions = [
        dim for dim in (CUSTOMERS, CRAFTSMEN, PRODUCTS) if dim is not owner_dimension
    ]
    is_affected = is_changed(since, [ORDERS, *other_dimensions])
    counts = (
        star.joined(*other_dimensions)
        .groupBy(owner_column)
        .agg(
            count("*").alias("all_orders"),
            count_if(is_affected).alias("affected"),
            count_if(is_changed(since, [ORDERS])).alias("restamped"),
            F.max(when(is_affected, greatest(*map(stamp_of, other_dimensions)))).alias(
                "others_stamp"
            ),
            F.max(when(is_affected, col(stamp_of(ORDERS)))).alias("order_stamp"),
        )
    )
    changed_count = when(
        col(LOAD_TIMESTAMP_COLUMN) > timestamp_ntz_literal(since), col("all_orders")
    ).otherwise(col("affected"))
    return (
        counts.join(star[owner_dimension], owner_column)
        .where(changed_count > 0)
        .select(
            owner_column,
            changed_count.alias("changed_orders"),
            (changed_count - col("restamped")).alias("dimension_only_orders"),
            "all_orders",
            greatest("others_stamp", LOAD_TIMESTAMP_COLUMN).alias("dimension_stamp"),
            greatest("others_stamp", LOAD_TIMESTAMP_COLUMN, "order_stamp").alias(
                "latest_stamp"
            ),
        )
    )


def touched_owners(star: Star, owner_column: str, since: date) -> DataFrame:
    """Return the changed order count and latest load timestamps per affected customer or craftsman.

    Unchanged orders don't affect the result, so ``star`` may come from ``filter_changed_orders``.
    """
    changes = _changes_by_owner(star, owner_column, since)
    return changes.select(
        owner_column, "changed_orders", "dimension_stamp", "latest_stamp"
    )


def refresh_workload(star: Star, report_df: DataFrame, since: date) -> DataFrame:
    """Return the customers to recompute, whether each is in the report, and their order counts.

    ``dimension_only_orders`` counts the orders for which only a dimension row changed.
    """
    report_counts = report_df.groupBy("customer_id").count()
    return (
        _changes_by_owner(star, "customer_id", since)
        .join(report_counts, "customer_id", "left")
        .select(
            "customer_id",
            isnotnull("count").alias("is_known"),
            zeroifnull("count").alias("report_rows"),
            "changed_orders",
            "dimension_only_orders",
            "all_orders",
        )
    )
