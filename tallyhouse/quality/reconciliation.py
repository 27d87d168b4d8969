"""Order-level reconciliation of a delivery against the warehouse.

The two sides share no ids, so an order is identified by its created date and the merge keys of
its craftsman, product and customer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    datediff,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.defaults import RUN_TIME
from tallyhouse.functions.dates import order_month, report_period
from tallyhouse.functions.keys import all_not_null
from tallyhouse.functions.status import OPEN_STATUSES
from tallyhouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    ORDER_NATURAL_KEY,
    ORDERS,
    PRODUCTS,
)
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.sources.delivery import Delivery
from tallyhouse.warehouse.lookups import min_id_per_key, with_survivor_ids
from tallyhouse.warehouse.star import Star


def reconcile(delivery: Delivery, star: Star) -> DataFrame:
    """Summarize source-only, warehouse-only, matching and mismatched orders by month.

    Both sides replace each merge key with its smallest surrogate id, so the fact table is shuffled
    without the key strings. Only source keys missing from the warehouse keep their full values.
    """
    order_key = [
        *ORDERS.key,
        "price",
        *(f"unknown_{dimension.entity}" for dimension in DIMENSIONS),
    ]
    source_df = _source_orders(delivery, star).withColumn("sent", lit(True))
    warehouse_df = _warehouse_orders(star).withColumn("sent", lit(False))
    states = (
        source_df.unionByName(warehouse_df, allowMissingColumns=True)
        .groupBy(*order_key, *ORDERS.attributes)
        .agg(bool_or("sent").alias("sent"), bool_or(~col("sent")).alias("stored"))
    )
    outcome = (
        when(~bool_or("stored"), "source_only")
        .when(~bool_or("sent"), "warehouse_only")
        .when(bool_and(col("sent") & col("stored")), "same")
        .otherwise("different")
    )
    return (
        states.groupBy(*order_key)
        .agg(outcome.alias("outcome"))
        .groupBy(order_month(), "outcome")
        .agg(count("*").alias("order_count"), F.sum("price").alias("order_money"))
        .select(report_period(), "outcome", "order_count", "order_money")
    )


def _source_orders(delivery: Delivery, star: Star) -> DataFrame:
    orders = delivery.rows().select(*ORDER_NATURAL_KEY, *ORDERS.attributes)
    orders = orders.where(all_not_null(ORDER_NATURAL_KEY)).withColumn(
        "price", col("product_price")
    )
    for dimension in (PRODUCTS, CUSTOMERS, CRAFTSMEN):
        unmatched_key = when(isnull(dimension.id_column), struct(*dimension.key))
        orders = (
            orders.join(
                min_id_per_key(star[dimension], dimension), list(dimension.key), "left"
            )
            .withColumn(f"unknown_{dimension.entity}", unmatched_key)
            .drop(*dimension.key)
        )
    return orders


def _warehouse_orders(star: Star) -> DataFrame:
    orders = star.dated()[ORDERS]
    for dimension in DIMENSIONS:
        id_column = dimension.id_column
        orders = orders.join(with_survivor_ids(star[dimension], dimension), id_column)
        orders = orders.drop(id_column).withColumnRenamed("survivor", id_column)
    return orders.select(
        *ORDERS.key, *ORDERS.attributes, col("product_price").alias("price")
    )


def find_stale_open_orders(delivery: Delivery, star: Star, today: date) -> DataFrame:
    """Find open orders that are no longer in any source. Merges never delete, so they stay open."""
    key = list(ORDER_NATURAL_KEY)
    open_orders = star.where(col("order_status").isin(*OPEN_STATUSES)).joined()
    return open_orders.join(
        build_lookup_table(delivery.rows(), key), key, "left_anti"
    ).select(
        "order_id",
        *ORDERS.key,
        "order_status",
        "product_price",
        datediff(lit(today), "order_created_date").alias("age_days"),
    )


def source_warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile a folder's extracts with its warehouse tables, month by month."""
    return reconcile(Delivery.read(spark, folder), Star.read(spark, folder))


def open_orders_missing_from_sources(
    spark: SparkSession, folder: str, today: date = RUN_TIME.date()
) -> DataFrame:
    """Return open warehouse orders missing from a folder's extracts, with their age in days."""
    return find_stale_open_orders(
        Delivery.read(spark, folder), Star.read(spark, folder), today
    )
