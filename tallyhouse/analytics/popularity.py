"""Popularity metrics: craftsman PageRank and heavy hitters by order count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import DIMENSIONS, ORDERS
from tallyhouse.operators.graph import bipartite_page_rank
from tallyhouse.operators.sketches import frequent_values
from tallyhouse.sources.parquet import read_table


def compute_pagerank(
    orders: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each craftsman's PageRank in the bipartite customer-craftsman order graph.

    A customer's weight is divided among their craftsmen and repeat orders add no weight, so one
    wholesale buyer can't dominate the ranking.
    """
    ranks = bipartite_page_rank(
        orders, "craftsman_id", "customer_id", iterations, damping
    )
    return ranks.withColumnRenamed("neighbours", "count_customer")


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the customers, craftsmen and products with at least ``min_share`` of all orders.

    Updating one of these dimension rows makes the next refresh expensive.
    """
    heavy_hitters = frequent_values(
        orders, [dimension.id_column for dimension in DIMENSIONS], min_share
    )
    return heavy_hitters.toDF(
        "key_column", "key_value", "estimated_orders", "total_orders"
    )


def craftsman_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute craftsman PageRank for the warehouse in ``folder``."""
    return compute_pagerank(read_table(spark, folder, ORDERS))


def heavy_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find the keys that account for at least 1% of orders for the warehouse in ``folder``."""
    return find_heavy_hitters(read_table(spark, folder, ORDERS))
