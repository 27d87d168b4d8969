"""Revenue by category and month, and top customers by spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    lit,
    struct,
)

from tallyhouse.functions.dates import order_month, report_period
from tallyhouse.functions.money import platform_fee
from tallyhouse.model import CRAFTSMEN, CUSTOMERS, MONEY_TOTAL, PRODUCTS
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.scratch import materialize
from tallyhouse.warehouse.star import Star

# Grouping columns for each aggregation level, ordered by Spark's grouping_id.
GROUPING_SETS = {
    "month_category": ["month", "product_type"],
    "month": ["month"],
    "category": ["product_type"],
    "total": [],
}


def revenue_totals(star: Star) -> DataFrame:
    """Aggregate orders, buyers, spend and fees by month and category, with sub- and grand totals.

    Each level is pre-aggregated per customer, so a plain count replaces the distinct count.
    """
    purchases = star.dated().per_customer(
        lambda orders: orders.groupBy("customer_id", order_month(), "product_type").agg(
            count("*").alias("orders"), F.sum("product_price").alias("money")
        )
    )
    grouping_sets = [["customer_id", *columns] for columns in GROUPING_SETS.values()]
    per_customer = purchases.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("orders").alias("orders"),
        F.sum("money").alias("money"),
    )
    totals = per_customer.groupBy("level", "month", "product_type").agg(
        F.sum("orders").alias("count_order"),
        count("*").alias("count_customer"),
        F.sum("money").cast(MONEY_TOTAL).alias("customer_money"),
    )
    return totals.select(
        lit(list(GROUPING_SETS))[col("level")].alias("level"),
        report_period(),
        *totals.columns[2:],
        platform_fee(col("customer_money")).alias("platform_money"),
    )


def top_customers(star: Star, size: int = 10) -> DataFrame:
    """Return each month's highest-spending customers with their rank in the previous month.

    Ranking a full month would sort it in a single task, so the previous rank is computed by
    counting the customers who sorted at or above each top customer. The top customers and their
    previous sort keys are materialized first, so Spark plans broadcasts from their actual size.
    """
    priced = star.dated().joined(CRAFTSMEN, PRODUCTS).where(isnotnull("product_price"))
    spend = priced.groupBy("customer_id", order_month()).agg(
        F.sum("product_price").alias("customer_money"), count("*").alias("count_order")
    )
    names = star[CUSTOMERS].select("customer_id", "customer_name")
    spend = materialize(spend.join(names, "customer_id"), "spend")
    top_spenders = top_n_per_group(
        spend, ["month"], [desc("customer_money"), "customer_id"], size
    )
    top_spenders = materialize(top_spenders, "leaders")

    previous_sort_keys = spend.select(
        add_months("month", 1).alias("month"),
        "customer_id",
        struct(-col("customer_money"), "customer_id").alias("standing"),
    )
    join_keys = ["month", "customer_id"]
    top_sort_keys = materialize(
        previous_sort_keys.join(top_spenders, join_keys, "left_semi"), "marks"
    )
    previous_ranks = (
        previous_sort_keys.select("month", col("standing").alias("rival"))
        .join(top_sort_keys, "month")
        .where("rival <= standing")
        .groupBy(join_keys)
        .agg(count("*").alias("previous_position"))
    )
    return top_spenders.join(previous_ranks, join_keys, "left").select(
        report_period(),
        col("position").cast("bigint"),
        "customer_id",
        "customer_name",
        "customer_money",
        "count_order",
        "previous_position",
    )


def category_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue by month and category, with subtotals, for the warehouse in ``folder``."""
    return revenue_totals(Star.read(spark, folder))


def top_customers_by_month(
    spark: SparkSession, folder: str, size: int = 10
) -> DataFrame:
    """Return each month's highest-spending customers for the warehouse in ``folder``."""
    return top_customers(Star.read(spark, folder), size)
