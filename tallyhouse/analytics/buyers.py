"""Distinct buyer counts and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    months_between,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType

from tallyhouse.functions.dates import order_month, report_period
from tallyhouse.model import BIGINT, DATE, ORDERS, PRODUCTS, TEXT, Table, column
from tallyhouse.warehouse.catalog import publish_table
from tallyhouse.warehouse.releases import Warehouse
from tallyhouse.warehouse.star import Star

BUYER_SUMMARIES = Table(
    "buyer_summaries",
    (
        column("product_type", TEXT),
        column("month", DATE, "The first day of the month", required=True),
        column("count_order", BIGINT, required=True),
        column(
            "buyers",
            BinaryType(),
            "HyperLogLog sketch of the customer ids",
            required=True,
        ),
    ),
    "Orders and buyers per category and month, in a form that adds up across months and loads.",
)

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    monthly_orders = star.dated()[ORDERS].groupBy("customer_id", order_month()).count()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    activity = (
        monthly_orders.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(F.sum("count").alias("count_order"), count("*").alias("active_customers"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.select(
        report_period("cohort").alias("cohort_period"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "count_order",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
    )


def summarise_buyers(star: Star) -> DataFrame:
    """Build ``BUYER_SUMMARIES`` rows. They are mergeable, so later loads can be appended."""
    return (
        star.dated()
        .joined(PRODUCTS)
        .groupBy("product_type", order_month())
        .agg(
            count("*").alias("count_order"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def estimate_buyers(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct buyers per category from sketches alone."""
    is_current_month = col("months_ahead") == 0
    exploded = summaries.withColumn("months_ahead", explode(sequence(lit(0), lit(11))))
    grouped = exploded.groupBy(
        "product_type", add_months("month", "months_ahead").alias("month")
    )
    estimates = grouped.agg(
        F.sum(when(is_current_month, col("count_order"))).alias("count_order"),
        hll_sketch_estimate(hll_union_agg(when(is_current_month, col("buyers")))).alias(
            "month_customers"
        ),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("year_customers"),
    )
    with_orders = estimates.where(isnotnull("count_order"))
    return with_orders.select("product_type", report_period(), *estimates.columns[2:])


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention by first-order month for the warehouse in ``folder``."""
    return cohort_retention(Star.read(spark, folder, ORDERS))


def distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write buyer summaries for the warehouse in ``folder`` and estimate distinct buyers."""
    summaries = summarise_buyers(Star.read(spark, folder, ORDERS, PRODUCTS))
    return estimate_buyers(
        publish_table(Warehouse.scratch(spark), BUYER_SUMMARIES, summaries)
    )
