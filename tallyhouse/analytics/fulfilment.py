"""Order completion times, overdue orders and backlog per craftsman."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tallyhouse.defaults import LAST_LOAD_DATE
from tallyhouse.functions.dates import completion_days, order_month, report_period
from tallyhouse.functions.status import OPEN_STATUSES
from tallyhouse.model import ORDERS, PRODUCTS
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.warehouse.star import Star

QUANTILES = {
    "median_days": Decimal("0.5"),
    "p90_days": Decimal("0.9"),
    "p99_days": Decimal("0.99"),
}


def completion_quantiles(star: Star) -> DataFrame:
    """Compute exact completion time quantiles per category and month, for groups of any size."""
    orders = star.dated().joined(PRODUCTS)
    durations = orders.select(
        "product_type", order_month(), completion_days().alias("days")
    )
    return exact_quantiles(
        durations, ["product_type", "month"], "days", QUANTILES
    ).select(
        "product_type",
        report_period(),
        col("group_rows").alias("count_order"),
        col("valued_rows").alias("completed_orders"),
        *(col(name).cast("decimal(12,2)") for name in QUANTILES),
    )


def estimated_medians(star: Star, rank_error: float = 0.01) -> DataFrame:
    """Estimate median completion time per customer and month, within a relative rank error."""
    # Merged sketches can exceed their nominal error, so target a fifth of the allowed error.
    accuracy = round(5 / rank_error)
    median = percentile_approx(completion_days(), 0.5, accuracy).cast("double")
    monthly_medians = star.dated().per_customer(
        lambda orders: orders.groupBy("customer_id", order_month()).agg(
            count(completion_days()).alias("completed_orders"),
            median.alias("median_days"),
        )
    )
    return monthly_medians.select(
        "customer_id", report_period(), "completed_orders", "median_days"
    )


def backlog(star: Star) -> DataFrame:
    """Count each craftsman's open orders at the end of every day on which one opens or closes.

    A completed order closes on the later of its creation and completion dates. Events are
    aggregated by day before the running total, so a window partition has at most one row per day.
    """
    created = col("order_created_date")
    completed = col("order_completion_date")
    close_date = when(completed.isNotNull(), greatest(created, completed))
    events = star.dated()[ORDERS].select(
        "craftsman_id",
        posexplode(array(created, close_date)).alias("closes", "backlog_date"),
    )
    daily = (
        events.where(isnotnull("backlog_date"))
        .groupBy("craftsman_id", "backlog_date")
        .agg(F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed"))
    )
    window = Window.partitionBy("craftsman_id").orderBy("backlog_date")
    return daily.withColumn(
        "open_orders", F.sum(col("opened") - col("closed")).over(window)
    )


def find_overdue_orders(
    star: Star, today: date, quantile: Decimal = Decimal("0.99")
) -> DataFrame:
    """Return open orders older than the given quantile of their category's completion times.

    Null is treated as a separate category. Categories with no valid (non-negative) completion time
    have no threshold, so their orders are never overdue.
    """
    category = struct("product_type").alias("category")
    completed = star.where(completion_days() >= 0).joined(PRODUCTS)
    durations = completed.select(category, completion_days().alias("days"))
    thresholds = exact_quantiles(durations, ["category"], "days", {"limit": quantile})
    age = datediff(lit(today), "order_created_date")
    return (
        star.where(col("order_status").isin(*OPEN_STATUSES))
        .joined(PRODUCTS)
        .withColumn("category", category)
        .join(build_lookup_table(thresholds, ["category", "limit"]), "category")
        .where(age > col("limit"))
        .select(
            "order_id",
            "craftsman_id",
            "customer_id",
            "product_type",
            "order_status",
            age.alias("age_days"),
            col("limit").cast("decimal(12,2)").alias("limit_days"),
        )
    )


def completion_days_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact completion time quantiles per category and month from ``folder``."""
    return completion_quantiles(Star.read(spark, folder, ORDERS, PRODUCTS))


def completion_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the report's median completion time from ``folder``, within 1% rank error."""
    return estimated_medians(Star.read(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count each craftsman's open orders over time for the warehouse in ``folder``."""
    return backlog(Star.read(spark, folder, ORDERS))


def overdue_open_orders(
    spark: SparkSession, folder: str, today: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return the open orders in ``folder`` older than their category's p99 completion time."""
    return find_overdue_orders(Star.read(spark, folder, ORDERS, PRODUCTS), today)
