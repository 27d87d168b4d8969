"""Parts of the customer report, computed straight from a folder's tables. Nothing is written."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tallyhouse.defaults import LAST_REFRESH_DATE
from tallyhouse.model import CRAFTSMEN, CUSTOMERS, FLAT_ORDER_FIELDS, ORDERS, PRODUCTS
from tallyhouse.operators.constraints import explode_violations
from tallyhouse.reports.customer import (
    CUSTOMER_REPORT,
    favourite_categories,
    favourite_craftsmen,
    strongest_months,
    compute_report_violations,
)
from tallyhouse.reports.delta import changed_orders, refresh_workload
from tallyhouse.warehouse.star import Star, stamp_of


def order_delta(
    spark: SparkSession, folder: str, since: date = LAST_REFRESH_DATE
) -> DataFrame:
    """Return the orders whose fact row or any dimension row was loaded after ``since``."""
    return changed_orders(Star.read(spark, folder), since).select(
        *(field.name for field in FLAT_ORDER_FIELDS),
        *map(stamp_of, (ORDERS, CRAFTSMEN, CUSTOMERS, PRODUCTS)),
    )


def customers_to_refresh(
    spark: SparkSession, folder: str, since: date = LAST_REFRESH_DATE
) -> DataFrame:
    """Return the customers to recompute in the report as of ``since``, with their order counts."""
    star = Star.read(spark, folder)
    report_df = compute_report_violations(star.orders_loaded_by(since)).where(
        isnull("violations")
    )
    return refresh_workload(star, report_df, since)


def top_category_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's most ordered category per month, with supporting counts."""
    return favourite_categories(Star.read(spark, folder))


def top_craftsman_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's all-time top craftsman by order count, with supporting counts."""
    return favourite_craftsmen(Star.read(spark, folder))


def customer_report_one_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return one report row per customer: the month whose top category has the most orders."""
    return strongest_months(Star.read(spark, folder))


def report_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected customer months, with one row per null or overflow violation."""
    violations = explode_violations(compute_report_violations(Star.read(spark, folder)))
    return violations.select(
        *CUSTOMER_REPORT.key, "column_name", "violation", "count_order"
    )
