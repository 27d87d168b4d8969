"""Reconcile a stored report's order counts against the warehouse fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.defaults import RUN_TIME
from tallyhouse.functions.dates import order_month, report_period
from tallyhouse.model import ORDERS
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.reporting import build_report
from tallyhouse.reports.customer import CUSTOMER_REPORT
from tallyhouse.reports.definition import MonthlyReport
from tallyhouse.scratch import materialize
from tallyhouse.session import small_tasks
from tallyhouse.warehouse.catalog import create_trial_warehouse
from tallyhouse.warehouse.releases import Release
from tallyhouse.warehouse.star import Star


def order_coverage(
    release: Release, report: MonthlyReport = CUSTOMER_REPORT
) -> DataFrame:
    """Reconcile order counts by month, grouping undated orders under a null month.

    Each order is reported, counted in a rejected row, or orphaned (one of its dimension rows is
    missing). ``unaccounted_orders`` is the remainder, which is 0 unless the report is stale.
    """
    star = report.scope(Star.of(release))

    def count_by_month(orders_df: DataFrame) -> DataFrame:
        counts_df = orders_df.groupBy(order_month()).agg(
            count("*").alias("count_order")
        )
        return counts_df.select(report_period(), "count_order")

    order_counts = {
        "stored": count_by_month(star[ORDERS]),
        "found": count_by_month(star.joined()),
        "reported": release.read(report.table),
        "rejected": release.read(report.rejected),
    }
    combined_df = union_by_name(
        df.select("report_period", "count_order", lit(name).alias("tally"))
        for name, df in order_counts.items()
    )
    stored, matched, reported, rejected = (
        F.sum(when(col("tally") == name, col("count_order")).otherwise(0))
        for name in order_counts
    )
    coverage_df = combined_df.groupBy("report_period").agg(
        stored.alias("stored_orders"),
        reported.alias("reported_orders"),
        rejected.alias("rejected_orders"),
        (stored - matched).alias("orphaned_orders"),
        (matched - reported - rejected).alias("unaccounted_orders"),
    )
    with small_tasks(coverage_df):
        return materialize(coverage_df, "coverage")


def report_order_coverage(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the customer report of a folder's warehouse, and account for each month's orders."""
    return order_coverage(build_report(create_trial_warehouse(spark, folder), run_time))
