"""Exports for downstream consumers, partitioned by month as ``report_period=yyyy-MM``.

Each export is written to a new directory and then published under its table name. This replaces
the previous export atomically, and a failed export leaves the previous one intact.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.model import FLAT_ORDER_FIELDS, Table
from tallyhouse.operators.constraints import check_schema
from tallyhouse.reports.customer import REPORT
from tallyhouse.session import small_tasks
from tallyhouse.warehouse.releases import Draft, Release, Warehouse
from tallyhouse.warehouse.star import Star

ORDER_EXPORT = Table(
    "order_export",
    FLAT_ORDER_FIELDS,
    "Every order with its customer and product details, for analysts.",
)
REPORT_EXPORT = replace(REPORT, name="report_export")


def export_orders(warehouse: Warehouse) -> Release:
    """Publish all orders as a denormalized table, partitioned by month for partition pruning."""
    draft = warehouse.begin()
    orders = Star.of(draft).flat_orders().select(ORDER_EXPORT.columns)
    return _publish(draft, ORDER_EXPORT, orders.hint("rebalance", "report_period"))


def export_report(warehouse: Warehouse) -> Release:
    """Publish the customer report so that a month's files, in name order, ascend by customer.

    Tasks take consecutive ranges of month and customer and name their files by their number, so
    a large month is written by many tasks and stays in order.
    """
    draft = warehouse.begin()
    sort_columns = ("report_period", "customer_id")
    report = (
        draft.read(REPORT)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    return _publish(draft, REPORT_EXPORT, report)


def _publish(draft: Draft, table: Table, df: DataFrame) -> Release:
    check_schema(df.schema, table)
    path = draft.new_path(table)
    with small_tasks(df):
        df.write.partitionBy("report_period").parquet(path)
    draft.attach(table, path)
    return draft.publish()


def export_location(release: Release, table: Table) -> str:
    """Return the export directory to share with downstream consumers."""
    return release.stored(table).parts[0].path


def control_totals(release: Release) -> DataFrame:
    """Compute monthly control totals that consumers can use to reconcile the exported report."""
    return (
        release.read(REPORT_EXPORT)
        .groupBy("report_period")
        .agg(
            count("*").alias("row_count"),
            F.min("customer_id").alias("first_customer_id"),
            F.max("customer_id").alias("last_customer_id"),
            F.sum("count_order").alias("count_order"),
            F.sum("customer_money").alias("customer_money"),
            F.sum("platform_money").alias("platform_money"),
        )
    )
