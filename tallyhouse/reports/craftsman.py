"""The monthly craftsman report: what each craftsman sold, to how many, and how fast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest
from pyspark.sql.types import DecimalType

from tallyhouse.functions.dates import report_period
from tallyhouse.model import (
    BIGINT,
    CRAFTSMEN,
    CUSTOMERS,
    MONEY_TOTAL,
    LOAD_TIMESTAMP_COLUMN,
    TEXT,
    Table,
    column,
)
from tallyhouse.reports.definition import ROW_ID, MonthlyReport
from tallyhouse.reports.tallies import (
    compute_monthly_metrics,
    tally,
    required_dimension_columns,
)
from tallyhouse.warehouse.star import Star

_TABLE = Table(
    "craftsman_report",
    (
        ROW_ID,
        column(
            "craftsman_id", BIGINT, "The craftsman's id in d_craftsman", required=True
        ),
        column(
            "report_period", TEXT, "The month of the orders, yyyy-MM", required=True
        ),
        column("order_money", MONEY_TOTAL, "Total price of the month's orders"),
        column(
            "platform_money", BIGINT, "The platform's tenth of that, in whole units"
        ),
        column("count_order", BIGINT, "Orders created in the month", required=True),
        column(
            "count_customer",
            BIGINT,
            "Distinct customers of those orders",
            required=True,
        ),
        column("count_order_done", BIGINT, "Orders in status 'done'", required=True),
        column(
            "count_order_not_done", BIGINT, "Orders in any other status", required=True
        ),
        column(
            "median_time_order_completed",
            DecimalType(10, 1),
            "Median days to completion",
        ),
        column(
            "top_product_category", TEXT, "The product type ordered most in the month"
        ),
    ),
    "Sales and order progress of each craftsman, month by month.",
    id_column="id",
)


def craftsman_tallies(star: Star) -> DataFrame:
    return tally(star, "craftsman_id", CUSTOMERS, partners_by_month=True)


def craftsman_months(tallies: DataFrame, star: Star) -> DataFrame:
    """Build one report row per craftsman and month."""
    derived_columns = {
        "order_money": col("money"),
        "count_customer": col("partners"),
        "report_period": report_period(),
        "dimension_stamp": greatest("dimension_stamp", LOAD_TIMESTAMP_COLUMN),
    }
    monthly_df = compute_monthly_metrics(tallies, "craftsman_id")
    return monthly_df.join(star[CRAFTSMEN], "craftsman_id").withColumns(derived_columns)


CRAFTSMAN_REPORT = MonthlyReport(
    _TABLE,
    "craftsman_load_dates",
    "craftsman_id",
    craftsman_tallies,
    craftsman_months,
    Star.dated,
    details=required_dimension_columns(CUSTOMERS),
)
