"""The monthly customer report: what each customer spent, on what, with whom, and how it went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, isnull
from pyspark.sql.types import DataType, DecimalType, StructField

from tallyhouse.functions.dates import order_month, report_period
from tallyhouse.model import (
    BIGINT,
    CRAFTSMEN,
    CUSTOMERS,
    DATE,
    LOAD_TIMESTAMP_COLUMN,
    TEXT,
    Table,
    column,
)
from tallyhouse.operators.constraints import flag_violations
from tallyhouse.operators.ranking import mode_with_counts, top_n_per_group
from tallyhouse.reports.definition import ROW_ID, MonthlyReport
from tallyhouse.reports.tallies import (
    BY_CATEGORY,
    compute_monthly_metrics,
    tally,
    required_dimension_columns,
)
from tallyhouse.warehouse.star import Star


def _required_column(name: str, data_type: DataType, comment: str) -> StructField:
    return column(name, data_type, comment, required=True)


REPORT = Table(
    "report",
    (
        ROW_ID,
        _required_column("customer_id", BIGINT, "The customer's id in d_customer"),
        _required_column("customer_name", TEXT, "The customer's name"),
        _required_column("customer_address", TEXT, "The customer's current address"),
        _required_column("customer_birthday", DATE, "The customer's date of birth"),
        _required_column("customer_email", TEXT, "The customer's email address"),
        _required_column(
            "customer_money", DecimalType(15, 2), "Total price of the month's orders"
        ),
        _required_column(
            "platform_money", BIGINT, "The platform's tenth of that, in whole units"
        ),
        _required_column(
            "count_order", BIGINT, "Orders created in the month, whatever their status"
        ),
        _required_column(
            "avg_price_order",
            DecimalType(10, 2),
            "Mean price of the orders that have one",
        ),
        column(
            "median_time_order_completed",
            DecimalType(10, 1),
            "Median days from creation to completion; null while no order is completed",
        ),
        _required_column(
            "top_product_category", TEXT, "The product type ordered most in the month"
        ),
        _required_column(
            "top_craftsman_id", BIGINT, "The craftsman ordered from most, over all time"
        ),
        _required_column(
            "count_order_created", BIGINT, "The month's orders in status 'created'"
        ),
        _required_column(
            "count_order_in_progress",
            BIGINT,
            "The month's orders in status 'in progress'",
        ),
        _required_column(
            "count_order_delivery", BIGINT, "The month's orders in status 'delivery'"
        ),
        _required_column(
            "count_order_done", BIGINT, "The month's orders in status 'done'"
        ),
        _required_column(
            "count_order_not_done",
            BIGINT,
            "The month's orders in any status but 'done'",
        ),
        _required_column(
            "report_period", TEXT, "The month in which the orders were created, yyyy-MM"
        ),
    ),
    "Spend, favourites and order progress of each customer, month by month.",
    id_column="id",
)


def customer_tallies(star: Star) -> DataFrame:
    return tally(star, "customer_id", CRAFTSMEN, partners_by_month=False)


def customer_months(tallies: DataFrame, star: Star) -> DataFrame:
    """Build one report row per customer and month, before constraints are applied.

    The monthly aggregation, the top craftsman window and the join share one shuffle by customer.
    Regardless of order volume, a customer has one aggregate row per craftsman and a few per month.
    The window that propagates the top craftsman to every month holds one row per month.
    Customers are joined after aggregation, so their string columns aren't shuffled with the orders.
    """
    top_craftsman = F.max("top_partner.partner_id").over(
        Window.partitionBy("customer_id")
    )
    metrics = compute_monthly_metrics(tallies.repartition("customer_id"), "customer_id")
    monthly_df = metrics.withColumn("top_craftsman_id", top_craftsman)
    derived_columns = {
        "customer_money": col("money"),
        "report_period": report_period(),
        "dimension_stamp": greatest("dimension_stamp", LOAD_TIMESTAMP_COLUMN),
    }
    return (
        monthly_df.where("count_order > 0")
        .join(star[CUSTOMERS], "customer_id")
        .withColumns(derived_columns)
    )


CUSTOMER_REPORT = MonthlyReport(
    REPORT,
    "load_dates",
    "customer_id",
    customer_tallies,
    customer_months,
    details=required_dimension_columns(CRAFTSMEN),
)


def compute_report_violations(star: Star) -> DataFrame:
    """Compute ``violations`` per customer and month, skipping metrics that can't cause any.

    The median is nullable, and a customer with an order always has a top craftsman.
    """
    fields = [
        field
        for field in CUSTOMER_REPORT.value_fields
        if field.name != "top_craftsman_id"
    ]
    by_category = customer_tallies(star).where(col("kind") == BY_CATEGORY)
    flagged_df = flag_violations(customer_months(by_category, star), fields)
    return flagged_df.select(*CUSTOMER_REPORT.key, "count_order", "violations")


def favourite_categories(star: Star) -> DataFrame:
    """Return each customer's most ordered product type per month, with order and tie counts."""
    top_categories = star.dated().per_customer(
        lambda orders: mode_with_counts(
            orders.withColumn("month", order_month()),
            ["customer_id", "month"],
            "product_type",
        )
    )
    return top_categories.select(
        "customer_id",
        report_period(),
        col("product_type").alias("top_product_category"),
        col("winner_rows").alias("category_orders"),
        col("group_rows").alias("count_order"),
        col("tied_values").alias("tied_categories"),
    )


def favourite_craftsmen(star: Star) -> DataFrame:
    """Return the craftsman each customer has ordered from most, with order and tie counts."""
    top_craftsmen = star.per_customer(
        lambda orders: mode_with_counts(orders, ["customer_id"], "craftsman_id")
    )
    return top_craftsmen.join(star[CRAFTSMEN], "craftsman_id").select(
        "customer_id",
        col("craftsman_id").alias("top_craftsman_id"),
        "craftsman_name",
        col("winner_rows").alias("craftsman_orders"),
        col("group_rows").alias("count_order"),
        col("tied_values").alias("tied_craftsmen"),
    )


def strongest_months(star: Star) -> DataFrame:
    """Return each customer's report row for the month with the most orders in its top category.

    Rejected rows are excluded, and ties are broken by the earliest month.
    """
    monthly_df = customer_months(customer_tallies(star), star)
    valid_df = flag_violations(monthly_df, CUSTOMER_REPORT.value_fields).where(
        isnull("violations")
    )
    top_months = top_n_per_group(
        valid_df, ["customer_id"], [desc("category_orders"), "report_period"], 1
    )
    return top_months.select(*REPORT.columns[1:], "category_orders")
