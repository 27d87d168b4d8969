"""Report periods, completion times and load timestamps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, lit, trunc


def order_month() -> Column:
    """Truncate the order creation date to the first day of its month.

    Jobs group by this date and format it afterwards, once per group instead of once per order.
    """
    return trunc("order_created_date", "month").alias("month")


def report_period(date_column: Column | str = "month") -> Column:
    """Format a date as a year-month string, such as ``2024-03``."""
    return date_format(date_column, "yyyy-MM").alias("report_period")


def completion_days() -> Column:
    """Return days from creation to completion: negative if swapped, null if either is null."""
    return datediff("order_completion_date", "order_created_date")


def timestamp_ntz_literal(timestamp: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime, or from a date at midnight."""
    if getattr(timestamp, "tzinfo", None) is not None:
        raise ValueError(f"load stamps carry no time zone, but {timestamp} has one")
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
