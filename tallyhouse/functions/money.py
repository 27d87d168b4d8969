"""Decimal arithmetic for monetary amounts, rounding half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

# The platform fee as a fraction of customer spend.
PLATFORM_SHARE = Decimal("0.1")


def platform_fee(total: Column) -> Column:
    """Compute the platform fee, rounded to whole currency units. A cast alone would truncate."""
    return F.round(total * PLATFORM_SHARE).try_cast("bigint")


def average_price(total: Column, priced_order_count: Column) -> Column:
    """Compute the average price from a total and an order count, rounded to the cent.

    ``avg`` rounds to six decimal places first, and double rounding can be off by a cent; this
    division keeps fifteen.
    """
    return F.round(try_divide(total, priced_order_count), 2)
