"""Order lifecycle statuses. Statuses are matched exactly, without normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    unix_date,
)

# Statuses in lifecycle order.
STATUSES = ("created", "in progress", "delivery", "done")
OPEN_STATUSES = STATUSES[:-1]
DONE = STATUSES[-1]
STATUS_COUNTS = tuple(
    f"count_order_{name.replace(' ', '_')}" for name in (*STATUSES, "not done")
)


def status_counts() -> list[Column]:
    """Return aggregates counting orders per status and orders not done, excluding null statuses."""
    status = col("order_status")
    conditions = [*(status == name for name in STATUSES), status != DONE]
    return [
        count_if(condition).alias(name)
        for name, condition in zip(STATUS_COUNTS, conditions)
    ]


def status_rank(status: Column) -> Column:
    """Return the lifecycle rank: 1 to 4 for known statuses, 0 for unknown ones, -1 for null."""
    return coalesce(array_position(lit(list(STATUSES)), status), lit(-1))


def most_advanced_status() -> Column:
    """Aggregate to a struct with the status and completion date of an order's top-ranked version.

    Later lifecycle statuses rank first, then unknown statuses alphabetically, then null. Ties are
    broken by the latest completion date.
    """
    status = col("order_status")
    completion_date = col("order_completion_date")
    return F.min(
        struct(
            (-status_rank(status)).alias("steps_behind"),
            status,
            completion_date.isNull().alias("still_open"),
            (-unix_date(completion_date)).alias("days_behind"),
            completion_date,
        )
    )
