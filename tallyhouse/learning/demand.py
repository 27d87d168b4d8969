"""Forecast monthly orders per product category from the order history.

A single category's monthly counts are too noisy to estimate trend and seasonality. Both are fitted
to the overall monthly totals, and the forecast is allocated by each category's recent share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    months_between,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.defaults import DEMAND_FROM
from tallyhouse.functions.dates import order_month, report_period
from tallyhouse.model import ORDERS, PRODUCTS
from tallyhouse.scratch import materialize
from tallyhouse.warehouse.star import Star

# Observation weights have a 12-month half-life, and the trend is damped by 5% per month.
_MONTHLY_DECAY = 0.5 ** (1 / 12)
_TREND_DAMPING = 0.95


def forecast(star: Star, first_month: date, months: int = 12) -> DataFrame:
    """Forecast orders per category and month from ``first_month``, using only earlier orders.

    For evaluation, ``actual_orders`` is the observed count for that month and ``baseline_orders``
    is the count for the last month of the history. Null is treated as a separate category.
    """
    start = lit(first_month.replace(day=1))
    offset = months_between(order_month(), start).cast("int").alias("offset")
    monthly_counts = (
        star.dated().joined(PRODUCTS).groupBy("product_type", offset).count()
    )
    monthly_counts = materialize(monthly_counts, "demand")
    is_past = col("offset") < 0

    totals = dict(
        monthly_counts.where(is_past).groupBy("offset").sum("count").collect()
    )
    history = np.array(
        [totals.get(n, 0) for n in range(min(totals, default=-1), 0)], float
    )
    weighted_total = history @ _MONTHLY_DECAY ** np.arange(len(history), 0, -1)
    unit_forecast = lit(
        (_forecast_series(history, months) / (weighted_total or 1)).tolist()
    )

    weight = F.sum(when(is_past, col("count") * F.pow(_MONTHLY_DECAY, -col("offset"))))
    actuals = when(col("offset").between(-1, months - 1), struct("offset", "count"))
    categories = monthly_counts.groupBy("product_type").agg(
        weight.alias("weight"), map_from_entries(collect_list(actuals)).alias("orders")
    )
    return (
        categories.where(isnotnull("weight"))
        .select("*", posexplode(unit_forecast).alias("offset", "per_weight"))
        .select(
            "product_type",
            report_period(add_months(start, "offset")),
            zeroifnull(col("orders")[col("offset")]).alias("actual_orders"),
            zeroifnull(col("orders")[-1]).alias("baseline_orders"),
            F.round(col("weight") * col("per_weight"), 2).alias("forecast_orders"),
        )
    )


def _forecast_series(history: np.ndarray, months: int) -> np.ndarray:
    """Forecast a series with a damped linear trend and multiplicative monthly seasonality."""
    past = np.arange(-len(history), 0)
    future = np.arange(months)
    weights = _MONTHLY_DECAY**-past
    seasonal = np.ones(12)
    design = np.stack([np.ones(len(past)), past + 1], axis=1)
    for _ in range(3):
        scale = np.sqrt(weights)
        coeffs = np.linalg.lstsq(
            design * scale[:, None], history / seasonal[past % 12] * scale
        )[0]
        trend = np.maximum(design @ coeffs, 0)
        # Additive smoothing keeps the seasonal factors near 1 for months with little data.
        prior = 0.1 * np.average(trend, weights=weights) + 1
        observed, expected = (
            np.bincount(past % 12, weights * x, 12) for x in (history, trend)
        )
        seasonal = (observed + prior) / (expected + prior)
    level, slope = coeffs
    return (
        np.maximum(level + slope * np.cumsum(_TREND_DAMPING ** (future + 1)), 0)
        * seasonal[future % 12]
    )


def category_demand_forecast(
    spark: SparkSession, folder: str, first_month: date = DEMAND_FROM
) -> DataFrame:
    """Forecast 12 months of orders per category for the warehouse in ``folder``."""
    return forecast(Star.read(spark, folder, ORDERS, PRODUCTS), first_month)
