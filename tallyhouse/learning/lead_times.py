"""Predict an order's lead time in days from features available when it is placed.

Log lead time is modelled as a sum of category, price band, craftsman and product effects. Each
effect is the mean residual after the previous ones, shrunk towards zero when there are few orders.
Unseen keys contribute no effect. The number of effects grows with the number of craftsmen and
products, so the model is stored as tables and applied with joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    floor,
    lit,
    log1p,
    log2,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.defaults import TRAINING_CUTOFF
from tallyhouse.functions.dates import completion_days
from tallyhouse.functions.text import normalize_text
from tallyhouse.learning.saved import get_latest_model_path, saving
from tallyhouse.model import ORDERS, PRODUCTS
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.scratch import ScratchDir, write_and_read
from tallyhouse.warehouse.star import Star

MODEL_NAME = "lead-times"
# Grouping keys for each effect, in fitting order.
EFFECT_KEYS = {
    "category": ["category"],
    "price": ["category", "price_band"],
    "craftsman": ["craftsman_id"],
    "product": ["product_id"],
}
# Shrinkage strength: an effect estimated from this many orders is halved.
_PRIOR_ORDERS = 3


def _add_product_features(products: DataFrame) -> DataFrame:
    """Return each product's normalized category and price band (about 1.4x per band)."""
    price = col("product_price")
    band = when(price > 0, floor(2 * log2(price))).otherwise(-99)
    category = coalesce(normalize_text("product_type"), lit(""))
    return products.select(
        "product_id", category.alias("category"), band.alias("price_band")
    )


def _add_effect(df: DataFrame, effect: DataFrame, join_keys: list[str]) -> DataFrame:
    estimate = col("estimate") + zeroifnull("effect")
    return (
        df.join(effect, join_keys, "left")
        .withColumn("estimate", estimate)
        .drop("effect")
    )


def train(star: Star, model_path: str) -> None:
    """Fit the effects on completed orders and save them to a new folder.

    Orders are scanned once and aggregated by product and craftsman; fitting uses the aggregates.
    """
    spark = star[ORDERS].sparkSession
    order_stats = (
        star[ORDERS]
        .where(completion_days() >= 0)
        .groupBy("product_id", "craftsman_id")
        .agg(count("*").alias("orders"), F.sum(log1p(completion_days())).alias("total"))
        .join(_add_product_features(star[PRODUCTS]), "product_id")
    )
    residual_sum = F.sum(col("total") - col("orders") * col("estimate"))
    with ScratchDir(spark, "lead-times") as scratch:
        order_stats = scratch.keep(order_stats)
        mean = order_stats.agg(
            try_divide(F.sum("total"), F.sum("orders")).alias("estimate")
        )
        intercept = write_and_read(spark, mean, f"{model_path}/base").first()[0]
        fitted = order_stats.withColumn("estimate", lit(intercept).cast("double"))
        for name, keys in EFFECT_KEYS.items():
            effect = fitted.groupBy(keys).agg(
                (residual_sum / (F.sum("orders") + _PRIOR_ORDERS)).alias("effect")
            )
            fitted = _add_effect(
                fitted, write_and_read(spark, effect, f"{model_path}/{name}"), keys
            )


def predict(star: Star, model_path: str | None = None) -> DataFrame:
    """Return the orders with ``predicted_days``, which is null only if the training set was empty.

    Uses the latest saved model if ``model_path`` is not given.
    """
    spark = star[ORDERS].sparkSession
    model_path = model_path or get_latest_model_path(spark, MODEL_NAME)
    effects = {
        name: spark.read.parquet(f"{model_path}/{name}")
        for name in ("base", *EFFECT_KEYS)
    }
    intercept = lit(effects["base"].first()[0]).cast("double")
    # Sum the product-level effects first, so the orders are joined only twice.
    products = _add_product_features(star[PRODUCTS]).withColumn("estimate", intercept)
    for name in ("category", "price", "product"):
        products = _add_effect(products, effects[name], EFFECT_KEYS[name])
    products = build_lookup_table(
        products, ["product_id"], F.max("estimate").alias("estimate")
    )
    orders = star[ORDERS].join(products, "product_id")
    orders = _add_effect(orders, effects["craftsman"], EFFECT_KEYS["craftsman"])
    days = when(col("estimate") < 0, 0.0).otherwise(expm1("estimate"))
    return orders.select(*ORDERS.columns, F.round(days, 2).alias("predicted_days"))


def completion_days_prediction(
    spark: SparkSession,
    folder: str,
    cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on orders completed before the cutoff and score those created on or after it."""
    star = Star.read(spark, folder, ORDERS, PRODUCTS)
    with saving(spark, MODEL_NAME, model_path) as path:
        train(star.where(col("order_completion_date") < cutoff), path)
    actual = when(completion_days() >= 0, completion_days())
    return predict(star.where(col("order_created_date") >= cutoff), path).select(
        "order_id", actual.alias("actual_days"), "predicted_days"
    )
