"""Predict each customer's probability of ordering again within three months.

A logistic regression is trained on customer features as of three months before the end of the
history. The label is whether the customer ordered during those last three months.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.defaults import FORECAST_DATE
from tallyhouse.learning.saved import get_latest_model_path, saving
from tallyhouse.model import ORDERS
from tallyhouse.scratch import ScratchDir
from tallyhouse.sources.parquet import read_table

MODEL_NAME = "repeat-orders"
HORIZON_MONTHS = 3
_LOOKBACK_DAYS = (30, 90, 180, 365)


def _build_customer_features(orders: DataFrame, as_of_date: Column) -> DataFrame:
    """Build ``features`` and the label for each customer with an order before ``as_of_date``."""
    created = col("order_created_date")
    age = when(created < as_of_date, datediff(as_of_date, created))
    in_horizon = (created >= as_of_date) & (
        created < add_months(as_of_date, HORIZON_MONTHS)
    )
    recency = F.min(age)
    tenure = F.max(age)
    past_orders = count(age)
    raw_features = [
        past_orders,
        recency,
        tenure,
        # Expected number of orders since the last one, at the customer's historical order rate.
        try_divide(recency * past_orders, tenure - recency + 30),
        *(count_if(age <= days) for days in _LOOKBACK_DAYS),
    ]
    customers = orders.groupBy("customer_id").agg(
        past_orders.alias("past_orders"),
        (count_if(in_horizon) > 0).alias("ordered_again"),
        array(sqrt(recency), *map(log1p, raw_features)).alias("features"),
    )
    return customers.where("past_orders > 0").withColumn(
        "features", array_to_vector("features")
    )


def train(
    orders: DataFrame, today: date, model_path: str
) -> LogisticRegressionModel | None:
    """Fit the model on orders before ``today`` and save it to a new folder.

    Returns None without saving if the training data doesn't contain both classes.
    """
    history = orders.where(col("order_created_date") < today)
    examples = _build_customer_features(
        history, add_months(lit(today), -HORIZON_MONTHS)
    )
    with ScratchDir(orders.sparkSession, "repeat-orders") as scratch:
        label = col("ordered_again").cast("double").alias("label")
        examples = scratch.keep(examples.select("features", label))
        if examples.agg(F.max("label") > F.min("label")).first()[0] is not True:
            return None
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
    model.save(model_path)
    return model


def load_model(
    spark: SparkSession, model_path: str | None = None
) -> LogisticRegressionModel:
    """Load the model from ``model_path``, defaulting to the latest saved model."""
    return LogisticRegressionModel.load(
        model_path or get_latest_model_path(spark, MODEL_NAME)
    )


def predict(
    orders: DataFrame, today: date, model: LogisticRegressionModel | None
) -> DataFrame:
    """Score each customer with an order before ``today``; ``probability`` is 0.5 without a model.

    ``ordered_again`` is the outcome observed in ``orders``, included for evaluation.
    """
    customers = _build_customer_features(orders, lit(today))
    probability = lit(0.5)
    if model is not None:
        customers = model.transform(customers)
        probability = F.round(vector_to_array("probability")[1], 6)
    return customers.select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )


def repeat_order_prediction(
    spark: SparkSession,
    folder: str,
    today: date = FORECAST_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Train on orders before ``today`` and predict repeat orders over the next three months."""
    orders = read_table(spark, folder, ORDERS)
    with saving(spark, MODEL_NAME, model_path) as path:
        model = train(orders, today, path)
    return predict(orders, today, model)
