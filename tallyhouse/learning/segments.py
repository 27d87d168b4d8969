"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, datediff, lit, log1p, stddev_pop

from tallyhouse.defaults import RUN_TIME
from tallyhouse.model import ORDERS, PRODUCTS
from tallyhouse.scratch import materialize
from tallyhouse.warehouse.star import Star

RFM_COLUMNS = ("recency_days", "count_order", "customer_money")


def compute_rfm(star: Star, today: date) -> DataFrame:
    """Compute RFM metrics per customer from orders before ``today`` with a non-negative price."""
    orders = star.where(F.col("order_created_date") < today).joined(PRODUCTS)
    return (
        orders.where("product_price >= 0")
        .groupBy("customer_id")
        .agg(
            datediff(lit(today), F.max("order_created_date")).alias("recency_days"),
            count("*").alias("count_order"),
            F.sum("product_price").alias("customer_money"),
        )
    )


def assign_segments(rfm: DataFrame, num_segments: int = 5, seed: int = 7) -> DataFrame:
    """Add ``segment`` by running k-means on the log-transformed, standardised RFM metrics.

    Without the log transform, a wholesale buyer would form one segment and nearly all other
    customers another.
    """
    rfm = materialize(rfm, "habits")
    log_cols = [log1p(name) for name in RFM_COLUMNS]
    stats = rfm.agg(*(array(avg(col), stddev_pop(col)) for col in log_cols)).first()
    if stats[0][0] is None:
        return rfm.withColumn("segment", lit(0))
    features = array(
        *(_standardise(col, *col_stats) for col, col_stats in zip(log_cols, stats))
    )
    features_df = rfm.withColumn("features", array_to_vector(features))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.003, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev > 1e-12 else lit(0.0)


def customer_segments(
    spark: SparkSession, folder: str, today: date = RUN_TIME.date()
) -> DataFrame:
    """Cluster the customers of the warehouse in ``folder`` into five segments."""
    return assign_segments(
        compute_rfm(Star.read(spark, folder, ORDERS, PRODUCTS), today)
    )
