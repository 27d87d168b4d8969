"""Price histories, reconstructed from the separate product rows that price changes create."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, zeroifnull

from tallyhouse.functions.keys import all_not_null
from tallyhouse.model import ORDERS, PRODUCTS
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.operators.numbering import with_global_row_number
from tallyhouse.scratch import ScratchDir
from tallyhouse.warehouse.star import Star

_ARTICLE_KEY = ["product_name", "product_description"]


def price_versions(star: Star) -> DataFrame:
    """Number the prices of each repriced article (name and description) by first sale date.

    The number of prices per article is unbounded, so this avoids a per-article window. One
    distributed sort assigns global row numbers, and a self-join looks up the previous version.
    """
    with ScratchDir(star[ORDERS].sparkSession, "prices") as scratch:
        prices = scratch.keep(_sales_by_price(star))
        articles = build_lookup_table(
            prices,
            _ARTICLE_KEY,
            F.min("product_id").alias("article_id"),
            count("*").alias("prices"),
        )
        repriced = prices.join(articles.where("prices > 1"), _ARTICLE_KEY).drop(
            *_ARTICLE_KEY, "prices"
        )
        sort_columns = [
            "article_id",
            asc_nulls_last("first_order_date"),
            "product_price",
        ]
        numbered = with_global_row_number(repriced, sort_columns, "place")

    first_row_numbers = build_lookup_table(
        numbered, ["article_id"], F.min("place").alias("first_place")
    )
    previous_prices = numbered.select(
        "article_id",
        (col("place") + 1).alias("place"),
        col("product_price").alias("earlier"),
    )
    return (
        numbered.join(first_row_numbers, "article_id")
        .join(previous_prices, ["article_id", "place"], "left")
        .select(
            "product_id",
            "article_id",
            (col("place") - col("first_place") + 1).cast("int").alias("version"),
            "product_price",
            (col("product_price") - col("earlier")).alias("price_change"),
            "count_order",
            "first_order_date",
            "last_order_date",
        )
    )


def _sales_by_price(star: Star) -> DataFrame:
    """Aggregate sales per article and price, merging duplicate product rows."""
    sales = (
        star[ORDERS]
        .groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            F.min("order_created_date").alias("first"),
            F.max("order_created_date").alias("last"),
        )
    )
    return (
        star[PRODUCTS]
        .where(all_not_null(PRODUCTS.key))
        .join(sales, "product_id", "left")
        .groupBy(*PRODUCTS.key)
        .agg(
            F.min("product_id").alias("product_id"),
            zeroifnull(F.sum("orders")).alias("count_order"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
    )


def product_price_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's price history for the warehouse in ``folder``."""
    return price_versions(Star.read(spark, folder, ORDERS, PRODUCTS))
