"""Merge key checks for a delivery: conflicting dimension attributes and order key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.keys import common_key, all_not_null
from tallyhouse.model import DIMENSIONS, ORDER_NATURAL_KEY, ORDERS, TEXT
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.sources.delivery import Delivery
from tallyhouse.warehouse.star import Star


def find_attribute_conflicts(staged: DataFrame, star: Star) -> DataFrame:
    """Find dimension keys staged with more than one distinct combination of attributes.

    ``strict_outcome`` shows what a merge without deduplication would do: fail because a target
    row would be updated twice (``abort``), or insert duplicates (``twins``).
    """
    dimension_records = array(
        *(
            struct(
                lit(dimension.entity).alias("entity"),
                common_key(dimension).alias("key"),
                array(*(col(name).cast(TEXT) for name in dimension.attributes)).alias(
                    "variant"
                ),
            )
            for dimension in DIMENSIONS
        )
    )
    conflicts = (
        staged.select(inline(dimension_records))
        .where(isnotnull("key"))
        .groupBy("entity", "key", "variant")
        .count()
        .groupBy("entity", "key")
        .agg(count("*").alias("variants"), F.sum("count").alias("staged_rows"))
        .where("variants > 1")
    )
    stored_counts = star.dimension_keys().groupBy("entity", "key").count()
    return conflicts.join(stored_counts, ["entity", "key"], "left").select(
        col("entity").alias("dimension"),
        "key.*",
        "variants",
        "staged_rows",
        zeroifnull("count").alias("stored_rows"),
        when(col("count") > 0, "abort").otherwise("twins").alias("strict_outcome"),
    )


def find_order_collisions(delivery: Delivery) -> DataFrame:
    """Find groups of staged rows that merge into one fact row, whose key excludes the order id.

    ``source_order_ids`` > 1 suggests genuine repeat orders on the same day; ``states`` > 1 means
    the merge has to resolve a conflict. Collisions are rare, so key hashes are counted first, and
    only rows with a duplicate hash are staged and compared in full.
    """
    key = list(ORDER_NATURAL_KEY)
    orders = (
        delivery.rows().where(all_not_null(key)).withColumn("key_hash", xxhash64(*key))
    )
    duplicate_hashes = build_lookup_table(
        orders, ["key_hash"], count("*").alias("rows")
    ).where("rows > 1")
    return (
        orders.join(duplicate_hashes, "key_hash", "left_semi")
        .drop("key_hash")
        .distinct()
        .groupBy(key)
        .agg(
            count("*").alias("staged_rows"),
            count_distinct("order_id").alias("source_order_ids"),
            count_distinct(struct(*ORDERS.attributes)).alias("states"),
        )
        .where("staged_rows > 1")
    )


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find merge keys with conflicting attributes in a folder's extracts."""
    star = Star.read(spark, folder, *DIMENSIONS)
    return find_attribute_conflicts(Delivery.read(spark, folder).staged(), star)


def order_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged orders in a folder's extracts that merge into the same fact row."""
    return find_order_collisions(Delivery.read(spark, folder))
