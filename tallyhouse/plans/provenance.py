"""Tables that preserve data the upsert load discards: address history and source system ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from tallyhouse.functions.keys import common_key, all_not_null
from tallyhouse.model import (
    BIGINT,
    CUSTOMERS,
    DATE,
    DIMENSIONS,
    INT,
    TEXT,
    Table,
    column,
)
from tallyhouse.operators.changes import build_validity_periods
from tallyhouse.operators.frames import build_lookup_table, union_by_name
from tallyhouse.sources.delivery import Delivery
from tallyhouse.warehouse.catalog import publish_table
from tallyhouse.warehouse.releases import Warehouse
from tallyhouse.warehouse.star import Star

ADDRESS_HISTORY = Table(
    "customer_address_history",
    (
        column("customer_name", TEXT, required=True),
        column("customer_email", TEXT, required=True),
        column("version", INT, "Counts the customer's addresses from 1", required=True),
        column("customer_address", TEXT),
        column(
            "valid_from", DATE, "The first order day with this address", required=True
        ),
        column(
            "valid_to",
            DATE,
            "The next version's first day; null for the current address",
        ),
    ),
    "The addresses from which each customer has ordered, in order.",
)

CROSSWALK = Table(
    "source_id_crosswalk",
    (
        column("source", TEXT, required=True),
        column("entity", TEXT, "craftsman, product or customer", required=True),
        column("source_id", BIGINT, "The id that the source uses", required=True),
        column(
            "warehouse_id", BIGINT, "Null if the warehouse doesn't know the merge key"
        ),
        column(
            "order_rows",
            BIGINT,
            "Distinct order rows that show the link",
            required=True,
        ),
    ),
    "Which warehouse ids stand behind each source's own ids.",
)


def build_address_history(delivery: Delivery) -> DataFrame:
    """Build an SCD Type 2 history of each customer's addresses from their dated orders."""
    dated_orders = delivery.rows().where(
        all_not_null([*CUSTOMERS.key, "order_created_date"])
    )
    return build_validity_periods(
        dated_orders, CUSTOMERS.key, "order_created_date", "customer_address"
    )


def build_id_crosswalk(delivery: Delivery, star: Star) -> DataFrame:
    """Map source ids to warehouse ids using the merge keys in the order rows.

    One source id may map to several warehouse ids, for example after a price change.
    """
    reference_structs = array(
        *(
            struct(
                lit(dimension.entity).alias("entity"),
                col(dimension.id_column).alias("source_id"),
                common_key(dimension).alias("key"),
            )
            for dimension in DIMENSIONS
        )
    )
    reference_counts = (
        union_by_name(
            delivery.rows_of(source, distinct=True).withColumn(
                "source", lit(source.name)
            )
            for source in delivery.sources
        )
        .select("source", inline(reference_structs))
        .where(isnotnull("source_id"))
        .groupBy("source", "entity", "source_id", "key")
        .count()
    )
    id_lookup = build_lookup_table(
        star.dimension_keys(), ["entity", "key"], F.min("id").alias("warehouse_id")
    )
    return (
        reference_counts.join(id_lookup, ["entity", "key"], "left")
        .groupBy("source", "entity", "source_id", "warehouse_id")
        .agg(F.sum("count").alias("order_rows"))
    )


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the customer address history with validity dates."""
    history = build_address_history(Delivery.read(spark, folder))
    return publish_table(Warehouse.scratch(spark), ADDRESS_HISTORY, history)


def source_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the mapping from source system ids to warehouse ids."""
    crosswalk = build_id_crosswalk(
        Delivery.read(spark, folder), Star.read(spark, folder, *DIMENSIONS)
    )
    return publish_table(Warehouse.scratch(spark), CROSSWALK, crosswalk)
