"""Pre-load validation: quarantine staged rows that can't be merged or would corrupt the report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, nullif, when

from tallyhouse.functions.keys import all_not_null
from tallyhouse.functions.status import STATUSES
from tallyhouse.model import CRAFTSMEN, CUSTOMERS, PRODUCTS, STAGED, TEXT, Table, column
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.systems import Source
from tallyhouse.warehouse.releases import Release, Warehouse

VALID_ORDERS = replace(
    STAGED, name="valid_orders", comment="Staged rows that break no rule."
)
QUARANTINE = Table(
    "quarantined_orders",
    (*STAGED.fields, column("reasons", TEXT, "The broken rules, joined by commas")),
    "Staged rows that break a rule.",
)

# The smallest price that overflows the report's decimal(10,2) average price column.
PRICE_LIMIT = 100_000_000


def _validation_rules() -> dict[str, Column]:
    status = col("order_status")
    price = col("product_price")
    return {
        "null_craftsman_key": ~all_not_null(CRAFTSMEN.key),
        "null_product_key": ~all_not_null(PRODUCTS.key),
        "null_customer_key": ~all_not_null(CUSTOMERS.key),
        "undated": isnull("order_created_date"),
        "null_report_value": ~all_not_null(
            ["customer_address", "customer_birthday", "product_type"]
        ),
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "completed_early": col("order_completion_date") < col("order_created_date"),
        "price_range": (price < 0) | (price >= PRICE_LIMIT),
    }


def with_rejection_reasons(staged: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing each row's failed rules, or null if the row is valid."""
    failed_rules = (
        when(condition, name) for name, condition in _validation_rules().items()
    )
    return staged.withColumn("reasons", nullif(concat_ws(",", *failed_rules), lit("")))


def validate(warehouse: Warehouse, delivery: Delivery) -> Release:
    """Split a delivery's staged rows into a valid and a quarantine table, and publish both."""
    draft = warehouse.begin()
    draft.write_split(
        VALID_ORDERS,
        QUARANTINE,
        with_rejection_reasons(delivery.staged()),
        faults="reasons",
    )
    return draft.publish()


def read_valid_delivery(release: Release) -> Delivery:
    """Read the rows that passed ``validate`` as a delivery that can be passed to any load."""
    return Delivery(
        {VALID_ORDERS: release.read(VALID_ORDERS)}, [Source("validated", VALID_ORDERS)]
    )


def source_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a folder's extracts, and return the quarantined rows with their reasons."""
    return validate(Warehouse.scratch(spark), Delivery.read(spark, folder)).read(
        QUARANTINE
    )
