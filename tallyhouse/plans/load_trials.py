"""Trial loads (dry runs) that preview a delivery's effect on the warehouse.

Each function takes a folder containing the extracts and the warehouse tables, runs the real job
in a scratch warehouse, and returns the published result. The input folder is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.defaults import RUN_TIME
from tallyhouse.functions.keys import all_not_null
from tallyhouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    STAGED,
    LOAD_TIMESTAMP_COLUMN,
    MergedTable,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.numbering import with_global_row_number
from tallyhouse.plans.candidates import dimension_candidates, order_candidates
from tallyhouse.plans.load import LoadOptions, load, load_table
from tallyhouse.plans.repair import remove_unmatchable_rows, deduplicate_dimensions
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.parquet import read_table, read_tables
from tallyhouse.sources.systems import EXTERNAL_SOURCE, SOURCES, Source
from tallyhouse.warehouse.audit import (
    load_summary,
    get_enriched_orders,
    overwritten_values,
    status_transitions,
    with_actions,
    join_dimensions,
)
from tallyhouse.warehouse.catalog import create_trial_warehouse
from tallyhouse.warehouse.lookups import resolve_ids
from tallyhouse.warehouse.releases import Release, Warehouse
from tallyhouse.warehouse.star import Star


def _run_trial_load(
    spark: SparkSession,
    folder: str,
    run_time: datetime,
    sources: Sequence[Source] = SOURCES,
    options: LoadOptions = LoadOptions(),
) -> Release:
    delivery = Delivery.read(spark, folder, sources)
    return load(create_trial_warehouse(spark, folder), delivery, run_time, options)


def warehouse_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load all sources and return every order with its dimension attributes and merge action."""
    return get_enriched_orders(_run_trial_load(spark, folder, run_time))


def warehouse_first_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load into an empty warehouse and return orders joined to their dimensions."""
    release = load(Warehouse.scratch(spark), Delivery.read(spark, folder), run_time)
    return join_dimensions(release.read(ORDERS), release).select(
        *STAGED.columns, LOAD_TIMESTAMP_COLUMN
    )


def warehouse_load_replay(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the same delivery on two consecutive days and return a summary of each run.

    The second load changes no attribute values and inserts only rows whose key can never match.
    """
    delivery = Delivery.read(spark, folder)
    warehouse = create_trial_warehouse(spark, folder)
    releases = [
        load(warehouse, delivery, run_time + timedelta(days=offset))
        for offset in (0, 1)
    ]
    return union_by_name(
        load_summary(release).select(lit(run_number).alias("run_number"), "*")
        for run_number, release in enumerate(releases, start=1)
    )


def external_source_onboarding(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    source: Source = EXTERNAL_SOURCE,
) -> DataFrame:
    """Backfill a new source's full history and count the inserts and updates in each table."""
    return load_summary(_run_trial_load(spark, folder, run_time, [source]))


def load_changed_only(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load without updating the timestamps of unchanged rows, and return each overwritten value."""
    options = LoadOptions(restamp_unchanged=False)
    return overwritten_values(_run_trial_load(spark, folder, run_time, options=options))


def order_status_transitions(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load all sources and count status transitions of matched orders, including regressions."""
    return status_transitions(_run_trial_load(spark, folder, run_time))


def _merge_dimension(
    spark: SparkSession, folder: str, dimension: MergedTable, run_time: datetime
) -> DataFrame:
    candidates = dimension_candidates(Delivery.read(spark, folder).rows(), dimension)
    warehouse = create_trial_warehouse(spark, folder, dimension)
    return with_actions(
        load_table(warehouse, dimension, candidates, run_time), dimension
    )


def merge_craftsmen(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert craftsmen by name and email, overwriting address and birthday."""
    return _merge_dimension(spark, folder, CRAFTSMEN, run_time)


def merge_products(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert products by name, description and price, overwriting the type."""
    return _merge_dimension(spark, folder, PRODUCTS, run_time)


def merge_customers(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert customers by name and email, overwriting address and birthday."""
    return _merge_dimension(spark, folder, CUSTOMERS, run_time)


def resolve_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows for the staged orders that match an existing row in every dimension."""
    staged = Delivery.read(spark, folder).staged()
    resolved = resolve_ids(staged, read_tables(spark, folder, DIMENSIONS))
    return resolved.select(*ORDERS.key, *ORDERS.attributes)


def merge_orders(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the fact table, overwriting completion date and status. Dimensions are unchanged."""
    warehouse = create_trial_warehouse(spark, folder)
    dimensions = Star.of(warehouse.latest()).tables
    candidates = order_candidates(Delivery.read(spark, folder).rows(), dimensions)
    return with_actions(load_table(warehouse, ORDERS, candidates, run_time), ORDERS)


def assign_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive ids to new products in key order, after the maximum existing id."""
    key = list(PRODUCTS.key)
    existing = read_table(spark, folder, PRODUCTS)
    incoming_keys = (
        Delivery.read(spark, folder)
        .rows()
        .select(key)
        .where(all_not_null(key))
        .distinct()
    )
    new_keys = incoming_keys.join(existing.select(key).distinct(), key, "left_anti")
    return with_global_row_number(
        new_keys, key, "product_id", existing.agg(F.max("product_id")).first()[0] or 0
    )


def dimension_twin_repair(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Deduplicate dimension rows by merge key and return the remapped orders."""
    return deduplicate_dimensions(create_trial_warehouse(spark, folder), run_time)


def unmatchable_row_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Delete and return unreferenced dimension rows with incomplete keys left by earlier loads."""
    return remove_unmatchable_rows(create_trial_warehouse(spark, folder))
