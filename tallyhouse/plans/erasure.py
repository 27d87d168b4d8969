"""Erase the personally identifiable information (PII) of inactive customers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, concat, isnotnull, lit, when

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.status import OPEN_STATUSES
from tallyhouse.model import (
    CUSTOMER_FIELDS,
    CUSTOMERS,
    DATE,
    ORDERS,
    LOAD_TIMESTAMP_COLUMN,
    Table,
)
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.quality.identity import PLACEHOLDER_BIRTHDAY, resolve_identities
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT
from tallyhouse.reports.load_dates import check_run_timestamp
from tallyhouse.scratch import materialize
from tallyhouse.session import map_concurrently, small_tasks
from tallyhouse.warehouse.releases import Draft, Warehouse
from tallyhouse.warehouse.star import Star


def find_inactive_customers(star: Star, before: date) -> DataFrame:
    """Return every ``customer_id`` that resolves to an inactive person.

    A person is inactive if they have orders, all created earlier than ``before`` and none open.
    An undated order may be recent, so it keeps a person active.
    """
    is_open = coalesce(col("order_status").isin(*OPEN_STATUSES), lit(False))
    is_active = coalesce(col("order_created_date") >= before, lit(True)) | is_open
    activity = (
        star[ORDERS].groupBy("customer_id").agg(bool_or(is_active).alias("active"))
    )
    identities = resolve_identities(star[CUSTOMERS])
    any_active = bool_or("active").alias("active")
    persons = build_lookup_table(
        identities.join(activity, "customer_id"), ["person_id"], any_active
    )
    return identities.join(
        persons.where("NOT active"), "person_id", "left_semi"
    ).select("customer_id")


def erase_inactive_customers(
    warehouse: Warehouse, before: date, run_time: datetime
) -> DataFrame:
    """Mask inactive customers' PII in the dimension and report, publish, and return their ids.

    Ids, orders, metrics and nulls are preserved. No file written by this job contains the erased
    PII, but earlier releases, exports and staged deliveries retain it until they are removed.
    """
    draft = warehouse.begin()
    erased_ids = erase_inactive_in_draft(draft, before, run_time)
    draft.publish()
    return erased_ids


def erase_inactive_in_draft(
    draft: Draft, before: date, run_time: datetime
) -> DataFrame:
    """Apply the masking of ``erase_inactive_customers`` to a draft without publishing it."""
    check_run_timestamp(draft, run_time)
    with small_tasks(draft.read(ORDERS)):
        erased_ids = materialize(
            find_inactive_customers(Star.of(draft), before), "erased"
        )
    should_erase = isnotnull("concerned")
    erased_label = concat(lit("erased-"), "customer_id")

    def mask_table(table: Table) -> None:
        replacements = {
            field.name: (
                lit(PLACEHOLDER_BIRTHDAY) if field.dataType == DATE else erased_label
            )
            for field in CUSTOMER_FIELDS[1:]
        } | {LOAD_TIMESTAMP_COLUMN: timestamp_ntz_literal(run_time)}
        masked_columns = {
            name: when(should_erase & isnotnull(name), replacement).otherwise(col(name))
            for name, replacement in replacements.items()
            if name in table.columns
        }
        flags = erased_ids.withColumn("concerned", lit(True))
        masked = (
            draft.read(table)
            .join(flags, "customer_id", "left")
            .withColumns(masked_columns)
        )
        draft.write(table, masked.select(table.columns))

    map_concurrently(
        draft.spark,
        mask_table,
        filter(draft.has, (CUSTOMERS, REPORT, CUSTOMER_REPORT.rejected)),
    )
    return erased_ids
