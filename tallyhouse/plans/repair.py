"""Dimension maintenance: deduplicate rows, repair orphaned orders and remove unmatchable rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    least,
    lit,
    when,
)
from pyspark.sql.types import StructField

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.keys import all_not_null
from tallyhouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    DATE,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    LOAD_TIMESTAMP_COLUMN,
    TEXT,
    MergedTable,
)
from tallyhouse.operators.frames import filter_new_keys, union_by_name
from tallyhouse.operators.id_sets import IdBitmap
from tallyhouse.operators.merge import KEPT, UPDATED
from tallyhouse.plans.load import get_max_ids
from tallyhouse.plans.reporting import REPORTS
from tallyhouse.quality.identity import PLACEHOLDER_BIRTHDAY
from tallyhouse.reports.load_dates import check_run_timestamp
from tallyhouse.reports.refresh import recompute_owners, refresh
from tallyhouse.scratch import ScratchDir, materialize
from tallyhouse.session import run_concurrently, map_concurrently, small_tasks
from tallyhouse.warehouse.lookups import with_survivor_ids
from tallyhouse.warehouse.releases import Warehouse
from tallyhouse.warehouse.star import Star

_REFERENCED_DIMENSIONS = (PRODUCTS, CRAFTSMEN, CUSTOMERS)
_ID_COLUMNS = [dimension.id_column for dimension in _REFERENCED_DIMENSIONS]
_OLD_ID_COLUMNS = [f"old_{name}" for name in _ID_COLUMNS]


def deduplicate_dimensions(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Deduplicate dimensions by merge key, keeping the smallest id, and publish the result.

    Orders that reference a deleted duplicate are remapped to the surviving row and get a new load
    timestamp; orders are never combined. Existing reports are corrected in the same release, since
    a refresh would skip deleted owners. Returns the remapped orders with old and new foreign keys.
    """
    spark, draft = warehouse.spark, warehouse.begin()
    check_run_timestamp(draft, run_time)
    star = Star.of(draft)
    with ScratchDir(spark, "repair") as scratch:

        def find_duplicates(dimension: MergedTable) -> DataFrame:
            ids = with_survivor_ids(star[dimension], dimension).select(
                dimension.id_column, "survivor"
            )
            return scratch.keep(ids.where(col(dimension.id_column) != col("survivor")))

        def delete_duplicates(dimension: MergedTable) -> None:
            deduplicated = star[dimension].join(
                duplicates[dimension], dimension.id_column, "left_anti"
            )
            draft.write(dimension, deduplicated)

        # Record the maximum ids first so that later loads don't reuse the ids of deleted rows.
        duplicates, _ = run_concurrently(
            spark,
            lambda: map_concurrently(spark, find_duplicates, _REFERENCED_DIMENSIONS),
            lambda: get_max_ids(draft),
        )
        orders, _ = run_concurrently(
            spark,
            lambda: draft.write(
                ORDERS, _remap_foreign_keys(star[ORDERS], duplicates, run_time)
            ),
            lambda: map_concurrently(spark, delete_duplicates, _REFERENCED_DIMENSIONS),
        )
        remapped = orders.where(col("action") == UPDATED)
        for report in REPORTS.values():
            if draft.has(report.table):
                owner_id = explode(array(report.owner, f"old_{report.owner}"))
                affected_owners = scratch.keep(
                    remapped.select(owner_id.alias(report.owner)).distinct()
                )
                recompute_owners(draft, report, Star.of(draft), affected_owners)
    draft.publish()
    return remapped.select(
        "order_id", *_OLD_ID_COLUMNS, *_ID_COLUMNS, LOAD_TIMESTAMP_COLUMN
    )


def _remap_foreign_keys(
    orders: DataFrame, duplicates: Mapping[MergedTable, DataFrame], run_time: datetime
) -> DataFrame:
    """Point orders at the surviving dimension rows. Remapped orders keep old ids for auditing."""
    for dimension, id_mapping in duplicates.items():
        name = dimension.id_column
        id_updates = {f"old_{name}": col(name), name: coalesce("survivor", name)}
        orders = (
            orders.join(id_mapping, name, "left")
            .withColumns(id_updates)
            .drop("survivor")
        )
    is_remapped = array(*_ID_COLUMNS) != array(*_OLD_ID_COLUMNS)
    return orders.withColumns(
        {
            LOAD_TIMESTAMP_COLUMN: when(
                is_remapped, timestamp_ntz_literal(run_time)
            ).otherwise(col(LOAD_TIMESTAMP_COLUMN)),
            "action": when(is_remapped, UPDATED).otherwise(KEPT),
            **{name: when(is_remapped, col(name)) for name in _OLD_ID_COLUMNS},
        }
    )


def repair_orphans(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Insert a placeholder for each missing dimension row that orders reference.

    Existing reports are refreshed in the same release and include those orders from then on.
    Returns the orphaned orders, with a ``missing`` column listing the entities each one lacked.
    """
    spark, draft = warehouse.spark, warehouse.begin()
    check_run_timestamp(draft, run_time)
    orphans = _find_orphan_orders(Star.of(draft))

    def add_placeholders(dimension: MergedTable) -> None:
        id_column = dimension.id_column
        missing_ids = orphans.where(~col(dimension.entity)).select(id_column).distinct()
        values = {
            field.name: _placeholder_value(field) for field in dimension.fields[1:]
        }
        values |= {
            dimension.key[0]: concat(lit("unknown-"), id_column),
            LOAD_TIMESTAMP_COLUMN: timestamp_ntz_literal(run_time),
        }
        draft.append(dimension, missing_ids.withColumns(values))

    map_concurrently(spark, add_placeholders, DIMENSIONS)
    existing_reports = [
        report for report in REPORTS.values() if draft.has(report.table)
    ]
    map_concurrently(
        spark,
        lambda report: refresh(draft, report, Star.of(draft), run_time),
        existing_reports,
    )
    draft.publish()
    missing_entities = concat_ws(
        ",",
        *(when(~col(dimension.entity), dimension.entity) for dimension in DIMENSIONS),
    )
    return orphans.select(*ORDERS.columns, missing_entities.alias("missing"))


def _find_orphan_orders(star: Star) -> DataFrame:
    """Materialize orders that lack a dimension row, with an existence flag for each entity."""
    orders = star[ORDERS]
    with ScratchDir(orders.sparkSession, "known") as scratch:

        def build_id_bitmap(dimension: MergedTable) -> IdBitmap:
            return IdBitmap.of(star[dimension], dimension.id_column, scratch.keep)

        for dimension, bitmap in map_concurrently(
            orders.sparkSession, build_id_bitmap, DIMENSIONS
        ).items():
            orders = bitmap.flagged(orders, dimension.entity)
        orphans = orders.where(~least(*(dimension.entity for dimension in DIMENSIONS)))
        with small_tasks(orphans):
            return materialize(orphans, "orphans")


def _placeholder_value(field: StructField) -> Column:
    defaults_by_type = {TEXT: "unknown", DATE: PLACEHOLDER_BIRTHDAY}
    return lit(defaults_by_type.get(field.dataType)).cast(field.dataType)


def remove_unmatchable_rows(warehouse: Warehouse) -> DataFrame:
    """Delete and return dimension rows that have a null in their merge key and no orders.

    These rows can never be matched, so every load that receives one inserts it again.
    """
    draft = warehouse.begin()
    star = Star.of(draft)
    get_max_ids(draft)

    def remove_from_dimension(dimension: MergedTable) -> DataFrame:
        id_column = dimension.id_column
        unmatchable = (
            star[dimension]
            .where(~all_not_null(dimension.key))
            .select(id_column, LOAD_TIMESTAMP_COLUMN)
        )
        unreferenced = materialize(
            filter_new_keys(unmatchable, star[ORDERS], [id_column]), "unmatchable"
        )
        draft.write(
            dimension, star[dimension].join(unreferenced, id_column, "left_anti")
        )
        return unreferenced.select(
            lit(dimension.name).alias("table_name"),
            col(id_column).alias("row_id"),
            LOAD_TIMESTAMP_COLUMN,
        )

    removed = map_concurrently(
        warehouse.spark, remove_from_dimension, _REFERENCED_DIMENSIONS
    )
    draft.publish()
    return union_by_name(removed.values())
