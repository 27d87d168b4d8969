"""Warehouse load: upsert delivered orders into the three dimensions, then the order fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.model import DIMENSIONS, ORDERS, STAR_TABLES, MergedTable
from tallyhouse.operators.merge import UPDATED, build_inserts, update_matched
from tallyhouse.plans.candidates import (
    find_conflicting_keys,
    dimension_candidates,
    order_candidates,
)
from tallyhouse.reports.load_dates import check_run_timestamp
from tallyhouse.scratch import TableScratchDir
from tallyhouse.session import run_concurrently, map_concurrently
from tallyhouse.sources.delivery import Delivery
from tallyhouse.warehouse.releases import (
    Draft,
    TablePart,
    Release,
    Warehouse,
    salted_month_key,
)


@dataclass(frozen=True)
class LoadOptions:
    """Options for handling matched rows, id assignment and bad data during a load.

    ``restamp_unchanged``: update the load timestamp of every matched row. If disabled, only
    changed rows get a new timestamp, which keeps the next report refresh small.
    ``gap_free_ids``: assign consecutive ids to new rows in key order, at the cost of a sort.
    ``strict``: publish nothing if a key has conflicting records or a report row was rejected.
    """

    restamp_unchanged: bool = True
    gap_free_ids: bool = False
    strict: bool = False


class RolledBack(RuntimeError):
    """Raised when bad data blocks a strict-mode publish. ``violations`` holds counts per table."""

    def __init__(self, violations: Mapping[str, int]):
        summary = ", ".join(
            f"{count} in {name}" for name, count in violations.items() if count
        )
        super().__init__(f"nothing was published because of violations: {summary}")
        self.violations = dict(violations)


def load(
    warehouse: Warehouse,
    delivery: Delivery,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> Release:
    """Merge a delivery into the warehouse and publish all four tables atomically."""
    draft = warehouse.begin()
    conflicts = load_into(draft, delivery, run_time, options)
    if any(conflicts.values()):
        raise RolledBack(conflicts)
    return draft.publish()


def load_table(
    warehouse: Warehouse, table: MergedTable, candidates: DataFrame, run_time: datetime
) -> Release:
    """Merge candidates into one table and publish it, leaving the other tables unchanged."""
    spark, draft = warehouse.spark, warehouse.begin()
    draft.ensure(table)
    with TableScratchDir(spark, "load") as scratch:
        materialized, merger = run_concurrently(
            spark,
            lambda: scratch.keep(candidates),
            lambda: TableMerger(draft, run_time),
        )
        merger.merge(table, materialized)
    return draft.publish()


def load_into(
    draft: Draft,
    delivery: Delivery,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> dict[str, int]:
    """Write the four merged tables into a draft, creating those that don't exist.

    In strict mode, returns the number of keys with conflicting records for each table.
    """
    spark = draft.spark
    draft.ensure(*STAR_TABLES)
    with TableScratchDir(spark, "load") as scratch:
        # Candidate selection and conflict counting both tolerate duplicate rows, so skip the wide
        # shuffle needed to deduplicate them.
        source_df, merger = run_concurrently(
            spark,
            lambda: scratch.keep(delivery.with_distinct_lookups(scratch.keep).rows()),
            lambda: TableMerger(draft, run_time, options),
        )

        def merge_dimension(dimension: MergedTable) -> DataFrame:
            return merger.merge(
                dimension, scratch.keep(dimension_candidates(source_df, dimension))
            )

        def merge_star_schema() -> None:
            dimensions = map_concurrently(spark, merge_dimension, DIMENSIONS)
            merger.merge(ORDERS, scratch.keep(order_candidates(source_df, dimensions)))

        def count_conflicts() -> dict[MergedTable, int]:
            tables_to_check = STAR_TABLES if options.strict else ()
            return map_concurrently(
                spark,
                lambda table: find_conflicting_keys(source_df, table).count(),
                tables_to_check,
            )

        _, conflicts = run_concurrently(spark, merge_star_schema, count_conflicts)
    return {table.name: count for table, count in conflicts.items()}


def get_max_ids(draft: Draft) -> dict[str, int]:
    """Return the maximum value of each id column, keyed by column name.

    Foreign keys in the fact table are included, so a new dimension row never reuses an id that
    orphaned orders still reference.
    """
    id_columns = [table.id_column for table in STAR_TABLES]

    def get_table_max_ids(table: MergedTable) -> dict[str, int]:
        return draft.highest(
            table, *(name for name in id_columns if name in table.columns)
        )

    table_max_ids = map_concurrently(
        draft.spark, get_table_max_ids, filter(draft.has, STAR_TABLES)
    ).values()
    return {
        name: max((max_ids.get(name, 0) for max_ids in table_max_ids), default=0)
        for name in id_columns
    }


class TableMerger:
    """Merges candidates into a draft's tables, at most once per table, using a shared run time.

    Raises ``Refused`` if the next report refresh would miss rows with that run time.
    """

    def __init__(
        self, draft: Draft, run_time: datetime, options: LoadOptions = LoadOptions()
    ):
        check_run_timestamp(draft, run_time)
        self._draft = draft
        self._run_time = run_time
        self._options = options
        self._last_ids = get_max_ids(draft)

    def merge(
        self,
        table: MergedTable,
        candidates: DataFrame,
        parts: list[TablePart] | None = None,
    ) -> DataFrame:
        """Upsert materialized candidates into a table and return the matched and inserted rows.

        Only the ``parts`` that may contain a match are read and rewritten, by default the
        partitions for the candidates' months. New rows are appended.
        """
        draft = self._draft
        run_time = self._run_time
        options = self._options
        if parts is None:
            parts = draft.parts_in_months_of(table, candidates)
        target = draft.read_parts(parts, table.schema)
        restamp = options.restamp_unchanged
        is_partitioned = bool(parts and table.month_column)
        merge_key = list(table.key)
        all_keys = target.select(merge_key).union(candidates.select(merge_key))
        partition_key = salted_month_key(table, all_keys) if is_partitioned else None
        existing = update_matched(
            target,
            candidates,
            table,
            run_time,
            restamp_unchanged=restamp,
            partition_by=partition_key,
        )
        if parts:
            existing = draft.write(
                table, existing, replacing=parts, sliced=is_partitioned
            )
        updated = existing.where(col("action") == UPDATED)
        max_id = self._last_ids.pop(table.id_column)
        inserts = build_inserts(
            candidates,
            updated,
            table,
            run_time,
            max_id,
            gap_free_ids=options.gap_free_ids,
        )
        return updated.unionByName(draft.append(table, inserts))
