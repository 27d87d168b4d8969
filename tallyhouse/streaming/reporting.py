"""Update reports incrementally from a stream of fact rows.

Late orders are never dropped. If an ``order_id`` arrives again, the version with the latest load
timestamp, then the most advanced status, is kept. Each batch adds its orders to the stored sums
and subtracts the replaced versions, so earlier orders are not aggregated again.
"""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import platform_fee
from tallyhouse.functions.status import STATUS_COUNTS, status_rank
from tallyhouse.model import (
    BIGINT,
    DATE,
    MONEY_TOTAL,
    ORDERS,
    PRODUCTS,
    LOAD_TIMESTAMP_COLUMN,
    STAR_TABLES,
    Table,
    column,
)
from tallyhouse.operators.frames import empty_dataframe, build_lookup_table
from tallyhouse.operators.id_sets import IdBitmap, RowFilter
from tallyhouse.reports.customer import CUSTOMER_REPORT
from tallyhouse.reports.definition import MonthlyReport
from tallyhouse.reports.refresh import replace_rows, reset
from tallyhouse.reports.tallies import SUM_FIELDS, compute_net_sums, sum_aggregates
from tallyhouse.scratch import TableScratchDir
from tallyhouse.streaming.batches import publish_batches
from tallyhouse.warehouse.releases import Draft, Warehouse
from tallyhouse.warehouse.star import Star

_ORDER_DATE_FIELD = column("order_created_date", DATE, required=True)
DAILY_TOTALS = Table(
    "daily_order_totals",
    (
        _ORDER_DATE_FIELD,
        column("count_order", BIGINT, required=True),
        column("customer_money", MONEY_TOTAL, "Total price of the day's orders"),
        column(
            "platform_money", BIGINT, "The platform's tenth of that, in whole units"
        ),
        *(column(name, BIGINT, required=True) for name in STATUS_COUNTS),
    ),
    "Orders, spend and statuses by the day on which the orders were placed.",
)
_DAILY_SUMS = Table(
    "daily_order_sums",
    (_ORDER_DATE_FIELD, *SUM_FIELDS),
    "The sums behind the daily totals.",
)
_COUNTED_ORDERS = replace(
    ORDERS,
    name="daily_orders_counted",
    fields=(*ORDERS.fields, PRODUCTS.schema["product_price"]),
    comment="Each order as the daily totals count it.",
    month_column=None,
)


def start_report(
    orders: DataFrame,
    warehouse: Warehouse,
    report: MonthlyReport = CUSTOMER_REPORT,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into the fact table and update the report rows of the affected owners.

    After every batch the report matches a full rebuild. The first batch aggregates the whole fact
    table, as does any batch that finds the star schema or the report modified by another job.
    """
    owner_column = report.owner
    marker_key = f"{report.tallies.name} as of"

    def fingerprint_tables(draft: Draft) -> str:
        tables = filter(
            draft.has, (*STAR_TABLES, report.table, report.rejected, report.tallies)
        )
        paths = sorted(
            part.path for table in tables for part in draft.stored(table).parts
        )
        return sha256("\n".join(paths).encode()).hexdigest()

    def update_incrementally(
        draft: Draft, added: DataFrame, replaced: DataFrame, materialize: RowFilter
    ) -> None:
        star = Star.of(draft)
        owners = build_lookup_table(added.union(replaced), [owner_column])
        parts = draft.parts_holding(report.tallies, owners)
        stored = draft.read_parts(parts, report.tallies.schema)
        additions, retractions = (
            report.tallied(star.with_orders(df)) for df in (added, replaced)
        )
        updated = compute_net_sums(
            stored.join(owners, owner_column, "left_semi").unionByName(additions),
            retractions,
        )
        unchanged = stored.join(owners, owner_column, "left_anti")
        outputs = (
            updated.withColumn("own", lit(True)),
            unchanged.withColumn("own", lit(False)),
        )
        aggregates = draft.write(report.tallies, *outputs, replacing=parts).where("own")
        replace_rows(
            draft,
            report,
            report.screened(star, aggregates),
            IdBitmap.of(owners, owner_column, materialize),
        )

    def update_report(draft: Draft, batch: DataFrame) -> None:
        is_current = draft.marks.get(marker_key) == fingerprint_tables(draft)
        if not draft.has(report.table):
            reset(draft, report)
        with TableScratchDir(draft.spark, "batch") as scratch:
            added, replaced = _upsert(draft, ORDERS, batch, scratch)
            if is_current:
                update_incrementally(draft, added, replaced, scratch.keep)
            else:
                aggregates = draft.write(report.tallies, report.tallied(Star.of(draft)))
                replace_rows(draft, report, report.screened(Star.of(draft), aggregates))
        draft.marks[marker_key] = fingerprint_tables(draft)

    return publish_batches(
        orders, warehouse, report.table.name, update_report, interval
    )


def start_daily_totals(
    orders: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Add each batch to the stored daily totals, using prices from the latest release.

    The fee is recomputed from the updated sum. Orders with an unknown product are skipped.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset=_ORDER_DATE_FIELD.name)
            .groupBy(_ORDER_DATE_FIELD.name)
            .agg(*sum_aggregates())
        )

    def update_totals(draft: Draft, batch: DataFrame) -> None:
        draft.ensure(_DAILY_SUMS)
        prices = draft.read(PRODUCTS).select("product_id", "product_price")
        with TableScratchDir(draft.spark, "batch") as scratch:
            added, replaced = _upsert(
                draft, _COUNTED_ORDERS, batch.join(prices, "product_id"), scratch
            )
            net_sums = compute_net_sums(
                draft.read(_DAILY_SUMS).unionByName(aggregate_by_day(added)),
                aggregate_by_day(replaced),
            )
            daily_sums = draft.write(_DAILY_SUMS, net_sums)
        amounts = {
            "customer_money": col("money"),
            "platform_money": platform_fee(col("money")),
        }
        draft.write(
            DAILY_TOTALS, daily_sums.withColumns(amounts).select(DAILY_TOTALS.columns)
        )

    return publish_batches(
        orders, warehouse, DAILY_TOTALS.name, update_totals, interval
    )


def _upsert(
    draft: Draft, table: Table, batch: DataFrame, scratch: TableScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest version of each order in a batch; return the written and replaced rows.

    Only stored ids within the batch's range are read, and only folders with a match are rewritten.
    """
    draft.ensure(table)
    incoming = scratch.keep(batch.select(table.columns))
    replaced = empty_dataframe(draft.spark, table.schema)
    ids = incoming.select("order_id")
    in_range = col("order_id").between(
        *ids.agg(F.min("order_id"), F.max("order_id")).first()
    )
    if parts := draft.parts_holding(table, ids, in_range):
        stored = draft.read_parts(parts, table.schema)
        replaced = scratch.keep(stored.join(ids, "order_id", "left_semi"))
        draft.write(table, stored.join(ids, "order_id", "left_anti"), replacing=parts)
    version = struct(
        LOAD_TIMESTAMP_COLUMN,
        status_rank(col("order_status")),
        struct("*").alias("row"),
    )
    latest = (
        incoming.union(replaced).groupBy("order_id").agg(F.max(version).alias("winner"))
    )
    return draft.append(table, latest.select("winner.row.*")), replaced
