"""Stage orders continuously as their files arrive.

A duplicate or a join match can arrive arbitrarily late, so no watermark could safely evict state.
Previously seen rows are therefore not kept as streaming state but looked up in the stored tables,
which must contain them anyway. Each batch remains an ordinary query, so Spark can partially
deduplicate before the shuffle and split skewed joins for high-volume customers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from tallyhouse.functions.keys import all_not_null, row_hash
from tallyhouse.model import STAGED, Table, column
from tallyhouse.operators.frames import filter_new_keys
from tallyhouse.scratch import ScratchDir, materialize
from tallyhouse.session import run_concurrently, map_concurrently
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.parquet import read_table
from tallyhouse.sources.systems import EXTERNAL_SOURCE, SOURCES, Source
from tallyhouse.streaming.batches import publish_batches, read_stream
from tallyhouse.warehouse.releases import Draft, Release, Warehouse


def _define_dedup_table(table: Table, name: str, comment: str) -> Table:
    """Define a table for the distinct rows of ``table``, with a digest as the deduplication key."""
    digest = column(
        "digest", BinaryType(), "SHA-256 of the other columns", required=True
    )
    month_column = (
        "order_created_date" if "order_created_date" in table.columns else None
    )
    fields = (*table.fields, digest)
    return replace(
        table, name=name, fields=fields, comment=comment, month_column=month_column
    )


(_CUSTOMER_LOOKUP,) = EXTERNAL_SOURCE.lookups

STAGING = _define_dedup_table(
    STAGED, "staged_orders", "Every distinct order row that has arrived."
)
BUFFERED_ORDERS = _define_dedup_table(
    EXTERNAL_SOURCE.orders, "held_orders", "External orders, kept for late customers."
)
BUFFERED_CUSTOMERS = _define_dedup_table(
    _CUSTOMER_LOOKUP.table,
    "held_customers",
    "External customers, kept for late orders.",
)
JOINED_EXTERNAL_ORDERS = replace(
    STAGED, name="external_orders", month_column="order_created_date"
)


def read_streaming_delivery(
    spark: SparkSession,
    landing_folder: str,
    lookup_folder: str,
    sources: Sequence[Source] = SOURCES,
    files_per_batch: int | None = None,
) -> Delivery:
    """Read a delivery with streaming order tables from one folder and static lookups from another.

    The lookups are deduplicated once here, rather than in every batch.
    """
    static_lookups = map_concurrently(
        spark,
        lambda table: materialize(
            read_table(spark, lookup_folder, table).distinct(), table.name
        ),
        (lookup.table for source in sources for lookup in source.lookups),
    )
    order_streams = {
        source.orders: read_stream(
            spark, landing_folder, source.orders, files_per_batch
        )
        for source in sources
    }
    return Delivery(static_lookups | order_streams, sources, lookups_are_distinct=True)


def start_staging(
    delivery: Delivery, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append incoming order rows to the staging table, deduplicating across sources and batches."""

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        _append_new_rows(draft, STAGING, batch)

    return publish_batches(delivery.rows(), warehouse, "staging", stage_batch, interval)


def read_staged_orders(release: Release) -> DataFrame:
    """Return the rows that ``start_staging`` has staged so far."""
    return release.read(STAGING).select(STAGED.columns)


def start_pairing(
    orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Join the external source's order and customer streams, regardless of arrival order.

    Both sides are deduplicated and buffered, so each match is emitted exactly once: in the batch
    where its second row arrives. Buffered orders that match a batch's new customers are found by
    scanning only ids and dates, and only their month partitions are then read in full.
    """
    join_keys = list(_CUSTOMER_LOOKUP.on)

    def join_batch(draft: Draft, batch: DataFrame) -> None:
        draft.ensure(BUFFERED_ORDERS)
        snapshot = replace(draft, tables=dict(draft.tables))
        is_order = col("is_order")
        new_orders, new_customers = run_concurrently(
            draft.spark,
            lambda: _append_new_rows(draft, BUFFERED_ORDERS, batch.where(is_order)),
            lambda: _append_new_rows(draft, BUFFERED_CUSTOMERS, batch.where(~is_order)),
        )
        matches = new_orders.join(draft.read(BUFFERED_CUSTOMERS), join_keys).select(
            JOINED_EXTERNAL_ORDERS.columns
        )
        pending_orders = snapshot.read(BUFFERED_ORDERS).join(
            new_customers, join_keys, "left_semi"
        )
        parts = snapshot.parts_in_months_of(BUFFERED_ORDERS, pending_orders)
        late_matches = snapshot.read_parts(parts, BUFFERED_ORDERS.schema).join(
            new_customers, join_keys
        )
        draft.append(
            JOINED_EXTERNAL_ORDERS,
            matches.union(late_matches.select(JOINED_EXTERNAL_ORDERS.columns)),
        )

    combined = orders.withColumn("is_order", lit(True)).unionByName(
        customers.withColumn("is_order", lit(False)), allowMissingColumns=True
    )
    return publish_batches(
        combined.where(all_not_null(join_keys)),
        warehouse,
        "pairing",
        join_batch,
        interval,
    )


def _append_new_rows(draft: Draft, table: Table, batch: DataFrame) -> DataFrame:
    """Append the batch's distinct rows that are not already in the table, and return them.

    Only the stored digests are read, and only from the batch's month partitions.
    """
    draft.ensure(table)
    data_columns = table.columns[:-1]
    deduplicated = (
        batch.select(data_columns)
        .distinct()
        .withColumn("digest", row_hash(data_columns))
    )
    with ScratchDir(draft.spark, "batch") as scratch:
        incoming = scratch.keep(deduplicated)
        stored = draft.read_parts(
            draft.parts_in_months_of(table, incoming), table.schema
        )
        return draft.append(table, filter_new_keys(incoming, stored, ["digest"]))
