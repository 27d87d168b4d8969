"""Report the changes made by warehouse loads, using the audit columns written by their merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    nvl2,
    struct,
    when,
)

from tallyhouse.functions.status import status_rank
from tallyhouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    STAGED,
    LOAD_TIMESTAMP_COLUMN,
    STAR_TABLES,
    MergedTable,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.merge import INSERTED, KEPT, UPDATED, audited_schema
from tallyhouse.scratch import materialize
from tallyhouse.warehouse.releases import Release


def _read_audited(release: Release, table: MergedTable) -> DataFrame:
    return release.read_audited(table, audited_schema(table))


def with_actions(
    release: Release, table: MergedTable, since: int | None = None
) -> DataFrame:
    """Return the whole table with the merge action applied to each row after release ``since``.

    ``since`` defaults to the previous release. ``action`` is inserted, updated or kept, and
    ``stored_id`` holds the row's id if the row already existed.
    """
    id_column = table.id_column
    if since is None:
        df = _read_audited(release, table)
    else:
        df = release.read(table).join(
            _actions_since(release, table, since), id_column, "left"
        )
    action = coalesce("action", lit(KEPT))
    return df.select(
        id_column,
        when(action != INSERTED, col(id_column)).alias("stored_id"),
        *(name for name in table.columns if name != id_column),
        action.alias("action"),
    )


def _actions_since(release: Release, table: MergedTable, since: int) -> DataFrame:
    later_releases = map(
        release.warehouse.release, range(since + 1, release.number + 1)
    )
    parts = {
        part
        for later_release in later_releases
        if later_release.has(table)
        for part in later_release.stored(table).parts
        if part.release > since
    }
    written = release.read_parts(list(parts), audited_schema(table))
    was_inserted = bool_or(col("action") == INSERTED)
    return (
        written.where(col("action") != KEPT)
        .groupBy(table.id_column)
        .agg(when(was_inserted, INSERTED).otherwise(UPDATED).alias("action"))
    )


def join_dimensions(orders: DataFrame, release: Release) -> DataFrame:
    """Left join fact rows to their dimensions, leaving nulls where a dimension row is missing.

    Products and craftsmen are joined to the distinct id pairs, which are joined to the orders last.
    Only the customer attributes are then shuffled with each order, and only once.
    """

    def enrich(df: DataFrame, dimension: MergedTable) -> DataFrame:
        return df.join(
            release.read(dimension).drop(LOAD_TIMESTAMP_COLUMN),
            dimension.id_column,
            "left",
        )

    key_columns = [PRODUCTS.id_column, CRAFTSMEN.id_column]
    offers = enrich(enrich(orders.select(key_columns).distinct(), CRAFTSMEN), PRODUCTS)
    # A struct join key is null-safe: an order with one null id still matches the other dimension.
    offer_key = struct(*key_columns).alias("offer")
    customer_orders = (
        enrich(orders, CUSTOMERS).select("*", offer_key).drop(*key_columns)
    )
    return customer_orders.join(offers.select("*", offer_key), "offer", "left").drop(
        "offer"
    )


def get_enriched_orders(
    release: Release, since: int | None = None, *, written_only: bool = False
) -> DataFrame:
    """Return the orders from ``with_actions``, replacing foreign keys with dimension attributes.

    With ``written_only``, orders whose action is kept are filtered out before the dimension joins.
    """
    detail_columns = [name for name in STAGED.columns if not name.endswith("_id")]
    orders = with_actions(release, ORDERS, since)
    if written_only:
        orders = materialize(orders.where(col("action") != KEPT), "written")
    orders = join_dimensions(orders, release)
    return orders.select(
        "order_id", "stored_id", *detail_columns, LOAD_TIMESTAMP_COLUMN, "action"
    )


def load_summary(release: Release) -> DataFrame:
    """Count the rows that the release's load inserted, matched and actually changed, per table."""

    def count_actions(table: MergedTable) -> DataFrame:
        return _read_audited(release, table).select(
            lit(table.name).alias("table_name"),
            count_if(col("action") == INSERTED).alias("inserted_rows"),
            count_if(col("action") == UPDATED).alias("updated_rows"),
            count("previous").alias("changed_rows"),
            count("*").alias("row_count"),
        )

    return union_by_name(map(count_actions, STAR_TABLES))


def overwritten_values(release: Release) -> DataFrame:
    """Return one row per value the release's load changed, with old and new values as strings."""

    def unpivot_changes(table: MergedTable) -> DataFrame:
        value_pairs = [
            struct(
                lit(name).alias("column_name"),
                col("previous")[name].cast("string").alias("old_value"),
                col(name).cast("string").alias("new_value"),
            )
            for name in table.attributes
        ]
        changed = _read_audited(release, table).where(isnotnull("previous"))
        return changed.select(
            lit(table.name).alias("table_name"),
            col(table.id_column).alias("row_id"),
            inline(array(*value_pairs)),
        )

    return union_by_name(map(unpivot_changes, STAR_TABLES)).where(
        "NOT (old_value <=> new_value)"
    )


def status_transitions(release: Release) -> DataFrame:
    """Count the orders updated by the release's load, grouped by old and new status.

    A merge treats the delivery as authoritative, so a stale extract moves orders ``backward``. A
    change to or from a status outside the four known ones is ``unranked``.
    """
    old = col("old_status")
    new = col("new_status")
    direction = (
        when(old.eqNullSafe(new), "same")
        .when(least(status_rank(old), status_rank(new)) < 1, "unranked")
        .when(status_rank(old) < status_rank(new), "forward")
        .otherwise("backward")
    )
    return (
        _read_audited(release, ORDERS)
        .where(col("action") == UPDATED)
        .groupBy(
            nvl2("previous", "previous.order_status", "order_status").alias(
                "old_status"
            ),
            col("order_status").alias("new_status"),
        )
        .agg(count("*").alias("order_count"))
        .select(old, new, direction.alias("direction"), "order_count")
    )
