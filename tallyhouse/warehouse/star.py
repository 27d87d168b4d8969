"""The star schema: the order fact table and its three dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit

from tallyhouse.functions.dates import (
    completion_days,
    report_period,
    timestamp_ntz_literal,
)
from tallyhouse.functions.keys import common_key
from tallyhouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    LOAD_TIMESTAMP_COLUMN,
    STAR_TABLES,
    TIMESTAMP,
    MergedTable,
    Table,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.id_sets import IdBitmap, RowFilter
from tallyhouse.session import small_tasks
from tallyhouse.sources.parquet import read_tables
from tallyhouse.warehouse.releases import Release

# Maximum number of hot keys to collect, and the order count above which a key is hot.
_BUSY_OWNERS, _BUSY_ORDERS = 10_000, 50_000


def stamp_of(table: MergedTable) -> str:
    """Return the name of a table's load timestamp column in the joined star schema."""
    return f"{table.entity}_{LOAD_TIMESTAMP_COLUMN}"


@dataclass(frozen=True)
class Star:
    """DataFrames for the four warehouse tables, read from a release or a folder.

    ``evenly_by`` names a column by which the orders can be shuffled without severe skew.
    ``attached`` lists the dimensions already joined to the orders.
    """

    tables: Mapping[Table, DataFrame]
    evenly_by: str | None = None
    attached: tuple[MergedTable, ...] = ()

    @classmethod
    def of(cls, release: Release) -> Star:
        return cls({table: release.read(table) for table in STAR_TABLES})

    @classmethod
    def read(cls, spark: SparkSession, folder: str, *tables: MergedTable) -> Star:
        """Read the given warehouse tables from a folder, defaulting to all four."""
        return cls(read_tables(spark, folder, tables or STAR_TABLES))

    def __getitem__(self, table: Table) -> DataFrame:
        return self.tables[table]

    def with_orders(self, orders_df: DataFrame) -> Star:
        return Star({**self.tables, ORDERS: orders_df}, attached=self.attached)

    def attach(
        self,
        dimension_columns: Mapping[MergedTable, Sequence[str]],
        materialize: RowFilter,
    ) -> Star:
        """Join dimensions once and materialize the result for multiple passes that count orders.

        Drops the order id and adds each dimension's load timestamp and ``dimension_columns``.
        """
        added_columns = [
            name
            for table, names in dimension_columns.items()
            for name in (stamp_of(table), *names)
        ]
        joined_df = self.joined(*dimension_columns).withColumnRenamed(
            stamp_of(ORDERS), LOAD_TIMESTAMP_COLUMN
        )
        orders_df = materialize(joined_df.select(*ORDERS.columns[1:], *added_columns))
        return Star(
            {**self.tables, ORDERS: orders_df}, attached=tuple(dimension_columns)
        )

    def checked(
        self,
        dimension_columns: Mapping[MergedTable, Sequence[str]],
        materialize: RowFilter,
    ) -> Star:
        """Replace joins with bitmap filters for dimensions with no requested columns.

        Unmatched orders are still dropped, but the dimension's load timestamp is left null, so
        use this only in jobs that don't read load timestamps. A dimension with duplicate ids
        is still joined, since the join fans out its orders.
        """
        filter_only_dims = [
            dim
            for dim, names in dimension_columns.items()
            if not names and dim not in self.attached
        ]
        orders_df = self[ORDERS]
        attached = self.attached
        null_timestamp = lit(None).cast(TIMESTAMP)
        for dimension in filter_only_dims:
            id_bitmap = IdBitmap.of(self[dimension], dimension.id_column, materialize)
            if not id_bitmap.had_repeats():
                orders_df = id_bitmap.members(orders_df).withColumn(
                    stamp_of(dimension), null_timestamp
                )
                attached += (dimension,)
        return Star({**self.tables, ORDERS: orders_df}, attached=attached)

    def owned_by(self, owner_ids: IdBitmap) -> Star:
        """Filter to the given customers or craftsmen and all their orders."""
        tables = {
            table: owner_ids.members(df) if owner_ids.column in table.columns else df
            for table, df in self.tables.items()
        }
        return replace(self, tables=tables)

    def where(self, condition: Column) -> Star:
        """Filter the orders by a condition, leaving the dimensions unchanged."""
        return replace(
            self, tables={**self.tables, ORDERS: self[ORDERS].where(condition)}
        )

    def split(self, key_column: str, hot_keys: Sequence[int]) -> list[Star]:
        """Split the orders into a non-skewed subset and, if there are hot keys, a skewed subset."""
        if not hot_keys:
            return [replace(self, evenly_by=key_column)]
        is_hot_key = col(key_column).isin(*hot_keys)
        return [
            replace(self.where(~is_hot_key), evenly_by=key_column),
            self.where(is_hot_key),
        ]

    def busy_owners(self, key_column: str) -> list[int]:
        """Return the hot keys: customer or craftsman ids with too many orders for one task."""
        counts_df = self[ORDERS].dropna(subset=key_column).groupBy(key_column).count()
        hot_keys_df = counts_df.where(col("count") > _BUSY_ORDERS).orderBy(
            desc("count"), key_column
        )
        with small_tasks(hot_keys_df):
            return [row[key_column] for row in hot_keys_df.take(_BUSY_OWNERS)]

    def dated(self) -> Star:
        return self.where(isnotnull("order_created_date"))

    def orders_loaded_by(self, cutoff: date | datetime) -> Star:
        """Filter to orders last written at or before ``cutoff``, keeping all dimension rows."""
        return self.where(col(LOAD_TIMESTAMP_COLUMN) <= timestamp_ntz_literal(cutoff))

    def loaded_by(self, cutoff: date | datetime) -> Star:
        """Filter every table to rows last written at or before ``cutoff``."""
        is_loaded = col(LOAD_TIMESTAMP_COLUMN) <= timestamp_ntz_literal(cutoff)
        return Star({table: df.where(is_loaded) for table, df in self.tables.items()})

    def joined(self, *dimensions: MergedTable) -> DataFrame:
        """Inner join the orders to their dimensions, dropping unmatched orders.

        Dimensions grow with the orders, so none gets a broadcast hint. They are joined in the
        given order, by default all three with products last: adaptive query execution splits a
        hot key only in a join whose partitioning the next step doesn't rely on, and most jobs
        then group by customer or by craftsman.
        """
        joined_df = self[ORDERS].withColumnRenamed(
            LOAD_TIMESTAMP_COLUMN, stamp_of(ORDERS)
        )
        for dimension in dimensions or (CUSTOMERS, CRAFTSMEN, PRODUCTS):
            if dimension not in self.attached:
                dimension_df = self[dimension].withColumnRenamed(
                    LOAD_TIMESTAMP_COLUMN, stamp_of(dimension)
                )
                joined_df = joined_df.join(dimension_df, dimension.id_column)
        return joined_df

    def per_customer(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate the joined orders. The grouping keys must include ``customer_id``.

        Unknown customers are dropped after aggregation rather than before, which avoids
        shuffling the fact table by its most skewed key.
        """
        aggregated_df = aggregate(self.joined(CRAFTSMEN, PRODUCTS))
        return aggregated_df.join(self[CUSTOMERS].select("customer_id"), "customer_id")

    def flat_orders(self) -> DataFrame:
        """Return denormalized orders with report period and completion time, for row-level jobs.

        The customer's long text columns are joined last to avoid shuffling them twice.
        """
        return self.joined(CRAFTSMEN, PRODUCTS, CUSTOMERS).withColumns(
            {
                "diff_order_date": completion_days(),
                "report_period": report_period("order_created_date"),
            }
        )

    def dimension_keys(self) -> DataFrame:
        """Return ``entity``, ``id`` and merge ``key`` of dimension rows with no null key column."""
        keys_df = union_by_name(
            self[dimension].select(
                lit(dimension.entity).alias("entity"),
                col(dimension.id_column).alias("id"),
                common_key(dimension).alias("key"),
            )
            for dimension in DIMENSIONS
        )
        return keys_df.where(isnotnull("key"))
