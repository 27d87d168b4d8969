"""A delivery of source extracts, and the conversion of its orders to the staging schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyhouse.model import STAGED, Table
from tallyhouse.operators.constraints import check_schema
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import map_concurrently
from tallyhouse.sources.parquet import read_tables
from tallyhouse.sources.systems import SOURCES, Source


@dataclass(frozen=True)
class Delivery:
    """A DataFrame for each table of the given sources, validated against its declared schema."""

    tables: Mapping[Table, DataFrame]
    sources: Sequence[Source] = SOURCES
    lookups_are_distinct: bool = False

    def __post_init__(self) -> None:
        for source in self.sources:
            for table in source.tables:
                check_schema(self.tables[table].schema, table)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, sources: Sequence[Source] = SOURCES
    ) -> Delivery:
        """Read a delivery from the Parquet extracts in a folder."""
        tables = [table for source in sources for table in source.tables]
        return cls(read_tables(spark, folder, tables), sources)

    def with_distinct_lookups(
        self, materialize: Callable[[DataFrame], DataFrame]
    ) -> Delivery:
        """Return this delivery with its lookup tables deduplicated.

        Only rows that share a join key can be duplicates, so only those are shuffled for a full
        comparison. ``materialize`` writes those keys, so Spark plans the join by their actual size.
        """
        join_keys = {
            lookup.table: lookup.on
            for source in self.sources
            for lookup in source.lookups
        }
        orders_used_as_lookup = any(
            source.orders in join_keys for source in self.sources
        )
        if self.lookups_are_distinct or orders_used_as_lookup or not join_keys:
            return self

        def deduplicate(table: Table) -> DataFrame:
            lookup_df = self.tables[table].select(table.columns)
            key = struct(*join_keys[table])
            counts = lookup_df.groupBy(key.alias("_ids")).count()
            duplicate_keys = materialize(counts.where("count > 1").select("_ids"))
            condition = key == col("_ids")
            deduplicated = lookup_df.join(
                duplicate_keys, condition, "left_semi"
            ).distinct()
            return lookup_df.join(duplicate_keys, condition, "left_anti").unionByName(
                deduplicated
            )

        spark = next(iter(self.tables.values())).sparkSession
        tables = {**self.tables, **map_concurrently(spark, deduplicate, join_keys)}
        return Delivery(tables, self.sources, lookups_are_distinct=True)

    def rows_of(self, source: Source, *, distinct: bool = False) -> DataFrame:
        """Join one source's orders to its lookups and return the 19 staging columns.

        An order with no match in a lookup is dropped, and one with several matches yields a row
        for each. Lookups are deduplicated first, because duplicates would needlessly fan out the
        orders of a high-volume customer.
        """
        orders = self.tables[source.orders].select(source.orders.columns)
        if distinct:
            orders = orders.distinct()
        for lookup in source.lookups:
            lookup_df = self.tables[lookup.table].select(lookup.table.columns)
            if not self.lookups_are_distinct:
                lookup_df = lookup_df.distinct()
            orders = orders.join(lookup_df, list(lookup.on))
        staged = orders.withColumnsRenamed(dict(source.renames)).select(STAGED.columns)
        # Joining distinct rows gives distinct rows, unless columns are dropped afterwards.
        has_dropped_columns = len(orders.columns) > len(STAGED.columns)
        return staged.distinct() if distinct and has_dropped_columns else staged

    def rows(self) -> DataFrame:
        """Return the orders of all sources, including duplicates, for jobs that tolerate them."""
        return union_by_name(self.rows_of(source) for source in self.sources)

    def staged(self) -> DataFrame:
        """Return all sources' distinct orders. Nulls compare equal; strings must match exactly."""
        if len(self.sources) == 1:
            return self.rows_of(self.sources[0], distinct=True)
        return self.rows().distinct()

    def identity(self) -> str:
        """Return a layout-independent fingerprint: source names, row count and checksum."""

        def hash_rows(table: Table) -> DataFrame:
            # xxhash64 skips nulls, so each column's null flag is hashed as well.
            hash_args = ", ".join(
                f"`{name}`, `{name}` IS NULL" for name in table.columns
            )
            return self.tables[table].selectExpr(
                f"xxhash64('{table.name}', {hash_args}) AS hash"
            )

        hashes = union_by_name(
            hash_rows(table) for source in self.sources for table in source.tables
        )
        row_count, hash_sum = hashes.agg(
            count("*"), F.sum(col("hash").cast("decimal(20)"))
        ).first()
        source_names = "+".join(sorted(source.name for source in self.sources))
        return f"{source_names}:{row_count}:{int(hash_sum or 0) % 2**64:016x}"


def stage_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the four source systems into one deduplicated, 19-column DataFrame of orders."""
    return Delivery.read(spark, folder).staged()
