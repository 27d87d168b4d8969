"""Atomic publishing of multiple Parquet tables.

A job stages its tables in new folders that are not yet visible to readers. It then commits the
next numbered release, a small manifest listing every table's folders. Readers open the latest
release, so they see all of a job's writes or none, and a failed job needs no rollback::

    <location>/releases/0000000007.json
    <location>/tables/f_order/0000000007-<token>/month=2024-12/part-....parquet

Published files are never modified or deleted, so earlier releases stay readable.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnull,
    lit,
    pmod,
    try_element_at,
    xxhash64,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.files import Folder
from tallyhouse.functions.dates import report_period
from tallyhouse.model import Table
from tallyhouse.operators.constraints import check_schema, conform_to_schema
from tallyhouse.operators.frames import empty_dataframe
from tallyhouse.scratch import new_scratch_location, write_table
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse.names import sync_catalog_views

# An append compacts a month's uncompacted folders into one once there are this many.
MAX_LOOSE_FOLDERS = 32
_SLICE_ROWS = 250_000


class ConcurrentReleaseError(RuntimeError):
    """Another job published first; retry this job against the new release."""


@dataclass(frozen=True)
class TablePart:
    """A table's data folder, the release that wrote it, and its month partition, if any.

    ``loose`` marks a part that was appended and has not been compacted yet.
    """

    path: str
    release: int
    month: str | None = None
    loose: bool = False


@dataclass(frozen=True)
class TableMetadata:
    """A table's entry in the release manifest.

    ``highest`` holds the id high-water marks for all data written up to ``highest_release``.
    """

    schema: dict[str, Any]
    comment: str
    id_column: str | None
    parts: tuple[TablePart, ...] = ()
    highest: Mapping[str, int] = field(default_factory=dict)
    highest_release: int = 0


class Warehouse:
    """A folder of published tables, on storage that all executors share."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the checkpoint directory, for dry runs."""
        return cls(spark, new_scratch_location(spark, "warehouse"))

    def release(self, number: int) -> Release:
        """Load a published release. Release 0 is the empty warehouse."""
        if number == 0:
            return Release(self, 0, {}, {})
        manifest = json.loads(self.folder.read_text(_release_file(number)))
        tables = {
            name: TableMetadata(
                **entry | {"parts": tuple(TablePart(**part) for part in entry["parts"])}
            )
            for name, entry in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["marks"])

    def latest(self) -> Release:
        """Load the latest release. Numbers are contiguous, so an exponential search finds it."""
        latest_number, step = 0, 1
        while step:
            if self.folder.has(_release_file(latest_number + step)):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return self.release(latest_number)

    def begin(self) -> Draft:
        """Start a draft of the next release from the latest one."""
        base = self.latest()
        return Draft(self, base.number + 1, base.tables, base.marks)


def _release_file(number: int) -> str:
    return f"releases/{number:010d}.json"


def _month_partition(table: Table) -> Column:
    return coalesce(report_period(table.month_column), lit("undated"))


def salted_month_key(table: Table, keys_df: DataFrame) -> Column:
    """Return a numeric month partitioning key, salted to split large months evenly.

    The key is derived from the columns of ``keys_df``, whose row count per month determines
    the number of salt buckets.
    """
    month = zeroifnull(year(table.month_column) * 12 + F.month(table.month_column))
    large_months = (
        keys_df.groupBy(month).count().where(col("count") > _SLICE_ROWS).collect()
    )
    if not large_months:
        return month
    map_args = (
        lit(n)
        for month_key, row_count in large_months
        for n in (month_key, 1 + row_count // _SLICE_ROWS)
    )
    num_buckets = coalesce(try_element_at(create_map(*map_args), month), lit(1))
    return F.hash(month, pmod(xxhash64(*keys_df.columns), num_buckets))


def _strip_scheme(location: str) -> PurePosixPath:
    return PurePosixPath(re.sub(r"^[\w+.-]+:/*", "/", location))


@dataclass
class Release:
    """A consistent snapshot of all tables. Jobs record their progress in ``marks``."""

    warehouse: Warehouse
    number: int
    tables: dict[str, TableMetadata]
    marks: dict[str, Any]
    _opened: dict[tuple, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def stored(self, table: Table | str) -> TableMetadata:
        name = table if isinstance(table, str) else table.name
        if name not in self.tables:
            raise LookupError(f"{self.warehouse.folder.location} has no table {name}")
        return self.tables[name]

    def own_parts(self, table: Table) -> list[TablePart]:
        """Return the table parts written by this release."""
        return [
            part for part in self.stored(table).parts if part.release == self.number
        ]

    def read(self, table: Table | str) -> DataFrame:
        metadata = self.stored(table)
        return self.read_parts(metadata.parts, StructType.fromJson(metadata.schema))

    def read_audited(self, table: Table, schema: StructType) -> DataFrame:
        """Read a table with the audit columns of ``schema``, null in rows from earlier releases."""
        older_parts = [
            part for part in self.stored(table).parts if part.release < self.number
        ]
        current_df = self.read_parts(self.own_parts(table), schema)
        if not older_parts:
            return current_df
        return current_df.unionByName(
            self.read_parts(older_parts, table.schema), allowMissingColumns=True
        )

    def read_parts(self, parts: Sequence[TablePart], schema: StructType) -> DataFrame:
        """Read the given parts. They are immutable, so the file listing is cached."""
        if not parts:
            return empty_dataframe(self.spark, schema)
        paths = tuple(part.path for part in parts)
        if (cache_key := (paths, schema.json())) not in self._opened:
            self._opened[cache_key] = self.spark.read.schema(schema).parquet(*paths)
        return self._opened[cache_key]

    def parts_in_months_of(self, table: Table, df: DataFrame) -> list[TablePart]:
        """Return the table parts that may contain rows for the months present in ``df``."""
        parts, months = self.stored(table).parts, {None}
        if any(part.month for part in parts):
            months |= {
                row[0]
                for row in df.select(_month_partition(table)).distinct().collect()
            }
        return [part for part in parts if part.month in months]

    def parts_holding(
        self, table: Table, keys_df: DataFrame, condition: Column | str = "true"
    ) -> list[TablePart]:
        """Return the parts with a row that matches one of the keys and satisfies ``condition``.

        Only the key columns are read, and predicate pushdown lets Parquet skip whole files.
        """
        if not (parts := self.stored(table).parts):
            return []
        existing_df = (
            self.read(table)
            .where(condition)
            .select(*keys_df.columns, "_metadata.file_path")
        )
        matched_files_df = (
            existing_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file_path")
            .distinct()
        )
        files = [
            _strip_scheme(unquote(row.file_path)) for row in matched_files_df.collect()
        ]
        matched_paths = {path for file in files for path in (file, *file.parents)}
        return [part for part in parts if _strip_scheme(part.path) in matched_paths]


class Draft(Release):
    """An uncommitted release. Its writes are visible only to itself until it is published."""

    def create(self, table: Table) -> None:
        """Create an empty table, replacing it if it exists."""
        self.tables[table.name] = TableMetadata(
            table.schema.jsonValue(), table.comment, table.id_column
        )

    def ensure(self, *tables: Table) -> None:
        """Create each table if it doesn't exist."""
        for table in tables:
            if not self.has(table):
                self.create(table)

    def new_path(self, table: Table) -> str:
        """Return a unique path where table data can be written and then attached."""
        location = self.warehouse.folder.location
        return f"{location}/tables/{table.name}/{self.number:010d}-{uuid4().hex}"

    def attach(self, table: Table, *paths: str) -> None:
        """Replace the table's contents with existing Parquet files, without copying them."""
        self.ensure(table)
        self._set_parts(table, [TablePart(path, self.number) for path in paths])

    def write(
        self,
        table: Table,
        *dfs: DataFrame,
        replacing: Collection[TablePart] | None = None,
        sliced: bool = False,
    ) -> DataFrame:
        """Overwrite a table, or only the parts in ``replacing``, and return the written rows.

        The DataFrames must have the same columns and are written concurrently. Undeclared
        columns are stored as audit columns, which ``read`` omits. Set ``sliced`` to skip the
        shuffle when the input is already partitioned by ``salted_month_key``.
        """
        self.ensure(table)
        parts = self.stored(table).parts
        retained_parts = (
            []
            if replacing is None
            else [part for part in parts if part not in replacing]
        )
        dfs = [conform_to_schema(df, table) for df in dfs]
        write_tasks = (partial(self._write_parts, table, df, sliced) for df in dfs)
        new_parts = [
            part
            for parts in run_concurrently(self.spark, *write_tasks)
            for part in parts
        ]
        self._set_parts(table, retained_parts + new_parts)
        return self.read_parts(new_parts, dfs[0].schema)

    def write_split(
        self, table: Table, quarantine_table: Table, *dfs: DataFrame, faults: str
    ) -> DataFrame:
        """Overwrite both tables in one pass, quarantining rows with a non-null ``faults`` column.

        The DataFrames are written concurrently. Returns the rows written to both tables.
        """

        def write_partitioned(df: DataFrame) -> Folder:
            check_schema(df.schema, quarantine_table)
            df = conform_to_schema(df, table, only_where=f"{faults} IS NULL")
            folder = Folder(self.spark, self.new_path(table))
            write_table(df.withColumn("fits", isnull(faults)), folder.location, "fits")
            return folder

        folders = run_concurrently(
            self.spark, *(partial(write_partitioned, df) for df in dfs)
        )
        for target, partition in (
            (table, "fits=true"),
            (quarantine_table, "fits=false"),
        ):
            self.attach(
                target,
                *(
                    f"{folder.location}/{partition}"
                    for folder in folders
                    if folder.has(partition)
                ),
            )
        new_parts = self.stored(table).parts + self.stored(quarantine_table).parts
        return self.read_parts(new_parts, dfs[0].schema)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, including any audit columns, and return the written rows.

        Each row is written at most twice, since compaction rewrites only uncompacted parts.
        """
        self.ensure(table)
        parts = self.stored(table).parts
        uncompacted_counts = Counter(part.month for part in parts if part.loose)
        if parts_to_compact := [
            p
            for p in parts
            if p.loose and uncompacted_counts[p.month] >= MAX_LOOSE_FOLDERS
        ]:
            self.write(
                table,
                self.read_parts(parts_to_compact, table.schema),
                replacing=parts_to_compact,
            )
        df = conform_to_schema(df, table)
        new_parts = [replace(part, loose=True) for part in self._write_parts(table, df)]
        self._set_parts(table, [*self.stored(table).parts, *new_parts])
        return self.read_parts(new_parts, df.schema)

    def highest(self, table: Table, *columns: str) -> dict[str, int]:
        """Return the high-water mark of each id column, with a minimum of 0.

        The result is saved in the table metadata, so ids of deleted rows are not reused and
        the next call scans only the parts written since.
        """
        metadata = self.stored(table)
        last_scanned_release = (
            metadata.highest_release if set(columns) == set(metadata.highest) else 0
        )
        max_ids = {name: metadata.highest.get(name, 0) for name in columns}
        if parts := [
            part for part in metadata.parts if part.release > last_scanned_release
        ]:
            max_row = (
                self.read_parts(parts, table.schema).agg(*map(F.max, columns)).first()
            )
            max_ids = {
                name: max(max_ids[name], value or 0)
                for name, value in zip(columns, max_row)
            }
        self.tables[table.name] = replace(
            metadata, highest=max_ids, highest_release=self.number - 1
        )
        return max_ids

    def publish(self) -> Release:
        """Commit the draft, making all its tables visible to readers atomically."""
        tables = {name: asdict(metadata) for name, metadata in self.tables.items()}
        manifest = json.dumps({"tables": tables, "marks": self.marks}, indent=1)
        try:
            self.warehouse.folder.create_text(_release_file(self.number), manifest)
        except FileExistsError as exc:
            raise ConcurrentReleaseError(
                f"release {self.number} is already published"
            ) from exc
        sync_catalog_views(published := self.warehouse.release(self.number))
        return published

    def _set_parts(self, table: Table, parts: Sequence[TablePart]) -> None:
        self.tables[table.name] = replace(self.stored(table), parts=tuple(parts))

    def _write_parts(
        self, table: Table, df: DataFrame, sliced: bool = False
    ) -> list[TablePart]:
        path = self.new_path(table)
        if table.month_column is None:
            write_table(df, path)
            return [TablePart(path, self.number)]
        with_month_df = df.withColumn("month", _month_partition(table))
        # Rebalancing gives small months one file each and spreads a large month over many tasks.
        write_table(
            with_month_df if sliced else with_month_df.hint("rebalance", "month"),
            path,
            "month",
        )
        return [
            TablePart(f"{path}/{name}", self.number, name.removeprefix("month="))
            for name in Folder(self.spark, path).names()
            if name.startswith("month=")
        ]
