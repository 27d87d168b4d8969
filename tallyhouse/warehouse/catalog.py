"""Import, publish, restore, register and inspect warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from tallyhouse.files import Folder
from tallyhouse.model import STAR_TABLES, Table
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.parquet import read_tables, table_path
from tallyhouse.warehouse.names import CATALOG_NAMES_KEY, quote_sql_literal
from tallyhouse.warehouse.releases import Release, Warehouse


def import_tables_in_place(
    warehouse: Warehouse, folder: str, *tables: Table
) -> Release:
    """Publish a folder's tables in place, defaulting to the four star schema tables.

    No data is copied and later jobs write elsewhere, so the source folder is never modified.
    """
    folder = Folder(warehouse.spark, folder).location
    draft = warehouse.begin()
    for table in read_tables(warehouse.spark, folder, tables or STAR_TABLES):
        draft.attach(table, table_path(folder, table))
    return draft.publish()


def create_trial_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with a folder's tables, for a dry run of a job."""
    return import_tables_in_place(Warehouse.scratch(spark), folder, *tables).warehouse


def publish_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite one table with ``df`` and return the published rows."""
    draft = warehouse.begin()
    draft.write(table, df)
    return draft.publish().read(table)


def restore(warehouse: Warehouse, release_number: int) -> Release:
    """Roll back by republishing an earlier release's tables. No data is copied.

    Streams are not rewound: batches published since that release are not replayed.
    """
    target = warehouse.release(release_number)
    draft = warehouse.begin()
    draft.tables, draft.marks = target.tables, target.marks | {
        CATALOG_NAMES_KEY: draft.marks.get(CATALOG_NAMES_KEY, {})
    }
    return draft.publish()


def register_catalog_tables(
    warehouse: Warehouse, namespace: str, *tables: Table
) -> Release:
    """Register tables and their comments in a catalog namespace, synced on every publish.

    A table that doesn't exist yet is registered when it is first published.
    """
    location_literal = quote_sql_literal(
        f"{warehouse.folder.location}/namespaces/{namespace}"
    )
    warehouse.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location_literal}"
    )
    draft = warehouse.begin()
    draft.marks[CATALOG_NAMES_KEY] = draft.marks.get(CATALOG_NAMES_KEY, {}) | {
        namespace: [table.name for table in tables]
    }
    return draft.publish()


def register_views(release: Release) -> None:
    """Register each table of a release as a temporary view for ``spark.sql``."""
    for name in release.tables:
        release.read(name).createOrReplaceTempView(name)


def describe_tables(release: Release, *table_names: str) -> DataFrame:
    """Return one row of release metadata per column of the given tables (default: all)."""
    return union_by_name(
        _describe_table(release, name) for name in table_names or sorted(release.tables)
    )


def _describe_table(release: Release, table_name: str) -> DataFrame:
    metadata = release.stored(table_name)
    column_structs = [
        struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(not field.nullable).alias("required"),
            lit(field.name == metadata.id_column).alias("is_key"),
            lit(field.metadata.get("comment", "")).alias("comment"),
        )
        for position, field in enumerate(StructType.fromJson(metadata.schema), start=1)
    ]
    row_count_df = release.read(table_name).agg(count("*").alias("row_count"))
    return row_count_df.select(
        lit(table_name).alias("table_name"), inline(array(*column_structs)), "row_count"
    )


def find_unused_folders(warehouse: Warehouse, keep_releases: int = 7) -> list[str]:
    """List table folders that no retained release references, for a retention job to delete.

    Folders of the next, unpublished release are excluded: a running job may be writing them.
    """
    if keep_releases < 1:
        raise ValueError("the latest release must be kept")
    folder = warehouse.folder
    latest_number = warehouse.latest().number
    referenced_paths = {
        path
        for number in range(latest_number, max(latest_number - keep_releases, 0), -1)
        for metadata in warehouse.release(number).tables.values()
        for part in metadata.parts
        for path in (part.path, part.path.rpartition("/")[0])
    }
    candidate_paths = [
        f"{folder.location}/tables/{table}/{name}"
        for table in (folder.names("tables") if folder.has("tables") else [])
        for name in folder.names(f"tables/{table}")
        if int(name.partition("-")[0]) <= latest_number
    ]
    return [path for path in candidate_paths if path not in referenced_paths]
