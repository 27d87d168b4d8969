"""Catalog views that let any session query the current rows of published tables.

Each is a persistent view over the folders in the latest release, with the table's comments.
Sessions cache file listings for tables but not views, so readers see new releases without a
refresh. The views are replaced individually just after a release is published: readers that need
a consistent snapshot of several tables should open the release directly.
"""

from __future__ import annotations

from collections import defaultdict
from typing import TYPE_CHECKING

from pyspark.sql.types import StructType

from tallyhouse.session import map_concurrently

if TYPE_CHECKING:
    from tallyhouse.warehouse.releases import Release, TableMetadata

# Key in ``Release.marks`` that lists the registered tables of each namespace.
CATALOG_NAMES_KEY = "names"


def sync_catalog_views(release: Release) -> None:
    """Point all of the warehouse's catalog views at this release's tables."""
    statements = [
        _view_ddl(f"{namespace}.`{name}`", release.stored(name))
        for namespace, table_names in release.marks.get(CATALOG_NAMES_KEY, {}).items()
        for name in table_names
        if name in release.tables
    ]
    map_concurrently(release.spark, release.spark.sql, statements)


def quote_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _view_ddl(view_name: str, metadata: TableMetadata) -> str:
    schema = StructType.fromJson(metadata.schema)
    folders_by_parent = defaultdict(list)
    for part in metadata.parts:
        parent, _, folder = part.path.replace("`", "``").rpartition("/")
        folders_by_parent[parent].append(folder)
    columns = ", ".join(f"`{field.name}`" for field in schema)
    null_columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`" for f in schema
    )
    scans = [
        f"SELECT {columns} FROM parquet.`{parent}/{{{','.join(folders)}}}`"
        for parent, folders in folders_by_parent.items()
    ]
    query = " UNION ALL ".join(scans) or f"SELECT {null_columns} WHERE false"
    column_defs = (
        f"`{f.name}` COMMENT {quote_sql_literal(f.metadata.get('comment', ''))}"
        for f in schema
    )
    header = f"{view_name} ({', '.join(column_defs)}) COMMENT {quote_sql_literal(metadata.comment)}"
    return f"CREATE OR REPLACE VIEW {header} AS {query}"
