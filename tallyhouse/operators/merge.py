"""Upsert by natural key: update matched rows, insert unmatched rows and never delete.

The update result is written first. Its matched rows, about as many as the incoming batch has, then
identify which source rows are new, so the target table is read and joined only once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, first, lit, struct, when
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.keys import all_not_null
from tallyhouse.model import LOAD_TIMESTAMP_COLUMN, TEXT, MergedTable, column
from tallyhouse.operators.numbering import fill_missing_ids, with_global_row_number

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def audited_schema(table: MergedTable) -> StructType:
    """Return the table's schema plus the two audit columns added by a merge."""
    previous_type = StructType([table.schema[name] for name in table.attributes])
    return StructType(
        [*table.fields, column("action", TEXT), column("previous", previous_type)]
    )


def update_matched(
    target: DataFrame,
    source: DataFrame,
    table: MergedTable,
    run_time: datetime,
    *,
    restamp_unchanged: bool = True,
    partition_by: Column | None = None,
) -> DataFrame:
    """Return all target rows with updates from matching source rows applied.

    ``source`` holds the table's key and attributes, with at most one row per fully non-null key.
    Each row overwrites the attributes of every matching target row, even with nulls.

    Two audit columns record the outcome for each row: ``action``, and ``previous``, which holds
    the old attributes if the merge changed any.

    ``partition_by`` is an expression over the key columns. If given, the single shuffle that
    co-locates target and source rows also leaves the result partitioned by that expression.
    """
    attributes = struct(*table.attributes)
    incoming = col("incoming")
    is_matched = incoming.isNotNull()
    # Struct comparison treats two null fields as equal.
    is_changed = is_matched & (attributes != incoming)
    assignments = {
        name: when(is_matched, incoming[name]).otherwise(col(name))
        for name in table.attributes
    }
    should_update_timestamp = is_matched if restamp_unchanged else is_changed
    assignments[LOAD_TIMESTAMP_COLUMN] = when(
        should_update_timestamp, timestamp_ntz_literal(run_time)
    ).otherwise(col(LOAD_TIMESTAMP_COLUMN))
    assignments["action"] = when(is_matched, UPDATED).otherwise(KEPT)
    assignments["previous"] = when(is_changed, attributes)
    updates = source.select(*table.key, attributes.alias("incoming"))
    joined = _join_incoming(target, updates, list(table.key), partition_by)
    return joined.withColumns(assignments).select(*table.columns, "action", "previous")


def _join_incoming(
    target: DataFrame,
    updates: DataFrame,
    key_columns: list[str],
    partition_by: Column | None,
) -> DataFrame:
    """Attach the ``incoming`` attributes to each target row by key, or null if there is no match."""
    if partition_by is None:
        return target.join(updates, key_columns, "left")
    # A join requires a shuffle on the full key; a window can reuse a coarser partitioning.
    combined = target.withColumn("is_stored", lit(True)).unionByName(
        updates.where(all_not_null(key_columns)), allowMissingColumns=True
    )
    partitioned = combined.withColumn("place", partition_by).repartition("place")
    incoming = first("incoming", ignorenulls=True).over(
        Window.partitionBy(*key_columns, "place")
    )
    return partitioned.withColumn("incoming", incoming).where("is_stored")


def build_inserts(
    source: DataFrame,
    updated: DataFrame,
    table: MergedTable,
    run_time: datetime,
    last_id: int,
    *,
    gap_free_ids: bool = False,
) -> DataFrame:
    """Return the source rows with no match in ``updated``, with surrogate keys above ``last_id``."""
    # Keys containing nulls bypass the join, where they would all be shuffled to one task.
    has_key = all_not_null(table.key)
    key_columns = list(table.key)
    unmatched = source.where(has_key).join(
        updated.select(key_columns).distinct(), key_columns, "left_anti"
    )
    inserts = _assign_ids(
        unmatched.unionByName(source.where(~has_key)), table, last_id, gap_free_ids
    )
    audit_columns = {
        LOAD_TIMESTAMP_COLUMN: timestamp_ntz_literal(run_time),
        "action": lit(INSERTED),
        "previous": lit(None).cast(updated.schema["previous"].dataType),
    }
    return inserts.withColumns(audit_columns).select(updated.columns)


def _assign_ids(
    df: DataFrame, table: MergedTable, last_id: int, gap_free: bool
) -> DataFrame:
    sort_columns = [*table.key, *(name for name in df.columns if name not in table.key)]
    if gap_free:
        return with_global_row_number(df, sort_columns, table.id_column, last_id)
    with_null_ids = df.withColumn(table.id_column, lit(None).cast("bigint"))
    return fill_missing_ids(with_null_ids, table.id_column, last_id, sort_columns)
