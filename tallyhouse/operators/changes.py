"""Change detection: snapshot diffs and SCD Type 2 validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    lag,
    lead,
    row_number,
    struct,
    when,
)


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    key_columns: Sequence[str],
    key_filter: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that differ between two snapshots of a table with a unique, non-null key.

    ``change`` is ``added``, ``removed`` or ``updated``. Removed rows carry their old values and the
    rest their new values. ``changed_columns`` lists the columns that differ in an updated row.

    ``key_filter`` restricts the diff to the given values of some key columns and must not contain
    duplicates. A single shuffle of the snapshots serves both the filter and the row matching.
    """
    value_columns = [name for name in after.columns if name not in key_columns]
    old, new = col("old"), col("new")
    combined = before.select(
        *key_columns, struct(*value_columns).alias("old")
    ).unionByName(
        after.select(*key_columns, struct(*value_columns).alias("new")),
        allowMissingColumns=True,
    )
    if key_filter is not None:
        # A semi join would be pushed below the union, which would then be shuffled again.
        combined = combined.join(key_filter, key_filter.columns)
    grouped = combined.groupBy(*key_columns).agg(
        *(collect_list(side).alias(side) for side in ("old", "new"))
    )
    paired = grouped.withColumn("old", explode_outer(old)).withColumn(
        "new", explode_outer(new)
    )
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in sorted(value_columns)
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("updated")
    )
    changes = paired.where(~old.eqNullSafe(new)).select(
        *key_columns,
        coalesce(new, old).alias("row"),
        change_type.alias("change"),
        when(change_type == "updated", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
    return changes.select(*key_columns, "row.*", "change", "changed_columns")


def build_validity_periods(
    df: DataFrame, key_columns: Sequence[str], date_column: str, value_column: str
) -> DataFrame:
    """Collapse dated observations into numbered versions with ``valid_from`` and ``valid_to``.

    Each day takes its maximum value. Successive days with equal values (compared null-safely) form
    one version; ``valid_to`` is exclusive and null for the current version. Observations are first
    aggregated to one per day, so the number of days bounds the size of each window partition.
    """
    daily = df.groupBy(*key_columns, col(date_column).alias("valid_from")).agg(
        F.max(value_column).alias(value_column)
    )
    window = Window.partitionBy(*key_columns).orderBy("valid_from")
    value_struct = struct(value_column)
    flagged = daily.withColumn(
        "starts", ~value_struct.eqNullSafe(lag(value_struct).over(window))
    )
    return flagged.where("starts").select(
        *key_columns,
        row_number().over(window).alias("version"),
        value_column,
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )
