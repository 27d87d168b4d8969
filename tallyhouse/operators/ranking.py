"""Mode, top N and exact quantiles per group. Mode and quantiles are computed from value counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, row_number, struct, when


def mode_with_counts(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's most frequent value along with its frequency counts.

    Null counts as a value but loses ties; other ties go to the smallest value. ``winner_rows`` is
    the mode's frequency, ``tied_values`` the number of values with that frequency, and
    ``group_rows`` the size of the group.
    """
    value_counts = df.groupBy(*group_by, value_column).agg(
        count("*").alias("winner_rows")
    )
    by_frequency = value_counts.groupBy(*group_by, "winner_rows").agg(
        F.min(value_column).alias(value_column), count("*").alias("tied_values")
    )
    summary = by_frequency.groupBy(*group_by).agg(
        F.max(struct("winner_rows", value_column, "tied_values")).alias("top"),
        F.sum(col("winner_rows") * col("tied_values")).alias("group_rows"),
    )
    return summary.select(*group_by, "top.*", "group_rows")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit within each task before the shuffle, so large groups don't cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Decimal],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of an integer column for each group.

    Each group is aggregated to a histogram before sorting, so the cost scales with the number of
    distinct values rather than the group size. ``group_rows`` counts all rows in the group and
    ``valued_rows`` those with a non-null value. Nulls are excluded from the quantiles.
    """
    histogram = df.groupBy(*group_by, value_column).agg(
        count("*").alias("group_rows"), count(value_column).alias("valued_rows")
    )
    group_window = Window.partitionBy(*group_by)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("valued_rows").over(group_window.orderBy(value_column)),
            "last_index": F.sum("valued_rows").over(group_window) - 1,
        }
    )

    def interpolate_quantile(probability: Decimal) -> Column:
        index = col("last_index") * probability
        lower, upper = (
            F.min(when(col("reached") > bound, col(value_column)))
            for bound in (floor(index), ceil(index))
        )
        return lower + (upper - lower) * F.max(index - floor(index))

    return cumulative.groupBy(*group_by).agg(
        F.sum("group_rows").alias("group_rows"),
        F.sum("valued_rows").alias("valued_rows"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )
