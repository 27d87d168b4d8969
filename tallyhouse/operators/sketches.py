"""Heavy hitter detection using mergeable sketches whose size is independent of key cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

_MERGE_TASKS = 256


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's values that occur in at least a ``min_support`` fraction of rows.

    There are no false negatives, no value below half of ``min_support`` is returned, and the error
    in ``estimated_rows`` is less than ``min_support * total_rows / 4``. All columns must have the
    same type. The input is scanned once, and sketches are merged in two levels so that no task
    receives one from every file.
    """
    # A sketch with n counters has a maximum error of 3.5 / n of the row count.
    max_items_tracked = lit(math.ceil(30 / min_support))
    top_k = lit(math.ceil(2 / min_support))
    sketches = (
        call_function("approx_top_k_accumulate", col(name), max_items_tracked).alias(
            name
        )
        for name in columns
    )
    merged = (
        df.withColumn("_merger", pmod(spark_partition_id(), lit(_MERGE_TASKS)))
        .groupBy("_merger")
        .agg(count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(columns), "column", "sketch")
        .groupBy("column")
        .agg(
            F.sum("_rows").alias("total_rows"),
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    items = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    estimates = merged.select(
        "column", items.alias("value", "estimated_rows"), "total_rows"
    )
    return estimates.where(
        col("estimated_rows") >= col("total_rows") * (0.75 * min_support)
    )
