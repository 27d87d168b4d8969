"""Surrogate key generation and global row numbering without a single-partition shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 16


def fill_missing_ids(
    df: DataFrame, id_column: str, max_id: int, hash_columns: Sequence[str]
) -> DataFrame:
    """Replace null ids with unique ids greater than ``max_id``, using one shuffle.

    Rows are hashed into buckets that are numbered independently: with n buckets, bucket i assigns
    offsets i, i + n, i + 2n and so on. Buckets fill evenly, so gaps stay small. The ids depend
    only on the values in ``hash_columns``, so they are deterministic across task retries.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession) * _BUCKETS_PER_PARTITION
    key_hash = xxhash64(*hash_columns)
    # Repartition explicitly: the window's shuffle would include the hash, which doesn't compress.
    bucketed = df.withColumn("_lane", pmod(key_hash, lit(num_buckets))).repartition(
        "_lane"
    )
    window = Window.partitionBy("_lane").orderBy(
        isnotnull(id_column), key_hash, *hash_columns
    )
    row_index = F.row_number().over(window).cast("bigint") - 1
    new_id = row_index * num_buckets + col("_lane") + (max_id + 1)
    return bucketed.withColumn(id_column, coalesce(id_column, new_id)).drop("_lane")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at ``after + 1``.

    Each range partition is sorted and numbered locally, then offset by the row counts of the
    preceding partitions. Range boundaries are sampled, so the partitions are materialized before
    they are counted. Only one count per partition is collected to the driver.
    """
    row_in_partition = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": spark_partition_id(), "_row": row_in_partition}),
        "ranges",
    )
    counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=after + 1
    )
    row_number = expr(f"array({', '.join(map(str, offsets))})[_range] + _row")
    return partitioned.select(row_number.alias(output_column), *df.columns)
