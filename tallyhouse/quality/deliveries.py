"""Source data quality checks: column profiling, unmatched references and source overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    getbit,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.keys import all_not_null
from tallyhouse.model import DIMENSIONS, ORDER_NATURAL_KEY, ORDERS, STAGED, TEXT
from tallyhouse.operators.frames import build_lookup_table, union_by_name
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.systems import SOURCES, Lookup, Source


def find_unmatched_orders(delivery: Delivery) -> DataFrame:
    """Return one row per order row and failed lookup. Staging silently drops these orders."""

    def find_unmatched(source: Source, lookup: Lookup) -> DataFrame:
        lookup_keys = build_lookup_table(delivery.tables[lookup.table], lookup.on)
        orders = delivery.tables[source.orders].join(
            lookup_keys, list(lookup.on), "left_anti"
        )
        return (
            orders.withColumn("null_reference", ~all_not_null(lookup.on))
            .withColumnsRenamed(dict(source.renames))
            .select(
                lit(source.name).alias("source"),
                lit(lookup.subject).alias("missing"),
                "null_reference",
                "order_id",
                *ORDERS.key,
            )
        )

    return union_by_name(
        find_unmatched(source, lookup)
        for source in delivery.sources
        for lookup in source.lookups
    )


def compute_source_overlap(delivery: Delivery) -> DataFrame:
    """Count distinct rows, orders, people and products by the exact set of sources they occur in.

    Sources are encoded as a bitmask, so they are combined before the shuffle even for frequent
    values. Grouping sets compute all five entity types in a single pass over the sources.
    """
    keys = {
        "row": STAGED.columns,
        "order": ORDER_NATURAL_KEY,
        **{dimension.entity: dimension.key for dimension in DIMENSIONS},
    }
    sources = sorted(delivery.sources, key=lambda source: source.name)
    source_rows = union_by_name(
        delivery.rows_of(source).withColumn("bit", lit(1 << index).cast("bigint"))
        for index, source in enumerate(sources)
    )
    # Each grouping set has its own label column, which is null for keys that should be excluded.
    labels = {name: when(all_not_null(key), name) for name, key in keys.items()}
    labels["row"] = lit("row")
    source_masks = (
        source_rows.withColumns(labels)
        .groupingSets(
            [[name, *key] for name, key in keys.items()], *labels, *STAGED.columns
        )
        .agg(bit_or("bit").alias("bits"))
        .select(coalesce(*labels).alias("entity"), "bits")
    )
    source_names = (
        when(getbit("bits", lit(i)) == 1, source.name)
        for i, source in enumerate(sources)
    )
    return (
        source_masks.where(isnotnull("entity"))
        .groupBy("entity", concat_ws(",", *source_names).alias("sources"))
        .agg(count("*").alias("entity_count"))
    )


def profile_columns(delivery: Delivery) -> DataFrame:
    """Compute null and distinct counts, top value frequency and text lengths per source column.

    Each table is scanned once, and the value counts of all columns share a single shuffle.
    """
    columns, unpivoted_dfs = [], []
    for table, df in delivery.tables.items():
        string_values = array(*(col(name).cast(TEXT) for name in table.columns))
        exploded = df.select(posexplode(string_values).alias("index", "value"))
        unpivoted_dfs.append(exploded.withColumn("index", col("index") + len(columns)))
        columns += [
            (table.name, field.name, field.dataType == TEXT) for field in table.fields
        ]

    stats = _column_stats(
        union_by_name(unpivoted_dfs).groupBy("index", "value").count()
    )
    # Start from the declared schema so that columns of empty tables still appear in the profile.
    schema_df = stats.sparkSession.range(0, 1, numPartitions=1).select(
        posexplode(array(*(struct(*map(lit, column_info)) for column_info in columns)))
    )
    schema_df = schema_df.select("pos", "col.*").toDF(
        "index", "table_name", "column_name", "is_text"
    )
    count_columns = ("row_count", "null_count", "distinct_count", "top_value_rows")
    return schema_df.join(stats, "index", "left").select(
        "table_name",
        "column_name",
        *(zeroifnull(name).alias(name) for name in count_columns),
        when(col("is_text"), zeroifnull("empty_count")).alias("empty_count"),
        when(col("is_text"), col("max_length")).alias("max_length"),
    )


def _column_stats(value_counts: DataFrame) -> DataFrame:
    is_not_null = isnotnull("value")
    length = F.length("value")
    row_count = col("count")
    return value_counts.groupBy("index").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(~is_not_null, row_count)).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(when(is_not_null, row_count)).alias("top_value_rows"),
        F.sum(when(length == 0, row_count)).alias("empty_count"),
        F.max(length).alias("max_length"),
    )


def source_unmatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find source orders whose offer, craftsman or customer is missing from a folder's extracts."""
    sources_with_lookups = [source for source in SOURCES if source.lookups]
    return find_unmatched_orders(Delivery.read(spark, folder, sources_with_lookups))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entities shared between a folder's sources and those unique to each source."""
    return compute_source_overlap(Delivery.read(spark, folder))


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of a folder's extracts, which have no enforced constraints."""
    return profile_columns(Delivery.read(spark, folder))
