"""Additive partial aggregates from which a monthly report can be derived exactly.

A single pass over the joined orders aggregates them per owner in three groupings: by month and
category, by month and completion days, and by partner (the order's counterparty). Modes and medians
are derived from these counts. Stored aggregates can therefore be updated incrementally, by adding
new orders and subtracting superseded ones, without rescanning the owner's order history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.dates import completion_days, order_month
from tallyhouse.functions.money import average_price, platform_fee
from tallyhouse.functions.status import STATUS_COUNTS, status_counts
from tallyhouse.model import (
    BIGINT,
    DATE,
    INT,
    MONEY_TOTAL,
    PRODUCTS,
    TEXT,
    TIMESTAMP,
    MergedTable,
    column,
)
from tallyhouse.warehouse.star import Star, stamp_of

BY_CATEGORY = "category"
BY_DAYS = "days"
BY_PARTNER = "partner"
_PRODUCT_DETAILS = ("product_type", "product_price")

SUM_FIELDS = (
    column("count_order", BIGINT),
    column("count_priced", BIGINT, "Orders whose product has a price"),
    column("money", MONEY_TOTAL, "Total of those prices"),
    *(column(name, BIGINT) for name in STATUS_COUNTS),
)
AGGREGATE_FIELDS = (
    column("kind", TEXT, "Whether the row counts by category, by days or by partner"),
    column("month", DATE),
    column("product_type", TEXT),
    column("days", INT, "Days from creation to completion"),
    column("partner_id", BIGINT),
    *SUM_FIELDS,
    column(
        "dimension_stamp",
        TIMESTAMP,
        "Latest stamp of the partners and products counted",
    ),
)


def sum_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``SUM_FIELDS`` over orders joined to products."""
    return [
        count("*").alias("count_order"),
        count("product_price").alias("count_priced"),
        F.sum("product_price").alias("money"),
        *status_counts(),
    ]


def required_dimension_columns(
    partner: MergedTable,
) -> dict[MergedTable, tuple[str, ...]]:
    """Map each dimension ``tally`` joins to the columns it reads besides ids and load timestamps."""
    return {partner: (), PRODUCTS: _PRODUCT_DETAILS}


def tally(
    star: Star, owner_column: str, partner: MergedTable, *, partners_by_month: bool
) -> DataFrame:
    """Compute partial aggregates of the orders. Undated orders are grouped under a null month.

    Amounts, statuses and load timestamps are aggregated by category only; the other two groupings
    just count orders. Most owners have more aggregate rows than orders, so when there is no skew
    the orders are repartitioned by owner up front and the report rows need no further shuffle.
    """
    orders = star.joined(partner, PRODUCTS).select(
        owner_column,
        order_month(),
        completion_days().alias("days"),
        col(partner.id_column).alias("partner_id"),
        greatest(stamp_of(partner), stamp_of(PRODUCTS)).alias("stamp"),
        *(detail_columns := (*_PRODUCT_DETAILS, "order_status")),
    )
    if star.evenly_by == owner_column:
        orders = orders.repartition(owner_column)
    groupings = [BY_CATEGORY, BY_DAYS, BY_PARTNER]
    groupings_by_column = {
        "month": groupings if partners_by_month else [BY_CATEGORY, BY_DAYS],
        "days": [BY_DAYS],
        "partner_id": [BY_PARTNER],
        **dict.fromkeys((*detail_columns, "stamp"), [BY_CATEGORY]),
    }
    masked_columns = {
        name: when(col("way").isin(*map(groupings.index, column_groupings)), col(name))
        for name, column_groupings in groupings_by_column.items()
    }
    # Use stack() because Spark loses track of the input partitioning after grouping sets.
    expanded_df = orders.select("*", expr("stack(3, 0, 1, 2) AS way")).withColumns(
        masked_columns
    )
    grouped = expanded_df.groupBy(
        owner_column, "month", "product_type", "days", "partner_id", "way"
    )
    grouping = lit(groupings)[col("way")].alias("kind")
    return grouped.agg(
        grouping, *sum_aggregates(), F.max("stamp").alias("dimension_stamp")
    ).drop("way")


def compute_net_sums(added_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Compute added minus removed ``SUM_FIELDS`` per group, dropping groups left with no orders."""
    sum_columns = [field.name for field in SUM_FIELDS]
    signed_df = added_df.unionByName(
        removed_df.withColumns({name: -col(name) for name in sum_columns})
    )
    agg_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in SUM_FIELDS
    ]
    if "dimension_stamp" in signed_df.columns:
        agg_exprs.append(F.max("dimension_stamp").alias("dimension_stamp"))
    net_df = signed_df.groupBy(
        signed_df.drop(*sum_columns, "dimension_stamp").columns
    ).agg(*agg_exprs)
    money = when(col("count_priced") > 0, col("money"))
    return net_df.where("count_order > 0").withColumn("money", money)


def compute_monthly_metrics(aggregates_df: DataFrame, owner_column: str) -> DataFrame:
    """Roll up partial aggregates into metrics per owner and month.

    Every aggregate is combined map-side, and the only collected list has one entry per distinct
    completion time, so an owner with a third of all orders costs no more than many small ones.
    All-time partner counts appear under the null month.
    """

    def when_grouping(grouping: str, value: Column) -> Column:
        return when(col("kind") == grouping, value)

    def get_mode(grouping: str, name: str) -> Column:
        """Pick the most ordered value, including null. Ties go to the smallest, nulls last."""
        sort_key = struct(-col("count_order"), isnull(name), name, "count_order")
        return F.min(when_grouping(grouping, sort_key))

    duration_bucket = when(isnotnull("days"), struct("days", "count_order"))
    monthly_df = aggregates_df.groupBy(owner_column, "month").agg(
        *(
            F.sum(when_grouping(BY_CATEGORY, col(field.name)))
            .cast(field.dataType)
            .alias(field.name)
            for field in SUM_FIELDS
        ),
        get_mode(BY_CATEGORY, "product_type").alias("top_category"),
        get_mode(BY_PARTNER, "partner_id").alias("top_partner"),
        count("partner_id").alias("partners"),
        collect_list(duration_bucket).alias("times"),
        F.sum(duration_bucket["count_order"]).alias("count_timed"),
        F.max(when_grouping(BY_CATEGORY, col("dimension_stamp"))).alias(
            "dimension_stamp"
        ),
    )
    metrics = {
        "platform_money": platform_fee(col("money")),
        "avg_price_order": average_price(col("money"), col("count_priced")),
        "median_time_order_completed": _median(col("times"), col("count_timed")),
        "top_product_category": col("top_category.product_type"),
        "category_orders": col("top_category.count_order"),
    }
    return monthly_df.withColumns(metrics)


def _median(histogram: Column, total_count: Column) -> Column:
    """Return the exact median (mean of the two middle values) of a ``days`` histogram."""

    def merge_bucket(acc: Column, bucket: Column) -> Column:
        running_count = acc["seen"] + bucket["count_order"]
        lower = when(2 * acc["seen"] < total_count, bucket["days"]).otherwise(
            acc["lower"]
        )
        upper = when(2 * acc["seen"] <= total_count, bucket["days"]).otherwise(
            acc["upper"]
        )
        return struct(
            running_count.alias("seen"), lower.alias("lower"), upper.alias("upper")
        )

    initial = expr("struct(0L AS seen, int(NULL) AS lower, int(NULL) AS upper)")
    middle_sum = aggregate(
        sort_array(histogram), initial, merge_bucket, lambda x: x["lower"] + x["upper"]
    )
    return (middle_sum / 2).cast("decimal(10,1)")
