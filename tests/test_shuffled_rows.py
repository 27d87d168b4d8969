"""Tests for shuffle volume when the dimension tables are too large to broadcast."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse import scratch
from tallyhouse.model import (
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    STAGED,
    LOAD_TIMESTAMP_COLUMN,
)
from tallyhouse.operators.id_sets import IdBitmap
from tallyhouse.plans.repair import repair_orphans
from tallyhouse.plans.reporting import refresh_report, rewind_report
from tallyhouse.reports.craftsman import CRAFTSMAN_REPORT
from tallyhouse.reports.customer import CUSTOMER_REPORT
from tallyhouse.reports.refresh import rows_with_actions
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.systems import EXTERNAL_SOURCE
from tallyhouse.warehouse import releases
from tests.support import CURRENT_RUN_TIME, values
from tests.test_scale import generate_rows

ROWS, SINCE = 3000, date(2024, 12, 1)


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return the number of records written by each shuffle."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range((children := node.children()).size()):
            yield from iter_shuffle_counts(children.apply(index))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@pytest.fixture
def large_shuffles(configure, monkeypatch):
    """Return a job runner that counts shuffles of over ``ROWS / 2`` records in table writes."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    write_table = scratch.write_table
    shuffle_row_counts = []

    def write_table_spy(df, *args):
        shuffle_row_counts.extend(get_shuffle_row_counts(df))
        write_table(df, *args)

    def count_large_shuffles(job, *args):
        for module in (scratch, releases):
            monkeypatch.setattr(module, "write_table", write_table_spy)
        job(*args)
        return sum(count > ROWS / 2 for count in shuffle_row_counts)

    return count_large_shuffles


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse with one order per customer, where only customer 7 changed recently."""
    draft = warehouse.begin()
    for table in (*DIMENSIONS, ORDERS):
        is_recent = col("customer_id") == 7 if table is CUSTOMERS else lit(False)
        load_time = when(is_recent, datetime(2024, 12, 10)).otherwise(
            datetime(2024, 6, 1)
        )
        df = generate_rows(spark, table, ROWS, hot=False)
        draft.write(
            table, df.withColumn(LOAD_TIMESTAMP_COLUMN, load_time.cast("timestamp_ntz"))
        )
    return draft.publish().warehouse


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_id_bitmap_membership_is_exact_across_bigint_range(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    member_ids = [-(2**63), -64, -1, 0, 31, 63, 63, 64, 2**40, 2**63 - 1]
    non_member_ids = [None, 1 - 2**63, -65, -2, 1, 1, 32, 127, 2**40 + 64]
    source_df, members_df, non_members_df = (
        spark.createDataFrame([(n,) for n in ids], "id bigint")
        for ids in ([*member_ids, None], member_ids, non_member_ids)
    )
    bitmap = IdBitmap.of(
        source_df, "id", lambda words_df: scratch.materialize(words_df, "ids")
    )
    df = members_df.union(non_members_df)
    assert values(bitmap.members(df)) == values(members_df)
    assert values(bitmap.others(df)) == values(non_members_df)
    assert values(bitmap.flagged(df, "held").where("NOT held").drop("held")) == values(
        non_members_df
    )


def test_refresh_limits_shuffles_to_affected_customers(stocked, large_shuffles):
    rewind_report(stocked, SINCE)
    # Three shuffles for the dimensions' load timestamps, and one for product types and prices.
    assert large_shuffles(refresh_report, stocked, CURRENT_RUN_TIME) <= 4
    actions_df = rows_with_actions(stocked.latest(), CUSTOMER_REPORT)
    assert values(actions_df.groupBy("action").count()) == [
        ("kept", ROWS - 1),
        ("updated", 1),
    ]


def test_craftsman_report_rewind_drops_orphans_without_joining_customers(
    stocked, large_shuffles
):
    draft = stocked.begin()
    draft.write(CUSTOMERS, draft.read(CUSTOMERS).where("customer_id != 5"))
    draft.publish()
    # Two shuffles each to join orders to products and craftsmen, and three to number the rows.
    assert large_shuffles(rewind_report, stocked, SINCE, CRAFTSMAN_REPORT) == 7
    craftsman_ids = values(
        stocked.latest().read(CRAFTSMAN_REPORT.table), "craftsman_id"
    )
    assert sorted(craftsman_ids) == [n for n in range(ROWS) if n != 5]


def test_orphan_detection_does_not_shuffle_orders_or_their_ids(stocked, large_shuffles):
    draft = stocked.begin()
    draft.write(CUSTOMERS, draft.read(CUSTOMERS).where("customer_id != 5"))
    draft.publish()
    assert large_shuffles(repair_orphans, stocked, CURRENT_RUN_TIME) == 0
    placeholder_df = stocked.latest().read(CUSTOMERS).where("customer_id = 5")
    assert values(placeholder_df, "customer_name") == ["unknown-5"]


def test_lookup_deduplication_shuffles_only_rows_with_duplicate_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    orders_df, customers_df = (
        generate_rows(spark, table, ROWS, hot=False) for table in (STAGED, CUSTOMERS)
    )
    changed_df = customers_df.where("customer_id = 2").withColumn(
        "customer_address", lit("Elsewhere")
    )
    customers_df = customers_df.union(customers_df.where("customer_id = 1")).union(
        changed_df
    )
    delivery = Delivery(
        dict(zip(EXTERNAL_SOURCE.tables, (orders_df, customers_df))), [EXTERNAL_SOURCE]
    )
    deduplicated = delivery.with_distinct_lookups(
        lambda ids_df: scratch.materialize(ids_df, "ids")
    )
    assert (
        sum(get_shuffle_row_counts(deduplicated.tables[EXTERNAL_SOURCE.tables[1]])) == 4
    )
    assert values(deduplicated.rows()) == values(delivery.rows())
