"""Tests for cluster-scale behavior: skew handling, query plans and recovery from shuffle loss."""

import re
import threading
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tallyhouse.analytics.revenue import revenue_totals
from tallyhouse.model import CUSTOMERS, DIMENSIONS, ORDERS, STAGED, STAR_TABLES
from tallyhouse.operators.merge import build_inserts, update_matched
from tallyhouse.plans.candidates import dimension_candidates, order_candidates
from tallyhouse.plans.run import run
from tallyhouse.reports.craftsman import CRAFTSMAN_REPORT
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT, strongest_months
from tallyhouse.reports.delta import touched_owners
from tallyhouse.scratch import materialize
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.systems import EXTERNAL_SOURCE
from tallyhouse.warehouse.catalog import create_trial_warehouse
from tallyhouse.warehouse.star import Star
from tests.support import CURRENT_RUN_TIME, get_final_plan, make_df, values

# Lower the thresholds so Spark plans the small test tables as it would large ones on a cluster.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def generate_rows(spark, table, num_rows, hot):
    """Generate rows with many dimension keys; if ``hot``, a third belong to customer 0."""
    range_df = spark.range(0, num_rows, numPartitions=8)
    defaults = make_df(spark, table, {}).first().asDict()
    columns = {
        field.name: lit(defaults[field.name]).cast(field.dataType)
        for field in table.fields
    }
    for seed, dimension in enumerate(DIMENSIONS):
        id_col = pmod(xxhash64("id", lit(seed)), lit(3000)) if hot else col("id")
        if hot and dimension is CUSTOMERS:
            id_col = when(col("id") % 3 == 0, 0).otherwise(id_col)
        columns |= {
            dimension.id_column: id_col,
            dimension.key[0]: id_col.cast("string"),
        }
    df = range_df.withColumns(columns | {"order_id": col("id")})
    return materialize(df.select(table.columns), table.name)


@pytest.fixture(scope="module")
def star(spark):
    dimensions = {
        table: generate_rows(spark, table, 3000, hot=False) for table in DIMENSIONS
    }
    return Star(dimensions | {ORDERS: generate_rows(spark, ORDERS, 60_000, hot=True)})


@pytest.fixture(scope="module")
def staged(spark):
    return generate_rows(spark, STAGED, 60_000, hot=True)


JOBS = {
    "staging": lambda star, staged: Delivery(
        dict(zip(EXTERNAL_SOURCE.tables, (staged, star[CUSTOMERS]))), [EXTERNAL_SOURCE]
    ).staged(),
    "id lookup": lambda star, staged: order_candidates(staged, star.tables),
    "flat orders": lambda star, _: star.flat_orders(),
    "craftsman report": lambda star, _: CRAFTSMAN_REPORT.screened(star),
    "touched craftsmen": lambda star, _: touched_owners(
        star, "craftsman_id", date(2020, 1, 1)
    ),
}

PER_CUSTOMER_JOBS = {
    "customer report": CUSTOMER_REPORT.screened,
    "touched customers": lambda star: touched_owners(
        star, "customer_id", date(2020, 1, 1)
    ),
    "revenue": revenue_totals,
}


@pytest.mark.parametrize("job", JOBS)
def test_hot_customer_key_triggers_skew_join(star, staged, configure, job):
    configure(LARGE_SCALE_CONF)
    assert "SortMergeJoin(skew=true) [customer_" in get_final_plan(
        JOBS[job](star, staged)
    )


@pytest.mark.parametrize("job", PER_CUSTOMER_JOBS)
def test_orders_are_aggregated_before_shuffle_by_customer(star, configure, job):
    configure(LARGE_SCALE_CONF)
    lines = get_final_plan(PER_CUSTOMER_JOBS[job](star)).splitlines()
    shuffle_indices = [
        i
        for i, line in enumerate(lines)
        if "Exchange hashpartitioning(customer" in line
    ]
    assert shuffle_indices
    for index in shuffle_indices:
        upstream_node = next(
            line for line in lines[index:] if re.search("Aggregate|Join|Scan", line)
        )
        assert "Aggregate" in upstream_node or re.search(
            r"Scan parquet \[customer_id", upstream_node
        )


def test_report_avoids_expensive_operators_and_prunes_columns(star, configure):
    configure(LARGE_SCALE_CONF)
    plan = get_final_plan(CUSTOMER_REPORT.screened(star))
    for forbidden in (
        "Python",
        "SinglePartition",
        "Broadcast",
        "Cartesian",
        "product_description",
    ):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "report", [CUSTOMER_REPORT.screened, CRAFTSMAN_REPORT.screened, strongest_months]
)
def test_report_scans_fact_table_once(star, configure, report):
    configure(LARGE_SCALE_CONF)
    plan = get_final_plan(report(star))
    assert len(re.findall(r"Scan parquet \[[^]]*order_created_date", plan)) == 1
    assert "ReusedExchange" not in plan


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("20k", 0), ("-1", 2)])
def test_merge_joins_target_fact_table_once(
    spark, star, configure, broadcast_limit, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    source_df = star[ORDERS].where("order_id < 5").union(make_df(spark, ORDERS, {}))
    candidates_df = materialize(
        source_df.select(*ORDERS.key, *ORDERS.attributes), "few"
    )
    existing_df = update_matched(star[ORDERS], candidates_df, ORDERS, CURRENT_RUN_TIME)
    assert get_final_plan(existing_df).count("Exchange hashpartitioning") == shuffles

    updated_df = materialize(existing_df, "former").where("action = 'updated'")
    inserts_df = build_inserts(
        candidates_df, updated_df, ORDERS, CURRENT_RUN_TIME, 60_000
    )
    assert inserts_df.count() == 1 and not set(inserts_df.inputFiles()) & set(
        star[ORDERS].inputFiles()
    )


def test_dimension_candidates_start_with_hash_aggregate(staged):
    plan = get_final_plan(dimension_candidates(staged, CUSTOMERS))
    assert re.findall(r"Sort\b|\w+Aggregate", plan)[-1] == "HashAggregate"


@contextmanager
def losing_shuffle_output(spark, times, every_seconds):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def remove_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    fault_injector = threading.Thread(target=remove_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def test_run_publishes_same_tables_despite_repeated_shuffle_loss(spark, odd_folder):
    def run_pipeline():
        return run(
            create_trial_warehouse(spark, odd_folder),
            Delivery.read(spark, odd_folder),
            CURRENT_RUN_TIME,
        )

    expected = run_pipeline()
    with losing_shuffle_output(spark, times=30, every_seconds=0.4):
        actual = run_pipeline()
    for table in (*STAR_TABLES, REPORT):
        assert values(actual.read(table)) == values(expected.read(table))
