"""Test the jobs' resource usage: shuffles, output size and data volume per task."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse import session
from tallyhouse.functions.keys import short_row_hash
from tallyhouse.model import CUSTOMERS, DIMENSIONS, ORDERS, STAGED
from tallyhouse.operators.changes import diff_snapshots
from tallyhouse.operators.merge import update_matched
from tallyhouse.operators.numbering import fill_missing_ids
from tallyhouse.plans import erasure
from tallyhouse.plans.candidates import find_conflicting_keys, order_candidates
from tallyhouse.plans.exports import REPORT_EXPORT, export_report
from tallyhouse.plans.load import load_table
from tallyhouse.plans.reporting import build_report
from tallyhouse.quality import coverage
from tallyhouse.reports.craftsman import CRAFTSMAN_REPORT
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT
from tallyhouse.reports.delta import collapse_old_timestamps, touched_owners
from tallyhouse.reports.refresh import with_new_ids, with_stored_ids
from tallyhouse.scratch import materialize
from tallyhouse.warehouse.audit import get_enriched_orders, join_dimensions
from tallyhouse.warehouse.catalog import publish_table
from tallyhouse.warehouse.releases import salted_month_key
from tallyhouse.warehouse.star import Star
from tests.support import (
    CURRENT_RUN_TIME,
    get_final_plan,
    make_df,
    publish_star,
    values,
)
from tests.test_scale import LARGE_SCALE_CONF, generate_rows


@pytest.fixture(scope="module")
def star(spark):
    dimensions = {
        table: generate_rows(spark, table, 3000, hot=False) for table in DIMENSIONS
    }
    return Star(dimensions | {ORDERS: generate_rows(spark, ORDERS, 6000, hot=True)})


@pytest.mark.parametrize("table", [CUSTOMERS, ORDERS])
def test_tables_are_written_with_zstd_compression(star, warehouse, table):
    files = warehouse.begin().write(table, star[table]).inputFiles()
    row_groups = [
        pq.read_metadata(Path(urlparse(file).path)).row_group(0) for file in files
    ]
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"}


def test_stored_id_lookup_does_not_reshuffle_wide_rows(spark, configure):
    configure(LARGE_SCALE_CONF)
    key_schema = "customer_id bigint, report_period string"
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, None), (2, "a")], key_schema)
    stored_df = spark.createDataFrame(
        [(1, "a", 7), (1, "c", 8), (1, None, 9)], f"{key_schema}, id bigint"
    )
    matched_df = with_stored_ids(
        df.repartition("customer_id"), stored_df, CUSTOMER_REPORT
    )
    assert get_final_plan(matched_df).count("Exchange hashpartitioning") == 2
    assert values(matched_df) == values(df.join(stored_df, CUSTOMER_REPORT.key, "left"))


def test_materialized_aggregates_are_shuffled_once(star, configure):
    configure(LARGE_SCALE_CONF)
    aggregates_df = materialize(CUSTOMER_REPORT.tallied(star), "tallies")
    plan = get_final_plan(CUSTOMER_REPORT.screened(star, aggregates_df))
    assert plan.count("Exchange hashpartitioning") == len(
        [aggregates_df, star[CUSTOMERS]]
    )


@pytest.mark.parametrize("report", [CUSTOMER_REPORT, CRAFTSMAN_REPORT])
def test_non_skewed_orders_are_shuffled_by_owner_once(star, configure, report):
    configure(LARGE_SCALE_CONF)
    plan = get_final_plan(report.screened_apart(star, []))
    # The second shuffle on this key is for the owner's dimension table.
    assert plan.count(f"Exchange hashpartitioning({report.owner}") == 2


@pytest.mark.parametrize("report", [CUSTOMER_REPORT, CRAFTSMAN_REPORT])
def test_isolating_hot_keys_preserves_results(spark, odd_folder, monkeypatch, report):
    monkeypatch.setattr("tallyhouse.warehouse.star._BUSY_ORDERS", 1)
    monkeypatch.setattr("tallyhouse.warehouse.star._BUSY_OWNERS", 2)
    edge_case_star = Star.read(spark, odd_folder)
    hot_keys = edge_case_star.busy_owners(report.owner)
    assert len(hot_keys) == 2
    assert values(report.screened_apart(edge_case_star, hot_keys)) == values(
        report.screened(edge_case_star)
    )


def test_hot_key_orders_are_not_shuffled_into_one_task(star, monkeypatch):
    monkeypatch.setattr("tallyhouse.warehouse.star._BUSY_ORDERS", 1000)
    non_skewed_star, skewed_star = star.split(
        "customer_id", star.busy_owners("customer_id")
    )
    assert non_skewed_star[ORDERS].where("customer_id = 0").isEmpty()
    assert skewed_star.evenly_by is None
    assert values(skewed_star[ORDERS]) == values(star[ORDERS].where("customer_id = 0"))


def test_small_tasks_scales_partitions_with_table_size_and_restores_conf(
    spark, star, monkeypatch
):
    orders_df = star[ORDERS]
    original_conf = spark.conf.getAll
    bytes_per_partition = session.estimated_bytes(orders_df) // 20
    monkeypatch.setattr(session, "_FILE_BYTES_PER_PARTITION", bytes_per_partition)
    first_context = session.small_tasks(orders_df)
    second_context = session.small_tasks(orders_df.union(orders_df))
    first_context.__enter__()
    assert ", 20)" in get_final_plan(orders_df.groupBy("order_id").count())
    with second_context:
        first_context.__exit__(None, None, None)
        assert ", 40)" in get_final_plan(orders_df.groupBy("order_id").count())
        assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) == 8 << 20
    assert spark.conf.getAll == original_conf


def test_fact_merge_and_salted_month_partitioning_share_one_shuffle(
    spark, star, configure, monkeypatch
):
    configure(LARGE_SCALE_CONF)
    monkeypatch.setattr("tallyhouse.warehouse.releases._SLICE_ROWS", 1000)
    undated = {"order_created_date": None}
    stored_df = star[ORDERS].union(make_df(spark, ORDERS, {}, {}, undated))
    candidate_rows = (
        {"order_status": None},
        {"product_id": -1},
        undated | {"order_status": "done"},
    )
    candidates_df = make_df(spark, ORDERS, *candidate_rows)
    salted_key = salted_month_key(ORDERS, stored_df.select(*ORDERS.key))
    merged_df = update_matched(
        stored_df, candidates_df, ORDERS, CURRENT_RUN_TIME, partition_by=salted_key
    )
    assert get_final_plan(merged_df).count("Exchange ") == 1
    assert values(merged_df) == values(
        update_matched(stored_df, candidates_df, ORDERS, CURRENT_RUN_TIME)
    )
    assert star[ORDERS].select(salted_key).distinct().count() == 7


@pytest.mark.parametrize("report", [CUSTOMER_REPORT, CRAFTSMAN_REPORT])
def test_prejoined_dimensions_are_reused_by_both_refresh_passes(
    spark, odd_folder, report
):
    edge_case_star = Star.read(spark, odd_folder)
    since = date(2024, 11, 1)
    joined_star = collapse_old_timestamps(edge_case_star, since).attach(
        report.details, lambda df: materialize(df, "joined")
    )
    assert "Join" not in get_final_plan(report.tallied(joined_star))
    assert values(report.tallied(joined_star)) == values(report.tallied(edge_case_star))
    affected_owners = values(touched_owners(edge_case_star, report.owner, since))
    assert (
        affected_owners
        and values(touched_owners(joined_star, report.owner, since)) == affected_owners
    )


@pytest.mark.parametrize("repeated", ["false", "customer_id = 0"])
def test_foreign_key_check_counts_same_orders_as_dimension_join(star, repeated):
    customers_df = star[CUSTOMERS].where("customer_id % 7 != 1")
    incomplete_star = Star(
        {**star.tables, CUSTOMERS: customers_df.union(customers_df.where(repeated))}
    )
    checked_star = incomplete_star.checked(
        CRAFTSMAN_REPORT.details, lambda df: materialize(df, "known")
    )
    actual_df, expected_df = (
        CRAFTSMAN_REPORT.tallied(x).drop("dimension_stamp")
        for x in (checked_star, incomplete_star)
    )
    assert values(actual_df) == values(expected_df)


def test_row_hash_distinguishes_column_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        ("-", ""),
        ("1:a", ""),
        (None, None),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(short_row_hash(["a", "b"])).dropna().distinct().count() == len(
        pairs
    )


def test_conflicting_keys_are_counted_without_prior_deduplication(spark):
    other_customer = {"customer_name": "Other"}
    staged_df = make_df(
        spark,
        STAGED,
        {},
        {},
        other_customer,
        other_customer | {"customer_address": None},
    )
    assert [
        find_conflicting_keys(staged_df, table).count() for table in (CUSTOMERS, ORDERS)
    ] == [1, 1]


def test_surrogate_key_lookup_does_not_shuffle_on_string_columns(
    spark, star, configure
):
    configure(LARGE_SCALE_CONF)
    matched_row = {"product_name": "5", "craftsman_name": "6", "customer_name": "7"}
    unmatched_rows = (matched_row | {"customer_name": name} for name in ("7 ", None))
    resolved_df = order_candidates(
        make_df(spark, STAGED, matched_row, *unmatched_rows), star.tables
    )
    shuffles = [
        line for line in get_final_plan(resolved_df).splitlines() if "Exchange " in line
    ]
    assert shuffles and not any("_name" in line for line in shuffles)
    assert values(resolved_df, "product_id", "craftsman_id", "customer_id") == [
        (5, 6, 7)
    ]


def test_orders_are_enriched_with_product_and_craftsman_in_one_join(
    spark, warehouse, configure
):
    release = publish_star(warehouse)
    configure(LARGE_SCALE_CONF)
    orders_df = make_df(
        spark, ORDERS, {}, {}, {"product_id": None}, {"craftsman_id": 9}
    )
    enriched_df = join_dimensions(orders_df, release)
    joins = [
        line for line in get_final_plan(enriched_df).splitlines() if "Join" in line
    ]
    assert "[offer" in joins[0] and "[customer_id" in joins[1]
    assert values(enriched_df, "product_name", "craftsman_name", "customer_name") == [
        (None, "Maker", "Buyer"),
        ("Mug", None, "Buyer"),
        ("Mug", "Maker", "Buyer"),
        ("Mug", "Maker", "Buyer"),
    ]


def test_id_assignment_keeps_each_owner_in_one_partition(spark, configure):
    configure(LARGE_SCALE_CONF)
    keys = [
        (customer_id, month)
        for customer_id in range(200)
        for month in ("b", None, "a", "b")
    ]
    df = spark.createDataFrame(keys, "customer_id bigint, report_period string")
    with_ids_df = with_new_ids(df, 40, CUSTOMER_REPORT)
    rows = with_ids_df.withColumn("task", spark_partition_id()).collect()
    assert len({(row.customer_id, row.task) for row in rows}) == 200
    null_ids_df = df.withColumn("id", lit(None).cast("bigint"))
    assert values(with_ids_df) == values(
        fill_missing_ids(null_ids_df, "id", 40, CUSTOMER_REPORT.key)
    )


def test_enrichment_skips_unchanged_orders(spark, warehouse):
    previous_release_number = publish_star(
        warehouse, orders=[{}, {"product_id": 2}]
    ).number
    candidates_df = make_df(spark, ORDERS, {}).select(*ORDERS.key, *ORDERS.attributes)
    release = load_table(warehouse, ORDERS, candidates_df, CURRENT_RUN_TIME)
    written_df = get_enriched_orders(
        release, previous_release_number, written_only=True
    )
    assert values(written_df, "order_id", "product_name", "action") == [
        (1, "Mug", "updated")
    ]
    assert not set(written_df.inputFiles()) & set(release.read(ORDERS).inputFiles())


def test_snapshot_diff_filter_and_join_share_one_shuffle(spark, configure):
    configure(LARGE_SCALE_CONF)
    schema = "owner bigint, month string, total int"
    before_df = spark.createDataFrame(
        [(1, "a", 1), (1, "b", None), (1, "c", 3), (2, "a", 4)], schema
    )
    after_df = spark.createDataFrame(
        [(1, "a", None), (1, "b", None), (1, "d", 5)], schema
    )
    diff_df = diff_snapshots(
        before_df, after_df, ["owner", "month"], spark.range(2).toDF("owner")
    )
    shuffles = [
        line for line in get_final_plan(diff_df).splitlines() if "Exchange " in line
    ]
    assert shuffles and not any("month" in line for line in shuffles)
    assert values(diff_df) == [
        (1, "a", None, "updated", "total"),
        (1, "c", 3, "removed", None),
        (1, "d", 5, "added", None),
    ]


def test_export_parallelism_scales_with_report_size(
    spark, warehouse, configure, monkeypatch
):
    publish_star(warehouse, orders=[{}])
    template_df = (
        build_report(warehouse, CURRENT_RUN_TIME).read(REPORT).drop("customer_id")
    )
    report_df = publish_table(
        warehouse, REPORT, spark.range(2000).toDF("customer_id").crossJoin(template_df)
    )
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"})
    monkeypatch.setattr(
        session, "_FILE_BYTES_PER_PARTITION", session.estimated_bytes(report_df) // 20
    )
    assert len(export_report(warehouse).read(REPORT_EXPORT).inputFiles()) == 20


def record_split_sizes(module, monkeypatch):
    """Patch ``module.materialize`` to append the max file split size to the returned list on each call."""
    split_sizes = []

    def materialize_spy(df, label):
        split_sizes.append(
            df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return split_sizes


def test_inactive_customer_scan_uses_small_file_splits(warehouse, monkeypatch):
    publish_star(warehouse, orders=[{"order_status": "done"}])
    split_sizes = record_split_sizes(erasure, monkeypatch)
    assert values(
        erasure.erase_inactive_customers(
            warehouse, CURRENT_RUN_TIME.date(), CURRENT_RUN_TIME
        ),
        "customer_id",
    ) == [1]
    assert split_sizes == [str(8 << 20)]


def test_order_coverage_uses_small_file_splits(warehouse, monkeypatch):
    publish_star(warehouse, orders=[{}, {"product_id": 9}])
    split_sizes = record_split_sizes(coverage, monkeypatch)
    coverage_df = coverage.order_coverage(build_report(warehouse, CURRENT_RUN_TIME))
    assert values(coverage_df) == [("2024-03", 2, 1, 0, 1, 0)]
    assert split_sizes == [str(8 << 20)]
