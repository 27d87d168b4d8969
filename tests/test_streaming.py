"""Tests for streaming queries restarted between deliveries and after mid-batch failures."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.model import CUSTOMERS, DIMENSIONS, ORDER_NATURAL_KEY, ORDERS, PRODUCTS
from tallyhouse.plans.load import load
from tallyhouse.plans.reporting import build_report
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.systems import EXTERNAL_SOURCE, SOURCES, WIDE_SOURCE
from tallyhouse.streaming import loading, reporting, staging
from tallyhouse.streaming.batches import read_stream
from tallyhouse.warehouse.audit import get_enriched_orders
from tallyhouse.warehouse.catalog import publish_table, create_trial_warehouse
from tallyhouse.warehouse.releases import Draft
from tests.support import (
    CURRENT_RUN_TIME,
    make_arrow_table,
    make_delivery,
    make_df,
    write_landing_file,
    publish_star,
    values,
)

APRIL, MAY = date(2024, 4, 1), date(2024, 5, 1)


def test_streaming_staging_matches_batch_staging(
    spark, warehouse, odd_rows, odd_folder, tmp_path
):
    for batch_slice in (slice(0, 80), slice(60, None)):
        for source in SOURCES:
            write_landing_file(
                tmp_path, source.orders, *odd_rows[source.orders][batch_slice]
            )
        delivery = staging.read_streaming_delivery(spark, tmp_path, odd_folder)
        staging.start_staging(delivery, warehouse).awaitTermination()
    expected_df = Delivery.read(spark, odd_folder).staged()
    assert values(staging.read_staged_orders(warehouse.latest())) == values(expected_df)


def test_stream_join_matches_orders_and_customers_in_any_arrival_order(
    spark, warehouse, tmp_path
):
    def join_batch(orders, customers):
        for table, rows in zip(EXTERNAL_SOURCE.tables, (orders, customers)):
            write_landing_file(tmp_path, table, *rows)
        streams = (
            read_stream(spark, tmp_path, table) for table in EXTERNAL_SOURCE.tables
        )
        staging.start_pairing(*streams, warehouse).awaitTermination()
        return values(
            warehouse.latest().read(staging.JOINED_EXTERNAL_ORDERS),
            "order_id",
            "customer_address",
        )

    null_key_row = {"customer_id": None}
    late_customer = {"customer_address": "home"}
    early_customer = {"customer_id": 2, "customer_address": "early"}
    assert join_batch([{}, null_key_row], [early_customer, null_key_row]) == []
    assert join_batch([{"order_id": 2, "customer_id": 2}], [late_customer]) == [
        (1, "home"),
        (2, "early"),
    ]
    joined_rows = join_batch([{}], [late_customer, {"customer_address": "moved"}])
    assert joined_rows == [(1, "home"), (1, "moved"), (2, "early")]


def test_streaming_upsert_ignores_stale_rows_and_preserves_ids(
    spark, warehouse, tmp_path
):
    def load_customers(*rows):
        write_landing_file(tmp_path, WIDE_SOURCE.orders, *rows)
        stream = read_stream(spark, tmp_path, WIDE_SOURCE.orders)
        loading.start_load(
            stream, warehouse, [CUSTOMERS], state_partitions=2
        ).awaitTermination()
        return values(
            warehouse.latest().read(CUSTOMERS), "customer_id", "customer_address"
        )

    ((customer_id, _),) = load_customers(
        {"order_created_date": APRIL, "customer_address": "April"}
    )
    after_late_row = load_customers(
        {"customer_address": "March"}, {"customer_email": None}
    )
    assert after_late_row == [(customer_id, "April")]
    after_newer_row = load_customers(
        {"order_created_date": MAY, "customer_address": None}
    )
    assert after_newer_row == [(customer_id, None)]


def test_streaming_load_matches_batch_load(spark, odd_rows, odd_folder, tmp_path):
    rows = odd_rows[WIDE_SOURCE.orders]
    streaming_warehouse = create_trial_warehouse(spark, odd_folder)
    for batch in (rows[60:], rows[:70]):
        write_landing_file(tmp_path, WIDE_SOURCE.orders, *batch)
        stream = read_stream(spark, tmp_path, WIDE_SOURCE.orders)
        loading.start_load(
            stream, streaming_warehouse, clock=lambda: CURRENT_RUN_TIME
        ).awaitTermination()

    non_null_key_rows = [
        row for row in rows if all(row[name] is not None for name in ORDER_NATURAL_KEY)
    ]
    batch_release = load(
        create_trial_warehouse(spark, odd_folder),
        make_delivery(spark, *non_null_key_rows),
        CURRENT_RUN_TIME,
    )
    actual_df = get_enriched_orders(streaming_warehouse.latest(), since=1).drop(
        "order_id"
    )
    assert values(actual_df) == values(
        get_enriched_orders(batch_release).drop("order_id")
    )


def test_streaming_report_matches_full_build_and_preserves_ids(
    spark, odd_rows, odd_folder, tmp_path
):
    warehouse = create_trial_warehouse(spark, odd_folder, *DIMENSIONS)
    id_maps = []
    for batch in (odd_rows[ORDERS][::2], odd_rows[ORDERS][1::2]):
        write_landing_file(tmp_path, ORDERS, *batch)
        reporting.start_report(
            read_stream(spark, tmp_path, ORDERS), warehouse
        ).awaitTermination()
        rows = values(warehouse.latest().read(REPORT), *CUSTOMER_REPORT.key, "id")
        id_maps.append({row[:2]: row[2] for row in rows})

    batch_release = build_report(
        create_trial_warehouse(spark, odd_folder), CURRENT_RUN_TIME
    )
    for table in (REPORT, CUSTOMER_REPORT.rejected):
        actual_df = warehouse.latest().read(table)
        assert values(actual_df.drop("id")) == values(
            batch_release.read(table).drop("id")
        )
    common_keys = id_maps[0].keys() & id_maps[1].keys()
    assert common_keys and all(
        id_maps[0][key] == id_maps[1][key] for key in common_keys
    )


def test_report_aggregates_incrementally_until_another_job_updates_star_tables(
    spark, warehouse, tmp_path
):
    aggregated_order_ids = set()

    def aggregate_spy(star):
        aggregated_order_ids.update(values(star[ORDERS], "order_id"))
        return CUSTOMER_REPORT.tally(star)

    def process_order(order_id):
        aggregated_order_ids.clear()
        write_landing_file(tmp_path, ORDERS, {"order_id": order_id})
        stream = read_stream(spark, tmp_path, ORDERS)
        report = CUSTOMER_REPORT
        query = reporting.start_report(
            stream, warehouse, replace(report, tally=aggregate_spy)
        )
        query.awaitTermination()
        return (
            values(warehouse.latest().read(REPORT), "customer_money"),
            aggregated_order_ids,
        )

    publish_star(warehouse, orders=[{}])
    assert process_order(2) == ([200], {1, 2})
    assert process_order(3) == ([300], {3})
    publish_table(
        warehouse, PRODUCTS, make_df(spark, PRODUCTS, {"product_price": Decimal(1)})
    )
    assert process_order(4) == ([4], {1, 2, 3, 4})


def test_redelivered_order_is_counted_once_using_latest_version(
    spark, warehouse, tmp_path
):
    completed_order = {"order_status": "done", "order_completion_date": APRIL}
    updated_order = {
        "order_id": 2,
        "order_created_date": MAY,
        "load_dttm": CURRENT_RUN_TIME,
    }
    publish_star(warehouse, customers=[{}, {}])
    for rows in (
        [{}, {}, {"order_id": 2, "customer_id": 2}],
        [completed_order, updated_order],
        [{}],
    ):
        write_landing_file(tmp_path, ORDERS, *rows)
    for start_query in (reporting.start_report, reporting.start_daily_totals):
        start_query(
            read_stream(spark, tmp_path, ORDERS, files_per_batch=1), warehouse
        ).awaitTermination()

    release = warehouse.latest()
    metrics = ("count_order", "customer_money", "count_order_done")
    assert values(release.read(ORDERS), "order_id", "order_status") == [
        (1, "done"),
        (2, "created"),
    ]
    assert values(release.read(REPORT), *CUSTOMER_REPORT.key, *metrics) == [
        (1, "2024-03", 1, 100, 1),
        (1, "2024-05", 1, 100, 0),
    ]
    assert values(release.read(reporting.DAILY_TOTALS), *metrics) == [
        (1, 100, 0),
        (1, 100, 1),
    ]


def test_streaming_load_reuses_unmatched_parts_and_omits_text_from_order_state(
    spark, warehouse, tmp_path
):
    before = publish_star(warehouse)
    write_landing_file(tmp_path, WIDE_SOURCE.orders, {"customer_name": "Newcomer"})
    stream = read_stream(spark, tmp_path, WIDE_SOURCE.orders)
    loading.start_load(stream, warehouse, state_partitions=2).awaitTermination()

    after = warehouse.latest()
    assert set(before.stored(CUSTOMERS).parts) < set(after.stored(CUSTOMERS).parts)
    assert not set(before.stored(PRODUCTS).parts) & set(after.stored(PRODUCTS).parts)
    (checkpoint_name,) = warehouse.folder.names("streams")
    state_df = spark.read.format("statestore").load(
        f"{warehouse.folder.location}/streams/{checkpoint_name}"
    )
    (order_state,) = state_df.where("key.table = 'f_order'").collect()
    assert not any(
        text in str(order_state) for text in ("Blue mug", "Newcomer", "Maker")
    )


def test_batch_fails_on_missing_column_until_file_is_fixed(spark, warehouse, tmp_path):
    def start_query():
        stream = read_stream(spark, tmp_path, WIDE_SOURCE.orders)
        return loading.start_load(stream, warehouse, [CUSTOMERS], state_partitions=2)

    write_landing_file(tmp_path, WIDE_SOURCE.orders, {})
    invalid_file = write_landing_file(
        tmp_path,
        WIDE_SOURCE.orders,
        {"customer_name": "Other"},
        without=["customer_email"],
    )
    with pytest.raises(
        StreamingQueryException, match="1.parquet: customer_email is missing"
    ):
        start_query().awaitTermination()
    assert warehouse.latest().number == 0

    pq.write_table(
        make_arrow_table(WIDE_SOURCE.orders, [{"customer_name": "Other"}]), invalid_file
    )
    start_query().awaitTermination()
    assert values(warehouse.latest().read(CUSTOMERS), "customer_name") == [
        "Buyer",
        "Other",
    ]


def crash_once(monkeypatch, start_query, after_publishing):
    """Run a streaming query and inject a failure just before or after it publishes a batch."""
    original_publish = Draft.publish

    def publish_with_failure(draft):
        if after_publishing:
            original_publish(draft)
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", publish_with_failure)
        start_query().awaitTermination()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_daily_totals_count_interrupted_batch_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, after_publishing
):
    def start_query():
        return reporting.start_daily_totals(
            read_stream(spark, tmp_path, ORDERS), warehouse
        )

    publish_star(warehouse, products=[{"product_price": Decimal(14)}])
    invalid_orders = (
        {"order_id": 2, "order_created_date": None},
        {"order_id": 3, "product_id": 404},
    )
    write_landing_file(tmp_path, ORDERS, {}, *invalid_orders)
    crash_once(monkeypatch, start_query, after_publishing)
    write_landing_file(tmp_path, ORDERS, {"order_id": 4, "order_status": None})
    for _ in range(2):
        start_query().awaitTermination()

    totals = values(warehouse.latest().read(reporting.DAILY_TOTALS))
    assert totals == [(date(2024, 3, 5), 2, 28, 3, 1, 0, 0, 0, 1)]


def test_deduplication_state_recovers_from_crash_between_publish_and_checkpoint(
    spark, warehouse, tmp_path, monkeypatch
):
    def start_query():
        stream = read_stream(spark, tmp_path, WIDE_SOURCE.orders)
        return loading.start_load(stream, warehouse, [CUSTOMERS], state_partitions=2)

    write_landing_file(
        tmp_path,
        WIDE_SOURCE.orders,
        {"order_created_date": APRIL, "customer_address": "April"},
    )
    crash_once(monkeypatch, start_query, after_publishing=True)
    start_query().awaitTermination()
    write_landing_file(tmp_path, WIDE_SOURCE.orders, {"customer_address": "March"})
    start_query().awaitTermination()

    assert warehouse.latest().number == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert values(warehouse.latest().read(CUSTOMERS), "customer_address") == ["April"]
