"""Tests for the incremental report refresh and its load-date (watermark) log."""

from datetime import date, datetime

import pytest

from tallyhouse.model import ORDERS
from tallyhouse.plans.reporting import (
    build_report,
    refresh_report,
    reset_report,
    rewind_report,
)
from tallyhouse.quality.coverage import order_coverage
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT
from tallyhouse.reports.delta import changed_orders, is_changed, filter_changed_orders
from tallyhouse.reports.load_dates import INITIAL_LOAD_DATE, get_last_load_date
from tallyhouse.reports.refresh import get_changed_rows, rows_with_actions
from tallyhouse.warehouse.catalog import describe_tables, create_trial_warehouse
from tallyhouse.warehouse.star import Star
from tests.support import (
    NEXT_RUN_TIME,
    CURRENT_RUN_TIME,
    publish_star,
    make_star,
    values,
)

SINCE = date(2024, 12, 9)
MIDNIGHT = datetime(2024, 12, 9)
LATER = datetime(2024, 12, 20, 14)
APRIL = date(2024, 4, 1)
LOG = CUSTOMER_REPORT.log
REJECTED = CUSTOMER_REPORT.rejected


def test_only_load_timestamps_after_midnight_count_as_changes(spark):
    star = make_star(
        spark,
        products=[{"load_dttm": MIDNIGHT}, {"load_dttm": LATER}],
        orders=[
            {"load_dttm": MIDNIGHT},
            {"load_dttm": MIDNIGHT.replace(microsecond=1)},
            {"product_id": 2},
            {"product_id": 2, "craftsman_id": 404},
        ],
    )
    assert values(changed_orders(star, SINCE), "order_id") == [2, 3]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_prefiltering_fact_table_matches_filtering_after_join(
    spark, sample_folder, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    star = Star.read(spark, sample_folder)
    assert values(changed_orders(star, SINCE), *ORDERS.columns[:-1]) == values(
        star.joined().where(is_changed(SINCE)), *ORDERS.columns[:-1]
    )
    assert filter_changed_orders(star, SINCE)[ORDERS].count() < star[ORDERS].count() / 5


def test_refresh_recomputes_affected_customers_from_full_order_history(warehouse):
    customers = [{}, {}, {}]
    orders = [
        *[{}] * 2,
        *[{"load_dttm": LATER}] * 3,
        {"load_dttm": LATER, "order_created_date": APRIL},
        {"customer_id": 2},
        {"customer_id": 3, "load_dttm": LATER},
    ]
    publish_star(warehouse, customers=customers, orders=orders)
    ids_before = values(
        rewind_report(warehouse, SINCE).read(REPORT), "customer_id", "id"
    )

    release = refresh_report(warehouse, CURRENT_RUN_TIME)

    actions_df = rows_with_actions(release, CUSTOMER_REPORT)
    assert values(
        actions_df, "customer_id", "report_period", "count_order", "action"
    ) == [
        (1, "2024-03", 5, "updated"),
        (1, "2024-04", 1, "inserted"),
        (2, "2024-03", 1, "kept"),
        (3, "2024-03", 1, "inserted"),
    ]
    assert (
        values(actions_df.where("action != 'inserted'"), "customer_id", "id")
        == ids_before
    )
    assert values(
        get_changed_rows(release, CUSTOMER_REPORT), "customer_id", "change"
    ) == [
        (1, "new_month"),
        (1, "updated"),
        (3, "new_customer"),
    ]


def test_rows_move_between_report_and_rejected_table(warehouse):
    orders = [{"customer_id": customer_id} for customer_id in (1, 2, 3)]
    null_address = {"customer_address": None}
    publish_star(warehouse, orders=orders, customers=[{}, null_address, null_address])
    rewind_report(warehouse, SINCE)
    updated = {"load_dttm": LATER}
    publish_star(
        warehouse,
        orders=orders,
        customers=[null_address | updated, updated, null_address],
    )

    release = refresh_report(warehouse, CURRENT_RUN_TIME)

    assert values(release.read(REPORT), "customer_id") == [2]
    assert values(release.read(REJECTED), "customer_id") == [1, 3]
    changes = values(
        get_changed_rows(release, CUSTOMER_REPORT), "customer_id", "change"
    )
    assert changes == [(1, "removed"), (2, "new_customer")]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, odd_folder):
    warehouse = create_trial_warehouse(spark, odd_folder)
    stale = rewind_report(warehouse, SINCE)
    first, second = (
        refresh_report(warehouse, run_time)
        for run_time in (CURRENT_RUN_TIME, NEXT_RUN_TIME)
    )
    rebuilt = build_report(warehouse, NEXT_RUN_TIME)
    assert values(first.read(REPORT)) == values(second.read(REPORT))
    for table in (REPORT, REJECTED):
        assert values(first.read(table).drop("id")) == values(
            rebuilt.read(table).drop("id")
        )
    assert any(values(order_coverage(stale), "unaccounted_orders"))
    assert not any(values(order_coverage(first), "unaccounted_orders"))


def test_watermark_follows_dimension_then_fact_timestamps_then_run_date(warehouse):
    publish_star(warehouse, orders=[{"load_dttm": datetime(2024, 12, 20)}])
    rewind_report(warehouse, SINCE)
    assert (
        get_last_load_date(refresh_report(warehouse, CURRENT_RUN_TIME), CUSTOMER_REPORT)
        == SINCE
    )
    refresh_report(warehouse, CURRENT_RUN_TIME, count_fact_stamps=True)

    noop_release = refresh_report(warehouse, NEXT_RUN_TIME)

    expected_dates = [SINCE, date(2024, 6, 1), date(2024, 12, 20), NEXT_RUN_TIME.date()]
    assert values(noop_release.read(LOG)) == list(enumerate(expected_dates, start=1))
    assert values(rows_with_actions(noop_release, CUSTOMER_REPORT), "action") == [
        "kept"
    ]


def test_refresh_without_existing_report_processes_full_history(warehouse):
    publish_star(warehouse, orders=[{}])
    release = refresh_report(warehouse, CURRENT_RUN_TIME)
    assert values(get_changed_rows(release, CUSTOMER_REPORT), "change") == [
        "new_customer"
    ]


def test_reset_creates_empty_tables_with_schema_and_comments_from_any_state(warehouse):
    initial_metadata = values(
        describe_tables(reset_report(warehouse), REPORT.name, LOG.name)
    )
    star_release = publish_star(warehouse, orders=[{}])
    build_report(warehouse, CURRENT_RUN_TIME)

    release = reset_report(warehouse)

    columns = describe_tables(release, REPORT.name, LOG.name)
    assert values(columns) == initial_metadata
    assert values(columns, "row_count") == [0] * 21
    assert values(columns.where("NOT required"), "column_name") == [
        "median_time_order_completed"
    ]
    assert values(columns.where("is_key"), "column_name") == ["id", "id"]
    assert all(values(columns, "comment")) and release.stored(REPORT).comment
    assert get_last_load_date(release, CUSTOMER_REPORT) == INITIAL_LOAD_DATE
    assert release.stored(ORDERS) == star_release.stored(ORDERS)
