"""Tests for the merge rules, using small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.model import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    LOAD_TIMESTAMP_COLUMN,
    STAR_TABLES,
)
from tallyhouse.plans.erasure import erase_inactive_customers
from tallyhouse.plans.load import LoadOptions, RolledBack, load
from tallyhouse.plans.repair import (
    remove_unmatchable_rows,
    repair_orphans,
    deduplicate_dimensions,
)
from tallyhouse.plans.reporting import build_report
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT
from tallyhouse.reports.load_dates import Refused
from tallyhouse.reports.refresh import get_changed_rows
from tallyhouse.sources.delivery import Delivery
from tallyhouse.warehouse.audit import (
    get_enriched_orders,
    status_transitions,
    with_actions,
)
from tallyhouse.warehouse.catalog import publish_table, create_trial_warehouse
from tests.support import (
    OLD_LOAD_TIME,
    NEXT_RUN_TIME,
    CURRENT_RUN_TIME,
    make_delivery,
    publish_star,
    values,
)

APRIL = date(2024, 4, 1)


def test_customer_attributes_come_from_latest_order_even_if_null(spark, warehouse):
    publish_star(warehouse)
    delivery = make_delivery(
        spark,
        {"customer_address": "9 Old Road"},
        {"customer_address": None, "order_created_date": APRIL},
        {"customer_address": "9 Undated Road", "order_created_date": None},
    )
    customers = load(warehouse, delivery, CURRENT_RUN_TIME).read(CUSTOMERS)
    assert values(
        customers, "customer_id", "customer_address", LOAD_TIMESTAMP_COLUMN
    ) == [(1, None, CURRENT_RUN_TIME)]


def test_price_change_inserts_new_product(spark, warehouse):
    publish_star(warehouse)
    release = load(
        warehouse,
        make_delivery(spark, {"product_price": Decimal(120)}),
        CURRENT_RUN_TIME,
    )
    assert values(with_actions(release, PRODUCTS), "product_price", "action") == [
        (100, "kept"),
        (120, "inserted"),
    ]


def test_row_with_null_in_business_key_is_reinserted_and_matches_no_order(
    spark, warehouse
):
    delivery = make_delivery(spark, {"customer_email": None})
    load(warehouse, delivery, CURRENT_RUN_TIME)
    release = load(warehouse, delivery, NEXT_RUN_TIME)
    assert values(release.read(CUSTOMERS), LOAD_TIMESTAMP_COLUMN) == [
        CURRENT_RUN_TIME,
        NEXT_RUN_TIME,
    ]
    assert release.read(ORDERS).count() == 0

    assert (
        values(remove_unmatchable_rows(warehouse), "table_name") == ["d_customer"] * 2
    )
    assert warehouse.latest().read(CUSTOMERS).count() == 0


def test_all_duplicate_customers_are_updated_and_order_uses_lowest_id(spark, warehouse):
    publish_star(warehouse, customers=[{"customer_id": 8}, {"customer_id": 3}])
    release = load(
        warehouse, make_delivery(spark, {"customer_address": "New"}), CURRENT_RUN_TIME
    )
    assert values(release.read(CUSTOMERS), "customer_address") == ["New", "New"]
    assert values(release.read(ORDERS), "customer_id") == [3]


def test_upsert_uses_most_advanced_source_status_and_allows_backward_transition(
    spark, warehouse
):
    publish_star(
        warehouse, orders=[{"order_status": "done", "order_completion_date": APRIL}]
    )
    statuses = [None, "cancelled", "created", "delivery", "Done"]
    release = load(
        warehouse,
        make_delivery(spark, *({"order_status": s} for s in statuses)),
        CURRENT_RUN_TIME,
    )
    assert values(release.read(ORDERS), "order_id", *ORDERS.attributes) == [
        (1, None, "delivery")
    ]
    assert values(status_transitions(release)) == [("done", "delivery", "backward", 1)]


def test_distinct_undated_rows_load_as_separate_orders(spark, warehouse):
    undated = [
        {"order_created_date": None, "order_id": source_id} for source_id in (1, 1, 2)
    ]
    assert (
        load(warehouse, make_delivery(spark, *undated), CURRENT_RUN_TIME)
        .read(ORDERS)
        .count()
        == 2
    )


def test_new_customer_does_not_reuse_id_referenced_by_orphan_orders(spark, warehouse):
    publish_star(warehouse, orders=[{"customer_id": 2**40}])
    release = load(
        warehouse, make_delivery(spark, {"customer_name": "Newcomer"}), CURRENT_RUN_TIME
    )
    assert values(release.read(CUSTOMERS), "customer_id")[1] > 2**40


def test_unchanged_rows_can_keep_their_load_timestamp(spark, warehouse):
    publish_star(warehouse, orders=[{}], customers=[{"customer_address": None}])
    delivery = make_delivery(spark, {"customer_address": None, "order_status": "done"})
    release = load(
        warehouse, delivery, CURRENT_RUN_TIME, LoadOptions(restamp_unchanged=False)
    )
    timestamps = [
        values(release.read(table), LOAD_TIMESTAMP_COLUMN) for table in STAR_TABLES
    ]
    assert timestamps == [
        [OLD_LOAD_TIME],
        [OLD_LOAD_TIME],
        [OLD_LOAD_TIME],
        [CURRENT_RUN_TIME],
    ]


def test_gap_free_ids_follow_business_key_order(spark, warehouse):
    publish_star(warehouse, products=[{"product_id": 40}])
    delivery = make_delivery(spark, *({"product_name": name} for name in "cab"))
    products = load(
        warehouse, delivery, CURRENT_RUN_TIME, LoadOptions(gap_free_ids=True)
    ).read(PRODUCTS)
    expected = [(40, "Mug"), (41, "a"), (42, "b"), (43, "c")]
    assert values(products, "product_id", "product_name") == expected


def test_strict_load_rejects_conflicting_rows_and_publishes_nothing(spark, warehouse):
    before = publish_star(warehouse)
    delivery = make_delivery(spark, {}, {}, {"customer_address": "Elsewhere"})
    with pytest.raises(RolledBack) as exc_info:
        load(warehouse, delivery, CURRENT_RUN_TIME, LoadOptions(strict=True))
    expected = {"d_craftsman": 0, "d_product": 0, "d_customer": 1, "f_order": 1}
    assert exc_info.value.violations == expected
    assert warehouse.latest() == before


def test_load_is_deterministic_with_duplicated_and_reordered_sources(spark, odd_folder):
    delivery = Delivery.read(spark, odd_folder)
    duplicated = {
        table: df.union(df).repartition(3) for table, df in delivery.tables.items()
    }
    first, second = (
        load(create_trial_warehouse(spark, odd_folder), batch, CURRENT_RUN_TIME)
        for batch in (delivery, Delivery(duplicated, delivery.sources[::-1]))
    )
    for table in STAR_TABLES:
        assert values(first.read(table)) == values(second.read(table))


def test_load_rewrites_only_affected_fact_partitions(spark, warehouse):
    existing_orders = [{}, {"order_created_date": APRIL}, {"order_created_date": None}]
    before = publish_star(warehouse, orders=existing_orders)
    delivery = make_delivery(
        spark, {"order_created_date": APRIL, "order_status": "done"}
    )

    after = load(warehouse, delivery, CURRENT_RUN_TIME)

    reused_parts = set(before.stored(ORDERS).parts) & set(after.stored(ORDERS).parts)
    assert {part.month for part in reused_parts} == {"2024-03", "undated"}
    assert values(
        with_actions(after, ORDERS), "order_id", "order_status", "action"
    ) == [
        (1, "created", "kept"),
        (2, "done", "updated"),
        (3, "created", "kept"),
    ]


def test_initial_and_incremental_loads_have_same_partition_layout(spark, warehouse):
    delivery = make_delivery(
        spark, {}, {"order_created_date": APRIL}, {"order_created_date": None}
    )
    for run_time in (CURRENT_RUN_TIME, NEXT_RUN_TIME):
        parts = load(warehouse, delivery, run_time).stored(ORDERS).parts
        assert {part.month for part in parts} == {"2024-03", "2024-04", "undated"}


def test_partitioning_fact_table_by_month_does_not_change_results(spark, odd_folder):
    partitioned = create_trial_warehouse(spark, odd_folder)
    publish_table(partitioned, ORDERS, partitioned.latest().read(ORDERS))
    december = make_delivery(spark, {"order_created_date": date(2024, 12, 1)})
    results = []
    for warehouse in (partitioned, create_trial_warehouse(spark, odd_folder)):
        load(warehouse, Delivery.read(spark, odd_folder), CURRENT_RUN_TIME)
        results.append(
            values(get_enriched_orders(load(warehouse, december, NEXT_RUN_TIME)))
        )
    assert results[0] == results[1]


def test_deduplication_remaps_orders_updates_report_and_does_not_reuse_id(
    spark, warehouse
):
    customers = [{}, {"customer_id": 5000, "customer_address": "Twin's"}]
    publish_star(warehouse, customers=customers, orders=[{}, {"customer_id": 5000}])
    build_report(warehouse, CURRENT_RUN_TIME)

    remapped_df = deduplicate_dimensions(warehouse, CURRENT_RUN_TIME)

    release = warehouse.latest()
    assert values(remapped_df, "order_id", "old_customer_id", "customer_id") == [
        (2, 5000, 1)
    ]
    assert values(release.read(CUSTOMERS), "customer_id", LOAD_TIMESTAMP_COLUMN) == [
        (1, OLD_LOAD_TIME)
    ]
    assert values(release.read(ORDERS), "customer_id", LOAD_TIMESTAMP_COLUMN) == [
        (1, OLD_LOAD_TIME),
        (1, CURRENT_RUN_TIME),
    ]
    assert values(release.read(REPORT), "customer_id", "count_order") == [(1, 2)]
    assert values(get_changed_rows(release, CUSTOMER_REPORT), "change") == [
        "removed",
        "updated",
    ]
    assert deduplicate_dimensions(warehouse, NEXT_RUN_TIME).count() == 0
    release = load(
        warehouse, make_delivery(spark, {"customer_name": "Newcomer"}), NEXT_RUN_TIME
    )
    assert values(release.read(CUSTOMERS), "customer_id")[1] > 5000


def test_jobs_reject_run_time_not_after_report_watermark(spark, warehouse):
    publish_star(warehouse, orders=[{}])
    release = build_report(warehouse, CURRENT_RUN_TIME)
    midnight = datetime(2024, 6, 1)
    assert release.load_dates == {"report": midnight.date()}
    for job in (
        lambda: load(warehouse, make_delivery(spark, {}), midnight),
        lambda: deduplicate_dimensions(warehouse, midnight),
        lambda: repair_orphans(warehouse, midnight),
        lambda: erase_inactive_customers(warehouse, APRIL, midnight),
    ):
        with pytest.raises(Refused, match="the load date of report is 2024-06-01"):
            job()
    assert warehouse.latest().number == release.number


def test_orphan_repair_adds_orders_to_report_and_is_idempotent(warehouse):
    publish_star(
        warehouse, orders=[{}, {"product_id": 7}, {"craftsman_id": 8, "customer_id": 9}]
    )
    (original_id,) = values(
        build_report(warehouse, CURRENT_RUN_TIME).read(REPORT), "id"
    )

    orphans = repair_orphans(warehouse, CURRENT_RUN_TIME)

    report = warehouse.latest().read(REPORT)
    assert values(orphans, "order_id", "missing") == [
        (2, "product"),
        (3, "craftsman,customer"),
    ]
    assert values(report, "customer_name", "count_order", "customer_money") == [
        ("Buyer", 2, 100),
        ("unknown-9", 1, 100),
    ]
    assert values(report.where("customer_id = 1"), "id") == [original_id]
    assert repair_orphans(warehouse, NEXT_RUN_TIME).count() == 0


def test_erases_only_customers_whose_orders_are_all_old_and_closed(warehouse):
    def make_customer(name, **overrides):
        return {
            "customer_name": name,
            "customer_email": f"{name}@example.test",
        } | overrides

    customers = [
        *map(make_customer, "abcde"),
        make_customer("A", customer_address=None),
        make_customer("D"),
    ]
    done = {"order_status": "done"}
    orders = [
        {"customer_id": 1, "order_status": None},
        {"customer_id": 2},
        {"customer_id": 3, "order_created_date": None} | done,
        {"customer_id": 4} | done,
        {"customer_id": 6} | done,
        {"customer_id": 7, "order_created_date": APRIL} | done,
    ]
    publish_star(warehouse, customers=customers, orders=orders)
    before_df = build_report(warehouse, CURRENT_RUN_TIME).read(REPORT)

    assert values(
        erase_inactive_customers(warehouse, APRIL, CURRENT_RUN_TIME), "customer_id"
    ) == [1, 6]

    release = warehouse.latest()
    pii_columns = CUSTOMERS.columns[1:-1]
    masked_date = date(1900, 1, 1)
    erased = [
        ("erased-1", "erased-1", masked_date, "erased-1"),
        ("erased-6", None, masked_date, "erased-6"),
    ]
    expected = {
        CUSTOMERS: erased,
        REPORT: erased[:1],
        CUSTOMER_REPORT.rejected: erased[1:],
    }
    for table, rows in expected.items():
        assert (
            values(release.read(table).where("customer_id IN (1, 6)"), *pii_columns)
            == rows
        )
    assert values(release.read(REPORT).drop(*pii_columns)) == values(
        before_df.drop(*pii_columns)
    )
