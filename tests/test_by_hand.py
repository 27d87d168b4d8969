"""Test quality checks and analytics on small inputs against handwritten schemas and results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.analytics import buyers, fulfilment, prices, revenue
from tallyhouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
)
from tallyhouse.plans import provenance, report_trials
from tallyhouse.quality import (
    deliveries,
    identity,
    integrity,
    merge_keys,
    reconciliation,
    validation,
)
from tallyhouse.reports import previews
from tallyhouse.sources.systems import (
    EXTERNAL_SOURCE,
    NORMALISED_SOURCE,
    OFFERS_SOURCE,
    WIDE_SOURCE,
)
from tests.support import assert_same_rows, write_tables

MARCH = date(2024, 3, 5)
APRIL = date(2024, 4, 1)
JUNE = date(2024, 6, 30)
IN_APRIL, IN_JUNE, UNDATED = (
    {"order_created_date": day} for day in (APRIL, JUNE, None)
)
DONE_ORDER_VALUES = {"order_status": "done", "order_completion_date": date(2024, 3, 8)}
CHANGED_ROW_VALUES = {"load_dttm": datetime(2024, 12, 10)}


@pytest.fixture
def result(spark, tmp_path):
    """Run a query on the given rows. By default, warehouse IDs start at 1 and dimensions have one row."""

    def run(query, tables):
        tables = dict.fromkeys(DIMENSIONS, [{}]) | tables
        for table in tables.keys() & set(STAR_TABLES):
            tables[table] = [
                {table.id_column: n} | row for n, row in enumerate(tables[table], 1)
            ]
        return query(spark, write_tables(tmp_path, tables))

    return run


def assert_result_equals(df, expected_schema, *expected_rows):
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    assert_same_rows(df.collect(), expected_rows)


def price_override(amount):
    return {"product_price": amount and Decimal(amount)}


def test_validation_lists_all_violated_rules_in_order(result):
    source_rows = [
        {"customer_address": ""} | price_override("99999999.99"),
        {"craftsman_email": None, "customer_name": None} | UNDATED,
        {"product_type": None, "order_status": "Done"} | price_override(None),
        {"order_completion_date": date(2024, 3, 4)} | price_override("100000000"),
        {"order_status": None} | price_override("-0.01"),
    ]
    rows = [row | {"order_id": n} for n, row in enumerate(source_rows)] * 2
    assert_result_equals(
        result(validation.source_validation, {WIDE_SOURCE.orders: rows}).select(
            "order_id", "reasons"
        ),
        "order_id bigint, reasons string",
        (1, "null_craftsman_key,null_customer_key,undated"),
        (2, "null_product_key,null_report_value,unknown_status"),
        (3, "completed_early,price_range"),
        (4, "unknown_status,price_range"),
    )


def test_unmatched_orders_keep_duplicates_and_list_each_missing_reference(result):
    tables = {
        OFFERS_SOURCE.orders: [{}, {"craftsman_id": 2}, {"craftsman_id": 2}],
        OFFERS_SOURCE.tables[1]: [{}],
        NORMALISED_SOURCE.orders: [{"order_id": 7}],
        EXTERNAL_SOURCE.orders: [{}, {"customer_id": None}],
        EXTERNAL_SOURCE.tables[1]: [{}, {"customer_id": None}],
    }
    assert_result_equals(
        result(deliveries.source_unmatched_orders, tables),
        "source string, missing string, null_reference boolean, order_id bigint, "
        "product_id bigint, craftsman_id bigint, customer_id bigint, order_created_date date",
        *[("src2", "offer", False, 1, 1, 2, 1, MARCH)] * 2,
        ("src3", "craftsman", False, 7, 1, 1, 1, MARCH),
        ("src3", "customer", False, 7, 1, 1, 1, MARCH),
        ("ext", "customer", True, 1, 1, 1, None, MARCH),
    )


def test_overlap_counts_entities_by_exact_source_combination(result):
    tables = {
        WIDE_SOURCE.orders: [
            {},
            {},
            {"customer_name": "buyer"},
            {"customer_email": None},
        ],
        EXTERNAL_SOURCE.orders: [{}, {"order_id": 2}, price_override("5")],
        EXTERNAL_SOURCE.tables[1]: [{}],
    }
    assert_result_equals(
        result(deliveries.source_overlap, tables),
        "entity string, sources string, entity_count bigint",
        *(
            (entity, "ext,src1", 1)
            for entity in ("row", "order", "customer", "craftsman", "product")
        ),
        *[("row", "src1", 2), ("order", "src1", 1), ("customer", "src1", 1)],
        *[("row", "ext", 2), ("order", "ext", 1), ("product", "ext", 1)],
    )


def test_column_profile_counts_exact_values_and_code_points(result):
    names = ["Al", "Al", "al", "", None, "\U0001f381" * 3]
    rows = [{"customer_name": name, "customer_address": None} for name in names]
    profile_df = result(
        deliveries.source_column_profile, {EXTERNAL_SOURCE.tables[1]: rows}
    )
    assert_result_equals(
        profile_df.where("row_count > 0"),
        "table_name string, column_name string, row_count bigint, null_count bigint, "
        "distinct_count bigint, top_value_rows bigint, empty_count bigint, max_length int",
        ("ext_customers", "customer_id", 6, 0, 1, 6, None, None),
        ("ext_customers", "customer_name", 6, 1, 4, 2, 1, 3),
        ("ext_customers", "customer_address", 6, 6, 0, 0, 0, None),
        ("ext_customers", "customer_birthday", 6, 0, 1, 6, None, None),
        ("ext_customers", "customer_email", 6, 0, 1, 6, 0, 18),
    )


def test_crosswalk_maps_to_lowest_duplicate_id_or_null(result):
    ids = {"customer_id": 50, "product_id": 60, "craftsman_id": None}
    tables = {
        WIDE_SOURCE.orders: [ids, ids, ids | price_override("5")],
        CUSTOMERS: [{"customer_id": 9}, {}],
    }
    assert_result_equals(
        result(provenance.source_id_crosswalk, tables),
        "source string, entity string, source_id bigint, warehouse_id bigint, order_rows bigint",
        ("src1", "customer", 50, 2, 2),
        ("src1", "product", 60, 1, 1),
        ("src1", "product", 60, None, 1),
    )


def test_conflicts_abort_on_existing_keys_and_duplicate_new_keys(result):
    null_key = {"craftsman_email": None}
    rows = [
        {},
        null_key | {"customer_address": None},
        null_key | {"craftsman_address": "Elsewhere"},
    ]
    tables = {
        WIDE_SOURCE.orders: [*rows, {"product_type": None}, {}],
        CUSTOMERS: [{}, {}],
        PRODUCTS: [],
    }
    assert_result_equals(
        result(merge_keys.dimension_key_conflicts, tables),
        "dimension string, key_name string, key_detail string, key_price decimal(15,2), "
        "variants bigint, staged_rows bigint, stored_rows bigint, strict_outcome string",
        ("customer", "Buyer", "buyer@example.test", None, 2, 4, 2, "abort"),
        ("product", "Mug", "Blue mug", 100, 2, 4, 0, "twins"),
    )


def test_collisions_count_distinct_rows_ids_and_states(result):
    rows = [
        {},
        {},
        DONE_ORDER_VALUES,
        {"order_id": 2},
        {"order_id": None},
        IN_APRIL,
        UNDATED,
        UNDATED | DONE_ORDER_VALUES,
    ]
    key = (
        "Maker",
        "maker@example.test",
        "Mug",
        "Blue mug",
        100,
        "Buyer",
        "buyer@example.test",
    )
    assert_result_equals(
        result(merge_keys.order_key_collisions, {WIDE_SOURCE.orders: rows}),
        "craftsman_name string, craftsman_email string, product_name string, "
        "product_description string, product_price decimal(15,2), customer_name string, "
        "customer_email string, order_created_date date, staged_rows bigint, "
        "source_order_ids bigint, states bigint",
        (*key, MARCH, 4, 2, 2),
    )


def test_integrity_check_counts_violations_by_type(result):
    tables = {
        CUSTOMERS: [{}, {}, {"customer_email": None}, {"customer_email": None}],
        ORDERS: [{}, {"order_id": 1}, UNDATED, {"product_id": 8, "craftsman_id": 9}],
    }
    checks_df = result(integrity.warehouse_integrity_check, tables)
    assert checks_df.count() == 18
    failed_checks = (
        "repeated_id",
        "repeated_key",
        "null_key",
        "missing_product",
        "missing_craftsman",
    )
    assert_result_equals(
        checks_df.where("violations != 0"),
        "table_name string, check_name string, violations bigint, row_count bigint",
        ("d_customer", "repeated_key", 1, 4),
        ("d_customer", "null_key", 2, 4),
        ("d_customer", "unreferenced", 3, 4),
        *(("f_order", check_name, 1, 4) for check_name in failed_checks),
    )


def test_reconciliation_compares_state_sets_per_order(result):
    tables = {
        WIDE_SOURCE.orders: [
            {},
            DONE_ORDER_VALUES,
            IN_APRIL,
            IN_APRIL | {"order_id": 2},
            price_override("5"),
            UNDATED,
        ],
        ORDERS: [{}, IN_APRIL, IN_APRIL, IN_JUNE, {"product_id": 404}],
    }
    assert_result_equals(
        result(reconciliation.source_warehouse_reconciliation, tables),
        "report_period string, outcome string, order_count bigint, order_money decimal(25,2)",
        ("2024-03", "different", 1, 100),
        ("2024-03", "source_only", 1, 5),
        ("2024-04", "same", 1, 100),
        ("2024-06", "warehouse_only", 1, 100),
    )


def test_open_orders_are_missing_unless_matched_in_source_with_any_status(result):
    orders = [
        {},
        IN_JUNE,
        UNDATED,
        IN_APRIL | DONE_ORDER_VALUES,
        IN_APRIL | {"customer_id": 404},
    ]
    tables = {WIDE_SOURCE.orders: [DONE_ORDER_VALUES, UNDATED], ORDERS: orders}
    assert_result_equals(
        result(reconciliation.open_orders_missing_from_sources, tables),
        "order_id bigint, product_id bigint, craftsman_id bigint, customer_id bigint, "
        "order_created_date date, order_status string, product_price decimal(15,2), age_days int",
        (2, 1, 1, 1, JUNE, "created", 100, 185),
        (3, 1, 1, 1, None, "created", 100, None),
    )


def test_customers_to_refresh_distinguishes_fact_from_dimension_changes(result):
    orders = [{}, IN_APRIL | {"product_id": 2}, UNDATED | CHANGED_ROW_VALUES]
    orders += [
        {"customer_id": 2},
        {"customer_id": 3} | CHANGED_ROW_VALUES,
        {"customer_id": 4},
    ]
    customers = [{}, {}, {}, {"customer_address": None} | CHANGED_ROW_VALUES]
    tables = {ORDERS: orders, CUSTOMERS: customers, PRODUCTS: [{}, CHANGED_ROW_VALUES]}
    assert_result_equals(
        result(previews.customers_to_refresh, tables),
        "customer_id bigint, is_known boolean, report_rows bigint, changed_orders bigint, "
        "dimension_only_orders bigint, all_orders bigint",
        (1, True, 2, 2, 1, 3),
        (3, False, 0, 1, 0, 1),
        (4, False, 0, 1, 1, 1),
    )


def test_craftsman_report_refresh_ignores_changes_to_undated_orders(result):
    slower_order = DONE_ORDER_VALUES | {
        "order_completion_date": date(2024, 3, 9),
        "customer_id": 2,
    }
    orders = [
        DONE_ORDER_VALUES,
        slower_order | {"product_id": 2},
        {"product_id": 2, "order_status": None},
    ]
    orders += [
        IN_APRIL | CHANGED_ROW_VALUES,
        {"craftsman_id": 2},
        {"craftsman_id": 2} | UNDATED | CHANGED_ROW_VALUES,
    ]
    products = [{}, {"product_type": None} | price_override("2.50")]
    tables = {
        ORDERS: orders,
        PRODUCTS: products,
        CUSTOMERS: [{}, {}],
        CRAFTSMEN: [{}, {}],
    }
    assert_result_equals(
        result(report_trials.craftsman_report_refresh, tables),
        "craftsman_id bigint, report_period string, order_money decimal(25,2), "
        "platform_money bigint, count_order bigint, count_customer bigint, "
        "count_order_done bigint, count_order_not_done bigint, "
        "median_time_order_completed decimal(10,1), top_product_category string, action string",
        (1, "2024-03", 105, 11, 3, 2, 2, 0, 3.5, None, "updated"),
        (1, "2024-04", 100, 10, 1, 1, 0, 1, None, "ceramics", "inserted"),
        (2, "2024-03", 100, 10, 1, 1, 0, 1, None, "ceramics", "kept"),
    )


def test_revenue_is_additive_across_levels_but_buyers_and_fees_are_not(result):
    tables = {
        PRODUCTS: [price_override("15"), {"product_type": None} | price_override(None)],
        ORDERS: [{}, IN_APRIL, {"product_id": 2}, UNDATED, {"craftsman_id": 404}],
    }
    assert_result_equals(
        result(revenue.category_revenue_totals, tables),
        "level string, report_period string, product_type string, count_order bigint, "
        "count_customer bigint, customer_money decimal(25,2), platform_money bigint",
        ("month_category", "2024-03", "ceramics", 1, 1, 15, 2),
        ("month_category", "2024-03", None, 1, 1, None, None),
        ("month_category", "2024-04", "ceramics", 1, 1, 15, 2),
        ("month", "2024-03", None, 2, 1, 15, 2),
        ("month", "2024-04", None, 1, 1, 15, 2),
        ("category", None, "ceramics", 2, 1, 30, 3),
        ("category", None, None, 1, 1, None, None),
        ("total", None, None, 3, 1, 30, 3),
    )


def test_top_customers_previous_position_uses_full_ranking_of_prior_calendar_month(
    result,
):
    orders = [{"customer_id": n} for n in (*range(1, 13), 3)]
    orders += [month | {"customer_id": 12} for month in (IN_APRIL, IN_JUNE)]
    tied_customers = enumerate((1, 2, *range(4, 11)), start=2)
    assert_result_equals(
        result(revenue.top_customers_by_month, {ORDERS: orders, CUSTOMERS: [{}] * 12}),
        "report_period string, position bigint, customer_id bigint, customer_name string, "
        "customer_money decimal(25,2), count_order bigint, previous_position bigint",
        ("2024-03", 1, 3, "Buyer", 200, 2, None),
        *(
            ("2024-03", rank, customer_id, "Buyer", 100, 1, None)
            for rank, customer_id in tied_customers
        ),
        ("2024-04", 1, 12, "Buyer", 100, 1, 12),
        ("2024-06", 1, 12, "Buyer", 100, 1, None),
    )


def test_backlog_closes_early_completions_on_creation_and_keeps_null_completions_open(
    result,
):
    orders = [
        DONE_ORDER_VALUES,
        {"order_status": "done"},
        IN_APRIL | DONE_ORDER_VALUES,
        UNDATED | DONE_ORDER_VALUES,
    ]
    assert_result_equals(
        result(fulfilment.open_order_backlog, {ORDERS: orders}),
        "craftsman_id bigint, backlog_date date, opened bigint, closed bigint, open_orders bigint",
        (1, MARCH, 2, 0, 2),
        (1, date(2024, 3, 8), 0, 1, 1),
        (1, APRIL, 1, 1, 1),
    )


def test_retention_tracks_cohorts_by_calendar_month(result):
    orders = [
        {},
        IN_JUNE,
        IN_JUNE,
        {"customer_id": 2},
        {"customer_id": 3} | IN_APRIL,
        UNDATED,
    ]
    assert_result_equals(
        result(buyers.customer_cohort_retention, {ORDERS: orders}),
        "cohort_period string, months_since int, count_order bigint, active_customers bigint, "
        "cohort_size bigint, retention double",
        ("2024-03", 0, 2, 2, 2, 1.0),
        ("2024-03", 3, 2, 1, 2, 0.5),
        ("2024-04", 0, 1, 1, 1, 1.0),
    )


def test_price_versions_sort_by_first_order_date_and_merge_duplicates(result):
    products = [
        price_override(None),
        price_override("120"),
        {},
        price_override("120"),
        price_override("5"),
        {"product_name": "Vase"},
    ]
    orders = [
        {"product_id": 3},
        {"product_id": 2} | IN_APRIL,
        {"product_id": 4} | IN_JUNE,
    ]
    assert_result_equals(
        result(prices.product_price_versions, {PRODUCTS: products, ORDERS: orders}),
        "product_id bigint, article_id bigint, version int, product_price decimal(15,2), "
        "price_change decimal(16,2), count_order bigint, first_order_date date, "
        "last_order_date date",
        (3, 2, 1, 100, None, 1, MARCH, MARCH),
        (2, 2, 2, 120, 20, 2, APRIL, JUNE),
        (5, 2, 3, 5, -115, 0, None, None),
    )


def test_order_is_overdue_above_category_99th_percentile(result):
    # Completion times of 3 and 27 days give a p99 threshold of 3 + 0.99 * 24.
    orders = [
        DONE_ORDER_VALUES,
        DONE_ORDER_VALUES | {"order_completion_date": APRIL},
        IN_JUNE | DONE_ORDER_VALUES,
    ]
    orders += [{"order_created_date": date(2024, 11, day)} for day in (19, 20)]
    orders += [{"order_status": "cancelled"}, {"product_id": 2}]
    tables = {ORDERS: orders, PRODUCTS: [{}, {"product_type": "soap"}]}
    assert_result_equals(
        result(fulfilment.overdue_open_orders, tables),
        "order_id bigint, craftsman_id bigint, customer_id bigint, product_type string, "
        "order_status string, age_days int, limit_days decimal(12,2)",
        (4, 1, 1, "ceramics", "created", 27, Decimal("26.76")),
    )


def test_transitively_linked_customers_are_reported_under_lowest_id(result):
    renamed = {"customer_name": "Renamed", "customer_email": " BUYER@example.test"}
    customers = [{}, renamed, renamed | {"customer_email": "new@example.test"}]
    customers.append({"customer_name": "Other", "customer_email": "other@example.test"})
    tables = {CUSTOMERS: customers, ORDERS: [{"customer_id": n} for n in (2, 3, 3, 4)]}
    report_df = result(identity.customer_report_by_person, tables)
    assert_result_equals(
        report_df.select(
            "customer_id", "customer_name", "count_order", "customer_money"
        ),
        "customer_id bigint, customer_name string, count_order bigint, "
        "customer_money decimal(15,2)",
        (1, "Buyer", 3, 300),
        (4, "Other", 1, 100),
    )
