"""The customer report's figures, on a few rows whose outcome is worked out by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.reports.customer import CUSTOMER_REPORT, strongest_months
from tests.support import make_star, values

MARCH, APRIL = date(2024, 3, 5), date(2024, 4, 1)


def report(spark, *columns, **tables):
    return values(CUSTOMER_REPORT.screened(make_star(spark, **tables)), *columns)


def make_one_order_per_value(attribute, attribute_values):
    """Build one product row and one matching order row for each attribute value."""
    return {
        "products": [{attribute: value} for value in attribute_values],
        "orders": [{"product_id": index + 1} for index in range(len(attribute_values))],
    }


@pytest.mark.parametrize(
    ("prices", "total", "fee", "mean"),
    [
        (["15.00"], "15.00", 2, "15.00"),
        (["24.99"], "24.99", 2, "24.99"),
        (["-25.00"], "-25.00", -3, "-25.00"),
        (["0.01", "0.02"], "0.03", 0, "0.02"),
        (["-0.01", "-0.02"], "-0.03", 0, "-0.02"),
        (["10.00", None], "10.00", 1, "10.00"),
    ],
)
def test_money_rounds_half_away_from_zero(spark, prices, total, fee, mean):
    tables = make_one_order_per_value(
        "product_price", [price and Decimal(price) for price in prices]
    )
    actual = report(
        spark, "customer_money", "platform_money", "avg_price_order", **tables
    )
    assert actual == [(Decimal(total), fee, Decimal(mean))]


def test_mean_is_rounded_only_once(spark):
    products = [{"product_price": Decimal("0.00")}, {"product_price": Decimal("0.01")}]
    orders = [{"product_id": 1}] * 10001 + [{"product_id": 2}] * 10000
    assert report(spark, "avg_price_order", products=products, orders=orders) == [0]


@pytest.mark.parametrize(
    ("days", "median"),
    [([1, 2], Decimal("1.5")), ([-3, None, 9, 4], 4), ([None], None)],
)
def test_median_interpolates_and_skips_open_orders(spark, days, median):
    orders = [{"order_completion_date": day and MARCH + timedelta(day)} for day in days]
    actual = report(spark, "median_time_order_completed", "violations", orders=orders)
    assert actual == [(median, None)]


def test_statuses_match_exactly_and_null_counts_only_in_total(spark):
    statuses = [
        "created",
        "in progress",
        "in_progress",
        "delivery",
        "done",
        "Done",
        "",
        None,
    ]
    suffixes = ["created", "in_progress", "delivery", "done", "not_done"]
    columns = ["count_order", *(f"count_order_{name}" for name in suffixes)]
    actual = report(
        spark, *columns, orders=[{"order_status": status} for status in statuses]
    )
    assert actual == [(8, 1, 1, 1, 1, 6)]


@pytest.mark.parametrize(
    ("types", "winner"),
    [
        (["toys", "soap", "toys"], "toys"),
        (["toys", "Toys", None], "Toys"),
        (["\U0001f381", "\uff5e"], "\uff5e"),
        (["", None, "1"], ""),
        ([None, None, "toys"], None),
    ],
)
def test_top_category_breaks_ties_by_code_point_with_nulls_last(spark, types, winner):
    tables = make_one_order_per_value("product_type", types)
    assert report(spark, "top_product_category", **tables) == [winner]


def test_top_craftsman_uses_full_history_and_excludes_orphan_orders(spark):
    orders = [
        {"craftsman_id": 1},
        {"craftsman_id": 3, "order_created_date": APRIL},
        {"craftsman_id": 3, "order_created_date": APRIL},
        *[{"craftsman_id": 2, "order_created_date": None}] * 2,
        *[{"craftsman_id": 1, "product_id": 404}] * 3,
    ]
    actual = report(
        spark, "report_period", "top_craftsman_id", orders=orders, craftsmen=[{}] * 3
    )
    assert actual == [(None, 2), ("2024-03", 2), ("2024-04", 2)]


def test_all_constraint_violations_are_listed(spark):
    tables = make_one_order_per_value(
        "product_price", [Decimal("9999999999999.99")] * 2
    )
    assert report(
        spark, "violations", customers=[{"customer_address": None}], **tables
    ) == ["customer_address:null,customer_money:overflow,avg_price_order:overflow"]


def test_top_month_per_customer_breaks_ties_by_earliest_month(spark):
    order_dates = [date(2024, 1, 9), MARCH, MARCH, APRIL, APRIL]
    star = make_star(spark, orders=[{"order_created_date": day} for day in order_dates])
    assert values(strongest_months(star), "report_period", "category_orders") == [
        ("2024-03", 2)
    ]


def test_report_is_independent_of_session_time_zone_and_ansi_mode(spark, configure):
    tables = make_one_order_per_value(
        "product_price", [Decimal("999999999.00"), Decimal("0.05")]
    )
    expected = report(spark, **tables)
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert report(spark, **tables) == expected
