"""Reference implementations of the reports in DuckDB SQL, used for expected results in tests.

Report id values are unspecified, so no query returns them.
"""

from tallyhouse.model import FLAT_ORDER_FIELDS
from tallyhouse.reports.customer import CUSTOMER_REPORT
from tallyhouse.warehouse.sql import DATED_ORDERS, MATCHED_ORDERS, LAST_REFRESH, union

_FIELDS = CUSTOMER_REPORT.value_fields
_VIOLATION_CONDITIONS = {
    **{
        (field.name, "null"): f"{field.name} IS NULL"
        for field in _FIELDS
        if not field.nullable
    },
    ("customer_money", "overflow"): "abs(customer_money) >= 10000000000000",
    ("avg_price_order", "overflow"): "abs(avg_price_order) >= 100000000",
}

STATUS_COUNTS = """
    count(*) FILTER (order_status = 'created') AS count_order_created,
    count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
    count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status <> 'done') AS count_order_not_done
"""


def _mode_with_counts(orders: str, group_by: str, value_column: str) -> str:
    return f"""
    SELECT {group_by}, {value_column} AS winner, count(*) AS winner_orders,
        (sum(count(*)) OVER (PARTITION BY {group_by}))::BIGINT AS all_orders,
        count(*) OVER (PARTITION BY {group_by}, count(*)) AS tied
    FROM ({orders})
    GROUP BY {group_by}, {value_column}
    QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, {value_column} NULLS LAST) = 1
    """


def unvalidated_report(orders: str) -> str:
    """Return SQL that aggregates matched orders by customer and month, including invalid rows.

    The average price is calculated in integer cents.
    """
    return f"""
    WITH reported AS ({orders}),
    months AS (
        SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email,
            report_period, count(*) AS count_order, sum(product_price) AS customer_money,
            (sum(product_price) * 100)::HUGEINT AS cents, count(product_price) AS priced,
            quantile_cont(diff_order_date, 0.5) AS median_time_order_completed, {STATUS_COUNTS}
        FROM reported GROUP BY ALL
    )
    SELECT m.*, round(customer_money * 0.1) AS platform_money,
        (sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)))::DECIMAL(30, 0) * 0.01
            AS avg_price_order,
        t.winner AS top_product_category, c.winner AS top_craftsman_id
    FROM months m
    JOIN ({_mode_with_counts("FROM reported", "customer_id, report_period", "product_type")}) t
        ON t.customer_id = m.customer_id AND t.report_period IS NOT DISTINCT FROM m.report_period
    JOIN ({_mode_with_counts("FROM reported", "customer_id", "craftsman_id")}) c
        ON c.customer_id = m.customer_id
    """


def report(orders: str) -> str:
    """The customer report over some found orders."""
    cast_columns = ", ".join(
        f"{f.name}::{f.dataType.simpleString()} AS {f.name}" for f in _FIELDS
    )
    is_rejected = " OR ".join(_VIOLATION_CONDITIONS.values())
    return f"SELECT {cast_columns} FROM ({unvalidated_report(orders)}) WHERE NOT ({is_rejected})"


def with_actions(
    after_sql: str, before_sql: str, changed_sql: str, owner_column: str = "customer_id"
) -> str:
    """Return SQL adding ``action`` to a refreshed report, given its old rows and changed orders."""
    return f"""
    SELECT a.*, CASE
        WHEN b.{owner_column} IS NULL THEN 'inserted'
        WHEN a.{owner_column} IN (SELECT {owner_column} FROM ({changed_sql})) THEN 'updated'
        ELSE 'kept' END AS action
    FROM ({after_sql}) a
    LEFT JOIN ({before_sql}) b ON a.{owner_column} = b.{owner_column} AND a.report_period = b.report_period
    """


CHANGED_ORDERS = f"SELECT * FROM ({MATCHED_ORDERS}) WHERE latest_stamp > {LAST_REFRESH}"
CURRENT_REPORT = report(MATCHED_ORDERS)
EARLIER_REPORT = report(
    f"FROM ({MATCHED_ORDERS}) WHERE order_load_dttm <= {LAST_REFRESH}"
)

CRAFTSMAN_REPORT = f"""
SELECT craftsman_id, report_period, sum(product_price)::DECIMAL(25, 2) AS order_money,
    round(sum(product_price) * 0.1)::BIGINT AS platform_money, count(*) AS count_order,
    count(DISTINCT customer_id) AS count_customer,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status <> 'done') AS count_order_not_done,
    quantile_cont(diff_order_date, 0.5)::DECIMAL(10, 1) AS median_time_order_completed,
    winner AS top_product_category
FROM ({DATED_ORDERS})
JOIN ({_mode_with_counts(DATED_ORDERS, "craftsman_id, report_period", "product_type")})
    USING (craftsman_id, report_period)
GROUP BY ALL
"""

ORDER_DELTA = f"""
SELECT {", ".join(field.name for field in FLAT_ORDER_FIELDS)},
    order_load_dttm, craftsman_load_dttm, customer_load_dttm, product_load_dttm
FROM ({CHANGED_ORDERS})
"""

REFRESH_WORKLOAD = f"""
WITH known AS (SELECT customer_id, count(*) AS n FROM ({EARLIER_REPORT}) GROUP BY ALL)
SELECT customer_id, n IS NOT NULL AS is_known, coalesce(n, 0) AS report_rows,
    count(*) FILTER (latest_stamp > {LAST_REFRESH}) AS changed_orders,
    count(*) FILTER (dimension_stamp > {LAST_REFRESH} AND order_load_dttm <= {LAST_REFRESH})
        AS dimension_only_orders,
    count(*) AS all_orders
FROM ({MATCHED_ORDERS}) LEFT JOIN known USING (customer_id)
GROUP BY ALL HAVING changed_orders > 0
"""

FAVOURITE_CATEGORIES = f"""
SELECT customer_id, report_period, winner AS top_product_category,
    winner_orders AS category_orders, all_orders AS count_order, tied AS tied_categories
FROM ({_mode_with_counts(DATED_ORDERS, "customer_id, report_period", "product_type")})
"""

FAVOURITE_CRAFTSMEN = f"""
SELECT customer_id, winner AS top_craftsman_id, craftsman_name,
    winner_orders AS craftsman_orders, all_orders AS count_order, tied AS tied_craftsmen
FROM ({_mode_with_counts(MATCHED_ORDERS, "customer_id", "craftsman_id")})
JOIN d_craftsman ON craftsman_id = winner
"""

STRONGEST_MONTHS = f"""
SELECT r.*, category_orders
FROM ({CURRENT_REPORT}) r JOIN ({FAVOURITE_CATEGORIES}) USING (customer_id, report_period)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY category_orders DESC, report_period
) = 1
"""

CONSTRAINT_VIOLATIONS = f"WITH unscreened AS ({unvalidated_report(MATCHED_ORDERS)})" + union(
    f"""
    SELECT customer_id, report_period, '{name}' AS column_name, '{kind}' AS violation, count_order
    FROM unscreened WHERE {condition}
    """ for (name, kind), condition in _VIOLATION_CONDITIONS.items()
)
