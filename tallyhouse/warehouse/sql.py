"""DuckDB SQL for the star schema joins, shared by the other packages' queries."""

from collections.abc import Iterable

from tallyhouse.defaults import LAST_LOAD_DATE, LAST_REFRESH_DATE, RUN_TIME

RUN_TIMESTAMP = f"TIMESTAMP '{RUN_TIME}'"
LAST_LOAD = f"DATE '{LAST_LOAD_DATE}'"
LAST_REFRESH = f"DATE '{LAST_REFRESH_DATE}'"


def union(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def matched_orders(prefix: str = "") -> str:
    """Return SQL that inner joins orders to all three dimensions, using prefixed table names."""
    return f"""
    SELECT o.* EXCLUDE (load_dttm),
        craftsman_name, craftsman_email,
        product_name, product_description, product_type, product_price,
        customer_name, customer_address, customer_birthday, customer_email,
        (order_completion_date - order_created_date)::INT AS diff_order_date,
        strftime(order_created_date, '%Y-%m') AS report_period,
        o.load_dttm AS order_load_dttm, m.load_dttm AS craftsman_load_dttm,
        c.load_dttm AS customer_load_dttm, p.load_dttm AS product_load_dttm,
        greatest(m.load_dttm, c.load_dttm, p.load_dttm) AS dimension_stamp,
        greatest(m.load_dttm, c.load_dttm, p.load_dttm, o.load_dttm) AS latest_stamp
    FROM {prefix}f_order o
    JOIN {prefix}d_craftsman m USING (craftsman_id)
    JOIN {prefix}d_product p USING (product_id)
    JOIN {prefix}d_customer c USING (customer_id)
    """


MATCHED_ORDERS = matched_orders()
DATED_ORDERS = f"SELECT * FROM ({MATCHED_ORDERS}) WHERE order_created_date IS NOT NULL"
PRICED_ORDERS = """
SELECT f_order.*, product_type, product_price,
    order_completion_date - order_created_date AS days,
    strftime(order_created_date, '%Y-%m') AS report_period
FROM f_order JOIN d_product USING (product_id)
WHERE order_created_date IS NOT NULL
"""
