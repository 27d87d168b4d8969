"""DuckDB reference queries that the tests compare the analytics jobs against.

For approximate jobs, the query returns the exact values used to check the estimate's accuracy.
"""

from tallyhouse.model import DIMENSIONS
from tallyhouse.warehouse.sql import DATED_ORDERS, LAST_LOAD, PRICED_ORDERS, union

REVENUE_TOTALS = f"""
SELECT ['month_category', 'month', 'category', 'total'][grouping(report_period, product_type) + 1]
        AS level,
    report_period, product_type, count(*) AS count_order,
    count(DISTINCT customer_id) AS count_customer,
    sum(product_price)::DECIMAL(25, 2) AS customer_money,
    round(sum(product_price) * 0.1)::BIGINT AS platform_money
FROM ({DATED_ORDERS}) GROUP BY CUBE (report_period, product_type) HAVING count(*) > 0
"""

TOP_CUSTOMERS = f"""
WITH ranked AS (
    SELECT date_trunc('month', order_created_date) AS month, customer_id, customer_name,
        sum(product_price)::DECIMAL(25, 2) AS customer_money, count(*) AS count_order,
        row_number() OVER (PARTITION BY month ORDER BY customer_money DESC, customer_id) AS place
    FROM ({DATED_ORDERS}) WHERE product_price IS NOT NULL GROUP BY 1, 2, 3
)
SELECT strftime(a.month, '%Y-%m') AS report_period, a.place AS position, a.customer_id,
    a.customer_name, a.customer_money, a.count_order, b.place AS previous_position
FROM ranked a
LEFT JOIN ranked b ON a.customer_id = b.customer_id AND a.month = b.month + INTERVAL 1 MONTH
WHERE a.place <= 10
"""

COMPLETION_QUANTILES = f"""
SELECT product_type, report_period, count(*) AS count_order, count(days) AS completed_orders,
    quantile_cont(days::DOUBLE, 0.5)::DECIMAL(12, 2) AS median_days,
    quantile_cont(days::DOUBLE, 0.9)::DECIMAL(12, 2) AS p90_days,
    quantile_cont(days::DOUBLE, 0.99)::DECIMAL(12, 2) AS p99_days
FROM ({PRICED_ORDERS}) GROUP BY ALL
"""

MEDIAN_BOUNDS = f"""
SELECT customer_id, report_period, count(diff_order_date) AS completed_orders,
    list_sort(list(diff_order_date))[(49 * completed_orders + 99) // 100] AS lowest,
    list_sort(list(diff_order_date))[51 * completed_orders // 100 + 1] AS highest
FROM ({DATED_ORDERS}) GROUP BY 1, 2
"""

BACKLOG = """
WITH dated AS (FROM f_order WHERE order_created_date IS NOT NULL)
SELECT craftsman_id, backlog_date, count(*) FILTER (step = 1) AS opened,
    count(*) FILTER (step = -1) AS closed,
    (sum(sum(step)) OVER (PARTITION BY craftsman_id ORDER BY backlog_date))::BIGINT AS open_orders
FROM (
    SELECT craftsman_id, order_created_date AS backlog_date, 1 AS step FROM dated
    UNION ALL
    SELECT craftsman_id, greatest(order_created_date, order_completion_date), -1
    FROM dated WHERE order_completion_date IS NOT NULL
)
GROUP BY 1, 2
"""

OVERDUE_ORDERS = f"""
SELECT order_id, craftsman_id, customer_id, product_type, order_status,
    ({LAST_LOAD} - order_created_date)::INT AS age_days,
    (quantile_cont(if(days >= 0, days, NULL)::DOUBLE, 0.99) OVER category)::DECIMAL(12, 2)
        AS limit_days
FROM ({PRICED_ORDERS})
WINDOW category AS (PARTITION BY product_type)
QUALIFY order_status IN ('created', 'in progress', 'delivery') AND age_days > limit_days
"""

COHORT_RETENTION = """
WITH dated AS (
    SELECT *, min(order_created_date) OVER (PARTITION BY customer_id) AS first_day,
        strftime(first_day, '%Y-%m') AS cohort_period
    FROM f_order WHERE order_created_date IS NOT NULL
),
sizes AS (SELECT cohort_period, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_period, date_diff('month', first_day, order_created_date)::INT AS months_since,
    count(*) AS count_order, count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_period) GROUP BY 1, 2, cohort_size
"""

EXACT_BUYERS = f"""
WITH bought AS (SELECT *, date_trunc('month', order_created_date) AS month FROM ({PRICED_ORDERS}))
SELECT m.product_type, m.report_period, count(*) FILTER (b.month = m.month) AS count_order,
    count(DISTINCT customer_id) FILTER (b.month = m.month) AS month_customers,
    count(DISTINCT customer_id) AS year_customers
FROM (SELECT DISTINCT product_type, report_period, month FROM bought) m
JOIN bought b ON b.product_type IS NOT DISTINCT FROM m.product_type
    AND b.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY ALL
"""

KEY_COUNTS = union(f"""
    SELECT '{dimension.id_column}' AS key_column, {dimension.id_column} AS key_value, count(*) AS orders
    FROM f_order GROUP BY ALL
    """ for dimension in DIMENSIONS)

_PAGERANK_ITERATION_CTES = ", ".join(f"""
    scores_{n + 1} AS (
        SELECT neighbour AS node, count(*) AS degree, 0.15 + 0.85 * sum(score / s.degree) AS score
        FROM edges JOIN scores_{n} s USING (node) GROUP BY neighbour
    )
    """ for n in range(10))

NETWORK_RANK = f"""
WITH edges AS (
    SELECT 'm' || craftsman_id AS node, 'c' || customer_id AS neighbour FROM f_order
    UNION SELECT 'c' || customer_id, 'm' || craftsman_id FROM f_order
),
scores_0 AS (SELECT node, count(*) AS degree, 1::DOUBLE AS score FROM edges GROUP BY node),
{_PAGERANK_ITERATION_CTES}
SELECT node[2:]::BIGINT AS craftsman_id, degree AS count_customer, score
FROM scores_10 WHERE node LIKE 'm%'
"""

PRICE_VERSIONS = """
SELECT min(p.product_id) AS product_id, min(min(p.product_id)) OVER article AS article_id,
    (row_number() OVER history)::INT AS version, product_price,
    (product_price - lag(product_price) OVER history)::DECIMAL(16, 2) AS price_change,
    count(order_id) AS count_order, min(order_created_date) AS first_order_date,
    max(order_created_date) AS last_order_date
FROM d_product p LEFT JOIN f_order USING (product_id)
WHERE product_name || product_description || product_price IS NOT NULL
GROUP BY product_name, product_description, product_price
WINDOW article AS (PARTITION BY product_name, product_description),
    history AS (article ORDER BY min(order_created_date) NULLS LAST, product_price)
QUALIFY count(*) OVER article > 1
"""
