"""DuckDB reference queries for testing the observed (non-predicted) columns of model outputs."""

from tallyhouse.defaults import DEMAND_FROM, FORECAST_DATE, RUN_TIME, TRAINING_CUTOFF
from tallyhouse.warehouse.sql import PRICED_ORDERS

_CUTOFF, _FORECAST, _TODAY = (
    f"DATE '{day}'" for day in (TRAINING_CUTOFF, FORECAST_DATE, RUN_TIME.date())
)

HELD_OUT_PRODUCTS = f"""
SELECT product_id, nullif(lower(trim(product_type, ' ')), '') AS known_type
FROM d_product WHERE known_type IS NULL OR load_dttm >= {_CUTOFF}
"""

HELD_OUT_ORDERS = f"""
SELECT order_id, if(days >= 0, days, NULL)::INT AS actual_days
FROM ({PRICED_ORDERS}) WHERE order_created_date >= {_CUTOFF}
"""

MEDIAN_TRAINING_DAYS = f"""
SELECT median(days) FROM ({PRICED_ORDERS}) WHERE days >= 0 AND order_completion_date < {_CUTOFF}
"""

REPEAT_OUTCOMES = f"""
SELECT customer_id, count(*) FILTER (order_created_date < {_FORECAST}) AS past_orders,
    count(*) FILTER (
        order_created_date >= {_FORECAST} AND order_created_date < {_FORECAST} + INTERVAL 3 MONTH
    ) > 0 AS ordered_again
FROM f_order GROUP BY ALL HAVING past_orders > 0
"""

CUSTOMER_CRAFTSMAN_LINKS = f"""
SELECT customer_id, craftsman_id, min(order_created_date) < {_CUTOFF} AS in_history
FROM f_order WHERE order_created_date IS NOT NULL GROUP BY ALL
"""

CUSTOMER_RFM = f"""
SELECT customer_id, ({_TODAY} - max(order_created_date))::INT AS recency_days,
    count(*) AS count_order, sum(product_price)::DECIMAL(25, 2) AS customer_money
FROM ({PRICED_ORDERS}) WHERE order_created_date < {_TODAY} AND product_price >= 0 GROUP BY ALL
"""

MONTHLY_DEMAND = f"""
WITH placed AS (
    SELECT product_type, date_diff('month', DATE '{DEMAND_FROM}', order_created_date) AS placed_in
    FROM ({PRICED_ORDERS})
)
SELECT product_type, strftime(DATE '{DEMAND_FROM}' + to_months(ahead), '%Y-%m') AS report_period,
    count(*) FILTER (placed_in = ahead) AS actual_orders,
    count(*) FILTER (placed_in = -1) AS baseline_orders
FROM (SELECT *, unnest(range(12)) AS ahead FROM placed)
GROUP BY product_type, ahead HAVING min(placed_in) < 0
"""
