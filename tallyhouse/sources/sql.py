"""Reference implementation of staging in DuckDB SQL, for tests to compare against."""

from tallyhouse.model import STAGED

_COLUMNS = ", ".join(STAGED.columns)

SOURCE_ROWS = f"""
SELECT DISTINCT source, {_COLUMNS} FROM (
    SELECT 'src1' AS source, * FROM src1_orders_wide
    UNION ALL BY NAME
    SELECT 'src2' AS source, *
    FROM src2_orders_customers JOIN src2_masters_products USING (product_id, craftsman_id)
    UNION ALL BY NAME
    SELECT 'src3' AS source, *
    FROM src3_orders
    JOIN src3_craftsmen USING (craftsman_id)
    JOIN src3_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 'ext' AS source, * FROM ext_products_orders JOIN ext_customers USING (customer_id)
)
"""

STAGED_ROWS = f"SELECT DISTINCT {_COLUMNS} FROM ({SOURCE_ROWS})"
