"""DuckDB SQL reference implementations of the quality checks, used by tests to verify results."""

from tallyhouse.model import DIMENSIONS, ORDER_NATURAL_KEY, STAGED, STAR_TABLES, TEXT
from tallyhouse.reports.sql import CURRENT_REPORT, report
from tallyhouse.sources.sql import SOURCE_ROWS, STAGED_ROWS
from tallyhouse.sources.systems import SOURCES
from tallyhouse.warehouse.sql import (
    MATCHED_ORDERS,
    RUN_TIMESTAMP,
    all_not_null,
    matched_orders,
    union,
)

_ORDER_KEY = ", ".join(ORDER_NATURAL_KEY)

QUARANTINED_ROWS = f"""
SELECT *, concat_ws(',',
    if(craftsman_name || craftsman_email IS NULL, 'null_craftsman_key', NULL),
    if(product_name || product_description || product_price IS NULL, 'null_product_key', NULL),
    if(customer_name || customer_email IS NULL, 'null_customer_key', NULL),
    if(order_created_date IS NULL, 'undated', NULL),
    if(customer_address || customer_birthday || product_type IS NULL, 'null_report_value', NULL),
    if(order_status IN ('created', 'in progress', 'delivery', 'done'), NULL, 'unknown_status'),
    if(order_completion_date < order_created_date, 'completed_early', NULL),
    if(product_price NOT BETWEEN 0 AND 99999999.99, 'price_range', NULL)
) AS reasons
FROM ({STAGED_ROWS}) WHERE reasons <> ''
"""

UNMATCHED_ORDERS = union(f"""
    SELECT '{source.name}' AS source, '{lookup.subject}' AS missing,
        NOT ({all_not_null(lookup.on)}) AS null_reference,
        order_id, product_id, craftsman_id, customer_id, order_created_date
    FROM {source.orders.name} ANTI JOIN {lookup.table.name} USING ({", ".join(lookup.on)})
    """ for source in SOURCES for lookup in source.lookups)

_ENTITIES = {"row": STAGED.columns, "order": ORDER_NATURAL_KEY} | {
    dimension.entity: dimension.key for dimension in DIMENSIONS
}

SOURCE_OVERLAP = f"WITH sent AS ({SOURCE_ROWS})" + union(f"""
    SELECT '{entity}' AS entity, sources, count(*) AS entity_count
    FROM (
        SELECT string_agg(DISTINCT source, ',' ORDER BY source) AS sources
        FROM sent WHERE {entity == "row"} OR {all_not_null(key)} GROUP BY {", ".join(key)}
    )
    GROUP BY sources
    """ for entity, key in _ENTITIES.items())

COLUMN_PROFILE = union(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
        coalesce(max(copies), 0) AS top_value_rows,
        if({field.dataType == TEXT}, count(*) FILTER (cell::VARCHAR = ''), NULL) AS empty_count,
        if({field.dataType == TEXT}, max(length(cell::VARCHAR)), NULL)::INT AS max_length
    FROM (
        SELECT {field.name} AS cell, count(cell) OVER (PARTITION BY cell) AS copies
        FROM {table.name}
    )
    """ for source in SOURCES for table in source.tables for field in table.fields)

ATTRIBUTE_CONFLICTS = f"WITH staged AS ({STAGED_ROWS})" + union(f"""
    SELECT '{dim.entity}' AS dimension, {dim.key[0]} AS key_name, {dim.key[1]} AS key_detail,
        {(*dim.key, "NULL")[2]}::DECIMAL(15, 2) AS key_price,
        count(DISTINCT row({", ".join(dim.attributes)})) AS variants, count(*) AS staged_rows,
        coalesce(held, 0) AS stored_rows, if(held > 0, 'abort', 'twins') AS strict_outcome
    FROM staged
    LEFT JOIN (SELECT {", ".join(dim.key)}, count(*) AS held FROM {dim.name} GROUP BY ALL)
        USING ({", ".join(dim.key)})
    WHERE {all_not_null(dim.key)} GROUP BY {", ".join(dim.key)}, held HAVING variants > 1
    """ for dim in DIMENSIONS)

ORDER_COLLISIONS = f"""
SELECT {_ORDER_KEY}, count(*) AS staged_rows, count(DISTINCT order_id) AS source_order_ids,
    count(DISTINCT row(order_status, order_completion_date)) AS states
FROM ({STAGED_ROWS}) WHERE {all_not_null(ORDER_NATURAL_KEY)} GROUP BY ALL HAVING staged_rows > 1
"""

_VIOLATIONS = [
    *(
        (table.name, name, count_expr)
        for table in STAR_TABLES
        for name, count_expr in {
            "repeated_id": f"count(*) - count(DISTINCT {table.id_column})",
            "null_key": f"count(*) FILTER (NOT ({all_not_null(table.key)}))",
            "repeated_key": f"""count(*) FILTER ({all_not_null(table.key)})
                - count(DISTINCT row({", ".join(table.key)})) FILTER ({all_not_null(table.key)})""",
        }.items()
    ),
    *(
        (
            table,
            name,
            f"count(*) FILTER ({dim.id_column} NOT IN (SELECT {dim.id_column} FROM {other_table}))",
        )
        for dim in DIMENSIONS
        for table, name, other_table in (
            (dim.name, "unreferenced", "f_order"),
            ("f_order", f"missing_{dim.entity}", dim.name),
        )
    ),
]

INTEGRITY_CHECKS = union(f"""
    SELECT '{table}' AS table_name, '{name}' AS check_name, {count_expr} AS violations,
        count(*) AS row_count
    FROM {table}
    """ for table, name, count_expr in _VIOLATIONS)


def _order_states(orders_sql: str) -> str:
    return f"""
    SELECT {_ORDER_KEY}, list_sort(list(DISTINCT row(order_status, order_completion_date))) states
    FROM ({orders_sql}) WHERE {all_not_null(ORDER_NATURAL_KEY)} GROUP BY ALL
    """


RECONCILIATION = f"""
SELECT strftime(order_created_date, '%Y-%m') AS report_period,
    CASE WHEN w.states IS NULL THEN 'source_only' WHEN s.states IS NULL THEN 'warehouse_only'
        WHEN s.states IS NOT DISTINCT FROM w.states THEN 'same' ELSE 'different' END AS outcome,
    count(*) AS order_count, sum(product_price)::DECIMAL(25, 2) AS order_money
FROM ({_order_states(STAGED_ROWS)}) s FULL JOIN ({_order_states(MATCHED_ORDERS)}) w USING ({_ORDER_KEY})
GROUP BY ALL
"""

STALE_OPEN_ORDERS = f"""
SELECT order_id, product_id, craftsman_id, customer_id, order_created_date, order_status,
    product_price, ({RUN_TIMESTAMP}::DATE - order_created_date)::INT AS age_days
FROM ({MATCHED_ORDERS}) ANTI JOIN ({STAGED_ROWS}) USING ({_ORDER_KEY})
WHERE order_status IN ('created', 'in progress', 'delivery')
"""

REPORT_COVERAGE = f"""
SELECT strftime(o.order_created_date, '%Y-%m') AS report_period, count(*) AS stored_orders,
    count(r.customer_id) AS reported_orders,
    count(f.order_id) - count(r.customer_id) AS rejected_orders,
    count(*) - count(f.order_id) AS orphaned_orders, 0::BIGINT AS unaccounted_orders
FROM f_order o
LEFT JOIN ({MATCHED_ORDERS}) f USING (order_id)
LEFT JOIN ({CURRENT_REPORT}) r
    ON r.customer_id = f.customer_id AND r.report_period = f.report_period
GROUP BY 1
"""

_MATCH_KEYS = """
SELECT customer_id AS id, customer_address AS address,
    nullif(lower(trim(customer_name, ' ')), '') AS name,
    nullif(lower(trim(customer_email, ' ')), '') AS email,
    nullif(customer_birthday, DATE '1900-01-01') AS birthday
FROM d_customer
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE clues AS ({_MATCH_KEYS}),
links AS (
    SELECT a.id, b.id AS other FROM clues a JOIN clues b USING (email)
    UNION SELECT a.id, b.id FROM clues a JOIN clues b USING (name, birthday)
),
reach AS (
    SELECT id AS customer_id, id FROM clues
    UNION SELECT customer_id, other FROM reach JOIN links USING (id)
)
SELECT customer_id, min(id) AS person_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

REPORT_BY_PERSON = f"""
WITH joint_f_order AS (
    SELECT f_order.* REPLACE (person_id AS customer_id)
    FROM f_order JOIN ({IDENTITY_GROUPS}) USING (customer_id)
),
{", ".join(f"joint_{dim.name} AS (FROM {dim.name})" for dim in DIMENSIONS)}
{report(matched_orders("joint_"))}
"""

# DuckDB's levenshtein counts bytes, so check for a single edit at each character position instead.
NEAR_DUPLICATES = f"""
WITH clues AS ({_MATCH_KEYS})
SELECT a.id AS customer_id, b.id AS other_customer_id, (a.name <> b.name)::INT AS edits,
    coalesce(a.address = b.address, false) AS same_address
FROM clues a JOIN clues b ON a.birthday = b.birthday AND a.id < b.id
WHERE list_bool_or([
    left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
        OR substr(a.name, i + 1) = substr(b.name, i + 2)
    )
    FOR i IN range(length(a.name) + 1)
])
"""
