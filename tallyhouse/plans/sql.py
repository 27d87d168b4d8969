"""DuckDB reference queries that compute each job's expected results for the tests.

The surrogate keys of new rows are unspecified. These queries generate their own, and either omit
them from the result or return them as null.
"""

from tallyhouse.defaults import INACTIVE_BEFORE, REFRESH_TIMES
from tallyhouse.model import (
    DIMENSIONS,
    FLAT_ORDER_FIELDS,
    ORDERS,
    STAGED,
    STAR_TABLES,
    MergedTable,
)
from tallyhouse.quality.sql import IDENTITY_GROUPS
from tallyhouse.reports import sql as reports
from tallyhouse.reports.customer import REPORT
from tallyhouse.sources.sql import SOURCE_ROWS, STAGED_ROWS
from tallyhouse.warehouse.sql import (
    MATCHED_ORDERS,
    LAST_LOAD,
    LAST_REFRESH,
    RUN_TIMESTAMP,
    all_not_null,
    matched_orders,
    union,
)

_DETAIL_COLUMNS = ", ".join(name for name in STAGED.columns if not name.endswith("_id"))


def _dimension_candidates(dimension: MergedTable, staged: str = "staged") -> str:
    key = ", ".join(dimension.key)
    attributes = ", ".join(dimension.attributes)
    tiebreakers = ", ".join(f"{name} DESC NULLS LAST" for name in dimension.attributes)
    return f"""
    SELECT {key}, {attributes} FROM {staged} GROUP BY {key}, {attributes}
    QUALIFY NOT ({all_not_null(dimension.key)}) OR row_number() OVER (
        PARTITION BY {key} ORDER BY max(order_created_date) DESC NULLS LAST, {tiebreakers}
    ) = 1
    """


def _resolved_orders(prefix: str, staged: str = "staged") -> str:
    lookup_joins = " ".join(f"""JOIN (
            SELECT {", ".join(dim.key)}, min({dim.id_column}) AS id
            FROM {prefix}{dim.name} GROUP BY ALL
        ) {dim.entity} USING ({", ".join(dim.key)})""" for dim in DIMENSIONS)
    return f"""
    SELECT product.id AS product_id, craftsman.id AS craftsman_id, customer.id AS customer_id,
        order_created_date, order_completion_date, order_status
    FROM {staged} {lookup_joins}
    """


def _order_candidates(prefix: str, staged: str = "staged") -> str:
    return f"""
    SELECT * FROM ({_resolved_orders(prefix, staged)})
    QUALIFY order_created_date IS NULL OR row_number() OVER (
        PARTITION BY {", ".join(ORDERS.key)}
        ORDER BY
            list_position(['done', 'delivery', 'in progress', 'created'], order_status) NULLS LAST,
            order_status NULLS LAST, order_completion_date DESC NULLS LAST
    ) = 1
    """


def _merged(
    table: MergedTable,
    candidates: str,
    input_prefix: str = "",
    run_timestamp: str = RUN_TIMESTAMP,
) -> str:
    id_col = table.id_column
    key = ", ".join(table.key)
    update_exprs = ", ".join(
        f"if(offered, o.{n}, s.{n}) AS {n}" for n in table.attributes
    )
    max_id = f"""(
        SELECT coalesce(max({id_col}), 0)
        FROM (SELECT {id_col} FROM {input_prefix}{table.name} UNION SELECT {id_col} FROM {input_prefix}f_order)
    )"""
    return f"""
    WITH offers AS ({candidates})
    SELECT {id_col}, stored_id, {", ".join(table.columns[1:])}, action FROM (
        SELECT {id_col}, {id_col} AS stored_id, {key}, {update_exprs},
            if(offered, {run_timestamp}, load_dttm) AS load_dttm,
            if(offered, 'updated', 'kept') AS action
        FROM {input_prefix}{table.name} s
        LEFT JOIN (SELECT *, true AS offered FROM offers) o USING ({key})
        UNION ALL BY NAME
        SELECT {max_id} + row_number() OVER () AS {id_col}, offers.*,
            {run_timestamp} AS load_dttm, 'inserted' AS action
        FROM offers ANTI JOIN {input_prefix}{table.name} USING ({key})
    )
    """


def _load_ctes(
    input_prefix: str = "",
    output_prefix: str = "new_",
    run_timestamp: str = RUN_TIMESTAMP,
    staged: str = "staged",
) -> str:
    """Return CTEs for the four star schema tables after merging ``staged`` into them."""
    candidates = {dim: _dimension_candidates(dim, staged) for dim in DIMENSIONS}
    candidates[ORDERS] = _order_candidates(output_prefix, staged)
    return ", ".join(
        f"{output_prefix}{table.name} AS MATERIALIZED ({_merged(table, query, input_prefix, run_timestamp)})"
        for table, query in candidates.items()
    )


def _load_summary(input_prefix: str = "", output_prefix: str = "new_") -> str:
    return union(f"""
        SELECT '{table.name}' AS table_name,
            count(*) FILTER (n.action = 'inserted') AS inserted_rows,
            count(*) FILTER (n.action = 'updated') AS updated_rows,
            count(s.load_dttm) FILTER (
                {" OR ".join(f"n.{name} IS DISTINCT FROM s.{name}" for name in table.attributes)}
            ) AS changed_rows,
            count(*) AS row_count
        FROM {output_prefix}{table.name} n LEFT JOIN {input_prefix}{table.name} s USING ({table.id_column})
        """ for table in STAR_TABLES)


def merged_dimension(dimension: MergedTable, staged: str = STAGED_ROWS) -> str:
    """Return a query for a dimension after merging the staged rows into it."""
    merge_query = _merged(dimension, _dimension_candidates(dimension))
    return f"WITH staged AS ({staged}) SELECT * EXCLUDE ({dimension.id_column}) FROM ({merge_query})"


_ENRICHED_ORDERS = f"""
SELECT o.stored_id, {_DETAIL_COLUMNS}, o.load_dttm, o.action
FROM new_f_order o
LEFT JOIN new_d_craftsman USING (craftsman_id)
LEFT JOIN new_d_product USING (product_id)
LEFT JOIN new_d_customer USING (customer_id)
"""


def loaded_orders(staged: str = STAGED_ROWS) -> str:
    """Return a query for all orders and their dimension attributes after loading staged rows."""
    return f"WITH staged AS ({staged}), {_load_ctes()} {_ENRICHED_ORDERS}"


_STAGED_CTE = f"WITH staged AS ({STAGED_ROWS})"
_LOADED_CTES = f"{_STAGED_CTE}, {_load_ctes()}, found AS ({matched_orders('new_')})"

MERGED_CRAFTSMEN, MERGED_PRODUCTS, MERGED_CUSTOMERS = map(merged_dimension, DIMENSIONS)
RESOLVED_ORDERS = f"{_STAGED_CTE} {_resolved_orders('')}"
MERGED_ORDERS = f"""
{_STAGED_CTE} SELECT * EXCLUDE (order_id) FROM ({_merged(ORDERS, _order_candidates(""))})
"""
LOADED_ORDERS = loaded_orders()

FIRST_LOAD = f"""
{_STAGED_CTE}, {", ".join(f"no_{t.name} AS (FROM {t.name} WHERE false)" for t in STAR_TABLES)},
{_load_ctes("no_")}
SELECT {_DETAIL_COLUMNS}, load_dttm FROM ({_ENRICHED_ORDERS})
"""

REPLAY_SUMMARY = f"""
{_LOADED_CTES}, {_load_ctes("new_", "newer_", f"{RUN_TIMESTAMP} + INTERVAL 1 DAY")}
SELECT 1 AS run_number, * FROM ({_load_summary()})
UNION ALL SELECT 2, * FROM ({_load_summary("new_", "newer_")})
"""

ONBOARDING_SUMMARY = f"""
WITH staged AS (FROM ({SOURCE_ROWS}) WHERE source = 'ext'), {_load_ctes()} FROM ({_load_summary()})
"""

OVERWRITTEN_VALUES = _LOADED_CTES + union(f"""
    SELECT '{table.name}' AS table_name, {table.id_column} AS row_id, '{name}' AS column_name,
        s.{name}::VARCHAR AS old_value, n.{name}::VARCHAR AS new_value
    FROM {table.name} s JOIN new_{table.name} n USING ({table.id_column})
    WHERE s.{name} IS DISTINCT FROM n.{name}
    """ for table in STAR_TABLES for name in table.attributes)

STATUS_TRANSITIONS = f"""
{_LOADED_CTES}, moves AS (
    SELECT s.order_status AS old_status, n.order_status AS new_status,
        ['created', 'in progress', 'delivery', 'done'] AS path,
        list_position(path, new_status) - list_position(path, old_status) AS steps
    FROM f_order s JOIN new_f_order n USING (order_id) WHERE action = 'updated'
)
SELECT old_status, new_status,
    CASE WHEN old_status IS NOT DISTINCT FROM new_status THEN 'same' WHEN steps > 0 THEN 'forward'
        WHEN steps < 0 THEN 'backward' ELSE 'unranked' END AS direction,
    count(*) AS order_count
FROM moves GROUP BY ALL
"""

UNMATCHABLE_ROWS = union(f"""
    SELECT '{dim.name}' AS table_name, {dim.id_column} AS row_id, load_dttm
    FROM {dim.name} ANTI JOIN f_order USING ({dim.id_column}) WHERE NOT ({all_not_null(dim.key)})
    """ for dim in DIMENSIONS)

NEW_PRODUCT_IDS = f"""
{_STAGED_CTE}
SELECT (SELECT coalesce(max(product_id), 0) FROM d_product)
    + row_number() OVER (ORDER BY product_name, product_description, product_price) AS product_id, *
FROM (
    SELECT product_name, product_description, product_price FROM staged
    EXCEPT SELECT product_name, product_description, product_price FROM d_product
)
WHERE COLUMNS(*) IS NOT NULL
"""

_SURVIVOR_JOINS = " ".join(f"""LEFT JOIN (
        SELECT {dim.id_column}, min({dim.id_column}) OVER (PARTITION BY {", ".join(dim.key)}) id
        FROM {dim.name} WHERE {all_not_null(dim.key)}
    ) {dim.entity} USING ({dim.id_column})""" for dim in DIMENSIONS)

REPOINTED_ORDERS = f"""
SELECT order_id, o.product_id AS old_product_id, o.craftsman_id AS old_craftsman_id,
    o.customer_id AS old_customer_id, coalesce(product.id, o.product_id) AS product_id,
    coalesce(craftsman.id, o.craftsman_id) AS craftsman_id,
    coalesce(customer.id, o.customer_id) AS customer_id, {RUN_TIMESTAMP} AS load_dttm
FROM f_order o {_SURVIVOR_JOINS}
WHERE product.id <> o.product_id OR craftsman.id <> o.craftsman_id OR customer.id <> o.customer_id
"""


def _mask_new_ids(report_query: str) -> str:
    return f"""
    SELECT * REPLACE (
        if(customer_id IN (SELECT customer_id FROM d_customer), customer_id, NULL) AS customer_id,
        if(top_craftsman_id IN (SELECT craftsman_id FROM d_craftsman), top_craftsman_id, NULL)
            AS top_craftsman_id
    ) FROM ({report_query})
    """


_LOADED_REPORT = reports.report("FROM found")

REPORT_AFTER_FULL_RUN = f"""
{_LOADED_CTES}
SELECT *, (SELECT coalesce(max(dimension_stamp), {RUN_TIMESTAMP})::DATE FROM found) AS load_date
FROM ({_mask_new_ids(_LOADED_REPORT)})
"""

REPORT_AFTER_NIGHTLY_RUN = _LOADED_CTES + _mask_new_ids(
    reports.with_actions(
        _LOADED_REPORT,
        reports.CURRENT_REPORT,
        f"FROM found WHERE latest_stamp > {LAST_LOAD}",
    )
)

_DISTINCT_CANDIDATES = {
    **{
        dim: f"SELECT DISTINCT {', '.join(dim.key + dim.attributes)} FROM staged"
        for dim in DIMENSIONS
    },
    ORDERS: _resolved_orders("new_"),
}
_CONFLICTS = union(f"""
    SELECT '{table.name}' AS table_name, count(*) AS violations,
        (SELECT count(*) FROM {table.name}) AS rows_before,
        (SELECT count(*) FROM new_{table.name}) AS rows_after
    FROM (
        SELECT 1 FROM ({candidates}) WHERE {all_not_null(table.key)}
        GROUP BY {", ".join(table.key)} HAVING count(*) > 1
    )
    """ for table, candidates in _DISTINCT_CANDIDATES.items())

STRICT_OUTCOME = f"""
{_LOADED_CTES}, checked AS (
    {_CONFLICTS}
    UNION ALL
    SELECT 'report', (SELECT count(*) FROM ({reports.unvalidated_report("FROM found")})) - count(*),
        0, count(*)
    FROM ({_LOADED_REPORT})
)
SELECT table_name, violations,
    if(sum(violations) OVER () = 0, 'committed', 'rolled_back') AS outcome,
    if(sum(violations) OVER () = 0, rows_after, rows_before) AS published_rows
FROM checked
"""


def _table_metrics(prefix: str, report_query: str, log_row_count: int) -> str:
    table_queries = (f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count, count(*) AS distinct_ids,
            count(*) FILTER (load_dttm = {RUN_TIMESTAMP}) AS stamped_rows,
            NULL::DECIMAL(25, 2) AS customer_money
        FROM {prefix}{table.name}
        """ for table in STAR_TABLES)
    total_spend = "sum(customer_money)::DECIMAL(25, 2)"
    return union(
        [
            *table_queries,
            f"SELECT 'report', count(*), count(*), NULL, {total_spend} FROM ({report_query})",
            f"SELECT 'load_dates', {log_row_count}, {log_row_count}, NULL, NULL",
        ]
    )


RESTART_METRICS = f"""
{_LOADED_CTES}, untouched AS ({_table_metrics("", reports.CURRENT_REPORT, 1)})
SELECT 'before' AS moment, * FROM untouched
UNION ALL SELECT 'stopped', * FROM untouched
UNION ALL SELECT 'restarted', * FROM ({_table_metrics("new_", _LOADED_REPORT, 2)})
"""

REFRESHED_REPORT = reports.with_actions(
    reports.CURRENT_REPORT, reports.EARLIER_REPORT, reports.CHANGED_ORDERS
)

REFRESHED_CRAFTSMAN_REPORT = reports.with_actions(
    reports.CRAFTSMAN_REPORT,
    f"""SELECT DISTINCT craftsman_id, report_period FROM ({MATCHED_ORDERS})
        WHERE order_load_dttm <= {LAST_REFRESH}""",
    f"FROM ({reports.CHANGED_ORDERS}) WHERE order_created_date IS NOT NULL",
    "craftsman_id",
)

_REPORT_VALUE_COLUMNS = REPORT.columns[1:]

CHANGED_REPORT_ROWS = f"""
WITH earlier AS ({reports.EARLIER_REPORT}), later AS ({reports.CURRENT_REPORT})
SELECT *, if(customer_id IN (SELECT customer_id FROM earlier), 'new_month', 'new_customer')
    AS change, NULL::VARCHAR AS changed_columns
FROM later ANTI JOIN earlier USING (customer_id, report_period)
UNION ALL
SELECT *, 'removed', NULL FROM earlier ANTI JOIN later USING (customer_id, report_period)
UNION ALL
SELECT l.*, 'updated', concat_ws(
    ',', {", ".join(f"if(l.{n} IS DISTINCT FROM e.{n}, '{n}', NULL)" for n in sorted(_REPORT_VALUE_COLUMNS))}
) AS differing
FROM later l JOIN earlier e USING (customer_id, report_period)
WHERE differing <> ''
"""

NEXT_LOAD_DATE = f"""
SELECT {LAST_REFRESH} AS previous_date, count(*) AS changed_orders,
    coalesce(max(dimension_stamp), {RUN_TIMESTAMP})::DATE AS load_date,
    coalesce(max(latest_stamp), {RUN_TIMESTAMP})::DATE AS load_date_with_fact
FROM ({reports.CHANGED_ORDERS})
"""

_REFRESH_CTES = ", ".join(
    f"""
    visible_{n} AS (FROM found WHERE latest_stamp <= TIMESTAMP '{run_time}'),
    changed_{n} AS (FROM visible_{n} WHERE latest_stamp > (SELECT max(day) FROM log_{n - 1})),
    report_{n} AS ({reports.report(f"FROM visible_{n}")}),
    logged_{n} AS (
        SELECT coalesce(max(dimension_stamp), TIMESTAMP '{run_time}')::DATE AS day FROM changed_{n}
    ),
    log_{n} AS (FROM log_{n - 1} UNION ALL FROM logged_{n}),
    run_{n} AS (
        SELECT DATE '{run_time.date()}' AS run_date,
            (SELECT max(day) FROM log_{n - 1}) AS since_date,
            (SELECT count(*) FROM changed_{n}) AS changed_orders,
            (SELECT count(DISTINCT customer_id) FROM changed_{n}) AS touched_customers,
            count(*) FILTER (action = 'inserted') AS inserted_rows,
            count(*) FILTER (action = 'updated') AS updated_rows, count(*) AS report_rows,
            coalesce(sum(customer_money), 0)::DECIMAL(25, 2) AS customer_money,
            (FROM logged_{n}) AS load_date
        FROM ({reports.with_actions(*(f"FROM {name}" for name in cte_names))})
    )
    """
    for n, run_time in enumerate(REFRESH_TIMES, start=1)
    for cte_names in [(f"report_{n}", f"report_{n - 1}", f"changed_{n}")]
)

REFRESH_SERIES = f"""
WITH found AS ({MATCHED_ORDERS}), log_0 AS (SELECT DATE '1900-01-01' AS day),
    report_0 AS (FROM found WHERE false), {_REFRESH_CTES}
{union(f"FROM run_{n + 1}" for n in range(len(REFRESH_TIMES)))}
"""

FLAT_ORDERS = (
    f"SELECT {', '.join(f.name for f in FLAT_ORDER_FIELDS)} FROM ({MATCHED_ORDERS})"
)

EXPORT_TOTALS = f"""
SELECT report_period, count(*) AS row_count, min(customer_id) AS first_customer_id,
    max(customer_id) AS last_customer_id, sum(count_order)::BIGINT AS count_order,
    sum(customer_money)::DECIMAL(25, 2) AS customer_money,
    sum(platform_money)::BIGINT AS platform_money
FROM ({reports.CURRENT_REPORT}) GROUP BY ALL
"""

ADDRESS_HISTORY_ROWS = f"""
{_STAGED_CTE}, starts AS (
    SELECT customer_name, customer_email, order_created_date AS valid_from,
        max(customer_address) AS address
    FROM staged
    WHERE COLUMNS(['customer_name', 'customer_email', 'order_created_date']) IS NOT NULL
    GROUP BY 1, 2, 3
    WINDOW days AS (PARTITION BY customer_name, customer_email ORDER BY order_created_date)
    QUALIFY row_number() OVER days = 1 OR lag(address) OVER days IS DISTINCT FROM address
)
SELECT customer_name, customer_email, (row_number() OVER days)::INT AS version,
    address AS customer_address, valid_from, lead(valid_from) OVER days AS valid_to
FROM starts
WINDOW days AS (PARTITION BY customer_name, customer_email ORDER BY valid_from)
"""

ID_CROSSWALK = f"WITH sent AS ({SOURCE_ROWS})" + union(f"""
    SELECT source, '{dim.entity}' AS entity, {dim.id_column} AS source_id, warehouse_id,
        count(*) AS order_rows
    FROM sent LEFT JOIN (
        SELECT {", ".join(dim.key)}, min({dim.id_column}) AS warehouse_id
        FROM {dim.name} GROUP BY ALL
    ) USING ({", ".join(dim.key)})
    WHERE {dim.id_column} IS NOT NULL GROUP BY ALL
    """ for dim in DIMENSIONS)


def _nightly_run_summary(
    prefix: str, since: str, run_timestamp: str, log_row_count: int
) -> str:
    orders_query = matched_orders(prefix)
    return f"""
    SELECT (
            SELECT coalesce(max(dimension_stamp), {run_timestamp})::DATE
            FROM ({orders_query}) WHERE latest_stamp > {since}
        ) AS load_date,
        (SELECT count(*) FROM {prefix}f_order) AS order_rows, count(*) AS report_rows,
        {log_row_count}::BIGINT AS log_rows,
        coalesce(sum(customer_money), 0)::DECIMAL(25, 2) AS customer_money
    FROM ({reports.report(orders_query)})
    """


_NEXT_RUN_TIMESTAMP = f"{RUN_TIMESTAMP} + INTERVAL 1 DAY"
_FIRST_LOAD_DATE = f"(SELECT greatest({LAST_LOAD}, load_date) FROM first_night)"

RUN_HISTORY_RESULTS = f"""
WITH own AS (SELECT DISTINCT * EXCLUDE (source) FROM ({SOURCE_ROWS}) WHERE source <> 'ext'),
outside AS (FROM ({SOURCE_ROWS}) WHERE source = 'ext'),
{_load_ctes(staged="own")}, {_load_ctes("new_", "newer_", _NEXT_RUN_TIMESTAMP, "outside")},
first_night AS ({_nightly_run_summary("new_", LAST_LOAD, RUN_TIMESTAMP, 2)}),
nights AS (FROM first_night UNION ALL ({_nightly_run_summary("newer_", _FIRST_LOAD_DATE, _NEXT_RUN_TIMESTAMP, 3)})),
attempts(attempt, days, outcome, log_rows) AS (
    VALUES (1, 0, 'loaded', 2), (2, 0, 'repeated', 2), (3, 0, 'refused', 2), (4, -1, 'refused', 2),
        (5, 1, 'loaded', 3)
)
SELECT attempt, {RUN_TIMESTAMP}::DATE + days AS run_date, outcome,
    nights.* REPLACE (if(outcome = 'refused', NULL, load_date) AS load_date)
FROM nights JOIN attempts USING (log_rows)
"""


def _with_placeholders(dimension: MergedTable) -> str:
    id_col = dimension.id_column
    defaults_by_type = {"string": "'unknown'", "date": "DATE '1900-01-01'"}
    placeholders = (
        defaults_by_type.get(f.dataType.simpleString(), "NULL")
        for f in dimension.fields[2:-1]
    )
    return f"""whole_{dimension.name} AS (
        SELECT {", ".join(dimension.columns)} FROM {dimension.name}
        UNION SELECT {id_col}, 'unknown-' || {id_col}, {", ".join(placeholders)}, {RUN_TIMESTAMP}
        FROM f_order ANTI JOIN {dimension.name} USING ({id_col})
    )"""


_MISSING_DIMENSIONS = ", ".join(
    f"if(o.{dim.id_column} IN (SELECT {dim.id_column} FROM {dim.name}), NULL, '{dim.entity}')"
    for dim in DIMENSIONS
)

REPAIRED_ORPHANS = f"""
WITH {", ".join(map(_with_placeholders, DIMENSIONS))}, whole_f_order AS (FROM f_order),
orphans AS (
    SELECT order_id, concat_ws(',', {_MISSING_DIMENSIONS}) AS missing, customer_id,
        strftime(order_created_date, '%Y-%m') AS report_period
    FROM f_order o
)
SELECT orphans.*, count_order, customer_money, top_product_category
FROM orphans LEFT JOIN ({reports.report(matched_orders("whole_"))}) USING (customer_id, report_period)
WHERE missing <> ''
"""

_ERASED_TEXT = "if(erased AND {0} IS NOT NULL, 'erased-' || customer_id, {0}) AS {0}"

ERASED_CUSTOMERS = f"""
WITH persons AS ({IDENTITY_GROUPS}), inactive AS (
    SELECT person_id FROM persons JOIN f_order USING (customer_id) GROUP BY ALL
    HAVING count(*) FILTER (order_created_date < DATE '{INACTIVE_BEFORE}') = count(*)
        AND count(*) FILTER (order_status IN ('created', 'in progress', 'delivery')) = 0
), verdicts AS (
    SELECT customer_id, person_id IN (FROM inactive) AS erased, count(report_period) AS report_rows
    FROM persons LEFT JOIN ({reports.CURRENT_REPORT}) USING (customer_id) GROUP BY 1, person_id
)
SELECT customer_id, {_ERASED_TEXT.format("customer_name")},
    {_ERASED_TEXT.format("customer_address")},
    if(erased AND customer_birthday IS NOT NULL, DATE '1900-01-01', customer_birthday)
        AS customer_birthday,
    {_ERASED_TEXT.format("customer_email")}, if(erased, {RUN_TIMESTAMP}, load_dttm) AS load_dttm,
    erased, report_rows
FROM d_customer JOIN verdicts USING (customer_id)
"""


def _catalog_metrics(prefix: str, report_query: str, logged_dates: str) -> str:
    relations = {table.name: f"{prefix}{table.name}" for table in STAR_TABLES}
    table_queries = (
        f"SELECT '{name}', count(*), max(load_dttm)::DATE, NULL, NULL FROM {relation}"
        for name, relation in (
            relations | {"load_dates": f"(VALUES {logged_dates}) t(load_dttm)"}
        ).items()
    )
    totals_query = f"""
    SELECT 'report' AS table_name, count(*) AS row_count, NULL::DATE AS latest_load_date,
        coalesce(sum(customer_money), 0)::DECIMAL(25, 2) AS customer_money, 19 AS commented_columns
    FROM ({report_query})
    """
    return union([totals_query, *table_queries])


CATALOG_METRICS = f"""
{_LOADED_CTES}, night AS ({_nightly_run_summary("new_", LAST_LOAD, RUN_TIMESTAMP, 2)})
SELECT 'before' AS moment, * FROM ({_catalog_metrics("", reports.CURRENT_REPORT, f"({LAST_LOAD})")})
UNION ALL SELECT 'after', *
FROM ({_catalog_metrics("new_", _LOADED_REPORT, f"({LAST_LOAD}), ((SELECT load_date FROM night))")})
"""
