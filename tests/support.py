"""Helpers for building small test tables and comparing results. All personal data is synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from tallyhouse.model import CRAFTSMEN, CUSTOMERS, ORDERS, PRODUCTS, STAR_TABLES
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.parquet import table_path
from tallyhouse.sources.systems import SOURCES, WIDE_SOURCE
from tallyhouse.warehouse.star import Star

ALL_TABLES = (*(table for source in SOURCES for table in source.tables), *STAR_TABLES)

OLD_LOAD_TIME = datetime(2024, 6, 1, 2)
CURRENT_RUN_TIME = datetime(2025, 1, 1, 3)
NEXT_RUN_TIME = datetime(2025, 1, 2, 3)

_DEFAULT_VALUES = {
    "order_id": 1,
    "order_created_date": date(2024, 3, 5),
    "order_completion_date": None,
    "order_status": "created",
    "craftsman_id": 1,
    "craftsman_name": "Maker",
    "craftsman_address": "1 Kiln Road",
    "craftsman_birthday": date(1970, 1, 2),
    "craftsman_email": "maker@example.test",
    "product_id": 1,
    "product_name": "Mug",
    "product_description": "Blue mug",
    "product_type": "ceramics",
    "product_price": Decimal("100.00"),
    "customer_id": 1,
    "customer_name": "Buyer",
    "customer_address": "2 Market Street",
    "customer_birthday": date(1990, 3, 4),
    "customer_email": "buyer@example.test",
    "load_dttm": OLD_LOAD_TIME,
}


def make_arrow_table(table, rows):
    """Build an Arrow table from row dicts, filling omitted columns with default values."""
    schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in table.fields]
    )
    return pa.Table.from_pylist([_DEFAULT_VALUES | row for row in rows], schema)


def make_df(spark, table, *rows):
    return spark.createDataFrame(
        make_arrow_table(table, rows), table.schema.toNullable()
    )


def make_delivery(spark, *rows):
    return Delivery(
        {WIDE_SOURCE.orders: make_df(spark, WIDE_SOURCE.orders, *rows)}, [WIDE_SOURCE]
    )


def make_star(spark, orders=(), craftsmen=({},), products=({},), customers=({},)):
    """Build a star schema. Each row's ID defaults to its 1-based position in its table."""
    rows_by_table = {
        ORDERS: orders,
        CRAFTSMEN: craftsmen,
        PRODUCTS: products,
        CUSTOMERS: customers,
    }
    return Star(
        {
            table: make_df(
                spark,
                table,
                *({table.id_column: n} | row for n, row in enumerate(rows, 1)),
            )
            for table, rows in rows_by_table.items()
        }
    )


def publish_star(warehouse, **rows):
    """Overwrite the warehouse's four star tables with those ``make_star`` builds from ``rows``."""
    draft = warehouse.begin()
    for table, df in make_star(warehouse.spark, **rows).tables.items():
        draft.write(table, df.coalesce(1))
    return draft.publish()


def write_tables(folder, rows_by_table):
    """Write all twelve tables as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table_path(folder, table),
        )
    return str(folder)


def write_landing_file(folder, table, *rows, without=()):
    """Add one Parquet file to a table's landing folder and return its path."""
    table_dir = Path(table_path(folder, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows).drop_columns(list(without)), file_path)
    return file_path


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as scalars if exactly one column is requested."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns or df.columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def connect_duckdb(folder, **dataframes):
    """Connect to DuckDB, registering the folder's tables and any named DataFrames as views."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(table_path(folder, table)).create_view(table.name)
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def _to_multiset(rows):
    return Counter(
        tuple(round(v, 8) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_same_rows(actual, expected):
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected[:3]}\nmissing rows: {missing[:3]}"


def _to_spark_type(duckdb_type):
    name = str(duckdb_type).lower()
    return {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}.get(
        name, name
    )


def assert_matches_sql(result_df, query, folder, ignored_columns=()):
    """Assert that the result, minus ``ignored_columns``, matches the query's schema and rows."""
    connection = connect_duckdb(folder)
    expected = connection.sql(query)
    actual_df = result_df.drop(*ignored_columns)
    assert actual_df.dtypes == list(
        zip(expected.columns, map(_to_spark_type, expected.types))
    )
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_ids_preserved_and_incremented(result_df, id_column):
    """Assert that existing rows keep their IDs and new rows get unique IDs above the stored max."""
    id_pairs = values(result_df, id_column, "stored_id")
    assert len({row_id for row_id, _ in id_pairs}) == len(id_pairs)
    max_stored_id = max(
        (stored_id for _, stored_id in id_pairs if stored_id is not None), default=0
    )
    assert all(
        row_id > max_stored_id if stored_id is None else row_id == stored_id
        for row_id, stored_id in id_pairs
    )


def assert_unique(result_df, id_column):
    ids = values(result_df, id_column)
    assert None not in ids and len(set(ids)) == len(ids)


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
