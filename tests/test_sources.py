"""Tests for reading source extracts with schema enforcement and staging them."""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.model import BIGINT, DATE, ORDERS, PRICE, STAGED, TEXT, Table, column
from tallyhouse.operators.constraints import SchemaMismatchError
from tallyhouse.sources.csv_files import ingest_csv, write_csv
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.parquet import read_table, table_path
from tallyhouse.sources.systems import (
    EXTERNAL_SOURCE,
    OFFERS_SOURCE,
    WIDE_SOURCE,
    Lookup,
    Source,
)
from tests.support import assert_same_rows, make_df, write_landing_file, values

NOTES_TABLE = Table(
    "notes",
    (
        column("id", BIGINT),
        column("note", TEXT),
        column("due", DATE),
        column("fee", PRICE),
    ),
)


def test_read_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    df = make_df(spark, WIDE_SOURCE.orders, {}).drop("order_status")
    df = df.withColumn("product_price", col("product_price").cast("double"))
    df.write.parquet(table_path(tmp_path, WIDE_SOURCE.orders))
    with pytest.raises(
        SchemaMismatchError, match="order_status is missing; product_price is double"
    ):
        Delivery.read(spark, tmp_path, [WIDE_SOURCE])


@pytest.mark.parametrize(
    ("table", "name"),
    [
        *(
            (WIDE_SOURCE.orders, name)
            for name in ("order_id", "customer_address", "product_price")
        ),
        *((ORDERS, name) for name in ("order_completion_date", "load_dttm")),
    ],
)
def test_read_fails_on_missing_column_in_later_file(spark, tmp_path, table, name):
    write_landing_file(tmp_path, table, {})
    write_landing_file(tmp_path, table, {name: None})
    assert read_table(spark, tmp_path, table).count() == 2
    write_landing_file(tmp_path, table, {}, without=[name])
    with pytest.raises(SchemaMismatchError, match=f"2.parquet: {name} is missing"):
        read_table(spark, tmp_path, table)


def test_read_fails_on_type_mismatch_in_later_file(spark, tmp_path):
    first_path = write_landing_file(tmp_path, WIDE_SOURCE.orders, {})
    arrow_table = pq.read_table(first_path).drop_columns("product_price")
    pq.write_table(
        arrow_table.append_column("product_price", [[1.5]]), first_path.with_stem("1")
    )
    with pytest.raises(SchemaMismatchError, match="product_price"):
        read_table(spark, tmp_path, WIDE_SOURCE.orders)


def test_read_accepts_value_matching_missing_column_sentinel(spark, tmp_path):
    for _ in range(2):
        write_landing_file(
            tmp_path, WIDE_SOURCE.orders, {"customer_birthday": date(9913, 9, 13)}
        )
    assert read_table(spark, tmp_path, WIDE_SOURCE.orders).count() == 2


def test_read_resolves_columns_by_name(spark, tmp_path):
    df = make_df(spark, WIDE_SOURCE.orders, {})
    reordered_df = df.select(lit("x").alias("extra"), *reversed(df.columns))
    reordered_df.write.parquet(table_path(tmp_path, WIDE_SOURCE.orders))
    assert read_table(spark, tmp_path, WIDE_SOURCE.orders).collect() == df.collect()


def test_staging_deduplicates_rows_with_nulls_across_sources(spark):
    row = {"customer_address": None}
    tables = {
        table: make_df(spark, table, row, row)
        for table in (WIDE_SOURCE.orders, *EXTERNAL_SOURCE.tables)
    }
    assert Delivery(tables, [WIDE_SOURCE, EXTERNAL_SOURCE]).staged().count() == 1


def test_offer_lookup_joins_on_composite_key(spark):
    orders, offers = OFFERS_SOURCE.tables
    null_key_row = {"product_id": None}
    tables = {
        orders: make_df(
            spark, orders, null_key_row, {"craftsman_id": 2}, {"craftsman_id": 3}
        ),
        offers: make_df(
            spark, offers, null_key_row, {}, {"craftsman_id": 2, "product_name": "Vase"}
        ),
    }
    assert values(Delivery(tables, [OFFERS_SOURCE]).staged(), "product_name") == [
        "Vase"
    ]


def test_stages_custom_source_with_column_mapping(spark):
    fields = tuple(
        column("state", TEXT) if f.name == "order_status" else f for f in STAGED.fields
    )
    table = Table("shop_orders", (*fields, column("batch", BIGINT)))
    source = Source("shop", table, renames={"state": "order_status"})
    df = make_df(
        spark, table, {"state": "done", "batch": 1}, {"state": "done", "batch": 2}
    )
    staged_df = Delivery({table: df}, [source]).staged()
    assert (
        staged_df.collect()
        == make_df(spark, STAGED, {"order_status": "done"}).collect()
    )


def test_source_requires_all_staged_columns_and_join_keys():
    with pytest.raises(SchemaMismatchError, match="customer_name is missing"):
        Source("partial", EXTERNAL_SOURCE.orders)
    with pytest.raises(SchemaMismatchError, match="don't share order_id"):
        replace(
            EXTERNAL_SOURCE,
            lookups=(Lookup("customer", EXTERNAL_SOURCE.tables[1], ("order_id",)),),
        )


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        *(
            None,
            "",
            " ",
            " padded ",
            ",",
            '"',
            '""',
            '"quoted"',
            "\\",
            '\\"',
            "\\N",
            "null",
            "#",
        ),
        *(
            "a\nb",
            "a\r\nb",
            "a\rb",
            "\n",
            "\r",
            "tail\r",
            "\t",
            "\0",
            "\ufeffЮля \U0001f381",
        ),
        "long, " * 5000,
    ]
    rows = [
        (n, text, date(2024, 2, 29), Decimal("-0.05")) for n, text in enumerate(texts)
    ]
    rows += [rows[3], (None, None, None, None), (2**40, "old", date(1500, 1, 1), None)]
    write_csv(spark.createDataFrame(rows, NOTES_TABLE.schema), str(tmp_path / "csv"))
    ingested = ingest_csv(spark, str(tmp_path / "csv"), NOTES_TABLE, str(tmp_path))
    assert_same_rows(read_table(spark, tmp_path, NOTES_TABLE).collect(), rows)
    assert ingested.malformed.count() == 0


def test_csv_round_trip_preserves_random_special_characters_in_any_column(
    spark, tmp_path
):
    rng = random.Random(7)
    table = Table(
        "texts", (column("id", BIGINT), column("middle", TEXT), column("last", TEXT))
    )
    alphabet = '"",\\\n\r\t #\'a\0\x85\u2028\ufeff'

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(alphabet, k=rng.randrange(6)))] * 9]
        )

    rows = [(row_id, generate_text(), generate_text()) for row_id in range(20_000)]
    write_csv(spark.createDataFrame(rows, table.schema), str(tmp_path / "csv"))
    ingested = ingest_csv(spark, str(tmp_path / "csv"), table, str(tmp_path))
    assert_same_rows(ingested.accepted.collect(), rows)


def test_csv_ingest_quarantines_malformed_records_with_full_raw_text(spark, tmp_path):
    # These records are intentionally malformed.
    malformed = [
        f'2,"two\nlines {"x" * 20000}",unknown,1.00',
        "3,price,2024-01-01,n/a",
        "4,no such day,2024-02-30,1.00",
        "5,too short",
        "six,id,2024-01-01,1.00",
    ]
    records = ["id,note,due,fee", *malformed, "1,fine,,2.50"]
    (tmp_path / "notes.csv").write_text("\n".join(records) + "\n")
    ingested = ingest_csv(
        spark, str(tmp_path / "notes.csv"), NOTES_TABLE, str(tmp_path)
    )
    assert values(ingested.accepted) == [(1, "fine", None, Decimal("2.50"))]
    assert [
        raw.strip("\n") for raw in values(ingested.malformed, "raw_record")
    ] == malformed
    assert all(
        path.endswith("notes.csv") for path in values(ingested.malformed, "file")
    )


def test_csv_ingest_does_not_coerce_or_round_prices(spark, tmp_path):
    # These prices are intentionally malformed.
    prices = ['"12,50"', "12.345", "1e3", " 1", '"1\n"', '""', ".", "10000000000000"]
    malformed = [f'{n},"as sent",,{price}' for n, price in enumerate(prices)]
    records = [
        "id,note,due,fee",
        *malformed,
        "8,,,-12.500",
        "9,,,+.5",
        "10,,,7",
        "11,,,",
    ]
    (tmp_path / "notes.csv").write_text("\n".join(records) + "\n")
    ingested = ingest_csv(
        spark, str(tmp_path / "notes.csv"), NOTES_TABLE, str(tmp_path)
    )
    assert values(ingested.accepted, "id", "fee") == [
        (8, -12.5),
        (9, 0.5),
        (10, 7),
        (11, None),
    ]
    assert [
        raw.strip("\n") for raw in values(ingested.malformed, "raw_record")
    ] == malformed


def test_csv_ingest_fails_on_reordered_header(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("note,id,due,fee\n1,2,,\n")
    with pytest.raises(Exception, match="header does not conform"):
        ingest_csv(spark, str(tmp_path / "notes.csv"), NOTES_TABLE, str(tmp_path))
    assert not (tmp_path / "notes.parquet").exists()


@pytest.fixture
def embedded_url(spark, tmp_path):
    """Return the JDBC URL of an in-memory Derby database embedded in the driver JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:db{uuid4().hex};create=true"
