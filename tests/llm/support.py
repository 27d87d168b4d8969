"""Small test corpora and helpers. All texts, addresses and credentials are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}
# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """
    count decoded document fingerprint host identity kept key line log_weight n_words origin path
    passages rule secrets size start taken target token_ids verdict words
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el in or us".split()


def generate_text(seed, num_words):
    """Generate a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def text(seed, num_words):
    return " ".join(generate_text(seed, num_words))


def words(value):
    return [word.decode() for word in (value or "").encode().split()]


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r ", "a"),
    (4, "One", None),
    (5, "TWO Wörds", None),
    (None, text(1, 80), "b"),
    (None, None, None),
    *[(6, text(2, 120), "b")] * 3,
    (6, text(3, 70), "b"),
    (7, text(2, 120), "\U0001f381"),
    (
        -(2**63),
        "é\u00a0é \u0085 \U0001f381 \x1c\0 中文\u3000 it's <|endoftext|>  ",
        "\uff5e",
    ),
    (2**63 - 1, "echo " * 300 + "\necho #1 <b>\r\necho #1 <b>\r\n \n \n", "c"),
    (8, text(4, 60_000), "c"),
    (9, "x" * 30_000 + " password = correct-horse-battery", "c"),
]
EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "labels": [
        (1, 1),
        (6, 1),
        (6, 1),
        (8, 1),
        (9, 0),
        (9, 1),
        (None, 1),
        (7, None),
        (404, 0),
    ],
    "pages": [
        (1, None),
        (2, ""),
        (3, "example.com/en/"),
        *[(4, "HTTP://WWW.Example.COM/en/Page?x=/y#z")] * 2,
        (4, "http://É.example.com/en/a\nb://c"),
        (None, "https://example.com"),
        (5, "https://notexample.com/en/"),
        (6, "https://example.com:8080/en/"),
        (7, "https://a.net/es?/"),
        (8, "https://" + "a." * 20_000 + "net/fr/" + "b/" * 20_000),
        (9, "://net/es/"),
        (10, "http://best-casino.example.org#/"),
        (11, "http://casino.example.com/de/"),
        (12, "http://roads.example.org/casino"),
    ],
}


def table(name, rows):
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents(spark, rows):
    """Create a documents DataFrame from tuples of id, text and, optionally, source."""
    return spark.createDataFrame(table("documents", rows))


def write_corpus(folder, tables):
    """Write the three corpus tables with ``CONFLICTING_COLUMNS``; omitted tables are empty."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.array(["extra"] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, Path(folder, f"{name}.parquet"))
    return str(folder)


def stored(folder, *columns):
    """Read a folder's documents as tuples, by default ``(doc_id, text)``."""
    arrow_table = pq.read_table(
        f"{folder}/documents.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def to_multiset(rows):
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_reference_sql(statement, folder):
    connection = duckdb.connect(config={"memory_limit": "2GB"})
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return to_multiset(connection.sql(statement).fetchall())


def assert_native(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        name for name in ("Python", "Pandas", "Arrow", "Cartesian") if name in plan
    ]
    return plan
