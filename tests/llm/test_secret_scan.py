"""Test secret scanning and redaction. All keys and passwords here are fake."""

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallyhouse.llm import secret_scan
from tallyhouse.llm.corpus import read
from tallyhouse.llm.queries import secret_spans
from tests.llm.support import to_multiset, make_documents, stored

SAMPLE_SECRET = "zQ4vK9xT2mWp7LcR8nJd3HsY"


@pytest.fixture(scope="module")
def model(spark, sample):
    return secret_scan.train(
        secret_scan.generate_labelled_samples(read(spark, sample("sf0.001")))
    )


def pattern_spans(text):
    name_pattern = r"(?ai)(?:password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(matches))


def test_query_counts_and_returns_all_pattern_spans(spark, corpus):
    def build_expected_row(doc_id, text):
        spans = pattern_spans(text)
        counts = (spans.count(kind) for kind in secret_scan.PATTERN_KINDS)
        return doc_id, *counts, sha256(spans.encode()).hexdigest(), spans

    actual = [
        (
            *row[:-1],
            ",".join(span for span in row.spans.split(",") if "random" not in span),
        )
        for row in secret_spans(spark, corpus).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        build_expected_row(*row) for row in stored(corpus)
    )


def test_spans_use_code_point_offsets_and_exclude_short_matches(spark, model):
    texts = [
        '\U0001f381 API_KEY\' : "plain.old.words"',
        "token=short-value AKIAAAAAAAAAAAAAA to\u212aen=plain.old.words",
        f"see {SAMPLE_SECRET}==",
        "secret=" + "a" * 16,
    ]
    scanned_df = secret_scan.scan(
        make_documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    spans = [[tuple(span) for span in row.secrets] for row in scanned_df.collect()]
    regex_spans = [
        [span for span in doc_spans if span[0] != "random"] for doc_spans in spans
    ]
    assert regex_spans == [
        [("assign", 2, 29)],
        [],
        [],
        [("assign", 0, 23), ("hex", 7, 23)],
    ]
    assert spans[2] == [("random", 4, 30)]


def test_assignment_span_includes_name_but_only_value_is_length_checked_and_redacted(
    spark, model
):
    docs_df = make_documents(
        spark, [(1, "my Passwd = 'twelve.chars' password = eleven.char")]
    )
    assert list(map(tuple, secret_scan.scan(docs_df, model).first().secrets)) == [
        ("assign", 3, 25)
    ]
    redacted = secret_scan.redact(docs_df, model).first().text
    assert redacted == "my Passwd = '[SECRET]' password = eleven.char"


def test_model_distinguishes_held_out_keys_from_identifiers(model, sample):
    rng = random.Random(5)
    alphabets = (string.hexdigits[:16], string.ascii_letters + string.digits + "+/")
    keys = ["".join(rng.choices(rng.choice(alphabets), k=32)) for _ in range(1000)]
    corpus = " ".join(text for _, text in stored(sample("sf0.1")))
    long_words = set(re.findall(r"\b[A-Za-z]{16,}\b", corpus))
    identifiers = [name for name in dir(F) + dir(pytest) if len(name) >= 16]
    assert sum(model.score(key) > 8 for key in keys) >= 990
    assert sum(model.score(word) > 8 for word in long_words) <= len(long_words) / 500
    assert sum(model.score(name) > 8 for name in identifiers) <= len(identifiers) / 20


def test_training_accepts_arbitrary_labelled_rows(spark):
    rows = [
        ("qxzj qxzj", True),
        ("banana", False),
        (None, True),
        ("é", False),
        ("qxzj", None),
    ] * 9
    custom_model = secret_scan.train(
        spark.createDataFrame(rows, "sample string, is_secret boolean")
    )
    assert custom_model.score("qxzjqxzj") > 0 > custom_model.score("bananana")


def test_redaction_merges_overlaps_and_leaves_other_rows_unchanged(spark, model):
    rows = [
        (1, f"a token={SAMPLE_SECRET}.b {SAMPLE_SECRET}"),
        (2, "nothing here"),
        (3, None),
        (None, ""),
    ]
    docs_df = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    redacted_df = secret_scan.redact(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    unchanged = [(2, "nothing here", 12), (3, None, None), (None, "", 0)]
    assert to_multiset(redacted_df.drop("source")) == to_multiset(
        [(1, "a token=[SECRET] [SECRET]", 25), *unchanged]
    )
