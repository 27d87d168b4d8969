"""Test URL filtering against reference SQL and check that the Bloom filter cascade is exact."""

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import bloom_cascade, sql
from tallyhouse.llm.queries import url_verdicts
from tallyhouse.llm.url_filter import apply_url_rules
from tests.llm.support import assert_native, to_multiset, run_reference_sql

RULES_SCHEMA = "host string, path string, verdict string"


def test_verdicts_match_reference_sql_without_python_udfs_or_joins(spark, corpus):
    verdicts_df = url_verdicts(spark, corpus)
    assert to_multiset(verdicts_df) == run_reference_sql(sql.URL_VERDICTS, corpus)
    plan = assert_native(verdicts_df)
    assert "Join" not in plan and "Exchange" not in plan


def test_precedence_is_rule_length_then_host_length_then_block_then_blocklist(spark):
    rules = [
        ("B.org", "/ab", "block"),
        ("a.b.org", "/", "allow"),
        *(("c.org", None, verdict) for verdict in ("block", "allow", "block")),
        *(
            (None, "/", "block"),
            ("", "", "block"),
            ("d.org", "/", None),
            ("d.or", "g/", "block"),
        ),
        ("good.bad.org", "/", "allow"),
    ]
    expected = [
        ("x://a.b.org/abc", "a.b.org/", "allow"),
        ("x://z.b.org/abc", "b.org/ab", "block"),
        ("x://zb.org/abc", None, "allow"),
        ("x://c.org", "c.org", "block"),
        ("x://d.org/", None, "allow"),
        ("x://www.bad.org/", None, "block"),
        ("x://good.bad.org/", "good.bad.org/", "allow"),
        (None, None, "allow"),
    ]
    pages_df = spark.createDataFrame(expected, "url string, HOST string, rule string")
    blocklist_df = spark.createDataFrame([("Bad.org",), ("",), (None,)], "entry string")
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), blocklist_df
    )
    assert to_multiset(verdicts_df.select("url", "rule", "verdict")) == to_multiset(
        expected
    )


def test_empty_rules_and_blocklist_allow_all_urls(spark):
    pages_df = spark.createDataFrame([("x://a.org/",)], "url string")
    verdicts_df = apply_url_rules(
        pages_df,
        spark.createDataFrame([], RULES_SCHEMA),
        spark.createDataFrame([], "a string"),
    )
    assert verdicts_df.collect() == [("x://a.org/", "a.org", "/", None, "allow")]


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(200_000).select(col("id").cast("string"))
    is_member = col("id").cast("int") % 10 == 0
    cascade = bloom_cascade.build_cascade(
        universe_df.where(is_member), universe_df.union(universe_df)
    )
    assert len(cascade.levels) >= 3
    assert (
        universe_df.where(cascade.levels[0].may_hold(col("id")) != is_member).count()
        > 0
    )
    assert universe_df.where(cascade.holds(col("id")) != is_member).count() == 0
    assert sum(len(level.bits) for level in cascade.levels) < 2 * 20_000


def test_cascade_exceeding_max_bytes_raises(spark):
    with pytest.raises(ValueError, match="over 1000 bytes"):
        bloom_cascade.build_cascade(
            spark.range(5000), spark.range(9000), max_bytes=1000
        )
