"""Test text metrics and boilerplate removal against reference SQL and hand-computed values."""

from tallyhouse.llm import sql
from tallyhouse.llm.line_rules import QualityThresholds, apply_rules, add_text_metrics
from tallyhouse.llm.queries import line_quality
from tests.llm.support import (
    assert_native,
    to_multiset,
    run_reference_sql,
    make_documents,
    text,
    write_corpus,
)


def test_query_matches_reference_sql_without_python_udfs(spark, corpus):
    result = line_quality(spark, corpus)
    assert_native(result)
    assert to_multiset(result) == run_reference_sql(sql.LINE_QUALITY, corpus)


def test_skewed_host_with_boilerplate_matches_reference_sql(spark, tmp_path):
    def make_page(n):
        return f"Page {n} of  many\n{text(n, n % 70)}\n{text(-(n % 40), 30)}\n\n{text(-1, 30)}"

    rows = [
        (n, make_page(n % 900), None if n % 3 else f"host{n % 11}") for n in range(1200)
    ]
    corpus_dir = write_corpus(tmp_path, {"documents": rows})
    actual = line_quality(spark, corpus_dir).collect()
    assert to_multiset(actual) == run_reference_sql(sql.LINE_QUALITY, corpus_dir)
    assert {row.kept for row in actual if not row.base_failed} == {True, False}


def test_text_metrics_match_hand_computed_values(spark):
    doc_text = "a b c d e f g h\n \n<é>\n \na b c d e f g h\nz"
    assert add_text_metrics(make_documents(spark, [(1, doc_text)])).first()[3:] == (
        18,
        20,
        2,
        1,
        16,
    )


def test_removes_lines_shared_by_many_distinct_documents_per_host(spark):
    rows = [
        (1, f"Menu 1\n{text(1, 20)}\n\nMENU\t 22 ", "shop"),
        (2, f"{text(2, 19)}\nmenu 3\r", "shop"),
        (3, "menu 4", "shop"),
        *((n, f"menu 5\n{text(4, 20)}", "copies") for n in (4, 5, 6)),
    ]
    result = apply_rules(
        make_documents(spark, rows), limits=QualityThresholds(max_documents=2)
    ).orderBy("doc_id")
    assert result.select(
        "clean_text", "n_removed_words", "base_failed", "kept"
    ).collect() == [
        (f"{text(1, 20)}\n", 4, False, True),
        (text(2, 19), 2, False, False),
        ("", 2, True, False),
        *[(rows[3][1], 0, False, True)] * 3,
    ]
