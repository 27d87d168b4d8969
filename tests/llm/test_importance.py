"""Tests for importance resampling: accuracy on held-out labels and sample distribution."""

import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm import importance
from tallyhouse.llm.corpus import read
from tallyhouse.llm.queries import quality_sample
from tests.llm.support import to_multiset, make_documents, stored, table, text


def test_classifies_held_out_documents_by_quality(spark, sample):
    docs_df, labels_df = (
        read(spark, sample("sf0.1"), name) for name in ("documents", "labels")
    )
    classified_df = importance.classify(
        docs_df.repartition(4), labels_df.where("doc_id % 2 = 0")
    )
    held_out_by_quality = classified_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).groupBy("quality")
    keep_rates = dict(held_out_by_quality.agg(avg(col("kept").cast("int"))).collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_classifies_each_row_once_and_duplicates_consistently(spark, corpus):
    rows = quality_sample(spark, corpus).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(stored(corpus, "doc_id"))
    assert all(None not in row[1:] for row in rows)
    assert len(set(rows)) == len(set(stored(corpus)))


def test_resample_respects_fraction_and_weights(spark):
    weighted_df = spark.range(40_000).selectExpr(
        "id doc_id", "'' text", "ln(1 + id % 2 * 2) log_weight"
    )
    sample_df = importance.resample(weighted_df, 0.05).where("kept")
    assert sample_df.count() == 2000
    assert sample_df.where("doc_id % 2 = 1").count() == pytest.approx(1490, abs=60)
    assert to_multiset(
        importance.resample(weighted_df.repartition(7), 0.05).where("kept")
    ) == to_multiset(sample_df)
    assert importance.resample(weighted_df, 0).where("kept").count() == 0


def test_weights_favour_target_and_are_neutral_for_empty_or_null_text(spark):
    # The second half of the texts is corrupted on purpose.
    rows = [
        (text(n, 200).replace(" ", "!! " if n >= 50 else " "), n < 40)
        for n in range(100)
    ]
    ratios = importance.fit(
        spark.createDataFrame(rows, "text string, is_target boolean"), 500
    )
    unseen_texts = [text(200, 99), text(200, 99).replace(" ", "!! "), "", None]
    weighted_df = importance.add_importance_weights(
        make_documents(spark, enumerate(unseen_texts)), ratios
    ).orderBy("doc_id")
    clean_weight, corrupted_weight, *empty_weights = (
        row.log_weight for row in weighted_df.collect()
    )
    assert clean_weight > 0 > corrupted_weight and empty_weights == [0, 0]


def test_classify_without_labels_keeps_all_rows_and_columns(spark, odd_corpus):
    input_df = read(spark, odd_corpus)
    selected_df = importance.classify(
        input_df, spark.createDataFrame(table("labels", []))
    ).where("kept")
    added_columns = ("log_weight", "gumbel_key", "kept")
    assert to_multiset(selected_df.drop(*added_columns)) == to_multiset(
        input_df.drop(*added_columns)
    )
