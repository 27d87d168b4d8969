"""Per-stage and end-to-end tests for the corpus pipeline."""

import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import read
from tallyhouse.scratch import materialize
from tests.llm.support import words
from tests.llm.test_mixing import exact_targets
from tests.llm.test_secret_scan import pattern_spans
from tests.llm.test_simhash import group_within_radius, reference_fingerprint


def source_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(words(row.text))
    return sizes


def test_each_stage_transforms_full_output_of_previous_stage(spark, sample_corpus):
    stage_dfs = [read(spark, sample_corpus)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_corpus), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, selected, deduped, redacted, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    quality = dict(
        read(spark, sample_corpus, "labels").select("doc_id", "quality").collect()
    )
    selected_counts = Counter(quality.get(row.doc_id) for row in selected)
    label_counts = Counter(quality.values())
    assert set(selected) < set(raw)
    assert (
        selected_counts[1] >= 0.99 * label_counts[1]
        and selected_counts[0] <= 0.2 * label_counts[0]
    )

    fingerprints = {row: reference_fingerprint(row.text) for row in selected}
    groups = group_within_radius(fingerprints.values(), 3).values()
    representatives = {
        min(row for row, fingerprint in fingerprints.items() if fingerprint in group)
        for group in groups
    }
    assert sorted(deduped) == sorted(representatives) and len(deduped) < len(selected)

    changed_ids = {row.doc_id for row in set(redacted) - set(deduped)}
    assert (
        changed_ids
        == {row.doc_id for row in deduped if pattern_spans(row.text)}
        != set()
    )
    assert len(redacted) == len(deduped)
    assert not any(
        pattern_spans(row.text) or row.n_chars != len(row.text) for row in redacted
    )

    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    max_doc_words = max(len(words(row.text)) for row in redacted)
    sampled_words = source_sizes(mixed)
    for source, target in exact_targets(source_sizes(redacted)).items():
        assert sampled_words[source] == pytest.approx(float(target), abs=max_doc_words)

    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    rows = corpus_pipeline.run_pipeline(spark, odd_corpus).collect()
    assert {6, 8} <= {row.doc_id for row in rows}
    assert all(
        re.fullmatch("[0-9a-f]{64}", row.ids_sha256) and row.token_ids for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []
