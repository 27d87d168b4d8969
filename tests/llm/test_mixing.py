"""Test source mixing against exact fractional targets and sequential Sainte-Lague apportionment."""

from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.llm import mixing
from tallyhouse.llm.corpus import read
from tallyhouse.llm.queries import source_mix, plan_weighted_mix
from tests.llm.support import to_multiset, make_documents, stored, text, words


def exact_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(weights.pop(source) * scale, 3 * sizes[source])
    return targets


def build_mixing_plan(spark, docs_df, weights, **config):
    weights = spark.createDataFrame(weights, "source string, weight double")
    return mixing.plan(
        mixing.compute_document_sizes(docs_df), weights, mixing.MixConfig(**config)
    )


def test_each_source_approximates_its_capped_target(spark, corpus):
    expected = [
        (n, len(words(doc_text)), source)
        for n, doc_text, source in stored(corpus, "doc_id", "text", "source")
    ]
    rows = source_mix(spark, corpus).collect()
    sizes = Counter()
    sampled_words = Counter()
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in rows
    ) == to_multiset(expected)
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = exact_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        assert sampled_words[row.source] == pytest.approx(row.target, rel=0.005, abs=1)
        epochs = sampled_words[row.source] // max(1, row.source_size)
        assert epochs * row.size <= row.taken <= min(3, epochs + 1) * row.size


def test_allocates_equal_size_blocks_by_highest_quotient(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 24.0, "d": 3.0}
    docs_df = make_documents(
        spark, [(n, text(n, 26), "abcde"[n % 5]) for n in range(40)]
    )
    mix = build_mixing_plan(
        spark, docs_df, weights.items(), block_words=10, blocks_per_shard=7
    )

    block_counts, quotas = Counter(), Counter()
    for block_index in range(104):
        selected = max(
            weights,
            key=lambda source: Fraction(weights[source])
            / (2 * block_counts[source] + 1),
        )
        block_counts[selected] += 1
        quotas[block_index // 7, selected] += 1
    assert {row[:2]: row.blocks for row in mix.quotas.collect()} == quotas
    assert dict(mix.pieces.groupBy("seat").sum("words").collect()) == dict.fromkeys(
        range(104), 10
    )


def test_coarse_mix_preserves_size_and_meets_targets_within_one_block(spark):
    docs_df = make_documents(spark, [(n, text(n, 25), "abc"[n % 3]) for n in range(40)])
    mix = build_mixing_plan(
        spark, docs_df, [("a", 70.0), ("b", 29.0), ("c", 1.0)], resolution=20
    )
    sampled_words = dict(mix.usage.groupBy("target").sum("taken").collect())
    assert mix.block_words == 50 and sum(sampled_words.values()) == 1000
    assert all(
        abs(actual - target) < mix.block_words
        for target, actual in sampled_words.items()
    )


def test_tiny_sources_meet_targets_and_retain_documents(spark):
    large_docs = [(n, text(n, 1000), "a") for n in range(20)]
    docs_df = make_documents(
        spark, [*large_docs, (20, text(20, 6), "b"), (21, text(21, 25), "c")]
    )
    mix = build_mixing_plan(
        spark, docs_df, [("a", 19975.0), ("b", 6.0), ("c", 50.0)], resolution=501
    )
    sampled_words = dict(mix.usage.groupBy("source").sum("taken").collect())
    assert mix.block_words == 40 and sampled_words == {"a": 19960, "b": 6, "c": 50}
    block_sizes = dict(mix.pieces.groupBy("seat").sum("words").collect())
    assert sorted(block_sizes) == list(range(502)) and Counter(
        block_sizes.values()
    ) == {40: 500, 10: 1, 6: 1}
    copies = Counter(row.doc_id for row in mixing.apply_mix(docs_df, mix).collect())
    assert (copies[20], copies[21]) == (1, 2)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents(
        spark, [(n // 2, text(n // 2, 9), "ab"[n % 3 == 0]) for n in range(300)]
    )
    baseline, repartitioned, reseeded = (
        to_multiset(
            build_mixing_plan(
                spark, df, [("a", 1.0), ("b", 1.0)], share=0.5, seed=seed
            ).usage
        )
        for df, seed in ((docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2))
    )
    assert baseline == repartitioned != reseeded


def test_apply_mix_repeats_whole_rows_and_preserves_columns(spark, odd_corpus):
    docs_df = read(spark, odd_corpus)
    before = to_multiset(docs_df)
    after = to_multiset(mixing.apply_mix(docs_df, plan_weighted_mix(docs_df)))
    small_sources = {
        row: 3 * n for row, n in before.items() if row[2] != "c" and words(row[1])
    }
    assert {row: n for row, n in after.items() if row[2] != "c"} == small_sources
    assert after.keys() <= before.keys()
