"""Test passage deduplication against brute-force search and on synthetic duplicates."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from tallyhouse.llm import chaining, passages, seed_buckets, seed_pairs, seed_shelves
from tallyhouse.llm.chaining import Anchor
from tallyhouse.llm.passages import deduplicate
from tallyhouse.llm.queries import repeated_passages
from tests.llm.support import to_multiset, make_documents, generate_text, stored, words

SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def collect_deduplicated(spark, *texts):
    docs_df = make_documents(spark, enumerate(map(" ".join, texts)))
    return deduplicate(docs_df).orderBy("doc_id").collect()


def wrap_in_unique_words(prefix, passage):
    """Pad the passage on both sides with synthetic words unique to the given prefix."""
    return (
        [f"{prefix}<{n}" for n in range(20)]
        + passage
        + [f"{prefix}>{n}" for n in range(20)]
    )


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 12))
def test_wavefront_distance_matches_levenshtein(left, right, limit):
    distance = levenshtein(left, right)
    assert chaining.edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@settings(database=None, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 300), st.integers(0, 300)), max_size=30))
def test_fenwick_tree_scores_match_quadratic_recurrence(positions):
    anchors = [
        Anchor(*pos, 5) for pos in sorted(positions, key=lambda p: (p[0], -p[1]))
    ]
    expected = []
    for doc_pos, source_pos, _ in anchors:
        candidate_scores = [
            score - 0.01 * (doc_pos - previous.here + source_pos - previous.there)
            for previous, score in zip(anchors, expected)
            if previous.here < doc_pos and previous.there < source_pos
        ]
        expected.append(1 + max([0, *candidate_scores]))
    assert all(
        abs(a - b) < 1e-9 for a, b in zip(chaining.chain_scores(anchors)[0], expected)
    )
    chains = list(chaining.find_collinear_chains(anchors, 50))
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    steps = [
        (b.here - a.here, b.there - a.there) for c in chains for a, b in zip(c, c[1:])
    ]
    assert all(0 < step <= 50 for pair in steps for step in pair)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.booleans(), st.integers(0, 30), st.booleans(), st.integers(2, 9))
    )
)
def test_dropping_redundant_anchors_preserves_matched_words_per_pair(anchor_specs):
    rows = np.array(
        [(pair, pos, pos + shift, n) for pair, pos, shift, n in anchor_specs], int
    ).reshape(-1, 4)
    retained = rows[chaining.drop_redundant_anchors(rows[:, 1:], rows[:, 0])]
    actual, expected = (
        {
            (pair, doc_pos + n, source_pos + n)
            for pair, doc_pos, source_pos, length in anchors
            for n in range(length)
        }
        for anchors in (retained, rows)
    )
    assert actual == expected and sorted(retained[:, 0]) == list(retained[:, 0])


def test_overlapping_anchors_reduce_to_minimal_cover():
    anchors = np.array([(pos, pos + 7, 50) for pos in range(121)])
    assert chaining.drop_redundant_anchors(
        anchors, np.zeros(len(anchors), int)
    ).tolist() == [0, 50, 100, 120]


def test_early_termination_does_not_change_best_extension(monkeypatch):
    rng, cases = random.Random(1), []
    for cost in [2, 2.5, 5, 6.7] * 500:
        original = rng.choices(range(6), k=rng.randint(0, 25))
        edited = [
            word
            for old in original
            for word in rng.choice([[old]] * 9 + [[], [7], [7, old]])
        ]
        cases.append((original, edited, cost))
    with_early_exit = [chaining._best_extension(*case) for case in cases]
    monkeypatch.setattr(chaining, "_share_a_run", lambda *_: True)
    assert with_early_exit == [chaining._best_extension(*case) for case in cases]


@pytest.mark.parametrize("batch_seeds", [7, 1000])
def test_pairs_in_known_passages_are_emitted_only_as_possible_first_occurrences(
    monkeypatch, batch_seeds
):
    monkeypatch.setattr(seed_pairs, "_BATCH_SEEDS", batch_seeds)
    rows = [
        dict(
            doc_id=doc_id,
            text_hash=0,
            position=pos,
            seed=pos,
            home=pos,
            there=0,
            reach=reach,
        )
        for doc_id, reach in ((None, 99), (1, 99), (2, 20))
        for pos in sorted([*range(30), 12])
    ]
    batches = seed_pairs._generate_pair_batches(
        (3, 6), 5, pa.Table.from_pylist(rows).to_batches(5)
    )
    pairs = pa.Table.from_batches(batches).to_pylist()

    def get_positions(doc_id, flag):
        return [
            (p["position"], p["far"])
            for p in pairs
            if p["doc_id"] == doc_id and p[flag]
        ]

    all_positions = [
        (left, right)
        for left in range(30)
        for right in range(left + 3, min(left + 7, 30))
    ]
    assert get_positions(None, "leading") == all_positions and not get_positions(
        1, "open"
    )
    assert get_positions(2, "open") == [
        (left, right) for left, right in all_positions if right + 5 > 20
    ]
    assert batch_seeds < len(rows) or all(pair["doc_id"] != 1 for pair in pairs)


def test_removes_all_exact_repeats_without_false_positives(spark, sample_corpus):
    texts = {doc_id: words(text) for doc_id, text in sorted(stored(sample_corpus))}
    rows_by_id = {
        row.doc_id: row for row in repeated_passages(spark, sample_corpus).collect()
    }
    first_doc_ids = {}
    for doc_id, tokens in texts.items():
        row = rows_by_id[doc_id]
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        for start in range(len(tokens) - 49):
            if (
                first_doc_ids.setdefault(" ".join(tokens[start : start + 50]), doc_id)
                != doc_id
            ):
                assert removed >= set(range(start, start + 50))
        assert words(row.text) == [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]
        assert row.n_removed_words == len(removed)
        for start, end, source, source_start, source_end, edits in row.passages:
            assert source < doc_id and end - start >= max(50, 5 * edits)
            assert rows_by_id[source].shares_passage
            if end - start < 300:
                assert (
                    levenshtein(
                        tokens[start:end], texts[source][source_start:source_end]
                    )
                    <= edits
                )


def test_detects_edited_passages_but_ignores_short_and_intra_document_repeats(spark):
    passage = generate_text(1, 150)
    rng = random.Random(3)
    edited = list(passage)
    for pos in range(135, 0, -15):
        edited[pos : pos + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 2)
    first, fuzzy, short, self_repeat = collect_deduplicated(
        spark,
        generate_text(2, 40) + passage,
        generate_text(3, 90) + edited + generate_text(4, 30),
        generate_text(5, 60) + passage[:49] + generate_text(6, 60),
        generate_text(7, 80) * 2,
    )
    assert words(fuzzy.text) == generate_text(3, 90) + generate_text(4, 30)
    assert [row.n_removed_words for row in (first, short, self_repeat)] == [0, 0, 0]
    assert [row.shares_passage for row in (first, short, self_repeat)] == [
        True,
        False,
        False,
    ]


def test_detects_short_passages_with_frequent_edits(spark):
    cases = [(59, 10), (63, 8), (55, 7), (62, 7), (104, 7)] * 40
    texts = []
    for n, (length, step) in enumerate(cases):
        passage = generate_text(n, length)
        edited = [
            word if pos % step else "changed" for pos, word in enumerate(passage, 1)
        ]
        texts += [
            wrap_in_unique_words(f"source{n}", passage),
            wrap_in_unique_words(f"copy{n}", edited),
        ]
    removed = [row.n_removed_words for row in collect_deduplicated(spark, *texts)]
    assert removed == [count for length, _ in cases for count in (0, length)]


def test_detects_passage_when_earlier_documents_contain_all_its_fragments(spark):
    passage = generate_text(1, 70)
    fragments = [passage[start : start + 49] for start in range(22)]
    rows = collect_deduplicated(
        spark,
        *fragments,
        generate_text(2, 30) + passage,
        passage + generate_text(3, 30) + passage,
    )
    assert [row.n_removed_words for row in rows] == [0] * 23 + [140]


def test_detects_shortest_exact_passages_despite_earlier_fragments(spark):
    texts, expected = [], []
    for n, length in enumerate([50] * 10 + list(range(51, 61))):
        passage = generate_text(n, length)
        fragments = [passage[start : start + 49] for start in range(length - 48)]
        texts += [
            *fragments,
            wrap_in_unique_words(f"source{n}", passage),
            wrap_in_unique_words(f"copy{n}", passage),
        ]
        expected += [0] * len(fragments) + [0, length]
    assert [
        row.n_removed_words for row in collect_deduplicated(spark, *texts)
    ] == expected


def test_detects_edited_passages_regardless_of_earlier_fragment_count(spark):
    cases = [
        (70, 40, 30, [35]),
        (56, 36, 20, [28]),
        (120, 30, 30, [90, 60, 30]),
        (60, 12, 4, [30]),
    ]
    texts, expected = [], []
    for n, (case, n_inserted, n_copies) in enumerate(
        product(cases, (0, 1, 2), (1, 40))
    ):
        length, fragment_len, step, edit_positions = case
        passage = generate_text(n, length)
        edited = list(passage)
        for pos in edit_positions:
            edited[pos : pos + 1] = ["changed"] * n_inserted
        fragments = [
            passage[pos : pos + fragment_len]
            for pos in range(0, length - fragment_len + 1, step)
        ] * n_copies
        texts += [
            wrap_in_unique_words(f"{n}.{m}", tokens)
            for m, tokens in enumerate([*fragments, passage, edited])
        ]
        expected += [0] * len(fragments) + [0, len(edited)]
    assert [
        row.n_removed_words for row in collect_deduplicated(spark, *texts)
    ] == expected


def test_shuffling_seeds_in_chunks_detects_all_passages(spark, monkeypatch):
    monkeypatch.setattr(passages, "_PARTS", 2)
    monkeypatch.setattr(passages, "_PART_BYTES", 1)
    short = generate_text(1, 50)
    long = generate_text(2, 70)
    fragments = [short[:49], short[1:], long[:40], long[30:]]
    rows = collect_deduplicated(
        spark, *fragments, short, long, short, [*long[:35], "changed", *long[36:]]
    )
    assert [row.n_removed_words for row in rows] == [0] * 6 + [50, 70]


def test_packs_one_row_per_bucket_and_spreads_hot_seed_across_buckets():
    ids = np.arange(8000)
    columns = dict.fromkeys(("doc_id", "text_hash", "position", "whole0"), ids)
    seeds = pa.table(columns | {"seed": np.where(ids % 2, ids // 2, 3)})
    packed = seed_buckets._pack_buckets(seeds, ["whole0"], 8)
    assert packed["bucket"].to_pylist() == list(range(8))
    assert sorted(packed["doc_id"].flatten().to_pylist()) == ids.tolist()
    assert max(map(len, packed["doc_id"])) < 1100


def test_shared_seeds_are_packed_into_few_rows(spark, monkeypatch):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, *args, **options):
        original_write(writer, path, *args, **options)
        row_counts.append(spark.read.schema("seed bigint").parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    rows = collect_deduplicated(spark, *[generate_text(1, 4000)] * 5)
    assert [row.n_removed_words for row in rows] == [0] + [4000] * 4
    assert 0 < max(row_counts) < 1000


@pytest.mark.parametrize("spelled", [int, str])
def test_partitioning_of_duplicate_texts_is_balanced_and_batch_independent(spelled):
    ids = pa.array([*map(spelled, range(-4000, 4000)), None])
    hashes = pa.array([7] * 8001)
    partition_ids = seed_shelves._partition_ids(ids, hashes, 8)
    assert np.bincount(partition_ids).max() < 1100
    assert (
        seed_shelves._partition_ids(ids[5:50], hashes[5:50], 8) == partition_ids[5:50]
    ).all()


def test_detects_passages_despite_earlier_fragments_with_string_ids_and_wide_window(
    spark,
):
    passage = generate_text(1, 55)
    fragments = [passage[start : start + 49] for start in range(7)]
    texts = [*fragments, *(wrap_in_unique_words(n, passage) for n in range(80))]
    rows = [
        (f"doc{n:02}" if n else None, " ".join(text)) for n, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id string, text string").coalesce(1)
    actual = (
        deduplicate(docs_df, passages.SearchConfig(window=12))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed_words for row in actual] == [0] * 8 + [55] * 79


def test_frequent_passage_is_retained_in_first_document_even_if_read_last(spark):
    ids = [*range(300, 0, -1), None]
    docs_df = make_documents(
        spark,
        [(n, " ".join(wrap_in_unique_words(n, generate_text(0, 60)))) for n in ids],
    ).coalesce(1)
    removed = {
        row.doc_id: row.n_removed_words for row in deduplicate(docs_df).collect()
    }
    assert removed == dict.fromkeys(ids, 60) | {None: 0}


def test_frequent_passage_yields_one_match_per_duplicate(spark):
    texts = (
        generate_text(seed, 30) + [f"<{seed}"] + generate_text(0, 60)
        for seed in range(1, 400)
    )
    assert to_multiset(row.passages for row in collect_deduplicated(spark, *texts)) == {
        (): 1,
        ((31, 91, 0, 31, 91, 0),): 398,
    }


@pytest.mark.parametrize("period", [1, 2, 7])
def test_periodic_text_is_fully_removed_in_few_passages(spark, period):
    periodic_text = (generate_text(9, period) * 700)[:693]
    _, later = collect_deduplicated(
        spark, periodic_text[:140], ["before"] + periodic_text + ["after"]
    )
    assert later.text == "before after" and len(later.passages) <= 45


def test_edge_case_rows_are_unchanged_except_for_duplicate(spark, odd_corpus):
    expected = [
        (doc_id, "" if doc_id == 7 else text) for doc_id, text in stored(odd_corpus)
    ]
    assert to_multiset(
        repeated_passages(spark, odd_corpus).select("doc_id", "text")
    ) == to_multiset(expected)


def test_empty_corpus_has_no_passages(spark, empty_corpus):
    assert repeated_passages(spark, empty_corpus).collect() == []
