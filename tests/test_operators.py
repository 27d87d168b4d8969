"""Tests for the generic operators, checked against brute-force Python implementations."""

import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tallyhouse.operators.changes import diff_snapshots, build_validity_periods
from tallyhouse.operators.graph import bipartite_page_rank, connected_components
from tallyhouse.operators.numbering import fill_missing_ids, with_global_row_number
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.operators.similarity import pairs_within_one_edit
from tallyhouse.operators.sketches import frequent_values
from tests.support import values


def test_filled_ids_are_distinct_nearly_dense_and_independent_of_partitioning(spark):
    df = spark.range(50_000).select(
        when(col("id") < 100, col("id")).alias("own"), (col("id") % 20_000).alias("key")
    )
    first, second = (
        values(fill_missing_ids(df.repartition(n), "own", 2**35, ["key"]))
        for n in (1, 7)
    )
    ids = [row_id for row_id, _ in first]
    assert first == second
    assert ids[:100] == list(range(100)) and len(set(ids)) == 50_000
    assert 2**35 < ids[100] and ids[-1] < 2**35 + 75_000


def test_global_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    words = ["".join(rng.choices("aZ \uff5e\U0001f381", k=4)) for _ in range(2000)]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    numbered_df = with_global_row_number(df, ["word"], "n", after=10)
    assert values(numbered_df) == list(enumerate(sorted(words), 11))


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-5, 40) for _ in range(size)]
        for size in (1, 2, 3, 10, 101, 500)
    }
    rows = [(size, day) for size, days in groups.items() for day in [*days, None]] + [
        (0, None)
    ]
    probabilities = {
        f"q{n}": Decimal(p) for n, p in enumerate(["0", "0.5", "0.99", "1"])
    }
    df = spark.createDataFrame(rows, "size int, days int")
    all_null_group, *actual = values(
        exact_quantiles(df, ["size"], "days", probabilities)
    )
    assert all_null_group == (0, 1, 0, None, None, None, None)
    for size, row_count, non_null_count, *quantiles in actual:
        assert (row_count, non_null_count) == (size + 1, size)
        expected = np.quantile(groups[size], [float(p) for p in probabilities.values()])
        assert [float(value) for value in quantiles] == pytest.approx(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *pairwise(range(300, 400)),
        *((999, leaf) for leaf in range(500, 700)),
        *((rng.randint(1000, 1300), rng.randint(1000, 1300)) for _ in range(200)),
        (5000, 5000),
        (-1, 2**40),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        values(connected_components(spark.createDataFrame(edges, "a long, b long")))
        == expected
    )


@pytest.mark.parametrize("iterations", [0, 3, 4])
def test_page_rank_matches_synchronous_power_iteration(spark, iterations):
    rng = random.Random(4)
    edges = [(rng.randrange(8), rng.randrange(25)) for _ in range(70)]
    arcs = {(("a", a), ("b", b)) for a, b in edges} | {
        (("b", b), ("a", a)) for a, b in edges
    }
    degrees = Counter(source for source, _ in arcs)
    scores = dict.fromkeys(degrees, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.2
            + 0.8 * sum(scores[s] / degrees[s] for s, target in arcs if target == node)
            for node in scores
        }
    df = spark.createDataFrame(edges, "a int, b int")
    actual = dict(
        values(bipartite_page_rank(df, "a", "b", iterations, 0.8), "a", "score")
    )
    assert actual == pytest.approx(
        {n: score for (side, n), score in scores.items() if side == "a"}
    )


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    return min(
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def test_pairs_within_one_edit_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (
            n,
            rng.randrange(2),
            "".join(rng.choices("aя\U0001f381\u0301", k=rng.randint(0, 5))),
        )
        for n in range(250)
    ]
    expected = [
        (a, b, edits)
        for (a, block, text), (b, other_block, other_text) in combinations(rows, 2)
        if block == other_block and (edits := edit_distance(text, other_text)) <= 1
    ]
    rows += [(900, None, "a"), (901, None, "a"), (902, 0, None)]
    rows += [(903, 7, "ab" * 900 + "c"), (904, 7, "ab" * 900 + "d")]
    df = spark.createDataFrame(rows, "n long, block int, text string")
    assert values(pairs_within_one_edit(df, "n", "block", "text")) == [
        *expected,
        (903, 904, 1),
    ]


def test_large_group_of_identical_strings_yields_no_duplicate_pairs(spark):
    text = when(col("id") < 3, "anne").when(col("id") < 700, "anna").otherwise("annie")
    df = spark.range(702).select("id", lit(0).alias("block"), text.alias("text"))
    pairs = pairs_within_one_edit(df, "id", "block", "text")
    counts = pairs.groupBy("edits").agg(count("*"), count_distinct("id", "other_id"))
    exact_matches = math.comb(3, 2) + math.comb(697, 2) + 1
    fuzzy_matches = 3 * 697 + 3 * 2
    assert values(counts) == [
        (0, exact_matches, exact_matches),
        (1, fuzzy_matches, fuzzy_matches),
    ]


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 300, -1)
        .when(bucket < 310, -2)
        .when(bucket < 314, -3)
        .otherwise(col("id"))
    )
    df = spark.range(0, 400_000, numPartitions=11).select(key.alias("key"), "id")
    actual = values(frequent_values(df, ["key", "id"], 0.01))
    assert [row[:2] for row in actual] == [("key", -2), ("key", -1)]
    assert [row[2] for row in actual] == pytest.approx([4_000, 120_000], abs=1_000)


def test_reverting_to_earlier_value_starts_new_version(spark):
    days = [date(2024, 1, day) for day in range(1, 7)]
    history = [
        *zip(days, [None, None, "a", "a", "b", "a"]),
        (days[2], None),
        (days[4], "a"),
    ]
    df = spark.createDataFrame(
        [(1, *row) for row in history], "key int, day date, value string"
    )
    assert values(build_validity_periods(df, ["key"], "day", "value").drop("key")) == [
        (1, None, days[0], days[2]),
        (2, "a", days[2], days[4]),
        (3, "b", days[4], days[5]),
        (4, "a", days[5], None),
    ]


def test_snapshot_diff_uses_null_safe_equality(spark):
    schema = "key int, b string, a string"
    before = spark.createDataFrame(
        [(1, None, "x"), (2, None, "x"), (3, None, None)], schema
    )
    after = spark.createDataFrame(
        [(1, None, "x"), (2, "", None), (4, None, None)], schema
    )
    assert values(diff_snapshots(before, after, ["key"])) == [
        (2, "", None, "updated", "a,b"),
        (3, None, None, "removed", None),
        (4, None, None, "added", None),
    ]
