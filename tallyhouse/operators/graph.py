"""Graph algorithms implemented as joins and aggregations over an edge table.

No step collects an adjacency list. Each reduces a node's neighbours with partial aggregation and
joins the result back, so a high-degree node is split across tasks like any other skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.scratch import ScratchDir, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves are omitted. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never increases, and
    the number of iterations is logarithmic rather than linear in the length of a chain.
    """
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    with ScratchDir(edges.sparkSession, "components") as scratch:
        current_edges = scratch.keep(oriented.where("node != root").distinct())
        while not _has_converged(current_edges):
            current_edges = scratch.keep(_small_star(_large_star(current_edges)))
        return materialize(current_edges, "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = build_lookup_table(
        edges, ["node"], F.min("root").alias("smallest")
    )
    joined = edges.join(
        min_neighbours.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(
        build_lookup_table(edges, ["node"], F.min("root").alias("smallest")), "node"
    )
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(child.alias("node"), col("smallest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.where("end = 0 AND edges > 1").count() == 0


def bipartite_page_rank(
    edges: DataFrame,
    node_column: str,
    neighbour_column: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute PageRank for one side of an undirected bipartite graph, as ``score`` and ``neighbours``.

    Scores start at 1 and are updated synchronously. One side's scores depend only on the other
    side's from the previous iteration, so each iteration computes just the side that is needed.
    Alternate iterations join the edges on the same column, and Spark reuses that shuffle.
    """
    edges = materialize(
        edges.select(node_column, neighbour_column).dropna().distinct(), "edges"
    )
    src, dst = (
        (neighbour_column, node_column)
        if iterations % 2
        else (node_column, neighbour_column)
    )
    degree = count("*").alias("neighbours")
    ranks = build_lookup_table(edges, [src], degree, lit(1.0).alias("score"))
    for _ in range(iterations):
        contributions = ranks.select(
            src, (col("score") / col("neighbours")).alias("share")
        )
        score = (1 - damping) + damping * F.sum("share")
        ranks = build_lookup_table(
            edges.join(contributions, src), [dst], degree, score.alias("score")
        )
        src, dst = dst, src
    return ranks
