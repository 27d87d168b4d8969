"""Recommend craftsmen a customer hasn't ordered from, based on similar customers' orders.

Each customer is assigned a preference group (``taste``) keyed by their most distinctive craftsman:
one they order from often and who has few other customers. Weighted votes from the group's customers
produce a ranking (``chart``) of craftsmen. Recommendations are the top unseen craftsmen in the group
ranking, backfilled from the global ranking. All customer-craftsman interactions are used and no
ranking is truncated, yet the cost is linear in the number of interactions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)

from tallyhouse.defaults import TRAINING_CUTOFF
from tallyhouse.model import BIGINT, INT, ORDERS, Table, column
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.operators.numbering import with_global_row_number
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.scratch import ScratchDir, materialize
from tallyhouse.sources.parquet import read_table
from tallyhouse.warehouse.catalog import publish_table
from tallyhouse.warehouse.releases import Warehouse

RECOMMENDATIONS = Table(
    "craftsman_recommendations",
    (
        column("customer_id", BIGINT, required=True),
        column("position", INT, "1 for the best recommendation", required=True),
        column("craftsman_id", BIGINT, required=True),
    ),
    "Craftsmen to suggest to each customer.",
)

_INTERACTION_KEY = ["customer_id", "craftsman_id"]


def recommend(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend ``top_n`` unseen craftsmen to each customer, or all of them if fewer exist."""
    with ScratchDir(orders.sparkSession, "links") as scratch:
        counts = scratch.keep(
            orders.groupBy(_INTERACTION_KEY).agg(count("*").alias("orders"))
        )
        interactions = materialize(_add_preference_groups(counts), "links")
    rankings = with_global_row_number(
        _aggregate_votes(interactions),
        ["chart", desc("votes"), "craftsman_id"],
        "place",
    )
    candidates = (
        _candidate_ranks(_seen_ranks(interactions, rankings, top_n), top_n)
        .join(rankings, ["chart", "place"])
        .groupBy(_INTERACTION_KEY)
        .agg(F.min("place").alias("place"))
    )
    return top_n_per_group(candidates, ["customer_id"], ["place"], top_n).select(
        RECOMMENDATIONS.columns
    )


def _add_preference_groups(interactions: DataFrame) -> DataFrame:
    """Add the customer's preference group (``taste``) and distinct craftsman count (``known``)."""
    popularity = build_lookup_table(
        interactions, ["craftsman_id"], count("*").alias("audience")
    )
    affinity = struct(col("orders") / log1p("audience"), "craftsman_id")
    customers = build_lookup_table(
        interactions.join(popularity, "craftsman_id"),
        ["customer_id"],
        F.max(affinity)["craftsman_id"].alias("taste"),
        count("*").alias("known"),
    )
    return interactions.join(customers, "customer_id")


def _ranking_key(group_col: str | None = None) -> Column:
    """Build the key of a group's ranking or, by default, of the global ranking, which sorts last."""
    group_id = col(group_col) if group_col else lit(0).cast(BIGINT)
    return struct(lit(group_col is None).alias("overall"), group_id.alias("taste"))


def _aggregate_votes(interactions: DataFrame) -> DataFrame:
    """Sum votes per ranking and craftsman, down-weighting wholesale buyers in group rankings.

    Similarity is symmetric, so each interaction also casts a reverse vote: for the customer's
    ``taste`` craftsman in the ranking keyed by ``craftsman_id``.
    """

    def build_vote(ranking_key: Column, craftsman_col: str, weight: Column) -> Column:
        return struct(
            ranking_key.alias("chart"), col(craftsman_col).alias("craftsman_id"), weight
        )

    weight = sqrt(col("orders") / col("known")).alias("weight")
    votes = array(
        build_vote(_ranking_key("taste"), "craftsman_id", weight),
        build_vote(_ranking_key("craftsman_id"), "taste", weight),
        build_vote(_ranking_key(), "craftsman_id", lit(1.0).alias("weight")),
    )
    grouped_votes = interactions.select(inline(votes)).groupBy("chart", "craftsman_id")
    return grouped_votes.agg(F.round(F.sum("weight"), 9).alias("votes"))


def _seen_ranks(interactions: DataFrame, rankings: DataFrame, top_n: int) -> DataFrame:
    """Look up the ranks of already seen craftsmen in the rankings used for each customer.

    A group ranking contains every craftsman its customers have ordered from, so its length
    determines which customers also need the global ranking.
    """
    ranking_stats = build_lookup_table(
        rankings, ["chart"], F.min("place").alias("top"), count("*").alias("length")
    )
    with_lengths = interactions.withColumn("chart", _ranking_key("taste")).join(
        ranking_stats.drop("top"), "chart"
    )
    needs_fallback = col("length") < col("known") + top_n
    ranking_keys = when(needs_fallback, array("chart", _ranking_key())).otherwise(
        array("chart")
    )
    return with_lengths.withColumn("chart", explode(ranking_keys)).join(
        rankings.join(ranking_stats.drop("length"), "chart"), ["chart", "craftsman_id"]
    )


def _candidate_ranks(seen_ranks: DataFrame, top_n: int) -> DataFrame:
    """Generate candidate ranks that include the ``top_n`` best unseen per customer and ranking.

    Each of those lies within ``top_n`` of the start of the ranking or within ``top_n`` after a
    seen craftsman, and always within the first ``known + top_n`` entries.
    """
    rank, top_rank = col("place"), col("top")
    next_ranks = sequence(rank, rank + top_n)
    # The top ranks only need to be added for one interaction per customer.
    with_top_ranks = concat(next_ranks, sequence(top_rank, top_rank + top_n - 1))
    candidates = when(col("craftsman_id") == col("taste"), with_top_ranks).otherwise(
        next_ranks
    )
    return (
        seen_ranks.withColumn("nearby", explode(candidates))
        .where(col("nearby") < top_rank + col("known") + top_n)
        .groupBy("customer_id", "chart", "nearby")
        .agg(bool_or(col("nearby") == rank).alias("tried"))
        .where(~col("tried"))
        .select("customer_id", "chart", col("nearby").alias("place"))
    )


def craftsman_recommendations(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Build recommendations from orders before the cutoff, then publish and return them."""
    history = read_table(spark, folder, ORDERS).where(
        col("order_created_date") < cutoff
    )
    return publish_table(Warehouse.scratch(spark), RECOMMENDATIONS, recommend(history))
