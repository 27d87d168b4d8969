"""Identity resolution for likely duplicate customers that the exact name-and-email merge misses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from tallyhouse.functions.keys import all_not_null
from tallyhouse.functions.text import normalize_text
from tallyhouse.model import CUSTOMERS, DATE, ORDERS
from tallyhouse.operators.frames import build_lookup_table
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.similarity import pairs_within_one_edit
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT
from tallyhouse.sources.parquet import read_table
from tallyhouse.warehouse.star import Star

# Sentinel value that the sources use for an unknown birthday.
PLACEHOLDER_BIRTHDAY = date(1900, 1, 1)


def _normalize_match_keys(customers: DataFrame) -> DataFrame:
    """Normalize name, email and birthday for matching; blanks and placeholders become null."""
    return customers.select(
        "customer_id",
        normalize_text("customer_name").alias("name"),
        normalize_text("customer_email").alias("email"),
        nullif("customer_birthday", lit(PLACEHOLDER_BIRTHDAY)).alias("birthday"),
    )


def _map_duplicates_to_person(customers: DataFrame) -> DataFrame:
    """Map each duplicate ``customer_id`` to its ``person_id``, omitting the canonical rows.

    Each row is linked only to the smallest id with the same match key, so an email shared by
    thousands of rows adds thousands of edges rather than millions.
    """
    email_key = struct(
        col("email").alias("text"), lit(None).cast(DATE).alias("birthday")
    )
    name_key = struct(col("name").alias("text"), "birthday")
    key_array = array(
        when(all_not_null(["email"]), email_key),
        when(all_not_null(["name", "birthday"]), name_key),
    )
    match_keys = (
        _normalize_match_keys(customers)
        .select("customer_id", explode(key_array).alias("clue"))
        .dropna()
    )
    min_ids = build_lookup_table(
        match_keys,
        ["clue"],
        F.min("customer_id").alias("first_id"),
        count("*").alias("holders"),
    )
    edges = match_keys.join(min_ids.where("holders > 1"), "clue").select(
        "customer_id", "first_id"
    )
    return connected_components(edges).toDF("customer_id", "person_id")


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customers that match, directly or transitively, on email or on name and birthday.

    ``person_id`` is the group's smallest id.
    """
    duplicates = _map_duplicates_to_person(customers)
    group_sizes = build_lookup_table(
        duplicates, ["person_id"], (count("*") + 1).alias("group_size")
    )
    group_members = duplicates.join(group_sizes, "person_id").unionByName(
        group_sizes.withColumn("customer_id", col("person_id"))
    )
    return customers.join(group_members, "customer_id", "left").select(
        "customer_id",
        coalesce("person_id", "customer_id").alias("person_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def remap_orders_to_person(star: Star) -> Star:
    """Return the star schema with each order remapped to its person's canonical customer id."""
    person_mapping = _map_duplicates_to_person(star[CUSTOMERS])
    orders = star[ORDERS].join(person_mapping, "customer_id", "left")
    orders = orders.withColumn("customer_id", coalesce("person_id", "customer_id"))
    return star.with_orders(orders.select(ORDERS.columns))


def find_near_duplicates(customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same birthday and names within an edit distance of one."""
    pairs = pairs_within_one_edit(
        _normalize_match_keys(customers), "customer_id", "birthday", "name"
    )
    addresses = customers.select("customer_id", "customer_address")
    same_address = coalesce(col("address") == col("other_address"), lit(False))
    return (
        pairs.join(addresses.toDF("id", "address"), "id")
        .join(addresses.toDF("other_id", "other_address"), "other_id")
        .select("id", "other_id", "edits", same_address)
        .toDF("customer_id", "other_customer_id", "edits", "same_address")
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a ``person_id`` to each customer row in a folder's warehouse."""
    return resolve_identities(read_table(spark, folder, CUSTOMERS))


def customer_report_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly report for a folder's warehouse with duplicate customers merged."""
    report_df = CUSTOMER_REPORT.screened(
        remap_orders_to_person(Star.read(spark, folder))
    )
    return report_df.where(isnull("violations")).select(REPORT.columns[1:])


def customer_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers in a folder's warehouse that are likely duplicates caused by typos."""
    return find_near_duplicates(read_table(spark, folder, CUSTOMERS))
