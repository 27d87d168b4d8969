"""Test that approximate aggregations stay within their stated error bounds."""

from pyspark.sql.functions import col, date_add, explode, lit, sequence

from tallyhouse.analytics import sql
from tallyhouse.analytics.buyers import (
    distinct_customers_approx,
    estimate_buyers,
    summarise_buyers,
)
from tallyhouse.analytics.fulfilment import completion_median_approx, estimated_medians
from tallyhouse.analytics.popularity import heavy_keys_approx
from tallyhouse.model import ORDERS
from tests.support import connect_duckdb, make_star, values


def index_by_key(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def query_exact_results(query, folder):
    return index_by_key(connect_duckdb(folder).execute(query).fetchall())


def make_star_with_many_orders(spark, num_orders, **columns):
    """Build a star schema with copies of the default order; ``columns`` may reference ``order_id``."""
    star = make_star(spark, orders=[{}])
    orders_df = star[ORDERS].withColumn(
        "order_id", explode(sequence(lit(0), lit(num_orders - 1)))
    )
    return star.with_orders(orders_df.repartition(13).withColumns(columns))


def test_approx_medians_are_within_one_percent_rank_error(spark, folder):
    actual = index_by_key(completion_median_approx(spark, folder).collect())
    bounds = query_exact_results(sql.MEDIAN_BOUNDS, folder)
    assert actual.keys() == bounds.keys()
    for key, (completed_count, lower, upper) in bounds.items():
        assert actual[key][0] == completed_count
        assert (
            lower <= actual[key][1] <= upper
            if completed_count
            else actual[key][1] is None
        )


def test_median_of_large_month_is_estimated_from_merged_sketches(spark):
    completion_date = date_add("order_created_date", col("order_id"))
    star = make_star_with_many_orders(
        spark, 300_000, order_completion_date=completion_date
    )
    (median,) = values(estimated_medians(star), "median_days")
    assert 147_000 <= median <= 153_000


def test_approx_buyer_counts_are_within_tolerance(spark, folder):
    actual = index_by_key(distinct_customers_approx(spark, folder).collect())
    exact_counts = query_exact_results(sql.EXACT_BUYERS, folder)
    assert actual.keys() == exact_counts.keys()
    for key, (order_count, *buyer_counts) in exact_counts.items():
        assert actual[key][0] == order_count
        for estimate, exact in zip(actual[key][1:], buyer_counts):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_buyer_sketches_from_separate_loads_merge_without_double_counting(spark):
    first_df, second_df = (
        summarise_buyers(
            make_star_with_many_orders(
                spark, 200_000, customer_id=col("order_id") + offset
            )
        )
        for offset in (0, 100_000)
    )
    ((*_, order_count, monthly_buyers, yearly_buyers),) = values(
        estimate_buyers(first_df.union(second_df))
    )
    assert order_count == 400_000
    assert (
        abs(monthly_buyers - 300_000) < 15_000 and abs(yearly_buyers - 300_000) < 15_000
    )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, folder):
    actual = index_by_key(heavy_keys_approx(spark, folder).collect())
    exact_counts = query_exact_results(sql.KEY_COUNTS, folder)
    total = sum(count for (count,) in exact_counts.values()) // 3
    assert actual.keys() >= {
        key for key, (count,) in exact_counts.items() if count >= total / 100
    }
    for key, (estimate, total_orders) in actual.items():
        assert total_orders == total
        assert (
            exact_counts[key][0] >= total / 200 >= abs(estimate - exact_counts[key][0])
        )
