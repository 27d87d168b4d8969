"""Tests for the ML models, evaluated on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.defaults import DEMAND_FROM, FORECAST_DATE
from tallyhouse.learning import demand, lead_times, product_types, repeat_orders, sql
from tallyhouse.learning.recommendations import craftsman_recommendations, recommend
from tallyhouse.learning.saved import saving
from tallyhouse.learning.segments import RFM_COLUMNS, customer_segments, assign_segments
from tallyhouse.model import ORDERS, PRODUCTS
from tallyhouse.sources.parquet import read_table
from tallyhouse.warehouse.star import Star
from tests.support import assert_matches_sql, connect_duckdb, make_df, make_star, values


@pytest.fixture(params=["odd", "empty"])
def awkward_folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.mark.parametrize(
    ("job", "statement", "predicted"),
    [
        (
            product_types.product_type_prediction,
            sql.HELD_OUT_PRODUCTS,
            "predicted_type",
        ),
        (lead_times.completion_days_prediction, sql.HELD_OUT_ORDERS, "predicted_days"),
        (repeat_orders.repeat_order_prediction, sql.REPEAT_OUTCOMES, "probability"),
        (customer_segments, sql.CUSTOMER_RFM, "segment"),
        (demand.category_demand_forecast, sql.MONTHLY_DEMAND, "forecast_orders"),
    ],
    ids=["types", "lead times", "repeat orders", "segments", "demand"],
)
def test_every_eligible_row_gets_a_prediction(
    spark, job, statement, predicted, awkward_folder
):
    result = job(spark, awkward_folder)
    assert_matches_sql(result, statement, awkward_folder, [predicted])
    assert None not in values(result, predicted)


def test_product_type_model_is_accurate_on_holdout_and_scores_from_saved_path(
    spark, sample_folder, tmp_path
):
    model_path = str(tmp_path / "model")
    result = product_types.product_type_prediction(
        spark, sample_folder, model_path=model_path
    )
    label_pairs = values(result.dropna(), "known_type", "predicted_type")
    assert len(label_pairs) >= 200
    assert np.mean([actual == predicted for actual, predicted in label_pairs]) >= 0.8

    vase = {
        "product_name": None,
        "product_description": "zzz " * 5000 + "hand-thrown clay vase",
    }
    scored_df = product_types.predict(make_df(spark, PRODUCTS, vase), model_path)
    assert values(scored_df, "predicted_type") == ["ceramics"]


def test_product_type_model_trains_on_single_class_with_null_text(spark, tmp_path):
    no_text_df = make_df(
        spark, PRODUCTS, {"product_name": None, "product_description": None}
    )
    product_types.train(no_text_df.withColumn("known_type", lit("soap")), str(tmp_path))
    scored_df = product_types.predict(make_df(spark, PRODUCTS, {}), str(tmp_path))
    assert values(scored_df, "predicted_type") == ["soap"]


def test_product_type_model_handles_high_cardinality_tokens_and_labels(spark, tmp_path):
    products = spark.range(100_000).selectExpr(
        "id AS product_id",
        "translate(id, '0123456789', 'abcdefghij') AS product_name",
        "string(NULL) AS product_description",
        "string(id % 5000) AS known_type",
    )
    product_types.train(products, str(tmp_path))
    scored_df = product_types.predict(products, str(tmp_path))
    assert scored_df.where("predicted_type = known_type").count() == 100_000


def test_new_session_scores_with_models_saved_to_default_path(spark, odd_folder):
    types_df = product_types.product_type_prediction(spark, odd_folder)
    days_df = lead_times.completion_days_prediction(spark, odd_folder)
    with pytest.raises(InterruptedError), saving(
        spark, product_types.MODEL_NAME
    ) as partial_path:
        spark.range(1).write.parquet(partial_path)
        raise InterruptedError

    star = Star.read(spark.newSession(), odd_folder)
    rescored = {
        types_df: product_types.predict(star[PRODUCTS]),
        days_df: lead_times.predict(star),
    }
    for original_df, rescored_df in rescored.items():
        columns = (original_df.columns[0], original_df.columns[-1])
        assert (
            set()
            < set(values(original_df, *columns))
            <= set(values(rescored_df, *columns))
        )


def test_predictions_are_null_without_training_data(spark, odd_folder):
    for job in (
        product_types.product_type_prediction,
        lead_times.completion_days_prediction,
    ):
        result = job(spark, odd_folder, cutoff=date(2000, 1, 1))
        assert set(values(result, result.columns[-1])) == {None}


def test_lead_time_model_beats_median_baseline(spark, sample_folder):
    result = lead_times.completion_days_prediction(spark, sample_folder)
    actual, predicted = np.array(
        values(result.dropna(), "actual_days", "predicted_days")
    ).T
    (median,) = (
        connect_duckdb(sample_folder).execute(sql.MEDIAN_TRAINING_DAYS).fetchone()
    )
    assert len(actual) >= 1000 and predicted.min() >= 0
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()


def test_unseen_craftsman_and_product_fall_back_to_global_lead_time(spark, tmp_path):
    path = str(tmp_path / "model")
    lead_times.train(
        make_star(spark, orders=[{"order_completion_date": date(2024, 3, 12)}]), path
    )
    unseen_star = make_star(
        spark,
        products=[{"product_id": 9, "product_type": None, "product_price": None}],
        orders=[{"product_id": 9, "craftsman_id": 9}],
    )
    assert values(lead_times.predict(unseen_star, path), "predicted_days") == [7.0]


def test_repeat_order_model_meets_auc_threshold_without_leakage(
    spark, sample_folder, tmp_path
):
    result = repeat_orders.repeat_order_prediction(spark, sample_folder)
    positive_scores, negative_scores = (
        np.array(values(result.where(col("ordered_again") == label), "probability"))
        for label in (True, False)
    )
    roc_auc = (
        np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1
    ) / 2
    assert roc_auc >= 0.78

    orders = read_table(spark, sample_folder, ORDERS)
    history_df = orders.where(col("order_created_date") < FORECAST_DATE)
    repeat_orders.train(history_df, FORECAST_DATE, str(tmp_path / "model"))
    for path in (str(tmp_path / "model"), None):
        backtest_df = repeat_orders.predict(
            history_df, FORECAST_DATE, repeat_orders.load_model(spark, path)
        )
        assert values(backtest_df.drop("ordered_again")) == values(
            result.drop("ordered_again")
        )


def test_demand_forecast_beats_last_month_baseline_without_leakage(spark, sample):
    star = Star.read(spark, sample("sf0.1"), ORDERS, PRODUCTS)
    result = demand.forecast(star, DEMAND_FROM)
    actual, baseline, forecast = np.array(values(result, *result.columns[2:])).T
    assert np.abs(actual - forecast).mean() <= 0.5 * np.abs(actual - baseline).mean()
    backtest_df = demand.forecast(
        star.where(col("order_created_date") < DEMAND_FROM), DEMAND_FROM
    )
    assert values(backtest_df.drop("actual_orders")) == values(
        result.drop("actual_orders")
    )


@pytest.mark.parametrize("first_day", [date(2023, 11, 30), date(1900, 1, 1)])
def test_demand_forecast_handles_sparse_history(spark, first_day):
    star = make_star(spark, orders=[{"order_created_date": first_day}, {}])
    forecasts = values(demand.forecast(star, DEMAND_FROM), "forecast_orders")
    assert len(forecasts) == 12 and all(0 <= forecast <= 2 for forecast in forecasts)


def get_recommendations_and_links(spark, folder):
    """Validate recommendations and return each customer's recommended, past and holdout craftsmen."""
    recommended = defaultdict(list)
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, rank, craftsman in values(craftsman_recommendations(spark, folder)):
        recommended[customer].append(craftsman)
        assert rank == len(recommended[customer])
    links = connect_duckdb(folder).execute(sql.CUSTOMER_CRAFTSMAN_LINKS).fetchall()
    for customer, craftsman, in_history in links:
        (history if in_history else holdout)[customer].add(craftsman)

    craftsmen = set().union(*history.values())
    assert recommended.keys() <= history.keys()
    for customer, seen in history.items():
        recs = recommended[customer]
        unseen = craftsmen - seen
        assert len(recs) == len(unseen & set(recs)) == min(5, len(unseen))
    return recommended, history, holdout


def test_recommends_up_to_five_unseen_craftsmen(spark, awkward_folder):
    get_recommendations_and_links(spark, awkward_folder)


def test_recommendations_beat_popularity_baseline(spark, sample_folder):
    recommended, history, holdout = get_recommendations_and_links(spark, sample_folder)
    popularity = Counter(craftsman for seen in history.values() for craftsman in seen)
    ranked = sorted(
        popularity, key=lambda craftsman: (-popularity[craftsman], craftsman)
    )
    baseline = {
        customer: [c for c in ranked if c not in seen][:5]
        for customer, seen in history.items()
    }
    hits, baseline_hits = (
        sum(not holdout[customer].isdisjoint(recs[customer]) for customer in history)
        for recs in (recommended, baseline)
    )
    assert hits >= 1.3 * baseline_hits > 0


def test_recommendations_match_brute_force_ranking(spark):
    rng = random.Random(6)
    orders = [(rng.randrange(60), int(rng.expovariate(0.08))) for _ in range(260)]
    links = Counter(orders)
    popularity = Counter(craftsman for _, craftsman in links)
    history = defaultdict(dict)
    cooccurrence = defaultdict(Counter)
    for (customer, craftsman), count in links.items():
        history[customer][craftsman] = count
    top_craftsman = {
        customer: max(counts, key=lambda c: (counts[c] / math.log1p(popularity[c]), c))
        for customer, counts in history.items()
    }
    for (customer, craftsman), count in links.items():
        weight = math.sqrt(count / len(history[customer]))
        cooccurrence[top_craftsman[customer]][craftsman] += weight
        cooccurrence[craftsman][top_craftsman[customer]] += weight

    def rank_by_score(scores):
        return sorted(scores, key=lambda c: (-round(scores[c], 9), c))

    expected = []
    for customer, seen in sorted(history.items()):
        ranked = dict.fromkeys(
            rank_by_score(cooccurrence[top_craftsman[customer]])
            + rank_by_score(popularity)
        )
        unseen = [craftsman for craftsman in ranked if craftsman not in seen]
        expected += [(customer, *rec) for rec in enumerate(unseen[:5], start=1)]
    orders_df = spark.createDataFrame(orders, "customer_id long, craftsman_id long")
    assert values(recommend(orders_df)) == expected


def test_recommends_all_unseen_craftsmen_when_fewer_than_five_remain(spark):
    links = (
        [(1, c) for c in range(1, 199)]
        + [(2, 199), (3, 200)]
        + [(4, c) for c in range(1, 201)]
    )
    orders = [
        {"customer_id": customer, "craftsman_id": craftsman}
        for customer, craftsman in links
    ]
    recs = values(
        recommend(make_df(spark, ORDERS, *orders)), "customer_id", "craftsman_id"
    )
    assert [craftsman for customer, craftsman in recs if customer == 1] == [199, 200]
    assert Counter(customer for customer, _ in recs) == {1: 2, 2: 5, 3: 5}


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, sample_folder):
    rows = np.array(
        values(customer_segments(spark, sample_folder), "segment", *RFM_COLUMNS), float
    )
    segments = rows[:, 0].astype(int)
    log_rfm = np.log1p(rows[:, 1:])
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_customers_with_identical_rfm_share_a_segment(spark):
    rfm_df = spark.range(9).withColumns({name: lit(3) for name in RFM_COLUMNS})
    assert len(set(values(assign_segments(rfm_df), "segment"))) == 1
