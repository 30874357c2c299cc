"""Tests that evaluate ML models against simple baselines on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.sales.forecast import forecast_units
from tallyhouse.plans.sales.recommendations import recommend
from tallyhouse.plans.sales.segments import segment_customers
from tallyhouse.plans.wine import queries as wine
from tallyhouse.plans.wine.classifier import score_held_out
from tallyhouse.plans.wine.profile import LAB_MEASURES
from tallyhouse.sql_definitions import load_sql_definition
from tests.support import assert_same_rows, create_df, rows_of, run_sql

DAILY_SALES_SCHEMA = "category string, purchase_date date, quantity int"


def area_under_curve(labels: pd.Series, scores: np.ndarray) -> float:
    is_positive = labels.to_numpy(dtype=bool)
    mean_rank = pd.Series(scores).rank().to_numpy()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def test_classifier_auc_matches_logistic_regression_baseline(spark, medium_dir):
    labeled = (
        wine.wine_deduplicate(spark, medium_dir).dropna(subset="quality").toPandas()
    )
    labels = labeled.quality >= 7
    is_train = labeled.line_no % 5 != 0
    train_features = labeled[LAB_MEASURES][is_train]
    x = (
        ((labeled[LAB_MEASURES] - train_features.mean()) / train_features.std())
        .fillna(0)
        .assign(one=1)
        .to_numpy()
    )
    weights = np.zeros(x.shape[1])
    x_train = x[is_train]
    for _ in range(15):
        p = 1 / (1 + np.exp(-x_train @ weights))
        weights += np.linalg.solve(
            x_train.T * (p * (1 - p)) @ x_train, x_train.T @ (labels[is_train] - p)
        )
    baseline_auc = area_under_curve(labels[~is_train], x[~is_train] @ weights)

    predictions = (
        wine.wine_quality_classifier(spark, medium_dir)
        .dropna(subset="is_good")
        .toPandas()
    )
    assert sorted(predictions.line_no) == sorted(labeled.line_no[~is_train])
    assert (
        area_under_curve(predictions.is_good, predictions.probability)
        > baseline_auc - 0.005
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir):
    samples = wine.wine_deduplicate(spark, odd_dir)
    relabeled_df = samples.withColumn(
        "quality", F.expr("if(line_no % 5 = 0, 9, quality)")
    )
    before = dict(rows_of(score_held_out(samples), "line_no", "probability"))
    after = dict(rows_of(score_held_out(relabeled_df), "line_no", "probability"))
    assert after == approx(before, abs=1e-4)
    assert all(0 <= probability <= 1 for probability in before.values())


def test_classifier_trained_on_single_class_predicts_that_class(spark):
    samples = create_df(
        spark, "wine_samples", [{"line_no": 1, "quality": 8}, {"line_no": 2}]
    )
    assert rows_of(score_held_out(samples)) == [(2, None, 1.0)]


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_customer_clusters_are_compact_and_converged(spark, request, folder):
    customers = sales.customer_clusters(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    x = customers[["mean_quantity", "mean_price"]].assign(
        orders=np.log(customers.order_count)
    )
    x = (x - x.mean()) / x.std(ddof=0)
    centroids = x.groupby(customers.segment).mean()
    sq_distances = ((x.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(x)), customers.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.5 * (x**2).to_numpy().sum()


def test_customer_features_match_sql(spark, odd_dir):
    _, expected = run_sql(
        odd_dir,
        f"""SELECT customer_id, count(*), avg(quantity), avg(product_price)
            FROM ({load_sql_definition("cleaned_sales_rows")}) WHERE customer_id <> 0 GROUP BY ALL""",
    )
    assert_same_rows(
        sales.customer_clusters(spark, odd_dir).drop("segment").collect(), expected
    )


def test_identical_customers_form_one_segment(spark):
    orders = create_df(
        spark, "customer_id int, quantity int, unit_price int", [(1, 2, 3), (2, 2, 3)]
    )
    assert rows_of(segment_customers(orders), "segment") == [(1,), (1,)]


def test_forecast_outperforms_prior_year_mean(spark, medium_dir):
    _, category_means = run_sql(
        medium_dir,
        f"""SELECT product_category, sum(quantity) / 366 FROM ({load_sql_definition("dated_orders")})
            WHERE purchase_date BETWEEN '2023-12-01' AND '2024-11-30' GROUP BY ALL""",
    )
    forecasts = sales.category_demand_forecast(spark, medium_dir).toPandas()
    baseline = forecasts.category.map(dict(category_means)).fillna(0)
    assert set(forecasts.groupby("category").size()) == {31}
    squared_error = ((forecasts.forecast_units - forecasts.actual_units) ** 2).sum()
    assert squared_error <= 0.8 * ((baseline - forecasts.actual_units) ** 2).sum()


def test_forecast_learns_weekly_and_yearly_seasonality_without_leakage(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(700)]
    history = [
        (
            "toys",
            day,
            (30 if day.weekday() == 5 else 10) * (2 if day.month == 12 else 1),
        )
        for day in days
    ]
    future = [("toys", "2024-12-02", 999), ("new", "2024-12-02", 5)]
    orders = create_df(spark, DAILY_SALES_SCHEMA, history + future)
    forecast_df = forecast_units(orders, date(2024, 12, 1), 28)
    forecast_by_day = {row.sales_date.day: row for row in forecast_df.collect()}
    assert forecast_by_day[2][:3] == ("toys", date(2024, 12, 2), 999)
    assert (
        forecast_by_day[2].forecast_units,
        forecast_by_day[7].forecast_units,
    ) == approx((20, 60), rel=0.05)


def test_forecasts_are_never_negative(spark, odd_dir):
    returns_df = create_df(spark, DAILY_SALES_SCHEMA, [("a", "2024-11-30", -4)])
    forecast_df = forecast_units(returns_df, date(2024, 12, 1), 2)
    assert rows_of(forecast_df, "forecast_units") == [(0.0,), (0.0,)]
    forecasts = sales.category_demand_forecast(spark, odd_dir).toPandas().forecast_units
    assert np.isfinite(forecasts).all() and (forecasts >= 0).all()


def evaluate_recommendations(spark, data_dir: str) -> tuple[int, int]:
    """Validate recommendations and return hit counts for the model and a popularity baseline."""
    _, rows = run_sql(
        data_dir,
        """SELECT customer_id, list(product_name ORDER BY line_no) FROM shop_orders
           WHERE customer_id <> 0 AND product_name <> '0' GROUP BY ALL""",
    )
    training = {customer: list(dict.fromkeys(names)) for customer, names in rows}
    held_out = {
        customer: names.pop() for customer, names in training.items() if len(names) > 1
    }
    buyer_counts = Counter(name for names in training.values() for name in names)
    by_popularity = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    recommendations = defaultdict(dict)
    for customer, rank, name in sales.product_recommendations(
        spark, data_dir
    ).collect():
        recommendations[customer][name] = rank

    assert recommendations.keys() <= held_out.keys()
    hits = baseline_hits = 0
    for customer, held_out_product in held_out.items():
        purchased, recommended = set(training[customer]), recommendations[customer]
        baseline = list(
            islice((name for name in by_popularity if name not in purchased), 5)
        )
        assert sorted(recommended.values()) == list(range(1, len(baseline) + 1))
        assert all(
            name in buyer_counts and name not in purchased for name in recommended
        )
        hits += held_out_product in recommended
        baseline_hits += held_out_product in baseline
    return hits, baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    hits, baseline_hits = evaluate_recommendations(spark, large_dir)
    assert hits >= 1.5 * baseline_hits


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommends_k_products_unless_candidates_are_exhausted(spark, odd_dir):
    evaluate_recommendations(spark, odd_dir)


@pytest.mark.parametrize("length", [12, 10_001])
def test_recommendations_are_consistent_for_short_and_long_histories(spark, length):
    rows = [(customer, f"series {n:05}") for customer in (1, 2) for n in range(length)]
    rows += [(3, f"series {n:05}") for n in range(length - 2)]
    rows += [(10 + n, f"best seller {n % 5}") for n in range(15)]
    purchases = create_df(spark, "customer_id long, product_name string", rows)
    recommendations = recommend(
        purchases, create_df(spark, "customer_id long", [(3,)]), k=3
    )
    last_two = [f"series {n:05}" for n in (length - 2, length - 1)]
    assert [name for *_, name in rows_of(recommendations)] == [
        *last_two,
        "best seller 0",
    ]
