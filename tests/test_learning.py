"""Tests that evaluate each model on held-out data and against a simple baseline."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratamart.learning.categories import predict_categories
from stratamart.learning.demand import forecast_demand
from stratamart.learning.lapse import (
    predict_churn,
    build_churn_features,
    train_churn_model,
)
from stratamart.learning.recommendations import PRIOR_PURCHASES, recommend_products
from stratamart.learning.segments import RFM_FEATURES, assign_segments, train_segments
from stratamart.queries import models
from stratamart.queries.plain_sql import load_sql
from tests.support import to_multiset, create_extract_database, create_df


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_dir):
    return str(data_dir / request.param)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_segments_are_compact_and_stable(spark, sample):
    customers = models.customer_segments(spark, sample).toPandas()
    log_features = np.log1p(customers[list(RFM_FEATURES)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, warehouse):
    rfm_df = create_df(
        spark,
        "recency_days int, purchase_days int, total_spend int",
        [(0, 1, 5), (300, 1, 9)] * 4,
    )
    train_segments(warehouse, rfm_df)
    assert sorted(
        to_multiset(assign_segments(warehouse, rfm_df), "segment").values()
    ) == [4, 4]


def test_held_out_category_accuracy_meets_threshold(spark, sample):
    products = models.category_imputation(spark, sample).toPandas()
    labelled = products.dropna(subset="known_category")
    assert products.predicted_category.isin(labelled.known_category).all()
    assert (labelled.predicted_category == labelled.known_category).mean() >= (
        0.75 if len(labelled) >= 4000 else 0.5
    )


@pytest.mark.parametrize("own_label", ["Tools", "Drinks", " ", None])
def test_category_prediction_has_no_label_leakage(spark, own_label):
    products = [
        ("Mint tea", own_label),
        ("Green tea", "Drinks"),
        ("Black TEA", " drinks"),
        ("Saw", "Tools"),
        (None, None),
    ]
    products_df = create_df(
        spark,
        "dim_product",
        [(key, key, *product, None, None) for key, product in enumerate(products)],
    )
    predicted = dict(
        predict_categories(products_df)
        .select("product_id", "predicted_category")
        .collect()
    )
    assert predicted[0] == "drinks"
    assert len(predicted) == 5 and set(predicted.values()) <= {"drinks", "tools"}


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    forecast = models.demand_forecast(spark, sample).toPandas()
    squared_errors = (
        forecast[["predicted_sales", "baseline_sales"]]
        .sub(forecast.actual_sales, axis="index")
        .pow(2)
        .sum()
    )
    assert (
        np.isfinite(forecast.predicted_sales).all()
        and (forecast.predicted_sales >= 0).all()
    )
    assert squared_errors.predicted_sales < squared_errors.baseline_sales


def test_forecast_learns_weekly_seasonality_without_future_leakage(spark):
    monday = date(2023, 1, 2)
    sales = [
        (1, monday + timedelta(days=day))
        for day in range(140)
        for _ in range(9 if day % 7 == 3 else 2)
    ]
    ignored_sales = [(1, monday + timedelta(days=141))] * 500 + [
        (None, monday),
        (9, monday),
        (1, None),
    ]
    facts_df = create_df(spark, "store_sk bigint, txn_date date", sales + ignored_sales)
    stores_df = create_df(
        spark, "dim_store", [(1, 10, None, None), (2, 20, None, None)]
    )
    forecast_df = forecast_demand(
        facts_df, stores_df, monday, monday + timedelta(days=139), days=7
    )
    predicted = [
        row.predicted_sales
        for row in forecast_df.orderBy("store_id", "forecast_date").collect()
    ]
    assert predicted == pytest.approx([2, 2, 2, 9, 2, 2, 2] + [0] * 7, rel=0.05)


def test_churn_probabilities_rank_as_well_as_recency_baseline_and_are_calibrated(
    spark, sample
):
    customers = models.customer_lapse_scores(spark, sample).toPandas()
    baseline_auc = compute_roc_auc(customers.idle_days, customers.lapsed)
    assert (
        compute_roc_auc(customers.lapse_chance, customers.lapsed) >= baseline_auc - 0.02
    )
    assert customers.lapse_chance.mean() == pytest.approx(
        customers.lapsed.mean(), abs=0.15
    )


def test_purchases_after_cutoff_do_not_affect_churn_probability(spark, warehouse):
    cutoff_date = date(2022, 12, 31)
    purchases = [
        (customer_id, cutoff_date - timedelta(days=days_ago))
        for customer_id in range(1, 40)
        for days_ago in range(-80, 400, 9 * customer_id)
    ]
    purchases_df = create_df(spark, "customer_id bigint, txn_date date", purchases)
    probabilities = []
    for history_df in (
        purchases_df,
        purchases_df.where(F.col("txn_date") <= cutoff_date),
    ):
        train_churn_model(warehouse, history_df, cutoff_date)
        scored_df = predict_churn(
            warehouse, build_churn_features(history_df, cutoff_date)
        )
        probabilities.append(
            dict(scored_df.select("customer_id", "lapse_chance").collect())
        )
    assert probabilities[0] == pytest.approx(probabilities[1])
    assert probabilities[0][1] < probabilities[0][39]


def test_recommendations_exclude_past_purchases_and_match_or_beat_popularity_baseline(
    spark, sample
):
    purchases = create_extract_database(sample).sql(f"""
        SELECT DISTINCT customer_id, product_id, txn_date >= '2023-01-01'
        FROM ({load_sql("purchases")}) JOIN dim_product USING (product_sk)
        WHERE customer_name IS DISTINCT FROM 'Walk-in Customer'
    """)
    purchase_history = defaultdict(set)
    held_out_purchases = set()
    for customer, product, is_held_out in purchases.fetchall():
        if is_held_out:
            held_out_purchases.add((customer, product))
        else:
            purchase_history[customer].add(product)
    buyer_counts = Counter(
        product for products in purchase_history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, products in purchase_history.items()
        for product in [
            candidate
            for candidate in best_sellers[: len(products) + 5]
            if candidate not in products
        ][:5]
    }
    recommendations = set(
        to_multiset(
            models.product_recommendations(spark, sample), "customer_id", "product_id"
        )
    )
    assert Counter(customer for customer, _ in recommendations) == Counter(
        customer for customer, _ in baseline
    )
    assert all(
        product in buyer_counts and product not in purchase_history[customer]
        for customer, product in recommendations
    )
    assert len(recommendations & held_out_purchases) >= len(
        baseline & held_out_purchases
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng, txn_date = random.Random(1), date(2022, 6, 1)
    categories = {
        product: rng.choice(["tea", "jam", "soap", None]) for product in range(30)
    }
    purchase_history = {
        customer: rng.sample(range(30), size)
        for customer, size in enumerate([30, 27, *range(1, 20)])
    }
    sales = [
        (customer, product, Decimal(1), txn_date)
        for customer, products in purchase_history.items()
        for product in products
    ]
    ignored_sales = [
        (None, 1, Decimal(1), txn_date),
        (2, 99, Decimal(1), txn_date),
        (2, 1, Decimal(0), txn_date),
        (2, 1, Decimal(1), None),
    ]
    fact_schema = "customer_sk int, product_sk int, amount decimal(10,2), txn_date date"
    products_df = create_df(
        spark, "product_sk int, category string", categories.items()
    )
    star_tables = {
        "fact_sales": create_df(spark, fact_schema, sales + sales[::3] + ignored_sales),
        "dim_customer": spark.range(50).selectExpr(
            "id AS customer_sk", "id AS customer_id", "'' AS customer_name"
        ),
        "dim_product": products_df.withColumn("product_id", products_df.product_sk),
    }
    buyer_counts = Counter(sale[1] for sale in sales)
    category_counts = Counter(categories[sale[1]] for sale in sales)

    def get_top_five_products(purchased):
        customer_category_counts = Counter(map(categories.get, purchased))
        scores = {
            product: (
                customer_category_counts[category] / category_counts[category]
                + PRIOR_PURCHASES / len(sales)
            )
            * buyer_counts[product]
            for product, category in categories.items()
            if product not in purchased
        }
        return sorted(scores, key=lambda product: (-scores[product], product))[:5]

    expected = [
        (customer, *ranked)
        for customer in purchase_history
        for ranked in enumerate(
            get_top_five_products(purchase_history[customer]), start=1
        )
    ]
    assert to_multiset(recommend_products(star_tables, txn_date)) == to_multiset(
        expected
    )
