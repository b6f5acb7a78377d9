"""Queries that train models on an extract. Predictive models use a past training cutoff to allow backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stratamart.analytics.customers import buying_habits, get_purchases_until
from stratamart.learning.categories import impute_categories
from stratamart.learning.demand import forecast_demand
from stratamart.learning.lapse import (
    CHURN_WINDOW,
    predict_churn,
    build_churn_features,
    train_churn_model,
)
from stratamart.learning.recommendations import recommend_products
from stratamart.learning.segments import assign_segments, train_segments
from stratamart.queries.sandbox import RUN_DATE, open_sandbox
from stratamart.sources.extract import Extract
from stratamart.storage.scratch import materialize

END_OF_2022 = date(2022, 12, 31)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buyers into five segments and return each buyer's RFM metrics and segment."""
    extract = Extract(spark, folder)
    warehouse = open_sandbox(spark, folder)
    purchases = get_purchases_until(
        extract["fact_sales"], extract["dim_customer"], RUN_DATE
    )
    rfm_metrics = materialize(buying_habits(purchases, RUN_DATE))
    train_segments(warehouse, rfm_metrics)
    return assign_segments(warehouse, rfm_metrics)


def category_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's known category and the category predicted from its name."""
    return impute_categories(open_sandbox(spark, folder, ["dim_product"]))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's forecast and actual sales for the first four weeks of March 2023."""
    extract = Extract(spark, folder)
    return forecast_demand(
        extract["fact_sales"], extract["dim_store"], date(2022, 1, 1), date(2023, 2, 28)
    )


def customer_lapse_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's churn probability as of the end of 2022, with the observed outcome.

    Churn means making no purchase in the following quarter.
    """
    extract = Extract(spark, folder)
    warehouse = open_sandbox(spark, folder)
    purchases = get_purchases_until(
        extract["fact_sales"], extract["dim_customer"], END_OF_2022 + CHURN_WINDOW
    )
    purchase_days = materialize(purchases.select("customer_id", "txn_date").distinct())
    train_churn_model(warehouse, purchase_days, END_OF_2022)
    predictions = predict_churn(
        warehouse, build_churn_features(purchase_days, END_OF_2022)
    )
    return predictions.select("customer_id", "idle_days", "lapsed", "lapse_chance")


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five products per customer, using training data through the end of 2022."""
    return recommend_products(Extract(spark, folder), END_OF_2022)
