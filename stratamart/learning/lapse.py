"""Predict customer churn (no purchases in the next quarter) with logistic regression."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.frames import create_local_df
from stratamart.schemas import DOUBLE, columns
from stratamart.storage.scratch import materialize, scratch_scope
from stratamart.storage.table import Table
from stratamart.storage.warehouse import Warehouse

CHURN_WINDOW = timedelta(days=90)
# Each feature is log1p-transformed for training and scoring.
FEATURES = ("idle_days", "tenure_days", "purchase_days", "recent_purchase_days")


def get_churn_model_table(warehouse: Warehouse) -> Table:
    """Return the single-row model table holding the intercept and feature coefficients."""
    return warehouse.table(
        "models/customer_lapse",
        columns(intercept=DOUBLE, **dict.fromkeys(FEATURES, DOUBLE)),
    )


def build_churn_features(purchase_days: DataFrame, as_of_date: date) -> DataFrame:
    """Return each customer's FEATURES as of `as_of_date`, with a `lapsed` label for the following quarter.

    `purchase_days` must contain distinct (`customer_id`, `txn_date`) rows.
    """
    days_ago = F.datediff(F.lit(as_of_date), "txn_date")
    observed_days_ago = F.when(days_ago >= 0, days_ago)
    features_df = purchase_days.groupBy("customer_id").agg(
        F.min(observed_days_ago).alias("idle_days"),
        F.max(observed_days_ago).alias("tenure_days"),
        F.count(observed_days_ago).alias("purchase_days"),
        F.count_if(observed_days_ago < CHURN_WINDOW.days).alias("recent_purchase_days"),
        (F.count_if(days_ago.between(-CHURN_WINDOW.days, -1)) == 0).alias("lapsed"),
    )
    return features_df.filter("purchase_days > 0")


def train_churn_model(
    warehouse: Warehouse, purchase_days: DataFrame, last_day: date
) -> None:
    """Train and save the model using labels from the quarter ending on `last_day`. Later purchases are ignored.

    If either class is missing, fall back to an intercept-only model of the smoothed churn rate.
    """
    with scratch_scope(warehouse.spark):
        training_df = materialize(
            build_churn_features(purchase_days, last_day - CHURN_WINDOW).select(
                array_to_vector(F.array(*map(F.log1p, FEATURES))).alias("features"),
                F.col("lapsed").cast("double").alias("label"),
            )
        )
        n_churned = F.count_if(F.col("label") == 1)
        n_retained = F.count_if(F.col("label") == 0)
        has_both_classes, intercept = training_df.agg(
            F.least(n_churned, n_retained) > 0,
            F.log((n_churned + 1) / (n_retained + 1)),
        ).first()
        weights = [0.0] * len(FEATURES)
        if has_both_classes:
            model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
            intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    model_table = get_churn_model_table(warehouse)
    model_table.replace(
        create_local_df(
            warehouse.spark,
            [dict(zip(FEATURES, weights), intercept=intercept)],
            model_table.schema,
        )
    )


def predict_churn(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Score the output of `build_churn_features` with the saved model, adding the probability as `lapse_chance`."""
    (model,) = get_churn_model_table(warehouse).read().collect()
    log_odds = sum(
        (F.log1p(feature) * model[feature] for feature in FEATURES),
        F.lit(model.intercept),
    )
    return features_df.withColumn("lapse_chance", 1 / (1 + F.exp(-log_odds)))
