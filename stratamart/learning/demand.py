"""Forecast daily sales per store as the store's recent level multiplied by a chain-wide seasonal trend.

A single store's daily sales are too noisy to estimate trend or weekly seasonality, so both are fitted to chain totals.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.storage.scratch import materialize

# Exponential decay half-lives, in days, for the store level and the chain-wide seasonal trend.
LEVEL_HALF_LIFE = 21
TREND_HALF_LIFE = 180


def forecast_demand(
    facts: DataFrame, stores: DataFrame, first_day: date, last_day: date, days: int = 28
) -> DataFrame:
    """Train on `first_day` through `last_day` and return each store's `predicted_sales` for the next `days` days.

    For evaluation, `actual_sales` holds the observed sales for the forecast date, and `baseline_sales` is a seasonal
    naive forecast: the sales on the same weekday of the last training week.
    """
    history_days = (last_day - first_day).days + 1
    daily_sales = materialize(
        facts.withColumn("day", F.datediff("txn_date", F.lit(first_day)))
        .filter((F.col("txn_date") >= first_day) & (F.col("day") < history_days + days))
        .groupBy("store_sk", "day")
        .agg(F.count("*").alias("sales"))
        .join(stores.select("store_sk"), "store_sk")
    )
    history = daily_sales.filter(F.col("day") < history_days)
    chain_totals = np.zeros(history_days)
    for day, sales in history.groupBy("day").agg(F.sum("sales")).collect():
        chain_totals[day] = sales
    seasonal_trend = _fit_seasonal_trend(chain_totals, days)

    recency_weight = F.pow(
        F.lit(0.5), (history_days - 1 - F.col("day")) / LEVEL_HALF_LIFE
    )
    expected_total = float(
        _compute_decay_weights(history_days, LEVEL_HALF_LIFE)
        @ seasonal_trend[:history_days]
    )
    store_levels = history.groupBy("store_sk").agg(
        F.try_divide(F.sum(recency_weight * F.col("sales")), F.lit(expected_total))
    )
    return (
        stores.join(store_levels.toDF("store_sk", "level"), "store_sk", "left")
        .select(
            "store_sk",
            "store_id",
            "level",
            F.posexplode(F.lit(seasonal_trend[history_days:])).alias("ahead", "curve"),
        )
        .withColumns(
            {
                "day": F.col("ahead") + history_days,
                "week_ago": F.col("ahead") % 7 + history_days - 7,
            }
        )
        .join(
            daily_sales.toDF("store_sk", "day", "actual_sales"),
            ["store_sk", "day"],
            "left",
        )
        .join(
            daily_sales.toDF("store_sk", "week_ago", "baseline_sales"),
            ["store_sk", "week_ago"],
            "left",
        )
        .withColumn("forecast_date", F.date_add(F.lit(first_day), "day"))
        .selectExpr(
            "store_id",
            "forecast_date",
            "actual_sales",
            "baseline_sales",
            "level * curve AS predicted_sales",
        )
        .fillna(0)
    )


def _fit_seasonal_trend(totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Fit a linear trend with multiplicative weekday factors and evaluate it over the history and forecast horizon."""
    all_days = np.arange(len(totals) + horizon_days)
    train_days = all_days[: len(totals)]
    weights = _compute_decay_weights(len(totals), TREND_HALF_LIFE)
    trend = np.polyval(
        np.polyfit(train_days, totals, 1, w=np.sqrt(weights)), all_days
    ).clip(min=0)
    observed = np.bincount(train_days % 7, weights * totals, minlength=7)
    expected = np.bincount(train_days % 7, weights * trend[train_days], minlength=7)
    return (
        trend
        * np.divide(observed, expected, out=np.ones(7), where=expected > 0)[
            all_days % 7
        ]
    )


def _compute_decay_weights(days: int, half_life: int) -> np.ndarray:
    return 0.5 ** (np.arange(days)[::-1] / half_life)
