"""Business reports on the star schema."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stratamart.analytics import customers, estimates, sales
from stratamart.plans.gold import store_buyer_summaries
from stratamart.queries.sandbox import RUN_DATE, open_sandbox
from stratamart.schemas import FIRST_TRADING_DAY
from stratamart.sources.extract import Extract


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by region, category and month, with all subtotals and the grand total."""
    return sales.build_revenue_cube(Extract(spark, folder))


def top_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per region and quarter."""
    return sales.get_top_products_by_region(Extract(spark, folder))


def store_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's daily revenue with trailing-week, year-to-date and prior-year figures."""
    return sales.compute_store_daily_trend(Extract(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs bought in the same basket, with their lift."""
    return sales.compute_product_pair_lift(Extract(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.add_rfm_scores(
        customers.buying_habits(_read_purchases(Extract(spark, folder)), RUN_DATE)
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly buyer retention for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(_read_purchases(Extract(spark, folder)))


def city_customer_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-end customer counts, inflows and outflows per city for each complete trading month."""
    last_month_end = RUN_DATE.replace(day=1) - timedelta(days=1)
    return customers.compute_city_customer_flows(
        Extract(spark, folder)["dim_customer"], FIRST_TRADING_DAY, last_month_end
    )


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers by region and month, and overall, from stored summaries."""
    warehouse = open_sandbox(spark, folder, ["fact_sales", "dim_customer", "dim_store"])
    return estimates.estimate_distinct_buyers(
        store_buyer_summaries(warehouse, "silver")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category."""
    return estimates.estimate_amount_quantiles(Extract(spark, folder))


def _read_purchases(extract: Extract) -> DataFrame:
    return customers.get_purchases_until(
        extract["fact_sales"], extract["dim_customer"], RUN_DATE
    )
