"""Queries that preview, audit, repair, backfill and join customer and price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.analytics import prices
from stratamart.analytics.customers import join_customers_as_of
from stratamart.frames import union_all
from stratamart.operators.cleansing import build_customer_snapshot
from stratamart.operators.history import expire_changed_versions
from stratamart.plans import erasure, history
from stratamart.plans.silver import STANDARD_HISTORY
from stratamart.plans.summaries import with_fact_counts
from stratamart.quality.customers import (
    preview_changes,
    find_history_errors,
    build_identity_clusters,
)
from stratamart.queries.sandbox import RUN_DATE, open_sandbox
from stratamart.sources.extract import Extract


def customer_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next customer load's effect on each customer, including changes it would not detect."""
    extract = Extract(spark, folder)
    return preview_changes(extract["raw_customers"], extract["dim_customer"])


def expiring_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active versions that the next customer load would expire, with their post-load values."""
    extract = Extract(spark, folder)
    active = extract["dim_customer"].filter("is_active = 1")
    snapshot = build_customer_snapshot(extract["raw_customers"])
    return expire_changed_versions(
        active, snapshot, "customer_id", STANDARD_HISTORY, RUN_DATE
    ).filter("is_active = 0")


def customer_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps, overlaps and incorrect active flags in the customer history."""
    return find_history_errors(Extract(spark, folder)["dim_customer"])


def customer_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the customer history as if the dimension had been loaded on every Bronze load date."""
    backfilled = history.backfill_customers(
        open_sandbox(spark, folder, ["raw_customers"])
    )
    return backfilled.drop("customer_sk")


def customer_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the customer history and return each surviving version with its merged version and fact counts."""
    warehouse = open_sandbox(spark, folder, ["dim_customer", "fact_sales"])
    merged_counts = history.repair_customers(warehouse).groupBy("surviving_sk").count()
    surviving_versions = (
        warehouse.silver("dim_customer")
        .read()
        .drop("customer_name", "email")
        .join(
            merged_counts.toDF("customer_sk", "absorbed_versions"),
            "customer_sk",
            "left",
        )
        .fillna({"absorbed_versions": 0})
    )
    return with_fact_counts(surviving_versions, warehouse.silver("fact_sales").read())


def retire_absent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Expire customers missing from the source and return every customer version with its fact count."""
    extract = Extract(spark, folder)
    warehouse = open_sandbox(spark, folder, ["raw_customers", "dim_customer"])
    history.retire_absent_customers(warehouse, RUN_DATE)
    versions = (
        warehouse.silver("dim_customer")
        .read()
        .join(
            extract["dim_customer"].selectExpr(
                "customer_sk", "is_active AS was_active"
            ),
            "customer_sk",
        )
        .withColumn("retired", F.expr("is_active != was_active"))
        .select(
            "customer_sk",
            "customer_id",
            "start_date",
            "end_date",
            "is_active",
            "retired",
        )
    )
    return with_fact_counts(versions, extract["fact_sales"])


def dormant_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the PII of customers with no purchase in the past year and return all three layers' customer rows."""
    warehouse = open_sandbox(
        spark, folder, ["raw_customers", "raw_sales", "dim_customer", "fact_sales"]
    )
    warehouse.gold("dim_customer").copy_from(warehouse.silver("dim_customer"))
    erased = erasure.erase_dormant_customers(
        warehouse, RUN_DATE.replace(year=RUN_DATE.year - 1)
    )
    tables = erasure.customer_tables(warehouse)
    all_layers = union_all(
        table.read().selectExpr(f"'{layer}' AS layer_name", "*")
        for layer, table in tables.items()
    )
    report = all_layers.select(
        "layer_name",
        "customer_sk",
        "customer_id",
        "customer_name",
        "email",
        "city",
        "address",
    )
    return erasure.with_erased_flag(report, erased).select(*report.columns, "erased")


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account to a cluster of accounts linked by shared emails and addresses."""
    return build_identity_clusters(Extract(spark, folder)["raw_customers"])


def fact_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sale to the customer version effective on its transaction date."""
    extract = Extract(spark, folder)
    return join_customers_as_of(extract["fact_sales"], extract["dim_customer"])


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return the validity periods of each product's prices."""
    return history.build_price_history(open_sandbox(spark, folder, ["raw_products"]))


def sales_priced_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Price each sale as of its transaction date and report the restatement at the current price."""
    extract = Extract(spark, folder)
    return prices.join_prices_as_of(extract["raw_sales"], extract["raw_products"])
