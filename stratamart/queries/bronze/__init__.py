"""Queries that load, validate and profile the Bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.analytics.estimates import find_heavy_hitters
from stratamart.plans.bronze import (
    NEWEST,
    catch_up,
    delivery_ledger,
    load_bronze,
    build_load_report,
    select_deliveries,
)
from stratamart.plans.bronze_upkeep import apply_corrections, deduplicate
from stratamart.plans.compaction import compact_by_month
from stratamart.plans.gates import check_bronze
from stratamart.plans.summaries import compaction_summary
from stratamart.quality import bronze as profiles
from stratamart.queries.sandbox import LOAD_TIME, RUN_DATE, open_sandbox
from stratamart.schemas import BRONZE, DIMENSIONS, FIRST_TRADING_DAY
from stratamart.sources.extract import Extract
from stratamart.sources.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALES, STORES, Feed


def bronze_customers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bronze customers after upserting the latest customers file."""
    return _load_latest_delivery(spark, folder, CUSTOMERS)


def bronze_products_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bronze products after inserting new products from the latest file."""
    return _load_latest_delivery(spark, folder, PRODUCTS)


def bronze_stores_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bronze stores after upserting the latest stores file."""
    return _load_latest_delivery(spark, folder, STORES)


def bronze_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bronze sales after inserting new transactions from the latest file."""
    return _load_latest_delivery(spark, folder, SALES)


def bronze_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load each source's latest file into its Bronze table and return the load report."""
    warehouse = open_sandbox(spark, folder, BRONZE, FEEDS, landed=NEWEST)
    latest_deliveries = select_deliveries(warehouse, NEWEST)
    load_bronze(warehouse, latest_deliveries, LOAD_TIME)
    return build_load_report(warehouse, latest_deliveries)


def missed_deliveries_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery ledger after merging all pending files in timestamp order."""
    warehouse = open_sandbox(spark, folder, BRONZE, FEEDS)
    catch_up(warehouse)
    return delivery_ledger(warehouse).read().drop("malformed_lines", "ambiguous_lines")


def bronze_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sixteen Bronze checks and return the recorded results."""
    return check_bronze(open_sandbox(spark, folder, BRONZE)).results


def bronze_sales_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated Bronze sales with the number of rows removed per transaction."""
    warehouse = open_sandbox(spark, folder, [SALES.table])
    removed_counts_df = (
        deduplicate(warehouse, SALES)
        .groupBy(SALES.key)
        .agg(F.count("*").alias("removed_rows"))
    )
    return (
        warehouse.bronze(SALES.table)
        .read()
        .join(removed_counts_df, SALES.key, "left")
        .fillna({"removed_rows": 0})
    )


def bronze_sales_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and file counts per load month after partitioning Bronze sales by day and compacting them."""
    table = open_sandbox(spark, folder).bronze(SALES.table)
    sales = Extract(spark, folder)[SALES.table].withColumn(
        "load_date", F.col("ingested_at").cast("date")
    )
    table.commit(
        table.stage_pieces(sales.hint("rebalance", "load_date"), F.col("load_date"))
    )
    before_df = table.read()
    compact_by_month(table)
    return compaction_summary(before_df, table.read())


def sales_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts and corrections from upserting the latest sales file."""
    return _corrections(spark, folder, SALES, "old_quantity")


def product_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest file's new products, plus the price and name updates that the insert-only load ignores."""
    return _corrections(spark, folder, PRODUCTS, "old_unit_price")


def bronze_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate Bronze ids, distinguishing exact duplicates, multiple versions and ties."""
    return profiles.duplicate_ids(Extract(spark, folder))


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every Bronze column for nulls, distinct values, and blank or padded text."""
    return profiles.profile_columns(Extract(spark, folder))


def cleansing_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that the cleansing rules change in each dimension's text columns."""
    return profiles.measure_cleansing_impact(Extract(spark, folder))


def txn_date_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's raw date string with its format, parsed date and in-range flag."""
    return profiles.normalize_dates(
        Extract(spark, folder)[SALES.table], FIRST_TRADING_DAY, RUN_DATE
    )


def ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lag between sale and Bronze ingestion for each store."""
    return profiles.compute_ingestion_lag(Extract(spark, folder)[SALES.table])


def load_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's daily load volume with its baseline."""
    return profiles.detect_volume_anomalies(Extract(spark, folder)[SALES.table])


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers, products and stores that account for at least 1% of Bronze sales."""
    natural_keys = [dimension.natural_key for dimension in DIMENSIONS]
    return find_heavy_hitters(Extract(spark, folder)[SALES.table], natural_keys)


def _load_latest_delivery(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = open_sandbox(spark, folder, [feed.table], [feed])
    load_bronze(warehouse, select_deliveries(warehouse, NEWEST, [feed]), LOAD_TIME)
    return warehouse.bronze(feed.table).read()


def _corrections(
    spark: SparkSession, folder: str, feed: Feed, old_value: str
) -> DataFrame:
    changes_df = apply_corrections(
        open_sandbox(spark, folder, [feed.table], [feed], landed=NEWEST),
        feed,
        LOAD_TIME,
    )
    return changes_df.select(
        feed.key, "change_type", *feed.columns[1:], "changed_columns", old_value
    )
