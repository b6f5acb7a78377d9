"""Queries that replay an extract through the streaming jobs in batches, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratamart.plans.daily import GATES
from stratamart.queries.sandbox import open_sandbox, restore_files
from stratamart.schemas import BRONZE, DIMENSIONS, STAR
from stratamart.sources.extract import Extract
from stratamart.sources.feeds import FEEDS, SALES
from stratamart.streaming.customers import (
    AddressHistory,
    CurrentCustomers,
    SalesBeforeCustomer,
)
from stratamart.streaming.files import ContinuousWarehouse, SalesFileIngest
from stratamart.streaming.replay import JobFactory, replay_files, replay_rows
from stratamart.streaming.sales import LiveFacts, QualityMonitor, StoreDailyTotals


def stream_sales_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the sales files out of order in three batches and return the deduplicated transactions."""
    warehouse = open_sandbox(spark, folder)
    staging_dir = warehouse.root / "outbox"
    restore_files(Extract(spark, folder), [SALES], staging_dir)
    names = staging_dir.names()
    return replay_files(
        warehouse,
        SalesFileIngest,
        staging_dir,
        [names[batch_index::3] for batch_index in range(3)],
    )


def stream_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the latest files through all layers, then older files as late arrivals, and return each task's outcome.

    Quality gates run and record their results, but failures do not block the pipeline.
    """
    warehouse = open_sandbox(spark, folder, [*BRONZE, *STAR])
    staging_dir = warehouse.root / "outbox"
    restore_files(Extract(spark, folder), FEEDS, staging_dir)
    names = staging_dir.names()
    latest_files = [
        delivery.file_name for feed in FEEDS for delivery in feed.deliveries(names)[-1:]
    ]
    older_files = [name for name in names if name not in latest_files]
    return replay_files(
        warehouse,
        partial(ContinuousWarehouse, waived=GATES),
        staging_dir,
        [latest_files, older_files],
    )


def stream_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of customer records and return the current cleansed record for each customer."""
    return _replay(spark, folder, CurrentCustomers, ["raw_customers"], [])


def stream_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the address history from a stream of customer records."""
    return _replay(spark, folder, AddressHistory, ["raw_customers"], [])


def stream_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build facts with amounts and dimension keys from a stream of sales and corrections."""
    return _replay(
        spark,
        folder,
        LiveFacts,
        ["raw_sales"],
        [dimension.table for dimension in DIMENSIONS],
    )


def stream_store_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily totals per store from a stream of sales and corrections."""
    return _replay(spark, folder, StoreDailyTotals, ["raw_sales"], ["dim_product"])


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid rows in a sales stream over one-week sliding windows of ingestion time."""
    return _replay(spark, folder, QualityMonitor, ["raw_sales"], ["dim_store"])


def stream_sales_before_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales that arrived before their customer record, using the sales and customer streams."""
    return _replay(
        spark,
        folder,
        SalesBeforeCustomer,
        ["raw_sales", "raw_customers"],
        ["dim_customer"],
    )


def _replay(
    spark: SparkSession,
    folder: str,
    job: JobFactory,
    streamed: list[str],
    standing: list[str],
) -> DataFrame:
    extract = Extract(spark, folder)
    return replay_rows(
        open_sandbox(spark, folder, standing),
        job,
        {name: extract[name] for name in streamed},
    )
