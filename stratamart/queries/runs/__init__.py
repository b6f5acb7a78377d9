"""End-to-end warehouse runs, from initial setup to crash recovery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratamart.frames import union_all
from stratamart.operators.star import join_dimensions
from stratamart.plans.archival import build_archival_manifest, check_landing
from stratamart.plans.bronze import NEWEST, OLDEST
from stratamart.plans.daily import (
    GATES,
    run_daily,
    run_first_load,
    run_incremental_load,
)
from stratamart.plans.drill import run_recovery_drill
from stratamart.plans.gates import check_bronze, check_gold, check_silver
from stratamart.plans.gold import publish_gold
from stratamart.plans.rebuild import rebuild
from stratamart.plans.silver import load_silver
from stratamart.plans.summaries import catalog_columns, catalog_inventory, id_summary
from stratamart.plans.validation import validate_deliveries
from stratamart.quality.gate import GateFailure, gate_results, get_latest_gate_statuses
from stratamart.queries.sandbox import (
    LOAD_TIME,
    RUN_DATE,
    open_sandbox,
    get_target_table,
)
from stratamart.schemas import BRONZE, FIRST_TRADING_DAY, STAR
from stratamart.session import run_in_parallel
from stratamart.sources.extract import Extract
from stratamart.sources.feeds import FEEDS
from stratamart.storage.warehouse import Warehouse

_STORED_TABLES = (*BRONZE, *STAR)


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog's columns and row counts after running setup, loading the extract and rerunning setup."""
    warehouse = _set_up_and_load_warehouse(spark, folder)
    warehouse.setup()
    return catalog_columns(warehouse)


def warehouse_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables in each namespace after setup, after publishing Gold, and after a Silver load."""
    warehouse = _set_up_and_load_warehouse(spark, folder)
    inventories = []
    steps = {
        "setup": Warehouse.setup,
        "published": publish_gold,
        "loaded": partial(load_silver, run_date=RUN_DATE),
    }
    for stage, step in steps.items():
        step(warehouse)
        inventories.append(
            catalog_inventory(warehouse).selectExpr(f"'{stage}' AS stage_name", "*")
        )
    return union_all(inventories)


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse from its source files and report Silver table sizes after each replayed day."""
    return rebuild(open_sandbox(spark, folder, feeds=FEEDS))


def source_to_gold_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest files and reconcile each source line with Gold, reporting any mismatched values."""
    warehouse = open_sandbox(spark, folder, _STORED_TABLES, FEEDS, landed=NEWEST)
    run_incremental_load(warehouse, RUN_DATE, LOAD_TIME, waived=GATES)
    return validate_deliveries(warehouse)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline, retrying with each failed quality gate waived, and return the task log."""
    warehouse = open_sandbox(spark, folder, _STORED_TABLES, FEEDS)
    listing = Extract(spark, folder)["landing_files"]
    waived_gates = []
    while True:
        try:
            return run_daily(
                warehouse, RUN_DATE, LOAD_TIME, waived_gates, listing=listing
            )
        except GateFailure as failure:
            waived_gates.append(failure.gate)


def first_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load from the oldest files and return the Gold facts with their dimension attributes."""
    warehouse = open_sandbox(spark, folder, feeds=FEEDS, landed=OLDEST, catalog=True)
    run_first_load(warehouse, RUN_DATE, LOAD_TIME, waived=GATES)
    gold = warehouse.read_layer("gold")
    return _denormalize_facts(
        gold["fact_sales"],
        gold["dim_customer"].select(
            "customer_sk", "customer_id", "customer_name", "email"
        ),
        gold["dim_product"].select("product_sk", "product_id", "product_name"),
        gold["dim_store"].select("store_sk", "store_id", "region"),
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest files incrementally and return the Gold facts with their dimension attributes."""
    warehouse = open_sandbox(spark, folder, _STORED_TABLES, FEEDS, landed=NEWEST)
    run_incremental_load(warehouse, RUN_DATE, LOAD_TIME, waived=GATES)
    gold = warehouse.read_layer("gold")
    return _denormalize_facts(
        gold["fact_sales"],
        gold["dim_customer"].selectExpr(
            "customer_sk", "customer_id", "city", "start_date AS version_start"
        ),
        gold["dim_product"].select("product_sk", "product_id"),
        gold["dim_store"].select("store_sk", "store_id"),
    )


def restart_after_crash(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows and IDs of all twelve tables after a load is interrupted and restarted three times."""
    warehouse = open_sandbox(spark, folder, _STORED_TABLES, FEEDS, landed=NEWEST)
    run_recovery_drill(warehouse, RUN_DATE, LOAD_TIME)
    return id_summary(warehouse)


def gate_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four quality gates and return one row per gate with its recorded status and any failed checks."""
    warehouse = open_sandbox(spark, folder, _STORED_TABLES)
    publish_gold(warehouse)
    gates = [
        partial(
            check_landing,
            warehouse,
            build_archival_manifest(Extract(spark, folder)["landing_files"]),
        ),
        partial(check_bronze, warehouse),
        partial(check_silver, warehouse),
        partial(check_gold, warehouse, FIRST_TRADING_DAY, RUN_DATE),
    ]
    run_in_parallel(spark, gates)
    return get_latest_gate_statuses(gate_results(warehouse).read())


def _set_up_and_load_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    extract = Extract(spark, folder)
    warehouse = open_sandbox(spark, folder, catalog=True)
    warehouse.setup()
    run_in_parallel(
        spark,
        [
            partial(get_target_table(warehouse, name).append, extract[name])
            for name in _STORED_TABLES
        ],
    )
    return warehouse


def _denormalize_facts(facts: DataFrame, *dimensions: DataFrame) -> DataFrame:
    attribute_columns = [
        name for dimension in dimensions for name in dimension.columns[1:]
    ]
    # Join the widest dimension last to keep its columns out of the other joins' shuffles.
    joined = join_dimensions(
        facts, *sorted(dimensions, key=lambda dimension: len(dimension.columns))
    )
    return joined.select(
        "transaction_id", *attribute_columns, "quantity", "amount", "txn_date"
    )
