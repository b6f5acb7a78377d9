"""Queries that load and validate the Silver star schema."""

from pyspark.sql import DataFrame, SparkSession

from stratamart.operators.cleansing import build_customer_snapshot
from stratamart.operators.id_sets import find_id_gaps
from stratamart.operators.latest import get_latest_per_id
from stratamart.operators.star import resolve_sales, with_natural_keys, with_sale_dates
from stratamart.plans import silver
from stratamart.plans.gates import check_silver
from stratamart.plans.history import add_inferred_members
from stratamart.plans.summaries import star_summary
from stratamart.quality import facts
from stratamart.queries.sandbox import RUN_DATE, open_sandbox
from stratamart.schemas import BRONZE, DIMENSIONS, STAR
from stratamart.sources.extract import Extract
from stratamart.sources.feeds import SALES


def customer_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest Bronze record for each customer, cleansed as input to the customer load."""
    return build_customer_snapshot(Extract(spark, folder)["raw_customers"])


def silver_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply address changes to the customer dimension as SCD Type 2 versions and return the dimension."""
    warehouse = open_sandbox(spark, folder, ["raw_customers", "dim_customer"])
    silver.load_customers(warehouse, RUN_DATE)
    return warehouse.silver("dim_customer").read()


def customer_load_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the customer dimension, with null-safe change detection and in-place attribute updates."""
    warehouse = open_sandbox(spark, folder, ["raw_customers", "dim_customer"])
    silver.load_customers(warehouse, RUN_DATE, silver.NULL_SAFE_HISTORY)
    return warehouse.silver("dim_customer").read()


def silver_product_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert Bronze products into the product dimension (SCD Type 1) and return it."""
    warehouse = open_sandbox(spark, folder, ["raw_products", "dim_product"])
    silver.load_products(warehouse, RUN_DATE)
    return warehouse.silver("dim_product").read()


def silver_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert Bronze stores into the store dimension (SCD Type 1) and return it."""
    warehouse = open_sandbox(spark, folder, ["raw_stores", "dim_store"])
    silver.load_stores(warehouse)
    return warehouse.silver("dim_store").read()


def resolved_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact merge source: the latest Bronze sale per transaction, with dimension keys, amount and date."""
    extract = Extract(spark, folder)
    sales = with_sale_dates(get_latest_per_id(extract[SALES.table], SALES.key))
    return resolve_sales(sales, extract, keys_like=extract[SALES.table]).select(
        STAR["fact_sales"].names[1:]
    )


def silver_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert Bronze sales using keys and prices from the existing dimensions, and return the fact table."""
    warehouse = open_sandbox(spark, folder, ["raw_sales", *STAR])
    silver.load_facts(warehouse)
    return warehouse.silver("fact_sales").read()


def fact_load_day_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the fact table, also parsing dd-MM-yyyy dates instead of leaving them null."""
    warehouse = open_sandbox(spark, folder, ["raw_sales", *STAR])
    silver.load_facts(warehouse, day_first_dates=True)
    return warehouse.silver("fact_sales").read()


def fact_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append only new transactions, without repricing existing facts, and return the fact table."""
    warehouse = open_sandbox(spark, folder, ["raw_sales", *STAR])
    silver.append_facts(warehouse)
    return warehouse.silver("fact_sales").read()


def late_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the facts that reference late-arriving customers, products or stores."""
    warehouse = open_sandbox(spark, folder, [*BRONZE, *STAR])
    silver.append_facts(warehouse)
    silver.load_dimensions(warehouse, RUN_DATE)
    backfilled = silver.complete_facts(warehouse)
    return with_natural_keys(backfilled, warehouse.read_layer("silver")).select(
        *SALES.columns, "amount"
    )


def silver_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions, then the facts, and return row counts and totals for each Silver table."""
    warehouse = open_sandbox(spark, folder, [*BRONZE, *STAR])
    before = star_summary(warehouse.read_layer("silver")).selectExpr(
        "table_name", "total_rows AS earlier_rows"
    )
    silver.load_silver(warehouse, RUN_DATE)
    after = star_summary(warehouse.read_layer("silver"))
    return after.join(before, "table_name").selectExpr(
        "table_name",
        "total_rows",
        "total_rows - earlier_rows AS added_rows",
        "active_rows AS active_records",
        "unresolved_rows",
        "total_amount",
    )


def silver_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seventeen Silver quality checks and return the recorded results."""
    return check_silver(open_sandbox(spark, folder, STAR)).results


def silver_gate_adjacent_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Silver quality checks comparing adjacent versions, so customers with multiple address changes pass."""
    return check_silver(
        open_sandbox(spark, folder, STAR), adjacent_versions=True
    ).results


def dense_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's surrogate key, assigning consecutive keys to those not yet in the fact table."""
    warehouse = open_sandbox(spark, folder, ["raw_sales", "fact_sales"])
    silver.reserve_sales_keys(warehouse)
    return silver.sales_key_map_table(warehouse).read()


def inferred_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Add and return inferred members for customers, products and stores that appear only in sales."""
    tables = ["raw_sales", *[dimension.table for dimension in DIMENSIONS]]
    return add_inferred_members(open_sandbox(spark, folder, tables), RUN_DATE)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys with no matching dimension row, with the facts and amounts affected."""
    return facts.find_orphan_keys(Extract(spark, folder))


def amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts whose amount does not match quantity times unit price."""
    extract = Extract(spark, folder)
    return facts.find_amount_mismatches(extract["fact_sales"], extract["dim_product"])


def bronze_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile Bronze sales with the fact table, grouped by month and reconciliation status."""
    extract = Extract(spark, folder)
    return facts.reconcile_with_bronze(extract["raw_sales"], extract)


def transaction_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of transaction IDs missing from both Bronze and the fact table."""
    extract = Extract(spark, folder)
    return find_id_gaps("transaction_id", extract["raw_sales"], extract["fact_sales"])


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of twenty facts per store for manual review."""
    return facts.audit_sample(Extract(spark, folder)["fact_sales"])
