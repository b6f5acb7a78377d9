"""Erase the PII of dormant customers while preserving their keys, history and sales."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.frames import union_all
from stratamart.operators.lookup import lookup_join
from stratamart.schemas import BIGINT, CUSTOMER, Tables, columns
from stratamart.session import run_in_parallel
from stratamart.storage.table import Table
from stratamart.storage.warehouse import Warehouse

PII_COLUMNS = ("customer_name", "email", "address")


def customer_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the tables that contain customer PII, keyed by layer."""
    dimensions = {
        layer: warehouse.layer_table(layer, CUSTOMER.table)
        for layer in ("silver", "gold")
    }
    return {"bronze": warehouse.bronze("raw_customers"), **dimensions}


def erasure_log_table(warehouse: Warehouse) -> Table:
    """Return the log of erased customers, which stores only their ids."""
    return warehouse.table("control/erased_customers", columns(customer_id=BIGINT))


def find_dormant_customers(
    raw_sales: DataFrame, star_schema: Tables, cutoff: date
) -> DataFrame:
    """Return ids of dimension customers with no Bronze sale, no undated fact, and no version or fact on or after `cutoff`."""
    recent_buyers = (
        star_schema["fact_sales"]
        .filter(F.isnull("txn_date") | (F.col("txn_date") >= cutoff))
        .select("customer_sk")
    )
    versions = star_schema[CUSTOMER.table].join(
        recent_buyers.distinct().withColumn("bought", F.lit(True)),
        "customer_sk",
        "left",
    )
    activity_dfs = [
        versions.select(
            "customer_id",
            (F.isnotnull("bought") | (F.col("start_date") >= cutoff)).alias("is_alive"),
        ),
        raw_sales.selectExpr("customer_id", "true AS is_alive"),
    ]
    customers = (
        union_all(activity_dfs)
        .groupBy("customer_id")
        .agg(F.bool_or("is_alive").alias("is_alive"))
    )
    return customers.filter("NOT is_alive AND customer_id IS NOT NULL").select(
        "customer_id"
    )


def erase_dormant_customers(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Set PII_COLUMNS to null in all three layers for the ids from `find_dormant_customers`, and return those ids.

    The ids are logged first and each table is updated in a single commit, so a failed run is safe to retry. That
    commit also expires all earlier table versions, which can no longer be read or restored. Their files then appear
    in the table's `stale_folders`, and the erasure is permanent only once those are deleted.
    """
    dormant_table = warehouse.table("control/dormant_customers")
    erasure_log = erasure_log_table(warehouse)
    dormant_table.replace(
        find_dormant_customers(
            warehouse.bronze("raw_sales").read(), warehouse.read_layer("silver"), cutoff
        )
    )
    dormant_ids = dormant_table.read()
    if not (
        unlogged_ids := dormant_ids.join(erasure_log.read(), "customer_id", "left_anti")
    ).isEmpty():
        erasure_log.append(unlogged_ids)

    def erase_pii(table: Table) -> None:
        flagged_df = with_erased_flag(table.read(), dormant_ids)
        needs_erasure = F.col("erased") & F.isnotnull(F.coalesce(*PII_COLUMNS))
        # Earlier table versions may contain PII for a newly logged customer even if the current one does not.
        if (
            table.head.note.get("erased_up_to", 0) < erasure_log.head.number
            or not flagged_df.filter(needs_erasure).isEmpty()
        ):
            redacted_df = flagged_df.withColumns(
                {name: F.when(~F.col("erased"), F.col(name)) for name in PII_COLUMNS}
            )
            table.commit(
                table.stage(redacted_df),
                {**table.head.note, "erased_up_to": erasure_log.head.number},
                keep_earlier=False,
            )

    tables = [table for table in customer_tables(warehouse).values() if table.exists]
    run_in_parallel(warehouse.spark, [partial(erase_pii, table) for table in tables])
    return dormant_ids


def with_erased_flag(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Add an `erased` column indicating whether the row's customer is in `erased_ids`, which must be distinct."""
    return lookup_join(
        df, erased_ids.withColumn("erased", F.lit(True)), "customer_id"
    ).fillna({"erased": False})
