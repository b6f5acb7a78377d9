"""Load the Silver star schema from Bronze. Missing tables are created on their first load."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.operators.cleansing import (
    build_customer_snapshot,
    build_product_snapshot,
    build_store_snapshot,
)
from stratamart.operators.history import Scd2Rules, merge_scd2
from stratamart.operators.id_sets import IdSet, enumerate_new_ids
from stratamart.operators.keys import get_max_dimension_key, get_max_key
from stratamart.operators.lookup import filter_by_keys
from stratamart.operators.merge import upsert_with_keys
from stratamart.operators.star import completed_facts, merge_facts, build_new_facts
from stratamart.plans.fact_ranges import (
    CARRIED,
    PRICED,
    compact_small_parts,
    stage_ranges,
    stage_filtered_parts,
)
from stratamart.schemas import (
    BIGINT,
    BOOLEAN,
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    STORE,
    Dimension,
    columns,
)
from stratamart.session import run_in_parallel
from stratamart.storage.scratch import scratch_scope
from stratamart.storage.table import Table
from stratamart.storage.warehouse import Warehouse

# A city or address change creates a new version. Changes to or from null, or to name or email alone, are ignored.
STANDARD_HISTORY = Scd2Rules(tracked=("city", "address"))
# Also detects changes to or from null, and updates name and email in place.
NULL_SAFE_HISTORY = Scd2Rules(
    tracked=("city", "address"), nulls_differ=True, refresh_in_place=True
)

COMPLETED_FACTS_TABLE = "silver/completed_facts"


def load_silver(
    warehouse: Warehouse,
    run_date: date,
    rules: Scd2Rules = STANDARD_HISTORY,
    day_first_dates: bool = False,
    restate_facts: bool = True,
) -> None:
    """Load the three dimensions, then the facts that reference them.

    With `restate_facts`, `load_facts` restates the facts. Otherwise missing keys are backfilled and new facts appended.
    """
    load_dimensions(warehouse, run_date, rules)
    if restate_facts:
        load_facts(warehouse, day_first_dates)
    else:
        compact_small_parts(warehouse.silver("fact_sales"))
        complete_facts(warehouse)
        append_facts(warehouse, day_first_dates)


def load_dimensions(
    warehouse: Warehouse, run_date: date, rules: Scd2Rules = STANDARD_HISTORY
) -> None:
    """Load the customer, product and store dimensions in parallel."""
    jobs = [
        partial(load_customers, warehouse, run_date, rules),
        partial(load_products, warehouse, run_date),
        partial(load_stores, warehouse),
    ]
    run_in_parallel(warehouse.spark, jobs)


def load_customers(
    warehouse: Warehouse, run_date: date, rules: Scd2Rules = STANDARD_HISTORY
) -> None:
    """Apply an SCD2 merge: expire outdated versions and insert new ones for changed and new customers."""
    source = warehouse.bronze("raw_customers")
    target = warehouse.silver(CUSTOMER.table)

    def build_dimension() -> DataFrame:
        snapshot = build_customer_snapshot(source.read())
        return merge_scd2(
            target.read(),
            snapshot,
            CUSTOMER,
            rules,
            run_date,
            max_key_in_use(warehouse, CUSTOMER),
        )

    with scratch_scope(warehouse.spark):
        target.refresh(build_dimension, [source], run_date, rules)


def load_products(warehouse: Warehouse, run_date: date) -> None:
    """Upsert products, setting `effective_date` to the run date on both updated and inserted rows."""
    source = warehouse.bronze("raw_products")
    target = warehouse.silver(PRODUCT.table)

    def build_dimension() -> DataFrame:
        snapshot = build_product_snapshot(source.read()).withColumn(
            "effective_date", F.lit(run_date)
        )
        return upsert_with_keys(
            target.read(), snapshot, PRODUCT, max_key_in_use(warehouse, PRODUCT)
        )

    with scratch_scope(warehouse.spark):
        target.refresh(build_dimension, [source], run_date)


def load_stores(warehouse: Warehouse) -> None:
    """Upsert stores from Bronze into the store dimension."""
    source = warehouse.bronze("raw_stores")
    target = warehouse.silver(STORE.table)

    def build_dimension() -> DataFrame:
        return upsert_with_keys(
            target.read(),
            build_store_snapshot(source.read()),
            STORE,
            max_key_in_use(warehouse, STORE),
        )

    with scratch_scope(warehouse.spark):
        target.refresh(build_dimension, [source])


def load_facts(warehouse: Warehouse, day_first_dates: bool = False) -> None:
    """Restate every transaction in Bronze against the stored dimensions. Other facts are left unchanged."""
    source = warehouse.bronze("raw_sales")
    target = warehouse.silver("fact_sales")
    dimensions = {
        dimension.table: warehouse.silver(dimension.table) for dimension in DIMENSIONS
    }

    def build_merged_facts() -> DataFrame:
        star = {
            name: table.read()
            for name, table in {**dimensions, "fact_sales": target}.items()
        }
        return merge_facts(
            source.read(), star, _read_reserved_keys(warehouse), day_first_dates
        )

    with scratch_scope(warehouse.spark):
        target.refresh(
            build_merged_facts, [source, *dimensions.values()], day_first_dates
        )


def append_facts(warehouse: Warehouse, day_first_dates: bool = False) -> None:
    """Append facts for transactions that are not loaded yet. Existing facts keep their original prices and keys.

    Only Bronze parts added since the last append are read, and nothing is rewritten, so the cost scales with the
    day's sales rather than the full history.
    """
    source = warehouse.bronze("raw_sales")
    target = warehouse.silver("fact_sales")
    new_parts = source.parts_since(target.head.note.get("bronze_version", 0))
    if new_parts or not target.exists:
        star = warehouse.read_layer("silver")
        reserved_keys = _read_reserved_keys(warehouse)
        # The last part usually holds the maximum key, so the other parts are only scanned for a higher one.
        last_part = target.read_parts(dict(list(target.head.parts.items())[-1:]))
        max_key = get_max_key("sales_sk", last_part, target.read(), reserved_keys)
        sales = source.read_parts(new_parts)
        facts = build_new_facts(sales, star, reserved_keys, max_key, day_first_dates)
        target.swap_parts(
            (),
            stage_ranges(target, facts, sales.count(), PRICED),
            {"bronze_version": source.head.number},
        )


def is_fact_load_append_only(warehouse: Warehouse) -> bool:
    """Return whether the facts were last loaded by `append_facts`, which never restates existing rows."""
    return "bronze_version" in warehouse.silver("fact_sales").head.note


def complete_facts(warehouse: Warehouse) -> DataFrame:
    """Backfill fact foreign keys for late-arriving customers, products and stores, and return the updated facts.

    `append_facts` never reprocesses a fact, so early-arriving facts would otherwise stay unresolved. The updated facts
    are also committed as a version of `COMPLETED_FACTS_TABLE`, and only the id ranges containing them are rewritten.
    This is a no-op if no dimension has changed since the last run.
    """
    table = warehouse.silver("fact_sales")
    report = warehouse.table(COMPLETED_FACTS_TABLE)
    dimension_versions = {
        dimension.table: warehouse.silver(dimension.table).head.number
        for dimension in DIMENSIONS
    }
    if report.head.note == dimension_versions or not table.head.parts:
        return table.read_parts({})
    with scratch_scope(warehouse.spark):
        report_parts = report.stage(
            completed_facts(
                warehouse.bronze("raw_sales").read(), warehouse.read_layer("silver")
            )
        )
    updates = report.read_parts(report_parts)
    row_count, priced_count = updates.agg(
        F.count("*"), F.count_if("newly_priced")
    ).first()
    if row_count:
        with scratch_scope(warehouse.spark):
            keys = updates.select("transaction_id", "sales_sk")
            updated_ids = IdSet(updates, "sales_sk")
            stale_parts = table.parts_holding(
                lambda facts: filter_by_keys(updated_ids.narrow(facts), keys)
            )
            staged = stage_filtered_parts(table, stale_parts, updated_ids.remove_from)
        if priced_count < row_count:
            staged = {
                **staged,
                **stage_ranges(
                    table,
                    updates.filter("NOT newly_priced"),
                    row_count - priced_count,
                    CARRIED,
                ),
            }
        if priced_count:
            staged = {
                **staged,
                **stage_ranges(
                    table, updates.filter("newly_priced"), priced_count, PRICED
                ),
            }
        table.swap_parts(stale_parts, staged, table.head.note)
    report.commit(report_parts, dimension_versions)
    return updates.drop("newly_priced")


def sales_key_map_table(warehouse: Warehouse) -> Table:
    """Return the key map written by `reserve_sales_keys`. `is_new` flags keys that no fact was using at the time."""
    return warehouse.table(
        "silver/sales_key_map",
        columns(transaction_id=BIGINT, sales_sk=BIGINT, is_new=BOOLEAN),
    )


def reserve_sales_keys(warehouse: Warehouse) -> None:
    """Reserve consecutive surrogate keys, in id order, for Bronze transactions without one. Fact loads use them."""
    fact_keys = (
        warehouse.silver("fact_sales")
        .read()
        .selectExpr("transaction_id", "sales_sk", "false AS is_new")
    )
    existing_keys = fact_keys.unionByName(
        _read_reserved_keys(warehouse).join(fact_keys, "transaction_id", "left_anti")
    )
    with scratch_scope(warehouse.spark):
        new_ids = enumerate_new_ids(
            warehouse.bronze("raw_sales").read(),
            existing_keys,
            "transaction_id",
            "sales_sk",
        )
        key_columns = {
            "sales_sk": F.col("sales_sk") + get_max_key("sales_sk", existing_keys),
            "is_new": F.lit(True),
        }
        sales_key_map_table(warehouse).replace(
            existing_keys.unionByName(new_ids.withColumns(key_columns))
        )


def max_key_in_use(warehouse: Warehouse, dimension: Dimension) -> Column:
    """Return the maximum surrogate key present in the dimension or referenced by a fact."""
    tables = (warehouse.silver(name).read() for name in (dimension.table, "fact_sales"))
    return get_max_dimension_key(dimension.surrogate_key, *tables)


def _read_reserved_keys(warehouse: Warehouse) -> DataFrame:
    return sales_key_map_table(warehouse).read().filter("is_new")
