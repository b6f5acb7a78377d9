"""Jobs that rebuild, repair or extend the dimensions outside the daily load."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.analytics.prices import price_periods
from stratamart.frames import alias_columns, union_all
from stratamart.operators.cleansing import clean_customers
from stratamart.operators.history import (
    Scd2Rules,
    open_version_columns,
    replay_versions,
    is_first_or_changed,
    with_end_dates,
)
from stratamart.operators.keys import assign_surrogate_keys
from stratamart.operators.latest import get_max_row_per_group, get_latest_per_id
from stratamart.operators.lookup import lookup_join, find_unmatched_rows
from stratamart.operators.star import with_sale_dates
from stratamart.plans.silver import STANDARD_HISTORY, max_key_in_use
from stratamart.schemas import (
    BIGINT,
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    STAR,
    Dimension,
    Tables,
    columns,
)
from stratamart.session import run_in_parallel
from stratamart.storage.scratch import materialize, scratch_scope
from stratamart.storage.warehouse import Warehouse

BACKFILL_TABLE = "silver/dim_customer_backfill"
ABSORBED_KEYS_TABLE = "silver/absorbed_customer_keys"
PRICE_HISTORY_TABLE = "silver/product_price_history"
INFERRED_MEMBERS_TABLE = "silver/inferred_members"


def backfill_customers(
    warehouse: Warehouse, rules: Scd2Rules = STANDARD_HISTORY
) -> DataFrame:
    """Rebuild the customer SCD2 history from Bronze and return it with surrogate keys and a `version_no`.

    The result is written to a separate table, because existing facts reference the live dimension's keys.
    """
    history = replay_customer_history(warehouse.bronze("raw_customers").read(), rules)
    version_key = F.struct("customer_id", "version_no")
    keyed = assign_surrogate_keys(
        history, version_key, "customer_sk", max_key_in_use(warehouse, CUSTOMER)
    )
    table = warehouse.table(BACKFILL_TABLE)
    table.replace(
        keyed.select(
            "customer_sk", "customer_id", "version_no", *STAR[CUSTOMER.table].names[2:]
        )
    )
    return table.read()


def replay_customer_history(
    raw_customers: DataFrame, rules: Scd2Rules = STANDARD_HISTORY
) -> DataFrame:
    """Return the SCD2 versions the customer load would have created had it run on every ingestion date."""
    records = raw_customers.filter(
        "customer_id IS NOT NULL AND ingested_at IS NOT NULL"
    )
    records = records.withColumn("start_date", F.col("ingested_at").cast("date"))
    latest_per_day = clean_customers(
        get_max_row_per_group(records, ["customer_id", "start_date"], "ingested_at")
    )
    return replay_versions(latest_per_day.drop("ingested_at"), "customer_id", rules)


def repair_customers(warehouse: Warehouse) -> DataFrame:
    """Deduplicate each customer's versions into a contiguous history, and return the merged-to-surviving key mapping.

    Among versions with the same start date, the highest key is kept; among consecutive versions with the same address,
    the first. Fact foreign keys are remapped before the dimension is replaced. Surviving keys also exist in the old
    dimension, so the repair never orphans a fact, and a run that fails between the two steps is safe to retry.
    """
    dimension = warehouse.silver(CUSTOMER.table)
    facts = warehouse.silver("fact_sales")
    key_map_table = warehouse.table(
        ABSORBED_KEYS_TABLE, columns(customer_sk=BIGINT, surviving_sk=BIGINT)
    )
    versions = dimension.read()
    grain = ["customer_id", "start_date"]
    version_window = Window.partitionBy("customer_id").orderBy("start_date")
    with scratch_scope(warehouse.spark):
        daily_versions = materialize(
            get_max_row_per_group(versions, grain, "customer_sk")
            .withColumn(
                "opens",
                is_first_or_changed(
                    "customer_id", "start_date", STANDARD_HISTORY.tracked
                ),
            )
            .withColumn(
                "surviving_sk",
                F.last(F.expr("if(opens, customer_sk, NULL)"), True).over(
                    version_window
                ),
            )
        )
        key_map = lookup_join(
            versions.select(*grain, "customer_sk"),
            daily_versions.select(*grain, "surviving_sk"),
            grain,
        )
        merged_keys = key_map_table.log(
            key_map.filter("customer_sk != surviving_sk"), dimension
        )
        mapped_facts = lookup_join(facts.read(), merged_keys, "customer_sk")
        jobs = [
            partial(
                dimension.stage,
                with_end_dates(daily_versions.filter("opens"), "customer_id"),
            ),
            partial(
                facts.replace,
                mapped_facts.withColumn(
                    "customer_sk", F.coalesce("surviving_sk", "customer_sk")
                ),
            ),
        ]
        staged_parts, _ = run_in_parallel(warehouse.spark, jobs)
        dimension.commit(staged_parts)
    return merged_keys


def retire_absent_customers(warehouse: Warehouse, run_date: date) -> None:
    """Expire the active versions of customers that are no longer present in Bronze.

    A Bronze table with no customers is treated as a failed feed, and nothing is expired.
    """
    source_ids = (
        warehouse.bronze("raw_customers")
        .read()
        .select("customer_id")
        .filter("customer_id IS NOT NULL")
    )
    if source_ids.isEmpty():
        return
    table = warehouse.silver(CUSTOMER.table)
    versions = lookup_join(
        table.read(),
        source_ids.distinct().withColumn("listed", F.lit(True)),
        "customer_id",
    )
    should_expire = F.expr("is_active = 1 AND listed IS NULL")
    expiry_date = F.greatest(F.lit(run_date - timedelta(days=1)), "start_date")
    updates = {
        "end_date": F.when(should_expire, expiry_date).otherwise(F.col("end_date")),
        "is_active": F.when(should_expire, 0).otherwise(F.col("is_active")),
    }
    table.replace(versions.withColumns(updates))


def build_price_history(warehouse: Warehouse) -> DataFrame:
    """Store and return the price periods that the product dimension overwrites."""
    table = warehouse.table(PRICE_HISTORY_TABLE)
    table.replace(price_periods(warehouse.bronze("raw_products").read()))
    return table.read()


def add_inferred_members(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Insert a placeholder row for every id referenced by sales but missing from its dimension, and return those ids.

    The next fact load then resolves the keys for those sales. Product and store loads update a placeholder when its
    record arrives; for customers, this requires SCD2 rules that detect changes from null.
    """
    validity = {
        CUSTOMER: open_version_columns(run_date),
        PRODUCT: {"effective_date": F.lit(run_date)},
    }
    report = warehouse.table(INFERRED_MEMBERS_TABLE)

    def filter_by_dimension(members: DataFrame, dimension: Dimension) -> DataFrame:
        return members.filter(F.col("dimension_name") == dimension.name)

    def add_placeholders(dimension: Dimension) -> None:
        table = warehouse.silver(dimension.table)
        values = {
            field.name: F.lit(None).cast(field.dataType) for field in table.schema
        } | validity.get(dimension, {})
        values |= {
            dimension.surrogate_key: F.col("new_sk"),
            dimension.natural_key: F.col("natural_id"),
        }
        table.append(
            filter_by_dimension(report.read(), dimension).select(
                *alias_columns(**values)
            )
        )

    with scratch_scope(warehouse.spark):
        missing = materialize(
            unknown_members(
                warehouse.bronze("raw_sales").read(), warehouse.read_layer("silver")
            )
        )
        keyed = union_all(
            assign_surrogate_keys(
                filter_by_dimension(missing, dimension),
                "natural_id",
                "new_sk",
                max_key_in_use(warehouse, dimension),
            )
            for dimension in DIMENSIONS
        )
        report.replace(
            keyed.select(
                "dimension_name",
                "natural_id",
                "new_sk",
                "sale_count",
                "first_sale_date",
            )
        )
    run_in_parallel(
        warehouse.spark,
        [partial(add_placeholders, dimension) for dimension in DIMENSIONS],
    )
    return report.read()


def unknown_members(raw_sales: DataFrame, star: Tables) -> DataFrame:
    """Return the ids referenced by sales but missing from their dimension, with sale count and first sale date."""
    member_key = ["dimension_name", "natural_id"]
    id_columns = [
        F.col(dimension.natural_key).alias(dimension.name) for dimension in DIMENSIONS
    ]
    referenced_members = (
        with_sale_dates(get_latest_per_id(raw_sales, "transaction_id"))
        .unpivot("txn_date", id_columns, *member_key)
        .filter("natural_id IS NOT NULL")
        .groupBy(member_key)
        .agg(*alias_columns(sale_count=F.count("*"), first_sale_date=F.min("txn_date")))
    )
    existing_members = union_all(
        star[dimension.table]
        .select(F.lit(dimension.name), dimension.natural_key)
        .toDF(*member_key)
        for dimension in DIMENSIONS
    )
    return find_unmatched_rows(referenced_members, existing_members, member_key)
