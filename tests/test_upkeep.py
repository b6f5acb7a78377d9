"""Tests for the persisted output and idempotency of load and maintenance jobs."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from stratamart.plans import (
    bronze_upkeep,
    compaction,
    erasure,
    fact_ranges,
    gold,
    history,
    silver,
)
from stratamart.quality.customers import find_history_errors
from stratamart.quality.facts import find_orphan_keys
from stratamart.queries.sandbox import (
    LOAD_TIME,
    RUN_DATE,
    open_sandbox,
    get_target_table,
)
from stratamart.schemas import BRONZE, FIRST_TRADING_DAY, OPEN_END_DATE, STAR
from stratamart.sources.feeds import SALES
from tests.extracts import generate_edge_case_tables, write_extract
from tests.support import to_multiset, write_landing_file, create_df, overwrite_tables

# Maps each test case name to a job and a table that the job modifies.
JOBS = {
    "customers": (partial(silver.load_customers, run_date=RUN_DATE), "dim_customer"),
    "null_safe": (
        partial(
            silver.load_customers, run_date=RUN_DATE, rules=silver.NULL_SAFE_HISTORY
        ),
        "dim_customer",
    ),
    "products": (partial(silver.load_products, run_date=RUN_DATE), "dim_product"),
    "stores": (silver.load_stores, "dim_store"),
    "facts": (silver.load_facts, "fact_sales"),
    "appended_facts": (silver.append_facts, "fact_sales"),
    "deduplication": (partial(bronze_upkeep.deduplicate, feed=SALES), "raw_sales"),
    "retirement": (
        partial(history.retire_absent_customers, run_date=RUN_DATE),
        "dim_customer",
    ),
    "placeholders": (
        partial(history.add_inferred_members, run_date=RUN_DATE),
        "dim_product",
    ),
    "repair": (history.repair_customers, "dim_customer"),
}


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("extract"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def awkward(spark, extract):
    """Return a warehouse populated with edge-case data."""
    return open_sandbox(spark, extract, [*BRONZE, *STAR])


def add_sales(warehouse, *sales):
    rows = [(*sale, "2024-01-31", datetime(2024, 1, 31)) for sale in sales]
    warehouse.bronze("raw_sales").append(create_df(warehouse.spark, "raw_sales", rows))


def get_data_files(table):
    return set(table.read().inputFiles())


@pytest.mark.parametrize("name", JOBS)
def test_job_is_idempotent(awkward, name):
    job, table_name = JOBS[name]
    snapshots = [to_multiset(get_target_table(awkward, table_name).read())]
    for _ in range(2):
        job(awkward)
        target_table = get_target_table(awkward, table_name)
        snapshots.append(to_multiset(target_table.read()))
        # Clear the commit metadata so the job cannot skip the rerun as already up to date.
        target_table.commit(target_table.head.parts)
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_deduplicated_and_removed_rows_reconcile_with_input(awkward):
    input_rows = to_multiset(awkward.bronze("raw_sales").read())
    bronze_upkeep.deduplicate(awkward, SALES)
    assert (
        to_multiset(awkward.bronze("raw_sales").read())
        + to_multiset(bronze_upkeep.removed_rows_table(awkward, SALES).read())
        == input_rows
    )


def test_correction_rewrites_only_part_containing_corrected_sale(warehouse):
    add_sales(warehouse, (1, 7, 7, 7, 1))
    initial_files = get_data_files(warehouse.bronze("raw_sales"))
    add_sales(warehouse, (2, 7, 7, 7, 1), (2, 7, 7, 7, 2), (3, 7, 7, 7, 1))
    write_landing_file(
        warehouse,
        SALES,
        LOAD_TIME,
        "1,7,7,7,1,2024-01-31",
        "2,7,7,7,5,2024-01-31",
        "4,7,7,7,1,2024-01-31",
    )
    bronze_upkeep.apply_corrections(warehouse, SALES, LOAD_TIME)
    assert bronze_upkeep.apply_corrections(warehouse, SALES, LOAD_TIME).isEmpty()
    table = warehouse.bronze("raw_sales")
    change_log = bronze_upkeep.change_log_table(warehouse, SALES)
    assert to_multiset(table.read(), "transaction_id", "quantity") == to_multiset(
        [(1, 1), (2, 5), (3, 1), (4, 1)]
    )
    assert to_multiset(
        change_log.read(), "transaction_id", "change_type"
    ) == to_multiset([(2, "UPDATE"), (4, "INSERT")])
    assert initial_files < get_data_files(table)


def test_append_facts_preserves_prices_and_backfills_late_arriving_keys(warehouse):
    tea = (7, "Tea", "Drinks")
    jam = (8, "Jam", "Food")
    overwrite_tables(warehouse, raw_products=[(*tea, Decimal(2), LOAD_TIME)])
    add_sales(warehouse, (1, None, 7, None, 1))
    silver.load_silver(warehouse, RUN_DATE, restate_facts=False)
    initial_files = get_data_files(warehouse.silver("fact_sales"))
    add_sales(warehouse, (2, None, 8, None, 1))
    silver.append_facts(warehouse)
    existing_keys = to_multiset(
        warehouse.silver("fact_sales").read(), "sales_sk", "transaction_id"
    )

    overwrite_tables(
        warehouse,
        raw_products=[(*tea, Decimal(3), LOAD_TIME), (*jam, Decimal(5), LOAD_TIME)],
    )
    add_sales(warehouse, (3, None, 7, None, 1))
    silver.load_silver(warehouse, RUN_DATE, restate_facts=False)
    fact_table = warehouse.silver("fact_sales")
    assert to_multiset(fact_table.read(), "transaction_id", "amount") == to_multiset(
        [(1, 2), (2, 5), (3, 3)]
    )
    assert existing_keys < to_multiset(fact_table.read(), "sales_sk", "transaction_id")
    assert initial_files < get_data_files(fact_table)


def test_late_arriving_key_rewrites_only_its_id_range_in_silver_and_gold(warehouse):
    add_sales(
        warehouse,
        *[
            (txn_id, None, None, 7 if txn_id == 9000 else None, 1)
            for txn_id in range(40_000)
        ],
    )
    file_snapshots = []
    for stores in ([], [(7, "Mill", "West", LOAD_TIME)]):
        overwrite_tables(warehouse, raw_stores=stores)
        silver.load_silver(warehouse, RUN_DATE, restate_facts=False)
        gold.publish_gold(warehouse)
        file_snapshots.append(
            [
                get_data_files(warehouse.silver("fact_sales")),
                get_data_files(warehouse.gold("fact_sales")),
            ]
        )
    for files_before, files_after in zip(*file_snapshots):
        rewritten_df = warehouse.spark.read.parquet(*(files_after - files_before))
        min_id, max_id, row_count, store_key_count = rewritten_df.selectExpr(
            "min(transaction_id)", "max(transaction_id)", "count(*)", "count(store_sk)"
        ).first()
        assert (
            row_count == max_id - min_id + 1 < 10_000
            and store_key_count == len(files_before - files_after) == 1
        )
    assert warehouse.gold("fact_sales").read().count() == 40_000


def test_small_appends_are_compacted(warehouse, monkeypatch):
    monkeypatch.setattr(fact_ranges, "MAX_SHORT_PARTS", 1)
    for txn_id in range(4):
        add_sales(warehouse, (txn_id, 7, 7, 7, 1))
        silver.load_silver(warehouse, RUN_DATE, restate_facts=False)
    fact_table = warehouse.silver("fact_sales")
    assert len(fact_table.head.parts) == 2 and to_multiset(
        fact_table.read(), "transaction_id"
    ) == to_multiset(zip(range(4)))


@pytest.mark.parametrize("load", [silver.load_facts, silver.append_facts])
def test_new_surrogate_keys_exceed_existing_max_near_bigint_limit(warehouse, load):
    max_key = 2**63 - 10**9
    for key in (max_key, 5):
        warehouse.silver("fact_sales").append(
            create_df(warehouse.spark, "fact_sales", [(key, -key, *[None] * 6)])
        )
    add_sales(warehouse, *[(txn_id, 7, 7, 7, 1) for txn_id in range(5000)])
    load(warehouse)
    assert (
        len(
            to_multiset(
                warehouse.silver("fact_sales")
                .read()
                .filter(F.col("sales_sk") > max_key),
                "sales_sk",
            )
        )
        == 5000
    )


def test_compaction_sizes_files_by_month_and_skips_already_compact_months(
    spark, warehouse
):
    table = warehouse.bronze("raw_sales")
    target_bytes = 40_000
    sales_df = spark.range(0, 24_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, xxhash64(id)) AS transaction_id",
        *[f"NULL AS {name}" for name in SALES.columns[1:]],
        "if(id % 2 = 0, TIMESTAMP_NTZ '2023-05-31 23:30:00', NULL) AS ingested_at",
    )
    table.append(sales_df)
    table.append(
        sales_df.limit(5).withColumn(
            "ingested_at", F.expr("TIMESTAMP_NTZ '2023-06-01 00:00:00'")
        )
    )
    initial_rows = to_multiset(table.read())
    initial_files = get_data_files(table)
    assert compaction.compact_by_month(table, target_bytes) == ["", "2023-05-01"]
    assert (
        to_multiset(table.read()) == initial_rows
        and len(initial_files & get_data_files(table)) == 1
    )
    file_stats = compaction.list_files_by_month(table.read()).collect()
    assert len(file_stats) == len({row.file for row in file_stats}) > 3
    assert (
        sum(not target_bytes / 4 <= row.bytes <= 2 * target_bytes for row in file_stats)
        == 1
    )
    assert (
        compaction.compact_by_month(table, target_bytes) == []
        and table.head.number == 3
    )


def test_compaction_that_loses_rows_is_not_committed(warehouse, monkeypatch):
    for txn_id in range(2):
        add_sales(warehouse, (txn_id, 7, 7, 7, 1))
    monkeypatch.setattr(
        compaction, "_stage_months", lambda table, df, *sizes: table.stage(df.limit(1))
    )
    with pytest.raises(RuntimeError, match="do not hold the same rows"):
        compaction.compact_by_month(warehouse.bronze("raw_sales"))
    assert warehouse.bronze("raw_sales").read().count() == 2


def test_erasure_removes_pii_from_retained_versions_and_is_idempotent(warehouse):
    # The customer data is synthetic.
    customer_details = ("Ann Lee", "ann@example.test", "Oakby", "1 Mill Lane")
    versions = [
        (key, key, *customer_details, date(2020, 1, 1), OPEN_END_DATE, 1)
        for key in (7, 8)
    ]
    overwrite_tables(
        warehouse,
        dim_customer=versions,
        raw_customers=[(key, *customer_details, None, None) for key in (7, 8)],
    )
    add_sales(warehouse, (1, 8, 7, 7, 1))
    gold.publish_gold(warehouse)
    for _ in range(2):
        erasure.erase_dormant_customers(warehouse, date(2023, 1, 1))
    assert to_multiset(erasure.erasure_log_table(warehouse).read()) == to_multiset(
        [(7,)]
    )
    for table in erasure.customer_tables(warehouse).values():
        assert to_multiset(table.read(), "customer_id", "email", "city") == to_multiset(
            [(7, None, "Oakby"), (8, *customer_details[1:3])]
        )
        assert table.head.number == 2 and len(table.stale_folders(kept_versions=7)) == 1
        with pytest.raises(LookupError):
            table.restore(1)


def test_fact_load_uses_reserved_keys(warehouse):
    overwrite_tables(
        warehouse, fact_sales=[(40, 5, None, None, None, None, None, None)]
    )
    add_sales(warehouse, (9, 7, 7, 7, 1), (5, 7, 7, 7, 1), (2, 7, 7, 7, 1))
    silver.reserve_sales_keys(warehouse)
    add_sales(warehouse, (1, 7, 7, 7, 1))
    silver.reserve_sales_keys(warehouse)
    silver.load_facts(warehouse)
    keys_by_txn_id = dict(
        warehouse.silver("fact_sales")
        .read()
        .select("transaction_id", "sales_sk")
        .collect()
    )
    assert keys_by_txn_id == {5: 40, 2: 41, 9: 42, 1: 43}


def test_repair_fixes_history_errors_without_new_orphan_keys(awkward):
    initial_orphans = to_multiset(find_orphan_keys(awkward.read_layer("silver")))
    history.repair_customers(awkward)
    assert find_history_errors(awkward.silver("dim_customer").read()).isEmpty()
    assert (
        to_multiset(find_orphan_keys(awkward.read_layer("silver"))) == initial_orphans
    )


def test_no_customers_are_retired_when_all_bronze_ids_are_null(warehouse):
    versions = [(1, 7, None, None, None, None, RUN_DATE, OPEN_END_DATE, 1)]
    overwrite_tables(warehouse, dim_customer=versions, raw_customers=[(None,) * 7])
    history.retire_absent_customers(warehouse, RUN_DATE)
    assert to_multiset(warehouse.silver("dim_customer").read()) == to_multiset(versions)


def test_published_and_quarantined_facts_reconcile_with_silver_after_rerun(awkward):
    for _ in range(2):
        gold.publish_with_quarantine(awkward, FIRST_TRADING_DAY, RUN_DATE)
    quarantined_df = awkward.table(gold.QUARANTINED_FACTS_TABLE).read().drop("reasons")
    assert to_multiset(awkward.gold("fact_sales").read()) + to_multiset(
        quarantined_df
    ) == to_multiset(awkward.silver("fact_sales").read())


def test_monthly_refresh_rewrites_only_changed_partitions(awkward):
    gold.refresh_monthly_facts(awkward)
    initial_files = get_data_files(gold.monthly_facts_table(awkward))
    fact_table = awkward.silver("fact_sales")
    updated_txn_date = F.expr(
        "if(txn_date = DATE '0001-01-01', DATE '2023-03-09', txn_date)"
    )
    fact_table.replace(fact_table.read().withColumn("txn_date", updated_txn_date))
    gold.refresh_monthly_facts(awkward)
    changed_partitions = {
        path.split("/")[-2]
        for path in initial_files ^ get_data_files(gold.monthly_facts_table(awkward))
    }
    assert changed_partitions == {"txn_month=0001-01-01", "txn_month=2023-03-01"}
    assert to_multiset(
        gold.monthly_facts_table(awkward).read().drop("txn_month")
    ) == to_multiset(fact_table.read())
    assert gold.refresh_monthly_facts(awkward).isEmpty()


def test_first_release_cannot_be_rolled_back(spark, warehouse):
    table = warehouse.table("released")
    assert gold.write_audit_publish(table, spark.range(3), 1, F.col("id") > 5).published
    assert not gold.write_audit_publish(
        table, spark.range(9), 2, F.col("id") > 5
    ).published
    with pytest.raises(LookupError):
        gold.roll_back(table)
    assert (gold.get_current_release(table), table.read().count()) == (1, 3)
