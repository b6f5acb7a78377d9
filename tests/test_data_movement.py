"""Test the shuffle volume of loads when tables are too large to broadcast but their ID bitmaps are not."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stratamart import Warehouse
from stratamart.operators import history, id_sets, merge, star
from stratamart.operators.keys import assign_surrogate_keys
from stratamart.operators.latest import get_latest_per_id
from stratamart.plans import daily, silver, validation
from stratamart.quality.checks import (
    gold_checks,
    measure_publication_drift,
    silver_checks,
)
from stratamart.queries.sandbox import LOAD_TIME, RUN_DATE
from stratamart.schemas import CUSTOMER, PRODUCT
from stratamart.sizes import get_max_input_bytes
from stratamart.sources import feeds
from stratamart.streaming.sales import LiveFacts
from tests.support import (
    to_multiset,
    write_landing_file,
    create_df,
    count_shuffled_rows,
    create_session,
    overwrite_tables,
)

NUM_SALES = 20_000


@pytest.fixture
def shop(spark, tmp_path):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"})
    return Warehouse(session, str(tmp_path), namespace_prefix=None)


def add_sales(shop, first=0, store_id="7", transaction_id="id"):
    sales = shop.spark.range(first, first + NUM_SALES, 1, 2).selectExpr(
        f"{transaction_id} AS transaction_id",
        "7 AS customer_id",
        "7 AS product_id",
        f"{store_id} AS store_id",
        "pmod(hash(id), 1000000) AS quantity",
        "'2024-01-31' AS txn_date",
        "TIMESTAMP_NTZ '2024-01-31 06:00:00' AS ingested_at",
    )
    shop.bronze("raw_sales").append(sales)


def add_facts(shop, first=0, store_sk="1"):
    facts = shop.spark.range(first, first + NUM_SALES, 1, 2).selectExpr(
        "id + 1 AS sales_sk",
        "id AS transaction_id",
        "1 AS customer_sk",
        "1 AS product_sk",
        f"{store_sk} AS store_sk",
        "pmod(hash(id), 1000000) AS quantity",
        "NULL AS amount",
        "DATE '2024-01-31' AS txn_date",
    )
    shop.silver("fact_sales").append(facts)


def count_write_shuffle_rows(job, *args):
    """Run the job and return the row count of each shuffle upstream of its Parquet writes."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *path, **options):
        shuffle_counts.extend(count_shuffled_rows(writer._df))
        original_write(writer, *path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        job(*args)
    return shuffle_counts


def test_id_set_is_exact_for_negative_extreme_and_null_ids(spark):
    present_ids = [-(2**63), -65, -1, 0, 63, 63, 2**63 - 1]
    absent_ids = [1 - 2**63, -64, 1, 64, 2**63 - 2, None]
    id_set = id_sets.IdSet(
        create_df(spark, "id bigint", zip([*present_ids, None])), "id"
    )
    df = create_df(spark, "id bigint", zip(present_ids + absent_ids))
    assert to_multiset(id_set.narrow(df)) == to_multiset(
        zip(present_ids)
    ) and to_multiset(id_set.remove_from(df)) == to_multiset(zip(absent_ids))


def test_append_facts_shuffles_once_for_keys_and_once_for_range_partitioning(shop):
    add_sales(shop)
    assert sum(count_write_shuffle_rows(silver.append_facts, shop)) < 2.1 * NUM_SALES


def test_hot_key_is_deduplicated_before_shuffle_and_surrogate_keys_depend_only_on_ids(
    shop,
):
    add_sales(shop, transaction_id="if(id % 4 = 0, id, 1)")
    sales = shop.bronze("raw_sales").read()
    key_map = silver.sales_key_map_table(shop).read()
    facts = star.build_new_facts(sales, shop.read_layer("silver"), key_map, F.lit(70))
    assert max(count_shuffled_rows(facts)) < NUM_SALES / 3
    expected = assign_surrogate_keys(
        get_latest_per_id(sales, "transaction_id"),
        "transaction_id",
        "sales_sk",
        F.lit(70),
    )
    columns = ("transaction_id", "sales_sk", "quantity")
    assert to_multiset(facts, *columns) == to_multiset(expected, *columns)


def test_backfilling_scattered_late_arriving_keys_does_not_shuffle_other_facts(shop):
    add_sales(shop)
    add_facts(shop, store_sk="if(id % 1000 = 0, NULL, 1)")
    before_df = shop.silver("fact_sales").read()
    overwrite_tables(shop, dim_store=[(1, 7, "Mill", "West")])
    assert max(count_write_shuffle_rows(silver.complete_facts, shop)) < NUM_SALES / 10
    fact_table = shop.silver("fact_sales")
    assert to_multiset(fact_table.read()) == to_multiset(
        before_df.withColumn("store_sk", F.lit(1))
    )
    assert (
        max(
            fact_table.read_parts({part: folder}).count()
            for part, folder in fact_table.head.parts.items()
        )
        < 0.4 * NUM_SALES
    )


def test_validating_delivery_with_one_existing_id_does_not_shuffle_fact_history(shop):
    add_facts(shop)
    shop.gold("fact_sales").copy_from(shop.silver("fact_sales"))
    write_landing_file(
        shop,
        feeds.SALES,
        LOAD_TIME,
        "0,7,7,7,1,2024-01-31",
        f"{NUM_SALES},7,7,7,1,2024-01-31",
    )
    assert (
        max(count_write_shuffle_rows(validation.validate_deliveries, shop))
        < NUM_SALES / 10
    )
    findings = validation.validation_findings_table(shop).read()
    assert to_multiset(findings, "natural_id", "verdict") == to_multiset(
        [(0, "differs"), (NUM_SALES, "missing")]
    )


def test_backfill_shuffles_only_sales_of_incomplete_facts(shop):
    add_sales(shop)
    add_facts(shop, store_sk="if(id % 2 = 0, NULL, 1)")
    overwrite_tables(shop, dim_store=[(1, 7, "Mill", "West")])
    assert max(count_write_shuffle_rows(silver.complete_facts, shop)) <= NUM_SALES / 2
    assert to_multiset(
        shop.table(silver.COMPLETED_FACTS_TABLE).read(), "transaction_id"
    ) == to_multiset(zip(range(0, NUM_SALES, 2)))


def test_fact_load_shuffles_sales_once_without_shuffling_unaffected_facts(shop):
    add_facts(shop)
    add_sales(shop, first=NUM_SALES - 100)
    original_keys = to_multiset(
        shop.silver("fact_sales").read(), "sales_sk", "transaction_id"
    )
    assert sum(count_write_shuffle_rows(silver.load_facts, shop)) < 1.1 * NUM_SALES
    facts = shop.silver("fact_sales").read()
    assert original_keys < to_multiset(facts, "sales_sk", "transaction_id")
    assert to_multiset(facts, "store_sk") == {(1,): NUM_SALES - 100, (None,): NUM_SALES}


def test_large_upsert_shuffles_only_updated_rows(shop):
    add_sales(shop, transaction_id="nullif(id, 1)")
    target_df = shop.bronze("raw_sales").read()
    is_updated = F.expr("transaction_id % 4 = 0")
    merged_df = merge.update_matches(
        target_df,
        target_df.filter(is_updated).withColumn("quantity", F.lit(-1)),
        "transaction_id",
    )
    assert max(count_shuffled_rows(merged_df)) <= NUM_SALES / 4
    assert to_multiset(merged_df) == to_multiset(
        target_df.withColumn(
            "quantity", F.when(is_updated, -1).otherwise(F.col("quantity"))
        )
    )


def test_daily_run_writes_shuffle_sales_once(shop):
    add_facts(shop)
    add_sales(shop, first=NUM_SALES)
    write_landing_file(
        shop, feeds.SALES, LOAD_TIME, f"{2 * NUM_SALES},7,7,7,1,2024-01-31"
    )
    assert (
        sum(
            count_write_shuffle_rows(
                daily.run_daily, shop, RUN_DATE, LOAD_TIME, daily.GATES
            )
        )
        < 1.1 * NUM_SALES
    )
    assert shop.gold("fact_sales").read().count() == 2 * NUM_SALES + 1


@pytest.fixture
def two_states(shop):
    """Return fact snapshots before and after one delete, one update and 2 * NUM_SALES inserts."""
    add_facts(shop)
    before_df = shop.silver("fact_sales").read()
    for first in (NUM_SALES, 2 * NUM_SALES):
        add_facts(shop, first)
    after_df = shop.silver("fact_sales").read().filter("sales_sk != 1")
    return before_df, after_df.withColumn(
        "quantity", F.expr("if(sales_sk = 2, NULL, quantity)")
    )


def test_snapshot_diff_reports_added_rows_without_shuffling_them(two_states):
    changes = merge.diff_snapshots(*two_states, "sales_sk")
    assert max(count_shuffled_rows(changes)) <= NUM_SALES
    assert to_multiset(changes, "change") == {
        ("removed",): 2,
        ("added",): 2 * NUM_SALES + 1,
    }


def test_micro_batch_with_interleaved_ids_does_not_shuffle_existing_facts(shop):
    for first in (0, NUM_SALES):
        add_sales(shop, first, transaction_id="2 * id")
    job = LiveFacts(shop)
    raw_table = shop.bronze("raw_sales")
    job.apply(raw_table.read(), 0)
    raw_table.commit({})
    add_sales(shop, transaction_id="if(id < 10, 4 * id, 4 * id + 1)")
    assert (
        max(count_write_shuffle_rows(job.apply, shop.bronze("raw_sales").read(), 1))
        <= NUM_SALES
    )
    assert job.result().count() == 3 * NUM_SALES - 10


def test_unpublished_rows_are_counted_without_being_shuffled(shop, two_states):
    drift = measure_publication_drift(
        *[{**shop.read_layer("silver"), "fact_sales": facts} for facts in two_states]
    )
    assert max(count_shuffled_rows(drift)) <= NUM_SALES
    assert ("fact_sales", NUM_SALES - 2, 1, 1, 2 * NUM_SALES) in to_multiset(drift)


@pytest.mark.parametrize(
    "rules",
    [
        silver.STANDARD_HISTORY,
        silver.NULL_SAFE_HISTORY,
        replace(silver.STANDARD_HISTORY, replace_same_day=True),
    ],
)
def test_scd2_merge_shuffles_unchanged_customers_only_for_change_detection(shop, rules):
    def build_customers(num_rows, *columns):
        return shop.spark.range(0, num_rows, 1, 2).selectExpr(
            "'' AS email", "'Mill Lane' AS address", *columns
        )

    table = shop.silver(CUSTOMER.table)
    num_customers = 10_000
    # The first twenty customers have a second version, and the sixth has no active version.
    existing_df = build_customers(
        num_customers + 20,
        "xxhash64(id) AS customer_sk",
        f"nullif(id % {num_customers}, 30) AS customer_id",
        "'A' AS customer_name",
        f"if(id = {num_customers}, 'York', 'Leeds') AS city",
        f"if(id = 1, DATE '{RUN_DATE}', DATE '2023-01-01') AS start_date",
        "DATE '9999-12-31' AS end_date",
        f"int(id % {num_customers} != 5) AS is_active",
    )
    table.replace(existing_df)
    snapshot = build_customers(
        num_customers + 5,
        "id AS customer_id",
        "if(id = 41, 'B', 'A') AS customer_name",
        "CASE WHEN id IN (1, 42) THEN 'Hull' WHEN id != 43 THEN 'Leeds' END AS city",
    ).filter("customer_id != 44")

    def merge_snapshot():
        return history.merge_scd2(
            table.read(), snapshot, CUSTOMER, rules, RUN_DATE, F.lit(70)
        )

    result_table = shop.table("loaded")
    assert (
        sum(count_write_shuffle_rows(lambda: result_table.replace(merge_snapshot())))
        < 2.1 * num_customers
    )
    shop.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert to_multiset(result_table.read()) == to_multiset(merge_snapshot())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_bitmap_join_is_exact_for_negative_extreme_and_null_ids_and_null_values(
    spark, how
):
    present_ids = [2**63 - 1, 63, 5, 0, -1, -3, -65, -(2**63), None]
    absent_ids = [1 - 2**63, -64, 1, 64, 2**63 - 2]
    lookup_rows = [
        (key, None if i % 3 == 0 else i) for i, key in enumerate(present_ids)
    ]
    lookup_df = create_df(spark, "id bigint, sk bigint", lookup_rows).withColumn(
        "price", F.expr("pmod(id, 7) * 0.25")
    )
    df = create_df(
        spark, "place int, id bigint", enumerate(2 * present_ids + absent_ids)
    )
    actual = id_sets.bitmap_join(df, lookup_df, "id", how)
    expected = df.join(lookup_df, "id", how)
    assert actual.dtypes == expected.dtypes and to_multiset(actual) == to_multiset(
        expected
    )


@pytest.fixture
def chain(shop):
    """Return a warehouse with customer and product dimensions too large to broadcast. Some sales have unmatched IDs."""
    members = shop.spark.range(0, NUM_SALES // 5, 1, 2)
    key_exprs = {"sk": "3 * id", "id": "id"}
    for dimension in (CUSTOMER, PRODUCT):
        table = shop.silver(dimension.table)
        column_exprs = {
            f"{dimension.name}_{name}": expr
            for name, expr in {**key_exprs, "name": "sha1(string(id))"}.items()
        }
        column_exprs |= {"is_active": "1", "unit_price": "id % 9 + 0.5"}
        table.replace(
            members.selectExpr(
                *[
                    f"{column_exprs.get(name, 'NULL')} AS {name}"
                    for name in table.schema.names
                ]
            )
        )
    for first in range(0, 5 * NUM_SALES, NUM_SALES):
        add_sales(shop, first)
    raw_table = shop.bronze("raw_sales")
    id_exprs = {
        name: f"nullif(pmod(xxhash64(quantity, '{name}'), 4100), 1)"
        for name in ("customer_id", "product_id")
    }
    raw_table.replace(
        raw_table.read().withColumns(
            {name: F.expr(expr) for name, expr in id_exprs.items()}
        )
    )
    return shop


def test_fact_load_does_not_reshuffle_sales_for_large_dimensions(chain):
    sales = chain.bronze("raw_sales").read()
    silver_before = chain.read_layer("silver")
    assert sum(count_write_shuffle_rows(silver.load_facts, chain)) < 1.2 * sales.count()
    chain.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    expected = star.merge_facts(
        sales, silver_before, silver.sales_key_map_table(chain).read()
    )
    assert to_multiset(chain.silver("fact_sales").read()) == to_multiset(expected)


@pytest.mark.parametrize(
    "checks",
    [silver_checks, lambda tables: gold_checks(tables, tables, RUN_DATE, RUN_DATE)],
)
def test_quality_checks_against_large_dimensions_do_not_shuffle_facts(chain, checks):
    silver.load_facts(chain)
    fact_table = chain.silver("fact_sales")
    corrupted_keys = {
        name: F.expr(f"{name} + int(sales_sk % 50 = 0)")
        for name in ("customer_sk", "product_sk")
    }
    fact_table.replace(
        fact_table.read().withColumns(
            {**corrupted_keys, "amount": F.expr("if(sales_sk % 70 = 0, 0, amount)")}
        )
    )
    results = checks(chain.read_layer("silver"))
    assert max(count_shuffled_rows(results)) <= NUM_SALES // 5
    chain.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert to_multiset(results) == to_multiset(checks(chain.read_layer("silver")))


def test_sort_parallelism_scales_with_input_size_without_changing_keys(
    shop, monkeypatch
):
    add_sales(shop)
    sales = shop.bronze("raw_sales").read()
    num_tasks = shop.spark.sparkContext.defaultParallelism + 8

    def merge_sales():
        return star.merge_facts(
            sales, shop.read_layer("silver"), silver.sales_key_map_table(shop).read()
        )

    expected = to_multiset(merge_sales())
    monkeypatch.setattr(
        "stratamart.sizes.SORTED_BYTES_PER_TASK",
        get_max_input_bytes(sales) // num_tasks,
    )
    assert len(to_multiset(merge_sales().select(F.spark_partition_id()))) >= num_tasks
    assert to_multiset(merge_sales()) == expected


def test_plan_merge_with_existing_and_new_ids_does_not_shuffle_target_ids(shop):
    add_sales(shop)
    source_df = create_df(
        shop.spark,
        "transaction_id bigint, batch_no int",
        [(0, 1), (NUM_SALES, 1), (None, 1)],
    )
    plan = merge.plan_merge(
        shop.bronze("raw_sales").read(), source_df, "transaction_id", 1, update=False
    )
    assert to_multiset(plan, "transaction_id", "action") == to_multiset(
        [(0, "ignore"), (NUM_SALES, "insert"), (None, "insert")]
    )
    planning_shuffle_counts = count_write_shuffle_rows(
        merge.plan_merge,
        shop.bronze("raw_sales").read(),
        source_df,
        "transaction_id",
        1,
        False,
    )
    assert sum(planning_shuffle_counts + count_shuffled_rows(plan)) < 10


def test_scd2_merge_does_not_repeat_change_detection_to_insert_many_versions(chain):
    versions = chain.silver(CUSTOMER.table).read()
    result_table = chain.table("loaded")
    snapshot = versions.selectExpr(
        "customer_id", "customer_name", "email", "customer_name AS city", "address"
    )
    rules = replace(silver.STANDARD_HISTORY, nulls_differ=True)
    num_customers = versions.count()

    def load():
        result_table.replace(
            history.merge_scd2(
                versions, snapshot, CUSTOMER, rules, RUN_DATE, F.lit(NUM_SALES)
            )
        )

    assert sum(count_write_shuffle_rows(load)) < 6.1 * num_customers
    assert to_multiset(result_table.read(), "is_active") == {
        (0,): num_customers,
        (1,): num_customers,
    }
