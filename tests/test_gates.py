"""Test that each quality check passes on valid data and fails on the violation it targets. All rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stratamart import Warehouse
from stratamart.frames import union_all
from stratamart.plans.gates import check_bronze, check_gold, check_silver
from stratamart.plans.gold import publish_gold
from stratamart.quality.checks import bronze_checks, gold_checks, silver_checks
from stratamart.quality.gate import (
    GateFailure,
    gate_results,
    get_latest_gate_statuses,
    record_gate,
)
from stratamart.schemas import FIRST_TRADING_DAY, OPEN_END_DATE
from tests.support import to_multiset, create_df, overwrite_tables

DAY = date(2024, 2, 1)
NOON = datetime(2024, 2, 1, 12)
ANN = ("Ann Lee", "ann@example.test", "Oakby", "1 Mill Lane")
VALID_BRONZE_TABLES = {
    "raw_customers": [(1, *ANN, None, NOON)],
    "raw_products": [(1, "Tea", "Drinks", Decimal("2.50"), NOON)],
    "raw_stores": [(1, "Mill", "West", NOON)],
    "raw_sales": [(1, 1, 1, 1, 2, "2024-02-01", NOON)],
}
VALID_STAR_TABLES = {
    "dim_customer": [
        (1, 7, *ANN, date(2023, 1, 1), date(2024, 1, 31), 0),
        (2, 7, *ANN, DAY, OPEN_END_DATE, 1),
    ],
    "dim_product": [(1, 7, "Tea", "Drinks", Decimal("2.50"), DAY)],
    "dim_store": [(1, 7, "Mill", "West")],
    "fact_sales": [
        (1, 1, 1, 1, 1, 2, Decimal("5.01"), DAY),
        (2, 2, 2, 1, 1, 1, Decimal("2.50"), FIRST_TRADING_DAY),
    ],
}


def tables(spark, base_tables, **extra_rows):
    return {
        name: create_df(spark, name, rows + extra_rows.get(name, [])).coalesce(1)
        for name, rows in base_tables.items()
    }


def failures(results):
    return {
        row.check_name: row.failures
        for row in results.filter("status = 'FAIL'").collect()
    }


def test_valid_warehouse_passes_all_checks(spark):
    star = tables(spark, VALID_STAR_TABLES)
    bronze = bronze_checks(tables(spark, VALID_BRONZE_TABLES))
    gold = gold_checks(star, star, FIRST_TRADING_DAY, DAY)
    assert to_multiset(union_all([bronze, silver_checks(star), gold]), "status") == {
        ("PASS",): 16 + 17 + 11
    }


def test_empty_bronze_tables_fail(spark):
    results = bronze_checks(tables(spark, dict.fromkeys(VALID_BRONZE_TABLES, [])))
    assert to_multiset(results.filter("status = 'FAIL'"), "check_name") == {
        ("not_empty",): 4
    }


def test_bronze_checks_count_each_violation(spark):
    invalid_rows = {
        name: [(*row[:-1], None)] * 3 + [(None, *row[1:])] * 2
        for name, (row,) in VALID_BRONZE_TABLES.items()
    }
    failure_counts = to_multiset(
        bronze_checks(tables(spark, VALID_BRONZE_TABLES, **invalid_rows)),
        "check_name",
        "failures",
    )
    assert failure_counts == to_multiset(
        [("not_empty", 0), ("duplicate_id", 1), ("null_id", 2), ("null_ingested_at", 3)]
        * 4
    )


def test_silver_checks_fail_on_null_keys_duplicate_keys_and_null_values(spark):
    star = tables(
        spark,
        VALID_STAR_TABLES,
        dim_customer=[
            (None, 8, *ANN, DAY, OPEN_END_DATE, 1),
            (2, 9, None, *ANN[1:], DAY, OPEN_END_DATE, 1),
        ],
        dim_product=[
            (None, 8, "Jam", "Food", Decimal(1), None),
            (1, 9, "Jam", "Food", None, DAY),
        ],
        dim_store=[(None, 8, "Dock", "East"), (1, 9, "Dock", None)],
    )
    violations = ("sk_null", "sk_duplicate", "columns_null")
    expected = {
        f"{name}_{violation}": 1
        for name in ("customer", "product", "store")
        for violation in violations
    }
    assert failures(silver_checks(star)) == expected


def test_silver_checks_fail_on_invalid_scd2_history_and_facts(spark):
    star = tables(
        spark,
        VALID_STAR_TABLES,
        dim_customer=[
            (3, 7, *ANN, date(2024, 2, 2), OPEN_END_DATE, 1),
            (4, 8, *ANN, DAY, DAY, 0),
        ],
        fact_sales=[
            (3, 3, 9, 9, 9, 1, Decimal(0), DAY),
            (4, 4, None, 1, None, 2, Decimal("5.02"), None),
        ],
    )
    history_checks = ["several_active", "date_continuity", "expired_without_active"]
    fact_checks = [
        "customer_orphan",
        "product_orphan",
        "store_orphan",
        "amount_mismatch",
        "amount_not_positive",
    ]
    assert failures(silver_checks(star)) == dict.fromkeys(
        history_checks + fact_checks, 1
    )


def test_valid_three_version_history_passes_only_when_comparing_adjacent_versions(
    spark,
):
    star = tables(
        spark,
        VALID_STAR_TABLES,
        dim_customer=[(3, 7, *ANN, date(2022, 1, 1), date(2022, 12, 31), 0)],
    )
    assert failures(silver_checks(star)) == {"date_continuity": 1}
    assert failures(silver_checks(star, adjacent_versions=True)) == {}


def test_gold_checks_count_each_violation(spark):
    invalid_facts = [
        (3, 3, 9, 9, 9, 1, Decimal(0), date(2024, 2, 2)),
        (4, 4, None, None, None, 1, None, date(2019, 12, 31)),
        (5, 5, 1, 1, 1, 1, Decimal(1), None),
    ]
    gold = tables(
        spark, VALID_STAR_TABLES, **{**VALID_STAR_TABLES, "fact_sales": invalid_facts}
    )
    assert failures(
        gold_checks(gold, tables(spark, VALID_STAR_TABLES), FIRST_TRADING_DAY, DAY)
    ) == {
        "dim_customer_count": 2,
        "active_customer_count": 1,
        "dim_product_count": 1,
        "dim_store_count": 1,
        "fact_sales_count": 3,
        "null_keys": 1,
        "amount_not_positive": 2,
        "date_range": 3,
        "customer_orphan": 2,
        "product_orphan": 2,
        "store_orphan": 2,
    }


def test_incremental_gate_rechecks_new_facts_until_they_pass(spark, warehouse):
    def get_failed_checks():
        return check_silver(warehouse, new_sales_only=True).failed_checks

    overwrite_tables(warehouse, **VALID_STAR_TABLES)
    assert get_failed_checks() == []
    overwrite_tables(warehouse, dim_product=[(1, 7, "Tea", "Drinks", Decimal(3), DAY)])
    warehouse.silver("fact_sales").append(
        create_df(spark, "fact_sales", [(3, 3, 2, 1, 9, 1, Decimal(3), DAY)])
    )
    assert get_failed_checks() == get_failed_checks() == ["store_orphan"]
    assert check_silver(warehouse).failed_checks == ["amount_mismatch", "store_orphan"]


def test_incremental_bronze_gate_passes_without_new_sales_and_detects_duplicate_of_existing_id(
    large_spark, tmp_path
):
    warehouse = Warehouse(large_spark, str(tmp_path), None)
    overwrite_tables(warehouse, **VALID_BRONZE_TABLES)
    for _ in range(2):
        assert to_multiset(
            check_bronze(warehouse, new_sales_only=True).results, "row_count", "status"
        ) == {(1, "PASS"): 16}
    warehouse.bronze("raw_sales").append(
        create_df(large_spark, "raw_sales", VALID_BRONZE_TABLES["raw_sales"])
    )
    assert check_bronze(warehouse, new_sales_only=True).failed_checks == [
        "raw_sales.duplicate_id"
    ]


def test_existing_facts_are_rechecked_when_dimension_key_is_removed(warehouse):
    def publish_and_get_failed_checks():
        publish_gold(warehouse)
        reports = [
            check_silver(warehouse, False, True),
            check_gold(warehouse, FIRST_TRADING_DAY, DAY, True),
        ]
        return [report.failed_checks for report in reports]

    overwrite_tables(warehouse, **VALID_STAR_TABLES)
    assert publish_and_get_failed_checks() == [[], []]
    overwrite_tables(
        warehouse,
        dim_store=[(2, 7, "Mill", "West")],
        dim_product=[(1, 7, "Tea", "Drinks", Decimal(3), DAY)],
    )
    assert (
        publish_and_get_failed_checks()
        == publish_and_get_failed_checks()
        == [["store_orphan"], ["store_orphan"]]
    )


def test_all_results_are_recorded_before_a_failure_is_raised(spark, warehouse):
    schema = "check_name string, failures bigint, status string"
    report = record_gate(
        warehouse,
        "door",
        create_df(spark, schema, [("lock", 2, "FAIL"), ("hinge", 0, "PASS")]),
    )
    with pytest.raises(GateFailure, match="door failed: lock"):
        report.enforce()
    record_gate(
        warehouse, "door", create_df(spark, schema, [("lock", 0, "PASS")])
    ).enforce()
    results = gate_results(warehouse).read()
    assert to_multiset(results, "check_name", "measures.failures") == to_multiset(
        [("lock", 2), ("hinge", 0), ("lock", 0)]
    )
    assert get_latest_gate_statuses(results).collect() == [("door", 1, 0, None, "PASS")]
