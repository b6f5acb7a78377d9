"""End-to-end pipeline tests, from landing files to Gold. All customer and sales data is synthetic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from stratamart import Warehouse
from stratamart.analytics.sales import denormalize_sales
from stratamart.cli import main
from stratamart.operators import star
from stratamart.plans.archival import archive_files, get_planned_moves
from stratamart.plans.bronze import delivery_ledger
from stratamart.plans.bronze_upkeep import apply_corrections
from stratamart.plans.daily import LoadPolicy, run_daily, run_first_load
from stratamart.plans.drill import (
    FAILURE_SCENARIOS,
    InjectedFailure,
    FaultInjectingWarehouse,
    run_recovery_drill,
)
from stratamart.plans.rebuild import rebuild
from stratamart.plans.silver import append_facts
from stratamart.plans.validation import validate_deliveries
from stratamart.quality.gate import GateFailure
from stratamart.schemas import OPEN_END_DATE
from stratamart.sources.feeds import CUSTOMERS, PRODUCTS, SALES, STORES
from stratamart.streaming.files import ContinuousWarehouse
from tests.support import to_multiset, write_landing_file

FIRST, SECOND, THIRD = (datetime(2024, 3, day, 5, 30) for day in (1, 2, 3))
FIRST_SALE = (1, "Ann Lee", "Oakby", Decimal("5.00"))


def write_first_day_files(warehouse):
    write_landing_file(
        warehouse,
        CUSTOMERS,
        FIRST,
        "7, ann LEE ,Ann@Example.test,Oakby ,1 Mill Lane,2024-02-29",
    )
    write_landing_file(warehouse, PRODUCTS, FIRST, "7,Tea,Drinks,2.50")
    write_landing_file(warehouse, STORES, FIRST, "7,Mill,West")
    write_landing_file(warehouse, SALES, FIRST, "1,7,7,7,2,2024-02-29")


def write_address_change_file(warehouse, file_ts, city):
    write_landing_file(
        warehouse, CUSTOMERS, file_ts, f"7,Ann Lee,ann@example.test,{city},1 Mill Lane,"
    )


def published(warehouse):
    return to_multiset(
        denormalize_sales(warehouse.read_layer("gold")),
        "transaction_id",
        "customer_name",
        "city",
        "amount",
    )


def test_daily_loads_track_two_address_changes(warehouse):
    write_first_day_files(warehouse)
    run_first_load(warehouse, FIRST.date(), FIRST)
    assert published(warehouse) == to_multiset([FIRST_SALE])
    initial_keys = to_multiset(
        warehouse.gold("fact_sales").read(), "sales_sk", "product_sk", "store_sk"
    )

    write_address_change_file(warehouse, SECOND, "Elm")
    write_landing_file(warehouse, PRODUCTS, SECOND, "7,Tea,Drinks,9.99")
    write_landing_file(
        warehouse, SALES, SECOND, "1,7,7,7,50,2024-02-29", "2,7,7,7,1,2024-03-01"
    )
    assert to_multiset(run_daily(warehouse, SECOND.date(), SECOND), "status") == {
        ("OK",): 7
    }
    second_day_gold = to_multiset(
        [(1, "Ann Lee", "Elm", Decimal("5.00")), (2, "Ann Lee", "Elm", Decimal("2.50"))]
    )
    assert published(warehouse) == second_day_gold
    assert initial_keys < to_multiset(
        warehouse.gold("fact_sales").read(), "sales_sk", "product_sk", "store_sk"
    )
    assert len(warehouse.landing.names()) == 4

    write_address_change_file(warehouse, THIRD, "Ashford")
    with pytest.raises(GateFailure, match="silver_gate failed: date_continuity"):
        run_daily(warehouse, THIRD.date(), THIRD)
    assert published(warehouse) == second_day_gold
    run_log_df = run_daily(
        warehouse, THIRD.date(), THIRD, policy=LoadPolicy(adjacent_versions=True)
    )
    assert [task.attempt_no for task in run_log_df.orderBy("task_no").collect()] == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    expected_history = [
        ("Oakby", date(2024, 3, 1)),
        ("Elm", date(2024, 3, 2)),
        ("Ashford", OPEN_END_DATE),
    ]
    assert to_multiset(
        warehouse.gold("dim_customer").read(), "city", "end_date"
    ) == to_multiset(expected_history)


def test_load_recovers_from_three_injected_failures(warehouse):
    write_first_day_files(warehouse)
    assert run_recovery_drill(warehouse, FIRST.date(), FIRST) == list(FAILURE_SCENARIOS)
    assert published(warehouse) == to_multiset([FIRST_SALE])
    tables = [
        warehouse.bronze("raw_customers"),
        warehouse.silver("dim_store"),
        warehouse.gold("dim_store"),
    ]
    assert [table.head.number for table in tables] == [1, 1, 1]
    with pytest.raises(ValueError, match="already holds rows"):
        rebuild(warehouse)


def test_gate_failure_stops_continuous_warehouse_until_waived(warehouse):
    write_first_day_files(warehouse)
    write_landing_file(warehouse, STORES, SECOND, ",Nameless,West")
    with pytest.raises(
        StreamingQueryException, match="bronze_gate failed: raw_stores.null_id"
    ):
        ContinuousWarehouse(warehouse).run()
    assert not warehouse.gold("fact_sales").exists
    ContinuousWarehouse(warehouse, waived=["bronze_gate"]).run()
    assert published(warehouse) == to_multiset([FIRST_SALE])
    assert warehouse.bronze("raw_stores").read().count() == 2


def test_late_and_same_day_files_keep_latest_address_active_and_date_ranges_valid(
    warehouse,
):
    def load_and_get_versions(file_ts, city):
        write_address_change_file(warehouse, file_ts, city)
        ContinuousWarehouse(warehouse).run()
        return to_multiset(
            warehouse.gold("dim_customer").read(),
            "city",
            "start_date",
            "end_date",
            "is_active",
        )

    write_first_day_files(warehouse)
    ContinuousWarehouse(warehouse).run()
    expired = ("Oakby", FIRST.date(), date(2024, 3, 9), 0)
    start_date = date(2024, 3, 10)
    assert load_and_get_versions(datetime(2024, 3, 10, 6), "Oslo") == to_multiset(
        [expired, ("Oslo", start_date, OPEN_END_DATE, 1)]
    )
    assert load_and_get_versions(datetime(2024, 3, 5, 6), "Bergen") == to_multiset(
        [expired, ("Oslo", start_date, OPEN_END_DATE, 1)]
    )
    assert load_and_get_versions(datetime(2024, 3, 10, 9), "Molde") == to_multiset(
        [expired, ("Molde", start_date, OPEN_END_DATE, 1)]
    )
    late_delivery_df = delivery_ledger(warehouse).read().filter("day(file_ts) = 5")
    assert to_multiset(
        late_delivery_df, "updated_rows", "skipped_lines"
    ) == to_multiset([(0, 1)])


def test_delivery_archived_due_to_misnamed_file_is_still_loaded(warehouse):
    write_first_day_files(warehouse)
    backup_name = f"{SALES.prefix}_09032024000000.csv.bak"
    (warehouse.landing / backup_name).write_once("")
    run_daily(warehouse, FIRST.date(), FIRST)
    assert published(warehouse) == to_multiset([FIRST_SALE])
    assert (
        warehouse.landing.names("sales*") == [backup_name]
        and len(warehouse.landing_archive("sales").names()) == 1
    )
    assert get_planned_moves(archive_files(warehouse)).isEmpty()
    assert to_multiset(validate_deliveries(warehouse), "verdict") == {("equal",): 4}


def test_run_fails_when_required_source_has_no_files(warehouse):
    write_landing_file(warehouse, STORES, datetime(2024, 2, 1))
    policy = LoadPolicy(required_zones=["sftp"])
    with pytest.raises(
        GateFailure, match="archival failed: sftp.customers, sftp.products, sftp.sales"
    ):
        run_daily(warehouse, FIRST.date(), FIRST, policy=policy)
    assert not warehouse.bronze("raw_stores").exists
    write_first_day_files(warehouse)
    run_daily(warehouse, FIRST.date(), FIRST, policy=policy)
    assert published(warehouse) == to_multiset([FIRST_SALE])


def test_gate_accepts_late_key_after_price_change_but_rejects_mispriced_new_fact(
    warehouse, monkeypatch
):
    policy = LoadPolicy(
        feeds=[CUSTOMERS, replace(PRODUCTS, updates=True), STORES, SALES],
        restate_facts=False,
    )
    write_first_day_files(warehouse)
    write_landing_file(
        warehouse,
        SALES,
        FIRST.replace(hour=6),
        "1,7,7,7,2,2024-02-29",
        "2,8,7,7,1,2024-02-29",
    )
    run_daily(warehouse, FIRST.date(), FIRST, ["gold_gate"], policy)
    write_landing_file(
        warehouse, CUSTOMERS, SECOND, "8,Bo Ek,bo@example.test,Elm,2 Dock Road,"
    )
    write_landing_file(warehouse, PRODUCTS, SECOND, "7,Tea,Drinks,9.99")
    run_daily(warehouse, SECOND.date(), SECOND, policy=policy)
    assert published(warehouse) == to_multiset(
        [FIRST_SALE, (2, "Bo Ek", "Elm", Decimal("2.50"))]
    )

    monkeypatch.setattr(star, "line_amount", lambda quantity, unit_price: unit_price)
    write_landing_file(warehouse, SALES, THIRD, "3,7,7,7,2,2024-03-02")
    with pytest.raises(GateFailure, match="silver_gate failed: amount_mismatch"):
        run_daily(warehouse, THIRD.date(), THIRD, policy=policy)


def test_sales_corrections_are_rejected_when_facts_are_appended(warehouse):
    with pytest.raises(ValueError, match="no correction would reach"):
        LoadPolicy(feeds=[replace(SALES, updates=True)], restate_facts=False)
    append_facts(warehouse)
    with pytest.raises(ValueError, match="no correction would reach"):
        apply_corrections(warehouse, SALES, FIRST)


def test_interrupted_rebuild_resumes_and_restores_daily_history(warehouse):
    write_first_day_files(warehouse)
    write_address_change_file(warehouse, THIRD, "Elm")
    archive_files(warehouse)
    with pytest.raises(InjectedFailure):
        rebuild(FaultInjectingWarehouse(warehouse, lambda layer, name: layer == "gold"))
    metrics_df = rebuild(warehouse).filter("table_name = 'dim_customer'")
    assert to_multiset(
        metrics_df, "run_date", "total_rows", "added_rows"
    ) == to_multiset([(FIRST.date(), 1, 1), (THIRD.date(), 2, 1)])
    expected_history = [
        ("Oakby", FIRST.date(), SECOND.date()),
        ("Elm", THIRD.date(), OPEN_END_DATE),
    ]
    assert to_multiset(
        warehouse.gold("dim_customer").read(), "city", "start_date", "end_date"
    ) == to_multiset(expected_history)
    assert warehouse.silver("dim_customer").head.number == 2


def test_cli_stops_on_gate_failure_and_resumes_when_waived(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path), "cli_")
    warehouse_args = [str(tmp_path), "--namespace-prefix", "cli_"]
    write_first_day_files(warehouse)
    daily_args = ["daily", *warehouse_args, "--run-date", "2024-02-28"]
    assert main(daily_args) == 1
    assert "gold_gate failed: date_range" in capsys.readouterr().err
    assert main([*daily_args, "--waive", "gold_gate"]) == 0
    assert main(["status", *warehouse_args]) == 0
    assert "date_range" in capsys.readouterr().out
    assert spark.sql("SELECT sum(amount) FROM cli_gold.fact_sales").first()[0] == 5


def test_cli_append_facts_preserves_historical_prices(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "appending_")
    options = [
        str(tmp_path),
        "--namespace-prefix",
        "appending_",
        "--append-facts",
        "--upsert",
        "products",
    ]
    write_first_day_files(warehouse)
    assert main(["first-load", *options, "--run-date", "2024-03-01"]) == 0
    initial_files = set(warehouse.gold("fact_sales").read().inputFiles())
    write_address_change_file(warehouse, SECOND, "Elm")
    write_landing_file(warehouse, PRODUCTS, SECOND, "7,Tea,Drinks,9.99")
    write_landing_file(warehouse, SALES, SECOND, "2,7,7,7,1,01-03-2024")
    assert (
        main(["daily", *options, "--run-date", "2024-03-02", "--day-first-dates"]) == 0
    )
    assert published(warehouse) == to_multiset(
        [FIRST_SALE, (2, "Ann Lee", "Elm", Decimal("9.99"))]
    )
    assert initial_files < set(warehouse.gold("fact_sales").read().inputFiles())
    assert spark.table("appending_gold.fact_sales").count() == 2


def test_cli_rehearse_runs_query_on_extract(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "checks")
    assert (
        main(
            [
                "--output",
                output_path,
                "rehearse",
                "bronze_gate",
                str(data_dir / "sf0.001"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 16
