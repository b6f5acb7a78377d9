"""Tests for reading landing files, merging them into Bronze and archiving them, using real files with synthetic data."""

from datetime import datetime
from uuid import uuid4

import pytest

from stratamart import Warehouse
from stratamart.plans import bronze
from stratamart.plans.archival import (
    LISTING_TABLE,
    archive_files,
    check_landing,
    get_planned_moves,
    run_landing_gate,
)
from stratamart.quality.gate import GateFailure
from stratamart.sources.feeds import SALES, STORES
from stratamart.sources.landing import (
    read_deliveries,
    list_pending_deliveries,
    write_files,
)
from stratamart.sources.lines import REJECTED_LINES_SCHEMA
from stratamart.storage import bulk_files
from stratamart.storage.bulk_files import list_files, move_files
from stratamart.storage.journal import Journal
from stratamart.storage.location import ExecutorAccessError
from stratamart.storage.scratch import materialize
from tests.support import (
    to_multiset,
    write_landing_file,
    create_df,
    assert_loads_without_package,
    local_path,
)

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 4 - month) for month in (1, 2, 3))


@pytest.fixture(params=["local", "mounted"])
def anywhere(request, spark, warehouse, tmp_path):
    """Provide a warehouse on either the local disk or a ViewFS mount that only Hadoop can access."""
    if request.param == "local":
        return warehouse
    mount = f"mount{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./data", tmp_path.as_uri()
    )
    return Warehouse(spark, f"viewfs://{mount}/data/shop", None, serial_files=True)


def read_stores(warehouse):
    return read_deliveries(
        warehouse.landing, STORES, list_pending_deliveries(warehouse.landing, STORES)
    )


def load_latest_stores(warehouse, strict=False):
    bronze.load_bronze(
        warehouse, bronze.select_deliveries(warehouse, feeds=[STORES]), MARCH, strict
    )


def read_store_names(warehouse):
    return to_multiset(warehouse.bronze("raw_stores").read(), "store_id", "store_name")


def test_deliveries_are_sorted_by_timestamp_and_exclude_invalid_file_names():
    valid_names = ["stores_src_31012024235959.csv", "stores_src_01022024000000.csv"]
    invalid_names = [
        "stores_src_30022024000000.csv",
        "stores_src_02022024000000.CSV",
        "xstores_src_02022024000000.csv",
    ]
    assert [
        delivery.file_name
        for delivery in STORES.deliveries(sorted(valid_names + invalid_names))
    ] == valid_names


def test_line_numbers_are_preserved_across_file_splits(large_spark, tmp_path):
    large_spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    warehouse = Warehouse(large_spark, str(tmp_path), None)
    write_landing_file(
        warehouse,
        STORES,
        JANUARY,
        *[
            f"{line_no},Mill,West\r" if line_no % 10 else ""
            for line_no in range(2, 900)
        ],
    )
    expected = [(line_no, line_no, "West") for line_no in range(2, 900) if line_no % 10]
    assert to_multiset(
        read_stores(warehouse), "line_no", "store_id", "region"
    ) == to_multiset(expected)


def test_lines_round_trip_through_multipart_files(large_spark, tmp_path):
    warehouse = Warehouse(large_spark, str(tmp_path), None)
    file_name = "stores_src_01022024000000.csv"
    lines = [
        (file_name, line_no, f'{line_no}," a\r""b"" ",😀\\')
        for line_no in range(1, 400)
    ]
    write_files(
        create_df(large_spark, "landed_lines", reversed(lines)),
        warehouse.landing,
        lines_per_part=30,
    )
    assert len((warehouse.landing / file_name).names()) == 14
    assert to_multiset(
        read_stores(warehouse), "file_name", "line_no", "line_text"
    ) == to_multiset(lines[1:])


def test_missing_header_line_does_not_drop_data_rows(spark, warehouse):
    lines = [
        ("stores_src_01022024000000.csv", line_no, f"{line_no},Mill,West")
        for line_no in (2, 3, 2**63 - 1)
    ]
    write_files(
        create_df(spark, "landed_lines", lines), warehouse.landing, lines_per_part=1
    )
    assert to_multiset(read_stores(warehouse), "store_id") == to_multiset(
        [(2,), (3,), (2**63 - 1,)]
    )


def test_load_quarantines_rejected_lines_and_is_idempotent(warehouse):
    write_landing_file(warehouse, STORES, JANUARY, "1,Mill,West", "2,Dock,East")
    load_latest_stores(warehouse)
    file_name = write_landing_file(
        warehouse,
        STORES,
        FEBRUARY,
        "1,A,",
        "1,B,",
        "2,,",
        ",Nameless,",
        '3,"Open',
        "x,Bad,",
        "4,Short",
    )
    for _ in range(2):
        load_latest_stores(warehouse)
    assert read_store_names(warehouse) == to_multiset(
        [(1, "Mill"), (2, None), (None, "Nameless")]
    )
    reasons = {
        2: "ambiguous",
        3: "ambiguous",
        6: "quoting",
        7: "bad_number",
        8: "field_count",
    }
    quarantined_df = bronze.line_quarantine_table(warehouse, "raw_stores").read()
    assert to_multiset(quarantined_df, "file_name", "line_no", "reason") == to_multiset(
        (file_name, *line) for line in reasons.items()
    )


def test_large_insert_counts_all_lines_and_materializes_only_rejected_lines(
    large_spark, tmp_path, monkeypatch
):
    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts = []
    warehouse = Warehouse(large_spark, str(tmp_path), None)
    monkeypatch.setattr(bronze, "materialize", materialize_spy)
    sales = [f"{transaction_id},1,1,1,1,2024-01-01" for transaction_id in range(300)]
    write_landing_file(warehouse, SALES, JANUARY, *sales[:100])
    file_name = write_landing_file(
        warehouse, SALES, FEBRUARY, "7,x,1,1,1,", "7,x,1,1,1,", "8", *sales[60:]
    )
    bronze.catch_up(warehouse, [SALES])
    metric_columns = ("inserted_rows", "skipped_lines", "malformed_lines", "row_count")
    assert to_multiset(
        bronze.delivery_ledger(warehouse).read(), *metric_columns
    ) == to_multiset([(100, 0, 0, 100), (200, 40, 3, 300)])
    rejected_lines = [
        (2, "bad_number", 2, "7,x,1,1,1,"),
        (3, "bad_number", 2, "7,x,1,1,1,"),
        (4, "field_count", None, "8"),
    ]
    quarantined_df = bronze.line_quarantine_table(warehouse, "raw_sales").read()
    assert to_multiset(quarantined_df, *REJECTED_LINES_SCHEMA.names) == to_multiset(
        (file_name, *line) for line in rejected_lines
    )
    assert row_counts == [len(rejected_lines) + 3]


def test_strict_load_rejects_ambiguous_delivery_before_writing(warehouse):
    write_landing_file(warehouse, STORES, JANUARY, "1,Mill,West")
    load_latest_stores(warehouse, strict=True)
    write_landing_file(warehouse, STORES, FEBRUARY, "1,A,", "1,A,", "2,Dock,East")
    with pytest.raises(bronze.AmbiguousMergeError):
        load_latest_stores(warehouse, strict=True)
    assert read_store_names(warehouse) == to_multiset([(1, "Mill")])


def test_retry_after_ledger_write_failure_does_not_repeat_merge(warehouse, monkeypatch):
    def raise_storage_error(*args):
        raise OSError("storage is away")

    write_landing_file(warehouse, STORES, JANUARY, ",Nameless,")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "record", raise_storage_error)
        load_latest_stores(warehouse)
    load_latest_stores(warehouse)
    assert read_store_names(warehouse) == to_multiset([(None, "Nameless")])
    assert to_multiset(
        bronze.delivery_ledger(warehouse).read(), "inserted_rows"
    ) == to_multiset([(1,)])


def test_multi_batch_backlog_is_merged_in_timestamp_order(warehouse, monkeypatch):
    monkeypatch.setattr(bronze, "DELIVERIES_PER_MERGE", 2)
    for file_ts in (MARCH, JANUARY, FEBRUARY):
        write_landing_file(
            warehouse,
            STORES,
            file_ts,
            f"9,Month {file_ts.month},",
            f"{file_ts.month},New,",
        )
    bronze.catch_up(warehouse, [STORES])
    assert read_store_names(warehouse) == to_multiset(
        [(9, "Month 3"), (1, "New"), (2, "New"), (3, "New")]
    )
    ledger_df = bronze.delivery_ledger(warehouse).read()
    assert to_multiset(ledger_df, "file_ts", "row_count") == to_multiset(
        [(JANUARY, 2), (FEBRUARY, 3), (MARCH, 4)]
    )


def test_interrupted_archival_resumes_without_losing_files(anywhere):
    warehouse = anywhere
    *older_files, latest_file = [
        write_landing_file(warehouse, SALES, file_ts, str(file_ts))
        for file_ts in (JANUARY, FEBRUARY, MARCH)
    ]
    moves_df = get_planned_moves(archive_files(warehouse, dry_run=True))
    assert (
        move_files(
            warehouse.root,
            moves_df.filter(moves_df.file_path.endswith(older_files[0])),
            warehouse.serial_files,
        )
        == 1
    )
    check_landing(warehouse, archive_files(warehouse)).enforce()
    assert warehouse.landing.names() == [latest_file]
    assert (warehouse.root / "archive/sftp/sales").names() == sorted(older_files)
    expected_paths = [
        (f"sftp-landing/{latest_file}",),
        (f"archive/sftp/sales/{older_files[1]}",),
    ]
    assert to_multiset(
        warehouse.table(LISTING_TABLE).read(), "file_path"
    ) == to_multiset(expected_paths)


def test_redelivered_file_does_not_overwrite_archived_file_with_same_name(warehouse):
    write_landing_file(warehouse, SALES, MARCH)
    for text in ("first", "second"):
        write_landing_file(warehouse, SALES, JANUARY, text)
        archive_files(warehouse)
    archived_paths = sorted(
        local_path(warehouse.root / "archive/sftp/sales").glob(f"{SALES.prefix}*")
    )
    assert [path.read_text().splitlines()[-1] for path in archived_paths] == [
        "second",
        "first",
    ]


def test_file_without_valid_timestamp_stays_in_landing_and_fails_gate(warehouse):
    write_landing_file(warehouse, STORES, JANUARY)
    (warehouse.landing / "stores_src_final.csv").write_once("")
    with pytest.raises(GateFailure, match="sftp.stores"):
        check_landing(warehouse, archive_files(warehouse)).enforce()
    assert len(warehouse.landing.names()) == 2


@pytest.mark.parametrize("anywhere", ["mounted"], indirect=True)
def test_driver_side_file_operations_require_opt_in(anywhere):
    write_landing_file(anywhere, STORES, JANUARY)
    with pytest.raises(ExecutorAccessError):
        archive_files(Warehouse(anywhere.spark, anywhere.root.uri, None))


def test_list_and_move_tasks_do_not_require_package_on_executors(
    spark, warehouse, monkeypatch
):
    task_funcs = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "mapInArrow",
        lambda df, func, schema: task_funcs.append(func) or df,
    )
    list_files(warehouse.root, ["bronze"])
    move_files(
        warehouse.root, create_df(spark, "file_path string, final_path string", [])
    )
    assert len(task_funcs) == 2
    assert_loads_without_package(task_funcs)


def test_batched_listing_includes_all_files_except_checksums(anywhere, monkeypatch):
    monkeypatch.setattr(bulk_files, "ROWS_PER_BATCH", 2)
    file_names = [".hidden", "_a", "a b%20[c]", "é.csv", "z"]
    for file_name in file_names:
        (anywhere.landing / file_name).write_once("text")
    listing_df = list_files(
        anywhere.root, ["sftp-landing", "absent"], anywhere.serial_files
    )
    assert to_multiset(listing_df, "file_path", "size_bytes") == to_multiset(
        (f"sftp-landing/{file_name}", 4) for file_name in file_names
    )


def test_landing_gate_counts_files_from_storage_instead_of_manifest(warehouse):
    for file_ts in (JANUARY, FEBRUARY):
        latest_file = write_landing_file(warehouse, STORES, file_ts)
    manifest = archive_files(warehouse)
    report = run_landing_gate(warehouse)
    assert report.failed_checks == []
    assert to_multiset(report.results.filter("status != 'MISSING'")) == to_multiset(
        [("sftp", "stores", 1, 1, "OK", latest_file)]
    )
    assert run_landing_gate(warehouse, ["sftp"]).failed_checks == [
        "sftp.customers",
        "sftp.products",
        "sftp.sales",
    ]

    write_landing_file(warehouse, STORES, MARCH)
    assert check_landing(warehouse, manifest).failed_checks == []
    assert run_landing_gate(warehouse).failed_checks == ["sftp.stores"]
