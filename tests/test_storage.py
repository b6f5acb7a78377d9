"""Tests for versioned tables, journals, scratch storage and the catalog."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stratamart import Warehouse
from stratamart.operators.keys import fill_missing_keys
from stratamart.plans.summaries import catalog_inventory
from stratamart.schemas import BIGINT, columns
from stratamart.storage.location import Location
from stratamart.storage.scratch import materialize, scratch_scope
from stratamart.storage.table import ConcurrentCommitError, Table
from tests.support import to_multiset, create_df, create_session, overwrite_tables

ID_SCHEMA = columns(id=BIGINT)


def ids(df):
    return sorted(row.id for row in df.collect())


def get_data_files(table):
    return set(table.read().inputFiles())


@pytest.fixture
def table(spark, warehouse):
    numbers_table = warehouse.table("numbers", ID_SCHEMA)
    numbers_table.replace(spark.range(0, 3, 1, 1))
    return numbers_table


def test_table_can_be_overwritten_from_itself_and_restored(warehouse, table):
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert ids(warehouse.table("numbers").read()) == [10, 11, 12]
    assert ids(table.read(version=1)) == [0, 1, 2]
    table.restore(1)
    assert ids(warehouse.table("numbers").read()) == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(spark, warehouse, table):
    with pytest.raises(PySparkException):
        table.replace(spark.range(0, 100, 1, 4).filter("assert_true(id < 99) IS NULL"))
    assert ids(warehouse.table("numbers").read()) == [0, 1, 2]


def test_task_retries_do_not_duplicate_rows_or_keys(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = (
        spark.range(0, 50_000, 1, 2)
        .mapInArrow(fail_first_attempt, ID_SCHEMA)
        .withColumn("sk", F.lit(None).cast(BIGINT))
    )
    table = warehouse.table("keyed")
    table.replace(fill_missing_keys(df, "id", "sk", F.lit(0)))
    assert (
        table.read()
        .agg(F.count("*"), F.count_distinct("id"), F.count_distinct("sk"))
        .first()
        == (50_000,) * 3
    )


def test_concurrent_commit_from_stale_writer_is_rejected(spark, warehouse, table):
    warehouse.table("numbers").append(spark.range(7, 8))
    with pytest.raises(ConcurrentCommitError):
        table.append(spark.range(8, 9))
    assert ids(warehouse.table("numbers").read()) == [0, 1, 2, 7]


def test_append_to_named_part_is_idempotent(spark, table):
    for _ in range(2):
        table.append(spark.range(7, 8), part="monday")
    assert ids(table.read()) == [0, 1, 2, 7]


def test_head_resolves_to_latest_version(warehouse, table):
    for version in range(2, 20):
        table.commit({})
        assert warehouse.table("numbers").head.number == version


def test_only_parts_with_changed_rows_are_rewritten(spark, table):
    initial_files = get_data_files(table)
    table.append(spark.range(7, 9))
    affected_parts = table.parts_holding(lambda df: df.filter("id = 8"))
    table.replace_parts(
        affected_parts, table.read_parts(affected_parts).filter("id != 8")
    )
    assert ids(table.read()) == [0, 1, 2, 7]
    assert initial_files < get_data_files(table)


def test_copy_is_incremental_and_shares_no_files_with_source(spark, warehouse, table):
    target = warehouse.table("copy", ID_SCHEMA)
    target.copy_from(table)
    initial_files = get_data_files(target)
    table.append(spark.range(7, 8))
    target.copy_from(table)
    assert ids(target.read()) == [0, 1, 2, 7]
    assert initial_files < get_data_files(target) and get_data_files(target).isdisjoint(
        get_data_files(table)
    )


def test_replace_partitions_overwrites_or_drops_only_listed_partitions(
    spark, warehouse
):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    table = warehouse.table("monthly", partition_by="month")
    table.replace(
        create_df(spark, "id int, month date", [(1, january), (2, february), (3, None)])
    )
    initial_files = get_data_files(table)
    table.replace_partitions(
        create_df(spark, "id int, month date", [(4, None)]), [february, None]
    )
    assert to_multiset(table.read()) == to_multiset([(1, january), (4, None)])
    assert initial_files & get_data_files(table) == {
        path for path in initial_files if "month=2024-01-01" in path
    }


def test_stale_folders_are_listed_but_not_deleted(spark, table):
    table.replace(spark.range(5))
    table.append(spark.range(5, 6))
    assert table.stale_folders(kept_versions=3) == []
    (stale_folder,) = table.stale_folders(kept_versions=2)
    assert ids(spark.read.parquet(stale_folder.uri)) == [0, 1, 2]


def test_journal_entry_cannot_be_overwritten(warehouse):
    journal = warehouse.journal("numbers", ID_SCHEMA)
    assert journal.read().isEmpty()
    journal.record("first", [{"id": 1}, {"id": 2}])
    with pytest.raises(FileExistsError):
        journal.record("first", [{"id": 3}])
    assert journal.keys() == ["first"] and ids(journal.read()) == [1, 2]


def test_scratch_data_is_stored_in_checkpoint_dir_until_scope_exits(spark):
    outer_scope_df = materialize(spark.range(2))
    with scratch_scope(spark):
        (path,) = materialize(spark.range(0, 2, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path
    assert not Location(spark, path).exists()
    assert ids(outer_scope_df) == [0, 1]


def test_commits_are_visible_in_sql_and_setup_is_idempotent(spark, tmp_path):
    session = create_session(spark, {})
    warehouse = Warehouse(session, str(tmp_path / "a root"), "shop_")
    warehouse.setup()
    assert warehouse.namespaces() == ["shop_bronze", "shop_silver", "shop_gold"]
    warehouse.use("silver")
    assert session.table("dim_store").isEmpty()
    overwrite_tables(warehouse, dim_store=[(1, 10, "Mill", "West")])
    warehouse.setup()
    assert session.sql("SELECT store_name FROM dim_store").collect() == [("Mill",)]
    with pytest.raises(ValueError, match="choose another prefix"):
        Warehouse(session, str(tmp_path / "other"), "shop_").setup()


def test_catalog_inventory_reads_each_namespace_and_restores_current_database(
    spark, tmp_path
):
    session = create_session(spark, {})
    warehouse = Warehouse(session, str(tmp_path), "stock_")
    assert catalog_inventory(warehouse).isEmpty() and warehouse.namespaces() == []
    overwrite_tables(warehouse, dim_store=[(1, 10, "Mill", "West")])
    warehouse.gold("dim_store").create()
    warehouse.use("bronze")
    session.range(9).createTempView("dim_store")
    expected = [
        ("bronze", None, None, None),
        ("silver", "dim_store", 4, 1),
        ("gold", "dim_store", 4, 0),
    ]
    assert to_multiset(catalog_inventory(warehouse)) == to_multiset(expected)
    with pytest.raises(OSError), warehouse.using("gold"):
        raise OSError("storage is away")
    assert session.catalog.currentDatabase() == "stock_bronze"


def test_copy_writes_each_new_part_to_separate_target_part(spark, warehouse, tmp_path):
    spark.range(100, 103).write.parquet(str(tmp_path / "elsewhere"))
    source = Table(warehouse.root / "numbers", ID_SCHEMA, view="in_pieces")
    target = warehouse.table("copy", ID_SCHEMA)
    source.link(Location(spark, str(tmp_path / "elsewhere")))
    source.swap_parts((), source.stage_pieces(spark.range(9), F.col("id") % 3))
    target.copy_from(source)
    source.append(spark.range(9, 10))
    assert len(target.head.parts) == 4 and ids(spark.table("in_pieces")) == [
        *range(10),
        100,
        101,
        102,
    ]
    for source_part, target_part in target.head.parts.items():
        assert ids(target.read_parts({"": target_part})) == ids(
            source.read_parts({"": source_part})
        )
