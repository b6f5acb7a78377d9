"""Tests for streaming crash recovery and compaction. Results on full extracts are tested with the other queries."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stratamart.queries.plain_sql import load_sql
from stratamart.queries.sandbox import open_sandbox
from stratamart.schemas import BIGINT, DIMENSIONS, columns
from stratamart.sources.extract import Extract
from stratamart.sources.feeds import SALES
from stratamart.streaming import keyed_table
from stratamart.streaming.customers import (
    AddressHistory,
    CurrentCustomers,
    SalesBeforeCustomer,
)
from stratamart.streaming.files import SalesFileIngest
from stratamart.streaming.job import get_inbox_location
from stratamart.streaming.replay import replay_rows
from stratamart.streaming.sales import LiveFacts, QualityMonitor, StoreDailyTotals
from tests.extracts import generate_edge_case_tables, write_extract
from tests.support import (
    to_multiset,
    create_extract_database,
    write_landing_file,
    create_df,
    count_scanned_rows,
)


def inject_crash_before_commit(job_class):
    """Return a job subclass that crashes once, after a batch is written but before Spark commits it, then restarts."""

    class CrashingJob(job_class):
        crashed = False

        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if not self.crashed:
                self.crashed = True
                raise OSError("power cut")

        def run(self, interval=None):
            with pytest.raises(StreamingQueryException, match="power cut"):
                super().run()
            super().run()

    return CrashingJob


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("extract"), **generate_edge_case_tables(seed=4)
    )


@pytest.mark.parametrize(
    "job, streamed, statement, quarantined",
    [
        (
            CurrentCustomers,
            ["raw_customers"],
            "stream_customer_upsert",
            "customer_id IS NULL",
        ),
        (AddressHistory, ["raw_customers"], "stream_customer_history", None),
        (
            SalesBeforeCustomer,
            ["raw_customers", "raw_sales"],
            "stream_sales_before_customer",
            None,
        ),
        (LiveFacts, ["raw_sales"], "streamed_facts", None),
        (StoreDailyTotals, ["raw_sales"], "stream_store_daily_totals", None),
        (
            QualityMonitor,
            ["raw_sales"],
            "stream_quality_monitor",
            "ingested_at IS NULL",
        ),
    ],
)
def test_crash_in_every_batch_causes_no_data_loss_or_duplicates(
    spark, extract, job, streamed, statement, quarantined
):
    warehouse = open_sandbox(
        spark, extract, [dimension.table for dimension in DIMENSIONS]
    )
    tables = {name: Extract(spark, extract)[name] for name in streamed}
    result_df = replay_rows(
        warehouse, inject_crash_before_commit(job), tables, batches=2
    )
    assert to_multiset(result_df.drop("sales_sk")) == to_multiset(
        create_extract_database(extract).sql(load_sql(statement)).fetchall()
    )
    if quarantined:
        assert to_multiset(job(warehouse).quarantine().read()) == to_multiset(
            tables[streamed[0]].filter(quarantined)
        )


@pytest.mark.parametrize(
    "job, table_of", [(CurrentCustomers, "customers"), (AddressHistory, "records")]
)
def test_small_batch_reads_and_writes_only_fraction_of_large_state(
    spark, warehouse, job, table_of, monkeypatch
):
    def ingest_customers(batch_name, ids_df, city, days):
        null_exprs = [
            f"string(NULL) AS {column}"
            for column in ("customer_name", "email", "address", "last_updated")
        ]
        ingested_at_expr = f"explode(transform(array({days}), day -> make_timestamp_ntz(2024, 1, day, 0, 0, 0))) AS ingested_at"
        df = ids_df.selectExpr(
            "id AS customer_id", f"'{city}' AS city", *null_exprs, ingested_at_expr
        )
        df.write.parquet(
            (get_inbox_location(warehouse, "raw_customers") / batch_name).uri
        )
        job(warehouse).run()

    ingest_customers("history", spark.range(50_000), "Oakby", "1, 2, 3")
    scanned_row_counts = []
    original_rows_before = keyed_table.KeyedTable.rows_before

    def spy_rows_before(*args, **kwargs):
        scanned_row_counts.append(
            count_scanned_rows(original_rows_before(*args, **kwargs))
        )
        return original_rows_before(*args, **kwargs)

    monkeypatch.setattr(keyed_table.KeyedTable, "rows_before", spy_rows_before)
    ingest_customers("moves", spark.range(0, 50_000, 4500), "Elm", "9")
    changes = getattr(job(warehouse), table_of)().changes
    assert sum(scanned_row_counts) <= 15_000
    assert changes.read().filter("_batch = 1").count() == (
        12 if job is CurrentCustomers else 24
    )


def test_late_arriving_older_file_takes_precedence_and_processed_files_are_archived(
    warehouse,
):
    newer_file = write_landing_file(
        warehouse, SALES, datetime(2024, 2, 1), "1,7,7,7,9,", "2,7,7,7,9,"
    )
    inject_crash_before_commit(SalesFileIngest)(warehouse).run()
    older_file = write_landing_file(
        warehouse, SALES, datetime(2024, 1, 2), "1,7,7,7,3,"
    )
    inject_crash_before_commit(SalesFileIngest)(warehouse).run()
    assert to_multiset(
        SalesFileIngest(warehouse).result(), "transaction_id", "quantity"
    ) == to_multiset([(1, 3), (2, 9)])
    assert (
        warehouse.landing.names(),
        (warehouse.root / "archive/sftp/sales").names(),
    ) == ([older_file], [newer_file])


def test_compaction_preserves_current_rows_and_lost_checkpoint_is_detected(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "PARTS_PER_FOLD", 2)
    table = keyed_table.KeyedTable(
        warehouse.root / "keyed", columns(id=BIGINT, value=BIGINT), "id"
    )
    batches = [
        {1: 1, 2: 1, None: 1},
        {1: None, 3: 2},
        {2: 3},
        {None: 4, 3: None},
        {2: None},
        {1: 6},
        {4: 7},
    ]
    expected_state = {}
    for batch_id, changes in enumerate(batches):
        table.upsert(
            batch_id,
            create_df(spark, "id bigint, value bigint", changes.items()),
            delete_when=F.isnull("value"),
        )
        expected_state |= changes
        assert to_multiset(table.read()) == to_multiset(
            row for row in expected_state.items() if row[1] is not None
        )
    assert list(table.changes.head.parts) == ["3", "5", "6"]
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.upsert(0, table.read())
