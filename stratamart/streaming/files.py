"""Streaming jobs that ingest CSV files from the landing folder."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratamart.functions.dates import reverse_time_sort_key
from stratamart.operators.latest import get_max_row_per_group
from stratamart.plans.bronze import (
    DeliverySelection,
    latest_stamp,
    line_quarantine_table,
)
from stratamart.plans.daily import (
    TASK_LOG_SCHEMA,
    LoadPolicy,
    build_layer_tasks,
    run_tasks,
    task_log,
)
from stratamart.schemas import BIGINT, TEXT, TIME, columns
from stratamart.session import run_in_parallel
from stratamart.sources.feeds import SALES, Feed
from stratamart.sources.landing import (
    get_batch_deliveries,
    parse_text,
    stream_paths,
    stream_text,
)
from stratamart.sources.lines import (
    filter_rejected,
    reject_null_ids,
    filter_well_formed,
)
from stratamart.storage.journal import Journal
from stratamart.storage.warehouse import Warehouse
from stratamart.streaming.job import StreamJob
from stratamart.streaming.keyed_table import KeyedTable

# Restating all facts would make every batch as expensive as reprocessing the full history.
CONTINUOUS_POLICY = LoadPolicy(restate_facts=False)


class LandingStream(StreamJob):
    """Base class for jobs that process landing files and then archive them.

    A batch's files are archived when the next batch starts, because only then is Spark guaranteed not to reread
    them. A file is left in place if the archive already contains one with the same name.
    """

    def take_deliveries(
        self, batch_df: DataFrame, batch_id: int, feeds: Sequence[Feed]
    ) -> DeliverySelection:
        """Archive the previous batch's files, then record and return this batch's deliveries."""
        file_journal = Journal(
            self.folder / "batch_files", columns(source_name=TEXT, file_name=TEXT)
        )
        for entry in file_journal.get(str(batch_id - 1)) if batch_id else []:
            landing_path = self.warehouse.landing / entry["file_name"]
            archive_path = (
                self.warehouse.landing_archive(entry["source_name"])
                / entry["file_name"]
            )
            if landing_path.exists() and not archive_path.exists():
                landing_path.move_to(archive_path)
        deliveries = get_batch_deliveries(batch_df, feeds)
        entries = [
            {"source_name": feed.name, "file_name": file.file_name}
            for feed in feeds
            for file in deliveries[feed]
        ]
        if str(batch_id) not in file_journal:
            file_journal.record(str(batch_id), entries)
        elif file_journal.get(str(batch_id)) != entries:
            raise RuntimeError(
                f"batch {batch_id} had other files before, so the checkpoint must have been lost"
            )
        return deliveries


class SalesFileIngest(LandingStream):
    """Ingest and deduplicate sales, keeping each transaction's row with the earliest file timestamp.

    The result is independent of file arrival order. Malformed lines and rows with null IDs are quarantined.
    """

    name = "sales_file_ingest"

    def source(self) -> DataFrame:
        return stream_text(self.warehouse.landing, [SALES])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        read_tasks = [
            partial(parse_text, batch_df, SALES),
            partial(self.take_deliveries, batch_df, batch_id, [SALES]),
        ]
        lines_df, deliveries = run_in_parallel(self.spark, read_tasks)
        parsed_df = reject_null_ids(lines_df, SALES)
        file_names = [delivery.file_name for delivery in deliveries[SALES]]
        write_tasks = [
            partial(
                self._merge,
                filter_well_formed(parsed_df).select(*SALES.columns, "file_ts"),
                batch_id,
            ),
            partial(
                line_quarantine_table(self.warehouse, self.name).replace_partitions,
                filter_rejected(parsed_df),
                file_names,
            ),
        ]
        run_in_parallel(self.spark, write_tasks)

    def result(self) -> DataFrame:
        return self.sales().read()

    def sales(self) -> KeyedTable:
        return self.keyed_table(
            "sales", StructType([*SALES.fields, *columns(file_ts=TIME)]), SALES.key
        )

    def _merge(self, lines_df: DataFrame, batch_id: int) -> None:
        table = self.sales()
        precedence = F.struct(reverse_time_sort_key("file_ts"), *SALES.columns)
        earliest_df = get_max_row_per_group(
            lines_df.withColumn("earliness", reverse_time_sort_key("file_ts")),
            SALES.key,
            "earliness",
        )
        table.upsert(
            batch_id,
            table.improvements(batch_id, earliest_df, precedence, keys=lines_df),
        )


class ContinuousWarehouse(LandingStream):
    """Run the Bronze, Silver and Gold loads, each with its quality gate, for every batch of landing files.

    Each batch adds facts for its own sales, backfills the keys of earlier facts whose dimension records it contains,
    and copies only changed folders to Gold. The run date is the date of the latest delivery so far. A failed gate
    that is not `waived` stops the stream before the next task; on restart, the batch resumes at that gate.

    Files may arrive late or several times a day, so two rules are added to any policy: a row never overwrites one
    from a later delivery, and a customer version that changes on its start date is replaced in place.
    """

    name = "continuous_warehouse"

    def __init__(
        self,
        warehouse: Warehouse,
        waived: Collection[str] = (),
        policy: LoadPolicy = CONTINUOUS_POLICY,
    ):
        super().__init__(warehouse)
        self.waived = waived
        feeds = [replace(feed, keeps_later_rows=True) for feed in policy.feeds]
        self.policy = replace(
            policy, feeds=feeds, history=replace(policy.history, replace_same_day=True)
        )

    def source(self) -> DataFrame:
        return stream_paths(self.warehouse.landing, self.policy.feeds)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries = self.take_deliveries(batch_df, batch_id, self.policy.feeds)
        if not any(deliveries.values()):
            return
        bronze_timestamps = [
            latest_stamp(self.warehouse.bronze(feed.table)) for feed in deliveries
        ]
        run_date = max(
            bronze_timestamps
            + [file.stamp for files in deliveries.values() for file in files]
        ).date()
        tasks = build_layer_tasks(
            self.warehouse, lambda: deliveries, run_date, None, self.policy
        )
        run_tasks(
            self.warehouse, f"{self.name}/batch_no={batch_id}", tasks, self.waived
        )

    def result(self) -> DataFrame:
        """Return the task outcomes for all batches, reading the per-batch logs as partitions of one table."""
        logs = Journal(
            task_log(self.warehouse, self.name).location,
            StructType([*columns(batch_no=BIGINT), *TASK_LOG_SCHEMA]),
        )
        return logs.read().filter("status != 'WAIVED'").select(logs.schema.names)
