"""Base class and helpers for streaming jobs: input sources, storage layout and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stratamart.frames import ColumnNames
from stratamart.schemas import BRONZE
from stratamart.sources.landing import file_stream
from stratamart.storage.location import Location
from stratamart.storage.scratch import scratch_scope
from stratamart.storage.table import Table
from stratamart.storage.warehouse import Warehouse
from stratamart.streaming.keyed_table import KeyedTable


def get_inbox_location(warehouse: Warehouse, table_name: str) -> Location:
    """Return a Bronze table's inbox, into which producers move Parquet files or folders of Parquet files."""
    return warehouse.root / "inbox" / table_name


def quarantine_rows(quarantine: Table, rejected_df: DataFrame, batch_id: int) -> None:
    """Idempotently append a batch's rejected rows to the quarantine table, without writing empty parts."""
    if not rejected_df.isEmpty():
        quarantine.append(rejected_df, part=str(batch_id))


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and tables under `streams/<name>` in the warehouse."""

    name: str
    output_mode = "append"
    # Job-specific Spark config overrides. A query copies the session config when it starts.
    settings: Mapping[str, str] = {}

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = warehouse.root / "streams" / self.name

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent when the last batch is replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has persisted so far."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Resume from the checkpoint, triggering every `interval` (e.g. '1 minute') or with `availableNow` if None."""
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_with_scratch)
        )
        return [self.launch(writer, "progress", interval)]

    def run(self, interval: str | None = None) -> None:
        """Start the job and block until it terminates. If one query fails, the others are stopped."""
        queries = self.start(interval)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def launch(
        self, writer: DataStreamWriter, checkpoint: str, interval: str | None
    ) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        previous_settings = {
            name: self.spark.conf.get(name, None) for name in self.settings
        }
        try:
            self._configure(self.settings)
            return (
                writer.option("checkpointLocation", (self.folder / checkpoint).uri)
                .trigger(**trigger)
                .start()
            )
        finally:
            self._configure(previous_settings)

    def launch_quarantine(
        self,
        rejected_df: DataFrame,
        table_factory: Callable[[], Table],
        interval: str | None,
    ) -> StreamingQuery:
        """Start a separate query to quarantine rejected rows, which never reach an aggregating job's batches."""
        writer = rejected_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: quarantine_rows(
                table_factory(), batch_df, batch_id
            )
        )
        return self.launch(writer, "quarantine_progress", interval)

    def read_inbox(self, table_name: str) -> DataFrame:
        folder = get_inbox_location(self.warehouse, table_name)
        folder.make_folder()
        return (
            file_stream(self.spark)
            .schema(BRONZE[table_name])
            .parquet(folder.uri, recursiveFileLookup=True)
        )

    def keyed_table(
        self, name: str, schema: StructType, key: ColumnNames
    ) -> KeyedTable:
        return KeyedTable(self.folder / name, schema, key)

    def _configure(self, settings: Mapping[str, str | None]) -> None:
        for name, value in settings.items():
            if value is None:
                self.spark.conf.unset(name)
            else:
                self.spark.conf.set(name, value)

    def _apply_with_scratch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_id)
