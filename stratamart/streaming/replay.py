"""Replay stored data through a streaming job out of order, restarting the job between batches."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.schemas import Tables
from stratamart.storage.location import Location, TemporaryFolder
from stratamart.storage.warehouse import Warehouse
from stratamart.streaming.job import StreamJob, get_inbox_location

JobFactory = Callable[[Warehouse], StreamJob]


def replay_rows(
    warehouse: Warehouse, job_factory: JobFactory, tables: Tables, batches: int = 3
) -> DataFrame:
    """Hash-partition the Bronze tables into batches, run the job on each in turn, and return its result.

    Each batch is processed by a new job instance, which must recover all prior state from storage.
    """
    with TemporaryFolder(warehouse.root) as staging_folder:
        for name, df in tables.items():
            batched_df = df.withColumn(
                "batch", F.pmod(F.xxhash64(*df.columns), F.lit(batches))
            )
            batched_df.write.parquet((staging_folder / name).uri, partitionBy="batch")
        for batch in range(batches):
            for name in tables:
                if (
                    partition_folder := staging_folder / name / f"batch={batch}"
                ).exists():
                    partition_folder.move_to(
                        get_inbox_location(warehouse, name) / f"replayed-{batch}"
                    )
            job_factory(warehouse).run()
    return job_factory(warehouse).result()


def replay_files(
    warehouse: Warehouse,
    job_factory: JobFactory,
    folder: Location,
    batches: Iterable[Sequence[str]],
) -> DataFrame:
    """Like `replay_rows`, but move each batch of named files from `folder` into the landing folder."""
    for file_names in batches:
        for file_name in file_names:
            (folder / file_name).move_to(warehouse.landing / file_name)
        job_factory(warehouse).run()
    return job_factory(warehouse).result()
