"""Temporary warehouses, created in the shared checkpoint folder and seeded from an extract."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from stratamart.plans.bronze import ALL
from stratamart.schemas import BRONZE
from stratamart.session import run_in_parallel
from stratamart.sources.extract import Extract
from stratamart.sources.feeds import FEEDS, Feed
from stratamart.sources.landing import write_files
from stratamart.storage.location import Location
from stratamart.storage.scratch import get_shared_folder
from stratamart.storage.table import Table
from stratamart.storage.warehouse import Warehouse

# Date and load timestamp of the run that the queries simulate.
RUN_DATE = date(2024, 2, 1)
LOAD_TIME = datetime(2024, 2, 1, 5, 30)


def open_sandbox(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] = (),
    feeds: Sequence[Feed] = (),
    landed: slice = ALL,
    catalog: bool = False,
) -> Warehouse:
    """Create a warehouse seeded with the extract's `tables` and with landing files for `feeds`.

    `landed` selects which deliveries of each feed to restore. Tables are linked, not copied.
    If `catalog` is true, the layers get catalog namespaces with a prefix unique to this sandbox.
    """
    name = f"sandbox_{uuid4().hex[:12]}"
    warehouse = Warehouse(
        spark, (get_shared_folder(spark) / name).uri, f"{name}_" if catalog else None
    )
    extract = Extract(spark, folder)
    jobs = [
        partial(
            get_target_table(warehouse, table).link,
            Location(spark, extract.path(table)),
        )
        for table in tables
    ]
    if feeds:
        jobs.append(partial(restore_files, extract, feeds, warehouse.landing, landed))
    run_in_parallel(spark, jobs)
    return warehouse


def get_target_table(warehouse: Warehouse, name: str) -> Table:
    """Return the Bronze or Silver table that corresponds to an extract table."""
    return warehouse.bronze(name) if name in BRONZE else warehouse.silver(name)


def restore_files(
    extract: Extract, feeds: Sequence[Feed], folder: Location, which: slice = ALL
) -> None:
    """Restore the `which` slice of each feed's deliveries to `folder`, plus validly named files matching no feed."""

    def select_files(names: list[str]) -> list[str]:
        delivery_names = {
            file.file_name for feed in FEEDS for file in feed.deliveries(names)
        }
        selected_names = [
            file.file_name for feed in feeds for file in feed.deliveries(names)[which]
        ]
        return selected_names + [
            name
            for name in names
            if name not in delivery_names and _is_valid_file_name(name)
        ]

    write_files(extract["landed_lines"], folder, select_files)


def _is_valid_file_name(name: str) -> bool:
    """Return whether Hadoop can write a file with this name.

    Hadoop disallows colons and needs five of the usual 255 bytes for the checksum file's name.
    """
    return (
        name not in ("", ".", "..")
        and set(name).isdisjoint("/:\0")
        and len(name.encode()) <= 250
    )
