"""Pipeline orchestration: load the layers in order, each followed by a quality gate, resumable from a task log."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from stratamart.frames import get_row_counts, create_local_df
from stratamart.operators.history import Scd2Rules
from stratamart.plans import bronze, gates, silver
from stratamart.plans.archival import archive_files, check_landing, run_landing_gate
from stratamart.plans.gold import publish_gold
from stratamart.quality.gate import GateReport
from stratamart.schemas import BIGINT, FIRST_TRADING_DAY, INT, TEXT, columns
from stratamart.sources.feeds import FEEDS, SALES, Feed
from stratamart.storage.journal import Journal
from stratamart.storage.warehouse import LAYERS, Warehouse

logger = logging.getLogger(__name__)

GATES = ("archival", "bronze_gate", "silver_gate", "gold_gate")
TASK_LOG_SCHEMA = columns(
    task_no=INT,
    task_name=TEXT,
    attempt_no=INT,
    failed_checks=BIGINT,
    layer_rows=BIGINT,
    status=TEXT,
)

# Tasks by name, in execution order. Gate tasks return their report.
Tasks = Mapping[str, Callable[[], GateReport | None]]


@dataclass(frozen=True)
class LoadPolicy:
    """Load configuration shared by all pipeline runs.

    feeds: the feeds to load, each with its merge rule.
    strict: raise an error on ambiguous lines instead of quarantining them.
    history: the SCD Type 2 rules for creating a new customer version.
    day_first_dates: also accept sale dates in dd-MM-yyyy format.
    restate_facts: recompute prices, keys and checks for all sales on every run, instead of only for new sales.
    adjacent_versions: make the Silver gate compare each version with the next one instead of the active one.
    first_day: the earliest sale date that the Gold gate accepts.
    required_zones: the zones in which a missing source file fails a daily run.
    """

    feeds: Sequence[Feed] = FEEDS
    strict: bool = False
    history: Scd2Rules = silver.STANDARD_HISTORY
    day_first_dates: bool = False
    restate_facts: bool = True
    adjacent_versions: bool = False
    first_day: date = FIRST_TRADING_DAY
    required_zones: Collection[str] = ()

    def __post_init__(self):
        if not self.restate_facts and any(
            feed.updates and feed.table == SALES.table for feed in self.feeds
        ):
            raise ValueError(
                "sales cannot be upserted while facts are only appended: no correction would reach them"
            )


def run_daily(
    warehouse: Warehouse,
    run_date: date,
    load_time: datetime,
    waived: Collection[str] = (),
    policy: LoadPolicy = LoadPolicy(),
    listing: DataFrame | None = None,
) -> DataFrame:
    """Archive older files and load the latest ones through to Gold. See `run_tasks` for failure and resume behavior.

    The run date and load time identify the run. The latest deliveries are recorded before any file is moved, because
    a misnamed file with a later timestamp causes them to be archived; they are then loaded from the archive. The
    folders are rescanned after the moves. If a `listing` is provided, both archival and its gate use it instead.
    """
    run = format_run_name("daily", run_date, load_time)
    record_deliveries = partial(_record_latest_deliveries, warehouse, run, policy.feeds)

    def run_archival() -> GateReport:
        record_deliveries()
        manifest = archive_files(warehouse, listing)
        if listing is None:
            return run_landing_gate(warehouse, policy.required_zones)
        return check_landing(warehouse, manifest, policy.required_zones)

    tasks = {
        "archival": run_archival,
        **build_layer_tasks(warehouse, record_deliveries, run_date, load_time, policy),
    }
    return run_tasks(warehouse, run, tasks, waived)


def run_first_load(
    warehouse: Warehouse,
    run_date: date,
    load_time: datetime,
    waived: Collection[str] = (),
    policy: LoadPolicy = LoadPolicy(),
) -> DataFrame:
    """Initialize the warehouse and load each feed's oldest delivery, which is a full snapshot."""
    warehouse.setup()
    tasks = build_layer_tasks(warehouse, bronze.OLDEST, run_date, load_time, policy)
    return run_tasks(
        warehouse, format_run_name("first", run_date, load_time), tasks, waived
    )


def run_incremental_load(
    warehouse: Warehouse,
    run_date: date,
    load_time: datetime,
    waived: Collection[str] = (),
    policy: LoadPolicy = LoadPolicy(),
) -> DataFrame:
    """Load each feed's latest delivery through to Gold without modifying the landing folder."""
    tasks = build_layer_tasks(warehouse, bronze.NEWEST, run_date, load_time, policy)
    return run_tasks(
        warehouse, format_run_name("incremental", run_date, load_time), tasks, waived
    )


def format_run_name(run_type: str, run_date: date, load_time: datetime) -> str:
    return f"{run_type}-{run_date}-loaded-{load_time:%Y%m%dT%H%M%S}"


def build_layer_tasks(
    warehouse: Warehouse,
    selector: slice | Callable[[], bronze.DeliverySelection],
    run_date: date,
    load_time: datetime | None,
    policy: LoadPolicy = LoadPolicy(),
) -> Tasks:
    """Build the Bronze, Silver and Gold load tasks, each followed by its quality gate.

    `selector` is a slice of the pending deliveries or a function that returns the deliveries to load. It is
    evaluated when the Bronze task starts.
    """
    new_sales_only = not policy.restate_facts

    def load_bronze() -> None:
        selection = (
            selector()
            if callable(selector)
            else bronze.select_deliveries(warehouse, selector, policy.feeds)
        )
        bronze.load_bronze(warehouse, selection, load_time, policy.strict)

    def load_silver() -> None:
        silver.load_silver(
            warehouse,
            run_date,
            policy.history,
            policy.day_first_dates,
            policy.restate_facts,
        )

    return {
        "bronze": load_bronze,
        "bronze_gate": lambda: gates.check_bronze(warehouse, new_sales_only),
        "silver": load_silver,
        "silver_gate": lambda: gates.check_silver(
            warehouse, policy.adjacent_versions, new_sales_only
        ),
        "gold": lambda: publish_gold(warehouse),
        "gold_gate": lambda: gates.check_gold(
            warehouse, policy.first_day, run_date, new_sales_only
        ),
    }


def task_log(warehouse: Warehouse, run: str) -> Journal:
    """Return the run's log, with one entry per task that an attempt completed ('OK' or 'FAIL') or waived ('WAIVED')."""
    return warehouse.journal(f"task_log/{run}", TASK_LOG_SCHEMA)


def run_tasks(
    warehouse: Warehouse, run: str, tasks: Tasks, waived: Collection[str] = ()
) -> DataFrame:
    """Execute one attempt of a run and return the latest outcome of each task.

    A gate with failed checks raises GateFailure unless it is in `waived`. The next attempt skips tasks logged as
    successful and retries the failed gate, or continues past it if it is now waived.
    """
    log = task_log(warehouse, run)
    entries = [entry for key in log.keys() for entry in log.get(key)]
    attempt_no = 1 + max((entry["attempt_no"] for entry in entries), default=0)
    statuses = {entry["task_name"]: entry["status"] for entry in entries}

    def record_outcome(**entry) -> None:
        entries.append({**entry, "attempt_no": attempt_no})
        log.record(f"{len(entries):06d}", entries[-1:])
        logger.info("%s: %s", run, entries[-1])

    for task_no, (name, task) in enumerate(tasks.items(), start=1):
        status = statuses.get(name)
        if status is None or (status == "FAIL" and name not in waived):
            report = task()
            status = "FAIL" if report and report.failed_checks else "OK"
            record_outcome(
                task_no=task_no,
                task_name=name,
                failed_checks=len(report.failed_checks) if report else None,
                layer_rows=(
                    sum(get_row_counts(warehouse.read_layer(name)).values())
                    if name in LAYERS
                    else None
                ),
                status=status,
            )
            if report and name not in waived:
                report.enforce()
        if status == "FAIL":
            record_outcome(task_no=task_no, task_name=name, status="WAIVED")
    outcomes = {
        entry["task_no"]: entry for entry in entries if entry["status"] != "WAIVED"
    }
    return create_local_df(warehouse.spark, outcomes.values(), TASK_LOG_SCHEMA)


def _record_latest_deliveries(
    warehouse: Warehouse, run: str, feeds: Sequence[Feed]
) -> bronze.DeliverySelection:
    """Record each feed's latest pending delivery, and return the latest one recorded per feed for this run."""
    journal = warehouse.journal(f"noted_deliveries/{run}", columns(file_name=TEXT))
    for deliveries in bronze.select_deliveries(
        warehouse, bronze.NEWEST, feeds
    ).values():
        if deliveries and deliveries[0].file_name not in journal:
            journal.record(
                deliveries[0].file_name, [{"file_name": deliveries[0].file_name}]
            )
    file_names = journal.keys()
    return {feed: feed.deliveries(file_names)[bronze.NEWEST] for feed in feeds}
