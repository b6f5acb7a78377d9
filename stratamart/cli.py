"""Command-line interface. Every command operates on one warehouse, except `rehearse`, which runs on an extract."""

import inspect
import logging
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame

from stratamart.plans import bronze_upkeep, gates, gold, history
from stratamart.plans.archival import ZONES, archive_files, run_landing_gate
from stratamart.plans.bronze import catch_up, delivery_ledger
from stratamart.plans.compaction import TARGET_FILE_BYTES, compact_by_month
from stratamart.plans.daily import GATES, LoadPolicy, run_daily, run_first_load
from stratamart.plans.erasure import erase_dormant_customers
from stratamart.plans.rebuild import rebuild
from stratamart.plans.silver import (
    NULL_SAFE_HISTORY,
    STANDARD_HISTORY,
    reserve_sales_keys,
)
from stratamart.plans.summaries import catalog_inventory
from stratamart.plans.validation import validate_deliveries
from stratamart.quality.gate import GateFailure, gate_results, get_latest_gate_statuses
from stratamart.queries.index import all_queries
from stratamart.schemas import FIRST_TRADING_DAY
from stratamart.session import build_session
from stratamart.sources.feeds import FEEDS, Feed
from stratamart.storage.warehouse import LAYERS, Warehouse
from stratamart.streaming.customers import (
    AddressHistory,
    CurrentCustomers,
    SalesBeforeCustomer,
)
from stratamart.streaming.files import ContinuousWarehouse, SalesFileIngest
from stratamart.streaming.sales import LiveFacts, QualityMonitor, StoreDailyTotals

# Load timestamps use the scheduled time, not the current time, so that a restart is recognized as the same run.
SCHEDULED_TIME = time(5, 30)
MAX_DISPLAY_ROWS = 50

_FEEDS = {feed.name: feed for feed in FEEDS}
_STREAMS = {
    job.name: job
    for job in (
        SalesFileIngest,
        CurrentCustomers,
        AddressHistory,
        SalesBeforeCustomer,
        LiveFacts,
        StoreDailyTotals,
        QualityMonitor,
    )
}

_ARGUMENTS = {
    "root": dict(help="the warehouse's storage root"),
    "layer": dict(choices=LAYERS),
    "feed": dict(choices=_FEEDS),
    "job": dict(choices=_STREAMS),
    "--namespace-prefix": dict(
        default="", help="put before the catalog names bronze, silver and gold"
    ),
    "--serial-files": dict(
        action="store_true",
        help="list and move files here if executors cannot open the storage",
    ),
    "--run-date": dict(
        type=date.fromisoformat, default=date.today(), help="default: today"
    ),
    "--load-time": dict(
        type=datetime.fromisoformat, help=f"default: {SCHEDULED_TIME} on the run date"
    ),
    "--waive": dict(
        action="append", default=[], choices=GATES, help="go on if this gate fails"
    ),
    "--upsert": dict(
        action="append", default=[], choices=_FEEDS, help="let this feed overwrite rows"
    ),
    "--strict": dict(
        action="store_true",
        help="refuse an ambiguous file instead of quarantining lines",
    ),
    "--null-safe-history": dict(
        action="store_true", help="let changes to or from null open a version"
    ),
    "--day-first-dates": dict(
        action="store_true", help="also read sale dates written dd-MM-yyyy"
    ),
    "--append-facts": dict(
        action=BooleanOptionalAction,
        help="add and check new sales only; do not restate history",
    ),
    "--adjacent-versions": dict(
        action="store_true", help="check a version against the next one only"
    ),
    "--first-day": dict(
        type=date.fromisoformat,
        default=FIRST_TRADING_DAY,
        help="the earliest likely sale date",
    ),
    "--require-files": dict(
        action="append",
        default=[],
        choices=ZONES,
        help="stop if a source has no file there",
    ),
    "--cutoff": dict(
        type=date.fromisoformat,
        required=True,
        help="the first day of activity that spares a customer",
    ),
    "--file-bytes": dict(
        type=int, default=TARGET_FILE_BYTES, help="the size that data files should have"
    ),
    "--dry-run": dict(action="store_true", help="only store the manifest"),
    "--interval": dict(
        help="such as '1 minute'; without it, stop when nothing is waiting"
    ),
    "--keep": dict(
        type=int, default=7, help="how many versions of each table must stay readable"
    ),
}
_RUN_TIME_ARGS = ("--run-date", "--load-time")
_MERGE_ARGS = ("--upsert", "--strict")
_VALIDATION_ARGS = ("--adjacent-versions", "--first-day")
_POLICY_ARGS = (
    *_MERGE_ARGS,
    "--null-safe-history",
    "--day-first-dates",
    "--append-facts",
    *_VALIDATION_ARGS,
)
_PIPELINE_ARGS = ("--waive", *_POLICY_ARGS)
_DAILY_RUN_ARGS = (
    *_RUN_TIME_ARGS,
    *_PIPELINE_ARGS,
    "--require-files",
    "--serial-files",
)

Action = Callable[[Warehouse, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and preview or write its result. Return exit code 1 if a quality gate fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stratamart").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        if options.command == "rehearse":
            result = all_queries()[options.query](spark, options.extract)
        else:
            warehouse = Warehouse(
                spark, options.root, options.namespace_prefix, options.serial_files
            )
            result = options.action(warehouse, options)
    except GateFailure as exc:
        print(exc, file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stratamart", description="A layered retail sales warehouse on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--output", help="write the whole result as Parquet into this new folder"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, help_text: str, action: Action, *arg_names: str) -> None:
        subparser = commands.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action, serial_files=False, require_files=[])
        for arg_name in ("root", "--namespace-prefix", *arg_names):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command(
        "setup",
        "create the namespaces and tables that are missing",
        _make_action(Warehouse.setup),
    )
    add_command(
        "first-load",
        "build all layers from the oldest files",
        partial(_run_pipeline, run_first_load),
        *_RUN_TIME_ARGS,
        *_PIPELINE_ARGS,
    )
    add_command(
        "daily",
        "archive older files and take the newest to Gold",
        partial(_run_pipeline, run_daily),
        *_DAILY_RUN_ARGS,
    )
    add_command(
        "catch-up",
        "merge every waiting file into Bronze in stamp order",
        _catch_up,
        *_MERGE_ARGS,
    )
    add_command(
        "archive",
        "move all but the newest files to the archive",
        _archive,
        "--dry-run",
        "--serial-files",
    )
    add_command(
        "recount",
        "count the files that each zone really holds",
        _recount,
        "--require-files",
        "--serial-files",
    )
    add_command(
        "rebuild",
        "replay all landed and archived files into an empty warehouse",
        _rebuild,
        *_POLICY_ARGS,
    )
    add_command(
        "validate",
        "check every line of the newest files against Gold",
        _validate,
        "--day-first-dates",
    )
    add_command(
        "inventory",
        "list the tables that the catalog shows in each namespace",
        _make_action(catalog_inventory),
    )
    add_command(
        "gate",
        "check one layer",
        _run_quality_gate,
        "layer",
        "--run-date",
        *_VALIDATION_ARGS,
    )
    add_command("status", "show the last verdict of each gate", _get_gate_status)
    add_command(
        "continuous",
        "take files through all layers as they arrive",
        _run_continuous,
        "--interval",
        *_PIPELINE_ARGS,
    )
    commands.choices["continuous"].set_defaults(append_facts=True)
    add_command("stream", "run one streaming job", _run_stream, "job", "--interval")

    add_command("deduplicate", "keep one Bronze row per id", _deduplicate, "feed")
    add_command(
        "compact",
        "merge a Bronze table's small files by month",
        _compact,
        "feed",
        "--file-bytes",
    )
    add_command(
        "erase-dormant",
        "erase the details of customers who stopped buying",
        _erase_dormant,
        "--cutoff",
    )
    add_command(
        "correct",
        "upsert a feed's newest file into Bronze",
        _apply_corrections,
        "feed",
        *_RUN_TIME_ARGS,
    )
    add_command(
        "reserve-keys",
        "reserve consecutive keys for new sales",
        _make_action(reserve_sales_keys),
    )
    add_command(
        "infer-members",
        "add placeholders for unknown ids",
        _make_dated_action(history.add_inferred_members),
        "--run-date",
    )
    add_command(
        "retire-customers",
        "close vanished customers",
        _make_dated_action(history.retire_absent_customers),
        "--run-date",
    )
    add_command(
        "repair-customers",
        "mend customer histories and repoint the facts",
        _make_action(history.repair_customers),
    )
    add_command(
        "backfill-customers",
        "rebuild customer history from Bronze",
        _make_action(history.backfill_customers),
    )
    add_command(
        "price-history",
        "store the periods of each product's prices",
        _make_action(history.build_price_history),
    )
    add_command(
        "publish-passing",
        "publish Gold with bad facts set aside",
        _publish_with_quarantine,
        "--run-date",
        "--first-day",
    )
    add_command(
        "refresh-months",
        "update the Gold facts that are stored by month",
        _make_action(gold.refresh_monthly_facts),
    )
    add_command(
        "export",
        "write Gold as one flat sales table",
        _make_action(gold.export_wide_sales),
    )
    add_command(
        "stale-folders",
        "list the layers' folders that only old versions need",
        _print_stale_folders,
        "--keep",
    )

    rehearse_parser = commands.add_parser(
        "rehearse", help="run a job or report on an extract, changing nothing"
    )
    query_commands = rehearse_parser.add_subparsers(
        dest="query", required=True, metavar="QUERY"
    )
    for name, query in all_queries().items():
        query_parser = query_commands.add_parser(
            name, help=inspect.getdoc(query).splitlines()[0]
        )
        query_parser.add_argument(
            "extract", help="a folder with one <table>.parquet per table"
        )
    return parser


def _resolve_feeds(options: Namespace) -> list[Feed]:
    return [
        replace(feed, updates=feed.updates or feed.name in options.upsert)
        for feed in FEEDS
    ]


def _build_policy(options: Namespace) -> LoadPolicy:
    return LoadPolicy(
        feeds=_resolve_feeds(options),
        strict=options.strict,
        history=NULL_SAFE_HISTORY if options.null_safe_history else STANDARD_HISTORY,
        day_first_dates=options.day_first_dates,
        restate_facts=not options.append_facts,
        adjacent_versions=options.adjacent_versions,
        first_day=options.first_day,
        required_zones=options.require_files,
    )


def _resolve_load_time(options: Namespace) -> datetime:
    return options.load_time or datetime.combine(options.run_date, SCHEDULED_TIME)


def _make_action(job: Callable[[Warehouse], DataFrame | None]) -> Action:
    return lambda warehouse, options: job(warehouse)


def _make_dated_action(job: Callable[[Warehouse, date], DataFrame | None]) -> Action:
    return lambda warehouse, options: job(warehouse, options.run_date)


def _run_pipeline(
    run: Callable[..., DataFrame], warehouse: Warehouse, options: Namespace
) -> DataFrame:
    return run(
        warehouse,
        options.run_date,
        _resolve_load_time(options),
        options.waive,
        _build_policy(options),
    )


def _catch_up(warehouse: Warehouse, options: Namespace) -> DataFrame:
    catch_up(warehouse, _resolve_feeds(options), options.strict)
    return delivery_ledger(warehouse).read().orderBy("file_ts", ascending=False)


def _archive(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return archive_files(warehouse, dry_run=options.dry_run)


def _recount(warehouse: Warehouse, options: Namespace) -> DataFrame:
    report = run_landing_gate(warehouse, options.require_files)
    report.enforce()
    return report.results


def _rebuild(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return rebuild(warehouse, _build_policy(options))


def _validate(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return validate_deliveries(warehouse, options.day_first_dates).filter(
        "verdict != 'equal'"
    )


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    compacted_months = compact_by_month(
        warehouse.bronze(_FEEDS[options.feed].table), options.file_bytes
    )
    print(f"months rewritten: {len(compacted_months)}")


def _erase_dormant(warehouse: Warehouse, options: Namespace) -> DataFrame:
    erased = erase_dormant_customers(warehouse, options.cutoff)
    print(
        "The old values remain in the folders that stale-folders lists until you delete those.",
        file=sys.stderr,
    )
    return erased


def _run_quality_gate(warehouse: Warehouse, options: Namespace) -> DataFrame:
    checks = {
        "bronze": gates.check_bronze,
        "silver": partial(
            gates.check_silver, adjacent_versions=options.adjacent_versions
        ),
        "gold": partial(
            gates.check_gold, first_day=options.first_day, last_day=options.run_date
        ),
    }
    report = checks[options.layer](warehouse)
    report.enforce()
    return report.results


def _get_gate_status(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return get_latest_gate_statuses(gate_results(warehouse).read())


def _run_continuous(warehouse: Warehouse, options: Namespace) -> DataFrame:
    job = ContinuousWarehouse(warehouse, options.waive, _build_policy(options))
    job.run(options.interval)
    return job.result()


def _run_stream(warehouse: Warehouse, options: Namespace) -> DataFrame:
    job = _STREAMS[options.job](warehouse)
    job.run(options.interval)
    return job.result()


def _deduplicate(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return bronze_upkeep.deduplicate(warehouse, _FEEDS[options.feed])


def _apply_corrections(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return bronze_upkeep.apply_corrections(
        warehouse, _FEEDS[options.feed], _resolve_load_time(options)
    )


def _publish_with_quarantine(warehouse: Warehouse, options: Namespace) -> None:
    gold.publish_with_quarantine(warehouse, options.first_day, options.run_date)


def _print_stale_folders(warehouse: Warehouse, options: Namespace) -> None:
    for layer, tables in LAYERS.items():
        for name in tables:
            for folder in warehouse.layer_table(layer, name).stale_folders(
                options.keep
            ):
                print(folder)
