"""Merge deliveries into Bronze with exactly-once semantics."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, union_all
from stratamart.functions.dates import timestamp_literal
from stratamart.functions.numbers import total
from stratamart.operators import merge
from stratamart.operators.lookup import filter_by_key_range
from stratamart.schemas import BIGINT, TEXT, TIME, columns
from stratamart.session import run_in_parallel
from stratamart.sizes import has_small_inputs
from stratamart.sources.feeds import FEEDS, Delivery, Feed
from stratamart.sources.landing import read_deliveries, list_pending_deliveries
from stratamart.sources.lines import REJECTED_LINES_SCHEMA, filter_rejected
from stratamart.storage.journal import Journal
from stratamart.storage.scratch import materialize, scratch_scope
from stratamart.storage.table import COMPRESSION, Parts, Table
from stratamart.storage.warehouse import Warehouse

# Slices that select from a feed's pending deliveries, which are ordered oldest to newest.
NEWEST = slice(-1, None)
OLDEST = slice(0, 1)
ALL = slice(None)
# A merge keeps a counter per id and delivery, so larger backlogs are processed in multiple merges.
DELIVERIES_PER_MERGE = 64

_LINE_COUNTS = (
    "malformed_lines",
    "inserted_rows",
    "updated_rows",
    "skipped_lines",
    "ambiguous_lines",
)
LEDGER_SCHEMA = columns(
    file_name=TEXT,
    table_name=TEXT,
    file_ts=TIME,
    **dict.fromkeys(_LINE_COUNTS, BIGINT),
    row_count=BIGINT,
)

DeliverySelection = Mapping[Feed, Sequence[Delivery]]


class AmbiguousMergeError(ValueError):
    """Raised in strict mode when a delivery has multiple lines for an existing id."""


def delivery_ledger(warehouse: Warehouse) -> Journal:
    """Return the ledger of merge metrics, keyed by file name. A recorded delivery is never merged again."""
    return warehouse.journal("delivery_ledger", LEDGER_SCHEMA)


def line_quarantine_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of rejected lines, partitioned by file so that reprocessing never creates duplicates."""
    return warehouse.table(
        f"quarantine/{name}", REJECTED_LINES_SCHEMA, partition_by="file_name"
    )


def select_deliveries(
    warehouse: Warehouse, selector: slice = NEWEST, feeds: Sequence[Feed] = FEEDS
) -> DeliverySelection:
    """Select the NEWEST, OLDEST or ALL deliveries of each feed in the landing folder."""
    return {
        feed: list_pending_deliveries(warehouse.landing, feed)[selector]
        for feed in feeds
    }


def load_bronze(
    warehouse: Warehouse,
    selection: DeliverySelection,
    load_time: datetime | None,
    strict: bool = False,
) -> None:
    """Merge the selected deliveries into their tables, oldest first.

    `ingested_at` is set to `load_time`, or to the delivery timestamp if `load_time` is None. Malformed and ambiguous
    lines are quarantined. With `strict`, ambiguous lines instead raise an error before anything is written.
    """
    if strict:
        _raise_on_ambiguous_merge(warehouse, selection)
    jobs = [
        partial(_load_feed, warehouse, feed, deliveries, load_time)
        for feed, deliveries in selection.items()
    ]
    run_in_parallel(warehouse.spark, jobs)


def catch_up(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS, strict: bool = False
) -> None:
    """Backfill all pending deliveries after missed runs, as if merged sequentially but without a rewrite for each."""
    load_bronze(
        warehouse,
        select_deliveries(warehouse, ALL, feeds),
        load_time=None,
        strict=strict,
    )


def latest_stamp(table: Table) -> datetime:
    """Return the latest delivery timestamp merged into a Bronze table, without reading the ledger."""
    return datetime.fromisoformat(
        _get_last_merge_metadata(table).get("latest_stamp", datetime.min.isoformat())
    )


def read_selected_deliveries(
    warehouse: Warehouse, feed: Feed, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read and parse the deliveries, whether they are still in the landing folder or were archived after selection."""
    return read_deliveries(
        warehouse.landing, feed, deliveries, warehouse.landing_archive(feed.name)
    )


def build_load_report(warehouse: Warehouse, selection: DeliverySelection) -> DataFrame:
    """Return each table's current row count and the merge metrics of its last selected delivery."""
    ledger, reports = delivery_ledger(warehouse), []
    for feed, deliveries in selection.items():
        entry = ledger.get(deliveries[-1].file_name)[0] if deliveries else {}
        report_columns = {
            "table_name": F.lit(feed.table),
            "file_name": F.lit(entry.get("file_name")).cast("string"),
        }
        for name in ("malformed_lines", "inserted_rows", "updated_rows"):
            report_columns[name] = F.lit(entry.get(name, 0)).cast("bigint")
        reports.append(
            warehouse.bronze(feed.table)
            .read()
            .agg(*alias_columns(**report_columns, row_count=F.count("*")))
        )
    return union_all(reports)


def _raise_on_ambiguous_merge(
    warehouse: Warehouse, selection: DeliverySelection
) -> None:
    for feed, deliveries in selection.items():
        table = warehouse.bronze(feed.table)
        if feed.updates and (
            unmerged := _get_unmerged_deliveries(warehouse, table, deliveries)
        ):
            with scratch_scope(warehouse.spark):
                plan = _build_merge_plan(warehouse, table, feed, unmerged, None)
                if example := plan.filter(F.col("action") == merge.AMBIGUOUS).first():
                    raise AmbiguousMergeError(
                        f"{example.file_name} repeats the stored id {example[feed.key]}"
                    )


def _load_feed(
    warehouse: Warehouse,
    feed: Feed,
    deliveries: Sequence[Delivery],
    load_time: datetime | None,
) -> None:
    table = warehouse.bronze(feed.table)
    unmerged = _get_unmerged_deliveries(warehouse, table, deliveries)
    for start in range(0, len(unmerged), DELIVERIES_PER_MERGE):
        with scratch_scope(warehouse.spark):
            _merge(
                warehouse,
                table,
                feed,
                unmerged[start : start + DELIVERIES_PER_MERGE],
                load_time,
            )
        _sync_ledger(delivery_ledger(warehouse), table)
    if not table.exists:
        table.create()


def _get_unmerged_deliveries(
    warehouse: Warehouse, table: Table, deliveries: Sequence[Delivery]
) -> list[Delivery]:
    ledger = delivery_ledger(warehouse)
    _sync_ledger(ledger, table)
    return sorted(
        delivery for delivery in deliveries if delivery.file_name not in ledger
    )


def _sync_ledger(ledger: Journal, table: Table) -> None:
    """Copy the entries of the table's last merge to the ledger.

    Entries are first written to the merge's commit metadata, atomically with the rows, so a crash cannot lose them.
    """
    for entry in _get_last_merge_metadata(table).get("deliveries", []):
        if entry["file_name"] not in ledger:
            ledger.record(entry["file_name"], [entry])


def _get_last_merge_metadata(table: Table) -> Mapping:
    """Return the metadata of the table's most recent commit that merged deliveries."""
    commit_metadata = (
        table.version(version_number).note
        for version_number in range(table.head.number, 0, -1)
    )
    return next(
        (metadata for metadata in commit_metadata if "deliveries" in metadata), {}
    )


def _build_merge_plan(
    warehouse: Warehouse,
    table: Table,
    feed: Feed,
    deliveries: list[Delivery],
    load_time: datetime | None,
) -> DataFrame:
    """Return every data line of the deliveries with its merge `action` or rejection `reason`."""
    file_names = F.lit([delivery.file_name for delivery in deliveries])
    ingestion_times = F.array(
        *[timestamp_literal(load_time or delivery.stamp) for delivery in deliveries]
    )
    # Malformed lines get a null batch number, which excludes them from the per-key counts.
    lines = read_selected_deliveries(warehouse, feed, deliveries).withColumn(
        "batch_no",
        F.when(
            F.isnull("reason"),
            F.array_position(file_names, F.col("file_name")).cast("int"),
        ),
    )
    plan = merge.plan_merge(
        filter_by_key_range(table.read(), lines, feed.key),
        lines,
        feed.key,
        len(deliveries),
        feed.updates,
    )
    plan = plan.withColumns(
        {
            "ingested_at": F.element_at(ingestion_times, F.col("batch_no")),
            "action": F.when(F.isnull("reason"), F.col("action")),
            "reason": F.coalesce(
                "reason", F.when(F.col("action") == merge.AMBIGUOUS, "ambiguous")
            ),
        }
    )
    if feed.updates and feed.keeps_later_rows:
        newer_df = table.read().filter(F.col("ingested_at") > ingestion_times[0])
        return merge.ignore_stale_updates(plan, newer_df, feed.key, "ingested_at")
    return plan


def _merge(
    warehouse: Warehouse,
    table: Table,
    feed: Feed,
    deliveries: list[Delivery],
    load_time: datetime | None,
) -> None:
    target_df, plan = table.read(), _build_merge_plan(
        warehouse, table, feed, deliveries, load_time
    )
    # Two jobs below read the plan. Recomputing its joins is cheaper than writing it twice only for large inserts.
    if is_materialized := feed.updates or has_small_inputs(plan):
        plan = materialize(plan, compression=COMPRESSION)

    def stage_rows() -> Parts:
        if feed.updates:
            return table.stage(merge.apply_merge(target_df, plan, feed.key))
        return {
            **table.head.parts,
            **table.stage(merge.get_planned_inserts(target_df, plan)),
        }

    def count_and_quarantine_lines() -> dict[str, dict]:
        outcomes = (
            plan.withColumn("lines", F.lit(1))
            if is_materialized
            else materialize(_summarize_merge_plan(plan))
        )
        file_names = [delivery.file_name for delivery in deliveries]
        write_quarantine = partial(
            line_quarantine_table(warehouse, feed.table).replace_partitions,
            filter_rejected(outcomes),
            file_names,
        )
        return run_in_parallel(
            warehouse.spark, [partial(_collect_line_counts, outcomes), write_quarantine]
        )[0]

    parts, row_count, line_counts = run_in_parallel(
        warehouse.spark, [stage_rows, target_df.count, count_and_quarantine_lines]
    )
    entries = []
    for delivery in deliveries:
        counts = line_counts.get(delivery.file_name) or dict.fromkeys(_LINE_COUNTS, 0)
        row_count += counts["inserted_rows"]
        delivery_metadata = {
            "file_name": delivery.file_name,
            "table_name": feed.table,
            "file_ts": delivery.stamp.isoformat(),
        }
        entries.append({**delivery_metadata, **counts, "row_count": row_count})
    latest_timestamp = max(latest_stamp(table), deliveries[-1].stamp)
    table.commit(
        parts, {"deliveries": entries, "latest_stamp": latest_timestamp.isoformat()}
    )


def _summarize_merge_plan(plan: DataFrame) -> DataFrame:
    """Keep one row per rejected line and aggregate the rest into a `lines` count per file and action."""
    rejection_columns = [
        F.when(F.isnotnull("reason"), F.col(name)).alias(name)
        for name in ("line_no", "field_no", "line_text")
    ]
    aggregations = alias_columns(lines=F.count("*"), matched_rows=F.sum("matched_rows"))
    return plan.groupBy("file_name", "action", "reason", *rejection_columns).agg(
        *aggregations
    )


def _collect_line_counts(outcomes: DataFrame) -> dict[str, dict]:
    """Collect the merge metrics of each file, keyed by file name."""
    action = F.col("action")
    line_count = F.col("lines")
    metrics = alias_columns(
        malformed_lines=total(F.when(action.isNull(), line_count)),
        inserted_rows=total(F.when(action == merge.INSERT, line_count)),
        updated_rows=total(F.when(action == merge.UPDATE, F.col("matched_rows"))),
        skipped_lines=total(
            F.when(action.isin(merge.IGNORE, merge.AMBIGUOUS), line_count)
        ),
        ambiguous_lines=total(F.when(action == merge.AMBIGUOUS, line_count)),
    )
    return {
        row.file_name: row.asDict()
        for row in outcomes.groupBy("file_name").agg(*metrics).collect()
    }
