"""Rebuild a lost warehouse by replaying its delivered files day by day, which restores the customer history."""

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, union_all
from stratamart.plans.bronze import ALL, DeliverySelection
from stratamart.plans.daily import GATES, LoadPolicy, build_layer_tasks, run_tasks
from stratamart.plans.summaries import star_summary
from stratamart.schemas import (
    BIGINT,
    DATE,
    MONEY_TOTAL,
    BRONZE_TO_STAR_TABLE,
    TEXT,
    columns,
)
from stratamart.sources.landing import list_pending_deliveries
from stratamart.storage.table import Table
from stratamart.storage.warehouse import LAYERS, Warehouse

DAILY_METRICS_SCHEMA = columns(
    run_date=DATE,
    table_name=TEXT,
    file_name=TEXT,
    **dict.fromkeys(
        (
            "bronze_rows",
            "total_rows",
            "added_rows",
            "active_records",
            "unresolved_rows",
        ),
        BIGINT,
    ),
    total_amount=MONEY_TOTAL,
)
_DAILY_TASKS = ("bronze", "bronze_gate", "silver", "silver_gate")


def daily_metrics_table(warehouse: Warehouse) -> Table:
    """Return the table that records the source file and post-load metrics per replayed day and Silver table."""
    return warehouse.table("control/rebuild_figures", DAILY_METRICS_SCHEMA)


def rebuild(warehouse: Warehouse, policy: LoadPolicy = LoadPolicy()) -> DataFrame:
    """Replay the landed and archived deliveries into an empty warehouse, and return the `daily_metrics_table` rows.

    Bronze and Silver run once per delivery date, using each source's latest file for that date. Gold is published
    after the final date. Gate results are recorded, but failures do not stop the rebuild. Each day has a task log, so
    a restart resumes from the interrupted task.
    """
    has_rows = any(
        warehouse.layer_table(layer, name).head.parts
        for layer in LAYERS
        for name in LAYERS[layer]
    )
    if has_rows and not daily_metrics_table(warehouse).exists:
        raise ValueError(
            f"{warehouse.root} already holds rows that no rebuild has put there"
        )
    daily_metrics_table(warehouse).create()
    deliveries_by_day = _group_deliveries_by_day(warehouse, policy)
    for previous_day, (day, selection) in zip(
        [None, *deliveries_by_day], deliveries_by_day.items()
    ):
        tasks = build_layer_tasks(
            warehouse, partial(dict, selection), day, None, policy
        )
        daily_tasks = {name: tasks[name] for name in _DAILY_TASKS}
        daily_tasks["figures"] = partial(
            _write_daily_metrics, warehouse, selection, day, previous_day
        )
        run_tasks(warehouse, f"rebuild/{day}", daily_tasks, GATES)
    last_day = max(deliveries_by_day, default=policy.first_day)
    tasks = build_layer_tasks(warehouse, ALL, last_day, None, policy)
    run_tasks(
        warehouse,
        f"rebuild/{last_day}-gold",
        {name: tasks[name] for name in ("gold", "gold_gate")},
        GATES,
    )
    return daily_metrics_table(warehouse).read()


def _group_deliveries_by_day(
    warehouse: Warehouse, policy: LoadPolicy
) -> dict[date, DeliverySelection]:
    deliveries_by_day = defaultdict(lambda: dict.fromkeys(policy.feeds, ()))
    for feed in policy.feeds:
        folders = (warehouse.landing, warehouse.landing_archive(feed.name))
        for delivery in sorted(
            file for folder in folders for file in list_pending_deliveries(folder, feed)
        ):
            deliveries_by_day[delivery.stamp.date()][feed] = [delivery]
    return dict(sorted(deliveries_by_day.items()))


def _write_daily_metrics(
    warehouse: Warehouse,
    selection: DeliverySelection,
    day: date,
    day_before: date | None,
) -> None:
    table = daily_metrics_table(warehouse)
    source_metrics = union_all(
        warehouse.bronze(feed.table)
        .read()
        .agg(
            F.lit(BRONZE_TO_STAR_TABLE[feed.table]).alias("table_name"),
            *alias_columns(
                file_name=F.lit(files[0].file_name if files else None).cast(TEXT),
                bronze_rows=F.count("*"),
            ),
        )
        for feed, files in selection.items()
    )
    previous_metrics = table.read_parts(
        {
            part: folder
            for part, folder in table.head.parts.items()
            if part == str(day_before)
        }
    )
    metrics = (
        star_summary(warehouse.read_layer("silver"))
        .withColumnRenamed("active_rows", "active_records")
        .join(source_metrics, "table_name", "left")
        .join(
            previous_metrics.selectExpr("table_name", "total_rows AS earlier_rows"),
            "table_name",
            "left",
        )
        .withColumns(
            {
                "run_date": F.lit(day),
                "added_rows": F.expr("total_rows - coalesce(earlier_rows, 0)"),
            }
        )
    )
    table.append(metrics, part=str(day))
