"""Bronze table maintenance outside the regular load: deduplication and corrections."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.frames import union_all
from stratamart.functions.dates import timestamp_literal
from stratamart.functions.text import concat_matching_labels
from stratamart.operators.latest import get_latest_per_id
from stratamart.operators.lookup import lookup_join, filter_by_keys, find_duplicate_ids
from stratamart.plans.bronze import NEWEST, line_quarantine_table
from stratamart.plans.silver import is_fact_load_append_only
from stratamart.session import run_in_parallel
from stratamart.sources.feeds import SALES, Feed
from stratamart.sources.landing import read_deliveries, list_pending_deliveries
from stratamart.sources.lines import (
    filter_rejected,
    reject_null_ids,
    filter_well_formed,
)
from stratamart.storage.scratch import materialize, scratch_scope
from stratamart.storage.table import Table
from stratamart.storage.warehouse import Warehouse


def removed_rows_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the quarantine table of all rows that `deduplicate` has removed from the feed's table."""
    return warehouse.table(f"quarantine/{feed.table}_removed", feed.schema)


def change_log_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the log of all changes that `apply_corrections` has made to the feed's table."""
    return warehouse.table(f"bronze/{feed.table}_changes")


def deduplicate(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Keep the latest row per id, and quarantine and return the removed rows.

    Rows with a null id are also removed. Only rows with duplicate ids are compared. Each is first assigned a unique
    row id, so exactly one of several identical rows is kept without shuffling them to the same partition.
    """
    table = warehouse.bronze(feed.table)
    key = feed.key
    keyed_df = table.read().filter(F.isnotnull(key))
    null_key_df = table.read().filter(F.isnull(key))
    with scratch_scope(warehouse.spark):
        duplicate_ids = find_duplicate_ids(keyed_df, key)
        duplicates_df = materialize(
            filter_by_keys(keyed_df, duplicate_ids).withColumn(
                "_copy", F.monotonically_increasing_id()
            )
        )
        latest_df = materialize(get_latest_per_id(duplicates_df, key))
        to_remove_df = union_all(
            [duplicates_df.join(latest_df, "_copy", "left_anti"), null_key_df]
        )
        removed_df = removed_rows_table(warehouse, feed).log(to_remove_df, table)
        if not removed_df.isEmpty():
            table.replace(
                union_all(
                    [
                        lookup_join(keyed_df, latest_df.select(key), key, "left_anti"),
                        latest_df,
                    ]
                )
            )
    return removed_df


def apply_corrections(
    warehouse: Warehouse, feed: Feed, load_time: datetime
) -> DataFrame:
    """Upsert the latest delivery of an insert-only feed, write the changes to the change log, and return them.

    An updated row replaces all existing rows with its id, and only the parts containing those rows are rewritten.
    Malformed lines and null ids are quarantined. Raises ValueError for sales if the fact load is append-only.
    """
    if feed.table == SALES.table and is_fact_load_append_only(warehouse):
        raise ValueError(
            "sales cannot be corrected while facts are only appended: no correction would reach them"
        )
    table = warehouse.bronze(feed.table)
    quarantine = line_quarantine_table(warehouse, f"{feed.name}_corrections")
    deliveries = list_pending_deliveries(warehouse.landing, feed)[NEWEST]
    with scratch_scope(warehouse.spark):
        parsed_df = reject_null_ids(
            read_deliveries(warehouse.landing, feed, deliveries), feed
        )
        jobs = [
            lambda: change_log_table(warehouse, feed).log(
                detect_changes(parsed_df, table.read(), feed), table
            ),
            lambda: quarantine.replace_partitions(
                filter_rejected(parsed_df),
                [delivery.file_name for delivery in deliveries],
            ),
        ]
        changes, _ = run_in_parallel(warehouse.spark, jobs)
    if not changes.isEmpty():
        updated_ids = changes.filter("change_type = 'UPDATE'").select(feed.key)
        affected_parts = table.parts_holding(lambda df: filter_by_keys(df, updated_ids))
        unchanged_df = lookup_join(
            table.read_parts(affected_parts), updated_ids, feed.key, "left_anti"
        )
        corrected_df = changes.select(
            *feed.columns, timestamp_literal(load_time).alias("ingested_at")
        )
        table.replace_parts(affected_parts, unchanged_df.unionByName(corrected_df))
    return changes


def detect_changes(parsed_df: DataFrame, target_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the incoming rows that are new or differ from Bronze, using the last line for each id.

    'UPDATE' rows also include `changed_columns` and the previous values as `old_<column>`.
    """
    key, value_columns = feed.key, feed.columns[1:]
    lines = filter_well_formed(parsed_df).select("line_no", *feed.columns)
    current_df = get_latest_per_id(
        filter_by_keys(target_df, lines.select(key).distinct()), key
    )
    is_new = F.isnull("old")
    changed_columns = concat_matching_labels(
        {name: F.expr(f"{name} IS DISTINCT FROM old.{name}") for name in value_columns}
    )
    return (
        get_latest_per_id(lines, key, "line_no")
        .join(current_df.select(key, F.struct(value_columns).alias("old")), key, "left")
        .select(
            key,
            F.when(is_new, "INSERT").otherwise("UPDATE").alias("change_type"),
            *value_columns,
            F.when(~is_new, changed_columns).alias("changed_columns"),
            *[F.col(f"old.{name}").alias(f"old_{name}") for name in value_columns],
        )
        .filter("change_type = 'INSERT' OR changed_columns IS NOT NULL")
    )
