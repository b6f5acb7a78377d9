"""Reconcile every line of the latest deliveries against Gold to identify missing or mismatched values."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, union_all
from stratamart.functions.text import concat_matching_labels
from stratamart.operators.cleansing import apply_cleaning_rules
from stratamart.operators.id_sets import IdSet
from stratamart.operators.latest import get_max_row_per_group
from stratamart.operators.lookup import filter_by_key_range, lookup_join
from stratamart.operators.star import with_natural_keys, with_sale_dates
from stratamart.plans.bronze import NEWEST, read_selected_deliveries
from stratamart.schemas import BRONZE_TO_STAR_TABLE, Tables
from stratamart.session import run_in_parallel
from stratamart.sources.feeds import CUSTOMERS, FEEDS, SALES, Feed
from stratamart.sources.landing import list_pending_deliveries
from stratamart.storage.scratch import materialize, scratch_scope, get_shared_folder
from stratamart.storage.table import Table
from stratamart.storage.warehouse import Warehouse


def validation_findings_table(warehouse: Warehouse) -> Table:
    """Return the table of lines that did not match Gold in each file's most recent validation."""
    return warehouse.table("control/validation_findings", partition_by="file_name")


def validate_deliveries(
    warehouse: Warehouse, day_first_dates: bool = False
) -> DataFrame:
    """Return `validate_lines` results for each feed's latest delivery, and record the findings. No data is loaded."""
    gold = warehouse.read_layer("gold")
    archives = {feed: warehouse.landing_archive(feed.name) for feed in FEEDS}
    latest_files = {
        feed: sorted(
            list_pending_deliveries(warehouse.landing, feed)
            + list_pending_deliveries(archive, feed)
        )[NEWEST]
        for feed, archive in archives.items()
    }

    def validate_feed(feed: Feed) -> DataFrame:
        return validate_lines(
            read_selected_deliveries(warehouse, feed, latest_files[feed]),
            feed,
            gold,
            day_first_dates,
        )

    with scratch_scope(warehouse.spark):
        feed_results = run_in_parallel(
            warehouse.spark, [partial(validate_feed, feed) for feed in FEEDS]
        )
        results = materialize(
            union_all(feed_results), get_shared_folder(warehouse.spark)
        )
    file_names = [file.file_name for files in latest_files.values() for file in files]
    validation_findings_table(warehouse).replace_partitions(
        results.filter("verdict != 'equal'"), file_names
    )
    return results


def validate_lines(
    parsed: DataFrame, feed: Feed, star: Tables, day_first_dates: bool = False
) -> DataFrame:
    """Apply Silver's cleaning to each parsed line and compare it with the star schema row for its `natural_id`.

    The `verdict` is the first match among 'malformed', 'null_id', 'missing', 'differs' and 'equal'. For 'differs',
    `differing_columns` lists the mismatched columns.
    """
    compare_columns = [name for name in feed.columns[1:] if name != "last_updated"]
    # A single old id can widen a delivery's key range to the full history, so also filter by id membership.
    target = IdSet(parsed, feed.key).narrow(
        filter_by_key_range(star[BRONZE_TO_STAR_TABLE[feed.table]], parsed, feed.key)
    )
    if feed.table == SALES.table:
        source = with_sale_dates(parsed, day_first_dates)
        target = with_natural_keys(target, star)
    else:
        source = apply_cleaning_rules(parsed, feed.table)
    if feed.table == CUSTOMERS.table:
        target = target.filter("is_active = 1")
    surrogate_key = star[BRONZE_TO_STAR_TABLE[feed.table]].columns[0]
    target_lookup = get_max_row_per_group(
        target.select(
            feed.key, surrogate_key, F.struct(compare_columns).alias("shown")
        ),
        feed.key,
        [],
    )
    mismatches = concat_matching_labels(
        {
            name: F.expr(f"{name} IS DISTINCT FROM shown.{name}")
            for name in compare_columns
        }
    )
    verdict = (
        F.when(F.isnotnull("reason"), "malformed")
        .when(F.isnull(feed.key), "null_id")
        .when(F.isnull("shown"), "missing")
        .when(F.isnotnull(mismatches), "differs")
        .otherwise("equal")
    )
    return lookup_join(source, target_lookup, feed.key).select(
        "file_name",
        "line_no",
        *alias_columns(
            natural_id=F.when(F.isnull("reason"), F.col(feed.key)),
            verdict=verdict,
            differing_columns=F.when(verdict == "differs", mismatches),
        ),
    )
