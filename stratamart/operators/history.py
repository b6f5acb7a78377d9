"""SCD Type 2 dimensions: one row per version, with inclusive `start_date` and `end_date` and an `is_active` flag."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, union_all
from stratamart.operators.keys import assign_surrogate_keys
from stratamart.operators.lookup import lookup_join, find_unmatched_rows
from stratamart.operators.merge import get_prefilter_ids
from stratamart.schemas import OPEN_END_DATE, Dimension
from stratamart.sizes import fits_broadcast, has_small_inputs
from stratamart.storage.scratch import materialize
from stratamart.storage.table import COMPRESSION


@dataclass(frozen=True)
class Scd2Rules:
    """Rules that determine when a change creates a new version.

    tracked: the columns whose changes are recorded as history.
    nulls_differ: also count a transition to or from null as a change.
    refresh_in_place: update a version that stays active with the incoming values. Implies `replace_same_day`.
    replace_same_day: overwrite a version that changes on its start date. Expiring it would put its end date
        before its start date.
    """

    tracked: Sequence[str]
    nulls_differ: bool = False
    refresh_in_place: bool = False
    replace_same_day: bool = False

    def changed(self, old: Column, new: Column) -> Column:
        """Return whether any tracked field differs between two structs. The result is never null."""
        if self.nulls_differ:
            differences = [~old[name].eqNullSafe(new[name]) for name in self.tracked]
        else:
            differences = [
                (old[name] != new[name]).eqNullSafe(True) for name in self.tracked
            ]
        return reduce(operator.or_, differences)


def expire_changed_versions(
    versions: DataFrame, snapshot: DataFrame, key: str, rules: Scd2Rules, run_date: date
) -> DataFrame:
    """Return all versions, end-dating active ones that differ from the snapshot to the day before `run_date`."""
    attributes = [name for name in snapshot.columns if name != key]
    joined = lookup_join(
        versions, snapshot.select(key, F.struct(attributes).alias("_incoming")), key
    )
    is_matched = F.expr("is_active = 1 AND _incoming IS NOT NULL")
    expire = is_changed = is_matched & rules.changed(
        F.struct(*rules.tracked), F.col("_incoming")
    )
    updates = {}
    if rules.refresh_in_place or rules.replace_same_day:
        expire = is_changed & (F.col("start_date") < run_date)
        overwrite = (is_matched if rules.refresh_in_place else is_changed) & ~expire
        updates = {
            name: F.when(overwrite, F.col(f"_incoming.{name}")).otherwise(F.col(name))
            for name in attributes
        }
    updates["end_date"] = F.when(expire, run_date - timedelta(days=1)).otherwise(
        F.col("end_date")
    )
    updates["is_active"] = F.when(expire, 0).otherwise(F.col("is_active"))
    return joined.withColumns(updates).select(versions.columns)


def merge_scd2(
    versions: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    rules: Scd2Rules,
    run_date: date,
    key_offset: Column,
) -> DataFrame:
    """Apply a daily load: expire changed versions, then insert a new version for every id without an active one.

    `snapshot` has one row per id. Both steps produce a single result, so readers never see an id between versions. A
    large history is first compared with the snapshot once, so that only ids that may have changed are processed.
    """
    key, untouched = dimension.natural_key, []
    is_small = has_small_inputs(versions) and has_small_inputs(snapshot)
    if not is_small and not versions.isEmpty():
        snapshot = materialize(
            _drop_unchanged_rows(snapshot, versions, key, rules),
            compression=COMPRESSION,
        )
        if changed_ids := get_prefilter_ids(versions, snapshot, key):
            versions, untouched = changed_ids.narrow(versions), [
                changed_ids.remove_from(versions)
            ]
    existing = expire_changed_versions(versions, snapshot, key, rules, run_date)
    if untouched and not fits_broadcast(snapshot):
        # These versions are read twice below. Materialize them to avoid shuffling both sides of the join twice.
        existing = materialize(existing, compression=COMPRESSION)
    unmatched = find_unmatched_rows(snapshot, existing.filter("is_active = 1"), key)
    new_versions = assign_surrogate_keys(
        unmatched, key, dimension.surrogate_key, key_offset
    )
    return union_all(
        [existing, *untouched, new_versions.withColumns(open_version_columns(run_date))]
    )


def open_version_columns(start_date: date) -> dict[str, Column]:
    """Return the validity columns for an active version that begins on `start_date`."""
    return {
        "start_date": F.lit(start_date),
        "end_date": F.lit(OPEN_END_DATE),
        "is_active": F.lit(1),
    }


def is_first_or_changed(key: str, order_by: str, value_cols: Sequence[str]) -> Column:
    """Return whether a row is the first for its key or differs from the previous row, using null-safe equality.

    Deduplicate to one row per key and day (or load) first, so that the number of days bounds the window size.
    """
    current = F.struct(*value_cols)
    return (
        ~F.lag(current)
        .over(Window.partitionBy(key).orderBy(order_by))
        .eqNullSafe(current)
    )


def with_end_dates(versions: DataFrame, key: str) -> DataFrame:
    """End each version the day before the next one for its key starts, leaving the latest open-ended and active."""
    next_start = F.lead("start_date").over(
        Window.partitionBy(key).orderBy("start_date")
    )
    return versions.withColumns(
        {
            "end_date": F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END_DATE)),
            "is_active": next_start.isNull().cast("int"),
        }
    )


def replay_versions(daily_rows: DataFrame, key: str, rules: Scd2Rules) -> DataFrame:
    """Rebuild the versions that daily loads would have created, given one row per key and `start_date`.

    Each row is compared with the version active at the time rather than with the previous day. The two can differ when
    null transitions are ignored, so this requires a fold over each key's rows, which is bounded by the number of
    days. Adds `version_no`, `end_date` and `is_active`.
    """
    record = F.struct(
        "start_date",
        *[name for name in daily_rows.columns if name not in (key, "start_date")],
    )

    def append_if_changed(acc: Column, candidate: Column) -> Column:
        is_changed = rules.changed(F.element_at(acc, -1), candidate)
        return F.when(is_changed, F.concat(acc, F.array(candidate))).otherwise(acc)

    # A row that repeats the previous one can never start a version. Dropping these keeps the collected arrays short.
    candidates = daily_rows.withColumn(
        "_new", is_first_or_changed(key, "start_date", rules.tracked)
    ).filter("_new")
    timelines = candidates.groupBy(key).agg(
        F.sort_array(F.collect_list(record)).alias("_days")
    )
    version_array = F.aggregate("_days", F.slice("_days", 1, 1), append_if_changed)
    versions = timelines.select(key, F.posexplode(version_array)).selectExpr(
        key, "pos + 1 AS version_no", "col.*"
    )
    return with_end_dates(versions, key)


def _drop_unchanged_rows(
    snapshot: DataFrame, versions: DataFrame, key: str, rules: Scd2Rules
) -> DataFrame:
    """Drop snapshot rows that match their id's only active version on every column relevant to the rules."""
    values = F.struct(
        *(snapshot.drop(key).columns if rules.refresh_in_place else rules.tracked)
    )
    active = (
        versions.filter("is_active = 1")
        .groupBy(key)
        .agg(*alias_columns(_versions=F.count("*"), _values=F.max(values)))
    )
    is_unchanged = F.col("_versions").eqNullSafe(1) & F.col("_values").eqNullSafe(
        values
    )
    return (
        snapshot.join(active, key, "left")
        .filter(~is_unchanged)
        .select(snapshot.columns)
    )
