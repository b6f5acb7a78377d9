"""MERGE operations and snapshot diffs for plain tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, union_all
from stratamart.operators.id_sets import IdSet
from stratamart.operators.keys import assign_surrogate_keys
from stratamart.operators.latest import get_latest_per_id
from stratamart.operators.lookup import (
    lookup_join,
    materialize_if_large,
    find_unmatched_rows,
)
from stratamart.schemas import BIGINT, Dimension
from stratamart.sizes import fits_broadcast, has_small_inputs

INSERT = "insert"
UPDATE = "update"
AMBIGUOUS = "ambiguous"
IGNORE = "ignore"


def update_matches(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite the columns present in `updates`, even with nulls, in every target row with a matching key.

    `updates` has at most one row per key. Unmatched rows are not shuffled as long as the updated ids can be broadcast.
    """
    update_cols = [name for name in updates.columns if name != key]
    new_values = updates.select(key, F.struct(update_cols).alias("_update"))
    if not fits_broadcast(new_values) and (
        updated_ids := get_prefilter_ids(target, updates, key)
    ):
        joined = union_all(
            [
                lookup_join(updated_ids.narrow(target), new_values, key),
                updated_ids.remove_from(target),
            ]
        )
    else:
        joined = lookup_join(target, new_values, key)
    update_exprs = {
        name: F.expr(f"if(_update IS NULL, {name}, _update.{name})")
        for name in update_cols
    }
    return joined.withColumns(update_exprs).select(target.columns)


def upsert_with_keys(
    target: DataFrame, source: DataFrame, dimension: Dimension, key_offset: Column
) -> DataFrame:
    """Upsert into a dimension, preserving existing surrogate keys and assigning new ones to inserted rows.

    This is an SCD Type 1 load. `source` has one row per natural key and no surrogate key.
    """
    key = dimension.natural_key
    inserts = assign_surrogate_keys(
        find_unmatched_rows(source, target, key),
        key,
        dimension.surrogate_key,
        key_offset,
    )
    return update_matches(target, source, key).unionByName(inserts)


def join_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Full outer join two snapshots of a table. Rows with new ids cannot match, so they skip the shuffle if possible."""
    if existing_ids := get_prefilter_ids(after, before, key):
        return union_all(
            [
                before.join(existing_ids.narrow(after), key, "full"),
                existing_ids.remove_from(after),
            ]
        )
    return before.join(after, key, "full")


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the rows found in only one snapshot, with `change` set to 'removed' or 'added'. `key` must be unique."""
    content = F.struct(after.drop(key).columns)
    return (
        join_snapshots(
            before.select(key, content.alias("removed")),
            after.select(key, content.alias("added")),
            key,
        )
        .filter("removed IS DISTINCT FROM added")
        .unpivot(key, ["removed", "added"], "change", "content")
        .filter("content IS NOT NULL")
        .select(key, "content.*", "change")
    )


def plan_merge(
    target: DataFrame, source: DataFrame, key: str, batches: int, update: bool
) -> DataFrame:
    """Determine each source row's merge action, as if `batch_no` 1 to `batches` were merged sequentially.

    Adds `action` and `matched_rows`, the number of target rows with the key when the row's batch is merged:

    - INSERT if the key is null or unmatched, even if it is duplicated in the batch;
    - IGNORE if it matches and `update` is false;
    - UPDATE if it matches and is unique in the batch;
    - AMBIGUOUS if it matches and is duplicated in the batch, since no row takes precedence.

    A key's row count is fixed by the first batch that contains it, treating the target as batch 0, so a single
    count per key and batch is enough to replay all batches. If few keys recur across batches, the source rows are
    not shuffled. Keys found only in the target are not shuffled as long as the source ids can be broadcast.
    """
    if source_ids := get_prefilter_ids(target, source, key):
        target = source_ids.narrow(target)
    keys = source.select(key, "batch_no").unionByName(
        target.selectExpr(key, "0 AS batch_no")
    )
    batch_counts_sql = ", ".join(
        f"count_if(batch_no = {batch_no})" for batch_no in range(batches + 1)
    )
    recurring_keys = (
        keys.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            *alias_columns(
                _rows=F.expr(f"array({batch_counts_sql})"),
                _first=F.min("batch_no"),
                _last=F.max("batch_no"),
            )
        )
        .filter("_first < _last")
    )
    is_matched = F.expr("batch_no > _first")
    matched_action = (
        F.when(F.expr("_rows[batch_no] = 1"), UPDATE).otherwise(AMBIGUOUS)
        if update
        else F.lit(IGNORE)
    )
    return lookup_join(source, materialize_if_large(recurring_keys), key).select(
        *source.columns,
        F.when(is_matched, matched_action).otherwise(INSERT).alias("action"),
        F.when(is_matched, F.expr("_rows[_first]")).otherwise(0).alias("matched_rows"),
    )


def ignore_stale_updates(
    plan: DataFrame, target: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Change a planned UPDATE to IGNORE if the target has a row with the same key and a later `time_col`."""
    joined = lookup_join(
        plan, target.groupBy(key).agg(F.max(time_col).alias("_stored_time")), key
    )
    is_stale = (F.col("action") == UPDATE) & (F.col("_stored_time") > F.col(time_col))
    return joined.withColumn(
        "action", F.when(is_stale, IGNORE).otherwise(F.col("action"))
    ).select(plan.columns)


def get_planned_inserts(target: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the INSERT rows of a plan from `plan_merge`. Appending them completes an insert-only merge."""
    return plan.filter(F.col("action") == INSERT).select(target.columns)


def apply_merge(target: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    """Apply a plan from `plan_merge` to the target. If a key has several updates, the latest batch takes precedence."""
    updates = get_latest_per_id(
        plan.filter(F.col("action") == UPDATE).select("batch_no", *target.columns),
        key,
        "batch_no",
    )
    return update_matches(
        target.unionByName(get_planned_inserts(target, plan)),
        updates.drop("batch_no"),
        key,
    )


def get_prefilter_ids(df: DataFrame, other_df: DataFrame, key: str) -> IdSet | None:
    """Return the ids of `other_df` if `df` is large and can be filtered by them without a shuffle, otherwise None."""
    if has_small_inputs(df) or any(
        side.schema[key].dataType != BIGINT for side in (df, other_df)
    ):
        return None
    ids = IdSet(other_df, key)
    return ids if ids.is_small else None
