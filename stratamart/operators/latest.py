"""Deterministic deduplication to one complete row per key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import ColumnNames, name_list, alias_columns


def get_max_row_per_group(
    df: DataFrame, group: ColumnNames, order_by: ColumnNames, **aggregates: Column
) -> DataFrame:
    """Return each group's maximum row by `order_by`, breaking ties on the remaining columns in order, nulls lowest.

    The ordering is total, so the result does not depend on partitioning. Aggregating instead of using a window
    lets each task reduce a group to one row before the shuffle, however large the group is.
    `aggregates` are additional aggregations over the whole group. Null keys form their own group.
    """
    return _select_row_per_group(
        F.max, df, name_list(group), name_list(order_by), aggregates
    )


def get_latest_per_id(
    df: DataFrame, key: str, order_by: ColumnNames = "ingested_at", **aggregates: Column
) -> DataFrame:
    """Return the latest row for each id, by ingestion time by default. Rows with a null id are dropped."""
    return get_max_row_per_group(
        df.filter(F.isnotnull(key)), key, order_by, **aggregates
    )


def get_earliest_per_id(
    df: DataFrame, key: str, order_by: ColumnNames = "ingested_at"
) -> DataFrame:
    """Return the earliest row for each non-null id; the counterpart of `get_latest_per_id`."""
    return _select_row_per_group(
        F.min, df.filter(F.isnotnull(key)), [key], name_list(order_by), {}
    )


def row_sort_key(df: DataFrame, group: ColumnNames, order_by: ColumnNames) -> Column:
    """Build the struct used to compare rows within a group: `order_by`, then the remaining non-group columns."""
    group, order_by = name_list(group), name_list(order_by)
    return F.struct(
        order_by + [name for name in df.columns if name not in group + order_by]
    )


def _select_row_per_group(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    group: list[str],
    order_by: list[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    aggregated = df.groupBy(group).agg(
        *alias_columns(
            _winner=agg_func(row_sort_key(df, group, order_by)), **aggregates
        )
    )
    return aggregated.select(
        *[name if name in group else f"_winner.{name}" for name in df.columns],
        *aggregates,
    )
