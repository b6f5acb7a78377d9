"""Point-in-time lookups over possibly overlapping date intervals, without a range join.

A range join compares each of a key's dates with each of its intervals, which is quadratic for a hot key. Instead,
the calendar is recursively bisected, as in a centered interval tree, and each interval is assigned to the level
where it first crosses a midpoint. A date before the midpoint is covered by exactly the intervals that start on or
before it, and a date after by those that end on or after it. Both are running maxima towards the midpoint. Each
interval therefore becomes two rows and each date one row per level in use, of which there are at most 22.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.frames import union_all
from stratamart.operators.lookup import lookup_join
from stratamart.operators.skew import HotKeyProfile

# Binary tree depth needed to cover every date in the years 1 to 9999.
_LEVELS = 22


def get_effective_values(
    dates: DataFrame, intervals: DataFrame, key: str, date_col: str, value: Column
) -> DataFrame:
    """Return one row per distinct non-null key and date, with the maximum `value` of its covering intervals as `in_force`.

    Intervals run from `start_date` to `end_date` inclusive; `in_force` is null if none covers the date.
    Rows are aggregated per key and date first, so window sizes are bounded by the number of calendar days.
    """
    differing_bits = _day_number("start_date").bitwiseXOR(_day_number("end_date"))
    endpoints = intervals.filter("start_date <= end_date").select(
        key,
        F.explode(F.array("start_date", "end_date")).alias(date_col),
        (F.length(F.bin(differing_bits)) - 1).alias("_filed_at"),
        value.alias("_value"),
    )
    events = (
        union_all([endpoints, dates.select(key, date_col)])
        .dropna(subset=[key, date_col])
        .groupBy(key, date_col, "_filed_at")
        .agg(F.max("_value").alias("_value"))
        .withColumn("_levels", F.collect_set("_filed_at").over(Window.partitionBy(key)))
        .withColumn(
            "_level",
            F.expr("explode_outer(if(_filed_at IS NULL, _levels, array(_filed_at)))"),
        )
        .withColumn("_number", _day_number(date_col))
        .withColumn("_half", F.expr("shiftright(_number, _level)"))
    )
    midpoint_window = Window.partitionBy(key, "_level", "_half").orderBy(
        F.expr("if(_half & 1 = 0, _number, -_number)")
    )
    return (
        events.withColumn("_best", F.max("_value").over(midpoint_window))
        .filter("_filed_at IS NULL")
        .groupBy(key, date_col)
        .agg(F.max("_best").alias("in_force"))
    )


def get_change_dates(intervals: DataFrame, key: str) -> DataFrame:
    """Return the dates on which a key's effective value can change, as `start_date`."""
    return intervals.selectExpr(
        key, "explode(array(start_date, date_add(end_date, 1))) AS start_date"
    )


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    date_col: str,
    keys_like: DataFrame | HotKeyProfile | None = None,
) -> DataFrame:
    """Add the `in_force` value of the key's latest change on or before each row's date, or null if there is none.

    `changes` has at most one row per key and `start_date`, so a timeline has at most one entry per day. Each row is
    joined to its key's timeline and binary searches it. This shuffles the rows at most once and, unlike a range
    join, never produces a row per change. `keys_like` is passed to `lookup_join`.
    """
    timeline = F.sort_array(F.collect_list(F.struct("start_date", "in_force"))).alias(
        "_timeline"
    )
    joined = lookup_join(
        df, changes.groupBy(key).agg(timeline), key, keys_like=keys_like
    ).withColumn("_at", F.lit(-1))
    for level in reversed(range(_LEVELS)):
        next_index = f"_at + {2**level}"
        joined = joined.withColumn(
            "_at",
            F.expr(
                f"if(get(_timeline, {next_index}).start_date <= {date_col}, {next_index}, _at)"
            ),
        )
    return joined.selectExpr(*df.columns, "get(_timeline, _at).in_force AS in_force")


def _day_number(date_col: str) -> Column:
    return F.datediff(date_col, F.lit(date.min.isoformat()))
