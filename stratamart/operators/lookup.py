"""Many-to-one joins that handle key skew on the large side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stratamart.frames import ColumnNames, name_list
from stratamart.operators.id_sets import estimate_bitmap_join_bytes, bitmap_join
from stratamart.operators.skew import HotKeyProfile, salted_join
from stratamart.sizes import (
    get_broadcast_threshold,
    fits_broadcast,
    has_small_inputs,
    get_max_input_bytes,
)
from stratamart.storage.scratch import materialize

# Spark compares the broadcast threshold with compressed file sizes. Rows expand by roughly this factor in memory.
MEMORY_PER_FILE_BYTE = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    how: str = "left",
    keys_like: DataFrame | HotKeyProfile | None = None,
) -> DataFrame:
    """Join to a lookup table with at most one row per key; `how` is left, inner, left_semi or left_anti.

    Spark broadcasts a lookup table that is within the session's broadcast threshold. Otherwise both sides are
    shuffled, and each hot key (such as a walk-in account, or null) is salted across as many tasks as it needs.
    Adaptive skew join handling alone does not cover lookup tables that come directly from an aggregation,
    as most here do.

    `keys_like` is a cheaper DataFrame with roughly the same key distribution as `df`, or a `HotKeyProfile` of
    one that is shared by several joins.
    """
    on = name_list(on)
    profile = df if keys_like is None else keys_like
    if not isinstance(profile, HotKeyProfile):
        profile = HotKeyProfile(profile, [on])
    if has_small_inputs(profile.rows) or fits_broadcast(lookup_df):
        return df.join(lookup_df, on, how)
    hot_keys = profile.hot(on)
    return (
        salted_join(df, lookup_df, on, how, hot_keys)
        if hot_keys
        else df.join(lookup_df, on, how)
    )


def lookup_join_by_id(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    profile: HotKeyProfile | None = None,
) -> DataFrame:
    """Run a `lookup_join` on a sequential id, avoiding a shuffle of `df` for much larger numeric lookup tables.

    Such a table is broadcast with `bitmap_join` if its packed size exceeds neither the in-memory size of a table
    at the broadcast threshold nor the input size of `df`.
    """
    profile = profile or HotKeyProfile(df, [key])
    value_fields = lookup_df.drop(key).schema
    has_bigint_keys = all((key, "bigint") in side.dtypes for side in (df, lookup_df))
    can_pack = (
        has_bigint_keys
        and how in ("left", "inner")
        and all(isinstance(field.dataType, NumericType) for field in value_fields)
    )
    if (
        can_pack
        and not has_small_inputs(profile.rows)
        and not fits_broadcast(lookup_df)
    ):
        max_bytes = min(
            MEMORY_PER_FILE_BYTE * get_broadcast_threshold(df.sparkSession),
            get_max_input_bytes(profile.rows),
        )
        if max_bytes > 0 and estimate_bitmap_join_bytes(lookup_df, key) <= max_bytes:
            return bitmap_join(df, lookup_df, key, how)
    return lookup_join(df, lookup_df, key, how, profile)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame if the optimizer estimates that it is too large to broadcast.

    The optimizer cannot tell how many rows a filter or aggregation returns. Materializing gives it the actual
    size, and if that is small enough to broadcast, the large side of a later join is not shuffled.
    """
    return df if has_small_inputs(df) or fits_broadcast(df) else materialize(df)


def filter_by_key_range(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Cheaply prefilter a large `df` to the key range of `other_df` before a join. Unmatched rows may remain.

    Ids increase over time, so the range of a recent batch lets a Parquet scan skip most historical data.
    """
    if has_small_inputs(df):
        return df
    # Collect the bounds as strings, since a date before the year 1000 cannot be passed to Spark as a Python object.
    bounds = other_df.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    return df.filter(
        F.col(key).between(
            *[F.lit(bound).cast(other_df.schema[key].dataType) for bound in bounds]
        )
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a large table to `keys_df` on all columns of `keys_df`, whose rows must be distinct."""
    return lookup_join(
        filter_by_key_range(df, keys_df, keys_df.columns[0]),
        keys_df,
        keys_df.columns,
        "left_semi",
    ).select(df.columns)


def find_unmatched_rows(
    df: DataFrame, other_df: DataFrame, on: ColumnNames
) -> DataFrame:
    """Return the rows of `df`, already deduplicated by key, that have no match in `other_df`. Null keys never match.

    This uses an outer join because the optimizer may push an anti join below the deduplicating aggregation.
    That would shuffle the unaggregated rows and recompute the aggregation for its other consumers.
    """
    existing_keys = (
        other_df.select(name_list(on)).distinct().withColumn("_present", F.lit(True))
    )
    return (
        df.join(existing_keys, on, "left").filter("_present IS NULL").select(df.columns)
    )


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null ids, materialized if large. Requires one shuffle of the id column only."""
    return materialize_if_large(
        df.filter(F.isnotnull(key)).groupBy(key).count().filter("count > 1").select(key)
    )
