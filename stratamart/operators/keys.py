"""Parallel surrogate key assignment for new rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.frames import union_all

NUM_KEY_BUCKETS = 2**14
KEY_BUCKET_COLUMN = "_lane"
# Foreign keys this close to the 64-bit limit are sentinels for "unknown"; generated keys never reach this range.
MIN_SENTINEL_KEY = 2**63 - 2**32


def get_max_key(key: str, table: DataFrame, *other_tables: DataFrame) -> Column:
    """Return the maximum key across all tables, or 0 if there is none, as a scalar subquery.

    `other_tables` are filtered to keys above the maximum in `table`, which lets a Parquet scan skip most of their data.
    """
    max_key = F.coalesce(F.max(key), F.lit(0))
    higher_keys = [
        df.select(key).filter(F.col(key) > table.agg(max_key).scalar())
        for df in other_tables
    ]
    return union_all([table.select(key), *higher_keys]).agg(max_key).scalar()


def get_max_dimension_key(key: str, dimension: DataFrame, facts: DataFrame) -> Column:
    """Return the maximum key present in a dimension or referenced by a fact, ignoring sentinel references.

    Including the facts prevents a new member from reusing an orphaned key and silently inheriting its facts.
    """
    return get_max_key(key, dimension, facts.filter(F.col(key) < MIN_SENTINEL_KEY))


def assign_surrogate_keys(
    df: DataFrame, natural_key: str | Column, surrogate_key: str, key_offset: Column
) -> DataFrame:
    """Assign unique surrogate keys greater than `key_offset` in a single pass. Natural keys must be unique.

    Rows are hashed into buckets, and bucket n allocates keys from n in steps of NUM_KEY_BUCKETS. Buckets are roughly
    balanced, so a large load leaves few gaps. Assignment is deterministic, so a retried task produces the same keys.
    """
    bucket = _key_bucket(natural_key)
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(
        surrogate_key, row_index * NUM_KEY_BUCKETS + bucket + 1
    ).withColumn(surrogate_key, F.col(surrogate_key) + key_offset)


def repartition_by_key_bucket(
    df: DataFrame, natural_key: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by key bucket and add KEY_BUCKET_COLUMN, so per-key operations and key assignment share a shuffle."""
    bucket = _key_bucket(natural_key)
    partitioned = (
        df.repartition(min(num_partitions, NUM_KEY_BUCKETS), bucket)
        if num_partitions
        else df.repartition(bucket)
    )
    return partitioned.withColumn(KEY_BUCKET_COLUMN, bucket)


def fill_missing_keys(
    df: DataFrame, natural_key: str, surrogate_key: str, key_offset: Column
) -> DataFrame:
    """Apply `assign_surrogate_keys` to the rows whose surrogate key is null.

    Only those rows are shuffled. No shuffle is needed after `repartition_by_key_bucket`.
    """
    is_new = F.isnull(surrogate_key)
    if KEY_BUCKET_COLUMN not in df.columns:
        return df.filter(~is_new).unionByName(
            assign_surrogate_keys(
                df.filter(is_new), natural_key, surrogate_key, key_offset
            )
        )
    running_window = (
        Window.partitionBy(KEY_BUCKET_COLUMN)
        .orderBy(natural_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    indexed = df.withColumn("_place", F.count_if(is_new).over(running_window) - 1)
    new_key = (
        F.col("_place") * NUM_KEY_BUCKETS + F.col(KEY_BUCKET_COLUMN) + 1 + key_offset
    )
    return indexed.withColumn(surrogate_key, F.coalesce(surrogate_key, new_key)).drop(
        KEY_BUCKET_COLUMN, "_place"
    )


def _key_bucket(natural_key: str | Column) -> Column:
    return F.pmod(F.xxhash64(natural_key), F.lit(NUM_KEY_BUCKETS))
