"""DataFrame size estimates, used to choose between a broadcast and a shuffle.

These are the plan statistics that `explain("cost")` prints. They derive from file sizes and trigger no Spark job.
"""

import re

from pyspark.sql import DataFrame, SparkSession

# This much compressed Parquet expands to at most a few hundred megabytes, which a task can sort without spilling.
SORTED_BYTES_PER_TASK = 8 * 1024**2

_UNKNOWN_SIZE = 2**63 - 1
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= get_broadcast_threshold(rows.sparkSession)
    )


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether every input is small enough to broadcast, making large-data optimizations unnecessary."""
    return get_max_input_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def get_max_input_bytes(rows: DataFrame) -> int:
    """Return the estimated size in bytes of the largest input in the DataFrame's analyzed plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Estimate the number of partitions needed to sort the DataFrame in memory.

    Return None if the default parallelism is sufficient or the input size is unknown.
    """
    input_bytes = get_max_input_bytes(rows)
    num_partitions = (
        0 if input_bytes >= _UNKNOWN_SIZE else input_bytes // SORTED_BYTES_PER_TASK
    )
    return (
        num_partitions
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )
