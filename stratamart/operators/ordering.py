"""Running totals and next-row lookups over a global ordering, without a single-partition window.

Rows are split into range partitions of roughly equal size, each processed independently. A summary with one row
per range, bounded by the number of shuffle partitions, propagates results across partition boundaries.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.storage.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33

_Values = pa.ChunkedArray


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition, counting only rows this expression is evaluated for."""
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must be unique."""
    partitioned = _with_range_offsets(_assign_range_partitions(df, order_by), F.lit(1))
    return partitioned.select(
        *df.columns, F.expr("_before + _place + 1").alias(output_col)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `value`, including the current row. `order_by` must be unique."""
    partitioned = _with_range_offsets(_assign_range_partitions(df, order_by), value)
    running_sum = F.sum(value).over(Window.partitionBy("_range").orderBy("_place"))
    return partitioned.select(
        *df.columns, (F.col("_before") + running_sum).alias(output_col)
    )


def with_next(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the next row's `value`, or null for the last row. `order_by` must be unique."""
    partitioned = _assign_range_partitions(df, order_by)
    first_values = partitioned.filter("_place = 0").select(
        "_range", value.alias("_beyond")
    )
    joined = _join_range_summary(partitioned, first_values, lambda values: values[1:])
    next_value = F.lead(value).over(Window.partitionBy("_range").orderBy("_place"))
    return joined.select(
        *df.columns, F.coalesce(next_value, "_beyond").alias(output_col)
    )


def with_next_in_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    skewed: bool,
) -> DataFrame:
    """Add the next `value` within each group, or null for its last row. `order_by` must be unique within a group.

    A window processes each group in a single task, so `skewed` data is globally sorted and range partitioned instead.
    """
    if not skewed:
        return df.withColumn(
            output_col,
            F.lead(value).over(Window.partitionBy(*group).orderBy(*order_by)),
        )
    group_key = F.struct(*group)
    lead_df = with_next(
        df,
        [*group, *order_by],
        F.struct(group_key.alias("group"), value.alias("value")),
        output_col,
    )
    return lead_df.withColumn(
        output_col,
        F.when(F.col(output_col)["group"] == group_key, F.col(output_col)["value"]),
    )


def _assign_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range partition the rows, adding the partition id `_range` and the zero-based row index `_place`.

    Spark resamples range boundaries on every action, so the result is materialized before it is reused.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_place": row_index_in_partition()}
        )
    )


def _with_range_offsets(partitioned: DataFrame, value: Column) -> DataFrame:
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("_before"))
    return _join_range_summary(
        partitioned, totals, lambda sums: pc.subtract(pc.cumulative_sum(sums), sums)
    )


def _join_range_summary(
    partitioned: DataFrame, summary: DataFrame, transform: Callable[[_Values], _Values]
) -> DataFrame:
    """Apply `transform` to the summary values in range order, then broadcast join the results on `_range`."""
    range_ids, values = summary.toArrow().sort_by("_range").columns
    transformed = transform(values)
    table = pa.table([range_ids[: len(transformed)], transformed], summary.columns)
    return partitioned.join(
        F.broadcast(partitioned.sparkSession.createDataFrame(table, summary.schema)),
        "_range",
        "left",
    )
