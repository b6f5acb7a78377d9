"""Helpers for adding result columns to a DataFrame without reserving any column names."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all input columns into a `row` struct so that they cannot collide with temporary columns."""
    return df.select(F.struct("*").alias("row"), *alias_columns(**temp_cols))


def unpack_columns(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of `row` followed by `result_cols`, which replace any fields of the same name."""
    passthrough_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *result_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    temp_col = f"_{uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
