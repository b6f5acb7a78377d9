"""Helpers for building DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnNames = str | Sequence[str]


def name_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword name."""
    return [expression.alias(name) for name, expression in expressions.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_row_counts(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single query. Stored tables are counted without reading any columns."""
    return dict(
        union_all(
            df.agg(F.lit(name).alias("name"), F.count("*")) for name, df in dfs.items()
        ).collect()
    )


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a local relation from a few control records, without needing a Spark job or a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding the JVM call per element that `lit` would make."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
