"""Shared test helpers."""

import subprocess
import sys
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratamart import Warehouse
from stratamart.frames import create_local_df
from stratamart.queries.sandbox import get_target_table
from stratamart.sources.extract import EXTRACT_SCHEMAS
from stratamart.sources.feeds import Feed
from stratamart.storage.location import Location

# Disable auto-broadcast and partition coalescing so small tables exercise the same code paths as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, value)
    return session


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. The schema is a DDL string or a warehouse table name."""
    struct_type = EXTRACT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return create_local_df(
        spark,
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type,
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count occurrences of each row for order-independent comparison, optionally selecting DataFrame columns first."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or rows.columns)).collect()
    return Counter(map(tuple, rows))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows output by its Parquet scans after data skipping."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""

    def collect_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return node_counts + [
            count
            for index in range(node.children().size())
            for count in collect_counts(node.children().apply(index))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


def assert_loads_without_package(task_code: object) -> None:
    """Assert that the object can be unpickled on a Python worker without this package installed."""
    script = "import pickle, sys; sys.modules['stratamart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task_code), check=True
    )


def overwrite_tables(warehouse: Warehouse, **tables: list[tuple]) -> None:
    """Overwrite the named Bronze or Silver tables with the given rows."""
    for name, rows in tables.items():
        get_target_table(warehouse, name).replace(
            create_df(warehouse.spark, name, rows).coalesce(2)
        )


def local_path(location: Location) -> Path:
    return Path(location.uri.removeprefix("file:"))


def write_landing_file(
    warehouse: Warehouse, feed: Feed, timestamp: datetime, *lines: str
) -> str:
    """Write the feed's header and the given lines to a CSV file in the landing directory and return its name."""
    name = f"{feed.prefix}_{timestamp:%d%m%Y%H%M%S}.csv"
    (warehouse.landing / name).write_once(
        "".join(f"{line}\n" for line in (feed.header, *lines))
    )
    return name


def create_extract_database(extract_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each extract table."""
    connection = duckdb.connect()
    for name in EXTRACT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{extract_dir}/{name}.parquet'")
    return connection
