"""Summary reports computed from a warehouse's stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, get_row_counts, create_local_df, union_all
from stratamart.functions.dates import truncate_to_month
from stratamart.functions.numbers import sum_amounts, total
from stratamart.operators.star import has_null_dimension_key
from stratamart.plans.compaction import list_files_by_month
from stratamart.schemas import BIGINT, BRONZE, INT, STAR, TEXT, Tables, columns
from stratamart.storage.warehouse import LAYERS, Warehouse

INVENTORY_SCHEMA = columns(
    layer_name=TEXT, table_name=TEXT, column_count=INT, row_count=BIGINT
)


def catalog_tables(warehouse: Warehouse) -> dict[str, Tables]:
    """Return the declared tables in each layer's catalog namespace, resolved by unqualified name.

    A temporary view shadows tables of the same name in every namespace, so those are read by qualified name.
    """
    spark = warehouse.spark
    namespaces = warehouse.namespaces()
    tables_by_layer = {}
    for layer in (name.removeprefix(warehouse.namespace_prefix) for name in namespaces):
        with warehouse.using(layer):
            entries = spark.sql("SHOW TABLES").collect()
            temp_views = {entry.tableName for entry in entries if entry.isTemporary}
            tables_by_layer[layer] = {
                name: spark.table(f"{namespace}.{name}" if name in temp_views else name)
                for namespace, name, is_temporary in entries
                if not is_temporary and name in BRONZE | STAR
            }
    return tables_by_layer


def catalog_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each table in `catalog_tables`, with the table's row count."""

    def describe_table(layer: str, table_name: str, df: DataFrame) -> DataFrame:
        stack_args = [
            f"'{name}', {index + 1}, '{data_type}'"
            for index, (name, data_type) in enumerate(df.dtypes)
        ]
        return df.agg(F.count("*").alias("row_count")).selectExpr(
            f"'{layer}' AS layer_name",
            f"'{table_name}' AS table_name",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, column_no, data_type)",
            "row_count",
        )

    tables_by_layer = catalog_tables(warehouse)
    return union_all(
        describe_table(layer, *table)
        for layer in tables_by_layer
        for table in tables_by_layer[layer].items()
    )


def catalog_inventory(warehouse: Warehouse) -> DataFrame:
    """Return column and row counts for each table in `catalog_tables`. An empty namespace gets one row of nulls."""
    tables_by_layer = catalog_tables(warehouse)
    records = []
    for layer, tables in tables_by_layer.items():
        row_counts = get_row_counts(tables) if tables else {}
        table_stats = [
            {
                "table_name": name,
                "column_count": len(df.columns),
                "row_count": row_counts[name],
            }
            for name, df in tables.items()
        ]
        records += [{"layer_name": layer, **stats} for stats in table_stats or [{}]]
    return create_local_df(warehouse.spark, records, INVENTORY_SCHEMA)


def star_summary(star: Tables) -> DataFrame:
    """Return row and null counts per table, plus active customer rows, unresolved facts and the total sales amount."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        aggregations = alias_columns(
            table_name=F.lit(name),
            total_rows=F.count("*"),
            active_rows=_count_active_rows(df),
            null_cells=F.expr(
                " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
            ),
        )
        if name == "fact_sales":
            aggregations += alias_columns(
                unresolved_rows=F.count_if(has_null_dimension_key()),
                total_amount=sum_amounts("amount"),
            )
        return df.agg(*aggregations)

    return union_all(summarize_table(name, star[name]) for name in STAR)


def id_summary(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct ids and null ids in all twelve tables. Useful for detecting a delivery merged twice."""

    def summarize_table(layer: str, name: str, df: DataFrame) -> DataFrame:
        id_column = next(column for column in df.columns if column.endswith("_id"))
        return df.agg(
            F.lit(layer).alias("layer_name"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(id_column).alias("distinct_ids"),
            F.count_if(F.isnull(id_column)).alias("null_ids"),
            _count_active_rows(df).alias("active_rows"),
        )

    return union_all(
        summarize_table(layer, *table)
        for layer in LAYERS
        for table in warehouse.read_layer(layer).items()
    )


def month_summary(monthly_facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each month's fact counts before and after `changes` were applied, and whether it was rewritten."""
    combined = union_all(
        [
            monthly_facts.select("txn_month", "amount"),
            changes.select("txn_month", "change"),
        ]
    )
    monthly_metrics = combined.groupBy("txn_month").agg(
        F.expr("count_if(change IS NULL)").alias("rows_after"),
        F.expr("count_if(change = 'added')").alias("rows_added"),
        F.expr("count_if(change = 'removed')").alias("rows_removed"),
        sum_amounts("amount").alias("amount_after"),
    )
    return monthly_metrics.selectExpr(
        "txn_month",
        "rows_after - rows_added + rows_removed AS rows_before",
        *monthly_metrics.columns[1:],
        "rows_added + rows_removed > 0 AS rewritten",
    )


def compaction_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the compacted Bronze sales per load month, with file counts before and after compaction."""
    sales_metrics = after.groupBy(
        truncate_to_month("ingested_at").alias("load_month")
    ).agg(
        F.size(F.collect_set(F.col("ingested_at").cast("date"))).alias("load_dates"),
        *alias_columns(
            row_count=F.count("*"), transaction_count=F.count_distinct("transaction_id")
        ),
        total("quantity").alias("total_quantity"),
    )
    files_before = (
        list_files_by_month(before)
        .groupBy("load_month")
        .agg(F.count("*").alias("files_before"))
    )
    files_after = (
        list_files_by_month(after)
        .groupBy("load_month")
        .agg(*alias_columns(files_after=F.count("*"), bytes_after=F.sum("bytes")))
    )
    metrics = union_all([sales_metrics, files_before, files_after])
    return metrics.groupBy("load_month").agg(
        *[F.max(name).alias(name) for name in metrics.columns[1:]]
    )


def with_fact_counts(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `fact_rows`, the number of facts that reference each customer version."""
    counts = facts.groupBy("customer_sk").agg(F.count("*").alias("fact_rows"))
    return customers.join(counts, "customer_sk", "left").fillna({"fact_rows": 0})


def _count_active_rows(df: DataFrame) -> Column:
    return F.expr(
        "count_if(is_active = 1)" if "is_active" in df.columns else "bigint(NULL)"
    )
