"""Profiles of the Bronze tables: data quality issues that Silver must clean, and load anomalies."""

from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, create_local_df, union_all
from stratamart.functions.dates import (
    day_first_date,
    reverse_time_sort_key,
    is_in_date_range,
    year_first_date,
)
from stratamart.operators.cleansing import CLEANING_RULES
from stratamart.operators.latest import get_earliest_per_id, get_latest_per_id
from stratamart.operators.lookup import filter_by_keys, find_duplicate_ids
from stratamart.schemas import BOOLEAN, BRONZE, INT, TEXT, Tables, columns

# A day's baseline volume is the median for the same weekday over this many preceding weeks.
BASELINE_WEEKS = 5

_DECLARED_COLUMNS_SCHEMA = columns(
    column_no=INT, table_name=TEXT, column_name=TEXT, is_text=BOOLEAN
)


def profile_columns(bronze: Tables) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus blank and padded counts and max length for text.

    Each column is scanned once to compute its value counts, from which all metrics are derived.
    """
    fields = [(name, field) for name, schema in BRONZE.items() for field in schema]
    dfs_by_type = defaultdict(list)
    for column_no, (name, field) in enumerate(fields):
        values_df = bronze[name].selectExpr(
            f"{column_no} AS column_no", f"{field.name} AS value"
        )
        dfs_by_type[field.dataType].append(values_df)
    metrics_df = union_all(
        _compute_column_metrics(union_all(dfs)) for dfs in dfs_by_type.values()
    )

    # Columns of an empty table have no metrics but must still be reported.
    declared_columns = [
        {
            "column_no": column_no,
            "table_name": name,
            "column_name": field.name,
            "is_text": field.dataType == TEXT,
        }
        for column_no, (name, field) in enumerate(fields)
    ]
    text_count_cols = ["blank_count", "padded_count"]
    return (
        create_local_df(
            metrics_df.sparkSession, declared_columns, _DECLARED_COLUMNS_SCHEMA
        )
        .join(metrics_df, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", *text_count_cols])
        .withColumns(
            {name: F.when(F.col("is_text"), F.col(name)) for name in text_count_cols}
        )
        .drop("column_no", "is_text")
    )


def measure_cleansing_impact(bronze: Tables) -> DataFrame:
    """Count the values that cleansing changes or leaves empty per column, using the latest record for each id.

    A spike in changes indicates format drift in a source. Empty values pass the Silver gate's null checks.
    """

    def measure_table_impact(table_name: str) -> DataFrame:
        df, counts = bronze[table_name], {}
        for name, clean in CLEANING_RULES[table_name].items():
            changed_count = F.count_if(F.col(name) != clean(name))
            empty_count = F.count_if(F.trim(name) == "")
            counts[name] = F.struct(
                alias_columns(
                    value_count=F.count(name),
                    changed_values=changed_count,
                    empty_values=empty_count,
                )
            )
        return (
            get_latest_per_id(df, df.columns[0])
            .agg(*alias_columns(**counts))
            .unpivot([], list(counts), "column_name", "counts")
            .select(F.lit(table_name).alias("table_name"), "column_name", "counts.*")
        )

    return union_all(map(measure_table_impact, CLEANING_RULES))


def duplicate_ids(bronze: Tables) -> DataFrame:
    """Return each table's duplicate ids with their number of distinct row variants.

    `tied_latest` flags ids whose latest load has conflicting rows, so deduplication depends on the tie-breaker.
    """
    return union_all(_find_table_duplicates(name, bronze[name]) for name in BRONZE)


def normalize_dates(raw_sales: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Parse each sale's date as year-first or day-first, and report its format and whether it is in range."""
    trimmed = F.trim("txn_date")
    parsed_df = raw_sales.select(
        "transaction_id",
        *alias_columns(
            date_text=F.col("txn_date"),
            year_first=year_first_date(trimmed),
            day_first=day_first_date(trimmed),
        ),
    )
    date_form_sql = """CASE
        WHEN year_first IS NOT NULL THEN 'year_first'
        WHEN day_first IS NOT NULL THEN 'day_first'
        WHEN trim(date_text) != '' THEN 'invalid'
        ELSE 'missing'
    END AS date_form"""
    normalized_df = parsed_df.selectExpr(
        "transaction_id",
        "date_text",
        date_form_sql,
        "coalesce(year_first, day_first) AS txn_date",
    )
    return normalized_df.withColumn(
        "in_range", is_in_date_range(F.col("txn_date"), first_day, last_day)
    )


def compute_ingestion_lag(raw_sales: DataFrame) -> DataFrame:
    """Summarize each store's lag in days from sale to first ingestion into Bronze, with exact percentiles.

    Percentiles come from a histogram of whole days, so no task has to sort a large store's transactions.
    """
    first_seen_df = get_earliest_per_id(
        raw_sales.filter("ingested_at IS NOT NULL"), "transaction_id"
    )
    lag_days = F.datediff(
        F.col("ingested_at").cast("date"), year_first_date(F.col("txn_date"))
    )
    store_window = Window.partitionBy("store_id")
    histogram_df = (
        first_seen_df.groupBy("store_id", lag_days.alias("lag"))
        .agg(F.count("*").alias("sales"))
        .filter("lag IS NOT NULL")
        .withColumns(
            {
                "reached": F.sum("sales").over(store_window.orderBy("lag")),
                "in_all": F.sum("sales").over(store_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.expr(f"min(lag) FILTER (WHERE reached * 100 >= in_all * {percent})")

    return histogram_df.groupBy("store_id").agg(
        F.sum("sales").alias("transaction_count"),
        F.expr("sum(if(lag > 1, sales, 0))").alias("late_count"),
        F.expr("sum(if(lag < 0, sales, 0))").alias("early_count"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def detect_volume_anomalies(raw_sales: DataFrame) -> DataFrame:
    """Compare each store's daily load volume with its weekday baseline, including days with no rows."""
    loads_df = (
        raw_sales.filter("store_id IS NOT NULL AND ingested_at IS NOT NULL")
        .groupBy("store_id", F.expr("unix_date(date(ingested_at)) AS load_day"))
        .agg(F.count("*").alias("loaded"))
    )
    next_load_day = F.lead("load_day").over(
        Window.partitionBy("store_id").orderBy("load_day")
    )
    daily_counts_df = (
        loads_df.withColumn("quiet_until", next_load_day - 1)
        .withColumn(
            "quiet_until",
            F.coalesce("quiet_until", loads_df.agg(F.max("load_day")).scalar()),
        )
        .withColumn("day", F.expr("explode(sequence(load_day, quiet_until))"))
        .selectExpr(
            "store_id",
            "date_from_unix_date(day) AS load_date",
            "if(day = load_day, loaded, 0) AS row_count",
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("load_date")
    prior_counts = [
        F.lag("row_count", 7 * weeks).over(store_window)
        for weeks in range(1, BASELINE_WEEKS + 1)
    ]
    baseline_count = F.when(
        prior_counts[-1].isNotNull(),
        F.sort_array(F.array(*prior_counts))[BASELINE_WEEKS // 2],
    )
    status_sql = """CASE
        WHEN coalesce(usual_count, 0) = 0 THEN 'NO_BASELINE'
        WHEN row_count = 0 THEN 'MISSING'
        WHEN row_count * 2 < usual_count THEN 'LOW'
        WHEN row_count > usual_count * 2 THEN 'HIGH'
        ELSE 'OK'
    END"""
    return daily_counts_df.withColumn("usual_count", baseline_count).withColumn(
        "status", F.expr(status_sql)
    )


def _compute_column_metrics(values_df: DataFrame) -> DataFrame:
    """Aggregate (`column_no`, `value`) rows into profile metrics for each column."""
    metric_exprs = [
        "sum(copies) AS row_count",
        "sum(copies) FILTER (WHERE value IS NULL) AS null_count",
        "count(value) AS distinct_count",
    ]
    if values_df.schema["value"].dataType == TEXT:
        metric_exprs += [
            "sum(copies) FILTER (WHERE trim(value) = '') AS blank_count",
            "sum(copies) FILTER (WHERE trim(value) NOT IN ('', value)) AS padded_count",
            "max(length(value)) AS max_length",
        ]
    value_counts_df = values_df.groupBy("column_no", "value").agg(
        F.count("*").alias("copies")
    )
    return value_counts_df.groupBy("column_no").agg(*map(F.expr, metric_exprs))


def _find_table_duplicates(table_name: str, df: DataFrame) -> DataFrame:
    """Find duplicate ids from the id column alone, then compare full rows for those ids only."""
    key = df.columns[0]
    variants_df = (
        filter_by_keys(df, find_duplicate_ids(df, key))
        .groupBy(
            *alias_columns(
                natural_id=F.col(key),
                variant=F.struct(df.drop(key, "ingested_at").columns),
            )
        )
        .agg(
            *alias_columns(
                copies=F.count("*"),
                first_at=F.min("ingested_at"),
                last_at=F.max("ingested_at"),
            )
        )
        .withColumn("age", reverse_time_sort_key("last_at"))
    )
    # The latest load has a tie if and only if its max and min variants differ.
    max_latest_variant = F.expr("max(struct(last_at, variant)).variant")
    min_latest_variant = F.expr("min(struct(age IS NULL, age, variant)).variant")
    return variants_df.groupBy(F.lit(table_name).alias("table_name"), "natural_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("variant_count"),
        F.min("first_at").alias("first_ingested_at"),
        F.max("last_at").alias("last_ingested_at"),
        (max_latest_variant != min_latest_variant).alias("tied_latest"),
    )
