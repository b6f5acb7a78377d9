"""Pre-load checks on source deliveries."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, create_local_df, union_all
from stratamart.functions.dates import file_stamp, year_first_date
from stratamart.operators.lookup import materialize_if_large
from stratamart.schemas import DATE, TEXT, TIME, columns
from stratamart.sources.feeds import FEEDS, Delivery, Feed
from stratamart.sources.lines import (
    filter_data_lines,
    collect_file_names,
    filter_delivery_lines,
    parse_lines,
    filter_rejected,
    filter_well_formed,
)
from stratamart.storage.warehouse import LANDING_FOLDER


def find_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines from all deliveries that violate their feed's schema, with the rejection reason."""
    file_names = collect_file_names(lines_df)
    data_df = filter_data_lines(lines_df)
    return union_all(
        filter_rejected(
            parse_lines(
                filter_delivery_lines(data_df, feed.deliveries(file_names)), feed
            )
        )
        for feed in FEEDS
    )


def find_merge_conflicts(
    parsed_df: DataFrame, target_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the duplicate ids in a parsed delivery, flagging those that make its merge ambiguous."""
    grouped_by_variant = (
        filter_well_formed(parsed_df)
        .filter(F.isnotnull(feed.key))
        .groupBy(feed.columns)
    )
    duplicates_df = materialize_if_large(
        grouped_by_variant.agg(
            *alias_columns(lines=F.count("*"), first_line=F.min("line_no"))
        )
        .groupBy(feed.key)
        .agg(
            *alias_columns(
                line_count=F.sum("lines"),
                variant_count=F.count("*"),
                first_line_no=F.min("first_line"),
            )
        )
        .filter("line_count > 1")
    )
    target_counts_df = target_df.groupBy(feed.key).agg(
        F.count("*").alias("stored_rows")
    )
    # Duplicates are usually few. Spark then pushes this join below the aggregation and counts only matching rows.
    matched_counts_df = target_counts_df.join(duplicates_df, feed.key, "left_semi")
    return (
        duplicates_df.join(matched_counts_df, feed.key, "left")
        .fillna({"stored_rows": 0})
        .withColumnRenamed(feed.key, "natural_id")
        .withColumn("ambiguous", (F.col("stored_rows") > 0) & feed.updates)
        .select(F.lit(feed.name).alias("source_name"), "*")
    )


def compute_sales_control_totals(
    parsed_df: DataFrame, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Compute control totals for each sales delivery, to reconcile with those reported by the source.

    `resent_count` counts transactions already present in an earlier delivery. Lines are aggregated to one row per
    transaction and file before checking for resends.
    """
    is_valid = F.isnull("reason")
    txn_date = F.when(is_valid, year_first_date(F.col("txn_date")))
    transactions_df = parsed_df.groupBy(
        "file_ts", F.when(is_valid, F.col("transaction_id")).alias("id")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(is_valid).alias("good"),
        F.sum(F.when(is_valid, F.col("quantity"))).alias("quantity"),
        F.min(txn_date).alias("earliest"),
        F.max(txn_date).alias("latest"),
    )
    occurrence_no = F.row_number().over(Window.partitionBy("id").orderBy("file_ts"))
    totals_df = (
        transactions_df.withColumn("sending", occurrence_no)
        .groupBy("file_ts")
        .agg(
            F.sum("lines").alias("data_lines"),
            F.sum("good").alias("good_lines"),
            F.count("id").alias("transaction_count"),
            F.expr("count_if(id IS NOT NULL AND sending > 1)").alias("resent_count"),
            F.sum("quantity").alias("total_quantity"),
            F.min("earliest").alias("first_date"),
            F.max("latest").alias("last_date"),
        )
    )
    file_records = [
        {"file_name": delivery.file_name, "file_ts": delivery.stamp}
        for delivery in deliveries
    ]
    files_df = create_local_df(
        parsed_df.sparkSession, file_records, columns(file_name=TEXT, file_ts=TIME)
    )
    return (
        files_df.join(totals_df, "file_ts", "left")
        .select("file_name", *totals_df.columns)
        .fillna(0)
    )


def find_delivery_gaps(
    listing_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each date range in which a source has no non-empty delivery in the landing folder or archive."""

    def matches_feed(feed: Feed) -> Column:
        folder_pattern = f"{LANDING_FOLDER}|archive/sftp/{feed.name}"
        return F.col("file_path").rlike(
            rf"\A({folder_pattern})/{feed.prefix}_[0-9]{{14}}\.csv\z"
        )

    source_name = F.coalesce(*[F.when(matches_feed(feed), feed.name) for feed in FEEDS])
    file_ts = file_stamp(F.regexp_extract("file_path", r"([0-9]{14})\.csv\z", 1))
    delivered_df = (
        listing_df.filter("size_bytes > 0")
        .select(*alias_columns(source_name=source_name, day=file_ts.cast("date")))
        .filter(F.isnotnull("source_name") & F.col("day").between(first_day, last_day))
    )
    # Add sentinel dates just outside the period so that leading and trailing gaps are detected.
    sentinel_dates = (first_day - timedelta(days=1), last_day + timedelta(days=1))
    sentinel_rows = [
        {"source_name": feed.name, "day": day}
        for feed in FEEDS
        for day in sentinel_dates
    ]
    return (
        delivered_df.unionByName(
            create_local_df(
                listing_df.sparkSession,
                sentinel_rows,
                columns(source_name=TEXT, day=DATE),
            )
        )
        .distinct()
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("source_name").orderBy("day")),
        )
        .select(
            "source_name",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub("next_day", 1).alias("gap_end"),
            (F.datediff("next_day", "day") - 1).alias("missing_days"),
        )
        .filter("missing_days > 0")
    )
