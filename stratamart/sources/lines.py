"""Parse CSV lines using a feed's declared schema. Input DataFrames have `file_name`, `line_no` and `line_text`."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.csv_fields import field_value, split_fields
from stratamart.functions.numbers import parse_number
from stratamart.schemas import BIGINT, INT, TEXT, columns
from stratamart.sources.feeds import Delivery, Feed

REJECTED_LINES_SCHEMA = columns(
    file_name=TEXT, line_no=BIGINT, reason=TEXT, field_no=INT, line_text=TEXT
)


def collect_file_names(lines_df: DataFrame) -> list[str]:
    """Collect the distinct source file names in sorted order."""
    return sorted(
        row.file_name for row in lines_df.select("file_name").distinct().collect()
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header."""
    return lines_df.filter("line_no > 1 AND line_text != ''")


def filter_delivery_lines(
    lines_df: DataFrame, deliveries: Iterable[Delivery]
) -> DataFrame:
    return lines_df.filter(
        F.col("file_name").isin([delivery.file_name for delivery in deliveries])
    )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a `fields` column by applying `split_fields` to `line_text`."""
    return _with_columns_evaluated_once(
        lines_df, [split_fields(F.col("line_text")).alias("fields")]
    )


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns, parsed by position, and a rejection `reason` (null for well-formed lines).

    The reason is the first failed check: 'quoting', 'field_count' or 'bad_number'. For 'bad_number', `field_no`
    is the 1-based position of the first number that cannot be parsed or does not fit its column type.
    """
    raw_cols = {name: F.col(f"_text_{name}") for name in feed.columns}
    raw_exprs = [
        field_value(F.get("fields", index)).alias(f"_text_{name}")
        for index, name in enumerate(feed.columns)
    ]
    numeric_types = {
        field.name: field.dataType for field in feed.fields if field.dataType != TEXT
    }
    typed_exprs = [
        (
            parse_number(raw_cols[name], numeric_types[name])
            if name in numeric_types
            else raw_cols[name]
        ).alias(name)
        for name in feed.columns
    ]
    typed_df = _with_columns_evaluated_once(
        with_fields(lines_df).select("*", *raw_exprs), typed_exprs
    )

    has_all_fields = F.array_size("fields") == len(feed.columns)
    first_bad_field_no = F.coalesce(
        *[
            F.when(
                raw_cols[name].isNotNull() & F.isnull(name),
                feed.columns.index(name) + 1,
            )
            for name in numeric_types
        ]
    )
    reason = (
        F.when(F.isnull("fields"), "quoting")
        .when(~has_all_fields, "field_count")
        .when(F.isnotnull("field_no"), "bad_number")
    )
    return typed_df.withColumn(
        "field_no", F.when(has_all_fields, first_bad_field_no)
    ).select(*lines_df.columns, *feed.columns, reason.alias("reason"), "field_no")


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(REJECTED_LINES_SCHEMA.names)


def reject_null_ids(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Set `reason` to 'null_id' for otherwise valid lines whose key is null."""
    return parsed_df.withColumn(
        "reason", F.coalesce("reason", F.when(F.isnull(feed.key), "null_id"))
    )


def _with_columns_evaluated_once(df: DataFrame, expressions: list[Column]) -> DataFrame:
    """Add columns through a single-row generator so that each expression is evaluated only once.

    The optimizer inlines a plain projection's expressions into every filter that references them, which would
    repeat the splitting and regex matching for each line. A generator acts as an optimization barrier.
    """
    return df.select("*", F.inline(F.array(F.struct(*expressions))))
