"""Header-based CSV parsing and schema inference for sources with schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from stratamart.frames import alias_columns
from stratamart.functions.csv_fields import field_value
from stratamart.functions.dates import year_first_date
from stratamart.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_number
from stratamart.functions.text import ascii_lower
from stratamart.operators.lookup import lookup_join, materialize_if_large
from stratamart.schemas import TEXT
from stratamart.sources.feeds import Feed
from stratamart.sources.lines import filter_data_lines, with_fields

# Inferred types from narrowest to widest. Each numeric type covers the range of the ones before it.
_TYPES = ["int", "bigint", "double", "date", "string"]


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits every value in that position.

    Lines are aggregated by file, field count and position before the join to the headers, so only the aggregates
    are shuffled.
    """
    values_df = (
        with_fields(filter_data_lines(lines_df))
        .select(
            "file_name", F.array_size("fields").alias("width"), F.posexplode("fields")
        )
        .withColumn("value", field_value(F.col("col")))
        .withColumn("kind", _narrowest_type(F.col("value")))
    )
    stats_df = values_df.groupBy("file_name", "width", "pos").agg(
        F.min("kind").alias("narrowest"),
        F.max("kind").alias("widest"),
        F.count("kind").alias("value_count"),
        F.count_if(F.isnull("kind")).alias("null_count"),
    )
    has_common_type = (F.col("widest") <= _TYPES.index("double")) | (
        F.col("narrowest") == F.col("widest")
    )
    schema_cols = alias_columns(
        field_no=F.col("pos") + 1,
        column_name=F.col("col"),
        inferred_type=F.when(has_common_type, F.get(F.lit(_TYPES), "widest")).otherwise(
            "string"
        ),
    )
    return (
        _parse_headers(lines_df)
        .select(
            "file_name", F.array_size("names").alias("width"), F.posexplode("names")
        )
        .join(stats_df, ["file_name", "width", "pos"], "left")
        .select("file_name", *schema_cols, "value_count", "null_count")
        .fillna(0)
    )


def read_by_header(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's columns by header name from every line whose field count matches its file's header.

    Matching ignores ASCII case and uses the first of any duplicate names. Missing columns and unparseable
    numbers become null. Values of all other columns are kept in `extra_fields` as `name=value;name=value`.
    """
    lower_names = F.transform("names", ascii_lower)
    positions = [
        F.array_position(lower_names, name).cast("int") - 1
        for name in feed.header.lower().split(",")
    ]
    headers_df = _parse_headers(lines_df).withColumn("known", F.array(*positions))
    headers_df = headers_df.withColumn(
        "others", F.expr("array_except(sequence(0, array_size(names) - 1), known)")
    )
    df = lookup_join(
        with_fields(filter_data_lines(lines_df)),
        materialize_if_large(headers_df),
        "file_name",
        "inner",
    )

    def parse_field(index: int, field: StructField) -> Column:
        text = field_value(F.get("fields", F.col("known")[index]))
        return (
            text if field.dataType == TEXT else parse_number(text, field.dataType)
        ).alias(field.name)

    def format_extra_field(index: Column) -> Column:
        return F.concat(
            F.coalesce(F.get("names", index), F.lit("")),
            F.lit("="),
            field_value(F.get("fields", index)),
        )

    return df.filter("array_size(fields) = array_size(names)").select(
        "file_name",
        "line_no",
        *[parse_field(index, field) for index, field in enumerate(feed.fields)],
        F.nullif(
            F.array_join(F.transform("others", format_extra_field), ";"), F.lit("")
        ).alias("extra_fields"),
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the column `names` of each file whose first line is non-empty and properly quoted."""
    return (
        with_fields(lines_df.filter("line_no = 1 AND line_text != ''"))
        .filter("fields IS NOT NULL")
        .select("file_name", F.transform("fields", field_value).alias("names"))
    )


def _narrowest_type(value: Column) -> Column:
    """Return the index in `_TYPES` of the narrowest type that fits the value, or null if the value is null."""
    number = value.try_cast("bigint")
    integer_type_index = (
        F.when(number.between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(number.isNotNull(), _TYPES.index("bigint"))
        .otherwise(_TYPES.index("double"))
    )
    return (
        F.when(value.rlike(rf"\A{INTEGER_PATTERN}\z"), integer_type_index)
        .when(value.rlike(rf"\A{DECIMAL_PATTERN}\z"), _TYPES.index("double"))
        .when(year_first_date(value).isNotNull(), _TYPES.index("date"))
        .when(value.isNotNull(), _TYPES.index("string"))
    )
