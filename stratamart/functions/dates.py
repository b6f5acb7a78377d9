"""Strict date parsing: input must match the expected format exactly and be a valid calendar date."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding, short fields, trailing times and year 0, so validate the format first.
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{2})-([0-9]{2})-(?!0000)([0-9]{4})\z"
_FILE_TIMESTAMP_PATTERN = (
    r"\A([0-9]{2})([0-9]{2})(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})\z"
)


def year_first_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, or return null if invalid."""
    return F.when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("date"))


def day_first_date(text: Column) -> Column:
    """Parse a dd-MM-yyyy date, or return null if invalid."""
    return F.when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def file_stamp(digits: Column) -> Column:
    """Parse a DDMMYYYYHHMMSS file timestamp, or return null if invalid."""
    iso_text = F.regexp_replace(digits, _FILE_TIMESTAMP_PATTERN, "$3-$2-$1 $4:$5:$6")
    return F.when(
        digits.rlike(_FILE_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal that is unaffected by time zone settings."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def reverse_time_sort_key(timestamp_col: Column | str) -> Column:
    """Return a sort key that is larger for earlier timestamps, to reverse their order within a struct."""
    return F.try_subtract(timestamp_literal(datetime.max), timestamp_col)


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def is_in_date_range(
    date_col: Column, start_date: date | Column, end_date: date | Column
) -> Column:
    """Check whether a date is within the inclusive range. Return false for a null date."""
    return date_col.between(start_date, end_date).eqNullSafe(True)
