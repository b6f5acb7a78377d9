"""CSV field parsing with strict quoting rules.

Spark's CSV reader silently repairs malformed quotes and skips blank lines. Loads that must account for every
input line therefore read the files as text and split them with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes.
# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")),
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from `split_fields`. Return null if it is empty, whether quoted or not."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
