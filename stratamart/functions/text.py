"""Text cleaning rules. Trimming removes only ASCII spaces; tabs and non-breaking spaces are preserved."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def proper_name(text: Column | str) -> Column:
    """Trim the text and convert each space-separated word to title case."""
    return F.initcap(F.trim(text))


def folded(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return F.lower(F.trim(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z, for matching identifiers."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the labels whose condition is true, in order and comma-separated, or null if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.nullif(F.concat_ws(",", *labels), F.lit(""))
