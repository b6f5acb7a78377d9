"""Strict number parsing and exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from stratamart.schemas import MONEY, MONEY_TOTAL

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse text as a number, or return null if it is invalid or overflows `data_type`.

    Surrounding spaces are allowed. Only decimal types accept a fraction, which is rounded half away from zero.
    """
    pattern = DECIMAL_PATTERN if isinstance(data_type, DecimalType) else INTEGER_PATTERN
    return F.when(text.rlike(rf"\A *{pattern} *\z"), text.try_cast(data_type))


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price. Return null if either is null or the result overflows MONEY."""
    return (quantity * unit_price).try_cast(MONEY)


def total(values: Column | str) -> Column:
    """Sum the non-null values, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_amounts(amounts: Column | str) -> Column:
    """Sum the non-null amounts as MONEY_TOTAL, defaulting to 0 if there are none."""
    return total(amounts).cast(MONEY_TOTAL)
