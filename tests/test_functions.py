"""Test the column expressions. The malformed lines, numbers and names are synthetic."""

import csv
import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratamart.functions.csv_fields import field_value, split_fields
from stratamart.functions.dates import day_first_date, file_stamp, year_first_date
from stratamart.functions.numbers import line_amount, parse_number
from stratamart.functions.text import folded, proper_name
from stratamart.schemas import BIGINT, INT, MONEY
from tests.support import create_df


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", expression(F.col("text"))).collect())


def fields(line):
    return F.transform(split_fields(line), field_value)


def parse_csv_brute_force(line):
    """Parse the line with Python's csv module. Return None if no mix of quoted and unquoted fields reproduces it."""
    values = next(csv.reader([line]), None) or [""]
    field_encodings = [
        ['"' + value.replace('"', '""') + '"'] + [value] * ('"' not in value)
        for value in values
    ]
    is_well_formed = any(
        ",".join(candidate) == line for candidate in itertools.product(*field_encodings)
    )
    return [value or None for value in values] if is_well_formed else None


def test_csv_parsing_matches_brute_force_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    assert evaluate_expression(spark, fields, lines) == {
        line: parse_csv_brute_force(line) for line in lines
    }


def test_long_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'a"",' * 200_000 + '"'
    assert evaluate_expression(spark, fields, [line])[line] == ["1", 'a",' * 200_000]


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            INT,
            {" 7 ": 7, "+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1e2", "\t1", "٣", "", "-"],
        ),
        (
            BIGINT,
            {str(2**63 - 1): 2**63 - 1, "0" * 50 + "1": 1},
            [str(2**63), "1\n", "1 1"],
        ),
        (
            MONEY,
            {
                "2.505": Decimal("2.51"),
                "-2.505": Decimal("-2.51"),
                "2.50" + "4" * 60: Decimal("2.50"),
            },
            ["99999999.995", ".5", "5.", "NaN", "1e2"],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, data_type, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert (
        evaluate_expression(spark, lambda text: parse_number(text, data_type), expected)
        == expected
    )


@pytest.mark.parametrize(
    "read, readable, unreadable",
    [
        (
            year_first_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-3-1", " 2023-03-01", "0000-01-01"],
        ),
        (
            day_first_date,
            {"01-03-2023": date(2023, 3, 1)},
            ["31-04-2023", "2023-03-01", "01/03/2023", None],
        ),
        (
            file_stamp,
            {"12032023023000": datetime(2023, 3, 12, 2, 30)},
            ["30022024000000", "01022024240000", "1"],
        ),
    ],
)
def test_dates_are_parsed_strictly(spark, read, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate_expression(spark, read, expected) == expected


def test_only_ascii_spaces_separate_words_and_are_trimmed(spark):
    names = {
        " o'NEIL  mary-ann ": "O'neil  Mary-ann",
        "\tbo B": "\tbo b",
        "éMILE ЖУК": "Émile Жук",
        " ": "",
    }
    assert evaluate_expression(spark, proper_name, names) == names
    assert evaluate_expression(spark, folded, [" A@Example.test\t"]) == {
        " A@Example.test\t": "a@example.test\t"
    }


def test_line_amount_is_null_on_overflow_or_null_quantity(spark):
    sales = [
        (3, Decimal("2.50")),
        (-1, Decimal("99999999.99")),
        (2, Decimal("50000000.00")),
        (None, Decimal(1)),
    ]
    df = create_df(spark, "quantity int, price decimal(10,2)", sales)
    amounts = [
        row[0] for row in df.select(line_amount(df.quantity, df.price)).collect()
    ]
    assert amounts == [Decimal("7.50"), Decimal("-99999999.99"), None, None]
