"""Test extract generators. All names, addresses and malformed lines are synthetic.

Values are sampled from small pools so that nulls, ties, duplicates and boundary values often occur together.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stratamart.schemas import OPEN_END_DATE
from stratamart.sources.extract import EXTRACT_SCHEMAS
from stratamart.sources.feeds import FEEDS

IDS = [-3, 0, 1, 2, 3, 4, 5, 6, 2**40]
NAMES = [
    None,
    "",
    "  ",
    "ann  LEE",
    " Ann Lee ",
    "o'NEIL mary-ann",
    "\tbo\u00a0b",
    "ÉMILE жук",
    "Walk-in Customer",
]
EMAILS = [
    None,
    "",
    "none",
    " A@Example.test",
    "a@example.test ",
    "b@example.test",
    "😀@example.test",
]
PLACES = [
    None,
    "",
    " ",
    "Oakby",
    "Oakby",
    " Oakby ",
    "OAKBY",
    'Elm, "Old"',
    "back\\",
    "ｚ",
    "😀",
]
PRICES = [
    None,
    *map(
        Decimal,
        [
            "0.00",
            "0.01",
            "2.50",
            "2.50",
            "2.51",
            "-4.00",
            "99999999.99",
            "-99999999.99",
        ],
    ),
]
AMOUNTS = [*PRICES, *map(Decimal, ["5.00", "5.01", "5.02", "7.50"])]
QUANTITIES = [None, 0, -1, 1, 1, 2, 2, 3, 2**31 - 1, -(2**31)]
DAYS = [
    *map(
        date.fromisoformat,
        [
            "2019-12-31",
            "2020-01-01",
            "2022-03-01",
            "2022-09-30",
            "2022-12-31",
            "2023-01-01",
        ],
    ),
    *map(
        date.fromisoformat,
        [
            "2023-02-22",
            "2023-02-28",
            "2023-03-01",
            "2024-01-31",
            "2024-02-01",
            "2024-02-02",
        ],
    ),
]
EXTREME_DATES = [date.min, date(1582, 10, 10), OPEN_END_DATE]
DATE_STRINGS = [
    *[
        None,
        "",
        " ",
        " 2023-03-01",
        "2023-03-01 ",
        "2023-3-1",
        "2023-02-29",
        "0000-01-01",
        "2023-03-01T00",
    ],
    *[
        "01-03-2023",
        "31-02-2023",
        "01-01-0000",
        "２０２３-03-01",
        *[day.isoformat() for day in DAYS + EXTREME_DATES],
    ],
]
# The first timestamp falls in a DST gap in America/New_York, the test session's time zone.
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    None,
    datetime(2023, 3, 12, 3, 15),
    datetime(2023, 3, 12, 23, 59, 59, 999999),
    *[
        datetime(2023, 1, 29) + timedelta(days=days)
        for days in (0, 7, 8, 14, 21, 28, 31, 35)
    ],
]
FILE_TIMESTAMPS = [
    "12032023023000",
    "12032023031500",
    "31012024235959",
    "01022024000000",
    "30022024000000",
    "01022024240000",
]
NUMBER_FIELDS = [
    "",
    '""',
    " 2 ",
    "+3",
    '"4"',
    "007",
    "-0",
    "1.5",
    "1e2",
    "\t1",
    "٣",
    " ",
    "2147483648",
    "9" * 19,
]
PRICE_FIELDS = [
    "2.5",
    "2.505",
    "-2.505",
    "0.004",
    "99999999.994",
    "99999999.995",
    ".5",
    "5.",
    "",
    "NaN",
]
TEXT_FIELDS = [
    "",
    '""',
    " ",
    " ann  LEE",
    "Oakby",
    '"Elm, ""Old"""',
    "back\\",
    '"back\\"',
    "NULL",
    "#1",
    "a\rb",
]


def write_extract(folder: Path, **tables: list[tuple]) -> str:
    """Write the rows as a Parquet extract. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in EXTRACT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all tables, with no constraints except unique surrogate keys, paths and line numbers."""
    rng = random.Random(seed)

    def generate_rows(count: int, *pools: list) -> list[tuple]:
        return [tuple(map(rng.choice, pools)) for _ in range(count)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 4)

    def add_surrogate_keys(rows: list[tuple]) -> list[tuple]:
        return [(2 * index - 3, *row) for index, row in enumerate(rows)]

    def build_foreign_key_pool(table: list[tuple]) -> list[int | None]:
        return [None, 2, table[-1][0] + 1, *[row[0] for row in table]]

    raw_ids = [None, *IDS[2:], *range(7, 14)]
    transaction_ids = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-2, 45),
        *range(60, 70),
        *range(126, 131),
    ]
    validity_date_pools = [
        DAYS + EXTREME_DATES,
        DAYS + EXTREME_DATES + [OPEN_END_DATE] * 5,
    ]
    customers = add_surrogate_keys(
        generate_rows(
            24,
            IDS,
            NAMES,
            EMAILS,
            PLACES[:6],
            PLACES[2:5],
            *validity_date_pools,
            [0, 0, 1, 1, 2],
        )
    )
    products = add_surrogate_keys(generate_rows(8, IDS, NAMES, PLACES, PRICES, DAYS))
    stores = add_surrogate_keys(generate_rows(5, IDS, NAMES, PLACES))
    visits = generate_rows(
        50,
        build_foreign_key_pool(customers),
        build_foreign_key_pool(stores),
        [None, *DAYS, *EXTREME_DATES],
    )
    facts = [
        (transaction, customer, product, store, quantity, amount, day)
        for customer, store, day in visits
        for transaction, product, quantity, amount in generate_rows(
            4, range(30, 400), build_foreign_key_pool(products), QUANTITIES, AMOUNTS
        )
    ]
    lines = _generate_landing_lines(rng)
    return {
        "raw_customers": add_duplicates(
            generate_rows(
                60, raw_ids, NAMES, EMAILS, PLACES, PLACES, DATE_STRINGS, TIMESTAMPS
            )
        ),
        "raw_products": add_duplicates(
            generate_rows(50, raw_ids, NAMES, PLACES, PRICES, TIMESTAMPS)
        ),
        "raw_stores": add_duplicates(
            generate_rows(16, raw_ids, NAMES, PLACES, TIMESTAMPS[:3])
        ),
        "raw_sales": add_duplicates(
            generate_rows(
                200,
                transaction_ids,
                [*raw_ids, 99],
                raw_ids,
                [None, 1, 2, 99],
                QUANTITIES,
                DATE_STRINGS,
                TIMESTAMPS,
            )
        ),
        "dim_customer": customers,
        "dim_product": products,
        "dim_store": stores,
        "fact_sales": add_surrogate_keys(facts),
        "landed_lines": lines,
        "landing_files": _generate_file_listing(
            rng, sorted({name for name, _, _ in lines})
        ),
    }


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    integer_fields = [*NUMBER_FIELDS, *map(str, range(1, 20))] + ["1", "2", "3"] * 10

    def generate_field(name: str, data_type: str) -> str:
        if name == "txn_date":
            return rng.choice(DATE_STRINGS) or ""
        if name == "transaction_id" and rng.random() < 0.5:
            return str(rng.randrange(40, 60))
        return rng.choice(
            {"string": TEXT_FIELDS, "decimal": PRICE_FIELDS}.get(
                data_type, integer_fields
            )
        )

    def maybe_corrupt(line: str, header: str) -> str:
        return rng.choice(
            [line] * 18
            + ["", " ", header, line + ",", line + '"', line[: len(line) // 2]]
        )

    lines = []
    for feed in FEEDS:
        reordered_header = ",".join(
            ["Extra", *reversed(feed.header.upper().split(",")[:-1])]
        )
        file_names = [
            f"{feed.prefix}_{timestamp}.csv" for timestamp in FILE_TIMESTAMPS
        ] + [f"old_{feed.prefix}_02022024000000.csv"]
        for file_name in file_names:
            header = rng.choice(
                [feed.header] * 3
                + [reordered_header, "", '"open', ",".join([""] * len(feed.fields))]
            )
            row_count = 0 if "31012024" in file_name else 40
            data_lines = [
                ",".join(
                    generate_field(f.name, f.dataType.typeName()) for f in feed.fields
                )
                for _ in range(row_count)
            ]
            file_lines = [
                header,
                *[
                    maybe_corrupt(line, feed.header)
                    for line in data_lines + data_lines[:2]
                ],
            ]
            lines += [
                (file_name, line_no, text)
                for line_no, text in enumerate(file_lines, start=1)
            ]
    return rng.sample(lines, len(lines))


def _generate_file_listing(
    rng: random.Random, landing_file_names: list[str]
) -> list[tuple]:
    folders = [
        "bronze",
        "silver",
        "gold",
        "bronze/inner",
        "archive/sftp/sales",
        "archive/sftp/stores",
    ]
    name_templates = [
        "{}_{}.csv",
        "{}_{}.csv",
        "x{}_{}.csv.bak",
        "{}_{}.CSV",
        "{}_{}0.csv",
        "stores_src_{}_{}.csv",
    ]
    other_paths = {
        f"{rng.choice(folders)}/{rng.choice(name_templates).format(rng.choice(FEEDS).prefix, rng.choice(FILE_TIMESTAMPS))}"
        for _ in range(120)
    }
    paths = sorted(other_paths) + [
        f"sftp-landing/{name}" for name in landing_file_names
    ]
    return [
        (path, rng.choice([0, 10, 10]), rng.choice(TIMESTAMPS[2:])) for path in paths
    ]
