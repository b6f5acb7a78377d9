"""Warehouse table schemas and related business constants."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
TEXT = StringType()
TIME = TimestampNTZType()

# Sentinel end date for the current version of an SCD Type 2 record.
OPEN_END_DATE = date(9999, 12, 31)
# Earliest valid transaction date.
FIRST_TRADING_DAY = date(2020, 1, 1)
# Maximum allowed difference between an amount and quantity times unit price.
AMOUNT_TOLERANCE = Decimal("0.01")

Tables = Mapping[str, DataFrame]


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


BRONZE = {
    "raw_customers": columns(
        customer_id=BIGINT,
        customer_name=TEXT,
        email=TEXT,
        city=TEXT,
        address=TEXT,
        last_updated=TEXT,
        ingested_at=TIME,
    ),
    "raw_products": columns(
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        unit_price=MONEY,
        ingested_at=TIME,
    ),
    "raw_stores": columns(
        store_id=BIGINT, store_name=TEXT, region=TEXT, ingested_at=TIME
    ),
    "raw_sales": columns(
        transaction_id=BIGINT,
        customer_id=BIGINT,
        product_id=BIGINT,
        store_id=BIGINT,
        quantity=INT,
        txn_date=TEXT,
        ingested_at=TIME,
    ),
}

# Silver and Gold share the same star schema.
STAR = {
    "dim_customer": columns(
        customer_sk=BIGINT,
        customer_id=BIGINT,
        customer_name=TEXT,
        email=TEXT,
        city=TEXT,
        address=TEXT,
        start_date=DATE,
        end_date=DATE,
        is_active=INT,
    ),
    "dim_product": columns(
        product_sk=BIGINT,
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        unit_price=MONEY,
        effective_date=DATE,
    ),
    "dim_store": columns(
        store_sk=BIGINT, store_id=BIGINT, store_name=TEXT, region=TEXT
    ),
    "fact_sales": columns(
        sales_sk=BIGINT,
        transaction_id=BIGINT,
        customer_sk=BIGINT,
        product_sk=BIGINT,
        store_sk=BIGINT,
        quantity=INT,
        amount=MONEY,
        txn_date=DATE,
    ),
}

# Maps each Bronze table to its target table in the star schema.
BRONZE_TO_STAR_TABLE = dict(zip(BRONZE, STAR))

# Schemas for the storage root's file listing (paths relative to the root) and the raw lines of landed files.
FILE_LISTING_SCHEMA = columns(file_path=TEXT, size_bytes=BIGINT, modified_at=TIME)
FILE_LINES_SCHEMA = columns(file_name=TEXT, line_no=BIGINT, line_text=TEXT)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension: its table, the surrogate key that facts reference, and the source's natural key."""

    name: str
    table: str
    surrogate_key: str
    natural_key: str


CUSTOMER = Dimension("customer", "dim_customer", "customer_sk", "customer_id")
PRODUCT = Dimension("product", "dim_product", "product_sk", "product_id")
STORE = Dimension("store", "dim_store", "store_sk", "store_id")
DIMENSIONS = (CUSTOMER, PRODUCT, STORE)
