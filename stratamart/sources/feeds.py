"""Definitions of the four CSV feeds and their file naming convention."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import StructField, StructType

from stratamart.schemas import BRONZE


@dataclass(frozen=True, order=True)
class Delivery:
    """A file named exactly `<prefix>_DDMMYYYYHHMMSS.csv` with a valid timestamp. Ordered by timestamp."""

    stamp: datetime
    file_name: str


@dataclass(frozen=True)
class Feed:
    """A source system's CSV feed and its target Bronze table.

    If `updates` is set, rows are upserted by key. Otherwise the feed is insert-only and the first row is kept. If
    `keeps_later_rows` is set, rows with a later load time are never overwritten, so files may arrive out of order.
    """

    name: str
    prefix: str
    table: str
    header: str
    updates: bool
    keeps_later_rows: bool = False

    @property
    def schema(self) -> StructType:
        return BRONZE[self.table]

    @property
    def fields(self) -> list[StructField]:
        """The schema fields of a CSV line, in positional order."""
        return [field for field in self.schema if field.name != "ingested_at"]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        return self.columns[0]

    def deliveries(self, file_names: Iterable[str]) -> list[Delivery]:
        """Return a delivery for each file name that matches this feed, oldest first."""
        return sorted(
            Delivery(timestamp, name)
            for name in file_names
            if (timestamp := self._stamp(name))
        )

    def _stamp(self, file_name: str) -> datetime | None:
        match = re.fullmatch(rf"{self.prefix}_([0-9]{{14}})\.csv", file_name)
        try:
            return match and datetime.strptime(match[1], "%d%m%Y%H%M%S")
        except ValueError:
            return None


# File name prefixes and header lines as the source systems send them.
CUSTOMERS = Feed(
    name="customers",
    prefix="customers_src",
    table="raw_customers",
    header="CustomerID,CustomerName,Email,City,Address,LastUpdated",
    updates=True,
)
PRODUCTS = Feed(
    name="products",
    prefix="products_src",
    table="raw_products",
    header="ProductID,ProductName,Category,UnitPrice",
    updates=False,
)
STORES = Feed(
    name="stores",
    prefix="stores_src",
    table="raw_stores",
    header="StoreID,StoreName,Region",
    updates=True,
)
SALES = Feed(
    name="sales",
    prefix="sales_transactions_src",
    table="raw_sales",
    header="TransactionID,CustomerID,ProductID,StoreID,Quantity,TxnDate",
    updates=False,
)
FEEDS = (CUSTOMERS, PRODUCTS, STORES, SALES)
