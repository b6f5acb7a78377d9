"""Price history reconstructed from Bronze product records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.operators.history import with_end_dates
from stratamart.operators.latest import get_max_row_per_group, get_latest_per_id
from stratamart.operators.lookup import lookup_join
from stratamart.operators.spans import as_of_join
from stratamart.operators.star import with_sale_dates
from stratamart.schemas import MONEY_TOTAL


def price_periods(raw_products: DataFrame) -> DataFrame:
    """Return one row per product and price validity period, using the last price ingested each day."""
    price_records = _select_price_records(raw_products).withColumn(
        "start_date", F.col("ingested_at").cast("date")
    )
    product_window = Window.partitionBy("product_id").orderBy("start_date")
    price_changes = (
        get_max_row_per_group(
            price_records, ["product_id", "start_date"], "ingested_at"
        )
        .withColumn("previous_price", F.lag("unit_price").over(product_window))
        .filter("unit_price IS DISTINCT FROM previous_price")
        .withColumn("period_no", F.row_number().over(product_window))
    )
    return with_end_dates(price_changes, "product_id").select(
        "product_id",
        "period_no",
        "unit_price",
        "previous_price",
        "start_date",
        "end_date",
    )


def join_prices_as_of(raw_sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Join each sale to its point-in-time and current prices, and compute the resulting revenue restatement."""
    sales = with_sale_dates(get_latest_per_id(raw_sales, "transaction_id"))
    price_changes = price_periods(raw_products).withColumnRenamed(
        "unit_price", "in_force"
    )
    priced_sales = as_of_join(
        sales, price_changes, "product_id", "txn_date", keys_like=raw_sales
    )
    current_prices = get_latest_per_id(
        _select_price_records(raw_products), "product_id"
    )
    return (
        lookup_join(
            priced_sales,
            current_prices.select("product_id", "unit_price"),
            "product_id",
            keys_like=raw_sales,
        )
        .withColumnsRenamed({"in_force": "as_of_price", "unit_price": "current_price"})
        .withColumn(
            "restatement",
            F.expr("quantity * (current_price - as_of_price)").cast(MONEY_TOTAL),
        )
        .select(
            "transaction_id",
            "product_id",
            "quantity",
            "txn_date",
            "as_of_price",
            "current_price",
            "restatement",
        )
    )


def _select_price_records(raw_products: DataFrame) -> DataFrame:
    return raw_products.select("product_id", "unit_price", "ingested_at").dropna()
