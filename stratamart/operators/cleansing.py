"""Bronze-to-Silver cleaning rules. Blank text becomes an empty string, not null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.text import folded, proper_name
from stratamart.operators.latest import get_latest_per_id

# Cleaning function for each text column that is loaded into a dimension.
CLEANING_RULES = {
    "raw_customers": {
        "customer_name": proper_name,
        "email": folded,
        "city": F.trim,
        "address": F.trim,
    },
    "raw_products": {"product_name": F.trim, "category": F.trim},
    "raw_stores": {"store_name": F.trim, "region": F.trim},
}


def clean_customers(df: DataFrame) -> DataFrame:
    """Proper-case names, lower-case emails and trim all text. Drop the source system's `last_updated` column."""
    return apply_cleaning_rules(df, "raw_customers").drop("last_updated")


def build_customer_snapshot(raw_customers: DataFrame) -> DataFrame:
    """Return the latest record for each customer, cleaned."""
    return clean_customers(get_latest_per_id(raw_customers, "customer_id")).drop(
        "ingested_at"
    )


def build_product_snapshot(raw_products: DataFrame) -> DataFrame:
    """Return the latest record for each product, cleaned."""
    return apply_cleaning_rules(
        get_latest_per_id(raw_products, "product_id"), "raw_products"
    ).drop("ingested_at")


def build_store_snapshot(raw_stores: DataFrame) -> DataFrame:
    """Return the latest record for each store, cleaned."""
    return apply_cleaning_rules(
        get_latest_per_id(raw_stores, "store_id"), "raw_stores"
    ).drop("ingested_at")


def apply_cleaning_rules(df: DataFrame, table_name: str) -> DataFrame:
    """Apply the CLEANING_RULES for the given Bronze table."""
    return df.withColumns(
        {name: clean(name) for name, clean in CLEANING_RULES[table_name].items()}
    )
