"""Dimension lookups and sales fact loading for the star schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.frames import union_all
from stratamart.functions.dates import day_first_date, year_first_date
from stratamart.functions.numbers import line_amount
from stratamart.operators.id_sets import IdSet
from stratamart.operators.keys import (
    KEY_BUCKET_COLUMN,
    fill_missing_keys,
    get_max_key,
    repartition_by_key_bucket,
)
from stratamart.operators.latest import (
    get_max_row_per_group,
    get_latest_per_id,
    row_sort_key,
)
from stratamart.operators.lookup import (
    filter_by_key_range,
    lookup_join_by_id,
    filter_by_keys,
    materialize_if_large,
)
from stratamart.operators.skew import HotKeyProfile, is_skewed
from stratamart.schemas import DIMENSIONS, Tables
from stratamart.sizes import fits_broadcast, estimate_sort_partitions

# Record types for a transaction, in processing order.
_RESERVED_KEY, _SALE, _STORED_FACT = range(3)


def join_dimensions(
    df: DataFrame,
    *dimensions: DataFrame,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each dimension on its first column, which must be unique."""
    profile = HotKeyProfile(
        df if keys_like is None else keys_like,
        [dimension.columns[0] for dimension in dimensions],
    )
    for dimension in dimensions:
        df = lookup_join_by_id(df, dimension, dimension.columns[0], how, profile)
    return df


def with_natural_keys(facts: DataFrame, tables: Tables) -> DataFrame:
    """Add each dimension's natural key to the facts; null where the surrogate key is null or orphaned."""
    key_maps = [
        tables[dimension.table].select(dimension.surrogate_key, dimension.natural_key)
        for dimension in DIMENSIONS
    ]
    return join_dimensions(facts, *key_maps)


def get_active_customers(customers: DataFrame, *attributes: str) -> DataFrame:
    """Return each customer's active version. If there are several, keep the highest key to prevent join fan-out."""
    active = customers.filter("is_active = 1").select(
        "customer_id", "customer_sk", *attributes
    )
    return get_max_row_per_group(active, "customer_id", "customer_sk")


def get_current_prices(products: DataFrame) -> DataFrame:
    """Return one row of `product_id`, `product_sk` and `unit_price` per product."""
    return get_max_row_per_group(
        products.select("product_id", "product_sk", "unit_price"),
        "product_id",
        "product_sk",
    )


def with_sale_dates(sales: DataFrame, day_first_dates: bool = False) -> DataFrame:
    """Parse `txn_date` as yyyy-MM-dd or, if `day_first_dates`, also as dd-MM-yyyy. Unparseable values become null."""
    parsers = (
        [year_first_date, day_first_date] if day_first_dates else [year_first_date]
    )
    return sales.withColumn(
        "txn_date", F.coalesce(*[parse(F.col("txn_date")) for parse in parsers])
    )


def resolve_sales(
    sales: DataFrame,
    tables: Tables,
    keys_like: DataFrame | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Replace each sale's natural keys with surrogate keys, and compute `amount` from quantity and unit price.

    Sales are never dropped. An unknown id gives a null surrogate key, and a missing price or numeric overflow
    gives a null amount. With `keep_ids`, the natural keys are retained.
    """
    stores = (
        tables["dim_store"].groupBy("store_id").agg(F.max("store_sk").alias("store_sk"))
    )
    lookups = [
        stores,
        get_current_prices(tables["dim_product"]),
        get_active_customers(tables["dim_customer"]),
    ]
    # Run joins that may shuffle the sales first, starting with customers, while the rows are narrowest.
    return (
        join_dimensions(
            sales, *sorted(reversed(lookups), key=fits_broadcast), keys_like=keys_like
        )
        .select(
            *sales.columns,
            *[name for lookup_df in lookups for name in lookup_df.columns[1:]],
        )
        .withColumn("amount", line_amount(F.col("quantity"), F.col("unit_price")))
        .drop(
            "unit_price",
            *[dimension.natural_key for dimension in DIMENSIONS if not keep_ids],
        )
    )


def merge_facts(
    raw_sales: DataFrame,
    tables: Tables,
    reserved_keys: DataFrame,
    day_first_dates: bool = False,
) -> DataFrame:
    """Upsert each transaction's latest sale and return the full fact table, ready to be written.

    Existing facts keep their `sales_sk`. New facts use the key for their `transaction_id` in `reserved_keys`, or
    a newly generated one. Only Bronze sales go through the dimension lookups. Facts that are no longer in Bronze
    are retained unchanged.
    """
    facts = tables["fact_sales"]
    source_ids = IdSet(raw_sales, "transaction_id")
    key_offset = get_max_key("sales_sk", union_all([facts, reserved_keys]))
    keyed_sales = _assign_sales_keys(
        raw_sales, source_ids.narrow(facts), reserved_keys, key_offset, restate=True
    )
    upserts = resolve_sales(
        with_sale_dates(keyed_sales, day_first_dates), tables, keys_like=raw_sales
    )
    return upserts.select(facts.columns).unionByName(source_ids.remove_from(facts))


def build_new_facts(
    raw_sales: DataFrame,
    tables: Tables,
    reserved_keys: DataFrame,
    key_offset: Column,
    day_first_dates: bool = False,
) -> DataFrame:
    """Return the facts that `merge_facts` would insert, ready to be appended. Only keys are read from existing facts."""
    facts = tables["fact_sales"]
    sales = raw_sales
    existing_facts = filter_by_key_range(facts, raw_sales, "transaction_id")
    if (existing_ids := IdSet(existing_facts, "transaction_id")).is_small:
        sales = existing_ids.remove_from(raw_sales)
        existing_facts = existing_facts.filter("false")
    keyed_sales = _assign_sales_keys(
        sales, existing_facts, reserved_keys, key_offset, restate=False
    )
    return resolve_sales(
        with_sale_dates(keyed_sales, day_first_dates), tables, keys_like=raw_sales
    ).select(facts.columns)


def has_null_dimension_key() -> Column:
    """Return a predicate that is true when any of a fact's dimension keys is null."""
    return F.greatest(*[F.isnull(dimension.surrogate_key) for dimension in DIMENSIONS])


def completed_facts(raw_sales: DataFrame, tables: Tables) -> DataFrame:
    """Backfill null dimension keys that can now be resolved, returning only the updated facts.

    Existing values are never overwritten. If a fact gains its product key and has no amount, the amount is
    also computed and the fact is flagged as `newly_priced`.
    """
    keys = [dimension.surrogate_key for dimension in DIMENSIONS]
    incomplete = materialize_if_large(
        tables["fact_sales"].filter(has_null_dimension_key())
    )
    candidates = IdSet(incomplete, "transaction_id").narrow(raw_sales)
    sales = get_latest_per_id(
        filter_by_keys(candidates, incomplete.select("transaction_id").distinct()),
        "transaction_id",
    )
    natural_keys = materialize_if_large(
        sales.select(
            "transaction_id", *[dimension.natural_key for dimension in DIMENSIONS]
        )
    )
    original_facts = incomplete.withColumn("_held", F.struct(*keys, "amount")).drop(
        *keys, "amount"
    )
    return (
        resolve_sales(
            original_facts.join(natural_keys, "transaction_id"),
            tables,
            keys_like=natural_keys,
        )
        .filter(
            " OR ".join(f"(_held.{key} IS NULL AND {key} IS NOT NULL)" for key in keys)
        )
        .withColumns({key: F.coalesce(f"_held.{key}", key) for key in keys})
        .withColumn(
            "amount",
            F.expr(
                "coalesce(_held.amount, if(_held.product_sk IS NULL, amount, NULL))"
            ),
        )
        .selectExpr(
            *incomplete.columns, "_held.amount IS DISTINCT FROM amount AS newly_priced"
        )
    )


def _assign_sales_keys(
    raw_sales: DataFrame,
    facts: DataFrame,
    reserved_keys: DataFrame,
    key_offset: Column,
    restate: bool,
) -> DataFrame:
    """Return the latest sale of each transaction that has no fact yet, with its reserved `sales_sk` or a new one.

    With `restate`, also return the latest sale for each existing fact, with that fact's key. Sales and known keys are
    partitioned by key bucket, so deduplication, matching and key assignment share a single shuffle and sort.
    """
    key = "transaction_id"
    sales = raw_sales.filter(F.isnotnull(key))
    if is_skewed(sales, key):
        sales = get_latest_per_id(sales, key)
    sources = {
        _RESERVED_KEY: reserved_keys.selectExpr(key, "sales_sk AS _reserved"),
        _SALE: sales.select(
            key, row_sort_key(sales, key, "ingested_at").alias("_sale")
        ),
        _STORED_FACT: facts.filter(F.isnotnull(key)).select(
            [key, "sales_sk"] if restate else key
        ),
    }
    combined = union_all(
        df.withColumn("_source", F.lit(source)) for source, df in sources.items()
    )
    txn_window = Window.partitionBy(KEY_BUCKET_COLUMN, key).orderBy("_source", "_sale")
    running_window = txn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new = (F.col("_source") == _SALE) & F.lead("_source").over(txn_window).isNull()
    candidates = repartition_by_key_bucket(
        combined, key, estimate_sort_partitions(raw_sales)
    ).select(
        KEY_BUCKET_COLUMN,
        key,
        F.coalesce(
            "sales_sk" if restate else F.lit(None),
            F.max("_reserved").over(running_window),
        ).alias("sales_sk"),
        F.last("_sale", ignorenulls=True).over(running_window).alias("_latest"),
        (is_new | ((F.col("_source") == _STORED_FACT) & restate)).alias("_is_due"),
    )
    keyed_sales = fill_missing_keys(
        candidates.filter("_is_due AND _latest IS NOT NULL"),
        key,
        "sales_sk",
        key_offset,
    )
    return keyed_sales.select(key, "_latest.*", "sales_sk").drop("ingested_at")
