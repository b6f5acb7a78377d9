"""Sales analytics by product, store, region and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.analytics.customers import filter_identified_customers
from stratamart.frames import alias_columns
from stratamart.functions.dates import truncate_to_month
from stratamart.functions.numbers import sum_amounts, total
from stratamart.operators.lookup import lookup_join, materialize_if_large
from stratamart.operators.pairs import find_cooccurring_pairs, with_item_values
from stratamart.operators.star import get_active_customers, join_dimensions
from stratamart.schemas import MONEY_TOTAL, Tables
from stratamart.storage.scratch import materialize


def denormalize_sales(tables: Tables) -> DataFrame:
    """Enrich each fact with its dimension attributes and the customer's current city."""
    customer_versions = tables["dim_customer"].select(
        "customer_sk", "customer_id", "customer_name", "city"
    )
    current_cities = get_active_customers(tables["dim_customer"], "city").selectExpr(
        "customer_id", "city AS current_city"
    )
    dimensions = [
        lookup_join(customer_versions, current_cities, "customer_id").select(
            *customer_versions.columns, "current_city"
        ),
        tables["dim_product"].select("product_sk", "product_name", "category"),
        tables["dim_store"].select("store_sk", "store_name", "region"),
    ]
    return join_dimensions(tables["fact_sales"], *dimensions).select(
        "sales_sk",
        "transaction_id",
        "txn_date",
        truncate_to_month("txn_date").alias("txn_month"),
        *[name for dimension in dimensions for name in dimension.columns[1:]],
        "quantity",
        "amount",
    )


def build_revenue_cube(tables: Tables) -> DataFrame:
    """Aggregate sales by every combination of region, category and month.

    `rolled_up` is a bitmask of the rolled-up dimensions: region (4), category (2) and month (1). Facts are
    pre-aggregated at the finest grain, so only those totals are expanded into the eight grouping sets.
    """
    grain = ["region", "category", "txn_month"]
    enriched_facts = join_dimensions(
        tables["fact_sales"].withColumn("txn_month", truncate_to_month("txn_date")),
        tables["dim_product"].select("product_sk", "category"),
        tables["dim_store"].select("store_sk", "region"),
    )
    measures = {
        "sale_count": F.sum("sales"),
        "total_quantity": total("quantity"),
        "revenue": sum_amounts("amount"),
    }
    return (
        enriched_facts.groupBy(grain)
        .agg(
            *alias_columns(
                sales=F.count("*"), quantity=F.sum("quantity"), amount=F.sum("amount")
            )
        )
        .cube(*grain)
        .agg(*alias_columns(rolled_up=F.grouping_id().cast("int"), **measures))
        .select("rolled_up", *grain, *measures)
    )


def get_top_products_by_region(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue for each region and quarter, with their share of its total revenue."""
    facts = tables["fact_sales"].filter("amount IS NOT NULL AND txn_date IS NOT NULL")
    product_revenue = (
        lookup_join(
            facts, tables["dim_store"].select("store_sk", "region"), "store_sk", "inner"
        )
        .groupBy(
            "region",
            F.trunc("txn_date", "quarter").alias("quarter_start"),
            "product_sk",
        )
        .agg(F.sum("amount").alias("revenue"))
        .join(
            tables["dim_product"].select("product_sk", "product_id", "product_name"),
            "product_sk",
        )
        .withColumn("market", F.struct("region", "quarter_start"))
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives an entire window partition.
    rank_no = F.row_number().over(
        Window.partitionBy("market").orderBy(
            F.desc("revenue"), "product_id", "product_sk"
        )
    )
    return (
        product_revenue.withColumn("rank_no", rank_no)
        .filter(F.col("rank_no") <= top_n)
        .join(
            product_revenue.groupBy("market").agg(
                F.sum("revenue").alias("market_revenue")
            ),
            "market",
        )
        .withColumn(
            "revenue_share",
            F.expr("try_divide(double(revenue), double(market_revenue))"),
        )
        .select(
            "market.*",
            "rank_no",
            "product_id",
            "product_name",
            "revenue",
            "revenue_share",
        )
    )


def compute_store_daily_trend(tables: Tables) -> DataFrame:
    """Compute daily revenue per store, with rolling 7-day and year-to-date totals and revenue 52 weeks earlier."""
    facts = tables["fact_sales"].filter("txn_date IS NOT NULL")
    daily_sales = (
        lookup_join(
            facts,
            tables["dim_store"].select("store_sk", "store_id"),
            "store_sk",
            "inner",
        )
        .groupBy("store_id", "txn_date")
        .agg(*alias_columns(sale_count=F.count("*"), revenue=sum_amounts("amount")))
    )
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("txn_date"))
    windows = {
        "revenue_7d": store_window.rangeBetween(-6, 0),
        "revenue_ytd": Window.partitionBy("store_id", F.year("txn_date")).orderBy(
            "txn_date"
        ),
        "revenue_year_ago": store_window.rangeBetween(-364, -364),
    }
    return daily_sales.withColumns(
        {
            name: F.sum("revenue").over(window).cast(MONEY_TOTAL)
            for name, window in windows.items()
        }
    )


def compute_product_pair_lift(tables: Tables) -> DataFrame:
    """Compute market basket lift for product pairs bought together on at least two visits.

    A visit is one identified customer in one store on one day.
    """
    purchases = join_dimensions(
        tables["fact_sales"].filter(
            "quantity > 0 AND store_sk IS NOT NULL AND txn_date IS NOT NULL"
        ),
        filter_identified_customers(tables["dim_customer"]).select(
            "customer_sk", "customer_id"
        ),
        tables["dim_product"].select("product_sk", "product_id"),
        how="inner",
    )
    visit_keys = ["customer_id", "store_sk", "txn_date"]
    baskets = materialize(
        purchases.selectExpr(*visit_keys, "product_id AS item").distinct()
    )
    visits_per_item = materialize_if_large(
        baskets.groupBy("item").agg(F.count("*").alias("visits"))
    )
    total_visits = baskets.agg(F.count_distinct(*visit_keys)).scalar()
    return with_item_values(
        find_cooccurring_pairs(baskets), visits_per_item, baskets
    ).select(
        *alias_columns(
            product_a=F.col("item_a"),
            product_b=F.col("item_b"),
            pair_visits=F.col("shared"),
        ),
        "visits_a",
        "visits_b",
        (
            F.expr("double(shared)")
            * total_visits
            / F.expr("double(visits_a) * visits_b")
        ).alias("lift"),
    )
