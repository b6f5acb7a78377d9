"""Recommend products from each customer's category affinity and each product's popularity within its category.

A customer's next purchase is modelled in two steps: draw a category from the customer's smoothed category
distribution, then draw a product in proportion to its share of that category's buyers.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.analytics.customers import (
    filter_identified_customers,
    get_purchases_until,
)
from stratamart.frames import alias_columns, union_all
from stratamart.functions.text import folded
from stratamart.operators.lookup import lookup_join, materialize_if_large
from stratamart.operators.ordering import with_row_number
from stratamart.schemas import Tables
from stratamart.storage.scratch import materialize

# Category affinity is smoothed with this many pseudo-purchases, spread according to the global category distribution.
PRIOR_PURCHASES = 10
# Sentinel `shelf` value for the full catalogue. Products are ranked both within their category and globally.
_WHOLE_RANGE = 0


def recommend_products(tables: Tables, last_day: date, top_k: int = 5) -> DataFrame:
    """Return each customer's `top_k` most likely unpurchased products, based on purchases through `last_day`.

    Candidate generation avoids a customer-product cross join. The ranking within a category is the same for all
    customers, so for a customer who bought n of its products only the first n + `top_k` need scoring. Applying this
    cutoff to the customer's categories and to the full catalogue gives the exact overall top k, at a cost
    proportional to the number of purchases.
    """
    purchased = materialize(_get_purchased_products(tables, last_day))
    category_purchases = purchased.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_WHOLE_RANGE)))
    )
    popularity = category_purchases.groupBy("shelf", "product_id").agg(
        *alias_columns(buyers=F.count("*"), rarity=-F.count("*"))
    )
    ranked_products = materialize(
        with_row_number(popularity, ["shelf", "rarity", "product_id"], "place")
    )
    category_aggs = alias_columns(
        first_place=F.min("place"),
        last_place=F.max("place"),
        shelf_buyers=F.sum("buyers"),
    )
    category_stats = materialize_if_large(
        ranked_products.groupBy("shelf").agg(*category_aggs)
    )

    affinity = F.when(F.col("shelf") == _WHOLE_RANGE, 0).otherwise(
        F.col("count") / F.col("shelf_buyers")
    )
    candidate_ranks = lookup_join(
        category_purchases.groupBy("customer_id", "shelf").count(),
        category_stats,
        "shelf",
        keys_like=category_purchases,
    ).select(
        "customer_id",
        (affinity + PRIOR_PURCHASES / max(purchased.count(), 1)).alias("weight"),
        F.expr(
            f"explode(sequence(first_place, least(last_place, first_place + count + {top_k} - 1))) AS place"
        ),
    )
    candidates = lookup_join(
        candidate_ranks,
        ranked_products.select("place", "product_id", "buyers"),
        "place",
    ).selectExpr("customer_id", "product_id", "weight * buyers AS score")
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        union_all([candidates, purchased.select("customer_id", "product_id")])
        .groupBy("customer_id", "product_id")
        .agg(
            *alias_columns(is_owned=F.bool_or(F.isnull("score")), score=F.max("score"))
        )
        .filter("NOT is_owned")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("rank_no"),
            "product_id",
        )
        .filter(F.col("rank_no") <= top_k)
    )


def _get_purchased_products(tables: Tables, last_day: date) -> DataFrame:
    """Return one row per identified customer and purchased product, with the category hash as `shelf`."""
    facts = tables["fact_sales"]
    purchases = get_purchases_until(
        facts, filter_identified_customers(tables["dim_customer"]), last_day
    )
    products = tables["dim_product"].select(
        "product_sk", "product_id", F.xxhash64(folded("category")).alias("shelf")
    )
    return (
        lookup_join(purchases, products, "product_sk", "inner", keys_like=facts)
        .groupBy("customer_id", "product_id")
        .agg(F.max("shelf").alias("shelf"))
    )
