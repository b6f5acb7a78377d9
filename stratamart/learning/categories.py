"""Predict product categories from product names with a decision list (Yarowsky, 1994).

Each word maps to its most frequent category, and a product is assigned the category of its highest-confidence word.
The model consists only of counts, so a product's own label can be subtracted exactly. This gives a leave-one-out
prediction for every labelled product from a single training pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.functions.text import folded
from stratamart.operators.lookup import lookup_join, materialize_if_large
from stratamart.storage.scratch import scratch_scope
from stratamart.storage.warehouse import Warehouse

PREDICTIONS_TABLE = "models/category_predictions"
ACCURACY_TABLE = "models/category_accuracy"
# Added to a word's total count in the denominator of its confidence score, to down-weight rare words.
SMOOTHING_PSEUDOCOUNT = 2


def impute_categories(warehouse: Warehouse) -> DataFrame:
    """Write and return category predictions for the Silver products, and write their held-out accuracy."""
    predictions_table = warehouse.table(PREDICTIONS_TABLE)
    with scratch_scope(warehouse.spark):
        predictions_table.replace(
            predict_categories(warehouse.silver("dim_product").read())
        )
    warehouse.table(ACCURACY_TABLE).replace(
        compute_held_out_accuracy(predictions_table.read())
    )
    return predictions_table.read()


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's `known_category`, if any, and the category predicted from the other products' labels."""
    # Add an empty token to every product as a fallback. It maps to the most frequent category overall.
    name_words = F.split(
        F.concat_ws(" ", F.lit(""), F.lower("product_name")), r"[^\p{L}\p{N}]+"
    )
    product_words = products.select(
        "product_sk",
        "product_id",
        F.nullif(folded("category"), F.lit("")).alias("known_category"),
        F.explode(F.array_distinct(name_words)).alias("word"),
    )
    candidates = (
        lookup_join(
            product_words,
            materialize_if_large(_build_word_category_stats(product_words)),
            "word",
        )
        .select("*", F.inline_outer("leaders"))
        .withColumn("support", F.expr("uses - int(category <=> known_category)"))
        .withColumn(
            "reliability",
            F.expr(
                f"support / (all_uses - int(known_category IS NOT NULL) + {SMOOTHING_PSEUDOCOUNT})"
            ),
        )
    )
    best_candidate = F.expr(
        "max(struct(word != '', reliability, category)) FILTER (WHERE support > 0)"
    )
    return (
        candidates.groupBy("product_sk", "product_id", "known_category")
        .agg(best_candidate["category"].alias("predicted_category"))
        .drop("product_sk")
    )


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled products and the leave-one-out accuracy of their predictions."""
    return predictions.filter("known_category IS NOT NULL").agg(
        F.count("*").alias("labelled_products"),
        F.expr("avg(int(predicted_category <=> known_category))").alias("accuracy"),
    )


def _build_word_category_stats(product_words: DataFrame) -> DataFrame:
    """Return each word's total count and top two categories. Holding out one label can only promote the second."""
    category_counts = (
        product_words.filter("known_category IS NOT NULL")
        .groupBy("word", F.col("known_category").alias("category"))
        .agg(F.count("*").alias("uses"))
    )
    category_rank = F.row_number().over(
        Window.partitionBy("word").orderBy(F.desc("uses"), F.desc("category"))
    )
    return (
        category_counts.withColumn("place", category_rank)
        .groupBy("word")
        .agg(
            F.sum("uses").alias("all_uses"),
            F.expr(
                "collect_list(struct(category, uses)) FILTER (WHERE place <= 2)"
            ).alias("leaders"),
        )
    )
